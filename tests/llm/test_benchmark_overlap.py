"""Benchmark passages in documents, against a direct search. All texts are made up here."""

import hashlib
import random
import re

import pytest

from demandcast.llm import benchmark_overlap as overlap

WORDS = "Alpha beta Gamma delta epsilon zeta Éta theta iota kappa λambda mu nu xi 7 42".split()


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def search(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for at in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[at : at + n]), set()).update({str(item)} - {"None"})
    out = []
    for doc_id, text, *_ in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if (key := tuple(w[at : at + n])) in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[key]
        ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), ids, bool(hit)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(1)
    made = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(10, 60)))) for i in range(15)]
    return made + [(3, made[0][1]), (20, "Short, item!"), (21, "?!"), (22, None), (None, made[1][1] + " end"), (100, made[2][1])]


@pytest.fixture(scope="module")
def rows(items):
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choices(WORDS, k=n))
    made = [(i, filler(rng.randrange(0, 200)), "x") for i in range(40)]
    for i in range(40, 70):
        text = items[i % 15][1].upper().replace(" ", " -- " if i % 2 else "\n")
        made.append((i, f"({filler(5)}) {text}. {filler(8)}; {items[(i + 1) % 15][1]}", "x"))
    made += [(80, None, None), (81, "", "x"), (82, "... !", "x"), (83, "a short item here", "x"), (None, items[4][1], "x"), (None, "none", None)]
    return made + [(41, made[41][1], "x"), (90, filler(30000) + " " + items[5][1] + " " + filler(30000), "x")]


SCHEMA = "doc_id long, text string, items string"


@pytest.mark.parametrize("max_broadcast", [overlap.MAX_BROADCAST_WINDOWS, 0])
def test_equals_a_direct_search(spark, rows, items, max_broadcast):
    docs, benchmark = spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    got = overlap.benchmark_overlap(docs, benchmark, max_broadcast=max_broadcast).collect()
    assert sorted(map(tuple, got), key=str) == search(rows, items)


def test_empty_tables(spark, rows, items):
    none, benchmark = spark.createDataFrame([], SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    assert overlap.benchmark_overlap(none, benchmark).collect() == []
    clean = overlap.benchmark_overlap(spark.createDataFrame(rows, SCHEMA), benchmark.limit(0)).collect()
    assert len(clean) == len(rows) and not any(r["contaminated"] for r in clean)


def test_removal(spark, items):
    item = items[0][1]
    rows = [(1, f"Keep this. {item}! And, this", "a"), (None, item, "b"), (None, "clean text", None), (2, None, "c")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string, row string"), spark.createDataFrame(items[:1], "item_id long, text string")
    kept = overlap.drop_benchmark_documents(docs, benchmark)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {rows[2], rows[3]}
    cut = {tuple(r) for r in overlap.cut_benchmark_passages(docs, benchmark).collect()}
    assert cut == {(1, "Keep this. And, this", "a"), (None, "", "b"), rows[2], rows[3]}
