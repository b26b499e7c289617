"""The manifest against a plain construction of the same tree. All rows are made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from demandcast.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, level string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars, _ = row
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def proofs(digests):
    """The root over ``digests``, and the siblings and slots on each one's way to it."""
    nodes, members = digests, [[i] for i in range(len(digests))]
    ways = [[] for _ in digests]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for i in members[node]:
                    ways[i].append(([nodes[j] for j in run if j != node], node - run[0]))
        nodes, members = [h(*[nodes[j] for j in run]) for run in runs], [[i for j in run for i in members[j]] for run in runs]
    return nodes[0], ways


def expected(rows, change):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))
        trees.append((own, *proofs([leaf(r, r[1]) for r in own])))
    root, tops = proofs([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, ways), top in zip(trees, tops):
        for row, way in zip(own, ways):
            folded = leaf(row, change(row[1]))
            for siblings, slot in way + top:
                folded = h(*siblings[:slot], folded, *siblings[slot:])
            proof = h(*[s for siblings, _ in way + top for s in siblings])
            out.append((row[0], leaf(row, row[1]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def made_rows():
    rng = random.Random(4)
    text = lambda: "\n".join("line %d" % rng.randrange(99) for _ in range(rng.randrange(4)))
    rows = [(i, text(), "en", rng.choice(["hot", "hot", "hot", "b", "ß"]), i, "x") for i in range(100)]
    rows += [(200, None, None, None, None, None), (201, "", "en", None, 0, "y"), (202, "alone\n", "en", "single", 6, None)]
    rows += [(None, "no id\n", "en", "b", 5, None), (7, rows[7][1], "en", rows[7][3], 7, "x"), (7, "other", "en", rows[7][3], 7, "x")]
    return rows + [(300, "long \n" * 50000, "en", "b", 300000, None)]


@pytest.mark.parametrize("max_broadcast", [manifest.MAX_BROADCAST_RUNS, 8, 0])
def test_equals_a_plain_tree(spark, max_broadcast):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = manifest.check_documents(docs, {"text": F.replace("text", F.lit("\n"), F.lit(""))}, max_broadcast).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, lambda t: t and t.replace("\n", ""))


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_documents(spark, n):
    rows = made_rows()[:n]
    got = manifest.check_documents(spark.createDataFrame(rows, SCHEMA), {}).collect()
    assert sorted(map(tuple, got), key=str) == (expected(rows, lambda t: t) if rows else [])
    assert all(r["verified"] for r in got)
