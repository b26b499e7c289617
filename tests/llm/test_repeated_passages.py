"""Repeated passages against a direct search over all strings."""

import hashlib
import random
from collections import Counter

import pytest

from demandcast.llm.repeated_passages import remove_repeats
from demandcast.llm.suffix_runs import LoserTree, decode_run, front_code


def brute(texts, length):
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(3)
    strings = [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(300)]
    runs = [sorted(strings[i::7]) for i in range(7)] + [[]]
    merged = list(LoserTree([decode_run(*front_code(r)) for r in runs]))
    assert [s for s, _, _ in merged] == sorted(strings)
    for (a, _, _), (b, n, _) in zip(merged, merged[1:]):
        assert a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1] or a == b == a[:n]


@pytest.mark.parametrize("seed", range(4))
def test_equals_direct_search(spark, seed):
    # Texts made up for this test from a few shared pieces, so that repeats nest and overlap.
    rng = random.Random(seed)
    pieces = ["".join(rng.choices("abcdeé ", k=rng.randrange(5, 60))) for _ in range(12)]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(0, 12))) for _ in range(60)]
    texts += [texts[5], texts[5], "a" * 300, "ab" * 90, "", None, texts[7][3:] + "x"]
    rows = [(i if i != 9 else None, t, "extra") for i, t in enumerate(texts)] + [(3, texts[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, k1 string")
    found = sorted((r.doc_id is not None, r.doc_id or 0, *r[1:]) for r in remove_repeats(docs, 40).collect())
    expected = brute([(t or "").encode() for _, t, _ in rows], 40)
    assert found == sorted((r[0] is not None, r[0] or 0, *e) for r, e in zip(rows, expected))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
