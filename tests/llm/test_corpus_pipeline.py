"""All stages of the corpus pipeline, one after the other, on a small table made up for this test."""

import random
from collections import Counter, defaultdict

import corpus_pipeline


def _text(rng, n):
    return " ".join(f"{rng.getrandbits(30):x}" for _ in range(n))


def test_raw_documents_become_packed_sequences(spark, tmp_path):
    rng = random.Random(3)
    texts = [_text(rng, rng.randrange(60, 200)) for _ in range(40)]
    rows = [(i, t, f"s{i % 3}", i) for i, t in enumerate(texts)]
    rows += [(100 + i, t.replace(" ", "\n"), "s1", i) for i, t in enumerate(texts[:10])]  # exact copies
    rows += [(None, _text(rng, 80), "s2", 0), (None, _text(rng, 80), None, 1), (7, _text(rng, 80), "s0", 2)]
    rows += [(200, "too short", "s0", 3), (201, None, "s1", 4), (202, "", None, 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _row_id long")
    table.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    docs = corpus_pipeline.documents(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == table.columns
    assert Counter(r.doc_id for r in docs.collect()) == Counter([*range(40), None, None, 7])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and {r.doc_id for r in found} <= {*range(40), None}
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(placed), sorted(placed)[1:])) and min(placed)[0] == 0


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
