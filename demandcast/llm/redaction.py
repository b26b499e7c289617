"""Personal data in documents: standard forms by rule, other forms by boosted trees.

Generators propose spans with high recall. Those that lie in personal data of standard form
show the trees what such data looks like without its tell-tale signs; all others are taken as
counterexamples. Each kind gets the lowest threshold at which its precision, on rows kept for
calibration, is high enough. A kind for which none is gets no spans beyond the standard ones.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.personal_spans import KINDS, base_spans, candidates, describe, standing
from demandcast.llm.texts import documents, map_rows, stored, utf8
from demandcast.operators.ordered import positions_within_groups

MIN_PRECISION = 0.98
MIN_CALIBRATION_ROWS = 20
TREES, DEPTH, SEED = 10, 4, 7

_SPAN = "struct<kind:int,start:long,stop:long>"


def scan(docs: DataFrame) -> DataFrame:
    """A row with the standard spans of every document, and one for each described candidate.

    Candidates may be many times as many as a text has numbers, so they are never held together.
    """

    def rows(inputs) -> Iterator[tuple]:
        for row_id, doc_id, text in inputs:
            text = text.decode("utf-8", "replace")
            base = sorted(base_spans(text))
            yield row_id, doc_id, base, None, None, None, None, None
            stands = standing(text, base)
            for kind, a, b in candidates(text):
                if (standard := stands(kind, a, b)) is not None:
                    yield row_id, doc_id, None, kind, a, b, standard, describe(text, kind, a, b)

    schema = f"row_id long, doc_id long, base array<{_SPAN}>, kind int, start long, stop long, standard boolean, features array<double>"
    return map_rows(docs.select(F.monotonically_increasing_id(), "doc_id", utf8()), rows, schema)


def fit_trees(proposed: DataFrame) -> tuple[GBTClassificationModel | None, dict[int, float]]:
    """Boosted trees and the threshold of each kind, from all candidates: three quarters are for
    the trees, the others for the thresholds."""
    order = F.xxhash64("doc_id", "start", "stop", "kind")
    rows = proposed.select(
        "kind", array_to_vector("features").alias("features"), F.col("standard").cast("double").alias("label"), order.alias("order")
    )
    # Dealt and sorted by their hash, the rows give the same trees in every run.
    for_trees = rows.where(F.pmod("order", F.lit(4)) > 0).repartition("order").sortWithinPartitions("order")
    classes = for_trees.agg(F.min("label"), F.max("label")).first()
    if tuple(classes) != (0.0, 1.0):
        return None, {}
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(for_trees)
    held = model.transform(rows.where(F.pmod("order", F.lit(4)) == 0)).select("kind", "label", vector_to_array("probability")[1].alias("p"))
    return model, {r.kind: r.threshold for r in lowest_thresholds(held).collect()}


def lowest_thresholds(held: DataFrame, precision: float = MIN_PRECISION, least: int = MIN_CALIBRATION_ROWS) -> DataFrame:
    """``lowest_threshold`` of each kind that has one, for any number of rows (kind, label, p).
    Equal probabilities are counted together, then summed up from the highest down."""
    steps = held.groupBy("kind", "p").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right"))
    summed = positions_within_groups(steps, ["kind"], [F.col("p").desc()], sum_cols=["n", "right"])
    n, right = F.col("n_before") + F.col("n"), F.col("right_before") + F.col("right")
    return summed.where((n >= least) & (right >= precision * n)).groupBy("kind").agg(F.min("p").alias("threshold"))


def lowest_threshold(rows: list[tuple[float, float]], precision: float = MIN_PRECISION, least: int = MIN_CALIBRATION_ROWS) -> float | None:
    """Lowest probability from which on the share of true rows is at least ``precision``."""
    best, right, rows = None, 0.0, sorted(rows, reverse=True)
    for n, (p, label) in enumerate(rows, 1):
        right += label
        if n >= least and right >= precision * n and (n == len(rows) or rows[n][0] < p):
            best = p
    return best


def _text_of(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{stop}" for kind, start, stop in sorted(spans))


def without_overlaps(found: list[dict]) -> list[tuple[int, int, int]]:
    """The likeliest spans; those that overlap a likelier one go."""
    taken: list[tuple[int, int, int]] = []
    cluster: list[dict] = []
    end = -1

    def settle():
        kept: list[tuple[int, int, int]] = []
        for s in sorted(cluster, key=lambda s: (-s["p"], s["start"], s["stop"], s["kind"])):
            at = bisect_left(kept, (s["start"],))
            if (at == 0 or kept[at - 1][1] <= s["start"]) and (at == len(kept) or s["stop"] <= kept[at][0]):
                kept.insert(at, (s["start"], s["stop"], s["kind"]))
        return [(kind, a, b) for a, b, kind in kept]

    for s in sorted(found, key=lambda s: s["start"]):
        if s["start"] >= end:
            taken += settle()
            cluster = []
        cluster.append(s)
        end = max(end, s["stop"])
    return taken + settle()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts of standard spans by kind, their digest, and all spans, for every row.

    Spans read ``kind:start:end`` in characters, end exclusive, and are sorted by kind and
    start. Null texts have none. Repeated rows get equal results. Without enough examples to
    learn from, only standard spans are reported.
    """
    found = stored(scan(docs), "candidates")
    scanned = found.where("base is not null").select("row_id", "doc_id", "base")
    each = found.where("base is null").drop("base")
    model, thresholds = fit_trees(each)
    if thresholds:
        scored = model.transform(each.where("not standard").withColumn("features", array_to_vector("features")))
        p = vector_to_array("probability")[1]
        enough = F.coalesce(*[F.when((F.col("kind") == k) & (p >= t), True) for k, t in thresholds.items()], F.lit(False))
        more = scored.where(enough).groupBy("row_id").agg(F.collect_list(F.struct("kind", "start", "stop", p.alias("p"))).alias("more"))
        scanned = scanned.join(more, "row_id", "left")
    else:
        scanned = scanned.withColumn("more", F.lit(None).cast("array<struct<kind:int,start:long,stop:long,p:double>>"))

    def rows(inputs) -> Iterator[tuple]:
        for doc_id, base, more in inputs:
            base = [(s["kind"], s["start"], s["stop"]) for s in base]
            counts = [sum(kind == k for kind, _, _ in base) for k in range(len(KINDS))]
            yield doc_id, *counts, hashlib.sha256(_text_of(base).encode()).hexdigest(), _text_of(base + without_overlaps(more or []))

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_rows(scanned.select("doc_id", "base", "more"), rows, f"doc_id long, {counts}, base_sha256 string, spans string")


def redact(text: str, spans: str, mark: str = "[{}]") -> str:
    """The text with each span replaced by its kind; of overlapping spans, the first to start counts."""
    kept, at = [], 0
    for start, stop, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(",") if s)):
        if start >= at:
            kept += [text[at:start], mark.format(kind)]
        at = max(at, stop)
    return "".join([*kept, text[at:]])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_personal_data(documents(spark, tables_dir))
