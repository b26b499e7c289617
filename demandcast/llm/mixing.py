"""Mixing sources to target weights by weighted sampling without replacement.

Sizes are counted in words. A source's target is first met with complete passes over its
documents; the rest is sampled. Every document gets an exponential random key whose rate is
its quality weight, and documents are taken in the order of their keys until the budget is
full (Efraimidis and Spirakis). A source may hold any share of the rows: running sums are
taken over slices of the key range first, and only the slice where the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.texts import documents, stored

WEIGHTS = (3.0, 1.0, 2.0)  # by source in name order, repeating
SHARE = 1.5
MAX_PASSES = 2
SEED = 17
SLICES = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def prose_weight(size: Column, text: str = "text") -> Column:
    """Sampling weight: texts whose words are as long as words are count four times the others."""
    return F.when(F.length(text).between(3 * size, 12 * size), 1.0).otherwise(0.25)


def _sampling_columns(docs: DataFrame, source: str, seed: int) -> list[Column]:
    """source, size, key and slice; all follow from the row, so that any later step finds them again."""
    size = word_count()
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    key = -F.log(uniform) / prose_weight(size)
    return [F.col(source).alias("source"), size.alias("size"), key.alias("key"), F.floor(key / (key + 1) * SLICES).alias("slice")]


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    Sources share ``share`` times all words by weight, none gets more than MAX_PASSES times
    its own words, and what is cut off goes to the others by weight. Sources in the order of
    cap by weight are at their cap up to the one from which the others can take all the rest.
    """
    by_name = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    by_need = Window.partitionBy().orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_need.rowsBetween(0, Window.unboundedFollowing)
    number = (F.row_number().over(by_name) - 1) % len(weights)
    capped = F.col("capped")
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(MAX_PASSES))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
        .withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
        .withColumn("left", F.col("total") - F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).over(everything))
        .withColumn("open", F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).over(everything))
        .select("source", "source_size", F.when(capped, F.col("cap")).otherwise(F.col("left") * F.col("weight") / F.col("open")).alias("target"))
    )


def sampling_plan(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source: its target, complete passes, and the slice and key up to which
    documents are taken once more. ``rows`` has doc_id, source, size, key and slice."""
    slices = stored(rows.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slices")
    sources = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share)
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    sources = sources.withColumn("passes", passes).withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    named = before.withColumnRenamed("source", "of")
    plan = stored(
        sources.join(named, F.col("source").eqNullSafe(F.col("of")) & (F.col("before") <= F.col("budget")), "left")
        .groupBy("source", "source_size", "target", "passes", "budget")
        .agg(F.max("slice").alias("last_slice"), F.max("before").alias("before")),
        "plan",
    )
    # Inside the last slice, a document is taken if its middle word is within the budget.
    ends = plan.select(F.col("source").alias("of"), "last_slice", "before", "budget")
    order = Window.partitionBy("source", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("size") / 2
    cuts = (
        rows.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last_slice")))
        .withColumn("middle", middle)
        .where("middle <= budget")
        .groupBy(F.col("source").alias("of"))
        .agg(F.max(F.struct("key", "doc_id")).alias("last"))
    )
    ended = plan.join(cuts, plan["source"].eqNullSafe(cuts["of"]), "left").select(
        F.col("source").alias("of_source"), "source_size", "target", "passes", "last_slice", "last"
    )
    # Stored, its size is known before it is joined, and documents aren't shuffled by source
    # unless there are too many sources to broadcast.
    return stored(ended, "ended-plan")


def _copies() -> Column:
    once_more = (F.col("slice") < F.col("last_slice")) | (
        (F.col("slice") == F.col("last_slice")) & F.coalesce(F.struct("key", "doc_id") <= F.col("last"), F.lit(False))
    )
    return F.col("passes") + F.when(once_more, 1).otherwise(0)


def mixture(docs: DataFrame, source: str = "source", weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """Words of every document, and how many of them the mix takes.

    Documents without a source form the last source. Null and blank texts have no words.
    Rows that repeat a doc_id share its key and are taken together. An empty table gives an
    empty result, and reruns with the same seed give the same one.
    """
    rows = stored(docs.select("doc_id", *_sampling_columns(docs, source, seed)), "sizes")
    plan = sampling_plan(rows, weights, share)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", (_copies() * F.col("size")).alias("taken")
    )


def take_mixture(docs: DataFrame, source: str = "source", weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    columns = _sampling_columns(docs, source, seed)
    plan = sampling_plan(stored(docs.select("doc_id", *columns), "sizes"), weights, share)
    kept = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), *columns)
    return (
        kept.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies().cast("int"))))
        .select("doc.*")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixture(documents(spark, tables_dir))
