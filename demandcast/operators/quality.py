"""Checks and reports on raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DATA_COLUMNS, QTY, TS
from demandcast.functions import is_blank, iso_week_monday, valid_number, whole_hours_between

LATE_AFTER_DAYS = 7


def _is_late():
    """Loaded more than seven days after the collection time."""
    return F.col("ingested_at") > F.col(TS) + F.make_dt_interval(F.lit(LATE_AFTER_DAYS))


def validation_reason(lines: DataFrame) -> DataFrame:
    """Every row with ``reason``: the first rule it breaks, or null when it passes."""
    reason = (
        F.when(is_blank("org"), "null_org")
        .when(is_blank("item_code"), "null_item")
        .when(F.col(TS).isNull(), "null_date")
        .when(~valid_number(QTY), "bad_qty")
    )
    return lines.select("*", reason.alias("reason"))


def data_quality_summary(lines: DataFrame) -> DataFrame:
    """Per plant (a null plant is its own group): rows, repeated rows and defect counts.

    Rows are first grouped on the nine data columns (copies and late copies counted),
    so every defect flag is evaluated once per distinct line.
    """
    grouped = lines.groupBy(*DATA_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(_is_late()).alias("_late")
    )
    q = F.col(QTY)

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    parts = F.size(F.split(F.col("category_name"), "[.]", -1))
    return grouped.groupBy("org").agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        rows_where(F.col("item_code").isNull()).alias("null_item"),
        rows_where(F.col(TS).isNull()).alias("null_date"),
        rows_where(q.isNull()).alias("null_qty"),
        rows_where(F.isnan(q)).alias("nan_qty"),
        rows_where(q <= 0).alias("nonpositive_qty"),
        rows_where(F.col("category_name").isNotNull() & (parts < 4)).alias("short_category"),
        rows_where(F.col("category_name").isNull()).alias("null_category"),
        F.sum("_late").cast("long").alias("late_rows"),
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per plant and ISO collection week: lines, lines loaded more than seven days after
    their collection time, the largest delay in whole hours and the late share."""
    dated = lines.filter(F.col(TS).isNotNull()).select(
        "org",
        iso_week_monday(TS).alias("week_start"),
        _is_late().alias("_late"),
        whole_hours_between(TS, "ingested_at").alias("_hours"),
    )
    out = dated.groupBy("org", "week_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_late").alias("late_lines"),
        F.max("_hours").alias("max_lateness_hours"),
    )
    return out.withColumn("late_share", F.col("late_lines") / F.col("lines"))
