"""Weekly series: roll-up, per-series attributes and the gap-free grid.

The roll-up aggregates (org, item, week) with map-side combining, then one row per
series carries its observed weeks as a map of at most the plant's week count. The grid
is produced from that row with ``explode(sequence(...))``, so it is born partitioned by
series and the feature windows that follow need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT, QTY, TS, ForecastConfig


def weekly_demand(week_lines: DataFrame) -> DataFrame:
    """Total quantity per (org, item_code, week_number), no unit conversion."""
    return week_lines.groupBy("org", "item_code", "week_number").agg(F.sum(QTY).alias(QTY))


def _first_line_key():
    # The series' first line: earliest date, then smallest unit, then smallest category.
    return F.struct(F.col(TS), F.col("uom"), F.col("cn_2"))


def series_attributes(week_lines: DataFrame) -> DataFrame:
    """Unit and level-2 category of each series' first line."""
    return (
        week_lines.groupBy("org", "item_code")
        .agg(F.min(_first_line_key()).alias("_first"))
        .select("org", "item_code", F.col("_first.uom").alias("uom"), F.col("_first.cn_2").alias("cn_2"))
    )


def weekly_series(week_lines: DataFrame) -> DataFrame:
    """One row per series: ``weeks`` (map week -> total quantity), ``uom``, ``cn_2`` and the
    plant's ``last_week``, which every line carries."""
    weekly = week_lines.groupBy("org", "item_code", "week_number").agg(
        F.sum(QTY).alias(QTY), F.min(_first_line_key()).alias("_first"), F.max("last_week").alias("last_week")
    )
    return weekly.groupBy("org", "item_code").agg(
        F.map_from_entries(F.collect_list(F.struct("week_number", QTY))).alias("weeks"),
        F.min("_first").alias("_first"),
        F.max("last_week").alias("last_week"),
    ).select(
        "org", "item_code", "weeks", F.col("_first.uom").alias("uom"), F.col("_first.cn_2").alias("cn_2"), "last_week"
    )


def explode_grid(series: DataFrame, config: ForecastConfig = DEFAULT, extra=()) -> DataFrame:
    """Every series from week 1 to W + horizon; weeks without demand, and the future
    weeks, hold 0.0. ``series`` must carry ``weeks``, ``last_week``, ``uom``, ``cn_2``."""
    week = F.explode(F.sequence(F.lit(1), F.col("last_week") + config.horizon)).alias("week_number")
    grid = series.select("org", "item_code", "uom", "cn_2", "weeks", "last_week", *extra, week)
    qty = F.coalesce(F.try_element_at(F.col("weeks"), F.col("week_number")), F.lit(0.0))
    return grid.select(
        "org", "item_code", "week_number", qty.alias(QTY), "uom", "cn_2", "last_week", *extra
    )


def grid_size_by_org(weekly: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Per plant: items, last week W, grid rows items x (W + horizon), observed rows and
    their share of the grid."""
    return (
        weekly.groupBy("org")
        .agg(
            F.count_distinct("item_code").alias("items"),
            F.max("week_number").alias("last_week"),
            F.count(F.lit(1)).alias("observed_rows"),
        )
        .select(
            "org",
            "items",
            "last_week",
            (F.col("items") * (F.col("last_week") + config.horizon)).cast("long").alias("grid_rows"),
            "observed_rows",
        )
        .withColumn("fill_ratio", F.col("observed_rows") / F.col("grid_rows"))
        .select("org", "items", "last_week", "grid_rows", "observed_rows", "fill_ratio")
    )
