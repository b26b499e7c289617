"""Line identity: de-duplication and reports on repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DATA_COLUMNS


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line over the nine data columns.

    Nulls equal nulls and NaN equals NaN (Spark normalises floating-point keys in
    grouping); text compares exactly. Lines are dealt out before they are compared: most
    are distinct, and a task that reads a large part of a compressed file would hold all of
    its lines in memory to find the few repeats in it.
    """
    return lines.select(*DATA_COLUMNS).repartition(*DATA_COLUMNS).distinct()


def duplicate_load_report(lines: DataFrame) -> DataFrame:
    """Lines loaded more than once: copies, distinct extracts and load period."""
    return (
        lines.groupBy(*DATA_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .filter(F.col("copies") > 1)
    )


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per distinct line with its first arrival: the earliest ``ingested_at`` and,
    among rows loaded at that time, the smallest ``source_file``."""
    first = F.min(F.struct(F.col("ingested_at"), F.col("source_file")))
    return (
        lines.groupBy(*DATA_COLUMNS)
        .agg(first.alias("_first"))
        .select(
            *DATA_COLUMNS,
            F.col("_first.ingested_at").alias("first_ingested_at"),
            F.col("_first.source_file").alias("first_source_file"),
        )
    )
