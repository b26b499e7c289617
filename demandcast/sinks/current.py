"""The current-forecast table: one row per plant, item and target week, newer runs
replacing older ones. Each merge writes a new numbered version; the latest complete one is
the table, so a stopped merge leaves the previous version in force and a re-run gives the
same table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.forecast_log import current_forecasts
from demandcast.session import finished_folders

_KEY = ("org", "item_code", "start_week_date")


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    return finished_folders(spark, f"{table_dir.rstrip('/')}/v-*")


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest complete version, or None before the first merge."""
    versions = _versions(spark, table_dir)
    return spark.read.parquet(versions[-1]) if versions else None


def merge_current_forecasts(spark: SparkSession, table_dir: str, log_batch: DataFrame) -> DataFrame:
    """Upsert a batch of logged forecast rows into the table at ``table_dir``.

    The batch is reduced to its newest row per key, unioned with the stored table and
    reduced again with the same rule (latest run, then greatest quantity, nulls last),
    which is associative and commutative: batches merge in any order to one result.
    """
    incoming = current_forecasts(log_batch)
    existing = read_current(spark, table_dir)
    merged = incoming if existing is None else existing.unionByName(incoming)
    best = F.max(F.struct(F.col("run_date"), F.col("recommended_total_qty").isNotNull(), F.col("recommended_total_qty"), F.col("week_number")))
    out = merged.groupBy(*_KEY).agg(best.alias("_b")).select(
        *_KEY,
        F.col("_b.week_number").alias("week_number"),
        F.col("_b.run_date").alias("run_date"),
        F.col("_b.recommended_total_qty").alias("recommended_total_qty"),
    )
    versions = _versions(spark, table_dir)
    number = int(versions[-1].rpartition("-")[2]) + 1 if versions else 1
    path = f"{table_dir.rstrip('/')}/v-{number:09d}"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
