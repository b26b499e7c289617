"""Readers of the stored Parquet tables.

Tables live as ``<tables_dir>/<name>.parquet``. Readers only declare the scan; column
pruning and filter push-down are left to Catalyst, so a query touching two columns reads
two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.config import DATA_COLUMNS, LOAD_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines: the nine data columns plus ``source_file`` and ``ingested_at``."""
    df = read_table(spark, tables_dir, "order_lines")
    missing = [c for c in DATA_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"order_lines lacks required columns: {missing}")
    return df.select(*DATA_COLUMNS, *[c for c in LOAD_COLUMNS if c in df.columns])


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing objects: ``object_name``, ``size_bytes``, ``last_modified``, ``body``."""
    return read_table(spark, tables_dir, "landing_files")


def read_forecast_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text forecast sink: six string columns."""
    return read_table(spark, tables_dir, "forecast_log")
