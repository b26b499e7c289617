"""Publishing jobs over the logged forecast report."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.forecast_log import LOG_COLUMNS
from demandcast.session import new_work_dir
from demandcast.sinks.csv_report import read_report_csv, write_report_csv
from demandcast.sinks.sql_table import write_text_table
from demandcast.sources import read_forecast_log


def latest_report(log: DataFrame) -> DataFrame:
    """The rows of the latest run (greatest run_date), repeats kept."""
    latest = log.select(F.max("run_date")).scalar()
    return log.filter(F.col("run_date") == latest).select(*LOG_COLUMNS)


def export_forecast_csv(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Writes the latest logged report as CSV into ``forecast_<run time>`` and returns
    the files read back, all columns as text."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    root = root or new_work_dir(spark, "reports")
    folder = write_report_csv(latest_report(read_forecast_log(spark, tables_dir)), root, run_ts)
    return read_report_csv(spark, folder, LOG_COLUMNS)


def publish_forecast_table(spark: SparkSession, tables_dir: str, table: str | None = None, location: str | None = None) -> DataFrame:
    """Writes the latest logged report into a missing text table, appends it again and
    returns the table: every report row twice."""
    table = table or f"forecast_table_{uuid.uuid4().hex[:8]}"
    location = location or new_work_dir(spark, "tables") + f"/{table}"
    stored = new_work_dir(spark, "report")
    latest_report(read_forecast_log(spark, tables_dir)).write.parquet(stored)
    rep = spark.read.parquet(stored)
    write_text_table(spark, rep, table, location, mode="append")
    write_text_table(spark, rep, table, location, mode="append")
    return spark.table(table)
