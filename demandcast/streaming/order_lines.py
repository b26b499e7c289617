"""Streaming views of order lines."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from demandcast.config import DATA_COLUMNS, QTY, TS
from demandcast.functions import clean_code, is_positive_qty, iso_week_monday
from demandcast.session import finished_folders, path_exists

ORDER_LINE_SCHEMA = StructType(
    [
        StructField(c, {TS: TimestampNTZType(), QTY: DoubleType()}.get(c, StringType()))
        for c in DATA_COLUMNS
    ]
    + [StructField("source_file", StringType()), StructField("ingested_at", TimestampNTZType())]
)

FIRST_SCHEMA = StructType(
    [f for f in ORDER_LINE_SCHEMA.fields if f.name in DATA_COLUMNS]
    + [StructField("first_ingested_at", TimestampNTZType()), StructField("first_source_file", StringType())]
)

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Order lines arriving as Parquet files under ``source`` (a folder or glob). A
    micro-batch takes every file there is, so the files of one load are never split."""
    return spark.readStream.schema(ORDER_LINE_SCHEMA).parquet(source)


def new_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line once, in the micro-batch that first holds it, with its earliest
    (ingested_at, source_file) there. The state store holds one small row per line."""
    first = F.min(F.struct(F.col("ingested_at"), F.col("source_file")))
    # In a stream, current_timestamp() is the start of the micro-batch: a line is new if the
    # earliest batch that its state remembers is this one.
    seen = lines.withColumn("_batch_time", F.current_timestamp()).groupBy(*DATA_COLUMNS)
    return (
        seen.agg(first.alias("_f"), F.min("_batch_time").alias("_first_batch"))
        .filter(F.col("_first_batch") == F.current_timestamp())
        .select(
            *DATA_COLUMNS,
            F.col("_f.ingested_at").alias("first_ingested_at"),
            F.col("_f.source_file").alias("first_source_file"),
        )
    )


def _batch_writer(out_dir: str):
    def write(df: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/batch={batch_id}"
        # A batch replayed after a stop has the same rows; views may have read them already.
        if not path_exists(df.sparkSession, f"{target}/_SUCCESS"):
            df.write.mode("overwrite").parquet(target)

    return write


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB, as it holds every line there ever was.
    Spark's default store keeps it all in the executors' memory."""
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _run(df: DataFrame, out_dir: str, checkpoint: str, mode: str) -> None:
    with _state_on_disk(df.sparkSession):
        query = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(_batch_writer(out_dir))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def _latest(spark: SparkSession, out_dir: str, keys, values) -> DataFrame:
    """Per key, the values written by the latest micro-batch (update-mode output holds
    the full current aggregate of every key it touched)."""
    stored = spark.read.parquet(out_dir)
    latest = F.max(F.struct(F.col("batch"), *[F.col(v) for v in values]))
    return stored.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


def _positive(lines: DataFrame) -> DataFrame:
    return lines.filter(
        is_positive_qty(QTY) & F.col("org").isNotNull() & F.col("item_code").isNotNull() & F.col(TS).isNotNull()
    )


def on_time(first_ingested_at: Column, day: Column, days: int = 8) -> Column:
    """Arrived before midnight at the start of ``day`` + ``days``."""
    return first_ingested_at < F.date_add(day, days).cast("timestamp_ntz")


class OrderLineStreams:
    """The order-line streams of one source folder, with their state under ``state_dir``.

    Loads arrive in the order of their load times, each with all its files at once; the
    files of a load may be in any order. Run ``run_first_arrivals`` first; the views read
    its output as a stream. Each ``run_*`` processes everything available and returns;
    calling it again later continues from the saved progress.
    """

    def __init__(self, spark: SparkSession, source: str, state_dir: str):
        self.spark = spark
        self.source = source
        self.state = state_dir.rstrip("/")

    # Distinct lines with their first arrival.
    def run_first_arrivals(self) -> None:
        lines = read_line_stream(self.spark, self.source)
        _run(new_lines(lines), f"{self.state}/first", f"{self.state}/_ckpt/first", "update")

    def first_arrivals(self) -> DataFrame:
        """One row per distinct line with its first arrival, as emitted."""
        return self.spark.read.schema(FIRST_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.state}/first")

    def _distinct_lines(self) -> DataFrame:
        stream = self.spark.readStream.schema(FIRST_SCHEMA)
        return stream.option("recursiveFileLookup", "true").parquet(f"{self.state}/first")

    # Continuous views.
    def run_calendar_week_demand(self) -> None:
        lines = _positive(self._distinct_lines())
        agg = lines.groupBy(
            "org", clean_code("item_code").alias("item_code"), iso_week_monday(TS).alias("week_start")
        ).agg(F.sum(QTY).alias("total_qty"), F.count(F.lit(1)).alias("lines"))
        _run(agg, f"{self.state}/calendar_week", f"{self.state}/_ckpt/calendar_week", "update")

    def calendar_week_demand(self) -> DataFrame:
        return _latest(self.spark, f"{self.state}/calendar_week", ["org", "item_code", "week_start"], ["total_qty", "lines"])

    def run_series_activity(self) -> None:
        lines = _positive(self._distinct_lines())
        agg = lines.groupBy("org", "item_code").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(QTY).alias("total_qty"),
            F.min(TS).alias("first_date"),
            F.max(TS).alias("last_date"),
            F.max("first_ingested_at").alias("last_arrival"),
        )
        _run(agg, f"{self.state}/series_activity", f"{self.state}/_ckpt/series_activity", "update")

    def series_activity(self) -> DataFrame:
        return _latest(
            self.spark,
            f"{self.state}/series_activity",
            ["org", "item_code"],
            ["lines", "total_qty", "first_date", "last_date", "last_arrival"],
        )

    def run_daily_totals(self, close_after_days: int = 8) -> None:
        lines = _positive(self._distinct_lines()).withColumn("day", F.to_date(TS))
        timely = on_time(F.col("first_ingested_at"), F.col("day"), close_after_days)
        agg = lines.groupBy("org", "day").agg(
            F.coalesce(F.sum(F.when(timely, F.col(QTY))), F.lit(0.0)).alias("on_time_qty"),
            F.count_if(timely).alias("on_time_lines"),
            F.count_if(~timely).alias("late_lines"),
            F.max("first_ingested_at").alias("last_arrival"),
        )
        _run(agg, f"{self.state}/daily", f"{self.state}/_ckpt/daily", "update")
        self._emit_closed_days(close_after_days)

    def _emit_closed_days(self, close_after_days: int) -> None:
        """Append the on-time totals of days that closed since the last call. The clock is the
        latest first arrival; a line that comes later can't be on time for those days."""
        totals = self._running_days()
        clock = totals.agg(F.max("last_arrival").alias("clock"))
        totals = totals.select("org", "day", "on_time_qty", "on_time_lines")
        closed = totals.join(F.broadcast(clock), ~on_time(F.col("clock"), F.col("day"), close_after_days)).drop("clock")
        emitted = self.closed_days()
        if emitted is not None:
            closed = closed.join(emitted.select("org", "day"), ["org", "day"], "left_anti")
        closed.write.parquet(f"{self.state}/closed/run-{uuid.uuid4().hex[:12]}")

    def closed_days(self) -> DataFrame | None:
        """On-time totals of every closed day, each emitted once and final; None before the
        first run. A day whose lines all came late appears once its first line is there."""
        runs = finished_folders(self.spark, f"{self.state}/closed/run-*")
        return self.spark.read.parquet(*runs) if runs else None

    def _running_days(self) -> DataFrame:
        values = ["on_time_qty", "on_time_lines", "late_lines", "last_arrival"]
        return _latest(self.spark, f"{self.state}/daily", ["org", "day"], values)

    def daily_totals(self) -> DataFrame:
        """Per plant and day, open days included: on-time quantity and lines, and lines that
        came after the day closed (they never change the on-time figures)."""
        return self._running_days().drop("last_arrival")
