"""Order-line streams on made-up lines: loads of several files, re-deliveries and a restart."""

import datetime as dt
from demandcast.streaming import OrderLineStreams
from demandcast.streaming.order_lines import ORDER_LINE_SCHEMA


def _line(item, day, qty, loaded, source):
    return ("P1", item, dt.datetime(2024, 1, day, 9), qty, "a.b.c.d", "made up", "EA", "1", "1", source, loaded)


def _load(spark, folder, *lines):
    """One file for each line, the latest first."""
    spark.createDataFrame(lines, ORDER_LINE_SCHEMA).repartition(len(lines)).write.mode("append").parquet(folder)


def test_lines_come_once_and_days_close_once(spark, tmp_path):
    source, at = str(tmp_path / "source"), dt.datetime
    streams = OrderLineStreams(spark, source, str(tmp_path / "state"))

    def run():
        streams.run_first_arrivals()
        streams.run_series_activity()
        streams.run_daily_totals()

    def closed():
        return sorted((r["day"].day, r["on_time_qty"], r["on_time_lines"]) for r in streams.closed_days().collect())

    _load(
        spark, source,
        _line("A", 1, 5.0, at(2024, 1, 3), "f2"),
        _line("A", 1, 5.0, at(2024, 1, 2), "f1"),
        _line("B", 2, 7.0, at(2024, 1, 3), "f2"),
    )
    run()
    assert closed() == []
    _load(
        spark, source,
        _line("A", 1, 5.0, at(2024, 1, 9), "f3"),  # delivered again
        _line("A", 1, 6.0, at(2024, 1, 9), "f3"),  # late for the first of January
        _line("C", 9, 1.0, at(2024, 1, 9, 12), "f3"),
    )
    run()
    assert closed() == [(1, 5.0, 1)]
    _load(spark, source, _line("B", 2, 8.0, at(2024, 1, 30), "f4"))
    run()
    run()
    assert closed() == [(1, 5.0, 1), (2, 7.0, 1), (9, 1.0, 1)]

    emitted = sorted((r["item_code"], r["recommended_total_qty"], r["first_source_file"]) for r in streams.first_arrivals().collect())
    assert emitted == [("A", 5.0, "f1"), ("A", 6.0, "f3"), ("B", 7.0, "f2"), ("B", 8.0, "f4"), ("C", 1.0, "f3")]
    totals = sorted((r["day"].day, r["on_time_qty"], r["late_lines"]) for r in streams.daily_totals().collect())
    assert totals == [(1, 5.0, 1), (2, 7.0, 1), (9, 1.0, 0)]
    activity = {r["item_code"]: (r["lines"], r["last_arrival"]) for r in streams.series_activity().collect()}
    assert activity["A"] == (2, at(2024, 1, 9)) and activity["B"] == (2, at(2024, 1, 30))


def test_state_is_kept_on_disk(spark, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    _load(spark, str(tmp_path / "source"), _line("A", 1, 5.0, dt.datetime(2024, 1, 2), "f1"))
    streams = OrderLineStreams(spark, str(tmp_path / "source"), str(tmp_path / "state"))
    streams.run_first_arrivals()
    progress = (tmp_path / "state" / "_ckpt" / "first" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in progress and spark.conf.get(setting) == before
