"""Stored results after stops, and text that must read back unchanged."""

import datetime as dt
from demandcast.sinks.current import merge_current_forecasts, read_current

HEADER = "org,item_code,collection_date,recommended_total_qty,category_name,description,uom,run_period,run_no"
LOG = "run_date string, org string, item_code string, week_number string, start_week_date string, recommended_total_qty string"


def _object(name, text):
    return f"landing/orders/{name}.csv", len(text), dt.datetime(2024, 1, 1), text


def _objects(spark, *rows):
    return spark.createDataFrame(rows, "object_name string, size_bytes long, last_modified timestamp_ntz, body string")


def test_current_forecasts_survive_a_stopped_merge(spark, tmp_path):
    def run(day, item):
        return spark.createDataFrame([(f"2024-01-0{day} 00:00:00", "P", item, "5", "2024-02-05", "1.0")], LOG)

    merge_current_forecasts(spark, str(tmp_path), run(1, "A"))
    merge_current_forecasts(spark, str(tmp_path), run(2, "B"))
    (tmp_path / "v-000000003").mkdir()  # a version that never got its data
    assert {r.item_code for r in read_current(spark, str(tmp_path)).collect()} == {"A", "B"}
    merge_current_forecasts(spark, str(tmp_path), run(3, "C"))
    assert {r.item_code for r in read_current(spark, str(tmp_path)).collect()} == {"A", "B", "C"}
