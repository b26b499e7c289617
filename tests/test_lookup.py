"""Rows of a large plant stay spread over tasks when per-plant values join them."""

import re
from datetime import datetime

from demandcast.config import HISTORICAL
from demandcast.ml import prep
from demandcast.operators.lookup import lookup_table


def test_dominant_plant_is_scaled_in_several_tasks(spark):
    rows = spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 20 = 0, 'small', 'large') org", "cast(id % 100 + 1 as int) week_number", "cast(id as double) amount"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        train = prep.training_rows(rows, HISTORICAL)
        scaled = prep.apply_scaler(train, prep.scaler_stats_wide(train, ["amount"]), ["amount"])
        plan = scaled._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(org", plan)
        sizes = scaled.where("org = 'large'").rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(sizes) < sum(sizes) / 4


def test_long_lookup_table_is_not_broadcast(spark):
    rows = spark.range(100).withColumnRenamed("id", "k")
    assert "hint" not in lookup_table(rows, 99)._jdf.queryExecution().logical().toString().lower()
    assert "hint" in lookup_table(rows, 100)._jdf.queryExecution().logical().toString().lower()
