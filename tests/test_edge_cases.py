"""Small handmade inputs for the rules that the stored tables exercise only loosely:
eligibility boundaries, attribute repair, 168-hour weeks, historical features, the
training range and scaler, the recursion feedback, the sinks and the distributed rank.
All plant and item codes here are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from demandcast.config import DEFAULT, HISTORICAL, QTY
from demandcast.ml import prep as mlprep
from demandcast.operators import calendar as cal
from demandcast.operators import features as feat
from demandcast.operators import repair, series
from demandcast.operators.eligibility import Eligibility
from demandcast.operators.ordered import positions_within_groups
from demandcast.plans.preparation import Preparation
from demandcast.sources import read_order_lines

LINE_SCHEMA = (
    "org string, item_code string, collection_date timestamp_ntz, recommended_total_qty double, "
    "category_name string, description string, uom string, run_period string, run_no string, "
    "source_file string, ingested_at timestamp_ntz"
)


def T(s):
    return dt.datetime.fromisoformat(s)


def lines(spark, rows):
    full = []
    for i, r in enumerate(rows):
        org, item, ts, qty = r[:4]
        rest = dict(category="A.B.C.D", description="d", uom="EA", run_no=f"R{i}")
        rest.update(r[4] if len(r) > 4 else {})
        full.append((org, item, T(ts), float(qty), rest["category"], rest["description"], rest["uom"], "2024-05",
                     rest["run_no"], "f.csv", T(ts)))
    return spark.createDataFrame(full, LINE_SCHEMA)


def test_eligibility_boundaries(spark):
    rows = [("P1", "ZERO", "2024-05-31 10:00:00", 0)]
    edge = [("P1", "EDGE", "2020-03-01 00:00:00", 1)] + [("P1", "EDGE", f"2023-06-{d:02d} 12:00:00", 1) for d in range(1, 10)]
    rows += edge + [("P1", "EDGE", "2024-02-29 10:00:00", 1)]
    rows += [(o, "STALE", t, q) for o, _, t, q in edge] + [("P1", "STALE", "2024-02-29 09:59:59", 1)]
    rows += [("P1", "RARE", f"2024-05-0{d} 08:00:00", 1) for d in range(1, 10)]
    rows += [("P1", "SAMEDAY", "2024-05-01 08:00:00", 1)] * 10
    rows += [("P1", "DUP", "2024-05-01 08:00:00", 1, {"run_no": "SAME"})] * 10
    rows += [("P2", "EDGE", "2024-05-01 08:00:00", 1)]
    rows += [(None, "X", "2024-05-01 08:00:00", 1)] * 10
    e = Eligibility(lines(spark, rows))
    got = {}
    for r in e.eligible.collect():
        got[(r["org"], r["item_code"])] = got.get((r["org"], r["item_code"]), 0) + 1
    assert got == {("P1", "EDGE"): 11, ("P1", "SAMEDAY"): 10}


def test_attribute_repair_copies_latest_line(spark):
    rows = [
        ("P1", "A", "2024-01-01 00:00:00", 1, {"category": "X.OLD.Y.x", "description": "bolt"}),
        ("P2", "A", "2024-02-01 00:00:00", 1, {"category": "X.NEW.Y.x", "description": None}),
        ("P1", "B", "2024-01-01 00:00:00", 1, {"category": "X.K.Y.y", "description": "nut"}),
        ("P1", "B", "2024-02-01 00:00:00", 1, {"category": "X.K.Y.y", "description": None}),
    ]
    df = repair.with_category_levels(lines(spark, rows))
    out = {(r["org"], r["item_code"], r["description"] or "-"): (r["cn_2"], r["cn_4"]) for r in repair.repair_attributes(df).collect()}
    assert out == {
        ("P1", "A", "-"): ("NEW", "x"),
        ("P2", "A", "-"): ("NEW", "x"),
        ("P1", "B", "nut"): ("K", "y"),
        ("P1", "B", "-"): ("K", "y"),
    }
    conflicts = [r["item_code"] for r in repair.attribute_conflicts(df).collect()]
    assert conflicts == ["A"]


def test_weeks_are_168_hour_blocks_and_grid_is_gap_free(spark):
    rows = [
        ("P1", "A", "2024-01-01 10:00:00", 1),
        ("P1", "A", "2024-01-08 09:00:00", 2),
        ("P1", "A", "2024-01-08 10:00:00", 4),
        ("P1", "B", "2024-01-29 10:00:00", 8),
    ]
    raw = repair.with_category_levels(lines(spark, rows))
    calendar = cal.org_calendar(raw)
    week_lines = cal.assign_week_numbers(raw, raw.select("org", "item_code").distinct().join(calendar, "org"))
    assert sorted(r["week_number"] for r in week_lines.collect()) == [1, 1, 2, 5]
    s = series.weekly_series(week_lines)
    grid = series.explode_grid(s, DEFAULT).collect()
    assert len(grid) == 18
    by_item = {}
    for r in sorted(grid, key=lambda r: (r["item_code"], r["week_number"])):
        by_item.setdefault(r["item_code"], []).append(r[QTY])
    assert by_item == {"A": [3, 4, 0, 0, 0, 0, 0, 0, 0], "B": [0, 0, 0, 0, 8, 0, 0, 0, 0]}
    keys = spark.createDataFrame([("P1", w) for w in range(6, 10)], "org string, week_number int")
    starts = sorted((r["week_number"], r["start_week_date"]) for r in cal.week_start_dates(keys, calendar).collect())
    assert [d.isoformat() for _, d in starts] == ["2024-02-05", "2024-02-12", "2024-02-19", "2024-02-26"]


A = [10, 0, 5, 20, 0, 0, 8, 4]
B = [0, 0, 6, 0, 3, 0, 0, 9]


def _series(spark, values, org="P1", uom="EA", cn2="K"):
    rows = [(org, item, {w + 1: float(q) for w, q in enumerate(qs) if q != 0}, uom, cn2, len(qs)) for item, qs in values.items()]
    return spark.createDataFrame(rows, "org string, item_code string, weeks map<int,double>, uom string, cn_2 string, last_week int")


def _features(spark, config):
    return feat.feature_table(_series(spark, {"A": A, "B": B}), config)


def _column(rows, item, name):
    return [r[name] for r in sorted(rows, key=lambda r: r["week_number"]) if r["item_code"] == item]


def test_historical_features(spark):
    rows = _features(spark, HISTORICAL).collect()
    assert _column(rows, "A", "lag_1") == [0, 10, 0, 5, 20, 0, 0, 8, 4, 0, 0, 0]
    assert _column(rows, "A", "rolling_avg_2") == [0, 5, 2.5, 12.5, 10, 0, 4, 6, 2, 0, 0, 0]
    assert _column(rows, "A", "rolling_avg_8") == [0] * 7 + [5.875, 4.625, 4.625, 4, 1.5]
    assert _column(rows, "A", "rolling_pct_change_2") == [0, 0, -0.5, 1, -1, -1, 1, 1, -1, -1, 0, 0]
    assert _column(rows, "B", "rolling_avg_8") == [1.5] * 7 + [2.25, 2.25, 2.25, 1.5, 1.5]
    assert _column(rows, "B", "is_live") == [0, 0] + [1] * 10
    for r in rows:
        assert math.isclose(r["week_sin"], math.sin(2 * math.pi * r["week_number"] / 52), abs_tol=1e-12)
        if r["week_number"] >= 2:
            assert math.isclose(r[QTY], 2 * r["rolling_avg_2"] - r["lag_1"], abs_tol=1e-9)


def test_lags_need_nothing_stored(spark, tiny, monkeypatch):
    from pyspark.sql import DataFrame

    from demandcast.plans import preparation

    def refuse(*args, **kwargs):
        raise AssertionError("stored")

    monkeypatch.setattr(DataFrame, "checkpoint", refuse)
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    assert preparation.lag_features(spark, tiny).columns[3:] == [QTY, "lag_1", "lag_2", "lag_4", "lag_8"]


def test_causal_features_never_read_the_current_week(spark):
    base = _features(spark, DEFAULT).collect()
    changed = list(A)
    changed[4] = 99.0
    s = _series(spark, {"A": changed, "B": B})
    other = feat.feature_table(s, DEFAULT).collect()
    names = feat.feature_names(DEFAULT)
    for r, o in zip(sorted(base, key=lambda r: (r["item_code"], r["week_number"])), sorted(other, key=lambda r: (r["item_code"], r["week_number"]))):
        if r["week_number"] <= 5:
            assert [r[n] for n in names] == [o[n] for n in names]
    assert _column(base, "B", "is_live") == [0, 0, 0] + [1] * 9
    assert _column(base, "A", "rolling_avg_2")[:4] == [0, 0, 5, 2.5]


def test_training_range_and_scaler(spark):
    feats = _features(spark, HISTORICAL)
    weeks = sorted({r["week_number"] for r in mlprep.training_rows(feats, HISTORICAL).collect()})
    assert weeks == list(range(1, 9))
    assert sorted({r["week_number"] for r in mlprep.training_rows(feats, HISTORICAL, 3).collect()}) == [6, 7, 8]
    assert sorted({r["week_number"] for r in mlprep.training_rows(feats, HISTORICAL, 99).collect()}) == list(range(1, 9))
    df = spark.createDataFrame([("P1", 1.0, 5.0), ("P1", 3.0, 5.0)], "org string, x double, y double")
    wide = mlprep.scaler_stats_wide(df, ("x", "y"))
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in mlprep.scaler_stats_long(wide, ("x", "y")).collect()}
    assert stats == {"x": (2.0, 1.0), "y": (5.0, 1.0)}
    later = spark.createDataFrame([("P1", 1.0, 7.0), ("P1", 3.0, 7.0)], "org string, x double, y double")
    scaled = mlprep.apply_scaler(later, wide, ("x", "y"), keep_week=False).collect()
    assert sorted(r["x"] for r in scaled) == [-1.0, 1.0] and {r["y"] for r in scaled} == {2.0}


def test_positions_within_groups_match_a_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["g1", "g2", None, "g3"]), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = positions_within_groups(df, ["g"], [F_desc("v"), "id"], sum_cols=["v"], partitions=7).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        running = 0
        for pos, r in enumerate(members):
            expected[r[2]] = (pos, running)
            running += r[1]
    assert {r["id"]: (r["position"], r["v_before"]) for r in got} == expected


def F_desc(name):
    from pyspark.sql import functions as F

    return F.col(name).desc()


def test_repeats_are_removed_once_for_jobs_that_read_the_lines_often(spark, tiny):
    prep = Preparation(read_order_lines(spark, tiny))
    expected = sorted(map(tuple, prep.eligible.select("org", "item_code", "run_no").collect()))
    prep.freeze()
    assert all("/positive-lines-" in f for f in prep.eligibility.positive.inputFiles())
    assert sorted(map(tuple, prep.eligible.select("org", "item_code", "run_no").collect())) == expected
