"""Steps that hold no more rows in memory than they have to."""

import random

from demandcast.config import DATA_COLUMNS
from demandcast.operators.dedupe import dedupe_lines
from demandcast.operators.similar_items import similar_sets
from demandcast.sources import read_order_lines


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lines_are_dealt_out_before_repeats_are_sought(spark, tiny, capsys):
    lines = read_order_lines(spark, tiny)
    found = dedupe_lines(lines)
    plan = plan_of(found, capsys)
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.partition("Exchange")[2]
    assert found.count() == lines.groupBy(*DATA_COLUMNS).count().count()


def test_not_a_number_and_both_zeros_meet(spark):
    row = ("P", None, None, "c", "d", "u", "r", "1")
    values = [float("nan"), -float("nan"), 0.0, -0.0, None, None]
    types = "org string, item_code string, collection_date timestamp_ntz, recommended_total_qty double, category_name string"
    lines = spark.createDataFrame(
        [(*row[:3], v, *row[3:]) for v in values], f"{types}, description string, uom string, run_period string, run_no string"
    )
    assert dedupe_lines(lines).count() == 3


def test_similar_sets_equal_direct_comparison(spark, capsys):
    rng = random.Random(5)
    words = {tuple(sorted(rng.sample("abcdefghij", rng.randrange(1, 10)))) for _ in range(150)}
    sets = {f"s{i:03d}": set(w) for i, w in enumerate(sorted(words))}
    found = similar_sets(spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id string, words array<string>"))
    expected = {
        (a, b, len(x & y) / len(x | y)) for a, x in sets.items() for b, y in sets.items() if a < b and 100 * len(x & y) >= 80 * len(x | y)
    }
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    # Pairs are judged where they are found by a word, not gathered first.
    last_join = next(step for step in plan_of(found, capsys).splitlines() if "Join" in step)
    assert "Join [word#" in last_join
