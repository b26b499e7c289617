"""Report jobs against their DuckDB statements."""

import pytest

from demandcast.plans import reports as R
from demandcast.plans import reports_sql as S
from tests.compare import assert_same_rows, duck

CASES = [
    ("weekly_demand_by_category", S.WEEKLY_DEMAND_BY_CATEGORY),
    ("top_items_per_org", S.TOP_ITEMS_PER_ORG),
    ("abc_classes", S.ABC_CLASSES),
    ("demand_intermittency_classes", S.DEMAND_INTERMITTENCY_CLASSES),
    ("demand_outliers", S.DEMAND_OUTLIERS),
    ("year_over_year_change", S.YEAR_OVER_YEAR_CHANGE),
    ("series_history_summary", S.SERIES_HISTORY_SUMMARY),
    ("series_lifecycle_status", S.SERIES_LIFECYCLE_STATUS),
    ("seasonal_profile", S.SEASONAL_PROFILE),
    ("item_plant_coverage", S.ITEM_PLANT_COVERAGE),
    ("approx_frequent_items", S.APPROX_FREQUENT_ITEMS),
    ("item_code_variants", S.ITEM_CODE_VARIANTS),
    ("uom_conflicts", S.UOM_CONFLICTS),
    ("data_quality_summary", S.DATA_QUALITY_SUMMARY),
    ("late_arrival_report", S.LATE_ARRIVAL_REPORT),
    ("duplicate_load_report", S.DUPLICATE_LOAD_REPORT),
    ("forecast_run_summary", S.FORECAST_RUN_SUMMARY),
    ("forecast_revisions", S.FORECAST_REVISIONS),
    ("upsert_current_forecasts", S.UPSERT_CURRENT_FORECASTS),
    ("forecast_accuracy_vs_actuals", S.FORECAST_ACCURACY_VS_ACTUALS),
    ("forecast_intervals", S.FORECAST_INTERVALS),
    ("compare_configurations", S.COMPARE_CONFIGURATIONS),
    ("typed_forecast_log", S.TYPED_FORECAST_LOG),
    ("orders_vs_forecast_in_force", S.ORDERS_VS_FORECAST_IN_FORCE),
    ("similar_item_descriptions", S.SIMILAR_ITEM_DESCRIPTIONS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(R, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_distinct_items_estimate_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    from demandcast.plans.preparation_sql import clean

    exact, _ = duck(tables, f"SELECT org, count(*), count(DISTINCT {clean('item_code')}) FROM order_lines "
                            "WHERE org IS NOT NULL AND item_code IS NOT NULL GROUP BY org")
    got = {r["org"]: (r["lines"], r["items_estimate"]) for r in R.approx_distinct_items_per_org(spark, tables).collect()}
    assert len(got) == len(exact)
    for org, lines, items in exact:
        assert got[org][0] == lines
        assert abs(got[org][1] - items) <= 0.05 * items


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_weekly_quantiles_within_rank_bound(spark, request, which):
    import math

    from demandcast.plans import preparation_sql as P

    tables = request.getfixturevalue(which)
    weekly, _ = duck(tables, P.WEEKLY_DEMAND)
    by_org = {}
    for org, _item, _week, q in weekly:
        by_org.setdefault(org, []).append(q)
    got = {r["org"]: r for r in R.approx_weekly_quantiles(spark, tables).collect()}
    assert set(got) == set(by_org)
    for org, values in by_org.items():
        values.sort()
        n = len(values)
        assert got[org]["rows"] == n
        for p, col in ((0.5, "q50"), (0.9, "q90")):
            target = math.ceil(p * n)
            slack = math.ceil(0.01 * n)
            ok = [values[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)]
            # Weekly sums may differ in the last digit with summation order.
            assert any(math.isclose(got[org][col], v, rel_tol=1e-9) for v in ok)
