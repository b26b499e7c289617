"""Each preparation job against its DuckDB statement, on the small tables and on the
tables with nulls, repeated rows and repeated keys."""

import pytest

from demandcast.plans import preparation as P
from demandcast.plans import preparation_sql as S
from tests.compare import assert_same_rows

CASES = [
    ("dedupe_order_lines", S.DEDUPE_ORDER_LINES),
    ("anchor_timestamp", S.ANCHOR_TIMESTAMP),
    ("positive_order_lines", S.POSITIVE_ORDER_LINES),
    ("split_category_levels", S.SPLIT_CATEGORY_LEVELS),
    ("clean_codes", S.CLEAN_CODES),
    ("restore_leading_zeros", S.RESTORE_LEADING_ZEROS),
    ("active_series", S.ACTIVE_SERIES),
    ("series_order_frequency", S.SERIES_ORDER_FREQUENCY),
    ("eligible_order_lines", S.ELIGIBLE_ORDER_LINES),
    ("eligibility_funnel", S.ELIGIBILITY_FUNNEL),
    ("eligibility_periods", S.ELIGIBILITY_PERIODS),
    ("attribute_conflicts", S.ATTRIBUTE_CONFLICTS),
    ("repair_item_attributes", S.REPAIR_ITEM_ATTRIBUTES),
    ("org_calendar", S.ORG_CALENDAR),
    ("assign_week_numbers", S.ASSIGN_WEEK_NUMBERS),
    ("weekly_demand", S.WEEKLY_DEMAND),
    ("series_attributes", S.SERIES_ATTRIBUTES),
    ("weekly_grid", S.WEEKLY_GRID),
    ("week_start_dates", S.WEEK_START_DATES),
    ("grid_size_by_org", S.GRID_SIZE_BY_ORG),
    ("org_weekly_totals", S.ORG_WEEKLY_TOTALS),
    ("lag_features", S.LAG_FEATURES),
    ("rolling_mean_features", S.ROLLING_MEAN_FEATURES),
    ("pct_change_features", S.PCT_CHANGE_FEATURES),
    ("is_live_flag", S.IS_LIVE_FLAG),
    ("seasonality_features", S.SEASONALITY_FEATURES),
    ("demand_features", S.DEMAND_FEATURES),
    ("causal_demand_features", S.CAUSAL_DEMAND_FEATURES),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(getattr(P, name)(spark, tables), tables, sql)
