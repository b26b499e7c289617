"""DuckDB SQL stating what the training-preparation and stand-in forecast jobs return
(see ``preparation_sql``)."""

from demandcast.plans.preparation_sql import DEMAND_FEATURES, WEEK_LINE_CTES

NUMERIC = (
    "lag_1", "lag_2", "lag_4", "lag_8", "rolling_avg_2", "rolling_avg_4", "rolling_avg_8",
    "rolling_pct_change_2", "rolling_pct_change_4", "rolling_pct_change_8", "week_cos", "week_number", "week_sin",
)

_TRAIN = f"""
feats AS ({DEMAND_FEATURES}),
train AS (
  SELECT f.* FROM feats f
  JOIN (SELECT org, max(week_number) - 4 + 1 AS cut FROM feats GROUP BY org) c USING (org)
  WHERE f.week_number < c.cut)
"""

TRAINING_ROWS = f"WITH {_TRAIN} SELECT * FROM train"

_STATS = _TRAIN + """,
stats AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT org, '{f}' AS feature, avg({f}) AS mean, stddev_pop({f}) AS std FROM train GROUP BY org" for f in NUMERIC
) + ")"

FEATURE_SCALER_STATS = f"""WITH {_STATS}
SELECT org, feature, mean, std, CASE WHEN std < 1e-12 THEN 1.0 ELSE std END AS scale FROM stats"""

_TABLE_ORDER = (
    "lag_1", "lag_2", "lag_4", "lag_8", "rolling_avg_2", "rolling_avg_4", "rolling_avg_8",
    "rolling_pct_change_2", "rolling_pct_change_4", "rolling_pct_change_8", "week_sin", "week_cos",
)
_SCALED = ",\n  ".join(
    f"(f.{c} - s_{c}.mean) / CASE WHEN s_{c}.std < 1e-12 THEN 1.0 ELSE s_{c}.std END AS {c}"
    for c in _TABLE_ORDER
)
_JOINS = "\n".join(
    f"JOIN stats s_{c} ON s_{c}.org = f.org AND s_{c}.feature = '{c}'" for c in NUMERIC
)

SCALED_FEATURES = f"""WITH {_STATS}
SELECT f.org, f.item_code, f.week_number, f.recommended_total_qty, f.uom, f.cn_2,
  {_SCALED},
  f.is_live,
  (f.week_number - s_week_number.mean) / CASE WHEN s_week_number.std < 1e-12 THEN 1.0 ELSE s_week_number.std END
    AS week_number_scaled
FROM feats f
{_JOINS}"""

CATEGORY_ENCODING = f"""WITH {_TRAIN},
vals AS (
  SELECT DISTINCT org, 'uom' AS feature, uom AS value FROM train
  UNION SELECT DISTINCT org, 'item_code', item_code FROM train
  UNION SELECT DISTINCT org, 'cn_2', cn_2 FROM train
  UNION SELECT DISTINCT org, 'is_live', CAST(is_live AS VARCHAR) FROM train)
SELECT org, feature, value,
       CAST(row_number() OVER (PARTITION BY org, feature ORDER BY value) - 1 AS INTEGER) AS code
FROM vals"""

PREPARE_DEMAND_FEATURES = DEMAND_FEATURES

# Last four observed values per series (weeks before 1 count as 0.0), W = last week.
_TAIL = WEEK_LINE_CTES + """,
tail AS (
  SELECT org, item_code, any_value(last_week) AS w,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week), 0.0) AS v0,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week - 1), 0.0) AS v1,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week - 2), 0.0) AS v2,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week - 3), 0.0) AS v3
  FROM grid GROUP BY org, item_code)
"""

LINEAR_RECURSIVE_FORECAST = f"""WITH {_TAIL},
s1 AS (SELECT *, greatest(v1 - v0 + 1, 0.0) AS p1 FROM tail),
s2 AS (SELECT *, greatest(v0 - p1 + 1, 0.0) AS p2 FROM s1),
s3 AS (SELECT *, greatest(p1 - p2 + 1, 0.0) AS p3 FROM s2),
s4 AS (SELECT *, greatest(p2 - p3 + 1, 0.0) AS p4 FROM s3)
SELECT org, item_code, w + 1 AS week_number, p1 AS recommended_total_qty FROM s4
UNION ALL SELECT org, item_code, w + 2, p2 FROM s4
UNION ALL SELECT org, item_code, w + 3, p3 FROM s4
UNION ALL SELECT org, item_code, w + 4, p4 FROM s4"""

MOVING_AVERAGE_FORECAST = f"""WITH {_TAIL},
s1 AS (SELECT *, (0.0 + v0 + v1 + v2 + v3) / 4 AS p1 FROM tail),
s2 AS (SELECT *, (0.0 + p1 + v0 + v1 + v2) / 4 AS p2 FROM s1),
s3 AS (SELECT *, (0.0 + p2 + p1 + v0 + v1) / 4 AS p3 FROM s2),
s4 AS (SELECT *, (0.0 + p3 + p2 + p1 + v0) / 4 AS p4 FROM s3)
SELECT org, item_code, w + 1 AS week_number, p1 AS recommended_total_qty FROM s4
UNION ALL SELECT org, item_code, w + 2, p2 FROM s4
UNION ALL SELECT org, item_code, w + 3, p3 FROM s4
UNION ALL SELECT org, item_code, w + 4, p4 FROM s4"""

# Holdout of the last four observed weeks, scored with the four-week moving average.
MOVING_AVERAGE_BACKTEST_ERRORS = "WITH " + WEEK_LINE_CTES + """,
cut AS (
  SELECT org, item_code, any_value(last_week) - 4 AS c,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week - 4), 0.0) AS v0,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week - 5), 0.0) AS v1,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week - 6), 0.0) AS v2,
         coalesce(sum(recommended_total_qty) FILTER (WHERE week_number = last_week - 7), 0.0) AS v3
  FROM grid GROUP BY org, item_code HAVING any_value(last_week) - 4 >= 1),
s1 AS (SELECT *, (0.0 + v0 + v1 + v2 + v3) / 4 AS p1 FROM cut),
s2 AS (SELECT *, (0.0 + p1 + v0 + v1 + v2) / 4 AS p2 FROM s1),
s3 AS (SELECT *, (0.0 + p2 + p1 + v0 + v1) / 4 AS p3 FROM s2),
s4 AS (SELECT *, (0.0 + p3 + p2 + p1 + v0) / 4 AS p4 FROM s3),
f AS (
  SELECT org, item_code, c + 1 AS week_number, 1 AS step, p1 AS p FROM s4
  UNION ALL SELECT org, item_code, c + 2, 2, p2 FROM s4
  UNION ALL SELECT org, item_code, c + 3, 3, p3 FROM s4
  UNION ALL SELECT org, item_code, c + 4, 4, p4 FROM s4),
e AS (
  SELECT f.org, f.step, f.p, g.recommended_total_qty AS actual
  FROM f JOIN grid g ON g.org = f.org AND g.item_code = f.item_code AND g.week_number = f.week_number)
SELECT org, step, count(*) AS series, avg(actual) AS actual_mean, avg(abs(p - actual)) AS mae,
       sqrt(avg((p - actual) * (p - actual))) AS rmse
FROM e GROUP BY org, step"""
