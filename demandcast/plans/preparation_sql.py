"""DuckDB SQL stating what the preparation queries return, over the stored tables
registered as views under their own names. The tests run each statement and compare it
with the Spark job; the SQL is a specification, not an execution path.

Shared pieces are common table expressions; each constant is one complete statement.
"""

# Unicode white space for RE2: tab to carriage return, U+0085 and the separator classes.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def clean(expr: str) -> str:
    """Upper-case and strip outer Unicode white space."""
    return f"regexp_replace(upper({expr}), '^{_WS}+|{_WS}+$', '', 'g')"


def level(expr: str, i: int) -> str:
    return f"coalesce(string_split({expr}, '.')[{i}], 'NA')"


DATA = "org, item_code, collection_date, recommended_total_qty, category_name, description, uom, run_period, run_no"

# Distinct lines, anchor, positive lines, per-series activity and eligible lines.
ELIGIBILITY_CTES = f"""
lines AS (SELECT DISTINCT {DATA} FROM order_lines),
anchor AS (SELECT max(collection_date) AS anchor FROM order_lines),
positive AS (
  SELECT * FROM lines
  WHERE recommended_total_qty > 0 AND NOT isnan(recommended_total_qty)
    AND org IS NOT NULL AND item_code IS NOT NULL AND collection_date IS NOT NULL),
activity AS (
  SELECT p.org, p.item_code,
         max(p.collection_date) AS last_date,
         count(*) FILTER (WHERE p.collection_date BETWEEN a.anchor - INTERVAL 3 MONTH AND a.anchor) AS recent_lines,
         count(*) FILTER (WHERE p.collection_date BETWEEN a.anchor - INTERVAL 12 MONTH AND a.anchor) AS order_frequency,
         count(*) AS positive_lines
  FROM positive p, anchor a
  GROUP BY p.org, p.item_code),
eligible AS (
  SELECT p.* FROM positive p JOIN activity s USING (org, item_code)
  WHERE s.recent_lines >= 1 AND s.order_frequency >= 10),
calendar AS (
  SELECT org, min(collection_date) AS origin_ts, max(collection_date) AS last_date
  FROM eligible GROUP BY org)
"""

WEEK = "CAST((epoch_us(collection_date) - epoch_us(origin_ts)) // 604800000000 + 1 AS INTEGER)"

# Repaired, cleaned, week-numbered lines.
WEEK_LINE_CTES = f"""
{ELIGIBILITY_CTES},
levels AS (
  SELECT *, {level('category_name', 1)} AS cn_1, {level('category_name', 2)} AS cn_2,
            {level('category_name', 3)} AS cn_3, {level('category_name', 4)} AS cn_4
  FROM eligible),
conflicting AS (
  SELECT item_code FROM levels GROUP BY item_code
  HAVING count(DISTINCT cn_4) > 1 OR count(DISTINCT cn_2) > 1 OR count(DISTINCT description) > 1),
latest AS (
  SELECT item_code, cn_2 AS fix_cn_2, cn_4 AS fix_cn_4, description AS fix_description FROM (
    SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY collection_date DESC,
             cn_2 ASC NULLS LAST, cn_4 ASC NULLS LAST, description ASC NULLS LAST) AS rn
    FROM levels WHERE item_code IN (SELECT item_code FROM conflicting)) WHERE rn = 1),
repaired AS (
  SELECT l.org, l.item_code, l.collection_date, l.recommended_total_qty, l.cn_1,
         CASE WHEN f.item_code IS NULL THEN l.cn_2 ELSE f.fix_cn_2 END AS cn_2,
         l.cn_3,
         CASE WHEN f.item_code IS NULL THEN l.cn_4 ELSE f.fix_cn_4 END AS cn_4,
         CASE WHEN f.item_code IS NULL THEN l.description ELSE f.fix_description END AS description,
         l.uom, l.run_no
  FROM levels l LEFT JOIN latest f USING (item_code)),
week_lines AS (
  SELECT r.org, {clean('r.item_code')} AS item_code, r.collection_date, r.recommended_total_qty,
         coalesce({clean('r.uom')}, 'NA') AS uom, coalesce({clean('r.cn_2')}, 'NA') AS cn_2,
         {WEEK} AS week_number
  FROM repaired r JOIN calendar c USING (org)),
weekly AS (
  SELECT org, item_code, week_number, sum(recommended_total_qty) AS recommended_total_qty
  FROM week_lines GROUP BY ALL),
attrs AS (
  SELECT org, item_code, uom, cn_2 FROM (
    SELECT *, row_number() OVER (PARTITION BY org, item_code ORDER BY collection_date, uom, cn_2) AS rn
    FROM week_lines) WHERE rn = 1),
bounds AS (SELECT org, max(week_number) AS last_week FROM weekly GROUP BY org),
grid AS (
  SELECT k.org, k.item_code, g.week_number,
         coalesce(w.recommended_total_qty, 0.0) AS recommended_total_qty, a.uom, a.cn_2, b.last_week
  FROM (SELECT DISTINCT org, item_code FROM weekly) k
  JOIN bounds b USING (org)
  CROSS JOIN LATERAL (SELECT CAST(generate_series AS INTEGER) AS week_number
                      FROM generate_series(1, b.last_week + 4)) g
  LEFT JOIN weekly w ON w.org = k.org AND w.item_code = k.item_code AND w.week_number = g.week_number
  JOIN attrs a ON a.org = k.org AND a.item_code = k.item_code)
"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


DEDUPE_ORDER_LINES = f"SELECT DISTINCT {DATA} FROM order_lines"

ANCHOR_TIMESTAMP = """
SELECT max(collection_date) AS anchor,
       max(collection_date) - INTERVAL 3 MONTH AS lookback_3,
       max(collection_date) - INTERVAL 12 MONTH AS lookback_12
FROM order_lines
"""

POSITIVE_ORDER_LINES = _with(ELIGIBILITY_CTES, "SELECT * FROM positive")

SPLIT_CATEGORY_LEVELS = f"""
SELECT *, {level('category_name', 1)} AS cn_1, {level('category_name', 2)} AS cn_2,
          {level('category_name', 3)} AS cn_3, {level('category_name', 4)} AS cn_4
FROM order_lines
"""

CLEAN_CODES = f"""
SELECT org, item_code, {clean('item_code')} AS item_code_clean, uom,
       coalesce({clean('uom')}, 'NA') AS uom_clean,
       coalesce({clean(level('category_name', 2))}, 'NA') AS cn_2_clean
FROM order_lines
"""

ACTIVE_SERIES = _with(
    ELIGIBILITY_CTES,
    "SELECT org, item_code, last_date, recent_lines FROM activity WHERE recent_lines >= 1",
)

SERIES_ORDER_FREQUENCY = _with(
    ELIGIBILITY_CTES,
    "SELECT org, item_code, order_frequency, order_frequency >= 10 AS frequent FROM activity",
)

ELIGIBLE_ORDER_LINES = _with(ELIGIBILITY_CTES, "SELECT * FROM eligible")

ELIGIBILITY_FUNNEL = _with(
    ELIGIBILITY_CTES,
    """SELECT org, count(*) AS series,
          count(*) FILTER (WHERE recent_lines >= 1) AS active,
          count(*) FILTER (WHERE recent_lines >= 1 AND order_frequency >= 10) AS eligible,
          sum(positive_lines)::BIGINT AS positive_lines,
          coalesce(sum(positive_lines) FILTER (WHERE recent_lines >= 1 AND order_frequency >= 10), 0)::BIGINT AS eligible_lines
   FROM activity GROUP BY org""",
)

ATTRIBUTE_CONFLICTS = _with(
    WEEK_LINE_CTES,
    """SELECT item_code, count(DISTINCT cn_4) AS n_cn_4, count(DISTINCT cn_2) AS n_cn_2,
          count(DISTINCT description) AS n_description
   FROM levels GROUP BY item_code
   HAVING count(DISTINCT cn_4) > 1 OR count(DISTINCT cn_2) > 1 OR count(DISTINCT description) > 1""",
)

REPAIR_ITEM_ATTRIBUTES = _with(WEEK_LINE_CTES, "SELECT * FROM repaired")

ORG_CALENDAR = _with(
    ELIGIBILITY_CTES,
    f"""SELECT org, origin_ts, CAST(origin_ts AS DATE) AS min_date,
          CAST((epoch_us(last_date) - epoch_us(origin_ts)) // 604800000000 + 1 AS INTEGER) AS last_week,
          last_date
   FROM calendar""",
)

ASSIGN_WEEK_NUMBERS = _with(WEEK_LINE_CTES, "SELECT * FROM week_lines")

WEEKLY_DEMAND = _with(WEEK_LINE_CTES, "SELECT * FROM weekly")

SERIES_ATTRIBUTES = _with(WEEK_LINE_CTES, "SELECT * FROM attrs")

WEEKLY_GRID = _with(
    WEEK_LINE_CTES, "SELECT org, item_code, week_number, recommended_total_qty, uom, cn_2 FROM grid"
)

WEEK_START_DATES = _with(
    WEEK_LINE_CTES,
    """SELECT DISTINCT g.org, g.week_number,
          CAST(CAST(c.origin_ts AS DATE) + 7 * (g.week_number - 1) AS DATE) AS start_week_date
   FROM grid g JOIN calendar c USING (org)""",
)

GRID_SIZE_BY_ORG = _with(
    WEEK_LINE_CTES,
    """SELECT org, count(DISTINCT item_code) AS items, max(week_number) AS last_week,
          (count(DISTINCT item_code) * (max(week_number) + 4))::BIGINT AS grid_rows,
          count(*) AS observed_rows,
          count(*) / (count(DISTINCT item_code) * (max(week_number) + 4)) AS fill_ratio
   FROM weekly GROUP BY org""",
)

ORG_WEEKLY_TOTALS = _with(
    WEEK_LINE_CTES,
    """SELECT w.org, w.week_number, sum(w.recommended_total_qty) AS total_qty, count(*) AS items,
          CAST(CAST(c.origin_ts AS DATE) + 7 * (w.week_number - 1) AS DATE) AS start_week_date
   FROM weekly w JOIN calendar c USING (org) GROUP BY w.org, w.week_number, c.origin_ts""",
)

# Features over the grid, both definitions.
_Q = "lag(recommended_total_qty, {k}) OVER (PARTITION BY org, item_code ORDER BY week_number)"


def _q(k: int) -> str:
    return "recommended_total_qty" if k == 0 else _Q.format(k=k)


def _mean(ks) -> str:
    ks = list(ks)
    return "(" + " + ".join(_q(k) for k in ks) + f") / {float(len(ks))}"


def _pct(x: str, y: str, defined: str) -> str:
    return (f"CASE WHEN NOT ({defined}) THEN 0.0 WHEN {y} <> 0 THEN {x} / {y} - 1 "
            f"WHEN {x} <> 0 THEN 1.0 ELSE 0.0 END")


_LAGS = ", ".join(f"coalesce({_q(k)}, 0.0) AS lag_{k}" for k in (1, 2, 4, 8))
_SEASON = "sin(2 * pi() * week_number / 52.0) AS week_sin, cos(2 * pi() * week_number / 52.0) AS week_cos"
_W = "(PARTITION BY org, item_code ORDER BY week_number ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"

# Historical warm-up: the previous item's (within the plant) rolling mean at its last week.
_FILL_CTES = WEEK_LINE_CTES + """,
last_means AS (
  SELECT org, item_code,
""" + ",\n".join(
    f"""    CASE WHEN max(week_number) >= {n} THEN sum(recommended_total_qty)
              FILTER (WHERE week_number > max_week - {n}) / {float(n)} ELSE 0.0 END AS last_{n}"""
    for n in (2, 4, 8)
) + """
  FROM (SELECT *, max(week_number) OVER (PARTITION BY org, item_code) AS max_week FROM grid)
  GROUP BY org, item_code),
fills AS (
  SELECT org, item_code,
""" + ",\n".join(
    f"    coalesce(lag(last_{n}) OVER (PARTITION BY org ORDER BY item_code), 0.0) AS fill_{n}" for n in (2, 4, 8)
) + """
  FROM last_means)
"""

_HIST_COLUMNS = ",\n  ".join(
    [_LAGS]
    + [f"CASE WHEN week_number >= {n} THEN {_mean(range(0, n))} ELSE fill_{n} END AS rolling_avg_{n}" for n in (2, 4, 8)]
    + [f"{_pct(_q(0), _q(n), f'week_number - {n} >= 1')} AS rolling_pct_change_{n}" for n in (2, 4, 8)]
    + [_SEASON]
    + ["CAST(CASE WHEN max(CASE WHEN recommended_total_qty <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY org, item_code) = 0 "
       "THEN 1 ELSE max(CASE WHEN recommended_total_qty <> 0 THEN 1 ELSE 0 END) OVER " + _W.format(end="CURRENT ROW")
       + " END AS INTEGER) AS is_live"]
)

_CAUSAL_COLUMNS = ",\n  ".join(
    [_LAGS]
    + [f"CASE WHEN week_number > {n} THEN {_mean(range(1, n + 1))} ELSE 0.0 END AS rolling_avg_{n}" for n in (2, 4, 8)]
    + [f"{_pct(_q(1), _q(n + 1), f'week_number - 1 - {n} >= 1')} AS rolling_pct_change_{n}" for n in (2, 4, 8)]
    + [_SEASON]
    + ["CAST(coalesce(max(CASE WHEN recommended_total_qty <> 0 THEN 1 ELSE 0 END) OVER "
       + _W.format(end="1 PRECEDING") + ", 0) AS INTEGER) AS is_live"]
)

DEMAND_FEATURES = _with(
    _FILL_CTES,
    f"""SELECT org, item_code, week_number, recommended_total_qty, uom, cn_2,
  {_HIST_COLUMNS}
FROM grid LEFT JOIN fills USING (org, item_code)""",
)

CAUSAL_DEMAND_FEATURES = _with(
    WEEK_LINE_CTES,
    f"""SELECT org, item_code, week_number, recommended_total_qty, uom, cn_2,
  {_CAUSAL_COLUMNS}
FROM grid""",
)


def _subset(cols: str) -> str:
    return f"SELECT org, item_code, week_number, {cols} FROM ({DEMAND_FEATURES})"


LAG_FEATURES = _subset("recommended_total_qty, lag_1, lag_2, lag_4, lag_8")
ROLLING_MEAN_FEATURES = _subset("rolling_avg_2, rolling_avg_4, rolling_avg_8")
PCT_CHANGE_FEATURES = _subset("rolling_pct_change_2, rolling_pct_change_4, rolling_pct_change_8")
IS_LIVE_FLAG = _subset("is_live")
SEASONALITY_FEATURES = _subset("week_sin, week_cos")

RESTORE_LEADING_ZEROS = f"""
WITH c AS (SELECT *, {clean('item_code')} AS code FROM order_lines),
full_codes AS (
  SELECT ltrim(code, '0') AS digits, max(length(code)) AS n
  FROM c WHERE regexp_full_match(code, '[0-9]+') GROUP BY ALL)
SELECT org, CASE WHEN length(code) < n THEN lpad(code, n::INTEGER, '0') ELSE item_code END AS item_code,
       collection_date, recommended_total_qty, category_name, description, uom, run_period, run_no,
       item_code AS original_item_code
FROM c LEFT JOIN full_codes ON regexp_full_match(code, '[0-9]+') AND digits = ltrim(code, '0')
"""

# Every series on every day, and the runs of days on which it met both rules.
ELIGIBILITY_PERIODS = f"""
WITH {ELIGIBILITY_CTES},
days AS (
  SELECT org, item_code, unnest(generate_series(min(collection_date)::DATE, (SELECT anchor::DATE FROM anchor), INTERVAL 1 DAY))::DATE AS d
  FROM positive GROUP BY org, item_code),
met AS (
  SELECT d.org, d.item_code, d.d
  FROM days d JOIN positive p
    ON p.org = d.org AND p.item_code = d.item_code AND p.collection_date BETWEEN d.d - INTERVAL 12 MONTH AND d.d
  GROUP BY ALL
  HAVING count(*) >= 10 AND count(*) FILTER (WHERE p.collection_date >= d.d - INTERVAL 3 MONTH) >= 1),
runs AS (SELECT *, d - row_number() OVER (PARTITION BY org, item_code ORDER BY d)::INTEGER AS run FROM met)
SELECT org, item_code, min(d) AS first_day, max(d) AS last_day, max(d) = (SELECT anchor::DATE FROM anchor) AS is_open
FROM runs GROUP BY org, item_code, run
"""
