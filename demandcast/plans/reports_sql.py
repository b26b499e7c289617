"""DuckDB SQL stating what the report jobs return (see ``preparation_sql``)."""

from demandcast.plans.preparation_sql import DATA, ELIGIBILITY_CTES, WEEK_LINE_CTES, clean


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


WEEKLY_DEMAND_BY_CATEGORY = _with(
    WEEK_LINE_CTES,
    """SELECT org, cn_2, week_number, sum(recommended_total_qty) AS total_qty,
          count(DISTINCT item_code) AS items, count(*) AS lines
   FROM week_lines GROUP BY ALL""",
)

TOP_ITEMS_PER_ORG = _with(
    ELIGIBILITY_CTES,
    f"""SELECT org, CAST(rank AS INTEGER) AS rank, item_code, total_qty, lines FROM (
     SELECT org, item_code, total_qty, lines,
            row_number() OVER (PARTITION BY org ORDER BY total_qty DESC, item_code ASC) AS rank
     FROM (SELECT p.org, {clean('p.item_code')} AS item_code, sum(p.recommended_total_qty) AS total_qty,
                  count(*) AS lines
           FROM positive p, anchor a
           WHERE p.collection_date BETWEEN a.anchor - INTERVAL 12 MONTH AND a.anchor
           GROUP BY ALL))
   WHERE rank <= 10""",
)

ABC_CLASSES = _with(
    WEEK_LINE_CTES,
    """, totals AS (SELECT org, item_code, sum(recommended_total_qty) AS total_qty FROM weekly GROUP BY ALL),
   shares AS (
     SELECT org, item_code, total_qty, total_qty / sum(total_qty) OVER (PARTITION BY org) AS share,
            coalesce(sum(total_qty) OVER (PARTITION BY org ORDER BY total_qty DESC, item_code ASC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / sum(total_qty) OVER (PARTITION BY org)
              AS prior_share
     FROM totals)
   SELECT *, CASE WHEN prior_share < 0.8 THEN 'A' WHEN prior_share < 0.95 THEN 'B' ELSE 'C' END AS abc_class
   FROM shares""",
)

DEMAND_INTERMITTENCY_CLASSES = _with(
    WEEK_LINE_CTES,
    """, s AS (
     SELECT w.org, w.item_code, count(*) AS nonzero_weeks, max(b.last_week) / count(*) AS adi,
            CASE WHEN count(*) > 1 THEN pow(stddev_pop(w.recommended_total_qty) / avg(w.recommended_total_qty), 2)
                 ELSE 0.0 END AS cv2
     FROM weekly w JOIN bounds b USING (org) WHERE w.recommended_total_qty > 0 GROUP BY ALL)
   SELECT *, CASE WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth' WHEN adi < 1.32 THEN 'erratic'
                  WHEN cv2 < 0.49 THEN 'intermittent' ELSE 'lumpy' END AS pattern
   FROM s""",
)

DEMAND_OUTLIERS = _with(
    WEEK_LINE_CTES,
    """, m AS (SELECT org, item_code, median(recommended_total_qty) AS median_qty FROM weekly GROUP BY ALL),
   d AS (SELECT w.org, w.item_code, median(abs(w.recommended_total_qty - m.median_qty)) AS mad
         FROM weekly w JOIN m USING (org, item_code) GROUP BY ALL)
   SELECT w.org, w.item_code, w.week_number, w.recommended_total_qty, m.median_qty,
          (w.recommended_total_qty - m.median_qty) / (1.4826 * d.mad) AS robust_z
   FROM weekly w JOIN m USING (org, item_code) JOIN d USING (org, item_code)
   WHERE d.mad > 0 AND abs(w.recommended_total_qty - m.median_qty) / (1.4826 * d.mad) > 5""",
)

YEAR_OVER_YEAR_CHANGE = _with(
    WEEK_LINE_CTES,
    """, y AS (
     SELECT w.org, w.item_code,
            coalesce(sum(w.recommended_total_qty) FILTER (WHERE w.week_number BETWEEN b.last_week - 51 AND b.last_week), 0.0) AS last_52,
            coalesce(sum(w.recommended_total_qty) FILTER (WHERE w.week_number BETWEEN b.last_week - 103 AND b.last_week - 52), 0.0) AS prior_52
     FROM weekly w JOIN bounds b USING (org) GROUP BY ALL)
   SELECT *, CASE WHEN prior_52 <> 0 THEN last_52 / prior_52 - 1 END AS change FROM y""",
)

SERIES_HISTORY_SUMMARY = _with(
    WEEK_LINE_CTES,
    """SELECT w.org, w.item_code, min(w.week_number) FILTER (WHERE w.recommended_total_qty > 0) AS first_week,
          max(w.week_number) FILTER (WHERE w.recommended_total_qty > 0) AS last_week,
          sum(w.recommended_total_qty) AS total_qty,
          count(*) FILTER (WHERE w.recommended_total_qty > 0) AS weeks_with_demand,
          sum(w.recommended_total_qty) / max(b.last_week) AS mean_weekly,
          greatest(max(w.recommended_total_qty), 0.0) AS max_weekly
   FROM weekly w JOIN bounds b USING (org) GROUP BY w.org, w.item_code""",
)

SERIES_LIFECYCLE_STATUS = _with(
    ELIGIBILITY_CTES,
    f""", s AS (
     SELECT p.org, {clean('p.item_code')} AS item_code, min(p.collection_date) AS first_date,
            max(p.collection_date) AS last_date,
            count(*) FILTER (WHERE p.collection_date BETWEEN a.anchor - INTERVAL 12 MONTH AND a.anchor) AS lines_12,
            max(a.anchor - INTERVAL 3 MONTH) AS cut
     FROM positive p, anchor a GROUP BY ALL)
   SELECT org, item_code, first_date, last_date, lines_12,
          CASE WHEN first_date >= cut THEN 'new' WHEN last_date < cut THEN 'lapsed' ELSE 'running' END AS status
   FROM s""",
)

SEASONAL_PROFILE = _with(
    WEEK_LINE_CTES,
    """SELECT org, cn_2, CAST(weekofyear(collection_date) AS INTEGER) AS iso_week,
          sum(recommended_total_qty) AS total_qty, count(DISTINCT isoyear(collection_date)) AS years,
          sum(recommended_total_qty) / count(DISTINCT isoyear(collection_date)) AS avg_qty
   FROM week_lines GROUP BY ALL""",
)

ITEM_PLANT_COVERAGE = _with(
    ELIGIBILITY_CTES,
    f"""SELECT {clean('item_code')} AS item_code, count(DISTINCT org) AS plants,
          list_sort(list_distinct(list(org))) AS plant_list,
          sum(recommended_total_qty) AS total_qty, count(*) AS lines
   FROM eligible GROUP BY 1""",
)

APPROX_FREQUENT_ITEMS = f"""
WITH c AS (
  SELECT org, {clean('item_code')} AS item_code, count(*) AS n FROM order_lines
  WHERE org IS NOT NULL AND item_code IS NOT NULL GROUP BY ALL),
t AS (SELECT org, sum(n) AS total FROM c GROUP BY org)
SELECT org, item_code, n / total AS share_estimate FROM c JOIN t USING (org) WHERE n / total >= 0.05
"""

ITEM_CODE_VARIANTS = f"""
SELECT {clean('item_code')} AS item_code, list_sort(list_distinct(list(item_code))) AS variants,
       count(*) AS lines, count(DISTINCT org) AS orgs
FROM order_lines WHERE item_code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT item_code) > 1
"""

UOM_CONFLICTS = f"""
WITH u AS (
  SELECT {clean('item_code')} AS item_code, {clean('uom')} AS unit, org FROM order_lines
  WHERE item_code IS NOT NULL AND uom IS NOT NULL)
SELECT item_code, list_sort(list_distinct(list(unit))) AS units, count(*) AS lines, count(DISTINCT org) AS plants
FROM u WHERE unit <> '' GROUP BY item_code HAVING count(DISTINCT unit) > 1
"""

DATA_QUALITY_SUMMARY = f"""
WITH g AS (SELECT {DATA}, count(*) AS n,
                  count(*) FILTER (WHERE ingested_at > collection_date + INTERVAL 7 DAY) AS late
           FROM order_lines GROUP BY ALL)
SELECT org, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeat_rows,
       coalesce(sum(n) FILTER (WHERE item_code IS NULL), 0)::BIGINT AS null_item,
       coalesce(sum(n) FILTER (WHERE collection_date IS NULL), 0)::BIGINT AS null_date,
       coalesce(sum(n) FILTER (WHERE recommended_total_qty IS NULL), 0)::BIGINT AS null_qty,
       coalesce(sum(n) FILTER (WHERE isnan(recommended_total_qty)), 0)::BIGINT AS nan_qty,
       coalesce(sum(n) FILTER (WHERE recommended_total_qty <= 0), 0)::BIGINT AS nonpositive_qty,
       coalesce(sum(n) FILTER (WHERE category_name IS NOT NULL AND len(string_split(category_name, '.')) < 4), 0)::BIGINT
         AS short_category,
       coalesce(sum(n) FILTER (WHERE category_name IS NULL), 0)::BIGINT AS null_category,
       sum(late)::BIGINT AS late_rows
FROM g GROUP BY org
"""

LATE_ARRIVAL_REPORT = """
WITH d AS (
  SELECT org, CAST(date_trunc('week', collection_date) AS DATE) AS week_start,
         ingested_at > collection_date + INTERVAL 7 DAY AS late,
         (epoch_us(ingested_at) - epoch_us(collection_date)) AS us
  FROM order_lines WHERE collection_date IS NOT NULL)
SELECT org, week_start, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       CAST(floor(max(us) / 3600000000.0) AS BIGINT) AS max_lateness_hours,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM d GROUP BY ALL
"""

DUPLICATE_LOAD_REPORT = f"""
SELECT {DATA}, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""

# Forecast log, lenient reading: distinct rows, date from the first ten characters.
_LOG = """
log AS (
  SELECT DISTINCT run_date, org, item_code, week_number, start_week_date, recommended_total_qty,
         try_strptime(substr(start_week_date, 1, 10), '%Y-%m-%d')::DATE AS start_date,
         CASE WHEN isnan(TRY_CAST(recommended_total_qty AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(recommended_total_qty AS DOUBLE) END AS quantity,
         try_strptime(run_date, '%Y-%m-%d %H:%M:%S') AS run_ts
  FROM forecast_log)
"""

FORECAST_RUN_SUMMARY = f"""
WITH {_LOG},
c AS (SELECT run_date, count(*) AS rows FROM forecast_log GROUP BY run_date)
SELECT run_date, c.rows, count(*) AS distinct_rows, count(DISTINCT org) AS orgs,
       count(DISTINCT (org, item_code)) AS series, sum(quantity) AS total_qty,
       count(*) FILTER (WHERE quantity = 0) / count(*) AS zero_share,
       min(start_date) AS first_week, max(start_date) AS last_week
FROM log JOIN c USING (run_date) GROUP BY run_date, c.rows
"""

FORECAST_REVISIONS = f"""
WITH {_LOG},
runs AS (
  SELECT org, item_code, start_date, run_ts, max(quantity) AS quantity
  FROM log WHERE run_ts IS NOT NULL GROUP BY ALL),
r AS (
  SELECT org, item_code, start_date AS start_week_date, run_ts,
         lag(run_ts) OVER w AS prev_run_ts, quantity, lag(quantity) OVER w AS prev_quantity,
         row_number() OVER w AS n
  FROM runs WINDOW w AS (PARTITION BY org, item_code, start_date ORDER BY run_ts))
SELECT org, item_code, start_week_date, run_ts, prev_run_ts, quantity, prev_quantity,
       quantity - prev_quantity AS change,
       CAST(floor((start_week_date - CAST(run_ts AS DATE)) / 7) AS INTEGER) AS lead_weeks
FROM r WHERE n > 1
"""

UPSERT_CURRENT_FORECASTS = f"""
WITH {_LOG},
r AS (SELECT *, row_number() OVER (PARTITION BY org, item_code, start_date
                                  ORDER BY run_ts DESC, quantity DESC NULLS LAST) AS n FROM log)
SELECT org, item_code, start_date AS start_week_date,
       CAST(regexp_extract(week_number, '^([0-9]+)', 1) AS INTEGER) AS week_number,
       run_ts AS run_date, quantity AS recommended_total_qty
FROM r WHERE n = 1
"""

FORECAST_ACCURACY_VS_ACTUALS = f"""
WITH {_LOG}, {ELIGIBILITY_CTES.strip()},
f AS (SELECT l.* FROM log l, anchor a
      WHERE l.quantity IS NOT NULL AND l.start_date IS NOT NULL AND l.start_date + INTERVAL 7 DAY <= a.anchor),
s AS (
  SELECT f.run_date, f.org, f.item_code, f.week_number, f.start_week_date, f.recommended_total_qty,
         any_value(f.quantity) AS fq,
         coalesce(sum(p.recommended_total_qty), 0.0) AS a
  FROM f LEFT JOIN positive p
    ON p.org = f.org AND {clean('p.item_code')} = f.item_code
   AND p.collection_date >= f.start_date AND p.collection_date < f.start_date + INTERVAL 7 DAY
  GROUP BY ALL)
SELECT run_date, org, count(*) AS n, sum(fq) AS sum_forecast, sum(a) AS sum_actual,
       avg(abs(fq - a)) AS mae, sqrt(avg((fq - a) * (fq - a))) AS rmse, avg(fq - a) AS bias
FROM s GROUP BY run_date, org
"""

TYPED_FORECAST_LOG = """
WITH p AS (
  SELECT org, item_code,
         try_strptime(run_date, '%Y-%m-%d %H:%M:%S') AS run_ts,
         TRY_CAST(regexp_extract(week_number, '^([0-9]+)(\\.0)?$', 1) AS INTEGER) AS week,
         try_strptime(regexp_extract(start_week_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})( 00:00:00)?$', 1), '%Y-%m-%d')::DATE AS d,
         TRY_CAST(recommended_total_qty AS DOUBLE) AS q
  FROM forecast_log)
SELECT DISTINCT run_ts AS run_date, org, item_code, week AS week_number, d AS start_week_date, q AS recommended_total_qty
FROM p
WHERE run_ts IS NOT NULL AND week IS NOT NULL AND d IS NOT NULL AND q IS NOT NULL AND NOT isnan(q)
  AND q >= 0 AND NOT isinf(q)
"""

FORECAST_INTERVALS = f"""
WITH {ELIGIBILITY_CTES.strip()},
typed AS ({TYPED_FORECAST_LOG.strip()}),
f AS (SELECT run_date, org, item_code, start_week_date, max(recommended_total_qty) AS q FROM typed GROUP BY ALL),
latest AS (SELECT max(run_date) AS run FROM f),
scored AS (
  SELECT f.run_date, f.org, f.item_code, f.start_week_date, coalesce(sum(p.recommended_total_qty), 0.0) - any_value(f.q) AS error
  FROM f CROSS JOIN latest CROSS JOIN anchor a LEFT JOIN positive p
    ON p.org = f.org AND {clean('p.item_code')} = f.item_code
   AND p.collection_date >= f.start_week_date AND p.collection_date < f.start_week_date + INTERVAL 7 DAY
  WHERE f.run_date < latest.run AND f.start_week_date + INTERVAL 7 DAY <= a.anchor
  GROUP BY ALL),
e AS (SELECT org, item_code, count(*) AS n, quantile_cont(error, 0.1) AS lo, quantile_cont(error, 0.9) AS hi FROM scored GROUP BY ALL)
SELECT f.org, f.item_code, f.start_week_date, f.q AS forecast_qty, coalesce(n, 0) AS past_errors,
       CASE WHEN lo IS NOT NULL THEN greatest(f.q + lo, 0.0) END AS lower_qty,
       CASE WHEN hi IS NOT NULL THEN greatest(f.q + hi, 0.0) END AS upper_qty
FROM f JOIN latest ON f.run_date = latest.run
LEFT JOIN e ON e.org IS NOT DISTINCT FROM f.org AND e.item_code IS NOT DISTINCT FROM f.item_code
"""

COMPARE_CONFIGURATIONS = f"""
WITH {ELIGIBILITY_CTES.strip()},
used AS (
  SELECT DISTINCT org, try_strptime(run_date, '%Y-%m-%d %H:%M:%S') AS run_date, configuration
  FROM forecast_settings WHERE configuration IS NOT NULL),
f AS (SELECT run_date, org, item_code, start_week_date, max(recommended_total_qty) AS q FROM ({TYPED_FORECAST_LOG}) GROUP BY ALL),
scored AS (
  SELECT f.run_date, f.org, f.item_code, f.start_week_date,
         abs(any_value(f.q) - coalesce(sum(p.recommended_total_qty), 0.0)) AS error
  FROM f CROSS JOIN anchor a LEFT JOIN positive p
    ON p.org = f.org AND {clean('p.item_code')} = f.item_code
   AND p.collection_date >= f.start_week_date AND p.collection_date < f.start_week_date + INTERVAL 7 DAY
  WHERE f.start_week_date + INTERVAL 7 DAY <= a.anchor
  GROUP BY ALL),
tried AS (
  SELECT s.*, u.configuration, CAST(s.run_date AS DATE) AS day,
         row_number() OVER (PARTITION BY s.org, item_code, start_week_date, CAST(s.run_date AS DATE), configuration
                            ORDER BY s.run_date DESC) AS n
  FROM scored s JOIN used u USING (org, run_date))
SELECT a.org, a.configuration AS configuration_a, b.configuration AS configuration_b, count(*) AS forecasts,
       avg(a.error) AS mae_a, avg(b.error) AS mae_b,
       count(*) FILTER (WHERE a.error < b.error) AS a_better, count(*) FILTER (WHERE b.error < a.error) AS b_better
FROM tried a JOIN tried b
  ON a.org = b.org AND a.item_code = b.item_code AND a.start_week_date = b.start_week_date AND a.day = b.day
 AND a.configuration < b.configuration
WHERE a.n = 1 AND b.n = 1
GROUP BY ALL
"""

ORDERS_VS_FORECAST_IN_FORCE = f"""
WITH {ELIGIBILITY_CTES.strip()},
f AS (
  SELECT run_date, org, item_code, start_week_date, max(recommended_total_qty) AS q
  FROM ({TYPED_FORECAST_LOG}) GROUP BY ALL),
o AS (SELECT *, {clean("item_code")} AS code, row_number() OVER () AS n FROM positive),
r AS (
  SELECT o.*, f.run_date, f.start_week_date, f.q,
         row_number() OVER (PARTITION BY n ORDER BY f.run_date DESC NULLS LAST, f.start_week_date DESC) AS latest
  FROM o LEFT JOIN f ON f.org = o.org AND f.item_code = o.code AND f.run_date <= o.collection_date
    AND o.collection_date >= f.start_week_date AND o.collection_date < f.start_week_date + INTERVAL 7 DAY)
SELECT org, code AS item_code, collection_date, recommended_total_qty AS order_qty, run_no,
       run_date AS run_ts, start_week_date, q AS forecast_qty
FROM r WHERE latest = 1
"""

# All pairs of items; the job compares only those that share a rare word.
SIMILAR_ITEM_DESCRIPTIONS = f"""
WITH latest AS (
  SELECT {clean("item_code")} AS item_code, description,
         row_number() OVER (PARTITION BY {clean("item_code")} ORDER BY collection_date DESC, description) AS n
  FROM order_lines WHERE item_code IS NOT NULL AND collection_date IS NOT NULL AND description IS NOT NULL),
items AS (
  SELECT item_code, description, list_distinct(list_transform(regexp_extract_all(description, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: upper(w))) AS words
  FROM latest WHERE n = 1),
pairs AS (
  SELECT a.item_code AS item_code_a, b.item_code AS item_code_b, a.description AS description_a, b.description AS description_b,
         len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
  FROM items a JOIN items b ON a.item_code < b.item_code)
SELECT item_code_a, item_code_b, description_a, description_b, shared / (total - shared) AS similarity
FROM pairs WHERE shared > 0 AND shared * 100 >= (total - shared) * 80
"""
