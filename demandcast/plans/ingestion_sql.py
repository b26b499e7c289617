"""DuckDB SQL stating what the validation and line-merging jobs return."""

from demandcast.plans.preparation_sql import DATA

_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

VALIDATE_ORDER_LINES = f"""
SELECT *,
  CASE WHEN org IS NULL OR regexp_replace(org, '{_WS}', '', 'g') = '' THEN 'null_org'
       WHEN item_code IS NULL OR regexp_replace(item_code, '{_WS}', '', 'g') = '' THEN 'null_item'
       WHEN collection_date IS NULL THEN 'null_date'
       WHEN recommended_total_qty IS NULL OR isnan(recommended_total_qty) OR isinf(recommended_total_qty) THEN 'bad_qty'
  END AS reason
FROM order_lines
"""

# Each distinct line once, with its first arrival (ties on load time by smallest file).
FIRST_ARRIVALS = f"""
SELECT {DATA}, ingested_at AS first_ingested_at, source_file AS first_source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY {DATA} ORDER BY ingested_at, source_file) AS rn FROM order_lines)
WHERE rn = 1
"""
