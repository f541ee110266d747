"""The monitoring reports and histories as DuckDB statements over the landed tables."""

from __future__ import annotations

from motorstar.plans.star_sql import _key, _num_expr, _strip

_RECEIVED = _strip("date_received")
_RECEIVED_DATE = (f"CASE WHEN regexp_full_match({_RECEIVED}, '[0-9]{{8}}') "
                  f"THEN CAST(try_strptime({_RECEIVED}, '%Y%m%d') AS DATE) END")

COMPLAINTS_LATE_ARRIVALS_SQL = f"""
WITH landed AS (
  SELECT * FROM complaint_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY landed_at) = 1
), delays AS (
  SELECT {_key("make")}, CAST(date_trunc('week', landed_at) AS DATE) AS landed_week, complaint_id,
         CAST(landed_at AS DATE) - {_RECEIVED_DATE} AS delay
  FROM landed
)
SELECT make, landed_week, count(*) AS records, count(*) FILTER (delay > 14) AS late_records,
       count(DISTINCT complaint_id) FILTER (delay > 14) AS late_complaints,
       CAST(max(delay) AS INTEGER) AS longest_delay
FROM delays WHERE delay IS NOT NULL
GROUP BY make, landed_week HAVING max(delay) > 14
"""

FUEL_ECONOMY_OUTLIERS_SQL = f"""
WITH files AS (
  SELECT id, NULL AS released_at, make, co2, city08, highway08, comb08 FROM fuel_economy
  UNION ALL SELECT id, released_at, make, co2, city08, highway08, comb08 FROM fuel_economy_releases
), checked AS (
  SELECT {_key("make")},
         coalesce({_num_expr("co2")} < 0 AND {_num_expr("co2")} <> -1, false) AS co2_off,
         coalesce({_num_expr("city08")} > 200, false) AS city_off,
         coalesce({_num_expr("highway08")} > 200, false) AS highway_off,
         coalesce({_num_expr("comb08")} > 200, false) AS combined_off
  FROM (SELECT * FROM files QUALIFY row_number() OVER (PARTITION BY id, released_at) = 1)
)
SELECT make, count(*) AS rows_checked,
       count(*) FILTER (co2_off OR city_off OR highway_off OR combined_off) AS outlier_rows,
       count(*) FILTER (co2_off) AS co2_outliers, count(*) FILTER (city_off) AS city_outliers,
       count(*) FILTER (highway_off) AS highway_outliers, count(*) FILTER (combined_off) AS combined_outliers
FROM checked GROUP BY make HAVING outlier_rows > 0
"""

COMPLAINTS_MONTHLY_TREND_SQL = f"""
WITH complaints AS (
  SELECT {_key("make")}, {_key("component")}, CAST(date_trunc('month', {_RECEIVED_DATE}) AS DATE) AS month, complaint_id
  FROM complaint_records
), monthly AS (
  SELECT make, component, month, count(DISTINCT complaint_id) AS complaints FROM complaints
  WHERE make IS NOT NULL AND component IS NOT NULL AND month IS NOT NULL AND complaint_id IS NOT NULL
  GROUP BY ALL
), summed AS (
  SELECT m.make, m.component, m.month, m.complaints, coalesce(sum(p.complaints), 0) AS prior
  FROM monthly m LEFT JOIN monthly p
    ON p.make = m.make AND p.component = m.component AND p.month < m.month AND p.month >= m.month - INTERVAL 12 MONTH
  GROUP BY m.make, m.component, m.month, m.complaints
), compared AS (
  SELECT make, component, month, complaints,
         CASE WHEN month >= (SELECT min(month) FROM monthly) + INTERVAL 12 MONTH THEN prior / 12 END AS prior_mean
  FROM summed
)
SELECT *, CASE WHEN prior_mean > 0 THEN complaints / prior_mean END AS ratio FROM compared
"""

STATION_FETCH_HISTORY_SQL = """
WITH usable AS (
  SELECT DISTINCT request_url, fetched_at, CAST(json_array_length(body, '$.fuel_stations') AS BIGINT) AS records
  FROM (SELECT * FROM station_pages WHERE http_status = 200 AND json_valid(body))
  WHERE json_type(body, '$.fuel_stations') = 'ARRAY'
)
SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY request_url) AS is_current FROM usable
"""
