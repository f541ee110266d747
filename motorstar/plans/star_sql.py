"""Reference SQL (DuckDB dialect) for the cleaning and star-schema queries.

Each constant is an independent statement of what the matching Spark query
returns, written over the landed tables registered as views under their
names.  Tests run both and compare.  The helpers below only spell out the
repeated column expressions.
"""

from __future__ import annotations

from motorstar.functions.text import WHITESPACE

_WS = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def _upper(c: str) -> str:
    # DuckDB keeps a capital sharp s where full case mapping gives 'SS'.
    return f"replace(upper({c}), chr(7838), 'SS')"


def _text(c: str, alias: str | None = None) -> str:
    s = _strip(c)
    return f"CASE WHEN {s} IN ('nan', 'None', '') THEN NULL ELSE {s} END AS {alias or c}"


def _key(c: str, alias: str | None = None) -> str:
    s = _strip(_upper(f"CAST({c} AS VARCHAR)"))
    return f"CASE WHEN {s} IN ('NAN', 'NONE', '') THEN NULL ELSE {s} END AS {alias or c}"


def _upper_strip(c: str, alias: str | None = None) -> str:
    return f"{_strip(_upper(c))} AS {alias or c}"


def _num_expr(c: str) -> str:
    s = _strip(f"CAST({c} AS VARCHAR)")
    return (f"CASE WHEN regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({s}), '[+-]?inf(inity)?') THEN "
            f"CASE WHEN starts_with({s}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END")


def _num(c: str, alias: str | None = None) -> str:
    return f"{_num_expr(c)} AS {alias or c}"


_COMPLAINT_TEXT = ("manufacturer", "make", "model", "model_year", "crash_flag", "failure_date",
                   "fire_flag", "injuries", "deaths", "component", "city", "state", "vin",
                   "date_received", "field_16", "mileage", "field_18", "complaint_description")

_FUEL_TEXT = (("make", "make"), ("model", "model"), ("year", "year"), ("fuelType", "fueltype"),
              ("city08", "city08"), ("highway08", "highway08"), ("comb08", "comb08"), ("co2", "co2"),
              ("fuelCost08", "fuelcost08"), ("trany", "trany"), ("drive", "drive"),
              ("VClass", "vclass"), ("cylinders", "cylinders"), ("displ", "displ"),
              ("atvType", "atvtype"), ("createdOn", "createdon"))

_STATION_TEXT = ("station_name", "fuel_type_code", "city", "state", "zip", "street_address",
                 "status_code")
_STATION_TEXT2 = ("access_code", "access_days_time", "updated_at", "open_date")


def _json_list(path: str, alias: str) -> str:
    return (f"CASE WHEN json_type(r, '{path}') = 'ARRAY' THEN json(json_extract(r, '{path}')) END AS {alias}")


_PRELUDE = f"""
WITH clean_complaints AS (
  SELECT DISTINCT record_id, complaint_id, {", ".join(_text(c) for c in _COMPLAINT_TEXT)}
  FROM complaint_records
),
prepared_complaints AS (
  SELECT complaint_id, {_key("make")}, {_key("model")}, {_num("model_year")}, {_key("component")},
         {_key("city")}, {_key("state")},
         coalesce({_num_expr("injuries")}, 0) AS injuries, coalesce({_num_expr("deaths")}, 0) AS deaths
  FROM clean_complaints
),
fuel_distinct AS (
  SELECT DISTINCT id, {", ".join(_text(src, dst) for src, dst in _FUEL_TEXT)}
  FROM fuel_economy
),
clean_fuel_economy AS (
  SELECT id, {_upper_strip("make")}, {_upper_strip("model")}, {_num("year")}, {_upper_strip("fueltype")},
         {_num("city08")}, {_num("highway08")}, {_num("comb08")}, {_num("co2")}, {_num("fuelcost08")},
         {_upper_strip("trany")}, {_upper_strip("drive")}, vclass, cylinders, displ, atvtype, createdon
  FROM fuel_distinct
  WHERE {_num_expr("comb08")} IS NULL OR {_num_expr("comb08")} >= 0
),
prepared_fuel_economy AS (
  SELECT {_key("make")}, {_key("model")}, year AS model_year, {_key("fueltype", "fuel_type")},
         city08, highway08, comb08, co2, fuelcost08
  FROM clean_fuel_economy
),
usable_pages AS (
  SELECT request_url, fetched_at, body FROM station_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.fuel_stations') = 'ARRAY'
),
latest_pages AS (
  SELECT * FROM usable_pages
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_url)
),
station_json AS (
  SELECT unnest(json_extract(body, '$.fuel_stations[*]')) AS r FROM latest_pages
),
raw_stations AS (
  SELECT CAST(r->>'id' AS BIGINT) AS id, {", ".join(f"r->>'{c}' AS {c}" for c in _STATION_TEXT)},
         {_num_expr("r->>'latitude'")} AS latitude, {_num_expr("r->>'longitude'")} AS longitude,
         {", ".join(f"r->>'{c}' AS {c}" for c in _STATION_TEXT2)},
         {_json_list("$.ev_connector_types", "ev_connector_types")},
         {_json_list("$.ev_network_ids.posts", "ev_network_ids_posts")},
         {_json_list("$.ev_network_ids.station", "ev_network_ids_station")},
         CAST(r->>'$.federal_agency.id' AS BIGINT) AS federal_agency_id,
         r->>'$.federal_agency.code' AS federal_agency_code,
         r->>'$.federal_agency.name' AS federal_agency_name
  FROM station_json
),
station_distinct AS (
  SELECT DISTINCT id, {", ".join(_text(c) for c in _STATION_TEXT)}, latitude, longitude,
         {", ".join(_text(c) for c in _STATION_TEXT2)},
         {_text("ev_connector_types")}, {_text("ev_network_ids_posts")}, {_text("ev_network_ids_station")},
         federal_agency_id, {_text("federal_agency_code")}, {_text("federal_agency_name")}
  FROM raw_stations
),
clean_stations AS (
  SELECT id, {_upper_strip("station_name")}, {_upper_strip("fuel_type_code")}, {_upper_strip("city")},
         {_upper_strip("state")}, zip, street_address, {_upper_strip("status_code")},
         latitude, longitude, {_upper_strip("access_code")}, access_days_time, updated_at, open_date,
         ev_connector_types, ev_network_ids_posts, ev_network_ids_station,
         federal_agency_id, federal_agency_code, federal_agency_name
  FROM station_distinct
),
prepared_stations AS (
  SELECT {_key("station_name")}, {_key("fuel_type_code", "fuel_type")}, {_key("city")}, {_key("state")},
         {_key("status_code")}, latitude, longitude
  FROM clean_stations
),
dim_vehicle AS (
  SELECT row_number() OVER (ORDER BY make, model, model_year) AS vehicle_key, make, model, model_year
  FROM (SELECT make, model, model_year FROM prepared_complaints
        UNION SELECT make, model, model_year FROM prepared_fuel_economy)
  WHERE make IS NOT NULL AND model IS NOT NULL AND model_year IS NOT NULL
),
dim_location AS (
  SELECT row_number() OVER (ORDER BY state, city NULLS LAST) AS location_key, state, city
  FROM (SELECT state, city FROM prepared_complaints UNION SELECT state, city FROM prepared_stations)
  WHERE state IS NOT NULL
),
dim_fuel_type AS (
  SELECT row_number() OVER (ORDER BY fuel_type) AS fuel_type_key, fuel_type
  FROM (SELECT fuel_type FROM prepared_fuel_economy UNION SELECT fuel_type FROM prepared_stations)
  WHERE fuel_type IS NOT NULL
),
fact_complaints AS (
  SELECT row_number() OVER (ORDER BY v.vehicle_key NULLS LAST, l.location_key NULLS LAST,
                                     c.component NULLS LAST) AS complaint_fact_key,
         v.vehicle_key, l.location_key, c.component,
         count(c.complaint_id) AS complaint_count,
         coalesce(sum(c.injuries), 0) AS total_injuries, coalesce(sum(c.deaths), 0) AS total_deaths
  FROM prepared_complaints c
  LEFT JOIN dim_vehicle v ON c.make IS NOT DISTINCT FROM v.make AND c.model IS NOT DISTINCT FROM v.model
                          AND c.model_year IS NOT DISTINCT FROM v.model_year
  LEFT JOIN dim_location l ON c.state IS NOT DISTINCT FROM l.state AND c.city IS NOT DISTINCT FROM l.city
  GROUP BY v.vehicle_key, l.location_key, c.component
),
fact_fuel_economy AS (
  SELECT row_number() OVER (ORDER BY v.vehicle_key NULLS LAST, t.fuel_type_key NULLS LAST) AS fuel_economy_fact_key,
         v.vehicle_key, t.fuel_type_key,
         avg(f.city08) AS avg_city_mpg, avg(f.highway08) AS avg_highway_mpg, avg(f.comb08) AS avg_combined_mpg,
         avg(f.co2) AS avg_co2_emissions, avg(f.fuelcost08) AS avg_fuel_cost
  FROM prepared_fuel_economy f
  LEFT JOIN dim_vehicle v ON f.make IS NOT DISTINCT FROM v.make AND f.model IS NOT DISTINCT FROM v.model
                          AND f.model_year IS NOT DISTINCT FROM v.model_year
  LEFT JOIN dim_fuel_type t ON f.fuel_type IS NOT DISTINCT FROM t.fuel_type
  GROUP BY v.vehicle_key, t.fuel_type_key
),
fact_fuel_stations AS (
  SELECT row_number() OVER (ORDER BY l.location_key NULLS LAST, t.fuel_type_key NULLS LAST,
                                     s.status_code NULLS LAST) AS fuel_station_fact_key,
         l.location_key, t.fuel_type_key, s.status_code,
         count(s.station_name) AS station_count, avg(s.latitude) AS avg_latitude,
         avg(s.longitude) AS avg_longitude
  FROM prepared_stations s
  LEFT JOIN dim_location l ON s.state IS NOT DISTINCT FROM l.state AND s.city IS NOT DISTINCT FROM l.city
  LEFT JOIN dim_fuel_type t ON s.fuel_type IS NOT DISTINCT FROM t.fuel_type
  GROUP BY l.location_key, t.fuel_type_key, s.status_code
)
"""

CLEAN_COMPLAINTS_SQL = _PRELUDE + "SELECT * FROM clean_complaints"
PREPARE_COMPLAINTS_SQL = _PRELUDE + "SELECT * FROM prepared_complaints"
CLEAN_FUEL_ECONOMY_SQL = _PRELUDE + "SELECT * FROM clean_fuel_economy"
PREPARE_FUEL_ECONOMY_SQL = _PRELUDE + "SELECT * FROM prepared_fuel_economy"
CLEAN_STATIONS_SQL = _PRELUDE + "SELECT * FROM clean_stations"
PREPARE_STATIONS_SQL = _PRELUDE + "SELECT * FROM prepared_stations"
DIM_VEHICLE_SQL = _PRELUDE + "SELECT * FROM dim_vehicle"
DIM_LOCATION_SQL = _PRELUDE + "SELECT * FROM dim_location"
DIM_FUEL_TYPE_SQL = _PRELUDE + "SELECT * FROM dim_fuel_type"
FACT_COMPLAINTS_SQL = _PRELUDE + "SELECT * FROM fact_complaints"
FACT_FUEL_ECONOMY_SQL = _PRELUDE + "SELECT * FROM fact_fuel_economy"
FACT_FUEL_STATIONS_SQL = _PRELUDE + "SELECT * FROM fact_fuel_stations"

UNION_SOURCES_SQL = _PRELUDE + """
SELECT make, model, model_year FROM prepared_complaints
UNION SELECT make, model, model_year FROM prepared_fuel_economy"""

DIMENSION_LOOKUP_SQL = _PRELUDE + """
SELECT c.complaint_id, c.state, c.city, l.location_key
FROM prepared_complaints c
LEFT JOIN dim_location l ON c.state IS NOT DISTINCT FROM l.state AND c.city IS NOT DISTINCT FROM l.city"""

GROUP_KEEP_NULLS_SQL = _PRELUDE + """
SELECT state, component, count(*) AS records, count(complaint_id) AS complaints,
       coalesce(sum(injuries), 0) AS injuries
FROM prepared_complaints GROUP BY state, component"""

AGG_COUNT_NON_NULL_SQL = _PRELUDE + """
SELECT state, count(station_name) AS station_count, count(*) AS rows
FROM prepared_stations GROUP BY state"""

AGG_SUM_SQL = _PRELUDE + """
SELECT fuel_type, coalesce(sum(co2), 0) AS total_co2, coalesce(sum(fuelcost08), 0) AS total_fuel_cost
FROM prepared_fuel_economy GROUP BY fuel_type"""

AGG_MEAN_SQL = _PRELUDE + """
SELECT fuel_type, avg(comb08) AS avg_comb08, count(comb08) AS "values"
FROM prepared_fuel_economy GROUP BY fuel_type"""

SURROGATE_KEY_SQL = _PRELUDE + """
SELECT row_number() OVER (ORDER BY component NULLS LAST) AS component_key, component
FROM (SELECT DISTINCT component FROM prepared_complaints)"""

SORT_NULLS_LAST_SQL = _PRELUDE + """
SELECT row_number() OVER (ORDER BY state NULLS LAST, city NULLS LAST) AS sort_position, state, city
FROM prepared_stations"""

COMPLAINTS_BY_MAKE_YEAR_SQL = _PRELUDE + """
SELECT v.make, v.model_year, sum(f.complaint_count) AS complaints, sum(f.total_injuries) AS injuries,
       sum(f.total_deaths) AS deaths, count(DISTINCT v.model) AS models
FROM fact_complaints f JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key
GROUP BY v.make, v.model_year"""

COMPLAINTS_BY_STATE_SQL = _PRELUDE + """
SELECT l.state, sum(f.complaint_count) AS complaints, sum(f.total_injuries) AS injuries,
       sum(f.total_deaths) AS deaths, count(DISTINCT l.city) AS cities
FROM fact_complaints f JOIN dim_location l ON f.location_key = l.location_key
GROUP BY l.state"""

TOP_COMPONENTS_PER_MAKE_SQL = _PRELUDE + """
SELECT make, rank, component, complaints FROM (
  SELECT make, component, complaints,
         CAST(row_number() OVER (PARTITION BY make ORDER BY complaints DESC, component) AS INTEGER) AS rank
  FROM (SELECT v.make, f.component, sum(f.complaint_count) AS complaints
        FROM fact_complaints f JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key
        WHERE f.component IS NOT NULL GROUP BY v.make, f.component))
WHERE rank <= 3"""

STATIONS_BY_STATE_FUEL_SQL = _PRELUDE + """
SELECT l.state, t.fuel_type, sum(f.station_count) AS stations,
       coalesce(sum(f.station_count) FILTER (WHERE f.status_code = 'E'), 0) AS open_stations
FROM fact_fuel_stations f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_fuel_type t ON f.fuel_type_key = t.fuel_type_key
GROUP BY l.state, t.fuel_type"""

COMPLAINTS_VS_STATIONS_BY_STATE_SQL = _PRELUDE + """
SELECT s.state, coalesce(c.complaints, 0) AS complaints, coalesce(t.stations, 0) AS stations,
       CASE WHEN coalesce(t.stations, 0) = 0 THEN NULL
            ELSE coalesce(c.complaints, 0) / t.stations END AS complaints_per_station
FROM (SELECT DISTINCT state FROM dim_location) s
LEFT JOIN (SELECT l.state, sum(f.complaint_count) AS complaints FROM fact_complaints f
           JOIN dim_location l ON f.location_key = l.location_key GROUP BY l.state) c ON c.state = s.state
LEFT JOIN (SELECT l.state, sum(f.station_count) AS stations FROM fact_fuel_stations f
           JOIN dim_location l ON f.location_key = l.location_key GROUP BY l.state) t ON t.state = s.state"""

VEHICLE_COMPLAINTS_AND_ECONOMY_SQL = _PRELUDE + """
SELECT e.fuel_economy_fact_key, v.make, v.model, v.model_year, t.fuel_type, e.avg_combined_mpg,
       e.avg_co2_emissions, coalesce(c.complaints, 0) AS complaints
FROM fact_fuel_economy e
JOIN dim_vehicle v ON e.vehicle_key = v.vehicle_key
LEFT JOIN dim_fuel_type t ON e.fuel_type_key = t.fuel_type_key
LEFT JOIN (SELECT vehicle_key, sum(complaint_count) AS complaints FROM fact_complaints
           WHERE vehicle_key IS NOT NULL GROUP BY vehicle_key) c ON c.vehicle_key = e.vehicle_key"""
