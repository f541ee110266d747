"""Each query with a reference SQL statement gives the same rows as DuckDB at sf0.01."""

import os

import duckdb
import pytest

from motorstar.plans import operators, reports, star, star_sql
from tests.helpers import normalized

CASES = {
    "clean_complaints": (operators.clean_complaints, star_sql.CLEAN_COMPLAINTS_SQL),
    "prepare_complaints": (operators.prepare_complaints, star_sql.PREPARE_COMPLAINTS_SQL),
    "clean_fuel_economy": (operators.clean_fuel_economy, star_sql.CLEAN_FUEL_ECONOMY_SQL),
    "prepare_fuel_economy": (operators.prepare_fuel_economy, star_sql.PREPARE_FUEL_ECONOMY_SQL),
    "clean_stations": (operators.clean_stations, star_sql.CLEAN_STATIONS_SQL),
    "prepare_stations": (operators.prepare_stations, star_sql.PREPARE_STATIONS_SQL),
    "dim_vehicle": (star.dim_vehicle, star_sql.DIM_VEHICLE_SQL),
    "dim_location": (star.dim_location, star_sql.DIM_LOCATION_SQL),
    "dim_fuel_type": (star.dim_fuel_type, star_sql.DIM_FUEL_TYPE_SQL),
    "fact_complaints": (star.fact_complaints, star_sql.FACT_COMPLAINTS_SQL),
    "fact_fuel_economy": (star.fact_fuel_economy, star_sql.FACT_FUEL_ECONOMY_SQL),
    "fact_fuel_stations": (star.fact_fuel_stations, star_sql.FACT_FUEL_STATIONS_SQL),
    "union_sources": (operators.union_sources, star_sql.UNION_SOURCES_SQL),
    "dimension_lookup": (operators.dimension_lookup, star_sql.DIMENSION_LOOKUP_SQL),
    "group_keep_nulls": (operators.group_keep_nulls, star_sql.GROUP_KEEP_NULLS_SQL),
    "agg_count_non_null": (operators.agg_count_non_null, star_sql.AGG_COUNT_NON_NULL_SQL),
    "agg_sum": (operators.agg_sum, star_sql.AGG_SUM_SQL),
    "agg_mean": (operators.agg_mean, star_sql.AGG_MEAN_SQL),
    "surrogate_key": (operators.surrogate_key, star_sql.SURROGATE_KEY_SQL),
    "sort_nulls_last": (operators.sort_nulls_last, star_sql.SORT_NULLS_LAST_SQL),
    "complaints_by_make_year": (reports.complaints_by_make_year, star_sql.COMPLAINTS_BY_MAKE_YEAR_SQL),
    "complaints_by_state": (reports.complaints_by_state, star_sql.COMPLAINTS_BY_STATE_SQL),
    "top_components_per_make": (reports.top_components_per_make, star_sql.TOP_COMPONENTS_PER_MAKE_SQL),
    "stations_by_state_fuel": (reports.stations_by_state_fuel, star_sql.STATIONS_BY_STATE_FUEL_SQL),
    "complaints_vs_stations_by_state": (reports.complaints_vs_stations_by_state,
                                        star_sql.COMPLAINTS_VS_STATIONS_BY_STATE_SQL),
    "vehicle_complaints_and_economy": (reports.vehicle_complaints_and_economy,
                                       star_sql.VEHICLE_COMPLAINTS_AND_ECONOMY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in ("complaint_records", "complaint_archives", "fuel_economy", "station_pages", "source_catalog"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", list(CASES))
def test_matches_reference_sql(spark, tables, name):
    folder, con = tables
    query, sql = CASES[name]
    got = query(spark, folder).toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert normalized(got).equals(normalized(want))
