"""The star schema: three shared dimensions and three aggregated facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorstar.operators.modelling import build_dimension, build_fact
from motorstar.plans import datasets
from motorstar.presets import (
    DIM_FUEL_TYPE, DIM_LOCATION, DIM_VEHICLE, FACT_COMPLAINTS, FACT_FUEL_ECONOMY,
    FACT_FUEL_STATIONS,
)
from motorstar.session import ensure_checkpoint_dir, new_work_dir
from motorstar.sinks.layers import Lake


def build_dimensions(complaints: DataFrame, fuel: DataFrame, stations: DataFrame) -> dict:
    """The three dimensions from the prepared inputs, each numbered and checkpointed once."""
    return {
        DIM_VEHICLE.name: build_dimension([complaints, fuel], DIM_VEHICLE),
        DIM_LOCATION.name: build_dimension([complaints, stations], DIM_LOCATION),
        DIM_FUEL_TYPE.name: build_dimension([fuel, stations], DIM_FUEL_TYPE),
    }


def build_facts(complaints: DataFrame, fuel: DataFrame, stations: DataFrame, dims: dict) -> dict:
    """The three facts against the given dimension rows."""
    return {
        FACT_COMPLAINTS.name: build_fact(complaints, dims, FACT_COMPLAINTS),
        FACT_FUEL_ECONOMY.name: build_fact(fuel, dims, FACT_FUEL_ECONOMY),
        FACT_FUEL_STATIONS.name: build_fact(stations, dims, FACT_FUEL_STATIONS),
    }


#: The prepared inputs that each dimension's keys come from.
DIMENSION_INPUTS = {
    DIM_VEHICLE.name: (DIM_VEHICLE, ("complaints", "fuel_economy")),
    DIM_LOCATION.name: (DIM_LOCATION, ("complaints", "stations")),
    DIM_FUEL_TYPE.name: (DIM_FUEL_TYPE, ("fuel_economy", "stations")),
}
#: The prepared input that each fact aggregates.
FACT_INPUTS = {
    FACT_COMPLAINTS.name: (FACT_COMPLAINTS, "complaints"),
    FACT_FUEL_ECONOMY.name: (FACT_FUEL_ECONOMY, "fuel_economy"),
    FACT_FUEL_STATIONS.name: (FACT_FUEL_STATIONS, "stations"),
}


def curated(spark: SparkSession, folder: str, *names: str, lake: Lake | None = None) -> dict[str, DataFrame]:
    """Write the named tables, and the dimensions they need, to the curated layer; return them as stored.

    Only the inputs that these tables use are read. Each is computed once and
    checkpointed, as it feeds several tables.
    """
    ensure_checkpoint_dir(spark)
    lake = lake or Lake(spark, new_work_dir(spark, "star"))
    facts = {n: FACT_INPUTS[n] for n in names if n in FACT_INPUTS}
    dims = {n for n in names if n in DIMENSION_INPUTS} | {d.name for spec, _ in facts.values() for d in spec.dimensions}
    used = {i for d in dims for i in DIMENSION_INPUTS[d][1]} | {i for _, i in facts.values()}
    prepare = {"complaints": datasets.prepared_complaints, "fuel_economy": datasets.prepared_fuel_economy,
               "stations": datasets.prepared_stations}
    prepared = {name: prepare[name](spark, folder) for name in used}
    if len(dims) + len(facts) > 1:
        prepared = {name: df.checkpoint(eager=True) for name, df in prepared.items()}
    stored = {}

    def store(name: str, df: DataFrame) -> None:
        lake.write(df, "curated", name)
        stored[name] = lake.read("curated", name)

    for name in sorted(dims):
        spec, sources = DIMENSION_INPUTS[name]
        store(name, build_dimension([prepared[i] for i in sources], spec))
    for name, (spec, source) in facts.items():
        store(name, build_fact(prepared[source], stored, spec))
    return stored


def dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (make, model, model_year) of complaints and fuel economy, numbered and stored."""
    return curated(spark, folder, DIM_VEHICLE.name)[DIM_VEHICLE.name]


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (state, city) of complaints and stations (city may be null), numbered and stored."""
    return curated(spark, folder, DIM_LOCATION.name)[DIM_LOCATION.name]


def dim_fuel_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct fuel names of fuel economy and fuel codes of stations, unreconciled, numbered and stored."""
    return curated(spark, folder, DIM_FUEL_TYPE.name)[DIM_FUEL_TYPE.name]


def fact_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Complaints, injuries and deaths per vehicle, location and component."""
    return curated(spark, folder, FACT_COMPLAINTS.name)[FACT_COMPLAINTS.name]


def fact_fuel_economy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean mileage, emissions and fuel cost per vehicle and fuel type."""
    return curated(spark, folder, FACT_FUEL_ECONOMY.name)[FACT_FUEL_ECONOMY.name]


def fact_fuel_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station count and mean coordinates per location, fuel type and status."""
    return curated(spark, folder, FACT_FUEL_STATIONS.name)[FACT_FUEL_STATIONS.name]
