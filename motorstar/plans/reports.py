"""Reports over the star schema: facts joined to their shared dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorstar.plans import star


def complaints_by_make_year(spark: SparkSession, folder: str) -> DataFrame:
    tables = star.curated(spark, folder, "fact_complaints", "dim_vehicle")
    return by_make_year(tables["fact_complaints"], tables["dim_vehicle"])


def by_make_year(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Complaints, injuries, deaths and distinct models per (make, model_year)."""
    joined = fact.where(F.col("vehicle_key").isNotNull()).join(dim_vehicle, "vehicle_key")
    return joined.groupBy("make", "model_year").agg(
        F.sum("complaint_count").cast("bigint").alias("complaints"),
        F.sum("total_injuries").alias("injuries"),
        F.sum("total_deaths").alias("deaths"),
        F.countDistinct("model").cast("bigint").alias("models"))


def complaints_by_state(spark: SparkSession, folder: str) -> DataFrame:
    tables = star.curated(spark, folder, "fact_complaints", "dim_location")
    return by_state(tables["fact_complaints"], tables["dim_location"])


def by_state(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Complaints, injuries, deaths and distinct cities per state."""
    joined = fact.where(F.col("location_key").isNotNull()).join(dim_location, "location_key")
    return joined.groupBy("state").agg(
        F.sum("complaint_count").cast("bigint").alias("complaints"),
        F.sum("total_injuries").alias("injuries"),
        F.sum("total_deaths").alias("deaths"),
        F.countDistinct("city").cast("bigint").alias("cities"))


def top_components_per_make(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    tables = star.curated(spark, folder, "fact_complaints", "dim_vehicle")
    return top_components(tables["fact_complaints"], tables["dim_vehicle"], k)


def top_components(fact: DataFrame, dim_vehicle: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` components with most complaints per make (ties by component name).

    Sums are pre-aggregated per (make, component) first, so the ranking window
    sees one row per component of a make, never the fact rows themselves.
    """
    per_component = (fact.where(F.col("vehicle_key").isNotNull() & F.col("component").isNotNull())
                     .join(dim_vehicle, "vehicle_key")
                     .groupBy("make", "component")
                     .agg(F.sum("complaint_count").cast("bigint").alias("complaints")))
    w = Window.partitionBy("make").orderBy(F.desc("complaints"), F.asc("component"))
    ranked = per_component.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("make", "rank", "component", "complaints")


def stations_by_state_fuel(spark: SparkSession, folder: str) -> DataFrame:
    tables = star.curated(spark, folder, "fact_fuel_stations", "dim_location", "dim_fuel_type")
    return stations_by_state_and_fuel(tables["fact_fuel_stations"], tables["dim_location"],
                                      tables["dim_fuel_type"])


def stations_by_state_and_fuel(fact: DataFrame, dim_location: DataFrame, dim_fuel: DataFrame) -> DataFrame:
    """Stations and open stations (status 'E') per (state, fuel type)."""
    joined = (fact.where(F.col("location_key").isNotNull() & F.col("fuel_type_key").isNotNull())
              .join(dim_location, "location_key").join(dim_fuel, "fuel_type_key"))
    return joined.groupBy("state", "fuel_type").agg(
        F.sum("station_count").cast("bigint").alias("stations"),
        F.coalesce(F.sum(F.when(F.col("status_code") == "E", F.col("station_count"))), F.lit(0))
        .cast("bigint").alias("open_stations"))


def complaints_vs_stations_by_state(spark: SparkSession, folder: str) -> DataFrame:
    tables = star.curated(spark, folder, "fact_complaints", "fact_fuel_stations", "dim_location")
    return complaints_beside_stations(tables["fact_complaints"], tables["fact_fuel_stations"],
                                      tables["dim_location"])


def complaints_beside_stations(complaints: DataFrame, stations: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per state of the location dimension: complaints, stations and complaints per station.

    Both facts are first summed per location key, then per state, so each
    join is between one-row-per-key tables.
    """
    c = (complaints.where(F.col("location_key").isNotNull()).groupBy("location_key")
         .agg(F.sum("complaint_count").alias("c")))
    s = (stations.where(F.col("location_key").isNotNull()).groupBy("location_key")
         .agg(F.sum("station_count").alias("s")))
    per_location = dim_location.select("location_key", "state").join(c, "location_key", "left").join(
        s, "location_key", "left")
    per_state = per_location.groupBy("state").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("complaints"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("stations"))
    return per_state.select(
        "state", "complaints", "stations",
        F.when(F.col("stations") != 0, F.col("complaints") / F.col("stations")).alias("complaints_per_station"))


def vehicle_complaints_and_economy(spark: SparkSession, folder: str) -> DataFrame:
    tables = star.curated(spark, folder, "fact_fuel_economy", "fact_complaints", "dim_vehicle", "dim_fuel_type")
    return economy_beside_complaints(tables["fact_fuel_economy"], tables["fact_complaints"],
                                     tables["dim_vehicle"], tables["dim_fuel_type"])


def economy_beside_complaints(economy: DataFrame, complaints: DataFrame, dim_vehicle: DataFrame,
                              dim_fuel: DataFrame) -> DataFrame:
    """Each vehicle's fuel-economy row beside the vehicle's total complaint count."""
    per_vehicle = (complaints.where(F.col("vehicle_key").isNotNull()).groupBy("vehicle_key")
                   .agg(F.sum("complaint_count").alias("_complaints")))
    rows = (economy.where(F.col("vehicle_key").isNotNull())
            .join(dim_vehicle, "vehicle_key")
            .join(dim_fuel, "fuel_type_key", "left")
            .join(per_vehicle, "vehicle_key", "left"))
    return rows.select("fuel_economy_fact_key", "make", "model", "model_year", "fuel_type",
                       "avg_combined_mpg", "avg_co2_emissions",
                       F.coalesce(F.col("_complaints"), F.lit(0)).cast("bigint").alias("complaints"))
