"""Stage jobs over the landed tables, each in a fresh folder under the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.operators.cleaning import clean
from motorstar.plans import datasets, inputs, jobs, landing
from motorstar.plans.profile import profile_report
from motorstar.presets import CLEAN_RULES
from motorstar.session import new_work_dir
from motorstar.sinks.layers import Lake


def raw_layer_from_tables(spark: SparkSession, folder: str, lake: Lake) -> None:
    """Put the landed tables into the raw layer under their catalog output names."""
    lake.write(inputs.raw_complaints(spark, folder), "raw", jobs.COMPLAINTS_DATASET)
    lake.write(datasets.raw_stations(spark, folder), "raw", jobs.STATIONS_DATASET)
    lake.write(inputs.fuel_economy(spark, folder), "raw", jobs.FUEL_ECONOMY_DATASET)


def processed_layer_from_tables(spark: SparkSession, folder: str, lake: Lake) -> None:
    lake.write(datasets.clean_complaints(spark, folder), "processed", f"{jobs.COMPLAINTS_DATASET}_processed")
    lake.write(datasets.clean_stations(spark, folder), "processed", f"{jobs.STATIONS_DATASET}_processed")
    lake.write(datasets.clean_fuel_economy(spark, folder), "processed", f"{jobs.FUEL_ECONOMY_DATASET}_processed")


def job_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One stored profile report over every landed table."""
    lake = Lake(spark, new_work_dir(spark, "profile"))
    report = profile_report([(n, inputs.read_table(spark, folder, n)) for n in inputs.LANDED_TABLES])
    path = f"{lake.root}/reports/profile_raw"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def job_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the three raw datasets by their catalog rules into the processed layer."""
    lake = Lake(spark, new_work_dir(spark, "clean"))
    raw_layer_from_tables(spark, folder, lake)
    return jobs.clean_datasets(spark, inputs.source_catalog(spark, folder), lake)


def job_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Six curated tables from the cleaned datasets, with their row counts."""
    lake = Lake(spark, new_work_dir(spark, "star"))
    processed_layer_from_tables(spark, folder, lake)
    return jobs.build_star_schema(spark, lake)


def job_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Curated tables exported as CSV, replace-loaded and described in the portable dialect."""
    root = new_work_dir(spark, "publish")
    lake = Lake(spark, root)
    processed_layer_from_tables(spark, folder, lake)
    jobs.build_star_schema(spark, lake)
    return jobs.publish(spark, lake, f"{root}/exports", f"motorstar_{uuid.uuid4().hex[:10]}")


def profile_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog fields of each source beside the rows ingested and the rows left after cleaning."""
    archive_rows = landing.ingest_complaint_archives(spark, folder)
    stations = landing.ingest_station_pages(spark, folder)
    fuel = inputs.fuel_economy(spark, folder)
    counts = [
        ("vehicle_complaints", archive_rows, clean(archive_rows, CLEAN_RULES["complaints"])),
        ("fuel_stations", stations, clean(stations, CLEAN_RULES["stations"])),
        ("fuel_economy", fuel, clean(fuel, CLEAN_RULES["fuel_economy"])),
    ]
    parts = [raw.agg(F.count(F.lit(1)).alias("rows_ingested")).crossJoin(
        cleaned.agg(F.count(F.lit(1)).alias("rows_cleaned"))).select(
        F.lit(key).alias("source_key"), "rows_ingested", "rows_cleaned")
        for key, raw, cleaned in counts]
    landed = parts[0]
    for p in parts[1:]:
        landed = landed.unionByName(p)
    cat = inputs.source_catalog(spark, folder)
    supported = F.col("type").isin(*jobs.catalog.READERS)
    joined = cat.join(landed, "source_key", "left")
    return joined.select(
        "source_key", "source_name", "provider", "source_format", "type",
        F.when(supported, F.col("rows_ingested")).cast("bigint").alias("rows_ingested"),
        F.when(supported & F.col("rows_ingested").isNotNull(), F.col("rows_cleaned")).cast("bigint")
        .alias("rows_cleaned"))
