"""The landed inputs, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.presets import COMPLAINT_FIELDS

# Tables the vehicle model is built from.
LANDED_TABLES = ("complaint_records", "complaint_archives", "fuel_economy", "station_pages",
                 "source_catalog")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def complaint_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "complaint_records")


def raw_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """The raw complaint dataset: the 20 source fields, without landing columns."""
    return complaint_records(spark, folder).select(*COMPLAINT_FIELDS)


def fuel_economy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fuel_economy")


def station_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_pages")


def complaint_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "complaint_archives")


def source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_catalog")


def catalog_entry(spark: SparkSession, folder: str, source_key: str) -> dict:
    """One catalog row as a dict (the catalog is configuration, a handful of rows)."""
    rows = source_catalog(spark, folder).where(F.col("source_key") == source_key).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"catalog has {len(rows)} entries for source_key {source_key!r}")
    return rows[0].asDict()
