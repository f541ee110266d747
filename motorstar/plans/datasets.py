"""Cleaned and prepared datasets of the vehicle model, built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorstar.operators.cleaning import clean
from motorstar.operators.projection import prepare
from motorstar.plans import inputs
from motorstar.presets import (
    CLEAN_RULES, PREPARE_COMPLAINTS, PREPARE_FUEL_ECONOMY, PREPARE_STATIONS,
)
from motorstar.sources import json_pages

STATIONS_KEY = "fuel_stations"


def station_record_path(spark: SparkSession, folder: str) -> str:
    entry = inputs.catalog_entry(spark, folder, STATIONS_KEY)
    return entry.get("json_record_path") or STATIONS_KEY


def landed_station_records(spark: SparkSession, folder: str, *, latest_only: bool = True) -> DataFrame:
    """Station records of the landed API pages, nested objects flattened.

    With ``latest_only`` only each page URL's newest usable fetch counts, so a
    re-crawl replaces pages rather than adding to them.
    """
    records = json_pages.extract_records(
        inputs.station_pages(spark, folder), station_record_path(spark, folder),
        json_pages.STATION_RECORD_SCHEMA, latest_only=latest_only,
        numeric_fields=json_pages.STATION_NUMERIC_FIELDS)
    return json_pages.flatten(records)


def raw_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The raw station dataset: records of the newest usable fetch of every page."""
    return landed_station_records(spark, folder).drop("request_url", "fetched_at", "position")


def clean_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return clean(inputs.raw_complaints(spark, folder), CLEAN_RULES["complaints"])


def clean_fuel_economy(spark: SparkSession, folder: str) -> DataFrame:
    return clean(inputs.fuel_economy(spark, folder), CLEAN_RULES["fuel_economy"])


def clean_stations(spark: SparkSession, folder: str) -> DataFrame:
    return clean(raw_stations(spark, folder), CLEAN_RULES["stations"])


def prepared_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(clean_complaints(spark, folder), PREPARE_COMPLAINTS)


def prepared_fuel_economy(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(clean_fuel_economy(spark, folder), PREPARE_FUEL_ECONOMY)


def prepared_stations(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(clean_stations(spark, folder), PREPARE_STATIONS)
