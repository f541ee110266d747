"""Reading the landed sources: archives, API pages and the catalog that describes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.plans import datasets, inputs
from motorstar.presets import COMPLAINT_FIELD_COUNT
from motorstar.session import new_work_dir
from motorstar.sinks.layers import Lake
from motorstar.sources import archives, catalog, delimited, fetch, json_pages

COMPLAINTS_KEY = "vehicle_complaints"


def complaint_settings(spark: SparkSession, folder: str) -> dict:
    """Member choice and dialect of the complaint archives, from their catalog entry."""
    entry = inputs.catalog_entry(spark, folder, COMPLAINTS_KEY)
    spec_dialect = catalog.dialect(catalog.SourceSpec(**{
        k: v for k, v in entry.items() if k in catalog.SourceSpec.__dataclass_fields__}))
    return {"inner_file": entry.get("inner_file"), **spec_dialect}


def source_catalog_read(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.resolve_readers(inputs.source_catalog(spark, folder))


def source_zip_manifest(spark: SparkSession, folder: str) -> DataFrame:
    settings = complaint_settings(spark, folder)
    return archives.zip_manifest(inputs.complaint_archives(spark, folder), settings["inner_file"])


def complaint_lines(spark: SparkSession, folder: str, max_lines: int | None = None) -> DataFrame:
    settings = complaint_settings(spark, folder)
    return archives.archive_lines(inputs.complaint_archives(spark, folder), settings["inner_file"],
                                  settings["encoding"], max_lines=max_lines)


def landed(spark: SparkSession, name: str, rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Write a raw dataset, and the inputs it had to leave out with their reason; return the rows as stored."""
    lake = Lake(spark, new_work_dir(spark, "landed"))
    lake.write(rejected, "quarantine", name)
    lake.write(rows, "raw", name)
    return lake.read("raw", name)


def source_zip_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept line of every readable archive's data member, 20 positional text fields."""
    settings = complaint_settings(spark, folder)
    lines, manifest = archives.unpack(inputs.complaint_archives(spark, folder), settings["inner_file"], settings["encoding"])
    rows = archives.parse_lines(lines, settings["delimiter"], COMPLAINT_FIELD_COUNT)
    return landed(spark, "vehicle_complaints", rows, archives.rejected_archives(manifest))


def ingest_complaint_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The raw complaint dataset landed from the archives: positional fields only."""
    return source_zip_delimited(spark, folder).drop("path", "line_no")


def land_zipped_csv(spark: SparkSession, name: str, listing: DataFrame, delimiter: str = ",",
                    encoding: str = "UTF-8") -> DataFrame:
    """Land ZIP archives (path, content) of CSV files with headers as one raw dataset, columns matched by name."""
    records, manifest = archives.unpack(listing, None, encoding, delimiter)
    rows = archives.parse_with_headers(records, delimiter)
    if rows is None:
        raise ValueError(f"no archive of {name} holds a header")
    return landed(spark, name, rows, archives.rejected_archives(manifest))


def source_skip_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    settings = complaint_settings(spark, folder)
    return archives.skip_counts(complaint_lines(spark, folder), settings["delimiter"],
                                COMPLAINT_FIELD_COUNT)


def profile_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten raw lines of each readable archive's data member (a sample by design)."""
    lines = complaint_lines(spark, folder, max_lines=10).where("line is not null")
    return lines.select("path", "member", F.col("line_no").cast("int"), "line")


def source_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Station records of every usable fetch, re-fetches included, nested values kept."""
    return json_pages.extract_records(
        inputs.station_pages(spark, folder), datasets.station_record_path(spark, folder),
        json_pages.STATION_RECORD_SCHEMA, latest_only=False,
        numeric_fields=json_pages.STATION_NUMERIC_FIELDS)


def json_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return json_pages.flatten(source_json_records(spark, folder))


def ingest_station_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw station dataset: records of each page's newest usable fetch, flattened."""
    return landed(spark, "fuel_stations", datasets.raw_stations(spark, folder), rejected_station_fetches(spark, folder))


def rejected_station_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return json_pages.rejected_fetches(inputs.station_pages(spark, folder),
                                       datasets.station_record_path(spark, folder),
                                       json_pages.STATION_RECORD_SCHEMA)


def source_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-column type inference for the fuel economy file, every value taken as text."""
    return delimited.infer_types(inputs.fuel_economy(spark, folder))


def source_fetch_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every supported catalog source's URL in parallel and land the payloads; the manifest."""
    urls = fetch.catalog_urls(inputs.source_catalog(spark, folder), catalog.READERS)
    return fetch.land_fetches(urls, f"{new_work_dir(spark, 'fetch')}/fetches")


def station_rejected_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable station API fetches with their reason (http status, empty or malformed body)."""
    return rejected_station_fetches(spark, folder)
