"""Single-operator queries: each applies one operator to a landed table or a prepared dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorstar.functions import standardized_names
from motorstar.operators import cleaning, projection
from motorstar.operators.keys import add_surrogate_key, ordered_positions
from motorstar.operators.modelling import group_keep_nulls as group_op, lookup
from motorstar.plans import datasets, inputs, star
from motorstar.presets import COMPLAINT_POSITIONS, DIM_LOCATION
from motorstar.specs import Measure


def clean_generic(spark: SparkSession, folder: str) -> DataFrame:
    """Generic cleaning of the source catalog, a dataset without rules of its own."""
    return cleaning.clean_generic(inputs.source_catalog(spark, folder))


def clean_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.clean_complaints(spark, folder)


def clean_fuel_economy(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.clean_fuel_economy(spark, folder)


def clean_stations(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.clean_stations(spark, folder)


def prepare_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.prepared_complaints(spark, folder)


def prepare_fuel_economy(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.prepared_fuel_economy(spark, folder)


def prepare_stations(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.prepared_stations(spark, folder)


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Original and standardized name of every column of two landed tables.

    Fails, naming both originals, if two columns of one table would collide.
    """
    frames = []
    for table in ("fuel_economy", "complaint_archives"):
        names = inputs.read_table(spark, folder, table).columns
        new = standardized_names(names)
        rows = [(table, i, old, n) for i, (old, n) in enumerate(zip(names, new))]
        frames.append(spark.createDataFrame(
            rows, "table_name string, position int, original_name string, standardized_name string"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Positional complaint columns of the landed archives renamed to field names."""
    parsed = archive_rows(spark, folder)
    return projection.rename_columns(parsed, COMPLAINT_POSITIONS)


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    from motorstar.plans import landing
    return landing.source_zip_delimited(spark, folder)


def select_existing(spark: SparkSession, folder: str) -> DataFrame:
    named = cleaning.standardize_columns(inputs.fuel_economy(spark, folder))
    return projection.select_existing(
        named, ["make", "model", "year", "fueltype", "evmotor", "city08", "highway08", "comb08",
                "co2", "fuelcost08"])


def filter_null_or_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_null_or_nonnegative(inputs.fuel_economy(spark, folder), "comb08")


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return projection.drop_null_keys(inputs.complaint_records(spark, folder),
                                     ["make", "model", "model_year"])


def stringify_nested(spark: SparkSession, folder: str) -> DataFrame:
    flat = datasets.landed_station_records(spark, folder, latest_only=False)
    nested = flat.select("request_url", "fetched_at", "position", "ev_connector_types",
                         "ev_network_ids_posts", "ev_network_ids_station")
    return cleaning.stringify_nested(nested)


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_text(inputs.complaint_records(spark, folder))


def uppercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.uppercase_columns(inputs.fuel_economy(spark, folder),
                                      ["make", "model", "fuelType", "trany", "drive"])


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["make", "model", "component", "city", "state"]
    records = inputs.complaint_records(spark, folder).select("record_id", "landed_at", *keys)
    return projection.normalize_keys(records, keys)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    measures = ["year", "city08", "highway08", "comb08", "co2", "fuelCost08"]
    fuel = inputs.fuel_economy(spark, folder).select("id", *measures)
    return cleaning.coerce_numeric(fuel, measures)


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    records = inputs.complaint_records(spark, folder).select("record_id", "landed_at", "injuries", "deaths")
    return projection.fill_missing(records, ["injuries", "deaths"])


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(inputs.fuel_economy(spark, folder))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    return projection.union_sources(
        [datasets.prepared_complaints(spark, folder), datasets.prepared_fuel_economy(spark, folder)],
        ["make", "model", "model_year"])


def dimension_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Location key of each prepared complaint, null matching null."""
    complaints = datasets.prepared_complaints(spark, folder).select("complaint_id", "state", "city")
    return lookup(complaints, star.dim_location(spark, folder), DIM_LOCATION.columns, DIM_LOCATION.key,
                  required=DIM_LOCATION.required)


def group_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return group_op(datasets.prepared_complaints(spark, folder), ["state", "component"],
                    [Measure("records", "complaint_id", "rows"),
                     Measure("complaints", "complaint_id", "count"),
                     Measure("injuries", "injuries", "sum")])


def agg_count_non_null(spark: SparkSession, folder: str) -> DataFrame:
    return group_op(datasets.prepared_stations(spark, folder), ["state"],
                    [Measure("station_count", "station_name", "count"),
                     Measure("rows", "station_name", "rows")])


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    return group_op(datasets.prepared_fuel_economy(spark, folder), ["fuel_type"],
                    [Measure("total_co2", "co2", "sum"), Measure("total_fuel_cost", "fuelcost08", "sum")])


def agg_mean(spark: SparkSession, folder: str) -> DataFrame:
    return group_op(datasets.prepared_fuel_economy(spark, folder), ["fuel_type"],
                    [Measure("avg_comb08", "comb08", "mean"), Measure("values", "comb08", "count")])


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct components (null included) numbered 1..N, null last."""
    components = datasets.prepared_complaints(spark, folder).select("component").distinct()
    return add_surrogate_key(components, "component_key", ["component"])


def sort_nulls_last(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared stations sorted by state, city (nulls last) with their position."""
    rows = datasets.prepared_stations(spark, folder).select("state", "city")
    ranked = ordered_positions(rows, ["state", "city"], tie_break=True)
    return ranked.select(F.col("_pos").cast("bigint").alias("sort_position"), "state", "city")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five complaint records by (record_id, landed_at): a top-k, not a full sort."""
    records = inputs.complaint_records(spark, folder)
    first = records.orderBy("record_id", "landed_at").limit(5)
    # Five rows at most: the numbering window runs over the top-k result only.
    w = Window.orderBy("record_id", "landed_at")
    return first.select(F.row_number().over(w).cast("int").alias("preview_rank"), *records.columns)
