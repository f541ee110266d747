"""Writing datasets out and reading them back: layers, CSV exports, relational tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from motorstar.operators.modelling import union_by_name
from motorstar.plans import inputs
from motorstar.session import new_work_dir
from motorstar.sinks import csv_export, tables
from motorstar.sinks.layers import Lake


def sink_parquet_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Write fuel_economy into the raw layer twice; the read-back holds one copy."""
    lake = Lake(spark, new_work_dir(spark, "layer"))
    fuel = inputs.fuel_economy(spark, folder)
    lake.write(fuel, "raw", "fuel_economy")
    lake.write(fuel, "raw", "fuel_economy")
    return lake.read("raw", "fuel_economy")


def source_parquet_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store complaint_records as the raw dataset 'vehicle_complaints' and read it back."""
    lake = Lake(spark, new_work_dir(spark, "layer"))
    lake.write(inputs.complaint_records(spark, folder), "raw", "vehicle_complaints")
    return lake.read("raw", "vehicle_complaints")


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export complaint_records as CSV and parse the export back (text, landed_at a timestamp)."""
    records = inputs.complaint_records(spark, folder)
    path = csv_export.export_csv(records, f"{new_work_dir(spark, 'csv')}/complaint_records")
    schema = T.StructType([T.StructField(f.name, T.TimestampNTZType() if f.name == "landed_at"
                                         else T.StringType()) for f in records.schema.fields])
    return csv_export.read_csv_export(spark, path, schema)


def _database(spark: SparkSession, name: str) -> str:
    database = f"motorstar_{name}_{uuid.uuid4().hex[:10]}"
    tables.ensure_database(spark, database, f"{new_work_dir(spark, 'warehouse')}")
    return database


def sink_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace-load fuel_economy into a table twice; the table holds one copy."""
    database = _database(spark, "load")
    fuel = inputs.fuel_economy(spark, folder)
    tables.replace_table(fuel, "fuel_economy", database)
    name = tables.replace_table(fuel, "fuel_economy", database)
    return spark.table(name)


def sink_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Portable definitions of complaint_records and source_catalog; targets created and loaded."""
    database = _database(spark, "typed")
    root = new_work_dir(spark, "ddl")
    frames = []
    for name in ("complaint_records", "source_catalog"):
        df = inputs.read_table(spark, folder, name)
        tables.create_typed_table(df, name, database)
        spark.createDataFrame([(tables.portable_ddl(df.schema, name),)], "ddl string").coalesce(1) \
            .write.mode("overwrite").text(f"{root}/{name}")
        frames.append(tables.definition_rows(spark, df.schema, name))
    return union_by_name(frames)
