"""Relational targets: replace-loads and portable table definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOAT_TYPES = (T.FloatType, T.DoubleType)
_TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)


def portable_type(data_type: T.DataType) -> str:
    """The portable column type: INT, FLOAT, DATETIME, BIT or VARCHAR(255)."""
    if isinstance(data_type, _INTEGER_TYPES):
        return "INT"
    if isinstance(data_type, _FLOAT_TYPES):
        return "FLOAT"
    if isinstance(data_type, _TIMESTAMP_TYPES):
        return "DATETIME"
    if isinstance(data_type, T.BooleanType):
        return "BIT"
    return "VARCHAR(255)"


def safe_name(name: str) -> str:
    return str(name).replace(" ", "_")


def portable_columns(schema: T.StructType) -> list[tuple[int, str, str, str]]:
    """(position, column_name, source_type, ddl_type) for each column."""
    return [(i, safe_name(f.name), f.dataType.simpleString(), portable_type(f.dataType))
            for i, f in enumerate(schema.fields)]


def portable_ddl(schema: T.StructType, table_name: str) -> str:
    """CREATE TABLE text in the portable dialect; no keys or null constraints."""
    body = ",\n".join(f"    {name} {ddl}" for _, name, _, ddl in portable_columns(schema))
    return f"CREATE TABLE {table_name} (\n{body}\n);\n"


def definition_rows(spark: SparkSession, schema: T.StructType, table_name: str) -> DataFrame:
    """The portable definition as rows: table_name, position, column_name, source_type, ddl_type."""
    rows = [(table_name, *r) for r in portable_columns(schema)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, source_type string, ddl_type string")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{clause}")


def replace_table(df: DataFrame, table: str, database: str | None = None) -> str:
    """Load ``df`` into a catalog table, replacing its contents (created when absent)."""
    name = f"{_quote(database)}.{_quote(table)}" if database else _quote(table)
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return name


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """The same replace-load into a JDBC database (the driver must be on the classpath)."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def lossless_ddl(schema: T.StructType, qualified_name: str) -> str:
    """A Spark CREATE TABLE keeping every value: native types, quoted names."""
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    return f"CREATE TABLE IF NOT EXISTS {qualified_name} ({cols}) USING parquet"


def create_typed_table(df: DataFrame, table: str, database: str | None = None) -> str:
    """Create the target from the frame's schema (lossless types) and load it, replacing rows."""
    spark = df.sparkSession
    name = f"{_quote(database)}.{_quote(table)}" if database else _quote(table)
    spark.sql(lossless_ddl(df.schema, name))
    df.write.insertInto(name, overwrite=True)
    return name
