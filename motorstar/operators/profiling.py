"""Dataset profiles as DataFrames: shape, column inventory, missing values, duplicates.

A column inventory is one aggregation (one scan, no shuffle) whose single
row is turned into one row per column with ``inline``.  The full report groups
by the whole row once: copies collapse map-side, and the same pass yields row
counts, duplicate counts and per-column non-null counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.functions import to_json_text
from motorstar.operators.cleaning import col


def _is_float(data_type) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def _digested(df: DataFrame) -> DataFrame:
    """Binary and long text values as digests, so that grouping whole rows does not move them."""
    def short(f):
        c = col(f.name)
        if isinstance(f.dataType, T.BinaryType):
            return F.sha2(c, 256).alias(f.name)
        if isinstance(f.dataType, T.StringType):
            # A digest with its mark is longer than any text that stays as it is.
            return F.when(F.length(c) > 64, F.concat(F.lit("#"), F.sha2(c.cast("binary"), 256))).otherwise(c).alias(f.name)
        return c
    return df.select(*[short(f) for f in df.schema.fields])


def _comparable(df: DataFrame) -> DataFrame:
    """Maps (and anything holding them) as JSON text, so that every column can be grouped."""
    def has_map(dt):
        if isinstance(dt, T.MapType):
            return True
        if isinstance(dt, T.ArrayType):
            return has_map(dt.elementType)
        if isinstance(dt, T.StructType):
            return any(has_map(f.dataType) for f in dt.fields)
        return False
    if not any(has_map(f.dataType) for f in df.schema.fields):
        return df
    return df.select(*[(to_json_text(col(f.name), f.dataType) if has_map(f.dataType) else col(f.name))
                       .alias(f.name) for f in df.schema.fields])


def _inventory(df: DataFrame, table_name: str, counts: list, rows_col, extra=()) -> DataFrame:
    entries = []
    for i, f in enumerate(df.schema.fields):
        nn, nan = counts[i]
        entries.append(F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (nn - nan).cast("bigint").alias("non_null"),
            (rows_col - nn + nan).cast("bigint").alias("missing")))
    return entries


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, position, column_name, data_type, non_null, missing, table_rows.

    Missing means null or floating-point NaN; text such as '' is a value.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(col(f.name)).alias(f"_nn{i}"))
        aggs.append((F.count_if(F.isnan(col(f.name))) if _is_float(f.dataType) else F.lit(0)).alias(f"_nan{i}"))
    one = df.agg(*aggs)
    counts = [(F.col(f"_nn{i}"), F.col(f"_nan{i}")) for i in range(len(fields))]
    entries = _inventory(df, table_name, counts, F.col("_rows"))
    return one.select(F.lit(table_name).alias("table_name"), F.col("_rows").cast("bigint").alias("table_rows"),
                      F.inline(F.array(*entries)))


def shape(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, rows, columns."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, duplicate_rows: copies of a full row beyond its first occurrence."""
    grouped = _digested(_comparable(df)).groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")) \
        .select(F.lit(table_name).alias("table_name"), "duplicate_rows")


def full_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Column inventory plus table rows, columns and duplicates, from one grouping of whole rows."""
    fields = df.schema.fields
    grouped = _digested(_comparable(df)).groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.coalesce(F.sum("_copies"), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("_dups")]
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs.append(F.coalesce(F.sum(F.when(c.isNotNull(), F.col("_copies"))), F.lit(0)).alias(f"_nn{i}"))
        nan = (F.coalesce(F.sum(F.when(F.isnan(c), F.col("_copies"))), F.lit(0)) if _is_float(f.dataType)
               else F.lit(0))
        aggs.append(nan.alias(f"_nan{i}"))
    one = grouped.agg(*aggs)
    counts = [(F.col(f"_nn{i}"), F.col(f"_nan{i}")) for i in range(len(fields))]
    entries = _inventory(df, table_name, counts, F.col("_rows"))
    return one.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").cast("bigint").alias("table_rows"),
        F.lit(len(fields)).cast("int").alias("table_columns"),
        F.col("_dups").cast("bigint").alias("table_duplicates"),
        F.inline(F.array(*entries)))


def rank_missing(profile: DataFrame, k: int = 10) -> DataFrame:
    """Rank each table's columns by missing values (desc), ties by position; ranks beyond ``k`` are null.

    The input has one row per column, so the window runs over metadata-sized data.
    """
    w = Window.partitionBy("table_name").orderBy(F.desc("missing"), F.asc("position"))
    ranked = profile.withColumn("_rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("missing_rank", F.when(F.col("_rank") <= k, F.col("_rank"))).drop("_rank")


def top_missing(profile: DataFrame, k: int = 10) -> DataFrame:
    """table_name, rank, column_name, position, missing for the ``k`` most-missing columns per table."""
    ranked = rank_missing(profile, k)
    return ranked.where(F.col("missing_rank").isNotNull()).select(
        "table_name", F.col("missing_rank").alias("rank"), "column_name", "position", "missing")
