"""Profiles of the raw datasets, one report per question and one combined report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorstar.operators import profiling
from motorstar.operators.modelling import union_by_name
from motorstar.plans import inputs


def _tables(spark: SparkSession, folder: str):
    return [(name, inputs.read_table(spark, folder, name)) for name in inputs.LANDED_TABLES]


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return union_by_name(profiling.shape(df, name) for name, df in _tables(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    frames = [profiling.column_profile(df, name) for name, df in _tables(spark, folder)]
    return union_by_name(frames).select("table_name", "position", "column_name", "data_type", "non_null")


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    frames = [profiling.column_profile(df, name) for name, df in _tables(spark, folder)]
    return union_by_name(frames).select("table_name", "position", "column_name", "missing")


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return union_by_name(profiling.duplicates(df, name) for name, df in _tables(spark, folder))


def profile_top_missing(spark: SparkSession, folder: str) -> DataFrame:
    frames = [profiling.column_profile(df, name) for name, df in _tables(spark, folder)]
    return profiling.top_missing(union_by_name(frames))


def profile_report(frames) -> DataFrame:
    """The combined report for (name, DataFrame) pairs: one row per column of each table."""
    report = union_by_name(profiling.full_profile(df, name) for name, df in frames)
    ranked = profiling.rank_missing(report)
    return ranked.select("table_name", "position", "column_name", "data_type", "non_null", "missing",
                         "table_rows", "table_columns", "table_duplicates", "missing_rank")


def job_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile_report(_tables(spark, folder))
