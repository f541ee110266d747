"""Profiles against pandas, and writers read back after writing twice."""

import os

import pandas as pd
import pytest

from motorstar.operators import profiling
from motorstar.operators.cleaning import clean_generic
from motorstar.sinks import csv_export, tables
from motorstar.sinks.layers import Lake


def test_profiles_match_pandas_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for name in ("complaint_records", "fuel_economy", "source_catalog"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        pdf = pd.read_parquet(f"{folder}/{name}.parquet")
        report = {r["column_name"]: r for r in profiling.full_profile(df, name).collect()}
        assert all(report[c]["missing"] == int(pdf[c].isna().sum()) for c in pdf.columns)
        assert all(report[c]["table_rows"] == len(pdf) for c in pdf.columns)
        assert profiling.duplicates(df, name).collect()[0]["duplicate_rows"] == int(pdf.duplicated().sum())
        plain = {r["column_name"]: r["non_null"] for r in profiling.column_profile(df, name).collect()}
        assert plain == {c: report[c]["non_null"] for c in pdf.columns}


def test_duplicates_of_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "x string")
    assert profiling.duplicates(df, "t").collect()[0]["duplicate_rows"] == 2
    assert profiling.duplicates(df.limit(0), "t").collect()[0]["duplicate_rows"] == 0


def test_generic_clean_keeps_case_and_drops_padded_copies(spark):
    df = spark.createDataFrame([(" A ", [1]), ("A", [1]), ("a", [1]), ("nan", None), (None, None)],
                               "`Col Name` string, `l-x` array<int>")
    got = sorted((tuple(r) for r in clean_generic(df).collect()), key=str)
    assert clean_generic(df).columns == ["col_name", "l_x"]
    assert got == sorted([("A", "[1]"), ("a", "[1]"), (None, None)], key=str)


def test_layer_write_twice_keeps_one_copy(spark, scratch):
    lake = Lake(spark, scratch)
    df = spark.createDataFrame([(1, " x "), (1, " x "), (2, None)], "id bigint, t string")
    lake.write(df, "raw", "d")
    lake.write(df, "raw", "d")
    assert sorted(tuple(r) for r in lake.read("raw", "d").collect()) == sorted(tuple(r) for r in df.collect())
    assert lake.datasets("raw") == ["d"]


def test_a_failed_write_keeps_the_earlier_rows(spark, scratch):
    lake = Lake(spark, scratch)
    failing = spark.range(4).selectExpr("if(id = 3, cast(raise_error('made up') as bigint), id) as id")
    with pytest.raises(Exception, match="made up"):
        lake.write(failing, "raw", "d")
    assert not lake.exists("raw", "d") and lake.datasets("raw") == []
    lake.write(spark.range(5), "raw", "d")
    with pytest.raises(Exception, match="made up"):
        lake.write(failing, "raw", "d")
    assert lake.read("raw", "d").count() == 5
    lake.write(lake.read("raw", "d").where("id > 1"), "raw", "d")
    lake.write(lake.read("raw", "d").where("id > 2"), "raw", "d")
    assert sorted(r.id for r in lake.read("raw", "d").collect()) == [3, 4]


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up values with padding, quotes, commas, tabs and line breaks.
    values = [(1, ' pad ', 'a,"b"', "line\nbreak", "\tt "), (2, None, "", "é", "x")]
    df = spark.createDataFrame(values, "id bigint, a string, b string, c string, d string")
    path = csv_export.export_csv(df, os.path.join(scratch, "out"))
    csv_export.export_csv(df, path)
    text = "\n".join(r[0] for r in spark.read.option("wholetext", "true").text(path).collect())
    assert '1," pad ","a,""b""","line\nbreak","\tt "' in text and '2,,"",é,x' in text
    empty = csv_export.export_csv(df.limit(0), os.path.join(scratch, "empty"))
    assert [r[0] for r in spark.read.text(empty).collect()] == ["id,a,b,c,d"]
    back = csv_export.read_csv_export(spark, path, "id string, a string, b string, c string, d string")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("1", " pad ", 'a,"b"', "line\nbreak", "\tt "), ("2", None, None, "é", "x")]


def test_replace_table_is_idempotent_and_ddl_is_portable(spark, scratch):
    tables.ensure_database(spark, "motorstar_test_db", os.path.join(scratch, "wh"))
    df = spark.createDataFrame([(1, 1.5, True, "x" * 300)], "a bigint, b double, c boolean, `d e` string")
    tables.replace_table(df, "t", "motorstar_test_db")
    name = tables.replace_table(df, "t", "motorstar_test_db")
    assert spark.table(name).count() == 1
    ts = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01 00:00:00' AS t").schema
    assert [c[3] for c in tables.portable_columns(df.schema)] == ["INT", "FLOAT", "BIT", "VARCHAR(255)"]
    assert tables.portable_columns(ts)[0][3] == "DATETIME"
    assert "    d_e VARCHAR(255)" in tables.portable_ddl(df.schema, "t")
    typed = tables.create_typed_table(df, "typed", "motorstar_test_db")
    assert spark.table(typed).collect()[0]["d e"] == "x" * 300
