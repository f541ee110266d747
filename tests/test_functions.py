import pytest
from pyspark.sql import functions as F

from motorstar.functions import (
    WHITESPACE, clean_text, normalize_key, standardize_name, standardized_names, to_number, upper_strip,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_whitespace_set_matches_python_isspace():
    assert len(WHITESPACE) == 29
    assert all(c.isspace() for c in WHITESPACE)
    assert " " in WHITESPACE and "　" in WHITESPACE and "\x1c" in WHITESPACE


def test_clean_text_strips_unicode_whitespace_and_nulls_exact_words(spark):
    values = ["nan", "None", "NaN", "none", "\ta ", "　", "", None, " N/A "]
    assert one_column(spark, values, clean_text) == [None, None, "NaN", "none", "a", None, None, None, "N/A"]


def test_normalize_key_upper_cases_before_null_words(spark):
    values = ["nan", "None", "NaN", "none", " acme ", "N/A", " ", None, "straße"]
    assert one_column(spark, values, normalize_key) == [None, None, None, None, "ACME", "N/A", None, None,
                                                        "STRASSE"]


def test_upper_strip_keeps_null_and_empty(spark):
    assert one_column(spark, [" a ", "", None, "none"], upper_strip) == ["A", "", None, "NONE"]


def test_to_number_accepts_only_plain_decimals(spark):
    values = ["12", "1e3", "2020.0", " 24 ", "-1", ".5", "1.", "inf", "-Infinity",
              "1d", "0x1p3", "1,000", "NaN", "", "24 mpg", "NA", None]
    got = one_column(spark, values, to_number)
    assert got[:9] == [12.0, 1000.0, 2020.0, 24.0, -1.0, 0.5, 1.0, float("inf"), float("-inf")]
    assert got[9:] == [None] * 8


def test_to_number_on_doubles_turns_nan_into_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(to_number(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [1.5, None, None]


def test_standardize_names():
    assert standardize_name(" Fuel-Type/Code ") == "fuel_type_code"
    assert standardize_name("A  B") == "a__b"
    assert standardize_name("g.X") == "g.x"
    assert standardize_name("fuelType") == "fueltype"
    with pytest.raises(ValueError, match="'a b'.*'a-b'"):
        standardized_names(["a b", "a-b"])
