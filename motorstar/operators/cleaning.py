"""Dataset cleaning: standardized names, nested values as text, tidied text,
exact duplicates removed, then per-dataset rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.functions import (
    clean_text as clean_text_expr, is_nested, standardized_names, to_json_text,
    to_number, upper_strip, CLEAN_NULL_WORDS,
)
from motorstar.specs import CleanRules


def q(name: str) -> str:
    """Quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    return F.col(q(name))


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standardized form; fails on a collision."""
    return df.toDF(*standardized_names(df.columns))


def stringify_nested(df: DataFrame) -> DataFrame:
    """Turn list-, map- and object-valued columns into compact JSON text."""
    return df.select(*[
        (to_json_text(col(f.name), f.dataType) if is_nested(f.dataType) else col(f.name)).alias(f.name)
        for f in df.schema.fields])


def clean_text(df: DataFrame, null_words=CLEAN_NULL_WORDS) -> DataFrame:
    """Strip every text column and null the exact ``null_words``; other columns pass."""
    return df.select(*[
        (clean_text_expr(col(f.name), null_words) if isinstance(f.dataType, T.StringType)
         else col(f.name)).alias(f.name)
        for f in df.schema.fields])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row; nulls compare equal, text compares exactly.

    Planned as a hash aggregate with a map-side partial step, so a group of
    copies collapses before the shuffle however large it is.
    """
    return df.dropDuplicates()


def clean_generic(df: DataFrame, null_words=CLEAN_NULL_WORDS) -> DataFrame:
    """Generic cleaning in one projection followed by one distinct.

    Order matters and is kept: names standardized, nested values to text,
    text tidied, then exact duplicates removed (before any upper-casing, so
    rows differing only in case both stay).
    """
    named = standardize_columns(df)
    tidy = named.select(*[
        (clean_text_expr(col(f.name), null_words) if isinstance(f.dataType, T.StringType)
         else clean_text_expr(to_json_text(col(f.name), f.dataType), null_words) if is_nested(f.dataType)
         else col(f.name)).alias(f.name)
        for f in named.schema.fields])
    return drop_duplicate_rows(tidy)


def apply_rules(df: DataFrame, rules: CleanRules) -> DataFrame:
    """Dataset-specific rules after generic cleaning; absent columns are skipped."""
    present = set(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    upper = [c for c in rules.uppercase if c in present]
    numeric = [c for c in rules.numeric if c in present]
    out = df
    if upper or numeric:
        exprs = []
        for f in df.schema.fields:
            c = col(f.name)
            if f.name in numeric:
                c = to_number(c, types[f.name])
            elif f.name in upper:
                c = upper_strip(c)
            exprs.append(c.alias(f.name))
        out = df.select(*exprs)
    for c in rules.non_negative:
        if c in present:
            out = out.where(col(c).isNull() | (col(c) >= 0))
    return out


def clean(df: DataFrame, rules: CleanRules | None = None) -> DataFrame:
    """Generic cleaning, then ``rules`` (none means generic only)."""
    cleaned = clean_generic(df)
    return apply_rules(cleaned, rules) if rules is not None else cleaned


def filter_null_or_nonnegative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column``, read as a number, is null or at least zero."""
    types = {f.name: f.dataType for f in df.schema.fields}
    value = to_number(col(column), types[column])
    return df.where(value.isNull() | (value >= 0))


def uppercase_columns(df: DataFrame, columns) -> DataFrame:
    """Upper-case and strip the listed columns, keeping the others."""
    wanted = set(columns)
    return df.select(*[(upper_strip(col(c)) if c in wanted else col(c)).alias(c) for c in df.columns])


def coerce_numeric(df: DataFrame, columns) -> DataFrame:
    """Read the listed columns as numbers, keeping the others."""
    wanted = set(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[(to_number(col(c), types[c]) if c in wanted else col(c)).alias(c)
                       for c in df.columns])
