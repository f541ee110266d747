"""Renames, tolerant projections, required-key filters and the prepare step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motorstar.functions import fill_zero, normalize_key, to_number
from motorstar.operators.cleaning import col
from motorstar.specs import PrepareSpec


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename by ``mapping``; names the frame lacks are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_existing(df: DataFrame, columns) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    have = set(df.columns)
    return df.select(*[col(c) for c in columns if c in have])


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def drop_null_keys(df: DataFrame, columns) -> DataFrame:
    """Drop rows with a null in any listed column."""
    return df.na.drop("any", subset=list(columns))


def prepare(df: DataFrame, spec: PrepareSpec) -> DataFrame:
    """Rename, project, normalize keys and read numbers in a single projection."""
    renamed = rename_columns(df, spec.rename)
    require_columns(renamed, spec.required, "prepared dataset")
    types = {f.name: f.dataType for f in renamed.schema.fields}
    exprs = []
    for name in spec.keep:
        if name not in types:
            continue
        c = col(name)
        if name in spec.keys:
            c = normalize_key(c)
        elif name in spec.numeric or name in spec.fill_zero:
            c = to_number(c, types[name])
            if name in spec.fill_zero:
                c = fill_zero(c)
        exprs.append(c.alias(name))
    return renamed.select(*exprs)


def normalize_keys(df: DataFrame, columns) -> DataFrame:
    wanted = set(columns)
    return df.select(*[(normalize_key(col(c)) if c in wanted else col(c)).alias(c) for c in df.columns])


def fill_missing(df: DataFrame, columns) -> DataFrame:
    """Read the listed columns as numbers and default missing values to 0."""
    wanted = set(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[(fill_zero(to_number(col(c), types[c])) if c in wanted else col(c)).alias(c)
                       for c in df.columns])


def union_sources(frames, columns) -> DataFrame:
    """Combine frames by column name over ``columns`` and keep each distinct row once."""
    parts = [f.select(*[col(c) for c in columns]) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
