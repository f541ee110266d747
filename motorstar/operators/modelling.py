"""Star-schema building: dimensions, null-safe lookups and aggregated facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorstar.operators.cleaning import col
from motorstar.operators.keys import add_surrogate_key
from motorstar.specs import DimensionSpec, FactSpec, Measure


def union_by_name(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_dimension(frames, spec: DimensionSpec, *, partitions: int | None = None) -> DataFrame:
    """Distinct natural-key tuples of ``frames`` with required parts present, numbered 1..N.

    The result is checkpointed by the numbering step, so it can be reused by
    several facts without being recomputed.
    """
    cols = list(spec.columns)
    tuples = union_by_name([f.select(*[col(c) for c in cols]) for f in frames])
    tuples = tuples.na.drop("any", subset=list(spec.required)).distinct()
    return add_surrogate_key(tuples, spec.key, cols, partitions=partitions, unique=True)


def lookup(left: DataFrame, dim: DataFrame, on, key: str, *, required=None) -> DataFrame:
    """Attach ``dim``'s ``key`` to each ``left`` row by a many-to-one left match on ``on``.

    Nulls match nulls (``eqNullSafe``); rows without a match keep a null key
    and the row count never changes.  ``required`` names the ``on`` columns a
    dimension row always has: a left row with a null there cannot match.  Such
    rows share their null keys, so each gets a number that no dimension row has,
    which spreads them over the join's partitions.  Spark broadcasts the
    dimension if its size is below the session's threshold.
    """
    on = list(on)
    required = list(on if required is None else required)
    can_match = F.lit(True)
    for c in required:
        can_match = can_match & col(c).isNotNull()
    spread = F.when(can_match, F.lit(0)).otherwise(1 + F.pmod(F.xxhash64(*[col(c) for c in left.columns]), F.lit(4096)))
    right = dim.select(col(key), F.lit(0).cast("bigint").alias("_dim_spread"), *[col(c).alias(f"_dim_{c}") for c in on])
    joined = left.withColumn("_spread", spread.cast("bigint"))
    match = [col(c).eqNullSafe(F.col(f"_dim_{c}")) for c in on] + [F.col("_spread") == F.col("_dim_spread")]
    return joined.join(right, match, "left").drop("_spread", "_dim_spread", *[f"_dim_{c}" for c in on])


def _aggregate(m: Measure):
    c = col(m.column)
    if m.how == "count":
        return F.count(c).cast("bigint").alias(m.name)
    if m.how == "sum":
        return F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(m.name)
    if m.how == "mean":
        return F.avg(c).alias(m.name)
    if m.how == "rows":
        return F.count(F.lit(1)).cast("bigint").alias(m.name)
    raise ValueError(f"unknown aggregate {m.how!r} for {m.name}")


def group_keep_nulls(df: DataFrame, keys, measures) -> DataFrame:
    """Group on ``keys`` (a null key is a group of its own) with named aggregates."""
    return df.groupBy(*[col(k) for k in keys]).agg(*[_aggregate(m) for m in measures])


def build_fact(df: DataFrame, dims: dict, spec: FactSpec, *, partitions: int | None = None) -> DataFrame:
    """Look up each dimension key, aggregate at the grain, number the groups 1..N.

    ``dims`` maps a dimension name to its (materialized) DataFrame.  Groups are
    numbered in ascending grain order, nulls last.
    """
    out = df
    for d in spec.dimensions:
        out = lookup(out, dims[d.name], d.columns, d.key, required=d.required)
    grouped = group_keep_nulls(out, spec.grain, spec.measures)
    return add_surrogate_key(grouped, spec.key, spec.grain, partitions=partitions, unique=True)
