"""Dense surrogate keys 1..N in sort order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the sort key (nulls last), sorted
within each partition and checkpointed to the shared checkpoint folder, which
fixes the sampled range bounds and the row order.  Each row's position inside
its partition comes from ``monotonically_increasing_id`` (partition index in
the upper bits, row index in the low 33 bits); a tiny table of per-partition
row counts, one row per partition, gives each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorstar.operators.cleaning import col
from motorstar.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def sort_columns(order_by):
    """Ascending, nulls-last sort expressions for column names."""
    return [col(c).asc_nulls_last() for c in order_by]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_positions(df: DataFrame, order_by, *, partitions: int | None = None,
                      tie_break: bool = False) -> DataFrame:
    """Return ``df`` with a ``_pos`` column: its 1-based rank in ``order_by`` order (nulls last).

    Set ``tie_break`` when the sort key may repeat: rows are then also ordered
    by a per-row id, so the range bounds can split one hot key over several
    partitions; tied rows get consecutive positions in arbitrary order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = list(df.columns)
    order = sort_columns(order_by)
    source = df
    if tie_break:
        source = df.withColumn("_tie", F.monotonically_increasing_id())
        order = order + [F.col("_tie").asc()]
    ranged = (source.repartitionByRange(_partitions(df, partitions), *order)
              .sortWithinPartitions(*order))
    fixed = ranged.checkpoint(eager=True)
    located = fixed.select(
        *[col(c) for c in cols],
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))).alias("_idx"))
    counts = located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # One row per partition: the size of this side is bounded by the partition count.
    numbered = located.join(F.broadcast(offsets), "_pid")
    return numbered.select(*[col(c) for c in cols],
                           (F.col("_offset") + F.col("_idx") + 1).alias("_pos"))


def add_surrogate_key(df: DataFrame, key: str, order_by, *, partitions: int | None = None,
                      unique: bool = True) -> DataFrame:
    """Prepend ``key`` numbering rows 1..N without gaps in ``order_by`` order, nulls last.

    ``unique`` states that ``order_by`` identifies a row (dimensions, facts);
    otherwise ties are spread as in :func:`ordered_positions`.
    """
    numbered = ordered_positions(df, order_by, partitions=partitions, tie_break=not unique)
    return numbered.select(F.col("_pos").cast("bigint").alias(key), *[col(c) for c in df.columns])
