"""The profile of a dataset that grows file by file: each new file is profiled alone and added to what is stored.

A micro-batch stores row and value counts per file, and the hashes of rows that no earlier batch held.
Earlier files are never read again. Every part is written under the batch's own number, so a batch that
is run again replaces what it wrote. Files have to arrive in the order of their landing times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.operators.cleaning import col
from motorstar.streaming.common import committed, row_hashes, run_until_caught_up, write_batch

FILE = "landed_at"


def add_files(batch: DataFrame, batch_id: int, profile_dir: str, columns: Sequence[str]) -> None:
    """Profile the batch's files over ``columns``. A row is new in the first file that holds it, nulls comparing equal."""
    spark = batch.sparkSession
    rows = batch.select(FILE, *row_hashes(columns)).groupBy("hash1", "hash2").agg(F.min(FILE).alias(FILE))
    known = committed(spark, f"{profile_dir}/rows", before_batch=batch_id)
    if known is not None:
        rows = rows.join(known.select("hash1", "hash2"), ["hash1", "hash2"], "left_anti")
    write_batch(rows, f"{profile_dir}/rows", batch_id)
    new = committed(spark, f"{profile_dir}/rows", only_batch=batch_id).groupBy(FILE).agg(F.count("*").alias("new_rows"))
    counts = batch.groupBy(FILE).agg(F.count("*").alias("file_rows"), F.array(
        *[F.count_if(col(c).isNull()) for c in columns]).alias("missing"))
    write_batch(counts.join(new, FILE, "left").na.fill(0, ["new_rows"]), f"{profile_dir}/files", batch_id)


def read_profile(spark: SparkSession, profile_dir: str, columns: Sequence[str]) -> DataFrame | None:
    """One row per file and column: the file's rows and missing values, and the totals up to that file.

    ``total_duplicates`` counts the rows beyond the first of their kind. Only null is missing. None before the first file.
    """
    files = committed(spark, f"{profile_dir}/files")
    if files is None:
        return None
    each = files.select(FILE, "file_rows", "new_rows", F.posexplode("missing").alias("at", "missing"))
    # A file that was cut over several batches is put together again.
    each = each.groupBy(FILE, "at").agg(*[F.sum(c).alias(c) for c in ("file_rows", "new_rows", "missing")])
    so_far = Window.partitionBy("at").orderBy(FILE).rowsBetween(Window.unboundedPreceding, 0)
    return each.select(
        FILE, F.get(F.array(*map(F.lit, columns)), F.col("at")).alias("column_name"), "file_rows",
        F.col("missing").alias("file_missing"), F.sum("file_rows").over(so_far).alias("total_rows"),
        F.sum("missing").over(so_far).alias("total_missing"),
        F.sum(F.col("file_rows") - F.col("new_rows")).over(so_far).alias("total_duplicates"))


def update_profile(spark: SparkSession, landing_dir: str, profile_dir: str, checkpoint_dir: str, schema: T.StructType,
                   columns: Sequence[str], *, files_per_batch: int = 64) -> DataFrame | None:
    """Profile the files in ``landing_dir`` that earlier runs have not taken, oldest first."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing_dir))
    run_until_caught_up(stream.writeStream.foreachBatch(
        lambda df, i: add_files(df, i, profile_dir, columns)), checkpoint_dir)
    return read_profile(spark, profile_dir, columns)
