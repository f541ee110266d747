"""Weekly complaint files landed incrementally into the raw complaint table, each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.streaming.common import BATCH_COLUMN, committed, run_until_caught_up, write_batch


def _first_landing(batch: DataFrame, key: str, order: str) -> DataFrame:
    """Each key's row with the smallest ``order`` in the batch (a grouped min_by, partial map-side)."""
    cols = batch.columns
    picked = batch.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_r"))
    return picked.select("_r.*")


def land_new_records(batch: DataFrame, batch_id: int, table_dir: str, key: str = "record_id",
                     order: str = "landed_at") -> None:
    """Append the batch's records whose key no earlier batch landed."""
    spark = batch.sparkSession
    first = _first_landing(batch, key, order)
    earlier = committed(spark, table_dir, before_batch=batch_id)
    if earlier is not None:
        first = first.join(earlier.select(key), key, "left_anti")
    write_batch(first, table_dir, batch_id)


def ingest_complaint_files(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                           schema: T.StructType, *, files_per_batch: int = 64) -> DataFrame:
    """Land the complaint files present in ``landing_dir`` that earlier runs have not processed.

    Files are taken oldest first; a record (by record_id) already landed is not
    landed again, and within a batch the copy with the earliest landed_at wins.
    Returns the raw complaint table as it stands afterwards.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing_dir))
    writer = stream.writeStream.foreachBatch(lambda df, i: land_new_records(df, i, table_dir))
    run_until_caught_up(writer, checkpoint_dir)
    return read_table(spark, table_dir, schema)


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    table = committed(spark, table_dir)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.drop(BATCH_COLUMN).select(*schema.fieldNames())
