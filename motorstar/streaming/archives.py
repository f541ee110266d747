"""Complaint archives parsed as they land, each archive once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from motorstar.sources import archives
from motorstar.streaming.common import BATCH_COLUMN, committed, run_until_caught_up, write_batch


# The fixed schema of the binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def parse_archive_batch(batch: DataFrame, batch_id: int, rows_dir: str, rejected_dir: str,
                        inner_file: str | None, delimiter: str, encoding: str, n_fields: int) -> None:
    listing = batch.select("path", "content")
    lines, manifest = archives.unpack(listing, inner_file, encoding)
    write_batch(archives.parse_lines(lines, delimiter, n_fields), rows_dir, batch_id)
    write_batch(archives.rejected_archives(manifest), rejected_dir, batch_id)


def ingest_archives(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, *,
                    inner_file: str | None, delimiter: str = "\t", encoding: str = "ISO-8859-1",
                    n_fields: int = 20, files_per_batch: int = 16) -> DataFrame:
    """Parse the archives of ``landing_dir`` that earlier runs have not seen; return all parsed lines."""
    rows_dir = f"{table_dir.rstrip('/')}/rows"
    rejected_dir = f"{table_dir.rstrip('/')}/rejected"
    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").load(landing_dir))
    writer = stream.writeStream.foreachBatch(
        lambda df, i: parse_archive_batch(df, i, rows_dir, rejected_dir, inner_file, delimiter, encoding,
                                          n_fields))
    run_until_caught_up(writer, checkpoint_dir)
    rows = committed(spark, rows_dir)
    return None if rows is None else rows.drop(BATCH_COLUMN)


def rejected_archives(spark: SparkSession, table_dir: str) -> DataFrame | None:
    rejected = committed(spark, f"{table_dir.rstrip('/')}/rejected")
    return None if rejected is None else rejected.drop(BATCH_COLUMN)
