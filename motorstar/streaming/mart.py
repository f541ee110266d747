"""Complaint totals per vehicle, place and component, kept current as weekly files land.

Each micro-batch adds what it changes: hashes of the records it counted, the vehicles and
places that it saw first, and sums per grain. Every part is written under the batch's own
number, so a batch that is run again replaces what it wrote. A key is given once, in the
batch that first sees its vehicle or place, and is only read after that. From time to time
a batch also writes all sums so far, so that reading them costs no more as batches add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.operators.cleaning import clean, col
from motorstar.operators.modelling import lookup
from motorstar.operators.projection import prepare
from motorstar.presets import CLEAN_RULES, COMPLAINT_FIELDS, DIM_LOCATION, DIM_VEHICLE, PREPARE_COMPLAINTS
from motorstar.specs import DimensionSpec
from motorstar.streaming.common import BATCH_COLUMN, committed, row_hashes, run_until_caught_up, write_batch

GRAIN = ("make", "model", "model_year", "state", "city", "component")
TOTALS = ("complaint_count", "total_injuries", "total_deaths")
#: Every so many batches the sums of all batches so far are written together.
SUMMARY_EVERY = 16


def _register(batch: DataFrame, batch_id: int, spec: DimensionSpec, folder: str) -> None:
    """Number the natural keys that no earlier batch has seen, after the highest number given.

    The numbers have gaps, as each partition counts on its own.
    """
    new = batch.select(*spec.columns).na.drop("any", subset=list(spec.required)).distinct()
    known, highest = committed(batch.sparkSession, folder, before_batch=batch_id), 0
    if known is not None:
        highest = known.agg(F.max(spec.key)).first()[0] or 0
        new = lookup(new, known, spec.columns, spec.key, required=spec.required).where(col(spec.key).isNull()).drop(spec.key)
    write_batch(new.select((F.monotonically_increasing_id() + highest + 1).alias(spec.key), *spec.columns), folder, batch_id)


def _sums(df: DataFrame) -> DataFrame:
    return df.groupBy(*GRAIN).agg(*[F.sum(c).alias(c) for c in TOTALS])


def current_totals(spark: SparkSession, mart_dir: str, before_batch: int | None = None) -> DataFrame | None:
    """The sums over all batches: the latest summary and what changed after it. None before the first batch."""
    changes = committed(spark, f"{mart_dir}/changes", before_batch)
    if changes is None:
        return None
    summary = committed(spark, f"{mart_dir}/summaries", before_batch)
    latest = summary.agg(F.max(BATCH_COLUMN)).first()[0] if summary is not None else None
    if latest is not None:
        changes = changes.where(F.col(BATCH_COLUMN) > latest).unionByName(summary.where(F.col(BATCH_COLUMN) == latest))
    return _sums(changes)


def add_complaints(batch: DataFrame, batch_id: int, mart_dir: str) -> None:
    """Count the batch's records that no earlier batch has counted.

    A record counts once however often it is sent unchanged, like in the cleaned dataset.
    """
    spark = batch.sparkSession
    cleaned = clean(batch.select(*COMPLAINT_FIELDS), CLEAN_RULES["complaints"])
    fresh = cleaned.select("*", *row_hashes(cleaned.columns))
    counted = committed(spark, f"{mart_dir}/records", before_batch=batch_id)
    if counted is not None:
        fresh = fresh.join(counted.select("hash1", "hash2"), ["hash1", "hash2"], "left_anti")
    prepared = prepare(fresh, PREPARE_COMPLAINTS).persist()
    try:
        for spec in (DIM_VEHICLE, DIM_LOCATION):
            _register(prepared, batch_id, spec, f"{mart_dir}/{spec.name}")
        write_batch(prepared.groupBy(*GRAIN).agg(
            F.count("complaint_id").alias("complaint_count"), F.sum("injuries").alias("total_injuries"),
            F.sum("deaths").alias("total_deaths")), f"{mart_dir}/changes", batch_id)
    finally:
        prepared.unpersist()
    write_batch(fresh.select("hash1", "hash2"), f"{mart_dir}/records", batch_id)
    if batch_id % SUMMARY_EVERY == SUMMARY_EVERY - 1:
        write_batch(current_totals(spark, mart_dir, before_batch=batch_id + 1), f"{mart_dir}/summaries", batch_id)


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame | None:
    """The current totals with the keys of their vehicle and place; None before the first batch.

    ``vehicle_key`` is null where a part of the vehicle is missing, ``location_key`` where the state is.
    """
    totals = current_totals(spark, mart_dir)
    if totals is None:
        return None
    for spec in (DIM_VEHICLE, DIM_LOCATION):
        known = committed(spark, f"{mart_dir}/{spec.name}")
        totals = lookup(totals, known, spec.columns, spec.key, required=spec.required)
    return totals.select(*GRAIN, "vehicle_key", "location_key", *TOTALS)


def update_mart(spark: SparkSession, landing_dir: str, mart_dir: str, checkpoint_dir: str,
                schema: T.StructType, *, files_per_batch: int = 64) -> DataFrame | None:
    """Add the complaint files in ``landing_dir`` that earlier runs have not taken, oldest first."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing_dir))
    run_until_caught_up(stream.writeStream.foreachBatch(lambda df, i: add_complaints(df, i, mart_dir)), checkpoint_dir)
    return read_mart(spark, mart_dir)
