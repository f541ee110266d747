"""Fetching source URLs in parallel and landing the payloads in shared storage.

URLs are spread over tasks; each executor fetches its share with a timeout
(``mapInPandas``), and the payloads are written by Spark as one Parquet
dataset, so a retried task never leaves a partial copy behind.  The manifest
lists what each fetch returned.
"""

from __future__ import annotations

import sys

import pyspark.cloudpickle as _cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Request time limits by source type, in seconds.
TIMEOUTS = {"zip_txt": 120, "zip_csv": 120, "json_api": 60}
DEFAULT_TIMEOUT = 60

FETCH_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _fetch_batches(batches):
    import datetime
    import urllib.error
    import urllib.request

    import pandas as pd
    for pdf in batches:
        for key, url, timeout in zip(pdf["source_key"], pdf["url"], pdf["timeout_s"]):
            fetched = datetime.datetime.now(datetime.timezone.utc)
            status, content, error = None, None, None
            try:
                with urllib.request.urlopen(url, timeout=float(timeout)) as resp:
                    content = resp.read()
                    status = getattr(resp, "status", None) or 200
            except urllib.error.HTTPError as exc:
                status, error = exc.code, f"http status {exc.code}"
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            # One payload at a time, so that a task never holds many of them.
            yield pd.DataFrame([(key, url, fetched, status, content, error)], columns=FETCH_SCHEMA.names).astype(
                {"http_status": "Int32"})


def fetch_urls(urls: DataFrame) -> DataFrame:
    """Fetch every (source_key, url, timeout_s) row; one row per fetch with its payload or error."""
    return urls.repartition(F.col("url")).mapInPandas(_fetch_batches, FETCH_SCHEMA)


def land_fetches(urls: DataFrame, target: str) -> DataFrame:
    """Fetch, write the payloads under ``target`` (replacing an earlier landing), return the manifest."""
    fetch_urls(urls).write.mode("overwrite").parquet(target)
    landed = urls.sparkSession.read.parquet(target)
    return landed.select(
        "source_key", "request_url", "fetched_at", "http_status",
        F.length("content").cast("bigint").alias("bytes"),
        F.when(F.col("content").isNotNull(), F.lit(target)).alias("landed_in"),
        F.when(F.col("error").isNull(), F.lit("fetched")).otherwise(F.lit("failed")).alias("status"),
        "error")


def catalog_urls(catalog: DataFrame, supported_types) -> DataFrame:
    """The URL of every catalog source of a supported type, with its request time limit."""
    timeout = F.coalesce(F.create_map(*[x for k, v in TIMEOUTS.items() for x in (F.lit(k), F.lit(v))])[F.col("type")],
                         F.lit(DEFAULT_TIMEOUT))
    return catalog.where(F.col("type").isin(*supported_types)).select(
        "source_key", "url", timeout.alias("timeout_s"))
