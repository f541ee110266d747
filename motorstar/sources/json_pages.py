"""Landed JSON API responses: usable fetches, record extraction, flattening.

Each landed fetch is one row (request_url, fetched_at, http_status, body).  A
fetch is usable when its status is 200 and its body parses as one JSON object
holding the record list, or as the list itself; everything else is set aside with a reason.  Bodies
are parsed by ``from_json`` inside the JVM; a page is never split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.functions import to_number, WHITESPACE
from motorstar.operators.cleaning import col

_CORRUPT = "_corrupt_body"

# Declared shape of one station record of the stations API.  Coordinates are
# read as raw text and converted afterwards, because the API sometimes sends
# them as strings.
STATION_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("fuel_type_code", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("street_address", T.StringType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("access_code", T.StringType()),
    T.StructField("access_days_time", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("open_date", T.StringType()),
    T.StructField("ev_connector_types", T.ArrayType(T.StringType())),
    T.StructField("ev_network_ids", T.StructType([
        T.StructField("posts", T.ArrayType(T.StringType())),
        T.StructField("station", T.ArrayType(T.StringType()))])),
    T.StructField("federal_agency", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType())])),
])
STATION_NUMERIC_FIELDS = ("latitude", "longitude")


def _doc_schema(record_path: str | None, record_schema: T.StructType) -> T.StructType:
    if record_path:
        # Records stay text here, so that an odd field in one does not spoil the page.
        fields = [T.StructField(record_path, T.ArrayType(T.StringType()))]
    else:
        fields = list(record_schema.fields)
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType())])


def parse_fetches(fetches: DataFrame, record_path: str | None,
                  record_schema: T.StructType) -> DataFrame:
    """Add ``_records`` (the text of each record), ``usable`` and ``reason`` to each landed fetch."""
    doc = F.from_json(F.col("body"), _doc_schema(record_path, record_schema),
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    parsed = fetches.withColumn("_doc", doc)
    body = F.btrim("body", F.lit(WHITESPACE))
    is_list = body.startswith("[")
    records = (F.when(is_list, F.from_json("body", "array<string>"))
               .otherwise(F.col(f"_doc.{record_path}") if record_path else F.array("body")))
    intact = F.when(is_list, F.try_parse_json("body").isNotNull()).otherwise(
        F.col(f"_doc.{_CORRUPT}").isNull() & body.startswith("{") & body.endswith("}"))
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
              .when(F.col("body").isNull() | (body == ""), F.lit("empty body"))
              .when(~intact, F.lit("malformed json"))
              .when(F.col("_records").isNull(), F.lit(f"no record list '{record_path}'")))
    return (parsed.withColumn("_records", records).withColumn("reason", reason)
            .withColumn("usable", F.col("reason").isNull()).drop("_doc"))


def rejected_fetches(fetches: DataFrame, record_path: str | None,
                     record_schema: T.StructType) -> DataFrame:
    """Fetches that cannot be used, with the reason: request_url, fetched_at, http_status, reason."""
    parsed = parse_fetches(fetches, record_path, record_schema)
    return parsed.where(~F.col("usable")).select("request_url", "fetched_at", "http_status", "reason")


def latest_usable(fetches: DataFrame, record_path: str | None, record_schema: T.StructType,
                  newest_by=("fetched_at",)) -> DataFrame:
    """For each request_url, only its usable fetch that is greatest by the columns ``newest_by``.

    The newest fetch per URL is found by an aggregation (map-side partial, so a
    URL fetched very often is no hot spot) and joined back.
    """
    parsed = parse_fetches(fetches, record_path, record_schema).where(F.col("usable"))
    newest = parsed.groupBy("request_url").agg(F.max(F.struct(*newest_by)).alias("_newest"))
    same_fetch = [parsed[c] == newest["_newest"][c] for c in newest_by]
    return parsed.join(newest, [parsed.request_url == newest.request_url, *same_fetch], "left_semi")


def record_texts(fetches: DataFrame, record_path: str | None) -> DataFrame:
    """The JSON text of every record of each URL's newest usable fetch, as ``text``."""
    return latest_usable(fetches, record_path, T.StructType([])).select(F.explode("_records").alias("text"))


def explode_records(parsed: DataFrame, record_schema: T.StructType, numeric_fields=()) -> DataFrame:
    """One row per element of each usable page's record list, with its 0-based position."""
    exploded = parsed.select("request_url", "fetched_at", F.posexplode("_records").alias("position", "_text"))
    exploded = exploded.withColumn("_rec", F.from_json("_text", record_schema))
    fields = []
    for f in record_schema.fields:
        c = F.col("_rec").getField(f.name)
        if f.name in numeric_fields:
            c = to_number(c, f.dataType)
        fields.append(c.alias(f.name))
    return exploded.select("request_url", "fetched_at", F.col("position").cast("int"), *fields)


def extract_records(fetches: DataFrame, record_path: str | None, record_schema: T.StructType,
                    *, latest_only: bool = False, numeric_fields=()) -> DataFrame:
    """Records of usable fetches (all of them, or only each URL's newest)."""
    if latest_only:
        parsed = latest_usable(fetches, record_path, record_schema)
    else:
        parsed = parse_fetches(fetches, record_path, record_schema).where(F.col("usable"))
    return explode_records(parsed, record_schema, numeric_fields)


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested objects become top-level columns named by their path joined with ``sep``.

    Lists stay whole; a null object gives nulls in all its columns.  Fails if
    two paths would give the same name.
    """
    exprs = []
    names: dict[str, str] = {}

    def walk(c, data_type, path):
        if isinstance(data_type, T.StructType):
            for f in data_type.fields:
                walk(c.getField(f.name), f.dataType, path + [f.name])
            return
        name = sep.join(path).replace(".", sep)
        dotted = ".".join(path)
        if name in names:
            raise ValueError(f"flattened names collide: {names[name]!r} and {dotted!r} -> {name!r}")
        names[name] = dotted
        exprs.append(c.alias(name))

    for f in df.schema.fields:
        walk(col(f.name), f.dataType, [f.name])
    return df.select(*exprs)
