"""The stage jobs: ingest, profile, clean, star schema, publish, and a full refresh.

Each job is driven by the source catalog (a handful of configuration rows
read on the driver) and does its data work as Spark jobs; every dataset a
stage writes replaces its earlier version, so a stopped run can simply be
run again.
"""

from __future__ import annotations

import logging
import traceback
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.functions import to_integer
from motorstar.operators.cleaning import clean
from motorstar.operators.projection import prepare
from motorstar.plans import star
from motorstar.plans.profile import profile_report
from motorstar.presets import (
    COMPLAINT_FIELDS, COMPLAINT_POSITIONS, DIMENSIONS, FACTS, PREPARE_COMPLAINTS,
    PREPARE_FUEL_ECONOMY, PREPARE_STATIONS, SOURCE_SETTINGS, rules_for,
)
from motorstar.sinks import csv_export, tables
from motorstar.sinks.layers import Lake
from motorstar.sources import archives, catalog, delimited, fetch, json_fields, json_pages, xml
from motorstar.specs import SourceSpec

STATUS_SCHEMA = "source_key string, output_name string, status string, rows_landed bigint"


def belongs_to(address: Column, url: str) -> Column:
    """Whether an address is ``url`` or continues it with a further path step or parameter.

    Parameters may come in any order. One that ends in ``=`` may have any value.
    """
    base, asked, query = url.partition("?")
    if not asked:
        after = F.substr(address, F.lit(len(url) + 1), F.lit(1))
        return address.startswith(url) & (F.lit(url.endswith("/")) | after.isin("", "/", "?", "&", "#"))
    parts = F.split(address, "[?&#]")
    given = lambda p: F.exists(parts, lambda x: x.startswith(p)) if p.endswith("=") else F.array_contains(parts, p)
    return reduce(Column.__and__, [given(p) for p in query.split("&") if p], F.get(parts, F.lit(0)) == base)


@dataclass
class Landing:
    """Where landed data of the catalog's sources is found.

    ``archives`` is a binary-file listing (path, content) and ``fetches`` a log
    of API fetches (request_url, fetched_at, http_status, body); a source takes
    the rows whose path or URL starts with its catalog url.  Without them,
    archives are listed with the ``binaryFile`` reader.  ``url_map`` rewrites
    url prefixes to the storage that holds the landed files.  ``fetched`` holds
    payloads as ``fetch_urls`` returns them; a source that was fetched is read
    from its own payloads (XML files are always read from storage).
    """
    spark: SparkSession
    archives: DataFrame | None = None
    fetches: DataFrame | None = None
    url_map: dict = field(default_factory=dict)
    fetched: DataFrame | None = None

    def payloads_for(self, spec: SourceSpec) -> DataFrame | None:
        if self.fetched is None:
            return None
        own = self.fetched.where(F.col("source_key") == spec.source_key)
        return None if own.isEmpty() else own.withColumn("path", F.col("request_url"))

    def resolve(self, url: str) -> str:
        for prefix, target in self.url_map.items():
            if url.startswith(prefix):
                return target + url[len(prefix):]
        return url

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))

    def file_for(self, spec: SourceSpec) -> str | None:
        path = self.resolve(spec.url)
        return path if self._exists(path) else None

    def archives_for(self, spec: SourceSpec) -> DataFrame | None:
        payloads = self.payloads_for(spec)
        if payloads is not None:
            return payloads.select("path", "content")
        if self.archives is not None:
            return self.archives.where(belongs_to(F.col("path"), spec.url))
        path = self.file_for(spec)
        if path is None:
            return None
        return (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                .load(path).select("path", "content"))

    def fetches_for(self, spec: SourceSpec) -> DataFrame | None:
        payloads = self.payloads_for(spec)
        if payloads is not None:
            return payloads.select("request_url", F.col("fetched_at").cast("timestamp_ntz"), "http_status",
                                   F.col("content").cast("string").alias("body"))
        if self.fetches is None:
            return None
        return self.fetches.where(belongs_to(F.col("request_url"), spec.url))


@dataclass
class Landed:
    """What reading one source produced: the raw rows and the inputs set aside."""
    rows: DataFrame | None
    rejected: DataFrame | None = None


def record_schema(spec: SourceSpec) -> T.StructType | None:
    settings = SOURCE_SETTINGS.get(spec.source_key, {})
    if settings.get("record_schema") == "stations":
        return json_pages.STATION_RECORD_SCHEMA
    return spec.schema


def parsed_rows(lines: DataFrame, delimiter: str, has_header: bool, n_fields: int | None) -> DataFrame | None:
    """Lines or records as columns, named by their headers or by position; None without any."""
    if has_header:
        return archives.parse_with_headers(lines, delimiter)
    n_fields = n_fields or archives.widest(lines, delimiter)
    return archives.parse_lines(lines, delimiter, n_fields, keep_source=False) if n_fields else None


def read_source(spark: SparkSession, spec: SourceSpec, landing: Landing) -> Landed:
    """Read one catalog source from the landing area with the reader its type selects."""
    reader = catalog.reader_for(spec)
    settings = SOURCE_SETTINGS.get(spec.source_key, {})
    d = catalog.dialect(spec)
    n_fields = spec.expected_fields or settings.get("expected_fields")
    if reader == "delimited":
        payloads = landing.payloads_for(spec)
        path = landing.file_for(spec) if payloads is None else None
        if payloads is not None:
            records = archives.archive_records(payloads, None, d["delimiter"], d["encoding"], zipped=False)
            raw = parsed_rows(records, d["delimiter"], d["has_header"], n_fields)
        elif path is not None:
            raw = delimited.read_delimited(spark, path, delimiter=d["delimiter"], has_header=d["has_header"],
                                           encoding=d["encoding"], n_fields=n_fields)
        else:
            raw = None
        if raw is None:
            return Landed(None)
        raw = delimited.null_tokens(raw)
        declared = settings.get("declared_types", {})
        if not declared:
            raw = delimited.typed(raw)
        else:
            raw = raw.select(*[(F.col(f"`{c}`").try_cast(declared[c]) if c in declared else F.col(f"`{c}`"))
                               .alias(c) for c in raw.columns])
        return Landed(raw)
    if reader == "zip_delimited":
        listing = landing.archives_for(spec)
        if listing is None:
            return Landed(None)
        quoted = d["delimiter"] if spec.type == "zip_csv" else None
        lines, manifest = archives.unpack(listing, spec.inner_file, d["encoding"], quoted)
        rejected = archives.rejected_archives(manifest)
        if manifest.isEmpty():
            return Landed(None, rejected)
        return Landed(parsed_rows(lines, d["delimiter"], d["has_header"], n_fields), rejected)
    if reader == "json_records":
        fetches = landing.fetches_for(spec)
        if fetches is None:
            return Landed(None)
        schema = record_schema(spec)
        if schema is None:
            texts = json_pages.record_texts(fetches, spec.json_record_path)
            rejected = json_pages.rejected_fetches(fetches, spec.json_record_path, T.StructType([]))
            return Landed(None if texts.isEmpty() else json_fields.as_columns(json_fields.fields(texts)), rejected)
        numeric = json_pages.STATION_NUMERIC_FIELDS if schema is json_pages.STATION_RECORD_SCHEMA else ()
        records = json_pages.extract_records(fetches, spec.json_record_path, schema, latest_only=True,
                                             numeric_fields=numeric)
        rows = json_pages.flatten(records).drop("request_url", "fetched_at", "position")
        rejected = json_pages.rejected_fetches(fetches, spec.json_record_path, schema)
        return Landed(rows, rejected)
    if reader == "xml":
        path = landing.file_for(spec)
        if path is None:
            return Landed(None)
        return Landed(xml.read_xml(spark, path, spec.row_tag or "row", encoding=d["encoding"]))
    raise ValueError(f"unsupported source type: {spec.type}")


def ingest(spark: SparkSession, catalog_df: DataFrame, landing: Landing, lake: Lake) -> DataFrame:
    """Land every supported catalog source in the raw layer, uncleaned.

    Returns one row per catalog entry: source_key, output_name, status
    ('landed', 'no_data', 'unsupported' or 'failed') and rows_landed.
    Inputs that cannot be read are written to the quarantine layer with a
    reason; a per-source audit goes to ``<root>/audit/ingest``.
    """
    results = []
    for spec in catalog.source_specs(catalog_df):
        if spec.type not in catalog.READERS:
            results.append((spec.source_key, spec.output_name, "unsupported", None, f"unsupported source type: {spec.type}"))
            continue
        try:
            landed = read_source(spark, spec, landing)
            if landed.rejected is not None:
                lake.write(landed.rejected, "quarantine", spec.output_name)
            if landed.rows is None:
                results.append((spec.source_key, spec.output_name, "no_data", None, None))
                continue
            counter = Observation(f"ingest_{spec.source_key}")
            lake.write(landed.rows.observe(counter, F.count(F.lit(1)).alias("rows")), "raw", spec.output_name)
            rows = int(counter.get["rows"])
            status = "landed" if rows > 0 else "no_data"
            results.append((spec.source_key, spec.output_name, status, rows if rows > 0 else None, None))
        except Exception as exc:
            results.append((spec.source_key, spec.output_name, "failed", None,
                            "".join(traceback.format_exception_only(type(exc), exc)).strip()))
    audit = spark.createDataFrame(results, STATUS_SCHEMA + ", error string")
    audit.write.mode("overwrite").parquet(f"{lake.root}/audit/ingest")
    return spark.read.parquet(f"{lake.root}/audit/ingest").select(*[c.split()[0] for c in STATUS_SCHEMA.split(", ")])


def fetch_and_ingest(spark: SparkSession, catalog_df: DataFrame, addresses: DataFrame, lake: Lake) -> DataFrame:
    """Fetch all addresses (source_key, url, timeout_s), then load the raw layer from the payloads alone.

    Returns one row per catalog entry: source_key, status ('failed' if no address answered, else
    'landed', or 'unsupported'), how many addresses it has, how many answered, and rows_landed,
    which is null if nothing could be read; the ingest audit then holds the reason.
    A source of which no address answered keeps its earlier raw dataset. Payloads
    stay under ``<root>/fetched``, and failed addresses go to the quarantine layer.
    """
    supported = F.col("type").isin(*catalog.READERS)
    payloads = f"{lake.root}/fetched"
    manifest = fetch.land_fetches(addresses.join(catalog_df.where(supported), "source_key", "left_semi"), payloads)
    lake.write(manifest.where("status = 'failed'").select("source_key", "request_url", F.col("error").alias("reason")),
               "quarantine", "addresses")
    counts = manifest.groupBy("source_key").agg(
        F.count("*").alias("addresses"), F.count_if(F.col("status") == "fetched").alias("fetched"))
    answered = catalog_df.join(counts.where("fetched > 0"), "source_key", "left_semi")
    fetched = spark.read.parquet(payloads).where("error IS NULL")
    loaded = ingest(spark, answered, Landing(spark, fetched=fetched), lake).select(
        "source_key", "rows_landed")
    status = F.when(~supported, "unsupported").when(F.coalesce("fetched", F.lit(0)) == 0, "failed").otherwise("landed")
    return catalog_df.join(counts, "source_key", "left").join(loaded, "source_key", "left").select(
        "source_key", status.alias("status"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("addresses", "fetched")],
        "rows_landed")


def profile(spark: SparkSession, lake: Lake, layer: str = "raw") -> DataFrame:
    """Profile every dataset of a layer into one stored report (empty layer: no rows)."""
    names = lake.datasets(layer)
    path = f"{lake.root}/reports/profile_{layer}"
    if not names:
        return None
    report = profile_report([(n, lake.read(layer, n)) for n in names])
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_datasets(spark: SparkSession, catalog_df: DataFrame, lake: Lake) -> DataFrame:
    """Clean each raw dataset with the rules its catalog entry names (generic otherwise).

    Writes ``<dataset>_processed``; returns dataset, rules_applied, rows_in, rows_out.
    """
    rules_by_output = {s.output_name: s.rules for s in catalog.source_specs(catalog_df)}
    results = []
    for name in lake.datasets("raw"):
        rules = rules_for(rules_by_output.get(name))
        raw = lake.read("raw", name)
        rows_in = raw.count()
        lake.write(clean(raw, rules), "processed", f"{name}_processed")
        rows_out = lake.read("processed", f"{name}_processed").count()
        results.append((name, rules.name, rows_in, rows_out))
    return spark.createDataFrame(results, "dataset string, rules_applied string, rows_in bigint, rows_out bigint")


COMPLAINTS_DATASET = "vehicle_complaints"
STATIONS_DATASET = "fuel_stations"
FUEL_ECONOMY_DATASET = "fuel_economy"


def build_star_schema(spark: SparkSession, lake: Lake) -> DataFrame:
    """Six curated tables from the three processed datasets.

    Dimensions are written first and read back, and the facts are built
    against exactly those stored rows.  Returns table_name and rows.
    """
    complaints = prepare(lake.read("processed", f"{COMPLAINTS_DATASET}_processed"), PREPARE_COMPLAINTS)
    fuel = prepare(lake.read("processed", f"{FUEL_ECONOMY_DATASET}_processed"), PREPARE_FUEL_ECONOMY)
    stations = prepare(lake.read("processed", f"{STATIONS_DATASET}_processed"), PREPARE_STATIONS)
    built = star.build_dimensions(complaints, fuel, stations)
    dims = {}
    for d in DIMENSIONS:
        lake.write(built[d.name], "curated", d.name)
        dims[d.name] = lake.read("curated", d.name)
    facts = star.build_facts(complaints, fuel, stations, dims)
    for f in FACTS:
        lake.write(facts[f.name], "curated", f.name)
    names = [d.name for d in DIMENSIONS] + [f.name for f in FACTS]
    rows = [(n, lake.read("curated", n).count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def publish(spark: SparkSession, lake: Lake, export_root: str, database: str) -> DataFrame | None:
    """Export each curated table as CSV, replace-load it into ``database`` and store its definition.

    Returns table_name, csv_rows, table_rows, columns, ddl_types; None when the
    curated layer is empty.
    """
    names = lake.datasets("curated")
    if not names:
        return None
    tables.ensure_database(spark, database, f"{export_root}/warehouse")
    results = []
    for name in names:
        df = lake.read("curated", name)
        counter = Observation(f"csv_{name}")
        csv_export.export_csv(df.observe(counter, F.count(F.lit(1)).alias("rows")), f"{export_root}/csv/{name}")
        csv_rows = int(counter.get["rows"])
        qualified = tables.replace_table(df, name, database)
        table_rows = spark.table(qualified).count()
        ddl = tables.portable_ddl(df.schema, name)
        spark.createDataFrame([(ddl,)], "ddl string").coalesce(1).write.mode("overwrite").text(
            f"{export_root}/sql/{name}")
        ddl_types = ",".join(t for _, _, _, t in tables.portable_columns(df.schema))
        results.append((name, csv_rows, table_rows, len(df.columns), ddl_types))
    return spark.createDataFrame(
        results, "table_name string, csv_rows bigint, table_rows bigint, columns int, ddl_types string")


def land_complaint_records(records: DataFrame, archive_rows: DataFrame | None = None) -> DataFrame:
    """The raw complaint dataset: the 20 source fields of landed records, plus archive lines.

    Archive lines carry positional text fields; they are renamed to field
    names and their record and complaint ids read as integers where the text
    is one.
    """
    base = records.select(*COMPLAINT_FIELDS)
    if archive_rows is None:
        return base
    named = archive_rows.withColumnsRenamed({**COMPLAINT_POSITIONS, "16": "field_16", "18": "field_18"})
    typed = named.select(to_integer(F.col("record_id")).alias("record_id"),
                         to_integer(F.col("complaint_id")).alias("complaint_id"),
                         *[F.col(c) for c in COMPLAINT_FIELDS[2:]])
    return base.unionByName(typed)


LOG = logging.getLogger(__name__)

STAGES = ("job_ingest", "job_profile", "job_clean", "job_star_schema", "job_publish")


def full_refresh(spark: SparkSession, stage_calls: dict) -> DataFrame:
    """Run the stages in order, stopping at the first failure.

    ``stage_calls`` maps each stage name to a callable returning its result
    DataFrame (or None).  Returns stage_order, stage, status, curated_rows.
    """
    results = []
    failed = False
    for i, stage in enumerate(STAGES, start=1):
        if failed:
            results.append((i, stage, "not_run", None))
            continue
        try:
            out = stage_calls[stage]()
            if stage == "job_ingest" and out is not None and out.where("status = 'failed'").limit(1).count():
                raise RuntimeError("a source could not be read; the ingest audit holds the error")
            curated = None
            if stage == "job_star_schema" and out is not None:
                curated = int(out.agg(F.sum("rows")).first()[0] or 0)
            results.append((i, stage, "succeeded", curated))
        except Exception:
            LOG.exception("refresh stage %s failed", stage)
            failed = True
            results.append((i, stage, "failed", None))
    return spark.createDataFrame(results, "stage_order int, stage string, status string, curated_rows bigint")
