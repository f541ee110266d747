"""The source catalog: which reader loads each entry, and with what settings."""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorstar.specs import SourceSpec

# Source types each reader handles.
READERS = {
    "csv": "delimited", "txt": "delimited",
    "zip_txt": "zip_delimited", "zip_csv": "zip_delimited",
    "json_api": "json_records",
    "xml": "xml",
}
DELIMITED_READERS = ("delimited", "zip_delimited")

# Canonical names of the encodings a catalog may spell in several ways.
ENCODING_NAMES = {"iso8859_1": "ISO-8859-1", "utf_8": "UTF-8", "ascii": "US-ASCII",
                  "cp1252": "windows-1252", "utf_16": "UTF-16"}


def canonical_encoding(name: str | None) -> str | None:
    """'latin1', 'latin-1' and 'ISO-8859-1' all give 'ISO-8859-1'; 'utf-8' gives 'UTF-8'."""
    if name is None:
        return None
    try:
        key = codecs.lookup(name).name.replace("-", "_")
    except LookupError:
        return name
    return ENCODING_NAMES.get(key, name)


def _encoding_expr(c):
    """The same normalization as a column expression over the catalog."""
    raw = F.lower(F.regexp_replace(c, "[-_ ]", ""))
    return (F.when(raw.isin("latin1", "iso88591", "l1", "iso8859", "cp819", "8859"), F.lit("ISO-8859-1"))
            .when(raw.isin("utf8", "u8", "utf"), F.lit("UTF-8"))
            .when(raw.isin("ascii", "usascii"), F.lit("US-ASCII"))
            .otherwise(c))


def resolve_readers(catalog: DataFrame) -> DataFrame:
    """One row per catalog entry: reader, settings with defaults, or the rejection error."""
    reader = F.col("type")
    mapping = F.create_map(*[x for k, v in READERS.items() for x in (F.lit(k), F.lit(v))])
    reader_col = mapping[reader]
    delimited = reader_col.isin(*DELIMITED_READERS)
    return catalog.select(
        "source_key", "type",
        reader_col.alias("reader"),
        F.when(delimited, F.coalesce(F.col("delimiter"), F.lit(","))).alias("delimiter"),
        F.when(delimited, F.coalesce(F.col("has_header"), F.lit(True))).alias("has_header"),
        F.when(delimited, _encoding_expr(F.coalesce(F.col("encoding"), F.lit("UTF-8")))).alias("encoding"),
        F.when(reader_col == "json_records", F.col("json_record_path")).alias("record_path"),
        F.when(reader_col.isNull(), F.concat(F.lit("unsupported source type: "), F.col("type")))
        .alias("error"))


def source_specs(catalog: DataFrame) -> list[SourceSpec]:
    """The catalog as specs on the driver (it is configuration: a handful of rows)."""
    fields = set(SourceSpec.__dataclass_fields__)
    out = []
    for row in catalog.collect():
        d = {k: v for k, v in row.asDict().items() if k in fields}
        out.append(SourceSpec(**d))
    return out


def reader_for(spec: SourceSpec) -> str:
    """The reader for a spec; an unsupported type is a ValueError."""
    reader = READERS.get(spec.type)
    if reader is None:
        raise ValueError(f"unsupported source type: {spec.type}")
    return reader


def dialect(spec: SourceSpec) -> dict:
    """Delimiter, header flag and canonical encoding with their defaults."""
    return {
        "delimiter": spec.delimiter if spec.delimiter is not None else ",",
        "has_header": True if spec.has_header is None else bool(spec.has_header),
        "encoding": canonical_encoding(spec.encoding or "UTF-8"),
    }
