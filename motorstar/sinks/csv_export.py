"""CSV export with a header, nulls as empty fields and nothing trimmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorstar.operators.cleaning import col

# Options shared by export and read-back: RFC 4180 quoting with doubled quotes,
# no trimming, microsecond timestamps.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


# Text that must stand in quotes: it holds a comma, quote or line break, or is padded.
_QUOTED = r'(?U)[",\r\n]|^\s|\s$'


def _field(c: Column, data_type: T.DataType) -> Column:
    """One value as CSV text; null is an empty field, empty text a pair of quotes."""
    if isinstance(data_type, T.TimestampNTZType):
        text = F.date_format(c, CSV_DIALECT["timestampNTZFormat"])
    elif isinstance(data_type, T.TimestampType):
        text = F.date_format(c, CSV_DIALECT["timestampFormat"])
    else:
        text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike(_QUOTED), quoted).otherwise(text), F.lit(""))


def export_csv(df: DataFrame, path: str, *, single_file: bool = False) -> str:
    """Write ``df`` as CSV under ``path``, replacing an earlier export.

    The export is a directory of part files written in parallel, each with a
    header; ``single_file`` funnels it through one task and is meant for small
    tables only.  Spark's CSV writer leaves padded fields unquoted, so the lines
    are built here and written as text.
    """
    out = df.coalesce(1) if single_file else df
    names = df.sparkSession.range(1).select(F.concat_ws(",", *[_field(F.lit(c), T.StringType()) for c in df.columns]))
    header = names.first()[0]
    line = F.concat_ws(",", *[_field(col(f.name), f.dataType) for f in df.schema.fields])
    # The low 33 bits of this id count the rows of a partition from 0.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = out.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    if df.sparkSession.read.text(path).isEmpty():
        names.write.mode("overwrite").text(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parse an export back with the same dialect (quoted line breaks allowed)."""
    reader = spark.read.options(**CSV_DIALECT).option("header", "true").option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
