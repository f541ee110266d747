"""XML documents whose root children are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_xml(spark: SparkSession, path: str, row_tag: str, *, schema: T.StructType | None = None,
             as_text: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Each ``row_tag`` element is a row; attributes and child elements become columns.

    Attributes keep their plain names; surrounding whitespace of values is kept;
    with ``as_text`` every column stays text instead of being inferred.
    """
    reader = (spark.read.format("xml").option("rowTag", row_tag).option("attributePrefix", "")
              .option("ignoreSurroundingSpaces", "false").option("charset", encoding)
              .option("inferSchema", "false" if as_text else "true"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
