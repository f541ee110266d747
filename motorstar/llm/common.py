"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.session import new_work_dir

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This cuts the lineage, computes the rows once for several readers, and
    gives the planner their true size, so that it broadcasts a small result
    and shuffles a large one.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The runs of non-blank characters of a text; an empty array where it has none."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it any number of times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def id_remainder(column: str, modulus: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``modulus``; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def numbered_words(texts: list[bytes], mark: bytes = b"") -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Number the words of all texts: the numbers in a row, the distinct words, and the words of each text.

    Blanks separate words. The character ``mark``, if given, is always a word of its own.
    """
    text = np.frombuffer(b" ".join([*texts, b""]).translate(_ONE_BLANK), np.uint8)
    solid = text != ord(" ")
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    if mark:
        alone = text == ord(mark)
        first |= alone
        first[1:] |= alone[:-1] & solid[1:]
    places = np.flatnonzero(first)
    starts = np.append(np.flatnonzero(first[solid]), np.count_nonzero(solid)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(starts), pa.py_buffer(text[solid])])
    numbers = words.dictionary_encode()
    ends = np.searchsorted(places, np.cumsum([len(x) + 1 for x in texts]))
    return numbers.indices.to_numpy().astype(np.int64), numbers.dictionary.to_pylist(), np.diff(ends, prepend=0)


_ONE_BLANK = bytes.maketrans(BLANKS.encode(), b" " * len(BLANKS))
