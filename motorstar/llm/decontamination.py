"""Benchmark items in documents, also with other numbers, units or names filled in.

Words become template tokens: numbers and units turn into typed placeholders, and
in a second reading capitalised words, too, as possible names. A number with its
decimal and grouping marks is one token, and so is a run of capitalised words in
the second reading. Windows of five tokens are joined with those of the benchmark by hash. A document holds an item if
it has at least four fifths of the item's windows and fills the placeholders
consistently, one value of the document for each value of the item. A window that
stands in several places counts with the words of all of them, so that sentences elsewhere in the document do not hide an item.

An item of fewer than five tokens has no window. It is found where all its words stand
next to each other, in either case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.llm.common import stored, table, text_or_empty

WINDOW_WORDS = 5
CONTAINMENT = 0.8
CONSISTENCY = 0.8
#: A window with fewer words that are no placeholders counts only with equal words.
LEAST_LITERALS = 2
#: Size of the filter of benchmark windows that all tasks get, as a power of two bits.
FILTER_BITS = 24
REMEMBERED_WORDS = 1_000_000

#: Words, and numbers with marks such as 2.50, 1,200 or 1'200.
WORD = re.compile(r"\d[^\W_]*(?:[.,]\d[^\W_]*|['\u2019\xa0\u2009\u202f]\d{3}(?![^\W_]))*|[^\W_]+")
UNITS = frozenset("mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons "
                  "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
                  "week weeks month months year years dollar dollars euro euros cent cents percent degrees".split())
WINDOWS = "source long, reading int, hash long, places array<array<string>>, n_windows int"


def code(token: str) -> int:
    """The hash of a token; its lowest bit marks a placeholder."""
    return xxhash.xxh3_64_intdigest(token) >> 1 << 1 | (token[0] == "<")


NAME = np.uint64(code("<name>"))


class Vocabulary(dict):
    """Numbers words and keeps three codes of each: as a template token without and with names, and as it is."""

    def __init__(self):
        super().__init__()
        self.codes = np.empty((3, REMEMBERED_WORDS), np.uint64)

    def __missing__(self, word: str) -> int:
        lower = word.lower()
        plain = "<number>" if word[0].isdigit() else "<unit>" if lower in UNITS else lower
        named = "<name>" if word[0].isupper() else plain
        at = self[word] = len(self)
        self.codes[:, at] = [code(x) for x in (plain, named, lower)]
        return at

    def of(self, found: list[str]) -> np.ndarray:
        """The codes of a text's words, one row for each kind of code."""
        if len(self) + len(found) > self.codes.shape[1]:
            self.clear()
            if len(found) > self.codes.shape[1]:
                self.codes = np.empty((3, len(found)), np.uint64)
        return self.codes[:, np.fromiter(map(self.__getitem__, found), np.int64, len(found))]


def window_hashes(template: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Hashes of all windows over tokens with a template code and one of their exact words."""
    n = len(template) - WINDOW_WORDS + 1
    if n < 1:
        return np.empty(0, np.uint64)
    codes = np.stack([template, exact])
    marks = (template & np.uint64(1)).astype(np.uint8)
    hashes, slots = np.zeros((2, n), np.uint64), np.zeros(n, np.uint8)
    for k in range(WINDOW_WORDS):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[:, k:k + n]
        slots += marks[k:k + n]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return np.where(slots <= WINDOW_WORDS - LEAST_LITERALS, hashes[0], hashes[1])


def phrase_hashes(exact: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all phrases of ``width`` words, as they are."""
    n = max(0, len(exact) - width + 1)
    hashes = np.full(n, width, np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + exact[k:k + n]
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def readings(found: list[str], known: Vocabulary, widths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of phrases of the given short widths, and of windows without and with names.

    Each comes with its width and with the places where tokens start and the last one ends.
    """
    plain, named, exact = known.of(found)
    every = np.arange(len(found) + 1)
    for width in widths:
        yield width, phrase_hashes(exact, width), every
    yield WINDOW_WORDS, window_hashes(plain, exact), every
    names = named == NAME
    starts = np.flatnonzero(np.concatenate([[True], ~(names[1:] & names[:-1])])) if found else np.arange(0)
    ends = np.append(starts, len(found))
    if len(starts) < len(found):
        within = (np.arange(len(found)) - np.repeat(starts, np.diff(ends))).astype(np.uint64)
        exact = np.add.reduceat(exact * (within * np.uint64(2) + np.uint64(1)), starts)
    yield WINDOW_WORDS + 1, window_hashes(named[starts], exact), ends


def windows(texts: DataFrame, wanted: np.ndarray | None = None, widths: list[int] | None = None) -> DataFrame:
    """The distinct windows of each (source, text), each with the different words of all its places.

    ``wanted``, a table of fixed size by leading hash bits, leaves out windows that
    the other side certainly lacks. ``widths`` are the lengths of the short phrases to
    take as well; by default a text that is too short for windows is one phrase. The
    column ``reading`` holds this length, or 5 for windows without and 6 for windows with names.
    """
    bits = None if wanted is None else np.packbits(wanted)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary()
        passed = None if bits is None else np.unpackbits(bits).view(bool)
        for batch in batches:
            rows = []
            for source, text in zip(batch["source"], batch["text"], strict=True):
                found = WORD.findall(text)
                short = widths if widths is not None else [len(found)] if 0 < len(found) < WINDOW_WORDS else []
                for reading, hashes, bounds in readings(found, known, short):
                    at = np.arange(len(hashes)) if passed is None else np.flatnonzero(
                        passed[hashes >> np.uint64(64 - FILTER_BITS)])
                    places: dict[int, dict[tuple[str, ...], None]] = {}
                    for h, i in zip(hashes[at].view(np.int64).tolist(), at.tolist(), strict=True):
                        ends = bounds[i:i + min(reading, WINDOW_WORDS) + 1].tolist()
                        places.setdefault(h, {})[tuple(" ".join(found[a:b]) for a, b in pairwise(ends))] = None
                    rows += [(source, reading, h, list(x), len(places)) for h, x in places.items()]
            yield pd.DataFrame(rows, columns=["source", "reading", "hash", "places", "n_windows"])

    return texts.mapInPandas(emit, WINDOWS)


def leaks(docs: DataFrame, items: DataFrame, key: str = "key", text: str = "text", item: str = "item_id",
          item_text: str = "text") -> DataFrame:
    """The benchmark items that texts hold, one row per pair.

    ``key`` is a long without nulls that identifies a text, so that equal texts
    count once. Columns: ``key``, the item's id, ``containment`` and ``consistency``.
    Items without a word are not searched; null texts count as empty. Several texts under one item id are searched one by one
    and reported together.
    """
    items = stored(items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
                   .distinct().withColumn("source", F.xxhash64("item", "text")), "items")
    benchmark = stored(windows(items.select("source", "text")), "item-windows")
    leading = benchmark.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit")).distinct().toPandas()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[leading["bit"].to_numpy(np.int64)] = True

    widths = sorted(r.reading for r in benchmark.where(F.col("reading") < WINDOW_WORDS).select("reading").distinct().collect())
    found = windows(docs.select(F.col(key).alias("source"), text_or_empty(text).alias("text")), wanted, widths)
    pairs = (found.select(F.col("source").alias("key"), "reading", "hash", F.col("places").alias("fillings"))
             .join(benchmark, ["reading", "hash"])
             .groupBy("key", "source", "reading", "hash")
             .agg(F.first("n_windows").alias("n_windows"),
                  F.first(F.struct("places", "fillings")).alias("window")))
    held = stored(pairs.groupBy("key", "source", "reading")
                  .agg((F.count("*") / F.first("n_windows")).alias("containment"),
                       F.collect_list("window").alias("windows"))
                  .where(F.col("containment") >= CONTAINMENT), "leaks")
    pair = ["key", "source", "reading"]
    placeholder = F.rlike("value", F.lit(r"^[\d\p{Lu}]")) | F.lower("value").isin(*UNITS)
    slots = (held.select(*pair, F.explode("windows").alias("window"))
             .select(*pair, "window.fillings", F.explode("window.places").alias("place"))
             .select(*pair, "fillings", F.posexplode("place").alias("at", "value")).where(placeholder))
    choices = F.array_distinct(F.transform("fillings", lambda x: F.lower(F.get(x, F.col("at")))))
    fillings = (slots.select(*pair, F.lower("value").alias("value"), F.posexplode(choices).alias("choice", "filling"))
                .groupBy(*pair, "value", "filling")
                .agg(F.count("*").alias("count"), F.count_if(F.col("choice") == 0).alias("slots"))
                .groupBy(*pair, "value").agg(F.max("count").alias("usual"), F.sum("slots").alias("all"))
                .groupBy(*pair).agg((F.sum("usual") / F.sum("all")).alias("consistency")))
    return (held.drop("windows").join(fillings, pair, "left")
            .withColumn("consistency", F.coalesce("consistency", F.lit(1.0))).where(F.col("consistency") >= CONSISTENCY)
            .join(items.select("source", "item"), "source")
            .groupBy("key", F.col("item").alias(item))
            .agg(F.max("containment").alias("containment"), F.max("consistency").alias("consistency")))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    key = F.xxhash64(text_or_empty(text))
    found = stored(leaks(docs.select(key.alias("key"), text), items).select("key").distinct(), "leaked")
    return docs.join(found, key == found.key, "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of a document and a benchmark item that it holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("key", F.xxhash64(text_or_empty("text")))
    found = stored(leaks(docs, table(spark, folder, "benchmark")), "leaks")
    return docs.select("doc_id", "key").join(found, "key").select("doc_id", "item_id", "containment", "consistency")
