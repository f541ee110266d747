"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function numbers the shingles of a document, and its least numbers are the
document's sketch. The first numbers of a sketch, very frequent ones last, are the
keys of inverted lists. Documents that are similar enough always meet in such a list.
Within a list, the numbers that two sketches share estimate the similarity. Pairs that
pass are confirmed on their full sets, unless other links already connect them, so
a group of near copies costs no pair per two members. Only sketches are kept; the full
sets of those few documents are made again from their texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from motorstar.llm.common import stored, table, text_or_empty
from motorstar.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 85
SKETCH_SIZE = 256
#: Sketches cut at SKETCH_SIZE share this part at least, but for a chance below one in a billion.
SHARED_PART = 0.7
#: The chance to miss a link where a few first numbers serve as keys.
MISSED = 1e-9
#: How far an estimate from cut sketches may fall below the limit.
TOLERANCE = 0.2
#: The first look at a list takes only so many numbers of each member.
FIRST_LOOK = 128
#: At most so many numbers count as frequent: those in more than this share of all list entries.
FREQUENT_NUMBERS = 1_000_000
LEAST_FREQUENT = 50
BLOCK_MEMBERS = 512
#: 64-bit words of the map that marks which sets are needed.
MAP_WORDS = 1 << 18


def shingle_set(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 63-bit numbers of a text's distinct shingles; with fewer words, one for all of them."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes both know ASCII only
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for at in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[at:at + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(1)).view(np.int64)


def keys_needed(size: int, percent: int = PERCENT) -> int:
    """How many numbers of a sketch must be keys, so that similar documents have one in common.

    Both of two similar sets hold ``percent`` of their union. When the first keys of both,
    in one common order, were all unshared, too few numbers would be left to share.
    """
    part = percent / 100 if size <= SKETCH_SIZE * percent / 100 else SHARED_PART
    size = min(size, SKETCH_SIZE)
    return size - math.ceil(part * size - 1e-9) + 1 if size else 0


def few_keys(percent: int = PERCENT) -> int:
    """How many first numbers of a set practically never lack one that a similar set has among its own."""
    return math.ceil(math.log(MISSED) / math.log(1 - percent / 100)) if percent < 100 else 1


def shingled(source: DataFrame, size: int, most: int | None = None) -> DataFrame:
    """Each row of (doc_id, text, text_key) with a set's size, a number for the whole set, and its least ``most`` numbers."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(x, size) for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_key"), pa.array(map(len, sets), pa.int64()),
                    pa.array((xxhash.xxh3_64_intdigest(s) >> 1 if len(s) else None for s in sets), pa.int64()),
                    pa.array((s[:most].tobytes() for s in sets), pa.binary())],
                    names=["doc_id", "text_key", "n_shingles", "node", "numbers"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(shingle, f"doc_id {kind}, text_key long, n_shingles long, node long, numbers binary")


def list_keys(sketches: DataFrame, percent: int, frequent: np.ndarray | None = None) -> DataFrame:
    """The keys of each set, as (node, key).

    Without ``frequent``, twice as many as needed, to find the frequent numbers
    among them. With it, those numbers come last in the order, and a set whose first
    numbers are all rare has only these as keys.
    """
    shared = sketches.sparkSession.sparkContext.broadcast(frequent)
    few = few_keys(percent)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies within a batch need their keys only once.
            batch = batch.take(np.unique(batch.column("node").to_numpy(zero_copy_only=False), return_index=True)[1])
            chosen = []
            for numbers in batch.column("numbers"):
                numbers = np.frombuffer(numbers.as_buffer(), np.int64)
                needed = keys_needed(len(numbers), percent)
                if shared.value is None:
                    chosen.append(numbers[:2 * needed])
                    continue
                last = np.zeros(len(numbers), bool)
                if len(shared.value):
                    last = shared.value[np.searchsorted(shared.value[:-1], numbers)] == numbers
                if not last[:few].any():
                    needed = min(few, needed)
                chosen.append(numbers[np.argsort(last, kind="stable")[:needed]])
            counts = [len(c) for c in chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("node").to_numpy(zero_copy_only=False), counts), pa.int64()),
                 pa.array(np.concatenate(chosen) if chosen else [], pa.int64())], names=["node", "key"])

    return sketches.where("n_shingles > 0").select("node", "numbers").mapInArrow(choose, "node long, key long")


class Members:
    """The sets of one list, or just their sketches, with the true sizes of the sets."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int, sketch_size: int = SKETCH_SIZE):
        self.sets, self.sizes, self.percent = sets, sizes, percent
        self.sketches = [s[:sketch_size] for s in sets]
        self.kept = np.array([len(s) for s in self.sketches])
        self.numbers = np.concatenate(self.sketches)
        self.starts = np.cumsum(self.kept) - self.kept
        self.distinct, self.codes = np.unique(self.numbers, return_inverse=True)
        self.whole = sizes <= sketch_size
        # Up to its top a sketch knows all numbers of its set.
        self.tops = np.where(self.whole, np.iinfo(np.int64).max, [s[-1] for s in self.sketches])

    def likely(self, i: int) -> np.ndarray:
        """Which members the sketches allow to be similar to member ``i``; certain between uncut sketches."""
        held = np.zeros(len(self.distinct), bool)
        held[self.codes[self.starts[i]:self.starts[i] + self.kept[i]]] = True
        common = np.add.reduceat(held[self.codes], self.starts, dtype=np.int64)
        below = np.add.reduceat(self.numbers <= self.tops[i], self.starts, dtype=np.int64)
        union = np.searchsorted(self.sketches[i], self.tops, "right") + below - common
        least = np.where(self.whole & self.whole[i], self.percent, self.percent - 100 * TOLERANCE)
        fits = 100 * np.minimum(self.sizes, self.sizes[i]) >= self.percent * np.maximum(self.sizes, self.sizes[i])
        return fits & (100 * common >= least * union)

    def similar(self, i: int, j: int) -> bool:
        shared = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
        return 100 * shared >= self.percent * (self.sizes[i] + self.sizes[j] - shared)


def links_within(nodes: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a list, fewer than it has members."""
    members = Members(sets, np.array([len(s) for s in sets]), percent)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        for j in i + 1 + np.flatnonzero(members.likely(i)[i + 1:]):
            if group[j] != group[i] and members.similar(i, j):
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def marked(rows: DataFrame, needed: DataFrame, key: str) -> DataFrame:
    """Drop most of the rows whose ``key`` is not in ``needed`` before they are shuffled.

    Keys set bits in a map of fixed size, which is small enough to broadcast at any number of keys.
    """
    word, bit = F.pmod(key, F.lit(MAP_WORDS)), f"cast(shiftrightunsigned({key}, 40) % 64 as int)"
    bits = needed.groupBy(word.alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits"))
    return rows.join(F.broadcast(bits), (word == F.col("word")) & (F.expr(f"getbit(bits, {bit})") == 1), "left_semi")


def similar_sets(sets: DataFrame, whole: Callable[[DataFrame], DataFrame], percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that connect all distinct sets with a Jaccard similarity of ``percent`` or more.

    ``sets`` needs ``node``, ``n_shingles`` and the sketch as ``numbers``, and is read several times.
    ``whole`` gives the full sets of some nodes in the same form; others among them do no harm.
    """
    counts = stored(list_keys(sets, percent).groupBy("key").count().where(F.col("count") > LEAST_FREQUENT), "key-counts")
    entries = sets.agg(F.sum(F.least("n_shingles", F.lit(SKETCH_SIZE)))).first()[0] or 0
    common = counts.where(F.col("count") > entries / FREQUENT_NUMBERS).select("key").toPandas()["key"]
    # Dealt by key once, for the removal of copies, the lists and their join alike.
    keys = list_keys(sets, percent, np.sort(common.to_numpy(np.int64))).repartition("key").distinct()
    # Lists of one group of copies mostly have the same least member. They are looked at together.
    lists = keys.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("list")).where("size > 1")
    entries = stored(keys.join(lists, "key").select("list", "node").distinct(), "lists")
    # A long list is cut into blocks, and each block meets each other one.
    blocks = entries.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    entries = entries.join(blocks, "list").withColumn("own", own).select(
        "list", "node", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "list", "node", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))

    def with_sets(entries: DataFrame, needed: DataFrame, rows: DataFrame) -> GroupedData:
        own = rows.join(needed, "node", "left_semi").select("node", "n_shingles", "numbers").dropDuplicates(["node"])
        return entries.join(own, "node").groupBy("list", "first", "second")

    def promising(rows: pd.DataFrame) -> pd.DataFrame:
        members = Members([np.frombuffer(x, np.int64) for x in rows["numbers"]], rows["n_shingles"].to_numpy(), percent, FIRST_LOOK)
        return rows.loc[[members.likely(i).sum() > 1 for i in range(len(rows))], ["list", "node", "first", "second"]]

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = links_within(rows["node"].to_numpy(), [np.frombuffer(x, np.int64) for x in rows["numbers"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    # Only sets that resemble another one by their sketches are made and sent whole.
    needed = entries.select("node").distinct()
    looks = marked(sets, needed, "node").withColumn("numbers", F.substring("numbers", 1, 8 * FIRST_LOOK))
    chosen = stored(with_sets(entries, needed, looks).applyInPandas(
        promising, "list long, node long, first long, second long"), "promising")
    needed = chosen.select("node").distinct()
    return with_sets(chosen, needed, whole(needed)).applyInPandas(verify, "a long, b long")


def grouped(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
            percent: int = PERCENT) -> DataFrame:
    """Each document with ``n_shingles``, the least id among its near-duplicates, and whether it is that one.

    Links carry on: a near-duplicate of a near-duplicate is in the same group. A null
    text counts as empty, and documents without words are alone. Rows that share an id are
    near-duplicates of whatever each of them resembles. A null id comes after all others.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    sets = stored(shingled(source, size, SKETCH_SIZE), "sketches")

    def whole(nodes: DataFrame) -> DataFrame:
        # One text is enough for each set.
        texts = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key"))
        return shingled(marked(source, texts, "text_key"), size)

    groups = stored(components(similar_sets(sets, whole, percent)), "groups")
    rows = sets.select("doc_id", "n_shingles", "node")
    least = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    named = stored(least.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "named")
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(ids, "component").select("node", "component_id")
    return (rows.join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select(F.col("doc_id").alias(doc_id), "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return grouped(table(spark, folder, "documents"))
