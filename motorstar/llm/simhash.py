"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

Equal fingerprints collapse first. Each remaining one then emits every value
within half the allowed distance of it. Two fingerprints within the distance have
such a value in common, so one shuffle on these values brings all of them
together. At most 65 fingerprints can share a value at distance 2, so
no group grows with the data.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from motorstar.llm.common import stored, table, text_or_empty
from motorstar.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes both know ASCII only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)))) if len(found) >= size else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(x) for x in texts], dtype="int64")


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within an even ``distance``.

    All members of a group that share an emitted value are within the distance of
    each other, so linking each to the least of them keeps every connection.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips])
    near = prints.select("fingerprint", F.explode(
        F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("near"))
    least = F.min("fingerprint").over(Window.partitionBy("near"))
    return (near.select(least.alias("a"), F.col("fingerprint").alias("b")).where("a != b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))


def grouped(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Map each distinct value of ``fingerprint`` to its ``component``, the least value linked to it."""
    distinct = stored(prints.select("fingerprint").distinct(), "fingerprints")
    linked = components(close_pairs(distinct, distance))
    return (distinct.join(linked, distinct.fingerprint == linked.node, "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the least doc_id among its near-duplicates."""
    docs = table(spark, folder, "documents")
    prints = stored(docs.select("doc_id", fingerprints(text_or_empty("text")).alias("fingerprint")), "simhash")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = stored(grouped(prints).join(least, "fingerprint"), "groups")
    ids = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, text: str = "text", order: str = "doc_id",
                  distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group of near-duplicates: the least by ``order``, nulls last.

    Null texts count as empty, and all texts without words form one group. Rows
    that agree in every column are copies like any others. ``docs`` is read
    several times, so pass stored rows.
    """
    keys = {"_k1": F.xxhash64(F.lit(1), *docs.columns), "_k2": F.xxhash64(F.lit(2), *docs.columns)}
    rows = stored(docs.select(F.col(order).alias("_order"), *[k.alias(n) for n, k in keys.items()],
                              fingerprints(text_or_empty(text)).alias("fingerprint")), "simhash")
    rank = F.struct(F.col("_order").isNull(), "_order", "_k1", "_k2")
    first = rows.groupBy("fingerprint").agg(F.min(rank).alias("first"))
    chosen = (grouped(rows).join(first, "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
              .select("first._k1", "first._k2"))
    counted = rows.groupBy("_k1", "_k2").count()
    chosen = stored(chosen.join(counted, ["_k1", "_k2"]), "chosen")
    kept = docs.withColumns(keys)
    single = kept.join(chosen.where("count = 1"), ["_k1", "_k2"], "left_semi")
    repeated = kept.join(chosen.where("count > 1"), ["_k1", "_k2"], "left_semi").dropDuplicates(["_k1", "_k2"])
    return single.unionByName(repeated).select(*docs.columns)
