"""Scoring texts with a two-word language model smoothed by deleted interpolation.

The probability of a token mixes three estimates: its share of what followed the
previous token, its share of all tokens, and an even share for every token
including an unknown one. The weights depend on how often the previous token was
seen. They are learned by expectation-maximisation on a fold of the training
texts, against counts from which that fold has been taken out.

Texts are dealt into blocks of bounded size. A block counts its distinct tokens
and token pairs before anything is shuffled, the counts are added up by ranges of
their hash, and each block gets back the totals of just what it holds. No task
needs the whole vocabulary.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.llm.common import id_remainder, stored, table, text_or_empty

BLOCK_CHARS = 12_000_000
#: About how many counts are added up in one group.
RANGE_COUNTS = 2_000_000
#: Hashes of what no word can equal: the end of a text and the place before its first word.
END, BEFORE = (np.uint64(xxhash.xxh3_64_intdigest(x)) for x in (b"\n", b"\n\n"))
FREQUENCY_CLASSES = 64
ROUNDS = 60

COUNTS = "block long, grams int, part long, keys array<long>, counts array<long>"
TOTALS = "block long, grams int, part long, totals array<long>, held array<long>, known long, n long, n_held long"


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of all texts in a row, and how many each text has."""
    parts, sizes = [], []
    for text in texts:
        found = text.encode("utf-8", "surrogatepass").lower().split()  # on bytes both know ASCII only
        parts.append(np.fromiter(chain(map(xxhash.xxh3_64_intdigest, found), (int(END),)), np.uint64, len(found) + 1))
        sizes.append(len(found) + 1)
    return np.concatenate(parts), np.array(sizes)


def pairs(flow: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash for each token together with the one before it."""
    before = np.empty_like(flow)
    before[1:] = flow[:-1]
    before[np.cumsum(sizes) - sizes] = BEFORE
    mixed = before * np.uint64(0x9E3779B97F4A7C15) + flow
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Model:
    """What a block needs besides its own totals."""

    def __init__(self, texts: int, held_texts: int, n: int, n_held: int, known: int):
        self.texts, self.held_texts, self.n, self.n_held, self.known = texts, held_texts, n, n_held, known
        self.weights = np.full((FREQUENCY_CLASSES, 3), 1 / 3)

    def estimates(self, flow: np.ndarray, sizes: np.ndarray, totals: pd.DataFrame, deleted: bool):
        """Counts of each token, class of the token before it, and the three estimates as columns."""
        found = []
        for grams, keys in enumerate((flow, pairs(flow, sizes)), 1):
            own = totals[totals["grams"] == grams].sort_values("part")
            _, places = np.unique(keys, return_inverse=True)
            counts = np.concatenate(own["totals"].to_list())
            found.append((counts - np.concatenate(own["held"].to_list()) if deleted else counts)[places])
        one, two = found
        before = np.empty_like(one)
        before[1:] = one[:-1]
        before[np.cumsum(sizes) - sizes] = self.texts - self.held_texts * deleted
        n = self.n - self.n_held * deleted
        shares = np.stack([two / np.maximum(before, 1), one / max(n, 1), np.full(len(one), 1 / (self.known + 1))], axis=1)
        return one, np.log2(before + 1).astype(np.int64), shares

    def learn(self, cells: pd.DataFrame) -> None:
        """Expectation-maximisation over counted cells of (class, two rounded estimates)."""
        kind, n = cells["kind"].to_numpy(), cells["n"].to_numpy(float)
        shares = np.stack([*(np.where(cells[c] < 255, 2.0 ** (-cells[c] / 4), 0) for c in ("two", "one")),
                           np.full(len(cells), 1 / (self.known + 1))], axis=1)
        for _ in range(ROUNDS):
            parts = self.weights[kind] * shares
            parts *= (n / parts.sum(axis=1))[:, None]
            # A hundredth of a token for each weight keeps all of them above zero.
            sums = 0.01 + np.stack([np.bincount(kind, parts[:, k], FREQUENCY_CLASSES) for k in range(3)], axis=1)
            sums[0, 0] = 0  # nothing followed a token that was never seen
            self.weights = sums / sums.sum(axis=1, keepdims=True)


def scored(docs: DataFrame, training: str, held: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those where the boolean ``training`` holds.

    ``held`` marks the fold of the training texts that the weights are learned on.
    Returns the document's id, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (single tokens with add-one smoothing) and
    ``score``, both as log10 of the text's probability. A null text counts as empty,
    and a null flag as false.
    """
    flag = lambda c: F.coalesce(F.col(c), F.lit(False))
    source = docs.select(F.col(doc_id).cast("string").alias("id"), text_or_empty(text).alias("text"),
                         flag(training).alias("training"), (flag(training) & flag(held)).alias("held"))
    size = F.length("text") + 1
    chars, held_chars, texts, held_texts = source.agg(
        F.sum(size), F.sum(F.when(F.col("held"), size)), F.count_if("training"), F.count_if("held")).first()
    rest, fold = (math.ceil((c or 0) / BLOCK_CHARS) or 1 for c in ((chars or 0) - (held_chars or 0), held_chars))
    spread = F.xxhash64("id", "text")
    blocks = source.withColumn("block", F.when(F.col("held"), rest + F.pmod(spread, F.lit(fold)))
                               .otherwise(F.pmod(spread, F.lit(rest))))
    bits = max(1, math.ceil(math.log2(max(1, (chars or 0) / 6 / RANGE_COUNTS))))

    def count(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        flow, sizes = tokens(block["text"])
        learned = np.repeat(block["training"].to_numpy(bool), sizes)
        rows = []
        for grams, keys in enumerate((flow, pairs(flow, sizes)), 1):
            distinct, places = np.unique(keys, return_inverse=True)
            counts = np.bincount(places, learned, len(distinct)).astype(np.int64)
            ends = np.searchsorted(distinct >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            rows += [(key[0], grams, part, distinct[a:b].view(np.int64), counts[a:b])
                     for part, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if a < b]
        return pd.DataFrame(rows, columns=["block", "grams", "part", "keys", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["keys"].map(len).to_numpy()
        counts = np.concatenate(group["counts"].to_list())
        distinct, places = np.unique(np.concatenate(group["keys"].to_list()), return_inverse=True)
        in_fold = group["block"].to_numpy() >= rest
        totals = np.bincount(places, counts).astype(np.int64)
        left_out = np.bincount(places, counts * np.repeat(in_fold, sizes)).astype(np.int64)
        ends = np.cumsum(sizes)
        out = group[["block", "grams", "part"]].reset_index(drop=True)
        out["totals"] = [totals[places[e - s:e]] for s, e in zip(sizes, ends, strict=True)]
        out["held"] = [left_out[places[e - s:e]] if f else totals[:0] for s, e, f in zip(sizes, ends, in_fold, strict=True)]
        for name, value in (("known", np.count_nonzero(totals)), ("n", totals.sum()), ("n_held", left_out.sum())):
            out[name] = [value] + [0] * (len(out) - 1)
        return out

    totals = stored(blocks.select("block", "text", "training").groupBy("block").applyInPandas(count, COUNTS)
                    .groupBy("grams", "part").applyInPandas(add, TOTALS), "token-totals")
    known, n, n_held = totals.where("grams = 1").agg(F.sum("known"), F.sum("n"), F.sum("n_held")).first()
    model = Model(texts, held_texts, n or 0, n_held or 0, known or 0)

    def cells(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        _, kind, shares = model.estimates(*tokens(block["text"]), own, deleted=True)
        with np.errstate(divide="ignore"):
            steps = np.minimum(np.round(-4 * np.log2(shares[:, :2])), 255).astype(np.int64)
        codes, sums = np.unique(kind << 16 | steps[:, 0] << 8 | steps[:, 1], return_counts=True)
        return pd.DataFrame({"kind": codes >> 16, "two": codes >> 8 & 255, "one": codes & 255, "n": sums})

    answers = totals.select("block", "grams", "part", "totals", "held")
    observed = (blocks.where("held").select("block", "text").groupBy("block")
                .cogroup(answers.where(F.col("block") >= rest).groupBy("block"))
                .applyInPandas(cells, "kind long, two long, one long, n long")
                .groupBy("kind", "two", "one").agg(F.sum("n").alias("n")).toPandas())
    if len(observed):
        model.learn(observed)

    def score(block: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        flow, sizes = tokens(block["text"])
        counts, kind, shares = model.estimates(flow, sizes, own, deleted=False)
        starts = np.cumsum(sizes) - sizes
        total = lambda x: np.add.reduceat(x, starts)
        weights = model.weights[kind]
        return pd.DataFrame({
            "id": block["id"], "n_tokens": sizes, "n_known": total((counts > 0).astype(np.int64)),
            "base_score": total(np.log10(counts + 1.0)) - sizes * math.log10(model.n + model.known + 1),
            "score": total(np.log10((weights * shares).sum(axis=1)))})

    result = (blocks.select("block", "id", "text").groupBy("block").cogroup(answers.groupBy("block"))
              .applyInPandas(score, "id string, n_tokens long, n_known long, base_score double, score double"))
    return result.select(F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id), "n_tokens", "n_known",
                         F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from six sevenths of them."""
    remainder = id_remainder("doc_id", 7)
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", (remainder != 2).alias("training"), (remainder == 3).alias("held"))
    return scored(docs, "training", "held").select(
        "doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
