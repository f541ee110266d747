"""Phrases whose words occur together far more often than their parts do, per language.

Longer phrases are found level by level, with one pass over the texts each. A phrase can only be
frequent if it is frequent without its last and without its first word, so only such phrases are
counted. Few known phrases are laid out in a double-array trie: the states of all places in a text
move through it together, one step for each half of a word's code. More of them go into a bitmap of
fixed size. It may take a rare phrase for a known one, which the exact counts then sort out.
A word's hash depends on the language, so that each language has phrases of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorstar.llm.common import numbered_words, stored, table, text_or_empty

LEAST_COUNT = 30
MOST_WORDS = 4
#: A phrase is part of a longer one that has so many percent of its occurrences.
ABSORBED_PERCENT = 80
SCALE = 2_000_000
TOP_PHRASES = 2000
#: More known phrases than this go into a bitmap, because a trie takes long to build and to copy.
TRIE_PHRASES = 100_000
#: The bitmap has two to this power of bits, 16 MB.
FILTER_BITS = 27
CHUNK_CHARS = 2_000_000
NO_LANGUAGE = "und"

#: Ends a piece of text; no word can hold it.
BREAK = b"."
TO_BREAKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Texts of one language in parts of bounded size: the language, distinct words and the words' numbers in a row.

    Number 0 is a break, with which every part begins. A single very long text is a part of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch.sort_by("lang")
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)) // CHUNK_CHARS
        langs = batch.column("lang").dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.append(True, (np.diff(sizes) != 0) | (np.diff(langs) != 0)))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
            rows = batch.slice(start, end - start)
            texts = [x.encode("utf-8", "surrogatepass").translate(TO_BREAKS) + BREAK for x in rows.column("text").to_pylist()]
            flow, words, _ = numbered_words([BREAK, *texts], BREAK)
            yield rows.column("lang")[0].as_py(), words, flow


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"))
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words)).view(np.int64)


def word_counts(source: DataFrame) -> DataFrame:
    """How often each language has each word, as (lang, word, hash, n)."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, flow in chunks(batches):
            counts = np.bincount(flow, minlength=len(words))[1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array([w.decode("utf-8", "surrogatepass") for w in words[1:]], pa.string()),
                 pa.array(word_hashes(lang, words)[1:]), pa.array(counts, pa.int64())], names=["lang", "word", "hash", "n"])

    return (source.mapInArrow(tally, "lang string, word string, hash long, n long")
            .groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")))


class DoubleArray:
    """A trie of phrases in two arrays: the child of state s for symbol c is ``base[s] + c`` if ``check`` there is s.

    A word's code is two symbols, so that no state has more children than there are symbols.
    """

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        self.alphabet, codes = np.unique(phrases, return_inverse=True)
        self.symbols = math.isqrt(len(self.alphabet)) + 1
        codes = codes.reshape(phrases.shape)
        path = np.stack([codes // self.symbols, codes % self.symbols], axis=2).reshape(len(phrases), -1)
        self.base, self.check = np.zeros(2, np.int64), np.full(2 + self.symbols, -1)  # 0 is the root, 1 leads nowhere
        self.check[:2] = -2
        state, chance = np.zeros(len(phrases), np.int64), np.random.default_rng(0)
        for symbol in path.T:
            edges, at = np.unique(state * self.symbols + symbol, return_inverse=True)
            parents, first, sizes = np.unique(edges // self.symbols, return_index=True, return_counts=True)
            slots = np.empty(len(edges), np.int64)
            for i in np.argsort(-sizes, kind="stable"):
                mine = slice(first[i], first[i] + sizes[i])
                slots[mine] = self._place(int(parents[i]), edges[mine] % self.symbols, chance)
            state = slots[at]
        self.phrase = np.full(len(self.check), -1)
        self.phrase[state] = np.arange(len(phrases))

    def _place(self, parent: int, children: np.ndarray, chance: np.random.Generator) -> np.ndarray:
        """Find room for the children of a state: in gaps if chance finds one, else at the end."""
        top = len(self.base)
        tries = chance.integers(0, top, 16 if len(children) < 32 else 1)
        free = (self.check[tries[:, None] + children] == -1).all(axis=1)
        base = int(tries[free.argmax()]) if free.any() else top
        end = base + int(children[-1]) + 1
        if end > top:
            if end + self.symbols > len(self.check):
                self.check = np.concatenate([self.check, np.full(max(len(self.check), 2 * self.symbols), -1)])
            self.base = np.concatenate([self.base, np.zeros(end - top, np.int64)]) if end > self.base.size else self.base
        self.base[parent] = base
        self.check[base + children] = parent
        return base + children

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The code of each word, -1 for one that no phrase holds."""
        at = np.minimum(np.searchsorted(self.alphabet, hashes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == hashes, at, -1)

    def accepted(self, codes: np.ndarray) -> np.ndarray:
        """For each place in a text the phrase that starts there, or -1."""
        state = np.zeros(len(codes), np.int64)
        for depth in range(self.phrases.shape[1]):
            ahead = np.full(len(codes), -1)
            ahead[:len(codes) - depth] = codes[depth:]
            state[ahead < 0] = 1
            for symbol in (ahead // self.symbols, ahead % self.symbols):
                child = self.base[state] + symbol
                state = np.where(self.check[child] == state, child, 1)
        return self.phrase[state]


    def known(self, hashes: np.ndarray, flow: np.ndarray) -> np.ndarray:
        """For each place in a text of numbered words, whether a phrase starts there."""
        codes = self.codes(hashes)
        codes[0] = -1
        return self.accepted(codes[flow]) >= 0


def phrase_keys(words: list[np.ndarray]) -> np.ndarray:
    """A hash for each phrase, from the hashes of the phrases' first words, second words and so on."""
    keys = np.zeros(len(words[0]), np.uint64)
    for word in words:
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    return keys


def _bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the bitmap holds each key: the cell of 64 bits, and the bit in it."""
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return (slots >> np.uint64(6)).view(np.int64), slots & np.uint64(63)


class PhraseBitmap:
    """Phrases of ``size`` words as bits of a fixed number of cells; a few others seem to be among them."""

    def __init__(self, phrases: DataFrame, size: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell, bit = _bits(phrase_keys([c.to_numpy() for c in batch.columns]))
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array((np.uint64(1) << bit).view(np.int64))], names=["cell", "bits"])

        filled = phrases.mapInArrow(place, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.size = size
        self.cells = np.zeros(1 << FILTER_BITS - 6, np.uint64)
        self.cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)

    def known(self, hashes: np.ndarray, flow: np.ndarray) -> np.ndarray:
        """For each place in a text of numbered words, whether a phrase seems to start there."""
        found = np.zeros(len(flow), bool)
        places = max(len(flow) - self.size + 1, 0)
        text = hashes[flow]
        cell, bit = _bits(phrase_keys([text[i:i + places] for i in range(self.size)]))
        found[:places] = (self.cells[cell] >> bit) & np.uint64(1)
        for i in range(self.size):
            found[:places] &= flow[i:i + places] > 0
        return found


def extended(source: DataFrame, phrases: DataFrame, size: int) -> DataFrame:
    """The frequent phrases that have one word more than the given ones, all of ``size`` words, as (w0, w1, ..., n)."""
    phrases = phrases.drop("n")
    if phrases.count() > TRIE_PHRASES:
        known = PhraseBitmap(phrases, size)
    else:
        known = DoubleArray(np.column_stack([c.to_numpy() for c in phrases.toArrow().columns]))
    shared = source.sparkSession.sparkContext.broadcast(known)
    names = [f"w{i}" for i in range(size + 1)]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, flow in chunks(batches):
            hashes = word_hashes(lang, words)
            found = shared.value.known(hashes, flow)
            at = np.flatnonzero(found[:-1] & found[1:])
            text = hashes[flow]
            _, first, counts = np.unique(phrase_keys([text[at + i] for i in range(size + 1)]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*[pa.array(text[at[first] + i]) for i in range(size + 1)], pa.array(counts, pa.int64())],
                                             names=[*names, "n"])

    return (source.mapInArrow(tally, ", ".join(f"{name} long" for name in [*names, "n"]))
            .groupBy(names).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def frequent_phrases(source: DataFrame, words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """All phrases of up to ``most_words`` words that a language has often enough, as (words, n)."""
    level = words.where(F.col("n") >= LEAST_COUNT).select(F.col("hash").alias("w0"), "n")
    phrases = level.select(F.array("w0").alias("words"), "n")
    for size in range(1, most_words):
        if level.isEmpty():
            break
        level = stored(extended(source, level, size), "phrases")
        phrases = phrases.unionAll(level.select(F.array(*level.columns[:-1]).alias("words"), "n"))
    return phrases


def _exact(number: Column) -> Column:
    return number.cast("decimal(28,0)")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", top: int = TOP_PHRASES,
                 most_words: int = MOST_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts belong together.

    Words are lower-cased and never joined across punctuation or line breaks. For every cut of a phrase
    in two, its occurrences ``a`` are set against those of the parts, ``l`` and ``r``; the weakest
    cut gives the ``score``. Phrases that mostly occur within a longer one are left out.
    ``n`` counts all words of the language. A null text counts as empty and a null
    language as ``und``. Ties go to the more frequent phrase, then to the first in byte order.
    """
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), text_or_empty(text).alias("text"))
    words = stored(word_counts(source), "words")
    phrases = stored(frequent_phrases(source, words, most_words), "phrases")
    size = F.size("words")
    longer = phrases.where(size > 1)

    pieces = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> "
                    "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    holders = (longer.where(size > 2).select(F.col("n").alias("whole"), F.explode(pieces).alias("words"))
               .groupBy("words").agg(F.max("whole").alias("whole")))
    free = (longer.join(holders, "words", "left")
            .where(F.col("whole").isNull() | (_exact(F.col("whole")) * 100 < _exact(F.col("n")) * ABSORBED_PERCENT)))

    cuts = free.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).withColumns({
        "left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    part = lambda side, name: phrases.select(F.col("words").alias(side), F.col("n").alias(name))
    ratio = F.expr(f"cast(a as decimal(28,0)) * {SCALE} div (cast(l as decimal(28,0)) + r)")
    weakest = (cuts.join(part("left", "l"), "left").join(part("right", "r"), "right")
               .groupBy("words", "a").agg(F.min(F.struct(ratio.alias("score"), "k", "l", "r")).alias("cut")))

    names = words.where("n >= " + str(LEAST_COUNT)).select("hash", "lang", "word")
    spelled = (weakest.select("*", F.posexplode("words").alias("at", "hash")).join(names, "hash")
               .groupBy("lang", "words", "a", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .withColumn("phrase", F.array_join("spelled.word", " ")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (spelled.select("*", rank.cast("long").alias("rank")).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language in the documents."""
    return collocations(table(spark, folder, "documents"))
