"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

Words are read in the order in which they were appended. Whenever a block of 8, 16, 32 ...
words is complete, a catcher compares it with the words that follow, from one up to two
block lengths later. When the last words equal the block, the catcher extends the
match to both sides. At least two repeats of a period of q words hold such a
block q words apart, so the catchers see every run of three or more. Squares that
overlap are parts of one run and are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorstar.llm.common import numbered_words, text_or_empty

#: A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
SMALLEST_BLOCK = 8
#: How many appended words are compared at once.
STEP_WORDS = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Catchers:
    """Compares stretches of a sequence of word numbers by their hashes.

    Equal stretches always have equal hashes, so no repeat is missed. What is found is compared word by word.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), FACTOR)]), dtype=np.uint64)
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((mixed ^ (mixed >> np.uint64(32))) * self.powers[:-1], dtype=np.uint64)])

    def equal(self, start: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches at ``start`` and ``lag`` words later look alike."""
        one = self.sums[start + length] - self.sums[start]
        two = self.sums[start + lag + length] - self.sums[start + lag]
        return one * self.powers[lag] == two

    def squares(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a completed block returns one to two blocks later; the smallest also returns at once."""
        total, starts, lags = len(self.words), [], []
        for at in range(block, total, STEP_WORDS):
            last = np.arange(at, min(at + STEP_WORDS, total))  # the word appended
            begin = last - block + 1
            for back in (1, 2) if block == SMALLEST_BLOCK else (2,):
                # The one block whose distance from the last words lies in the catcher's reach.
                own = (begin - (back - 1) * block) // block * block
                lag = begin - own
                fits = np.flatnonzero((own >= 0) & (lag > 0))
                own, lag = own[fits], lag[fits]
                hit = self.equal(own, lag, np.full(len(own), block))
                starts.append(own[hit])
                lags.append(lag[hit])
        return np.concatenate(starts or [[]]).astype(np.int64), np.concatenate(lags or [[]]).astype(np.int64)

    def reach(self, start: np.ndarray, lag: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """How far to both sides the words equal those ``lag`` later; the first and the last place and one."""
        low, high = start + block, len(self.words) - lag + 1
        while (high - low > 1).any():
            middle = (low + high) // 2
            same = self.equal(start, lag, middle - start)
            low, high = np.where(same, middle, low), np.where(same, high, middle)
        end, low, high = low, np.full(len(start), -1), start.copy()
        while (high - low > 1).any():
            middle = (low + high) // 2
            same = self.equal(middle, lag, start - middle)
            low, high = np.where(same, low, middle), np.where(same, middle, high)
        return high, end

    def exact(self, first: int, end: int, lag: int, inside: int) -> tuple[int, int]:
        """The same stretch by comparing words, in case two hashes were equal by chance."""
        wrong = first + np.flatnonzero(self.words[first:end] != self.words[first + lag:end + lag])
        after = np.searchsorted(wrong, inside)
        return (int(wrong[after - 1]) + 1 if after else first), (int(wrong[after]) if after < len(wrong) else end)


def runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers as (start, length, period), by start and period.

    ``longest`` says how long a run can be at most, if less than the whole sequence.
    """
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    catchers, block = Catchers(words), SMALLEST_BLOCK
    while longest >= max(LEAST_WORDS, block * LEAST_PERIODS):
        start, lag = catchers.squares(block)
        if found and len(start):
            # Within a known run of a period that fits the block, each return is a multiple of that period.
            known = np.array(sorted((a, b) for (a, b), q in found.items() if q <= block) or [(0, 0)])
            ends = np.maximum.accumulate(known[:, 1])
            at = np.searchsorted(known[:, 0], start, "right") - 1
            new = (at < 0) | (ends[np.maximum(at, 0)] < start + lag + block)
            start, lag = start[new], lag[new]
        first, end = catchers.reach(start, lag, block)
        length = end - first + lag
        long = np.flatnonzero((length >= LEAST_WORDS) & (length >= LEAST_PERIODS * lag))
        _, one_each = np.unique(np.stack([lag[long], first[long]]), axis=1, return_index=True)
        for i in long[one_each]:  # by rising period
            q = int(lag[i])
            a, b = catchers.exact(int(first[i]), int(end[i]), q, int(start[i]))
            if b - a + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
                found.setdefault((a, b + q), q)
        block *= 2
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, an array of (start, length, period), and ``collapsed``, the text without repeats.

    A run is a stretch of consecutive words with a smallest period, repeated three times or
    more over at least 24 words, that neither neighbouring word carries on. Words are numbered
    from 0. The collapsed text keeps the first period of every run, with one space between
    words. A null text counts as empty. Columns of ``docs`` named ``runs`` or ``collapsed`` are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    source = docs.select(F.struct(*others).alias("row") if others else F.lit(0).alias("row"), text_or_empty(text).alias("text"))
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [x.encode("utf-8", "surrogatepass") for x in part.column("text").to_pylist()]
                numbers, _, sizes = numbered_words(texts)
                ends = np.cumsum(sizes + 1)
                starts = ends - sizes - 1
                # A negative number of its own after each text keeps runs from crossing.
                flow = -np.repeat(np.arange(1, len(texts) + 1), sizes + 1)
                flow[np.delete(np.arange(len(flow)), ends - 1)] = numbers
                found = [[] for _ in texts]
                every = runs(flow, int(sizes.max()))
                owners = np.searchsorted(starts, [r[0] for r in every], "right") - 1
                for owner, (start, length, period) in zip(owners, every, strict=True):
                    found[owner].append((start - int(starts[owner]), length, period))
                short = []
                for own, text in zip(found, texts, strict=True):
                    words = text.split()
                    if own:
                        kept = np.ones(len(words), bool)
                        for start, length, period in own:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    short.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                yield pa.RecordBatch.from_arrays([
                    part.column("row"),
                    pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in found], run_type),
                    pa.array(short, pa.string())],
                    names=["row", "runs", "collapsed"])

    row_type = source.schema["row"].dataType.simpleString()
    result = source.mapInArrow(collapse, f"row {row_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return result.select(*[F.col("row")[c].alias(c) for c in others], "runs", "collapsed")


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each text its number of runs, the most repeated one, and digests of the runs and of the collapsed text.

    The most repeated run has the greatest exact length per period; ties go to the
    smallest start, then period.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # Cross-multiplied, so that no rounding decides.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    return (collapsed(docs.select(F.col(doc_id), F.col(text).alias("text"))).withColumn("best", best).select(
        doc_id, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
