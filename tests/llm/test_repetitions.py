"""Runs and collapsed texts against a search of every start and period."""

import hashlib
import random

import numpy as np

from motorstar.llm import repetitions

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(24, 3 * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((a, length, q) for (a, length), q in found.items())


def repetitive(rng):
    words = []
    while len(words) < rng.randrange(20, 400):
        unit = [rng.choice("ab") if rng.random() < 0.5 else rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 31, 40]))]
        words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 300)]
    return words


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(9)
    for _ in range(300):
        words = repetitive(rng)
        assert repetitions.runs(np.array([ord(w) for w in words])) == plain_runs(words)
    nested = "x".join(["a" * 40] * 5) + "b" + "abcabcabcabcabca" * 6
    assert repetitions.runs(np.array([ord(w) for w in nested])) == plain_runs(nested)


def test_digests_of_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "one", "No no " * 30, "no " * 24, "no " * 23, "é　é " * 50] + [" ".join(repetitive(rng)) for _ in range(60)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(0, "no " * 24, ""), (None, "a\nb\x0bc " * 9, "")]
    got = repetitions.run_digests(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = []
    for i, text, _ in rows:
        words = (text or "").encode().split()
        found = plain_runs(words)
        dropped = {k for a, length, q in found for k in range(a + q, a + length)}
        best = min(found, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        want.append((i, len(found), *best, 1000 * best[1] // best[2] if found else None,
                     hashlib.sha256("".join("%d,%d,%d\n" % r for r in found).encode()).hexdigest(),
                     hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in dropped)).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_very_long_and_missing_texts(spark):
    assert repetitions.collapsed(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(["a"] * 300_000 + [str(i) for i in range(50_000)] * 3)
    (row,) = repetitions.collapsed(spark.createDataFrame([(1, text, "")], SCHEMA)).collect()
    assert [tuple(r) for r in row.runs] == [(0, 300_000, 1), (300_000, 150_000, 50_000)]
    assert row.collapsed == "a " + " ".join(map(str, range(50_000)))
