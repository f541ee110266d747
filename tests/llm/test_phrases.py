"""Phrases against plain counts over every stretch of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from motorstar.llm import phrases

SCHEMA = "doc_id long, text string, lang string, word string, n string"


def plain(rows, top):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= 30}
    out = {}
    for (lang, p), a in frequent.items():
        if any(g == lang and len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
               for (g, q), b in frequent.items()):
            continue
        parts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, x, y, totals[lang], -s)
                  for lang, found in out.items() for rank, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("per_trie", [1_000_000, 7])
def test_phrases_equal_plain_counts(spark, monkeypatch, per_trie):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", per_trie)
    monkeypatch.setattr(phrases, "CHUNK_CHARS", 3000)
    rng = random.Random(1)
    units = ["New York", "new york city", "a b", "a b c d e", "x", "x x", "É,é", "so; it", "on\x0bthe", "half　way", "the", "of the", "\x1c z"]
    rows = [(i, " ".join(rng.choice(units) for _ in range(rng.randrange(60))) + rng.choice([".", "", "\n"]), rng.choice(["en", "de", None]))
            for i in range(400)]
    rows += [(None, None, "en"), (1, "", None), (2, "a b " * 9000, "de")]
    docs = spark.createDataFrame([(i, t, g, "", "") for i, t, g in rows], SCHEMA).repartition(3)
    want = plain(rows, 25)
    assert len(want) > 40
    assert sorted(map(tuple, phrases.collocations(docs, top=25).collect())) == want


def test_a_trie_knows_its_phrases_and_no_others():
    rng = np.random.default_rng(3)
    known = np.unique(rng.integers(-900, 900, (4000, 3)) // 3, axis=0)
    trie = phrases.DoubleArray(known)
    text = np.concatenate([known[rng.permutation(len(known))].ravel(), rng.integers(-400, 400, 3000)])
    places = {tuple(p): i for i, p in enumerate(known.tolist())}
    want = [places.get(tuple(text[i:i + 3].tolist()), -1) for i in range(len(text))]
    assert trie.accepted(trie.codes(text)).tolist() == want


def test_tables_without_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "too rare", "en", "", "")], SCHEMA)).count() == 0


def test_each_level_reads_the_texts_once(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 2)
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.createDataFrame([(i, "a b c d e f g", "en", "", "") for i in range(40)], SCHEMA).mapInArrow(noted, SCHEMA)
    assert phrases.collocations(docs).count() == 4
    assert read.value == 40 * phrases.MOST_WORDS
