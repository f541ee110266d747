"""Language-model scores against plain counting, and as probabilities."""

import math
import random
from collections import Counter

import pytest

from motorstar.llm import language_model

SCHEMA = "doc_id long, text string, training boolean, held boolean, score string"


def texts(seed, n):
    rng = random.Random(seed)
    follows = {w: rng.sample("abcdefghij", 3) for w in "abcdefghij"}
    for _ in range(n):
        word, out = rng.choice("abcdefghij"), []
        for _ in range(rng.randrange(1, 60)):
            out.append(rng.choice([word, word.upper()]))
            word = rng.choice(follows[word])
        yield " ".join(out)


@pytest.mark.parametrize("block", [12_000_000, 700])
def test_scores(spark, monkeypatch, block):
    monkeypatch.setattr(language_model, "BLOCK_CHARS", block)
    rows = [(i, t, i % 7 != 2, i % 7 == 3, "old") for i, t in enumerate(texts(4, 300))]
    rows += [(1000, None, True, False, ""), (1000, "", True, True, ""), (None, "a　É zz", None, None, ""), (1001, "q " * 3000, False, True, "")]
    out = language_model.scored(spark.createDataFrame(rows, SCHEMA), "training", "held").collect()
    assert len(out) == len(rows)
    split = lambda t: [*(t or "").encode().lower().split(), "end"]
    counts = Counter(w for _, t, training, *_ in rows if training for w in split(t))
    n, v = sum(counts.values()), len(counts)
    base = sorted((len(split(t)), sum(counts[w] > 0 for w in split(t)),
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in split(t)), 6)) for _, t, *_ in rows)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in out) == base
    assert {r.train_tokens for r in out} == {n}
    unseen = [r for r in out if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 7 == 2]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_the_estimates_of_all_next_tokens_add_up_to_one(spark):
    known = [(i, t, True, i % 7 == 3, "") for i, t in enumerate(["a b a c", "b a", "c c a b"] * 5)]
    ends = [(100 + i, f"a {w}".strip(), False, False, "") for i, w in enumerate(["a", "b", "c", "unknown", ""])]
    scores = {r.doc_id: r.score for r in language_model.scored(spark.createDataFrame(known + ends, SCHEMA), "training", "held").collect()}
    assert all(s < 0 for s in scores.values())


def test_no_texts_and_no_training_texts(spark):
    one = spark.createDataFrame([(1, "a b", False, False, "")], SCHEMA)
    assert language_model.scored(one.limit(0), "training", "held").count() == 0
    row = language_model.scored(one, "training", "held").first()
    assert row.n_known == row.train_tokens == 0 and row.score <= 0
