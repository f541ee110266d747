"""License phrases and notices against a plain search over small texts."""

import random
import re

from motorstar.llm import licenses

SCHEMA = "doc_id long, text string, labels string, key string"


def expected(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for i in range(len(found)) for phrase, label in licenses.PHRASES.items()
              if found[i:i + len(phrase.split())] == phrase.split()]
    labels = {label for _, label in places}
    score = float(bool(places))
    for label, notice in licenses.NOTICES:
        words = re.findall("[a-z0-9]+", notice.lower())
        for i, w in enumerate(found):
            block = set(found[max(0, i - len(words)):i + len(words) + 1])
            share = len(set(words) & block) / len(set(words))
            if w in words and share >= 0.8:
                labels.add(label)
                score = max(score, share)
    starts = [i for i, _ in places]
    return (len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in places})), ",".join(sorted(labels)), round(score, 9))


def test_phrases_and_notices_equal_a_plain_search(spark):
    rng = random.Random(8)
    bits = ["MIT", "License", "mit license", "apache", "general public", "license.", "é", "x1", "the", "—"]
    texts = [None, "", "...", "MIT License mit-license", "a " * 60000 + "Apache License"]
    texts += [" ".join(rng.choice(bits) for _ in range(rng.randrange(25))) for _ in range(60)]
    for _, notice in licenses.NOTICES:
        words = notice.split()
        for drop in (0, 1, 2, 4, 7):
            kept = [w for i, w in enumerate(words) if i not in rng.sample(range(len(words)), min(drop, len(words) - 1))]
            texts.append("filler words here " * rng.randrange(20) + " ".join(kept) + " and the end")
    rows = [(i, t, "old", "old") for i, t in enumerate(texts)] + [(1, "MIT license", None, None)] * 2
    out = licenses.licensed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    for r in out[:]:
        text = "MIT license" if r.doc_id == 1 and r.n_words else texts[r.doc_id]
        got = (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, round(r.score, 9))
        if r.n_words < 50000:
            assert got == expected(text), text
    assert licenses.licensed(spark.createDataFrame([], SCHEMA)).count() == 0
