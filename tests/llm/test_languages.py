"""Held-out accuracy of language identification on invented words."""

import random

from motorstar.llm import languages

SYLLABLES = {"en": ["th", "ing", "ea", "sh", "ou"], "de": ["sch", "ung", "ei", "ü", "ch"], "fr": ["eau", "ç", "oi", "é", "que"],
             "es": ["ción", "ñ", "ll", "ado", "ó"], "eo": ["ĉ", "aj", "oj", "ŭ", "kaj"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def rows(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        common = ["a", "e", "n", "r", "s", "t"]
        yield i, " ".join("".join(rng.choice(SYLLABLES[lang] + common) for _ in range(3)) for _ in range(30)), lang, "old"


def test_held_out_accuracy(spark):
    model = languages.trained(spark.createDataFrame([*rows(400, 1), (None, None, "en", ""), (1, "ab", None, "")], SCHEMA))
    out = languages.identified(spark.createDataFrame(list(rows(300, 2)), SCHEMA), model).collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.95 * len(out)
    assert all(0 <= r.score <= 1 for r in out)
    odd = [(1, None, "", ""), (2, " 12 ½ %", "", ""), (3, "", "", ""), (4, "the " * 200000, "", ""), (4, "é", "", "")]
    found = [r.lang_pred for r in languages.identified(spark.createDataFrame(odd, SCHEMA), model).orderBy("doc_id").collect()]
    assert found[:3] == ["und"] * 3 and "und" not in found[3:]


def test_one_language_or_none(spark):
    one = spark.createDataFrame([(1, "abc", "en", "")], SCHEMA)
    assert languages.identified(one, languages.trained(one)).first().lang_pred == "en"
    none = languages.trained(one.limit(0))
    assert none is None and languages.identified(one, none).first().lang_pred == "und"
    assert languages.identified(one.limit(0), none).count() == 0


def test_copies_of_a_text_do_not_crowd_out_the_others(spark, monkeypatch):
    samples, stored = [], languages.stored
    monkeypatch.setattr(languages, "stored", lambda *a: samples.append(stored(*a)) or samples[-1])
    texts = ["much copied"] * 5000 + [f"text {'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}" for i in range(100)]
    languages.trained(spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA), texts_per_language=101)
    assert samples[0].count() == 101
