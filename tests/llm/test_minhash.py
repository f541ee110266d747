"""Near-duplicate groups against the similarity of all pairs of small sets."""

import random

import numpy as np

from motorstar.llm import minhash

SCHEMA = "doc_id long, text string, node string, key string"


def plain_set(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows, percent=85):
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def variants(rng, base, n, changes):
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randrange(changes + 1)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        yield " ".join(words)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "LEAST_FREQUENT", 5)
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 16)
    rng = random.Random(5)
    passage = [f"shared{i}" for i in range(60)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three four five", "one two three four five", "É é", "é É"]
    for length, changes in ((30, 2), (120, 4), (240, 7), (900, 30)):
        base = [f"w{length}-{rng.randrange(400)}" for _ in range(length)]
        texts += variants(rng, base, 40, changes)
    texts += [" ".join(passage + [f"own{i}-{k}" for k in range(rng.randrange(8, 60))]) for i in range(60)]
    rows = list(enumerate(texts, 10))
    rng.shuffle(rows)
    out = minhash.grouped(spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA).repartition(5))
    assert {r.doc_id: tuple(r)[1:] for r in out.collect()} == plain_groups(rows)


def test_a_chain_of_links_in_a_long_list_is_kept():
    base = np.arange(200, dtype=np.int64)
    sets = [np.sort(np.concatenate([base[12 * i:], 1000 + base[:12 * i]])) for i in range(6)]
    assert len(minhash.links_within(np.arange(6), sets)) == 5
    assert minhash.links_within(np.arange(3), sets[::3] + [np.array([5])]) == []


def test_odd_tables(spark):
    assert minhash.grouped(spark.createDataFrame([], SCHEMA)).count() == 0
    words = "a b c d e f g"
    rows = [(None, words, "", ""), (4, words, "", ""), (4, words, "", ""), (None, None, "", ""), (7, "x " * 90000, "", "")]
    out = minhash.grouped(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, out))) == sorted(map(str, [
        (None, 3, 4, False), (4, 3, 4, True), (4, 3, 4, True), (None, 0, None, True), (7, 1, 7, True)]))
