"""Benchmark items planted in small texts, all made up for the test."""

import random

from motorstar.llm import decontamination

DOCS = "key long, text string, item_id string, hash string"
ITEM = "Ann drives 120 km in 3 hours and then Ann walks 4 km home along the old river road. How far did she go?"


def test_planted_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["stone", "lamp", "green", "under", "Walks", "7", "and", "the"]) for _ in range(n))
    other = "Every morning the baker counts forty loaves before anyone else in the village has opened a window."
    items = spark.createDataFrame([(1, ITEM), (2, other), (3, "too short"), (4, None), (5, ""), (2, other)], "item_id long, text string")
    rows = {
        1: f"{filler(50)} {ITEM} {filler(9000)}",
        2: ITEM.replace("Ann", "Bob").replace("120", "95").replace("km", "miles"),
        3: other.lower() + " " + ITEM,
        4: filler(3000), 5: None, 6: "", 7: "too short", 8: "1 2 3 4 5 6 7 8 9 " * 50,
        9: " ".join(ITEM.split()[:8]), 10: " ".join(sorted(ITEM.split())),
    }
    docs = spark.createDataFrame([(k, t, "", "") for k, t in rows.items()] * 2, DOCS)
    found = {(r.key, r.item_id) for r in decontamination.leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (3, 2), (7, 3)}
    left = decontamination.without_leaks(docs, items)
    assert left.columns == docs.columns and sorted(r.key for r in left.collect()) == sorted([4, 5, 6, 8, 9, 10] * 2)
    assert decontamination.without_leaks(docs, items.limit(0)).count() == 20
    assert decontamination.leaks(docs.limit(0), items).count() == 0


def test_placeholders_must_be_filled_consistently(spark):
    item = "Tom gave Tom one of the books that Tom had found when Tom was in Rome with Tom and Tom again"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    names = iter(["Ada", "Bea", "Cid", "Dan", "Eve", "Fay", "Gus"])
    mixed = " ".join(next(names) if w == "Tom" else w for w in item.split())
    docs = spark.createDataFrame([(1, item.replace("Tom", "Kim"), "", ""), (2, mixed, "", "")], DOCS)
    assert [r.key for r in decontamination.leaks(docs, items).collect()] == [1]


def test_similar_sentences_elsewhere_do_not_hide_an_item(spark):
    item = "The last boat leaves the old harbour at 7 every morning and the first boat comes back at 7 every evening"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    similar = "The last boat leaves the old harbour at 9 every evening. The first boat comes back at 5 every evening."
    docs = spark.createDataFrame([(1, f"{similar} {item}", "", ""), (2, f"{item} {similar}", "", ""),
                                  (3, f"{similar} {item.replace('7', '8')}", "", "")], DOCS)
    found = {r.key: r.consistency for r in decontamination.leaks(docs, items).collect()}
    assert found == {1: 1.0, 2: 1.0, 3: 1.0}


def test_a_number_or_a_name_may_change_its_length(spark):
    prices = ("A shop sells red pens for 3 dollars each and blue pens for 8 dollars each so how much do two red pens "
              "and one blue pen cost together")
    names = "When Ann came home from school she found that Ann had left the key inside and so Ann waited on the stairs"
    items = spark.createDataFrame([(1, prices), (2, names)], "item_id long, text string")
    texts = [prices.replace("3", "2.50").replace("8", "1,207.25"), names.replace("Ann", "Mary Lou Smith")]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts, 1)], DOCS)
    found = {(r.key, r.item_id): (r.containment, r.consistency) for r in decontamination.leaks(docs, items).collect()}
    assert found == {(1, 1): (1.0, 1.0), (2, 2): (1.0, 1.0)}


def test_short_items_are_found_as_whole_phrases(spark):
    items = spark.createDataFrame([(1, "Capital of France? Paris"), (2, "Paris 7"), (3, "?!")], "item_id long, text string")
    texts = ["We asked: capital of France? PARIS, they said.", "The capital of France is Paris.", "paris 7", "Paris 8", "?!",
             "", None, "Capital of Spain? Paris", "7 Paris"]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], DOCS)
    assert sorted((r.key, r.item_id) for r in decontamination.leaks(docs, items).collect()) == [(0, 1), (2, 2)]


def test_exact_items_equal_a_plain_search(spark):
    rng = random.Random(5)
    words = ["the", "red", "boat", "left", "at", "noon", "and", "came", "back", "late"]
    sentence = lambda n: [rng.choice(words) for _ in range(n)]
    items = {i: sentence(rng.choice([2, 3, 4, 5, 6, 9, 15])) for i in range(40)}
    texts = {k: sentence(rng.randrange(60)) for k in range(60)}
    for k in range(0, 60, 3):
        texts[k] += items[rng.randrange(40)] + sentence(5)

    def holds(text, item):
        if len(item) < 5:
            return any(text[i:i + len(item)] == item for i in range(len(text)))
        parts = lambda x: {tuple(x[i:i + 5]) for i in range(len(x) - 4)}
        return len(parts(item) & parts(text)) >= 0.8 * len(parts(item))

    docs = spark.createDataFrame([(k, " ".join(t), "", "") for k, t in texts.items()], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = {(r.key, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(k, i) for k, t in texts.items() for i, x in items.items() if holds(t, x)} and len(found) > 20
