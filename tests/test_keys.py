"""Dense keys against a brute-force numbering, on rows with nulls, repeats and a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from motorstar.operators.keys import add_surrogate_key, ordered_positions


def _rows(n=2000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        hot = rnd.random() < 0.34  # a third of the rows share one key
        a = "HOT" if hot else rnd.choice(["b", "a", None, "Ä", "z", "aa"])
        b = None if rnd.random() < 0.2 else rnd.randint(0, 30)
        out.append((a, b))
    return out


def test_unique_keys_match_row_number_for_any_partition_count(spark):
    df = spark.createDataFrame(_rows(), "a string, b int").distinct()
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    expected = sorted(tuple(r) for r in df.select(F.row_number().over(Window.orderBy(*order)).alias("k"), "a", "b")
                      .collect())
    for parts in (1, 3, 16):
        got = sorted(tuple(r) for r in add_surrogate_key(df, "k", ["a", "b"], partitions=parts).collect())
        assert got == expected


def test_positions_with_ties_are_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(), "a string, b int")
    ranked = ordered_positions(df, ["a", "b"], partitions=8, tie_break=True)
    got = [(r["_pos"], r["a"], r["b"]) for r in ranked.orderBy("_pos").collect()]
    assert [p for p, _, _ in got] == list(range(1, df.count() + 1))

    def key(t):
        a, b = t
        return (a is None, a or "", b is None, b if b is not None else 0)

    assert [(a, b) for _, a, b in got] == sorted([(a, b) for a, b in _rows()], key=key)


def test_empty_input_gives_no_keys(spark):
    df = spark.createDataFrame([], "a string")
    assert add_surrogate_key(df, "k", ["a"]).count() == 0
