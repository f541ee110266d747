"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorstar.llm.common import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Join each (a, b) with the least of a and all its b, as ``least``.

    The minimum is a partial aggregate and the join can be split by adaptive
    execution, so a node with very many links does not fill one task.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node of its component, as (node, component).

    ``links`` has two columns of node values without nulls; direction, repeats and
    self-links do not matter. Alternates two steps, each a grouping and a join,
    until nothing changes: nodes hand their larger neighbours, then their smaller
    ones, over to their least neighbour. The number of rounds grows with the
    logarithm of the component size, and each round is written to the shared
    folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(a.alias("a"), b.alias("b")).where(a != b).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        up = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = _least_neighbour(up)
        links = stored(down.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(down.select("a", "least")).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
