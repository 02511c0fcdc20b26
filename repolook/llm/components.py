"""Connected components of a link table, without gathering any component in one place.

Each round links every node to the smallest node it is linked with (first for
larger neighbours, then for smaller ones), which keeps the components and turns each
into a star around its smallest member in a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolook.llm.common import written


def _towards_least(links: DataFrame) -> DataFrame:
    """Each `b` of the links `(a, b)` and `a` itself, linked to the least of `a` and its `b`s."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    return (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))))


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """`(node, component)` for every node of the links `(a, b)`; the component is its smallest node.

    Links may repeat, point either way or join a node to itself (such a node alone is left out).
    """
    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = written(df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                     "links")
        return df, tuple(df.agg(F.count(F.lit(1)), F.count_distinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links, state = settled(links)
    for _ in range(max_rounds):
        if state[0] == state[1] and not links.join(links.select(F.col("a").alias("b")), "b", "left_semi").head(1):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_least(both).where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links, state = settled(_towards_least(larger))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
