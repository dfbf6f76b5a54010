"""Connected components of a graph given as edges, by rounds of star making.

A round hangs every node's larger neighbours, then its smaller ones, under the least node it knows, until
each component is one star. Least neighbours are aggregated before the shuffle and saved, so the join that
hands them out is between stored tables and a node with very many neighbours can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import saved


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a, b) with a > b; every neighbour (a larger one, or a smaller one) moves to the least node known."""
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.union(turned) if larger else edges
    least = saved(near.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "component-lows")
    joined = near.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
                              ).select("e.a", "e.b")
    return saved(moved.where("a > b").distinct(), "component-edges")


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) between numbers: every node (a) that isn't the least of its component, and that least (b)."""
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "component-edges")
    seen = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return edges
        seen = now
        edges = _star(_star(edges, True), False)
