"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """The smallest member of the group of each linked node: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``.  Each round hangs the larger
    neighbours of every node, then the smaller ones, on its smallest neighbour.
    The rounds grow with the logarithm of the longest chain of links, and no
    node's neighbours are gathered in one place.
    """

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        around = edges.union(edges.select("b", "a")) if larger else edges.select("b", "a")
        around = around.toDF("node", "other")
        least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = around.join(least, "node")
        moved = moved.where("other > node") if larger else moved.union(least.select("node", "node", "least"))
        return moved.select(F.col("least").alias("a"), F.col("other").alias("b")).where("a <> b").distinct()

    edges = links.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).where("a <> b").select("a", "b").distinct()
    before = None
    while True:
        edges = materialize(hang(hang(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = now
