"""Line operators over whole layers: edges, and the part of one line not on another.

Lines are ``array<struct<x, y>>`` in a planar metric grid.  The difference of
two lines is computed edge against edge, but edges only meet through a grid
cell in the join key, so a long line is never compared all-against-all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_edges(df: DataFrame, key: str, points: str) -> DataFrame:
    """One row per edge of each line: ``key``, ``edge`` (1-based), ``x0, y0, x1, y1``."""
    n = F.size(points)
    pairs = F.arrays_zip(
        F.slice(points, 1, n - 1).alias("a"),
        F.slice(points, 2, n - 1).alias("b"),
    )
    exploded = df.select(key, F.posexplode(pairs).alias("pos", "e"))
    return exploded.select(
        key,
        (F.col("pos") + 1).cast("int").alias("edge"),
        F.col("e.a.x").alias("x0"),
        F.col("e.a.y").alias("y0"),
        F.col("e.b.x").alias("x1"),
        F.col("e.b.y").alias("y1"),
    )


def _with_cells(edges: DataFrame, cell: float, tol: float) -> DataFrame:
    """Replicate each edge to the grid cells its bounding box (grown by ``tol``) touches."""
    bx0 = F.least("x0", "x1") - tol
    bx1 = F.greatest("x0", "x1") + tol
    by0 = F.least("y0", "y1") - tol
    by1 = F.greatest("y0", "y1") + tol
    boxed = edges.withColumns({"bx0": bx0, "bx1": bx1, "by0": by0, "by1": by1})
    cx = F.sequence(F.floor(F.col("bx0") / cell), F.floor(F.col("bx1") / cell))
    cy = F.sequence(F.floor(F.col("by0") / cell), F.floor(F.col("by1") / cell))
    return boxed.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy))


def unshared_length(
    a_lines: DataFrame,
    b_lines: DataFrame,
    key: str,
    points: str,
    tol: float = 1e-6,
    cell: float = 2000.0,
) -> DataFrame:
    """Length of the part of each A line that does not lie on its B line.

    ``a_lines`` and ``b_lines`` each hold one line per ``key``; line A of a key
    is compared with line B of the same key.  A stretch of A counts as shared
    when an edge of B lies on it within ``tol`` (in either travel direction);
    a single crossing point removes nothing.  A stretch that A itself travels
    more than once counts once.  The result is not symmetric.

    Steps: explode both lines to edges, and let A's own earlier edges cover
    later ones as B's edges do; replicate edges to grid cells of size
    ``cell`` and join A and covering edges on (key, cell); keep each A-B edge pair
    once, in the cell holding the lower corner of their box overlap; keep B
    edges whose ends both lie within ``tol`` of the line through the A edge
    and clip them to an interval of the A edge; merge the intervals of each A
    edge with a running maximum; subtract the covered length.
    """
    a_edges = line_edges(a_lines, key, points).withColumn(
        "len", F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    )
    # An edge covers those after it: all of A for an edge of B.
    b_edges = line_edges(b_lines, key, points).withColumn("edge", F.lit(0)).unionByName(a_edges.drop("len"))
    a_cells = _with_cells(a_edges.where(F.col("len") > 0), cell, tol).alias("a")
    b_cells = _with_cells(b_edges, cell, tol).alias("b")

    cand = a_cells.join(
        b_cells,
        (F.col(f"a.{key}") == F.col(f"b.{key}"))
        & (F.col("a.cx") == F.col("b.cx"))
        & (F.col("a.cy") == F.col("b.cy"))
        & (F.col("b.edge") < F.col("a.edge")),
    ).where(
        (F.col("a.bx0") <= F.col("b.bx1"))
        & (F.col("b.bx0") <= F.col("a.bx1"))
        & (F.col("a.by0") <= F.col("b.by1"))
        & (F.col("b.by0") <= F.col("a.by1"))
        & (F.floor(F.greatest("a.bx0", "b.bx0") / cell) == F.col("a.cx"))
        & (F.floor(F.greatest("a.by0", "b.by0") / cell) == F.col("a.cy"))
    )

    ux = (F.col("a.x1") - F.col("a.x0")) / F.col("a.len")
    uy = (F.col("a.y1") - F.col("a.y0")) / F.col("a.len")

    def off_line(px: str, py: str):
        return F.abs((F.col(px) - F.col("a.x0")) * uy - (F.col(py) - F.col("a.y0")) * ux)

    def along(px: str, py: str):
        return (F.col(px) - F.col("a.x0")) * ux + (F.col(py) - F.col("a.y0")) * uy

    t0, t1 = along("b.x0", "b.y0"), along("b.x1", "b.y1")
    intervals = (
        cand.where((off_line("b.x0", "b.y0") <= tol) & (off_line("b.x1", "b.y1") <= tol))
        .select(
            F.col(f"a.{key}").alias(key),
            F.col("a.edge").alias("edge"),
            F.greatest(F.lit(0.0), F.least(t0, t1)).alias("lo"),
            F.least(F.col("a.len"), F.greatest(t0, t1)).alias("hi"),
        )
        .where(F.col("hi") > F.col("lo"))
    )

    per_edge = Window.partitionBy(key, "edge").orderBy("lo", "hi")
    before = per_edge.rowsBetween(Window.unboundedPreceding, -1)
    runs = intervals.withColumn("_reach", F.max("hi").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach")), 1).otherwise(0)
    )
    runs = runs.withColumn(
        "_run", F.sum("_new").over(per_edge.rowsBetween(Window.unboundedPreceding, 0))
    )
    covered = (
        runs.groupBy(key, "edge", "_run")
        .agg((F.max("hi") - F.min("lo")).alias("_cov"))
        .groupBy(key, "edge")
        .agg(F.sum("_cov").alias("covered"))
    )
    return (
        a_edges.join(covered, [key, "edge"], "left")
        .select(
            key,
            F.greatest(F.lit(0.0), F.col("len") - F.coalesce(F.col("covered"), F.lit(0.0))).alias("_free"),
        )
        .groupBy(key)
        .agg(F.sum("_free").alias("dist_m"))
    )
