"""One-dimensional density clustering of measured lengths, as window functions.

With ``minPts = 2`` (the point itself and one neighbour) DBSCAN on a line
reduces to this: sort the distinct values of a group; a value with a
neighbour within ``eps`` (inclusive) is a core point, and a cluster is a
maximal run of sorted values whose consecutive gaps are at most ``eps``.
Values with no neighbour are noise.  That needs only ``lag``, ``lead`` and
running sums over one window, so the whole step is one shuffle on the group
keys with no Python in the tasks.

The input has one row per distinct value of the group, so a group's size is
bounded by the number of distinct lengths, not by how often each was measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def density_clusters(
    df: DataFrame,
    keys: list[str],
    value: str,
    eps: str,
) -> DataFrame:
    """Add ``cluster``, ``variant`` and ``n_variants`` per group of ``keys``.

    * ``cluster``: 1..k over the clusters in ascending order, 0 for noise.
    * ``variant``: the cluster, or for a noise value ``k`` plus its position
      among the noise values in ascending order, so every variant is 1..m.
    * ``n_variants``: the greatest variant of the group.

    Rows whose ``eps`` is NULL get NULL labels.  ``value`` must be distinct
    within a group.
    """
    ordered = Window.partitionBy(*keys).orderBy(value)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    v, e = F.col(value), F.col(eps)
    near_prev = F.coalesce((v - F.lag(v).over(ordered)) <= e, F.lit(False))
    near_next = F.coalesce((F.lead(v).over(ordered) - v) <= e, F.lit(False))
    step1 = df.withColumns({"_near_prev": near_prev, "_near_next": near_next})
    starts = F.when(F.col("_near_next") & ~F.col("_near_prev"), 1).otherwise(0)
    noise = ~(F.col("_near_prev") | F.col("_near_next"))
    step2 = step1.withColumns(
        {
            "_run": F.sum(starts).over(running),
            "_noise_pos": F.sum(F.when(noise, 1).otherwise(0)).over(running),
            "_noise": noise,
        }
    )
    cluster = F.when(F.col("_noise"), F.lit(0)).otherwise(F.col("_run"))
    step3 = step2.withColumn("cluster", F.when(e.isNotNull(), cluster).cast("int"))
    k = F.max("cluster").over(whole)
    variant = F.when(F.col("cluster") == 0, k + F.col("_noise_pos")).otherwise(F.col("cluster"))
    step4 = step3.withColumn("variant", variant.cast("int"))
    return step4.withColumn("n_variants", F.max("variant").over(whole).cast("int")).drop(
        "_near_prev", "_near_next", "_run", "_noise_pos", "_noise"
    )
