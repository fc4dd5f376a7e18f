"""What the archive lost: the projects of nameless measurements, and the clock each source kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.scalars import to_local
from routewise.operators.relational import distinct_measurements
from routewise.plans.traffic import is_held_out
from routewise.sources.tables import MEASUREMENT_COLUMNS, Archive


def recover_project_names(obs: DataFrame) -> DataFrame:
    """Guess the project of measurements without one, and of named ones kept from learning.

    Campaigns number their routes alike, but each route has a length of its
    own.  So a measurement gets the project whose route of the same number was
    measured with the nearest length (of two as near, the shorter), or without
    a length the project that measured this number most.  Lengths are looked up
    in the order of all distinct lengths of a route number; measurements meet
    only the finished answers.
    """
    rows = distinct_measurements(obs)
    teaching = F.col("project").isNotNull() & ~is_held_out()
    taught = rows.where(teaching & F.col("route_id").isNotNull()).groupBy("route_id", "length_m", "project").agg(F.count(F.lit(1)).alias("n"))

    def most_common(counts: DataFrame, *keys: str) -> DataFrame:
        totals = counts.groupBy(*keys, "project").agg(F.sum("n").alias("n"))
        return totals.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("n"), "project"))["project"].alias("known"))

    wanted = rows.where(~teaching)
    lengths = most_common(taught.where("length_m is not null"), "route_id", "length_m")
    asked = wanted.where("route_id is not null").select("route_id", "length_m").distinct()
    route = Window.partitionBy("route_id")
    known = F.when(F.col("known").isNotNull(), F.struct("length_m", "known"))
    near = asked.withColumns({"known": F.lit(None).cast("string"), "asks": F.lit(True)}).unionByName(lengths.withColumn("asks", F.lit(False)))
    near = near.select(
        "*",
        F.last(known, ignorenulls=True).over(route.orderBy("length_m")).alias("below"),
        F.last(known, ignorenulls=True).over(route.orderBy(F.desc("length_m"))).alias("above"),
    )
    closer = F.col("above.length_m") - F.col("length_m") < F.col("length_m") - F.col("below.length_m")
    nearest = F.when(F.col("below").isNull() | closer, F.col("above.known")).otherwise(F.col("below.known"))
    answers = near.where("asks").join(most_common(taught, "route_id").withColumnRenamed("known", "most"), "route_id", "left").select(
        F.col("route_id").alias("_route"),
        F.col("length_m").alias("_length"),
        F.coalesce(F.when(F.col("length_m").isNotNull(), nearest), F.col("most")).alias("guess"),
    )
    same = (F.col("route_id") == F.col("_route")) & F.col("length_m").eqNullSafe(F.col("_length"))
    return wanted.join(answers, same, "left").select("project", "route_id", "ts", "time_s", "length_m", "guess")


def recover_project_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recover_project_names(Archive(spark, data_dir).observations)


# Hours that local time is ahead of UTC in summer.
SUMMER_OFFSET = 3


def stored_clock(obs: DataFrame) -> DataFrame:
    """Whether each source stored its times in UTC or in local time, judged by its rush hours.

    On a local clock, rush hours stay at the same hour all year; in UTC they
    come an hour earlier in summer.  The daily course of the pace (time for
    each metre) in summer is compared with that in winter, as stored and
    shifted by an hour; the smaller gap tells the clock.
    """
    drives = obs.select("source", *MEASUREMENT_COLUMNS).distinct()
    # Rows that can't be used keep their source in the result, under no hour.
    usable = F.expr("ts is not null and time_s > 0 and length_m > 0")
    summer = F.timestamp_diff("HOUR", F.col("ts"), to_local("ts")) == SUMMER_OFFSET
    sums = drives.groupBy("source", F.when(usable, F.hour("ts")).alias("hour")).agg(
        *[F.sum(F.when(usable & season, F.col(c))).alias(f"{c}_{name}") for name, season in (("summer", summer), ("winter", ~summer)) for c in ("time_s", "length_m")]
    )
    source = Window.partitionBy("source")

    def pace(season: str) -> F.Column:
        time, length = F.col(f"time_s_{season}"), F.col(f"length_m_{season}")
        return (time / length) / (F.sum(time).over(source) / F.sum(length).over(source))

    paces = sums.select("source", "hour", pace("summer").alias("summer"), pace("winter").alias("winter")).withColumn(
        "next", F.coalesce(F.lead("winter").over(source.orderBy(F.asc_nulls_first("hour"))), F.max(F.when(F.col("hour") == 0, F.col("winter"))).over(source))
    )
    whole = (F.count("summer") == 24) & (F.count("winter") == 24)
    gaps = paces.groupBy("source").agg(*[F.when(whole, F.avg(F.abs(F.col("summer") - F.col(c)))).alias(g) for c, g in (("winter", "gap_local"), ("next", "gap_utc"))])
    clock = F.expr("case when gap_local < gap_utc then 'local' when gap_utc < gap_local then 'utc' when gap_local = gap_utc then 'either' end")
    return gaps.withColumn("clock", clock)


def stored_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_clock(Archive(spark, data_dir).observations)


STORED_CLOCK_SQL = """
WITH r AS (SELECT DISTINCT source, project, route_id, ts, time_s, length_m, day_type, status FROM observations
           WHERE ts IS NOT NULL AND time_s > 0 AND length_m > 0),
s AS (SELECT source, hour(ts) AS h, date_diff('hour', ts, timezone('Asia/Jerusalem', timezone('UTC', ts))) = 3 AS summer, time_s, length_m FROM r),
t AS (SELECT source, summer, sum(time_s) / sum(length_m) AS whole FROM s GROUP BY ALL),
p AS (SELECT source, summer, h, sum(time_s) / sum(length_m) / any_value(whole) AS pace FROM s JOIN t USING (source, summer) GROUP BY ALL),
g AS (SELECT a.source, avg(abs(a.pace - b.pace)) AS gap_local, avg(abs(a.pace - c.pace)) AS gap_utc
      FROM p a JOIN p b ON a.source = b.source AND a.summer AND NOT b.summer AND a.h = b.h
               JOIN p c ON a.source = c.source AND NOT c.summer AND c.h = (a.h + 1) % 24
      GROUP BY a.source HAVING count(*) = 24)
SELECT o.source, gap_local, gap_utc,
       CASE WHEN gap_local < gap_utc THEN 'local' WHEN gap_utc < gap_local THEN 'utc' WHEN gap_local = gap_utc THEN 'either' END AS clock
FROM (SELECT DISTINCT source FROM observations) o LEFT JOIN g ON g.source = o.source
"""
