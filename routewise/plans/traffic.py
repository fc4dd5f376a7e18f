"""Traffic itself: jams in the archive, and estimated travel times where nothing was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.scalars import utc_date
from routewise.operators.relational import distinct_measurements
from routewise.plans.common import DISTINCT_MEASUREMENTS_CTE, publish_table
from routewise.plans.segments import INTERCITY
from routewise.session import materialize
from routewise.sources import files
from routewise.sources.tables import Archive

ROUTE = ["project", "route_id"]

# A drive is slow from this multiple of the route's usual time at that hour.
SLOW = 1.5

# Slow drives further apart than this belong to different jams.
JAM_GAP = "INTERVAL 30 MINUTES"


def timed_drives(obs: DataFrame) -> DataFrame:
    """Distinct measurements that tell when, where and how long a drive took."""
    return distinct_measurements(obs).where("project is not null and route_id is not null and ts is not null and time_s > 0")


def usual_times(drives: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median ``time_s`` of each group as ``usual``, from running sums over the counts of equal times."""
    counts = drives.groupBy(*keys, "time_s").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    reached = counts.select(*keys, "time_s", (2 * F.sum("n").over(group.orderBy("time_s"))).alias("twice"), F.sum("n").over(group).alias("all"))
    lower, upper = (F.min(F.when(F.expr(test), F.col("time_s"))) for test in ("twice >= all", "twice > all"))
    return reached.groupBy(*keys).agg(((lower + upper) / 2).alias("usual"))


def _merged(jams: DataFrame, keys: list[str]) -> DataFrame:
    """Join jams that follow each other within the gap."""
    order = Window.partitionBy(*keys).orderBy("first_ts")
    apart = F.coalesce(F.col("first_ts") > F.lag("last_ts").over(order) + F.expr(JAM_GAP), F.lit(True))
    numbered = jams.withColumn("_starts", apart.cast("int")).withColumn("_jam", F.sum("_starts").over(order))
    return numbered.groupBy(*keys, "_jam").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("n"), F.max("worst_ratio").alias("worst_ratio")
    )


def congestion_events(obs: DataFrame) -> DataFrame:
    """Every traffic jam: when a route was much slower than usual for the hour, how long and how badly.

    Slow drives are merged within each day first and across midnights
    afterwards, so no task orders a route's whole history of drives.
    """
    drives = timed_drives(obs).withColumn("hour", F.hour("ts"))
    slow = drives.join(usual_times(drives, [*ROUTE, "hour"]), [*ROUTE, "hour"]).where(F.col("time_s") >= SLOW * F.col("usual"))
    moments = slow.groupBy(*ROUTE, "ts").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("time_s") / F.col("usual")).alias("worst_ratio"))
    jams = moments.select(*ROUTE, utc_date("ts").alias("day"), F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"), "n", "worst_ratio")
    return _merged(_merged(jams, [*ROUTE, "day"]), ROUTE).drop("_jam")


def congestion_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_events(Archive(spark, data_dir).observations)


CONGESTION_EVENTS_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
v AS (SELECT *, hour(ts) AS h FROM m WHERE project IS NOT NULL AND route_id IS NOT NULL AND ts IS NOT NULL AND time_s > 0),
u AS (SELECT *, median(time_s) OVER (PARTITION BY project, route_id, h) AS usual FROM v),
s AS (SELECT *, time_s / usual AS ratio, lag(ts) OVER (PARTITION BY project, route_id ORDER BY ts) AS before FROM u WHERE time_s >= 1.5 * usual),
j AS (SELECT *, sum(CASE WHEN ts <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY project, route_id ORDER BY ts, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS jam FROM s)
SELECT project, route_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, max(ratio) AS worst_ratio
FROM j GROUP BY project, route_id, jam
"""


# Drives on days of the month divisible by this are kept from learning, to judge the estimates.
HELD_OUT_DAYS = 5

WEEK_HOUR = ["weekday", "hour"]


def is_held_out(ts: str = "ts") -> F.Column:
    """Whether a measurement is kept from learning; one without a time isn't."""
    return F.coalesce(F.dayofmonth(ts) % HELD_OUT_DAYS == 0, F.lit(False))


def with_week_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"weekday": F.dayofweek("ts"), "hour": F.hour("ts")})


def learn_travel_times(drives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How slow each hour of the week is on all routes (``slowness``), and each route's time at slowness 1 (``level``).

    The row of levels without a project is that of all routes together, for
    routes that were never measured.  Medians are approximate, so a group of
    any size takes the same memory.
    """
    drives = with_week_hour(drives)
    middle = drives.groupBy(*ROUTE).agg(F.percentile_approx("time_s", 0.5).alias("middle"))
    ratios = drives.join(middle, ROUTE).withColumn("ratio", F.col("time_s") / F.col("middle"))
    hours = materialize(ratios.groupBy(*WEEK_HOUR).agg(F.percentile_approx("ratio", 0.5).alias("slowness")))
    even = drives.join(hours, WEEK_HOUR).withColumn("even", F.col("time_s") / F.col("slowness"))
    level = F.percentile_approx("even", 0.5).alias("level")
    none = [F.lit(None).cast(t).alias(c) for c, t in zip(ROUTE, ("string", "bigint"))]
    return hours, materialize(even.groupBy(*ROUTE).agg(level).union(even.agg(level).select(*none, "level")))


def estimate_travel_times(rows: DataFrame, hours: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``predicted_s``, the estimated seconds of a drive on the route at ``ts``."""
    anywhere = levels.where("project is null").select("level").scalar()
    known = with_week_hour(rows).join(levels.where("project is not null"), ROUTE, "left").join(hours, WEEK_HOUR, "left")
    # Without anything to learn from, a minute is as good a guess as any.
    seconds = F.coalesce("level", anywhere, F.lit(60.0)) * F.coalesce("slowness", F.lit(1.0))
    return known.withColumn("predicted_s", seconds).select(*rows.columns, "predicted_s")


def unmeasured_hours(obs: DataFrame, project: str = INTERCITY) -> DataFrame:
    """Every hour of the days on which nothing at all was measured, for each route of a project."""
    days = materialize(obs.where("ts is not null").select(utc_date("ts").alias("day")).distinct())
    span = F.sequence(days.select(F.min("day")).scalar(), days.select(F.max("day")).scalar())
    routes = obs.where((F.col("project") == project) & F.col("route_id").isNotNull()).select(*ROUTE).distinct()
    empty = routes.select(*ROUTE, F.explode(span).alias("day")).join(days, "day", "left_anti")
    midnight = F.col("day").cast("timestamp_ntz")
    return empty.select(*ROUTE, F.explode(F.sequence(midnight, midnight + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("ts"))


def predict_travel_times(drives: DataFrame, hours: DataFrame, levels: DataFrame) -> DataFrame:
    """Estimated against measured travel times on the days kept from learning.

    An estimate is the route's own level times the slowness of the hour of the
    week.  The calendar's day types are left out: with them, estimates on
    held-out days were no better.
    """
    return estimate_travel_times(drives.where(is_held_out()).select(*ROUTE, "ts", "time_s"), hours, levels)


def predict_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish estimates for the days that the intercity routes miss, and return those of the held-out days."""
    obs = Archive(spark, data_dir).observations
    drives = timed_drives(obs)
    hours, levels = learn_travel_times(drives.where(~is_held_out()))
    missing = estimate_travel_times(unmeasured_hours(obs), hours, levels)
    publish_table(spark, "estimated_travel_times", data_dir, lambda to: files.write_table(missing, to))
    return predict_travel_times(drives, hours, levels)
