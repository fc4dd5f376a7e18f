"""Audits of the measurements: ranking, coverage over time, spans, duplicates, speeds.

Every audit that needs distinct measurements groups by the seven measurement
columns first.  That shuffle is partially aggregated on the map side, so
copies collapse before they move, and the later groupings run over the much
smaller distinct set.  Where an audit needs both raw and distinct counts it
takes both from one grouping (:func:`measurement_copies`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.scalars import LOCAL_ZONE, speed_kmh, to_local, utc_date
from routewise.operators.relational import (
    counts_by,
    distinct_measurements,
    measurement_copies,
    rank_by_count,
    semi_join,
)
from routewise.operators.source_sets import source_sets
from routewise.operators.time_bins import time_histogram as _time_histogram
from routewise.plans.common import DISTINCT_MEASUREMENTS_CTE
from routewise.session import materialize
from routewise.sources.tables import MEASUREMENT_COLUMNS, Archive

INTERCITY = "intercity"

# Projects above this many distinct measurements are charted on their own.
MILLION_ROWS = 1_000_000


def _project_counts(obs: DataFrame) -> DataFrame:
    return distinct_measurements(obs).groupBy("project").agg(F.count(F.lit(1)).alias("n"))


def project_ranking(obs: DataFrame) -> DataFrame:
    """Projects by number of distinct measurements, with rank and share of all of them."""
    return rank_by_count(_project_counts(obs), "project")


def project_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_ranking(Archive(spark, data_dir).observations)


PROJECT_RANKING_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
c AS (SELECT project, count(*) AS n FROM m GROUP BY project)
SELECT project, n,
       CAST(row_number() OVER (ORDER BY n DESC, project ASC NULLS LAST) AS INTEGER) AS rank,
       CAST(n AS DOUBLE) / sum(n) OVER () AS share
FROM c
"""


def project_ranking_raw(obs: DataFrame) -> DataFrame:
    """Projects by raw stored rows, every copy counted, as the first audit did."""
    counts = obs.groupBy("project").agg(F.count(F.lit(1)).alias("n"))
    return rank_by_count(counts, "project")


def project_ranking_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_ranking_raw(Archive(spark, data_dir).observations)


PROJECT_RANKING_RAW_SQL = """
WITH c AS (SELECT project, count(*) AS n FROM observations GROUP BY project)
SELECT project, n,
       CAST(row_number() OVER (ORDER BY n DESC, project ASC NULLS LAST) AS INTEGER) AS rank,
       CAST(n AS DOUBLE) / sum(n) OVER () AS share
FROM c
"""


def million_row_projects(obs: DataFrame, threshold: int = MILLION_ROWS) -> DataFrame:
    """Ranked projects with more than ``threshold`` distinct measurements."""
    return project_ranking(obs).where(F.col("n") > threshold)


def million_row_projects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return million_row_projects(Archive(spark, data_dir).observations)


MILLION_ROW_PROJECTS_SQL = f"SELECT * FROM ({PROJECT_RANKING_SQL}) WHERE n > {MILLION_ROWS}"


def top_projects(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` projects with the most distinct measurements; NULL can be one of them."""
    return project_ranking(obs).where(F.col("rank") <= k)


def top_projects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_projects(Archive(spark, data_dir).observations)


TOP_PROJECTS_SQL = f"SELECT * FROM ({PROJECT_RANKING_SQL}) WHERE rank <= 10"


def daily_coverage(obs: DataFrame, k: int = 10, rank_by_raw: bool = False) -> DataFrame:
    """Distinct measurements per day for each of the ``k`` largest projects.

    The largest projects are those with the most distinct measurements, or
    with the most raw rows when ``rank_by_raw`` is set (as the first audit,
    before deduplication, chose them).

    The daily counts are computed once and stored (a table of projects times
    days); the ranking is their sum per project, and the top-k filter is a
    null-safe semi join between two reads of that small table.  Storing it
    keeps the optimizer from pushing the semi join down to the raw rows,
    which would scan the observations a second time.
    """
    daily = materialize(
        distinct_measurements(obs)
        .groupBy("project", utc_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if rank_by_raw:
        totals = obs.groupBy("project").agg(F.count(F.lit(1)).alias("n"))
    else:
        totals = daily.groupBy("project").agg(F.sum("n").alias("n"))
    top = rank_by_count(totals, "project").where(F.col("rank") <= k)
    return semi_join(daily, top, ["project"])


def daily_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_coverage(Archive(spark, data_dir).observations)


DAILY_COVERAGE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
r AS ({PROJECT_RANKING_SQL})
SELECT project, CAST(ts AS DATE) AS date, count(*) AS n
FROM m WHERE EXISTS (SELECT 1 FROM r WHERE r.rank <= 10 AND r.project IS NOT DISTINCT FROM m.project)
GROUP BY ALL
"""


def daily_totals(obs: DataFrame) -> DataFrame:
    """Raw rows and distinct measurements per UTC calendar day over the whole archive."""
    copies = measurement_copies(obs)
    return copies.groupBy(utc_date("ts").alias("date")).agg(
        F.sum("copies").alias("n_raw"), F.count(F.lit(1)).alias("n_distinct")
    )


def daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_totals(Archive(spark, data_dir).observations)


DAILY_TOTALS_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
r AS (SELECT CAST(ts AS DATE) AS date, count(*) AS n_raw FROM observations GROUP BY 1),
d AS (SELECT CAST(ts AS DATE) AS date, count(*) AS n_distinct FROM m GROUP BY 1)
SELECT r.date, r.n_raw, d.n_distinct FROM r JOIN d ON r.date IS NOT DISTINCT FROM d.date
"""


def coverage_gaps(obs: DataFrame) -> DataFrame:
    """Runs of days without data between each project's first and last measured day.

    Works on distinct (project, date) pairs, so each window partition holds
    at most one row per calendar day of one project.
    """
    days = obs.where(F.col("ts").isNotNull()).select("project", utc_date("ts").alias("date")).distinct()
    w = Window.partitionBy("project").orderBy("date")
    prev = F.lag("date").over(w)
    return (
        days.withColumn("prev", prev)
        .where(F.datediff("date", "prev") > 1)
        .select(
            "project",
            F.date_add("prev", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "prev") - 1).cast("int").alias("days"),
        )
    )


def coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_gaps(Archive(spark, data_dir).observations)


COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT project, CAST(ts AS DATE) AS date FROM observations WHERE ts IS NOT NULL),
l AS (SELECT project, date, lag(date) OVER (PARTITION BY project ORDER BY date) AS prev FROM d)
SELECT project, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS days
FROM l WHERE date - prev > 1
"""


def project_spans(obs: DataFrame) -> DataFrame:
    """First and last day, active days and distinct measurements of each project.

    Measurements are counted per (project, date) first, so the number of
    active days is a plain count over that small table rather than a
    distinct count that would expand the per-measurement rows.
    """
    per_day = distinct_measurements(obs).groupBy("project", utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("c")
    )
    return per_day.groupBy("project").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("active_days"),
        F.sum("c").alias("n"),
    )


def project_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_spans(Archive(spark, data_dir).observations)


PROJECT_SPANS_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE}
SELECT project, min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date,
       count(DISTINCT CAST(ts AS DATE)) AS active_days, count(*) AS n
FROM m GROUP BY project
"""


def measured_routes_per_project(obs: DataFrame) -> DataFrame:
    """Distinct route ids per project (a NULL id counts as one) and raw rows."""
    per_route = obs.groupBy("project", "route_id").agg(F.count(F.lit(1)).alias("c"))
    return per_route.groupBy("project").agg(
        F.count(F.lit(1)).alias("n_routes"), F.sum("c").alias("n_rows")
    )


def measured_routes_per_project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return measured_routes_per_project(Archive(spark, data_dir).observations)


MEASURED_ROUTES_PER_PROJECT_SQL = """
WITH r AS (SELECT project, route_id, count(*) AS c FROM observations GROUP BY ALL)
SELECT project, count(*) AS n_routes, CAST(sum(c) AS BIGINT) AS n_rows FROM r GROUP BY project
"""


def dedup_summary(obs: DataFrame) -> DataFrame:
    """One row: raw rows, distinct measurements and duplicates of the whole archive."""
    totals = measurement_copies(obs).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.withColumn("duplicate_rows", F.col("raw_rows") - F.col("distinct_rows"))


def dedup_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_summary(Archive(spark, data_dir).observations)


DEDUP_SUMMARY_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE}
SELECT (SELECT count(*) FROM observations) AS raw_rows, (SELECT count(*) FROM m) AS distinct_rows,
       (SELECT count(*) FROM observations) - (SELECT count(*) FROM m) AS duplicate_rows
"""


def duplicate_ids(obs: DataFrame) -> DataFrame:
    """Every id used on more than one row, with its row count and number of sources.

    Grouping by (id, source) first combines repeats map-side, so the count of
    sources is a plain count of the second grouping.
    """
    per_source = obs.groupBy("id", "source").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_source.groupBy("id")
        .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_sources"))
        .where(F.col("n") >= 2)
    )


def duplicate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_ids(Archive(spark, data_dir).observations)


DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS n, count(DISTINCT source) AS n_sources
FROM observations GROUP BY id HAVING count(*) >= 2
"""


def rows_per_source(obs: DataFrame) -> DataFrame:
    """Rows and distinct measurements held by each source database."""
    copies = measurement_copies(obs, "source")
    return copies.groupBy("source").agg(
        F.sum("copies").alias("n"), F.count(F.lit(1)).alias("n_distinct")
    )


def rows_per_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows_per_source(Archive(spark, data_dir).observations)


ROWS_PER_SOURCE_SQL = """
WITH d AS (SELECT DISTINCT source, project, route_id, ts, time_s, length_m, day_type, status FROM observations),
r AS (SELECT source, count(*) AS n FROM observations GROUP BY source),
s AS (SELECT source, count(*) AS n_distinct FROM d GROUP BY source)
SELECT r.source, r.n, s.n_distinct FROM r JOIN s USING (source)
"""


def project_sources(obs: DataFrame) -> DataFrame:
    """Raw rows, distinct measurements and those no other source has, for each project and source.

    ``n_only`` is what would be lost with the source.  The raw rows come from a
    count of their own, which reads two columns.
    """
    sets = source_sets(obs, ["project"])
    held = (
        sets.select("project", F.explode("sources").alias("source"), "n", (F.size("sources") == 1).alias("alone"))
        .groupBy("project", "source")
        .agg(F.sum("n").alias("n_distinct"), F.sum(F.when(F.col("alone"), F.col("n")).otherwise(0)).alias("n_only"))
    )
    raw = counts_by(obs, ["project", "source"]).select(F.col("project").alias("_p"), F.col("source").alias("_s"), "n")
    same = held["project"].eqNullSafe(raw["_p"]) & held["source"].eqNullSafe(raw["_s"])
    return held.join(raw, same).select("project", "source", "n", "n_distinct", "n_only")


def project_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_sources(Archive(spark, data_dir).observations)


PROJECT_SOURCES_SQL = """
WITH s AS (SELECT project, route_id, ts, time_s, length_m, day_type, status, source, count(*) AS copies
           FROM observations GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY project, route_id, ts, time_s, length_m, day_type, status) AS holders FROM s)
SELECT project, source, CAST(sum(copies) AS BIGINT) AS n, count(*) AS n_distinct,
       count(*) FILTER (WHERE holders = 1) AS n_only
FROM k GROUP BY project, source
"""


def source_spans(obs: DataFrame) -> DataFrame:
    """Time range, projects, raw rows and distinct measurements of each source.

    One grouping by (source, measurement) gives raw and distinct counts; it is
    then reduced per (source, project), so counting a source's projects is a
    plain count over that small table, not a distinct count over measurements.
    """
    per_project = (
        measurement_copies(obs, "source")
        .groupBy("source", "project")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("copies").alias("n"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
    )
    return per_project.groupBy("source").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("project").alias("n_projects"),
        F.sum("n").alias("n"),
        F.sum("n_distinct").alias("n_distinct"),
    )


def source_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_spans(Archive(spark, data_dir).observations)


SOURCE_SPANS_SQL = """
WITH d AS (SELECT DISTINCT source, project, route_id, ts, time_s, length_m, day_type, status FROM observations),
r AS (SELECT source, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT project) AS n_projects,
             count(*) AS n FROM observations GROUP BY source),
s AS (SELECT source, count(*) AS n_distinct FROM d GROUP BY source)
SELECT r.*, s.n_distinct FROM r JOIN s USING (source)
"""


def hourly_coverage(obs: DataFrame) -> DataFrame:
    """Distinct measurements per project and UTC hour, and each hour's share of the project."""
    counts = (
        distinct_measurements(obs)
        .where(F.col("ts").isNotNull())
        .groupBy("project", F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("project")))


def hourly_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_coverage(Archive(spark, data_dir).observations)


HOURLY_COVERAGE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
c AS (SELECT project, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n FROM m WHERE ts IS NOT NULL GROUP BY ALL)
SELECT project, hour, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY project) AS share FROM c
"""


def _speed_columns(length: str = "length_m_sum", time: str = "time_s_sum") -> list:
    return [speed_kmh(length, time).alias("speed_kmh")]


def route_speeds(obs: DataFrame) -> DataFrame:
    """Average speed of every measured route over the whole archive.

    Each sum skips NULL on its own, so a row with a length but no time still
    adds its length.
    """
    sums = distinct_measurements(obs).groupBy("project", "route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("length_m"), F.lit(0)).cast("bigint").alias("length_m_sum"),
        F.coalesce(F.sum("time_s"), F.lit(0)).cast("bigint").alias("time_s_sum"),
    )
    return sums.select("*", *_speed_columns())


def route_speeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_speeds(Archive(spark, data_dir).observations)


ROUTE_SPEEDS_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
s AS (SELECT project, route_id, count(*) AS n, CAST(coalesce(sum(length_m), 0) AS BIGINT) AS length_m_sum,
             CAST(coalesce(sum(time_s), 0) AS BIGINT) AS time_s_sum FROM m GROUP BY ALL)
SELECT *, CASE WHEN time_s_sum <> 0 THEN CAST(3.6 AS DOUBLE) * length_m_sum / time_s_sum END AS speed_kmh FROM s
"""


def route_speeds_paired(obs: DataFrame) -> DataFrame:
    """Average speed per route from measurements with both a travel time and a length."""
    complete = distinct_measurements(obs).where(
        F.col("time_s").isNotNull() & F.col("length_m").isNotNull()
    )
    sums = complete.groupBy("project", "route_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length_m").cast("bigint").alias("length_m_sum"),
        F.sum("time_s").cast("bigint").alias("time_s_sum"),
    )
    return sums.select("*", *_speed_columns())


def route_speeds_paired_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_speeds_paired(Archive(spark, data_dir).observations)


ROUTE_SPEEDS_PAIRED_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
s AS (SELECT project, route_id, count(*) AS n, CAST(sum(length_m) AS BIGINT) AS length_m_sum,
             CAST(sum(time_s) AS BIGINT) AS time_s_sum
      FROM m WHERE time_s IS NOT NULL AND length_m IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN time_s_sum <> 0 THEN CAST(3.6 AS DOUBLE) * length_m_sum / time_s_sum END AS speed_kmh FROM s
"""


# A length is an outlier when it is more than this factor above or below the
# median length of its route.
OUTLIER_FACTOR = 2.0

# Routes with fewer measured lengths than this have no reliable median.
OUTLIER_MIN_MEASUREMENTS = 10


def route_median_lengths(obs: DataFrame) -> DataFrame:
    """Per (project, route_id): the number of measured lengths and their exact lower median.

    The median is the smallest length whose running count reaches half the
    route's measurements.  The running count is a window over the route's
    distinct length values with their counts, never over the measurements, so
    a route's window holds as many rows as it has different lengths however
    often each was measured, and a route with a large share of all rows never
    sits whole in one task.
    """
    valid = distinct_measurements(obs).where(
        F.col("project").isNotNull() & F.col("route_id").isNotNull() & (F.col("length_m") > 0)
    )
    per_length = valid.groupBy("project", "route_id", "length_m").agg(F.count(F.lit(1)).alias("k"))
    route = Window.partitionBy("project", "route_id")
    running = per_length.withColumns(
        {
            "_cum": F.sum("k").over(route.orderBy("length_m").rowsBetween(Window.unboundedPreceding, 0)),
            "_n": F.sum("k").over(route),
        }
    )
    return running.groupBy("project", "route_id").agg(
        F.max("_n").alias("n_route"),
        F.min(F.when(2 * F.col("_cum") >= F.col("_n"), F.col("length_m"))).alias("median_m"),
    )


def length_outliers(
    obs: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_measurements: int = OUTLIER_MIN_MEASUREMENTS,
) -> DataFrame:
    """Distinct measurements whose length is far from the usual length of their route.

    A length is far when it is more than ``factor`` times the route's median
    length or less than the median divided by ``factor``; routes with fewer
    than ``min_measurements`` measured lengths are skipped.  These rows are
    usually a detour the routing service chose or a length recorded for the
    wrong route.  The medians form a table of one row per route, which the
    adaptive planner can broadcast to the measurements.
    """
    medians = route_median_lengths(obs).where(F.col("n_route") >= min_measurements)
    rows = distinct_measurements(obs).where(
        F.col("project").isNotNull() & F.col("route_id").isNotNull() & (F.col("length_m") > 0)
    )
    ratio = F.col("length_m") / F.col("median_m")
    return (
        rows.join(medians, ["project", "route_id"])
        .withColumn("ratio", ratio)
        .where((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor))
        .select(*MEASUREMENT_COLUMNS, "median_m", "n_route", "ratio")
    )


def length_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_outliers(Archive(spark, data_dir).observations)


LENGTH_OUTLIERS_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
v AS (SELECT * FROM m WHERE project IS NOT NULL AND route_id IS NOT NULL AND length_m > 0),
r AS (SELECT project, route_id, count(*) AS n_route, quantile_disc(length_m, 0.5) AS median_m FROM v GROUP BY ALL)
SELECT v.project, v.route_id, v.ts, v.time_s, v.length_m, v.day_type, v.status, r.median_m, r.n_route,
       CAST(v.length_m AS DOUBLE) / r.median_m AS ratio
FROM v JOIN r ON v.project = r.project AND v.route_id = r.route_id
WHERE r.n_route >= {OUTLIER_MIN_MEASUREMENTS}
  AND (CAST(v.length_m AS DOUBLE) / r.median_m > {OUTLIER_FACTOR} OR CAST(v.length_m AS DOUBLE) / r.median_m < 1.0 / {OUTLIER_FACTOR})
"""


# API statuses of the polling service: a route found, no route, quota exhausted.
STATUS_OK = "OK"
STATUS_ZERO_RESULTS = "ZERO_RESULTS"
STATUS_OVER_QUERY_LIMIT = "OVER_QUERY_LIMIT"


def failed_calls_daily(obs: DataFrame) -> DataFrame:
    """Per project and UTC date, distinct measurements by API status and the share of failed calls.

    A failed call is one with a status other than ``OK``; measurements with
    no status are counted in ``n`` and ``n_no_status`` but left out of the
    share.  Bursts of ``OVER_QUERY_LIMIT`` mark days when the service's quota
    ran out, ``ZERO_RESULTS`` routes it could not find.  The table has one row
    per project and measured day, whatever the number of measurements.
    """
    status = F.col("status")
    rows = distinct_measurements(obs).where(F.col("ts").isNotNull())

    def count_where(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, F.lit(1)))

    counts = rows.groupBy("project", utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        count_where(status == STATUS_OK).alias("n_ok"),
        count_where(status == STATUS_ZERO_RESULTS).alias("n_zero_results"),
        count_where(status == STATUS_OVER_QUERY_LIMIT).alias("n_over_query_limit"),
        count_where(status.isNull()).alias("n_no_status"),
    )
    with_status = F.col("n") - F.col("n_no_status")
    failed = with_status - F.col("n_ok")
    return counts.withColumn(
        "failed_share", F.when(with_status > 0, failed.cast("double") / with_status)
    )


def failed_calls_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return failed_calls_daily(Archive(spark, data_dir).observations)


FAILED_CALLS_DAILY_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
c AS (SELECT project, CAST(ts AS DATE) AS date, count(*) AS n,
             count(*) FILTER (WHERE status = '{STATUS_OK}') AS n_ok,
             count(*) FILTER (WHERE status = '{STATUS_ZERO_RESULTS}') AS n_zero_results,
             count(*) FILTER (WHERE status = '{STATUS_OVER_QUERY_LIMIT}') AS n_over_query_limit,
             count(*) FILTER (WHERE status IS NULL) AS n_no_status
      FROM m WHERE ts IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN n - n_no_status > 0 THEN CAST(n - n_no_status - n_ok AS DOUBLE) / (n - n_no_status) END
          AS failed_share
FROM c
"""


def approx_distinct_per_project(obs: DataFrame, lg_nominal: int = 14) -> DataFrame:
    """Estimated distinct measurements per project, in one pass with no shuffle of rows.

    Each measurement is hashed to 64 bits and fed to a theta sketch per
    project (``lg_nominal`` 14: about 0.8% standard error), which is exact
    until it holds 2 ** ``lg_nominal`` measurements.  Sketches merge map-side,
    so only one sketch per project and task is shuffled.

    Spark's hash skips NULL arguments, so ``(5, NULL)`` and ``(NULL, 5)`` in
    two neighbouring columns of one type would hash alike; a bit mask of the
    NULL columns goes into the hash to keep such measurements apart.
    """
    null_mask = sum(
        (F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(MEASUREMENT_COLUMNS)),
        F.lit(0),
    )
    h = F.xxhash64(*MEASUREMENT_COLUMNS, null_mask)
    return obs.groupBy("project").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(h, lg_nominal)).alias("n_est"),
        F.count(F.lit(1)).alias("n_raw"),
    )


def approx_distinct_per_project_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_per_project(Archive(spark, data_dir).observations)


def travel_time_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile travel time per intercity route and UTC hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error ``1 / accuracy`` of the group size, and always returns a value
    present in the group.
    """
    rows = distinct_measurements(obs.where(F.col("project") == INTERCITY)).where(
        F.col("route_id").isNotNull() & F.col("ts").isNotNull() & F.col("time_s").isNotNull()
    )
    q = F.percentile_approx("time_s", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("route_id", F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("route_id", "hour", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"))
    )


def travel_time_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_time_quantiles(Archive(spark, data_dir).observations)


def time_histogram(spark: SparkSession, obs: DataFrame, bins: int = 30) -> DataFrame:
    """Intercity distinct measurements counted in ``bins`` equal time bins over their span."""
    rows = distinct_measurements(obs.where(F.col("project") == INTERCITY))
    return _time_histogram(spark, rows, "ts", bins)


def time_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_histogram(spark, Archive(spark, data_dir).observations)


TIME_HISTOGRAM_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
t AS (SELECT epoch_us(ts) AS us FROM m WHERE project = 'intercity' AND ts IS NOT NULL),
s AS (SELECT min(us) AS lo, max(us) AS hi FROM t),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(30, 1 + (30 * (us - s.lo)) // (s.hi - s.lo)) END AS bin
      FROM t, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin,
       make_timestamp(s.lo + ((g.bin - 1) * (s.hi - s.lo)) // 30) AS bin_start,
       make_timestamp(CASE WHEN g.bin = 30 THEN s.hi ELSE s.lo + (g.bin * (s.hi - s.lo)) // 30 END) AS bin_end,
       coalesce(c.n, 0) AS n
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
"""


# Distinct measurements per project and UTC date with NULL ts as a NULL date:
# what the streaming daily coverage converges to once the whole table is read.
STREAM_DAILY_COVERAGE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE}
SELECT project, CAST(ts AS DATE) AS date, count(*) AS n FROM m GROUP BY ALL
"""


def local_hour_coverage(obs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct measurements per project and local hour of day, with each hour's share.

    The stored times are UTC; the polling ran on the local clock.  Comparing
    this table with :func:`hourly_coverage` shows the offset between the two,
    summer time included.
    """
    counts = (
        distinct_measurements(obs)
        .where(F.col("ts").isNotNull())
        .groupBy("project", F.hour(to_local("ts", zone)).cast("int").alias("local_hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("project")))


def local_hour_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return local_hour_coverage(Archive(spark, data_dir).observations)


LOCAL_HOUR_COVERAGE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
c AS (SELECT project, CAST(hour(timezone('Asia/Jerusalem', timezone('UTC', ts))) AS INTEGER) AS local_hour,
             count(*) AS n FROM m WHERE ts IS NOT NULL GROUP BY ALL)
SELECT project, local_hour, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY project) AS share FROM c
"""
