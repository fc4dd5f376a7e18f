"""The intercity project: published travel times, route variants and speed profiles.

The intercity routes are the link lines of the segment layer: a route id up
to 200 is direction 1 of that segment, ``segment + 200`` its direction 2.

Every job here first reduces the project's measurements to distinct ones,
then aggregates to the smallest grain it needs (a length, an hour) before
any join or window, so the windows partition on (segment, direction) over
distinct lengths only, and the joins to the link table are between small
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.scalars import (
    DIRECTION_OFFSET,
    LOCAL_ZONE,
    direction_of,
    WORKING_DAYS,
    is_sunday_to_thursday,
    is_working_day,
    segment_of,
    speed_kmh,
    time_of_day,
    to_local,
    utc_date,
)
from routewise.operators.clustering import density_clusters
from routewise.operators.relational import distinct_measurements
from routewise.plans.calendar import day_type_calendar
from routewise.plans.common import DISTINCT_MEASUREMENTS_CTE, publish_table
from routewise.sources import files
from routewise.session import materialize
from routewise.sources.tables import Archive

INTERCITY = "intercity"

# Clustering radius as a fraction of the nominal length.
EPS_FRACTION = 0.01

# A length that is common but not dominant, and this far from nominal, is a detour.
DETOUR_MIN_SHARE = 0.05
DETOUR_MAX_SHARE = 0.5
DETOUR_MIN_DIFF_M = 500

ORDINARY_DAY = 1


def intercity_measurements(obs: DataFrame, project: str = INTERCITY) -> DataFrame:
    """Distinct measurements of one project; the project filter reaches the Parquet scan."""
    return distinct_measurements(obs.where(F.col("project") == project))


def with_segment(df: DataFrame, offset: int = DIRECTION_OFFSET) -> DataFrame:
    return df.withColumns(
        {"segment_id": segment_of("route_id", offset), "direction": direction_of("route_id", offset)}
    )


def travel_times(
    obs: DataFrame, zone: str = LOCAL_ZONE, project: str = INTERCITY, offset: int = DIRECTION_OFFSET
) -> DataFrame:
    """The project's distinct measurements as segment, direction, local time, time, length.

    The UTC ``ts`` is kept for ordering the export.
    """
    return with_segment(intercity_measurements(obs, project), offset).select(
        "segment_id",
        "direction",
        to_local("ts", zone).alias("ts_local"),
        "time_s",
        "length_m",
        "ts",
    )


def travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish travel times as CSV (header, NA for missing, rows in time order)."""
    rows = travel_times(Archive(spark, data_dir).observations)
    in_order = rows.orderBy(F.asc_nulls_last("ts")).drop("ts")
    publish_table(spark, "travel_times", data_dir, lambda to: files.write_csv(in_order, to))
    return rows.drop("ts")


TRAVEL_TIMES_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE}
SELECT CASE WHEN route_id > 200 THEN route_id - 200 WHEN route_id <= 200 THEN route_id END AS segment_id,
       CAST(CASE WHEN route_id > 200 THEN 2 WHEN route_id <= 200 THEN 1 END AS INTEGER) AS direction,
       CAST(timezone('Asia/Jerusalem', timezone('UTC', ts)) AS TIMESTAMP) AS ts_local, time_s, length_m
FROM m WHERE project = 'intercity'
"""


def _length_counts(obs: DataFrame) -> DataFrame:
    """Measurements per (segment, direction, exact length) of the intercity routes."""
    rows = intercity_measurements(obs).where(F.col("route_id").isNotNull() & F.col("length_m").isNotNull())
    return with_segment(rows).groupBy("segment_id", "direction", "route_id", "length_m").agg(
        F.count(F.lit(1)).alias("n")
    )


def _nominal(links: DataFrame) -> DataFrame:
    return links.select(
        F.col("link_id").alias("route_id"), (F.lit(1000.0) * F.col("length_km")).alias("nominal_m")
    )


def route_variants(
    obs: DataFrame, links: DataFrame, eps_fraction: float = EPS_FRACTION, eps_m: float | None = None
) -> DataFrame:
    """Path variants of each segment and direction, by clustering distinct lengths.

    One row per (segment, direction, length) with its count, the group's
    number of lengths, its share, the nominal length of the link and the
    deviation from it, and the labels of :func:`density_clusters` with a
    radius of ``eps_fraction`` of the nominal length, or a fixed radius of
    ``eps_m`` metres when given.
    """
    return _labelled_lengths(_length_counts(obs), links, eps_fraction, eps_m)


def _labelled_lengths(
    counts: DataFrame, links: DataFrame, eps_fraction: float = EPS_FRACTION, eps_m: float | None = None
) -> DataFrame:
    """Cluster the per-length counts ``(segment_id, direction, route_id, length_m, n, ...)``."""
    group = Window.partitionBy("segment_id", "direction")
    counted = counts.join(_nominal(links), "route_id", "left")
    measured = counted.withColumns(
        {
            "n_lengths": F.count(F.lit(1)).over(group),
            "share": F.col("n") / F.sum("n").over(group),
            "ratio": F.try_divide(F.col("length_m"), F.col("nominal_m")),
            "diff": F.col("length_m") - F.col("nominal_m"),
            "_eps": F.lit(eps_fraction) * F.col("nominal_m")
            if eps_m is None
            else F.when(F.col("nominal_m").isNotNull(), F.lit(float(eps_m))),
        }
    )
    labelled = density_clusters(measured, ["segment_id", "direction"], "length_m", "_eps")
    extra = [c for c in counts.columns if c not in ("segment_id", "direction", "route_id", "length_m", "n")]
    return labelled.select(
        "segment_id",
        "direction",
        "length_m",
        "n",
        "n_lengths",
        "nominal_m",
        "ratio",
        "diff",
        "share",
        "cluster",
        "variant",
        "n_variants",
        *extra,
    )


def route_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return route_variants(a.observations, a.links)


_LENGTHS_SQL = f"""
{DISTINCT_MEASUREMENTS_CTE},
c AS (SELECT CASE WHEN route_id > 200 THEN route_id - 200 ELSE route_id END AS segment_id,
             CAST(CASE WHEN route_id > 200 THEN 2 ELSE 1 END AS INTEGER) AS direction,
             route_id, length_m, count(*) AS n
      FROM m WHERE project = 'intercity' AND route_id IS NOT NULL AND length_m IS NOT NULL GROUP BY ALL),
g AS (SELECT c.*, count(*) OVER w AS n_lengths, CAST(n AS DOUBLE) / sum(n) OVER w AS share,
             CAST(1000 AS DOUBLE) * l.length_km AS nominal_m
      FROM c LEFT JOIN links l ON l.link_id = c.route_id
      WINDOW w AS (PARTITION BY segment_id, direction)),
e AS (SELECT g.*, length_m / nominal_m AS ratio, length_m - nominal_m AS diff, CAST(0.01 AS DOUBLE) * nominal_m AS eps,
             coalesce(length_m - lag(length_m) OVER o <= CAST(0.01 AS DOUBLE) * nominal_m, false) AS np,
             coalesce(lead(length_m) OVER o - length_m <= CAST(0.01 AS DOUBLE) * nominal_m, false) AS nn
      FROM g WINDOW o AS (PARTITION BY segment_id, direction ORDER BY length_m)),
k AS (SELECT e.*, sum(CASE WHEN nn AND NOT np THEN 1 ELSE 0 END) OVER o AS run,
             sum(CASE WHEN NOT (np OR nn) THEN 1 ELSE 0 END) OVER o AS noise_pos
      FROM e WINDOW o AS (PARTITION BY segment_id, direction ORDER BY length_m
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cl AS (SELECT k.*, CASE WHEN nominal_m IS NOT NULL THEN
                          CAST(CASE WHEN np OR nn THEN run ELSE 0 END AS INTEGER) END AS cluster FROM k),
v AS (SELECT cl.*, CAST(CASE WHEN cluster = 0
                             THEN max(cluster) OVER (PARTITION BY segment_id, direction) + noise_pos
                             ELSE cluster END AS INTEGER) AS variant FROM cl),
rv AS (SELECT segment_id, direction, length_m, n, n_lengths, nominal_m, ratio, diff, share, cluster, variant,
              CAST(max(variant) OVER (PARTITION BY segment_id, direction) AS INTEGER) AS n_variants
       FROM v)
"""

ROUTE_VARIANTS_SQL = f"WITH {_LENGTHS_SQL} SELECT * FROM rv"


def significant_detours(variants: DataFrame) -> DataFrame:
    """Lengths that are common but not dominant and differ from nominal by over 500 m."""
    return variants.where(
        (F.col("share") > DETOUR_MIN_SHARE)
        & (F.col("share") < DETOUR_MAX_SHARE)
        & (F.abs("diff") > DETOUR_MIN_DIFF_M)
    )


def significant_detours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return significant_detours(route_variants_job(spark, data_dir))


SIGNIFICANT_DETOURS_SQL = f"""
WITH {_LENGTHS_SQL}
SELECT * FROM rv WHERE share > 0.05 AND share < 0.5 AND abs(diff) > 500
"""


def route_stability(obs: DataFrame, links: DataFrame) -> DataFrame:
    """Per segment and direction, the share of its most frequent exact length, with geometry."""
    top = _length_counts(obs).groupBy("segment_id", "direction", "route_id").agg(
        (F.max("n") / F.sum("n")).alias("top_share")
    )
    geometry = links.select(F.col("link_id").alias("route_id"), "wkt")
    return top.join(geometry, "route_id", "left").select("segment_id", "direction", "top_share", "wkt")


def route_stability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return route_stability(a.observations, a.links)


ROUTE_STABILITY_SQL = f"""
WITH {_LENGTHS_SQL},
t AS (SELECT segment_id, direction, route_id, CAST(max(n) AS DOUBLE) / sum(n) AS top_share FROM c GROUP BY ALL)
SELECT segment_id, direction, top_share, l.wkt FROM t LEFT JOIN links l ON l.link_id = t.route_id
"""


def variant_series(obs: DataFrame, links: DataFrame) -> DataFrame:
    """Every intercity measurement with its route variant, time of day and nominal length.

    The distinct measurements are stored once and feed both the labels and
    the rows, so the observations are scanned a single time.  The labels are
    one row per distinct length; joining them back to the measurements is an
    equi-join on (segment, direction, length) whose strategy the adaptive
    planner picks from the runtime sizes.
    """
    rows = materialize(
        with_segment(
            intercity_measurements(obs).where(F.col("route_id").isNotNull() & F.col("length_m").isNotNull())
        )
    )
    counts = rows.groupBy("segment_id", "direction", "route_id", "length_m").agg(F.count(F.lit(1)).alias("n"))
    labels = _labelled_lengths(counts, links).select("segment_id", "direction", "length_m", "variant", "nominal_m")
    labelled = rows.join(labels, ["segment_id", "direction", "length_m"], "left")
    return labelled.select(
        "segment_id",
        "direction",
        "ts",
        time_of_day("ts").alias("tod_s"),
        "time_s",
        "length_m",
        "variant",
        "nominal_m",
    )


def variant_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return variant_series(a.observations, a.links)


VARIANT_SERIES_SQL = f"""
WITH {_LENGTHS_SQL},
s AS (SELECT CASE WHEN route_id > 200 THEN route_id - 200 ELSE route_id END AS segment_id,
             CAST(CASE WHEN route_id > 200 THEN 2 ELSE 1 END AS INTEGER) AS direction, ts, time_s, length_m
      FROM m WHERE project = 'intercity' AND route_id IS NOT NULL AND length_m IS NOT NULL)
SELECT s.segment_id, s.direction, s.ts, epoch_us(s.ts - date_trunc('day', s.ts)) / 1e6 AS tod_s,
       s.time_s, s.length_m, rv.variant, rv.nominal_m
FROM s LEFT JOIN rv USING (segment_id, direction, length_m)
"""


def variant_travel_times(obs: DataFrame, links: DataFrame) -> DataFrame:
    """Travel time and speed of each route variant.

    One aggregate per exact length carries both what the clustering needs
    (the count) and the time sums, so the variant labels and the sums come
    from a single scan and the measurements are never joined back.
    """
    rows = with_segment(
        intercity_measurements(obs).where(F.col("route_id").isNotNull() & F.col("length_m").isNotNull())
    )
    timed = F.col("time_s").isNotNull()
    per_length = rows.groupBy("segment_id", "direction", "route_id", "length_m").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("time_s").alias("n_timed"),
        F.sum("time_s").alias("t"),
        F.sum(F.when(timed, F.col("length_m"))).alias("d"),
    )
    per_variant = (
        _labelled_lengths(per_length, links)
        .groupBy("segment_id", "direction", "variant")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_timed").alias("n_timed"),
            F.sum("t").alias("t"),
            F.sum("d").alias("d"),
        )
    )
    return per_variant.select(
        "segment_id",
        "direction",
        "variant",
        "n",
        "n_timed",
        F.try_divide(F.col("t"), F.col("n_timed")).alias("mean_time_s"),
        speed_kmh("d", "t").alias("speed_kmh"),
    )


def variant_travel_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return variant_travel_times(a.observations, a.links)


VARIANT_TRAVEL_TIMES_SQL = f"""
WITH s AS ({VARIANT_SERIES_SQL})
SELECT segment_id, direction, variant, count(*) AS n, count(time_s) AS n_timed, avg(time_s) AS mean_time_s,
       CASE WHEN sum(time_s) <> 0 THEN CAST(3.6 AS DOUBLE) * sum(CASE WHEN time_s IS NOT NULL THEN length_m END) / sum(time_s)
       END AS speed_kmh
FROM s GROUP BY ALL
"""


def _profile_rows(
    obs: DataFrame, project: str = INTERCITY, days: tuple[int, ...] = WORKING_DAYS
) -> DataFrame:
    """Distinct measurements of the project with a time on a working day (UTC date)."""
    return intercity_measurements(obs, project).where(F.col("ts").isNotNull() & is_working_day("ts", days))


def _profile_sums(rows: DataFrame, keys: list) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("time_s"), F.lit(0)).cast("bigint").alias("time_s_sum"),
        F.coalesce(F.sum("length_m"), F.lit(0)).cast("bigint").alias("length_m_sum"),
    )


def _hour_weekday() -> list:
    return [F.hour("ts").cast("int").alias("hour"), F.dayofweek("ts").cast("int").alias("weekday")]


def speed_profile(
    obs: DataFrame, project: str = INTERCITY, days: tuple[int, ...] = WORKING_DAYS
) -> DataFrame:
    """Travel time, length and speed per route, UTC hour and weekday on ordinary working days.

    The day filter is the day type stored with each measurement; ``days``
    are the working weekdays (Sunday 1 to Saturday 7).
    """
    rows = _profile_rows(obs, project, days).where(F.col("day_type") == ORDINARY_DAY)
    sums = _profile_sums(rows, ["route_id", *_hour_weekday()])
    return sums.withColumn("speed_kmh", speed_kmh("length_m_sum", "time_s_sum"))


def speed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_profile(Archive(spark, data_dir).observations)


_PROFILE_SELECT = """
SELECT route_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, count(*) AS n,
       CAST(coalesce(sum(time_s), 0) AS BIGINT) AS time_s_sum, CAST(coalesce(sum(length_m), 0) AS BIGINT) AS length_m_sum
"""

SPEED_PROFILE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
p AS ({_PROFILE_SELECT}
      FROM m WHERE project = 'intercity' AND ts IS NOT NULL AND day_type = 1 AND dayofweek(ts) BETWEEN 0 AND 4
      GROUP BY ALL)
SELECT *, CASE WHEN time_s_sum <> 0 THEN CAST(3.6 AS DOUBLE) * length_m_sum / time_s_sum END AS speed_kmh FROM p
"""


def speed_profile_calendar(obs: DataFrame, day_types: DataFrame) -> DataFrame:
    """As :func:`speed_profile`, but with the day type taken from the calendar.

    Sums are taken per (route, hour, weekday, date) first; only those small
    rows meet the calendar, in a semi join on the ordinary dates.
    """
    per_date = _profile_sums(
        _profile_rows(obs), ["route_id", *_hour_weekday(), utc_date("ts").alias("date")]
    )
    ordinary = day_type_calendar(day_types).where(F.col("day_type") == ORDINARY_DAY).select("date")
    sums = (
        per_date.join(ordinary, "date", "left_semi")
        .groupBy("route_id", "hour", "weekday")
        .agg(
            F.sum("n").alias("n"),
            F.sum("time_s_sum").cast("bigint").alias("time_s_sum"),
            F.sum("length_m_sum").cast("bigint").alias("length_m_sum"),
        )
    )
    return sums.withColumn("speed_kmh", speed_kmh("length_m_sum", "time_s_sum"))


def speed_profile_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return speed_profile_calendar(a.observations, a.day_types)


SPEED_PROFILE_CALENDAR_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
cal AS (SELECT CAST(day AS DATE) AS date, max(day_type) AS day_type FROM day_types GROUP BY 1),
p AS ({_PROFILE_SELECT}
      FROM m WHERE project = 'intercity' AND ts IS NOT NULL AND dayofweek(ts) BETWEEN 0 AND 4
        AND CAST(ts AS DATE) IN (SELECT date FROM cal WHERE day_type = 1)
      GROUP BY ALL)
SELECT *, CASE WHEN time_s_sum <> 0 THEN CAST(3.6 AS DOUBLE) * length_m_sum / time_s_sum END AS speed_kmh FROM p
"""


def two_way_profile(obs: DataFrame, links: DataFrame, offset: int = DIRECTION_OFFSET) -> DataFrame:
    """Speed of both directions of each segment, side by side, per UTC hour and weekday."""
    rows = _profile_rows(obs).where(F.col("day_type") == ORDINARY_DAY)
    sums = with_segment(_profile_sums(rows, ["route_id", *_hour_weekday()]), offset)
    segments = links.where(F.col("link_id") <= offset).select(F.col("link_id").alias("segment_id")).distinct()

    def side(d: int, c: str) -> F.Column:
        return F.sum(F.when(F.col("direction") == d, F.col(c)))

    both = (
        sums.join(segments, "segment_id", "left_semi")
        .groupBy("segment_id", "hour", "weekday")
        .agg(
            side(1, "n").alias("n1"),
            side(1, "length_m_sum").alias("d1"),
            side(1, "time_s_sum").alias("t1"),
            side(2, "n").alias("n2"),
            side(2, "length_m_sum").alias("d2"),
            side(2, "time_s_sum").alias("t2"),
        )
    )
    return both.select(
        "segment_id",
        "hour",
        "weekday",
        speed_kmh("d1", "t1").alias("speed_d1"),
        speed_kmh("d2", "t2").alias("speed_d2"),
    )


def two_way_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return two_way_profile(a.observations, a.links)


TWO_WAY_PROFILE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
p AS ({_PROFILE_SELECT}
      FROM m WHERE project = 'intercity' AND ts IS NOT NULL AND day_type = 1 AND dayofweek(ts) BETWEEN 0 AND 4
      GROUP BY ALL),
s AS (SELECT CASE WHEN route_id > 200 THEN route_id - 200 ELSE route_id END AS segment_id,
             CASE WHEN route_id > 200 THEN 2 ELSE 1 END AS direction, p.* FROM p WHERE route_id IS NOT NULL)
SELECT segment_id, hour, weekday,
       CASE WHEN sum(time_s_sum) FILTER (WHERE direction = 1) <> 0
            THEN CAST(3.6 AS DOUBLE) * sum(length_m_sum) FILTER (WHERE direction = 1) / sum(time_s_sum) FILTER (WHERE direction = 1)
       END AS speed_d1,
       CASE WHEN sum(time_s_sum) FILTER (WHERE direction = 2) <> 0
            THEN CAST(3.6 AS DOUBLE) * sum(length_m_sum) FILTER (WHERE direction = 2) / sum(time_s_sum) FILTER (WHERE direction = 2)
       END AS speed_d2
FROM s WHERE segment_id IN (SELECT link_id FROM links WHERE link_id <= 200)
GROUP BY ALL
"""


def speed_profile_local(obs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """As :func:`speed_profile`, but by local hour and local weekday.

    Rush hours and the Sunday-to-Thursday working week follow the local
    clock, so a measurement at 22:30 UTC on a Thursday in summer belongs to
    Friday 01:30 local and is left out.
    """
    rows = (
        intercity_measurements(obs)
        .where(F.col("ts").isNotNull() & (F.col("day_type") == ORDINARY_DAY))
        .withColumn("_local", to_local("ts", zone))
        .where(is_sunday_to_thursday("_local"))
    )
    keys = [
        "route_id",
        F.hour("_local").cast("int").alias("local_hour"),
        F.dayofweek("_local").cast("int").alias("local_weekday"),
    ]
    sums = _profile_sums(rows, keys)
    return sums.withColumn("speed_kmh", speed_kmh("length_m_sum", "time_s_sum"))


def speed_profile_local_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_profile_local(Archive(spark, data_dir).observations)


SPEED_PROFILE_LOCAL_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
l AS (SELECT *, CAST(timezone('Asia/Jerusalem', timezone('UTC', ts)) AS TIMESTAMP) AS lt FROM m
      WHERE project = 'intercity' AND ts IS NOT NULL AND day_type = 1),
p AS (SELECT route_id, CAST(hour(lt) AS INTEGER) AS local_hour, CAST(dayofweek(lt) + 1 AS INTEGER) AS local_weekday,
             count(*) AS n, CAST(coalesce(sum(time_s), 0) AS BIGINT) AS time_s_sum,
             CAST(coalesce(sum(length_m), 0) AS BIGINT) AS length_m_sum
      FROM l WHERE dayofweek(lt) BETWEEN 0 AND 4 GROUP BY ALL)
SELECT *, CASE WHEN time_s_sum <> 0 THEN CAST(3.6 AS DOUBLE) * length_m_sum / time_s_sum END AS speed_kmh FROM p
"""


def segment_series_daily(obs: DataFrame, links: DataFrame) -> DataFrame:
    """Each segment's labelled measurements nested per UTC date, both directions side by side.

    One row per (segment_id, date): ``obs_d1`` and ``obs_d2`` hold that day's
    measurements of each direction as (ts, time_s, length_m, variant) structs,
    sorted by ts, then time_s, length_m and variant, NULL last; a direction
    with no rows that day gives NULL.  A day of polling bounds every nested
    group, so no task ever holds a segment's whole history.
    """
    series = variant_series(obs, links).withColumn("date", utc_date("ts"))

    def nested(d: int) -> F.Column:
        key = F.struct(
            F.col("ts").isNull().alias("k0"),
            F.col("ts").alias("k1"),
            F.col("time_s").isNull().alias("k2"),
            F.col("time_s").alias("k3"),
            F.col("length_m").isNull().alias("k4"),
            F.col("length_m").alias("k5"),
            F.col("variant").isNull().alias("k6"),
            F.col("variant").alias("k7"),
        )
        entry = F.struct(
            key.alias("key"),
            F.struct("ts", "time_s", "length_m", "variant").alias("row"),
        )
        items = F.sort_array(F.collect_list(F.when(F.col("direction") == d, entry)))
        rows = F.transform(items, lambda e: e["row"])
        return F.when(F.size(rows) > 0, rows)

    return series.groupBy("segment_id", "date").agg(
        nested(1).alias("obs_d1"), nested(2).alias("obs_d2")
    )


def segment_series_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return segment_series_daily(a.observations, a.links)


SEGMENT_SERIES_DAILY_SQL = f"""
WITH s AS ({VARIANT_SERIES_SQL})
SELECT segment_id, CAST(ts AS DATE) AS date,
       list({{'ts': ts, 'time_s': time_s, 'length_m': length_m, 'variant': variant}}
            ORDER BY ts NULLS LAST, time_s NULLS LAST, length_m NULLS LAST, variant NULLS LAST)
         FILTER (WHERE direction = 1) AS obs_d1,
       list({{'ts': ts, 'time_s': time_s, 'length_m': length_m, 'variant': variant}}
            ORDER BY ts NULLS LAST, time_s NULLS LAST, length_m NULLS LAST, variant NULLS LAST)
         FILTER (WHERE direction = 2) AS obs_d2
FROM s GROUP BY ALL
"""


def variant_daily_share(obs: DataFrame, links: DataFrame) -> DataFrame:
    """Share of each route variant among a segment direction's measurements of each UTC date.

    Counts are taken per (segment, direction, length, date) first and only
    then labelled with the variant of their length, so the join to the
    labels never sees individual measurements.  Those daily counts feed both
    the labels and the shares, so they are stored once (a table of lengths
    times days) and the observations are scanned a single time.
    """
    rows = with_segment(
        intercity_measurements(obs).where(F.col("route_id").isNotNull() & F.col("length_m").isNotNull())
    )
    per_day = materialize(
        rows.groupBy("segment_id", "direction", "route_id", "length_m", utc_date("ts").alias("date")).agg(
            F.count(F.lit(1)).alias("c")
        )
    )
    counts = per_day.groupBy("segment_id", "direction", "route_id", "length_m").agg(F.sum("c").alias("n"))
    labels = _labelled_lengths(counts, links).select("segment_id", "direction", "length_m", "variant")
    per_variant = (
        per_day.join(labels, ["segment_id", "direction", "length_m"], "left")
        .groupBy("segment_id", "direction", "date", "variant")
        .agg(F.sum("c").alias("n"))
    )
    day = Window.partitionBy("segment_id", "direction", "date")
    return per_variant.withColumn("share", F.col("n") / F.sum("n").over(day))


def variant_daily_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return variant_daily_share(a.observations, a.links)


VARIANT_DAILY_SHARE_SQL = f"""
WITH s AS ({VARIANT_SERIES_SQL}),
c AS (SELECT segment_id, direction, CAST(ts AS DATE) AS date, variant, count(*) AS n FROM s GROUP BY ALL)
SELECT *, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY segment_id, direction, date) AS share FROM c
"""


def two_way_map(obs: DataFrame, links: DataFrame, routes: DataFrame, offset: int = DIRECTION_OFFSET) -> DataFrame:
    """Each direction-1 link line with the names and the hourly speeds of both its directions.

    Speeds are those of ordinary working days by UTC hour.  A profile has at most
    one entry for each hour of five weekdays, so the nested lists stay small
    however long the history is.  Directions without names or measurements have
    NULL lists.
    """
    rows = _profile_rows(obs).where(F.col("day_type") == ORDINARY_DAY)
    entry = F.struct("weekday", "hour", speed_kmh(F.coalesce("length_m_sum", F.lit(0)), "time_s_sum").alias("speed_kmh"))
    profiles = _profile_sums(rows, ["route_id", *_hour_weekday()]).groupBy("route_id").agg(F.sort_array(F.collect_list(entry)).alias("profile"))
    named = routes.where((F.col("table_name") == "trips_all") & (F.col("project") == INTERCITY) & F.col("route_name").isNotNull())
    names = named.groupBy("route_id").agg(F.sort_array(F.collect_set("route_name")).alias("names"))
    found = profiles.join(names, "route_id", "full")

    def side(d: int) -> DataFrame:
        link = (F.col("route_id") - (d - 1) * offset).alias("link_id")
        return found.select(link, F.col("names").alias(f"names_d{d}"), F.col("profile").alias(f"profile_d{d}"))

    one_way = links.where(F.col("layer") == "dir1").select("link_id", "wkt")
    both = one_way.join(side(1), "link_id", "left").join(side(2), "link_id", "left")
    return both.select("link_id", "wkt", "names_d1", "names_d2", "profile_d1", "profile_d2")


def two_way_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return two_way_map(a.observations, a.links, a.routes)


TWO_WAY_MAP_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
c AS (SELECT route_id, CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
             coalesce(sum(length_m), 0) AS length, coalesce(sum(time_s), 0) AS time
      FROM m WHERE project = 'intercity' AND day_type = 1 AND dayofweek(ts) BETWEEN 0 AND 4 GROUP BY ALL),
p AS (SELECT route_id, list(struct_pack(weekday := weekday, hour := hour,
               speed_kmh := CASE WHEN time <> 0 THEN CAST(3.6 AS DOUBLE) * length / time END) ORDER BY weekday, hour) AS profile
      FROM c GROUP BY route_id),
n AS (SELECT route_id, list(DISTINCT route_name ORDER BY route_name) AS names FROM routes
      WHERE table_name = 'trips_all' AND project = 'intercity' AND route_name IS NOT NULL GROUP BY route_id)
SELECT l.link_id, l.wkt, n1.names AS names_d1, n2.names AS names_d2, p1.profile AS profile_d1, p2.profile AS profile_d2
FROM links l LEFT JOIN n n1 ON n1.route_id = l.link_id LEFT JOIN n n2 ON n2.route_id = l.link_id + 200
             LEFT JOIN p p1 ON p1.route_id = l.link_id LEFT JOIN p p2 ON p2.route_id = l.link_id + 200
WHERE l.layer = 'dir1'
"""
