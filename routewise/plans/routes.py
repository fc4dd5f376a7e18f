"""Routes of every project: how far apart their ends are, and how their speed changes over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.functions.geometry import EARTH_RADIUS_M, great_circle_m
from routewise.functions.scalars import is_sunday_to_thursday, lat_lon
from routewise.operators.components import connected
from routewise.operators.relational import distinct_measurements
from routewise.plans.common import DISTINCT_MEASUREMENTS_CTE
from routewise.plans.metadata import normal_form, parse_piece_sql
from routewise.session import materialize
from routewise.sources.tables import Archive

ORDINARY_DAY = 1
ENDS = ["origin_x", "origin_y", "destination_x", "destination_y"]


def described_routes(routes: DataFrame) -> DataFrame:
    """Distinct point-to-point routes with declared ends that are places on earth."""
    oy, ox = lat_lon("origin")
    dy, dx = lat_lon("destination")
    ends = routes.where(F.col("matrix_project").isNull()).select(
        "project", "route_id", *[c.alias(name) for c, name in zip((ox, oy, dx, dy), ENDS)]
    )
    on_earth = F.lit(True)
    for name in ENDS:
        on_earth &= F.col(name).between(*((-180, 180) if name.endswith("x") else (-90, 90)))
    return ends.where(on_earth).distinct()


def route_features(routes: DataFrame, obs: DataFrame) -> DataFrame:
    """The straight line between each described route's ends, and how many measured lengths are shorter.

    No road is shorter than the straight line, so such lengths show wrong ends
    or lengths filed under the wrong route.

    Measurements are first counted by length.  A route's lengths and straight
    lines are then laid in one order, where a running sum answers every
    "how many are shorter" at once; measurements themselves are never joined.
    """
    keys = ["project", "route_id"]
    straight = described_routes(routes).withColumn("straight_m", great_circle_m(*ENDS))
    lengths = distinct_measurements(obs).where("length_m > 0").groupBy(*keys, "length_m").agg(F.count(F.lit(1)).alias("_n"))
    asked = straight.select("*", F.col("straight_m").alias("_at"), F.lit(0).alias("_n"), F.lit(True).alias("_asks"))
    known = lengths.select(*keys, F.col("length_m").cast("double").alias("_at"), "_n", F.lit(False).alias("_asks"))
    route = Window.partitionBy(*keys)
    # A straight line comes before the lengths that equal it.
    shorter = route.orderBy("_at", F.desc("_asks")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = asked.unionByName(known, allowMissingColumns=True)
    summed = both.select("*", F.sum("_n").over(route).alias("n"), F.sum("_n").over(shorter).alias("n_shorter"))
    return summed.where("_asks").select(*keys, *ENDS, "straight_m", "n", "n_shorter")


def route_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return route_features(a.routes, a.observations)


ROUTE_FEATURES_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
p AS (SELECT DISTINCT project, route_id, {parse_piece_sql('origin', 2)} AS origin_x, {parse_piece_sql('origin', 1)} AS origin_y,
             {parse_piece_sql('destination', 2)} AS destination_x, {parse_piece_sql('destination', 1)} AS destination_y
      FROM routes WHERE matrix_project IS NULL),
s AS (SELECT *, {2 * EARTH_RADIUS_M} * asin(sqrt(pow(sin(radians(destination_y - origin_y) / 2), 2)
             + cos(radians(origin_y)) * cos(radians(destination_y)) * pow(sin(radians(destination_x - origin_x) / 2), 2))) AS straight_m
      FROM p WHERE abs(origin_x) <= 180 AND abs(destination_x) <= 180 AND abs(origin_y) <= 90 AND abs(destination_y) <= 90)
SELECT s.*, count(m.length_m) AS n, count(m.length_m) FILTER (WHERE m.length_m < s.straight_m) AS n_shorter
FROM s LEFT JOIN m ON m.project IS NOT DISTINCT FROM s.project AND m.route_id IS NOT DISTINCT FROM s.route_id AND m.length_m > 0
GROUP BY ALL
"""


def yearly_speed_change(obs: DataFrame) -> DataFrame:
    """Each route's speed against the year before, over the hours and weekdays measured in both years.

    Speeds of ordinary working days are compared hour by hour and weekday by
    weekday, so a campaign that measured other hours in one year doesn't pass
    for a change in traffic.  ``speed_ratio`` above 1 is faster.
    """
    cell = ["project", "route_id", "weekday", "hour"]
    rows = distinct_measurements(obs).where((F.col("day_type") == ORDINARY_DAY) & is_sunday_to_thursday("ts"))
    sums = rows.groupBy("project", "route_id", F.dayofweek("ts").alias("weekday"), F.hour("ts").alias("hour"), F.year("ts").alias("year")).agg(
        F.sum("length_m").alias("length"), F.sum("time_s").alias("time")
    )
    speeds = sums.where("length > 0 and time > 0").select(*cell, "year", (F.col("length") / F.col("time")).alias("speed"))
    years = Window.partitionBy(*cell).orderBy("year")
    before = speeds.select("*", F.lag("speed").over(years).alias("speed_before"), F.lag("year").over(years).alias("year_before"))
    return (
        before.where("year_before = year - 1")
        .groupBy("project", "route_id", "year")
        .agg(F.count(F.lit(1)).alias("n_hours"), F.avg(F.col("speed") / F.col("speed_before")).alias("speed_ratio"))
    )


def yearly_speed_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_speed_change(Archive(spark, data_dir).observations)


YEARLY_SPEED_CHANGE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
s AS (SELECT project, route_id, year(ts) AS year, dayofweek(ts) AS weekday, hour(ts) AS hour,
             sum(length_m) AS length, sum(time_s) AS time
      FROM m WHERE day_type = 1 AND dayofweek(ts) BETWEEN 0 AND 4 GROUP BY ALL),
v AS (SELECT *, CAST(length AS DOUBLE) / CAST(time AS DOUBLE) AS speed FROM s WHERE length > 0 AND time > 0)
SELECT b.project, b.route_id, CAST(b.year AS INTEGER) AS year, count(*) AS n_hours, avg(b.speed / a.speed) AS speed_ratio
FROM v a JOIN v b ON b.project IS NOT DISTINCT FROM a.project AND b.route_id IS NOT DISTINCT FROM a.route_id
 AND b.weekday = a.weekday AND b.hour = a.hour AND b.year = a.year + 1
GROUP BY b.project, b.route_id, b.year
"""


# Routes whose starts and whose ends are at most this far apart run between the same places.
SAME_PLACE_M = 100

# Edge of the cubes in which places are looked up; most places are far from the next cube.
CUBE_M = 1000


def _in_space(lon: str, lat: str) -> list[F.Column]:
    """A place on the sphere in metres from its centre, where near places are near in every axis, also at the poles and the date line."""
    x, y = F.radians(lon), F.radians(lat)
    return [EARTH_RADIUS_M * c for c in (F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))]


def same_road_routes(routes: DataFrame) -> DataFrame:
    """Described routes with the group of all that run between the same places, whatever their project and number.

    Routes with equal ends are reduced to one first.  The others are compared
    where both ends fall in the same cubes; a place near a cube's side is looked
    up in the next one too.
    """
    described = described_routes(routes)
    ends = materialize(described.select(*ENDS).distinct().withColumn("id", F.monotonically_increasing_id()))
    axes = {f"_{k}": c for k, c in enumerate([*_in_space(*ENDS[:2]), *_in_space(*ENDS[2:])])}
    placed = ends.withColumns(axes)
    own = placed.withColumns({k: F.floor(F.col(k) / CUBE_M) for k in axes})
    around = placed.select(F.col("id").alias("other"), *[F.col(c).alias(f"other_{c}") for c in ENDS], *axes)
    for k in axes:
        cubes = [F.floor((F.col(k) + reach) / CUBE_M) for reach in (-SAME_PLACE_M - 1, SAME_PLACE_M + 1)]
        around = around.withColumn(k, F.explode(F.sequence(*cubes)))
    pairs = own.join(around, [*axes]).where("id < other")
    for lon, lat in (ENDS[:2], ENDS[2:]):
        pairs = pairs.where(great_circle_m(lon, lat, f"other_{lon}", f"other_{lat}") <= SAME_PLACE_M)
    groups = connected(pairs.select(F.col("id").alias("a"), F.col("other").alias("b")))
    grouped = ends.join(groups, F.col("id") == F.col("node"), "left").select(*ENDS, F.coalesce("root", "id").alias("group_id"))
    members = described.join(grouped, ENDS)
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_routes"), F.count_distinct(normal_form("project")).alias("n_projects"))
    return members.join(sizes, "group_id").select("project", "route_id", *ENDS, "group_id", "n_routes", "n_projects")


def same_road_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_road_routes(Archive(spark, data_dir).routes)
