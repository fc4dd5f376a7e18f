"""Handing the archive over: the published measurements of all projects, and a dictionary of its tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions.scalars import lat_lon, to_local, utc_date
from routewise.operators.relational import distinct_measurements, flag_membership
from routewise.plans.calendar import DAY_TYPE_CALENDAR_SQL, day_type_calendar
from routewise.plans.common import DISTINCT_MEASUREMENTS_CTE, publish_table
from routewise.plans.consolidate import MEASUREMENTS
from routewise.plans.metadata import CONSOLIDATE_METADATA_SQL, consolidate_metadata, parse_piece_sql
from routewise.plans.segments import BUILD_SEGMENTS_SQL, INTERCITY, build_segments
from routewise.sources import files
from routewise.sources.tables import SCHEMAS, Archive

ENDS = ["origin_x", "origin_y", "destination_x", "destination_y"]


def declared_ends(routes: DataFrame) -> DataFrame:
    """Each route's declared ends where all its descriptions agree, and how many different ones there are."""
    oy, ox = lat_lon("origin")
    dy, dx = lat_lon("destination")
    read = routes.where(F.col("matrix_project").isNull()).select(
        F.col("project").alias("_project"), F.col("route_id").alias("_route"), *[c.alias(n) for c, n in zip((ox, oy, dx, dy), ENDS)]
    )
    only = [F.when(F.count(F.lit(1)) == 1, F.max(n)).alias(n) for n in ENDS]
    return read.dropna(subset=ENDS).distinct().groupBy("_project", "_route").agg(F.count(F.lit(1)).alias("n_declared"), *only)


def publish_measurements(obs: DataFrame, routes: DataFrame, day_types: DataFrame) -> DataFrame:
    """The valid measurements of every project in local time, with their route's ends and the calendar's day type.

    Both joined tables are reduced to one row for each key, so joining never
    adds or removes a measurement.  The ends are given where the descriptions
    of a route agree; ``n_declared`` tells how many different ones there are.
    """
    valid = distinct_measurements(obs).where("ts is not null and route_id is not null and time_s > 0 and length_m > 0")
    days = day_types.where("day_type is not null").groupBy(utc_date("day").alias("_date")).agg(F.max("day_type").alias("day_type"))
    ends = declared_ends(routes)
    same_route = F.col("project").eqNullSafe(F.col("_project")) & (F.col("route_id") == F.col("_route"))
    return (
        valid.drop("day_type")
        .join(days, utc_date("ts") == F.col("_date"), "left")
        .join(ends, same_route, "left")
        .select(
            "project", "route_id", to_local("ts").alias("ts_local"), "time_s", "length_m", "day_type",
            F.coalesce("n_declared", F.lit(0)).alias("n_declared"), *ENDS,
        )
    )


def publish_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the measurements, one folder for each project, in place of those published before."""
    a = Archive(spark, data_dir)
    rows = publish_measurements(a.observations, a.routes, a.day_types)
    path = publish_table(
        spark, "measurements", data_dir, lambda to: files.write_partitioned(rows, to, "project", spread=["route_id", "ts_local"])
    )
    return files.read_partitioned(spark, path, rows.schema, "project")


PUBLISH_MEASUREMENTS_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
d AS (SELECT CAST(day AS DATE) AS date, max(day_type) AS day_type FROM day_types GROUP BY 1),
p AS (SELECT DISTINCT project, route_id, {parse_piece_sql('origin', 2)} AS ox, {parse_piece_sql('origin', 1)} AS oy,
             {parse_piece_sql('destination', 2)} AS dx, {parse_piece_sql('destination', 1)} AS dy
      FROM routes WHERE matrix_project IS NULL),
e AS (SELECT project, route_id, count(*) AS n, max(ox) AS ox, max(oy) AS oy, max(dx) AS dx, max(dy) AS dy
      FROM p WHERE ox + oy + dx + dy IS NOT NULL GROUP BY ALL)
SELECT m.project, m.route_id, CAST(timezone('Asia/Jerusalem', timezone('UTC', m.ts)) AS TIMESTAMP) AS ts_local,
       m.time_s, m.length_m, d.day_type, coalesce(e.n, 0) AS n_declared,
       CASE WHEN e.n = 1 THEN e.ox END AS origin_x, CASE WHEN e.n = 1 THEN e.oy END AS origin_y,
       CASE WHEN e.n = 1 THEN e.dx END AS destination_x, CASE WHEN e.n = 1 THEN e.dy END AS destination_y
FROM m LEFT JOIN d ON d.date = CAST(m.ts AS DATE)
       LEFT JOIN e ON e.project IS NOT DISTINCT FROM m.project AND e.route_id = m.route_id
WHERE m.ts IS NOT NULL AND m.route_id IS NOT NULL AND m.time_s > 0 AND m.length_m > 0
"""


# Kinds of values that columns are compared as: each keeps its own order.
_KINDS = {"whole": "bigint", "real": "double", "time": "timestamp_ntz", "text": "string"}


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.IntegralType):
        return "whole"
    if isinstance(data_type, T.FractionalType) and not isinstance(data_type, T.DecimalType):
        return "real"
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "time"
    return "text"


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """Type, rows, missing and distinct values and range of every column of a table, from a single scan.

    Every value becomes a row of its column's name and the value, in a field of
    the value's kind.  These rows are counted before the shuffle, so it moves
    each distinct value of a task once, and all counts are exact.
    """
    kinds = {f.name: _kind(f.dataType) for f in table.schema.fields}

    def cell(column: str) -> F.Column:
        values = [(F.col(f"`{column}`") if kind == kinds[column] else F.lit(None)).cast(t).alias(kind) for kind, t in _KINDS.items()]
        return F.struct(F.lit(column).alias("column_name"), *values)

    values = table.select(F.inline(F.array(*[cell(c) for c in table.columns]))).groupBy("column_name", *_KINDS).agg(F.count(F.lit(1)).alias("n"))
    known = F.coalesce(*[F.col(k).isNotNull() | F.lit(None) for k in _KINDS], F.lit(False))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("n_null"),
        F.count_if(known).alias("n_distinct"),
        F.coalesce(*[F.min(k).cast("string") for k in _KINDS]).alias("min_value"),
        F.coalesce(*[F.max(k).cast("string") for k in _KINDS]).alias("max_value"),
    )
    # A table without rows still has its columns.
    types = [(name, f.name, f.dataType.simpleString()) for f in table.schema.fields]
    columns = table.sparkSession.createDataFrame(types, "table_name string, column_name string, data_type string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_null", "n_distinct")]
    return columns.join(found, "column_name", "left").select("table_name", "column_name", "data_type", *counts, "min_value", "max_value")


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of each table."""
    return reduce(DataFrame.unionAll, [describe_columns(table, name) for name, table in tables.items()])


def data_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document all tables of the archive."""
    a = Archive(spark, data_dir)
    return data_dictionary({name: a.table(name) for name in SCHEMAS})


DATA_DICTIONARY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, count(*) - count({f.name}) AS n_null, "
    f"count(DISTINCT {f.name}) AS n_distinct FROM {table}"
    for table, schema in SCHEMAS.items()
    for f in schema.fields
)


def write_package(package: dict[str, DataFrame], folder: str) -> None:
    """Store the tables of a package side by side, the measurements by project."""
    for name, table in package.items():
        if name == "measurements":
            files.write_partitioned(table, f"{folder}/{name}", "project", spread=["ts"])
        else:
            files.write_table(table, f"{folder}/{name}")


def package_links(package: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table of a package, and how many of them can be joined with the measurements (or, for these, the routes)."""
    measurements, routes = package["measurements"], package["routes"]
    intercity = measurements.where(F.col("project") == INTERCITY).select(F.col("route_id").alias("segment_id")).where("segment_id is not null")
    dates = measurements.where("ts is not null").select(utc_date("ts").alias("date"))
    partners = {
        "measurements": (routes, ["project", "route_id"]),
        "routes": (measurements, ["project", "route_id"]),
        "segments": (intercity, ["segment_id"]),
        "calendar": (dates, ["date"]),
    }
    counts = [
        flag_membership(package[name].select(*keys), others, keys, "linked").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if("linked").alias("n_linked")
        )
        for name, (others, keys) in partners.items()
    ]
    return reduce(DataFrame.unionAll, counts)


def archive_package_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned archive as one package of linked tables, and report what it holds.

    All tables are published at once: readers find either the whole new
    package or the whole one before it.
    """
    a = Archive(spark, data_dir)
    package = {
        "measurements": distinct_measurements(a.observations),
        "routes": consolidate_metadata(a.routes),
        "segments": build_segments(a.links, a.routes, a.manual).where("direction = 1"),
        "calendar": day_type_calendar(a.day_types),
    }
    folder = publish_table(spark, "archive_package", data_dir, lambda to: write_package(package, to))
    stored = {name: files.read_table(spark, f"{folder}/{name}", table.schema) for name, table in package.items() if name != "measurements"}
    return package_links({"measurements": files.read_partitioned(spark, f"{folder}/measurements", MEASUREMENTS, "project"), **stored})


ARCHIVE_PACKAGE_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
r AS ({CONSOLIDATE_METADATA_SQL}),
s AS (SELECT * FROM ({BUILD_SEGMENTS_SQL}) WHERE direction = 1),
c AS ({DAY_TYPE_CALENDAR_SQL})
SELECT 'measurements' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE EXISTS (
  SELECT 1 FROM r WHERE r.project IS NOT DISTINCT FROM m.project AND r.route_id IS NOT DISTINCT FROM m.route_id)) AS n_linked FROM m
UNION ALL SELECT 'routes', count(*), count(*) FILTER (WHERE EXISTS (
  SELECT 1 FROM m WHERE r.project IS NOT DISTINCT FROM m.project AND r.route_id IS NOT DISTINCT FROM m.route_id)) FROM r
UNION ALL SELECT 'segments', count(*), count(*) FILTER (WHERE segment_id IN (
  SELECT route_id FROM m WHERE project = 'intercity' AND route_id IS NOT NULL)) FROM s
UNION ALL SELECT 'calendar', count(*), count(*) FILTER (WHERE date IN (SELECT CAST(ts AS DATE) FROM m WHERE ts IS NOT NULL)) FROM c
"""
