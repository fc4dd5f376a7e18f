"""Route metadata: consolidating the route tables of all sources and auditing them.

The route tables are small and of fixed size, but every audit that compares
them with the measurements first reduces the measurements to distinct keys
(a map-side aggregate), so the joins run between two small tables and the
adaptive planner is free to broadcast either side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions.scalars import INTEGER_PATTERN, DECIMAL_PATTERN, lat_lon
from routewise.operators.relational import anti_join, distinct_measurements, flag_membership
from routewise.plans.common import DISTINCT_MEASUREMENTS_CTE, publish_table
from routewise.sources import files
from routewise.sources.exports import SourceRead, read_sources
from routewise.sources.tables import ROUTES, Archive

ROUTE_COLUMNS = ["table_name", "project", "matrix_project", "route_id", "route_name", "origin", "destination"]
CONSOLIDATED_ROUTES = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "route_id" else T.StringType())
        for c in ROUTE_COLUMNS
    ]
)

# The route tables that describe point-to-point routes (with trips less its matrix rows).
METADATA_TABLES = ["routes_new", "trips_all", "trips1"]

# The columns whose presence is audited per route table.
CANDIDATE_COLUMNS = ["project", "matrix_project", "route_id", "route_name", "origin", "destination"]

# Sources that aggregate or copy others, skipped when looking for orphan routes,
# and the project whose routes are kept in their own layer.
AGGREGATE_SOURCES = [
    "lines_all_new",
    "lines_all_new_Backup",
    "projects_main",
    "projects_main_Backup",
    "projects_main_1",
    "projects_main_1_Backup",
    "od_lines_Backup",
]
ORPHAN_SKIP_PROJECTS = ["intercity"]


def is_plain_trip() -> F.Column:
    return (F.col("table_name") == "trips") & F.col("matrix_project").isNull()


def is_metadata_route() -> F.Column:
    """Rows that describe point-to-point routes: the metadata tables and plain trips."""
    return F.col("table_name").isin(METADATA_TABLES) | is_plain_trip()


_METADATA_ROUTE_SQL = (
    "(table_name IN ('routes_new', 'trips_all', 'trips1') OR (table_name = 'trips' AND matrix_project IS NULL))"
)


def consolidate_metadata(routes: DataFrame) -> DataFrame:
    """All route tables of all sources in one table, without source and repeated rows."""
    return routes.select(*ROUTE_COLUMNS).distinct()


def consolidate_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the consolidated route table and return it."""
    rows = consolidate_metadata(Archive(spark, data_dir).routes)
    path = publish_table(spark, "consolidated_routes", data_dir, lambda to: files.write_table(rows, to))
    return files.read_table(spark, path, CONSOLIDATED_ROUTES)


CONSOLIDATE_METADATA_SQL = f"SELECT DISTINCT {', '.join(ROUTE_COLUMNS)} FROM routes"


def plain_trips(routes: DataFrame) -> DataFrame:
    """Point-to-point rows of the trips tables, without matrix rows, source or repeats."""
    return (
        routes.where(is_plain_trip())
        .select("project", "route_id", "route_name", "origin", "destination")
        .distinct()
    )


def plain_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plain_trips(Archive(spark, data_dir).routes)


PLAIN_TRIPS_SQL = """
SELECT DISTINCT project, route_id, route_name, origin, destination FROM routes
WHERE table_name = 'trips' AND matrix_project IS NULL
"""


def matrix_trips(routes: DataFrame) -> DataFrame:
    """Origin-destination matrix rows of the trips tables, without source or repeats."""
    return (
        routes.where((F.col("table_name") == "trips") & F.col("matrix_project").isNotNull())
        .select("matrix_project", "project", "route_id", "route_name", "origin", "destination")
        .distinct()
    )


def matrix_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrix_trips(Archive(spark, data_dir).routes)


MATRIX_TRIPS_SQL = """
SELECT DISTINCT matrix_project, project, route_id, route_name, origin, destination FROM routes
WHERE table_name = 'trips' AND matrix_project IS NOT NULL
"""


def metadata_columns(routes: DataFrame) -> DataFrame:
    """Per route table, the columns that hold at least one value.

    Trips rows with a matrix project form their own group, ``trips_matrix``.
    One aggregate counts the values of every candidate column per group and an
    unpivot turns the counts into rows, so no action runs before the plan is
    complete.
    """
    group = F.when(is_plain_trip() | (F.col("table_name") != "trips"), F.col("table_name")).otherwise(
        F.lit("trips_matrix")
    )
    counts = routes.groupBy(group.alias("table_group")).agg(
        *[F.count(c).alias(c) for c in CANDIDATE_COLUMNS]
    )
    return (
        counts.unpivot("table_group", CANDIDATE_COLUMNS, "column_name", "n")
        .where(F.col("n") > 0)
        .select("table_group", "column_name")
    )


def metadata_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata_columns(Archive(spark, data_dir).routes)


METADATA_COLUMNS_SQL = """
WITH g AS (SELECT CASE WHEN table_name = 'trips' AND matrix_project IS NOT NULL THEN 'trips_matrix'
                       ELSE table_name END AS table_group, * FROM routes),
c AS (SELECT table_group, count(project) AS project, count(matrix_project) AS matrix_project,
             count(route_id) AS route_id, count(route_name) AS route_name, count(origin) AS origin,
             count(destination) AS destination FROM g GROUP BY table_group),
u AS (UNPIVOT c ON project, matrix_project, route_id, route_name, origin, destination
      INTO NAME column_name VALUE n)
SELECT table_group, column_name FROM u WHERE n > 0
"""


def route_name_types(routes: DataFrame) -> DataFrame:
    """Per route table and source, the type a reader would infer for ``route_name``."""
    name = F.trim(F.col("route_name"))
    present = F.col("route_name").isNotNull()
    stats = routes.groupBy("table_name", "source").agg(
        F.count("route_name").alias("n_values"),
        F.count_if(present & ~name.rlike(INTEGER_PATTERN)).alias("_not_int"),
        F.count_if(present & ~name.rlike(DECIMAL_PATTERN)).alias("_not_num"),
    )
    inferred = (
        F.when(F.col("n_values") == 0, F.lit("void"))
        .when(F.col("_not_int") == 0, F.lit("bigint"))
        .when(F.col("_not_num") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return stats.select("table_name", "source", inferred.alias("inferred_type"), "n_values")


def route_name_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_name_types(Archive(spark, data_dir).routes)


ROUTE_NAME_TYPES_SQL = r"""
WITH s AS (SELECT table_name, source, count(route_name) AS n_values,
                  count(*) FILTER (WHERE route_name IS NOT NULL
                                   AND NOT regexp_matches(trim(route_name), '^[+-]?[0-9]+$')) AS not_int,
                  count(*) FILTER (WHERE route_name IS NOT NULL
                                   AND NOT regexp_matches(trim(route_name),
                                                          '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) AS not_num
           FROM routes GROUP BY ALL)
SELECT table_name, source,
       CASE WHEN n_values = 0 THEN 'void' WHEN not_int = 0 THEN 'bigint' WHEN not_num = 0 THEN 'double'
            ELSE 'string' END AS inferred_type, n_values
FROM s
"""


def _metadata_routes(routes: DataFrame) -> DataFrame:
    return routes.where(is_metadata_route()).select("project", "route_id").distinct()


def metadata_coverage(routes: DataFrame) -> DataFrame:
    """Routes per project in the metadata tables; a NULL route id counts as one route."""
    return _metadata_routes(routes).groupBy("project").agg(F.count(F.lit(1)).alias("n_routes"))


def metadata_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata_coverage(Archive(spark, data_dir).routes)


METADATA_COVERAGE_SQL = f"""
WITH r AS (SELECT DISTINCT project, route_id FROM routes WHERE {_METADATA_ROUTE_SQL})
SELECT project, count(*) AS n_routes FROM r GROUP BY project
"""


def projects_with_metadata(obs: DataFrame, routes: DataFrame) -> DataFrame:
    """Each measured project's distinct count and whether the route metadata describes it."""
    counts = distinct_measurements(obs).groupBy("project").agg(F.count(F.lit(1)).alias("n"))
    return flag_membership(counts, _metadata_routes(routes), ["project"], "has_metadata")


def projects_with_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return projects_with_metadata(a.observations, a.routes)


PROJECTS_WITH_METADATA_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
c AS (SELECT project, count(*) AS n FROM m GROUP BY project),
p AS (SELECT DISTINCT project FROM routes WHERE {_METADATA_ROUTE_SQL})
SELECT project, n, EXISTS (SELECT 1 FROM p WHERE p.project IS NOT DISTINCT FROM c.project) AS has_metadata
FROM c
"""


def unmeasured_metadata_projects(obs: DataFrame, routes: DataFrame) -> DataFrame:
    """Metadata projects, with their route counts, that no measurement mentions."""
    measured = obs.groupBy("project").agg(F.count(F.lit(1)).alias("_n")).select("project")
    return anti_join(metadata_coverage(routes), measured, ["project"])


def unmeasured_metadata_projects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return unmeasured_metadata_projects(a.observations, a.routes)


UNMEASURED_METADATA_PROJECTS_SQL = f"""
WITH c AS ({METADATA_COVERAGE_SQL})
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.project IS NOT DISTINCT FROM c.project)
"""


def routes_without_measurements(obs: DataFrame, routes: DataFrame) -> DataFrame:
    """Metadata routes (project, route id) for which no measurement exists."""
    measured = obs.groupBy("project", "route_id").agg(F.count(F.lit(1)).alias("_n"))
    return anti_join(_metadata_routes(routes), measured, ["project", "route_id"])


def routes_without_measurements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return routes_without_measurements(a.observations, a.routes)


ROUTES_WITHOUT_MEASUREMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT project, route_id FROM routes WHERE {_METADATA_ROUTE_SQL})
SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM observations o
  WHERE o.project IS NOT DISTINCT FROM r.project AND o.route_id IS NOT DISTINCT FROM r.route_id)
"""


def orphan_routes(
    obs: DataFrame,
    routes: DataFrame,
    skip_projects: list[str] = ORPHAN_SKIP_PROJECTS,
    skip_sources: list[str] = AGGREGATE_SOURCES,
    keep_null_project: bool = False,
) -> DataFrame:
    """Routes a source measured that the same source's plain trips table does not describe.

    Rows of the skipped projects and of the aggregate sources are dropped
    first, so they never reach the shuffle.  Rows without a project are
    dropped too, unless ``keep_null_project`` is set.
    """
    keys = ["project", "route_id", "source"]
    project_ok = ~F.col("project").isin(skip_projects)
    if keep_null_project:
        project_ok = F.col("project").isNull() | project_ok
    else:
        project_ok = F.col("project").isNotNull() & project_ok
    measured = (
        obs.where(project_ok & ~F.col("source").isin(skip_sources))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys)
    )
    described = routes.where(is_plain_trip()).select(*keys)
    return anti_join(measured, described, keys)


def orphan_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return orphan_routes(a.observations, a.routes)


_SKIPPED_SOURCES_SQL = ", ".join(f"'{s}'" for s in AGGREGATE_SOURCES)
ORPHAN_ROUTES_SQL = f"""
WITH o AS (SELECT DISTINCT project, route_id, source FROM observations)
SELECT * FROM o
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.table_name = 'trips' AND r.matrix_project IS NULL
                    AND r.project IS NOT DISTINCT FROM o.project AND r.route_id IS NOT DISTINCT FROM o.route_id
                    AND r.source IS NOT DISTINCT FROM o.source)
  AND project IS NOT NULL AND project <> 'intercity' AND source NOT IN ({_SKIPPED_SOURCES_SQL})
"""


def route_endpoints(routes: DataFrame) -> DataFrame:
    """Declared origin and destination texts of point-to-point routes, parsed to coordinates."""
    pairs = (
        routes.where(F.col("matrix_project").isNull())
        .select("project", "route_id", "origin", "destination")
        .distinct()
    )
    oy, ox = lat_lon("origin")
    dy, dx = lat_lon("destination")
    return pairs.select(
        "*",
        ox.alias("origin_x"),
        oy.alias("origin_y"),
        dx.alias("destination_x"),
        dy.alias("destination_y"),
    )


def route_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_endpoints(Archive(spark, data_dir).routes)


def parse_piece_sql(text: str, i: int) -> str:
    """DuckDB text of one parsed coordinate piece, for the reference queries."""
    piece = f"trim(split_part({text}, ',', {i}))"
    return (
        f"CASE WHEN {text} IS NOT NULL AND len(string_split({text}, ',')) >= {i} "
        f"AND regexp_matches({piece}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN CAST({piece} AS DOUBLE) END"
    )


ROUTE_ENDPOINTS_SQL = f"""
WITH p AS (SELECT DISTINCT project, route_id, origin, destination FROM routes WHERE matrix_project IS NULL)
SELECT project, route_id, origin, destination,
       {parse_piece_sql('origin', 2)} AS origin_x, {parse_piece_sql('origin', 1)} AS origin_y,
       {parse_piece_sql('destination', 2)} AS destination_x, {parse_piece_sql('destination', 1)} AS destination_y
FROM p
"""


def route_endpoint_conflicts(routes: DataFrame) -> DataFrame:
    """Routes whose declared origin or destination text differs between route rows."""
    stats = routes.where(F.col("matrix_project").isNull()).groupBy("project", "route_id").agg(
        F.count_distinct("origin").alias("n_origins"),
        F.count_distinct("destination").alias("n_destinations"),
        F.count_distinct("source").alias("n_sources"),
    )
    return stats.where((F.col("n_origins") > 1) | (F.col("n_destinations") > 1))


def route_endpoint_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_endpoint_conflicts(Archive(spark, data_dir).routes)


ROUTE_ENDPOINT_CONFLICTS_SQL = """
SELECT project, route_id, count(DISTINCT origin) AS n_origins, count(DISTINCT destination) AS n_destinations,
       count(DISTINCT source) AS n_sources
FROM routes WHERE matrix_project IS NULL GROUP BY ALL
HAVING count(DISTINCT origin) > 1 OR count(DISTINCT destination) > 1
"""

# Blanks trimmed before names are compared case-insensitively.
_EDGE_BLANKS = r"^\s+|\s+$"


def normal_form(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), _EDGE_BLANKS, ""))


def project_name_mismatches(obs: DataFrame, routes: DataFrame) -> DataFrame:
    """Metadata project names that match a measured project only after trimming and lower-casing.

    The normal form is computed on the distinct project names, after the
    aggregation.  The join on it is written null-safe so that the optimizer
    infers no filter on the normal form, which it would push below the
    aggregation and evaluate on every raw row.
    """
    meta = (
        routes.where(F.col("project").isNotNull())
        .groupBy(F.col("project").alias("meta_project"))
        .agg(F.count(F.lit(1)).alias("n_meta_rows"))
        .withColumn("_norm", normal_form("meta_project"))
    )
    measured = (
        obs.where(F.col("project").isNotNull())
        .groupBy(F.col("project").alias("obs_project"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_norm", normal_form("obs_project"))
    )
    return (
        meta.join(measured, meta["_norm"].eqNullSafe(measured["_norm"]))
        .where(F.col("meta_project") != F.col("obs_project"))
        .select("meta_project", "obs_project", "n_meta_rows")
    )


def project_name_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return project_name_mismatches(a.observations, a.routes)


PROJECT_NAME_MISMATCHES_SQL = r"""
WITH m AS (SELECT project AS meta_project, count(*) AS n_meta_rows,
                  lower(regexp_replace(project, '^\s+|\s+$', '', 'g')) AS norm
           FROM routes WHERE project IS NOT NULL GROUP BY project),
o AS (SELECT DISTINCT project AS obs_project, lower(regexp_replace(project, '^\s+|\s+$', '', 'g')) AS norm
      FROM observations WHERE project IS NOT NULL)
SELECT meta_project, obs_project, n_meta_rows FROM m JOIN o USING (norm) WHERE meta_project <> obs_project
"""


def recover_route_metadata(obs: DataFrame, routes: DataFrame) -> DataFrame:
    """Endpoints that any route table or source declares for the routes their own source doesn't describe.

    A description matches if the route id is equal and the project is equal
    after trimming and lower-casing.  One row for each orphan and declared pair
    of texts, with the number of sources that declare it; an orphan that nobody
    describes keeps one row without endpoints.
    """
    described = (
        routes.where(F.col("matrix_project").isNull() & F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy(normal_form("project").alias("_name"), F.col("route_id").alias("_route"), "origin", "destination")
        .agg(F.count_distinct("source").alias("_sources"))
    )
    orphans = orphan_routes(obs, routes).withColumn("_own_name", normal_form("project"))
    same = orphans["_own_name"].eqNullSafe(described["_name"]) & orphans["route_id"].eqNullSafe(described["_route"])
    return orphans.join(described, same, "left").select(
        "project", "route_id", "source", "origin", "destination", F.coalesce("_sources", F.lit(0)).alias("n_sources")
    )


def recover_route_metadata_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return recover_route_metadata(a.observations, a.routes)


RECOVER_ROUTE_METADATA_SQL = rf"""
WITH o AS ({ORPHAN_ROUTES_SQL.replace("WITH o AS", "WITH w AS").replace("SELECT * FROM o", "SELECT * FROM w o")}),
d AS (SELECT lower(regexp_replace(project, '^\s+|\s+$', '', 'g')) AS name, route_id, origin, destination,
             count(DISTINCT source) AS n
      FROM routes WHERE matrix_project IS NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL)
SELECT o.project, o.route_id, o.source, d.origin, d.destination, coalesce(d.n, 0) AS n_sources
FROM o LEFT JOIN d ON d.name = lower(regexp_replace(o.project, '^\s+|\s+$', '', 'g'))
                  AND d.route_id IS NOT DISTINCT FROM o.route_id
"""


def consolidate_exports(spark: SparkSession, root: str, tables: list[str]) -> SourceRead:
    """Merge the route tables that each source exported on its own into one table with the archive's columns.

    Also reports, for each source and table, whether it was read, empty or missing.
    """
    read = read_sources(spark, root, tables)
    types = {f.name: f.dataType for f in ROUTES.fields}
    columns = [(F.col(c) if c in read.rows.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    return SourceRead(read.rows.select(*columns), read.report)
