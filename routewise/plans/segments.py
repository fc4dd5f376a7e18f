"""The segment layer: building it from links and metadata, and checking its geometry.

Link lines arrive as WKT text.  Lines are parsed with Spark's array
functions into ``array<struct<x, y>>``; checks that need every vertex
explode the arrays, and lengths use higher-order functions over the array,
so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.geometry import (
    geometry_problem,
    linestring_points,
    planar_length,
    to_israeli_grid,
)
from routewise.functions.scalars import (
    DIRECTION_OFFSET,
    direction_of,
    lat_lon,
    parse_int_truncating,
    segment_of,
)
from routewise.operators.lines import unshared_length
from routewise.plans.common import publish_table
from routewise.sources import files
from routewise.sources.tables import MANUAL, Archive

INTERCITY = "intercity"

# Checks of a line's endpoints against the declared ones, in this order:
# start x, start y, end x, end y.
ENDPOINT_TESTS = ["tst1", "tst2", "tst3", "tst4"]

# Distance within which a point of one line lies on another, in metres.
SHARED_TOLERANCE_M = 1e-6

SEGMENT_COLUMNS = [
    "segment_id",
    "direction",
    "road",
    "length_km",
    "description",
    "from_name",
    "to_name",
    "origin_x",
    "origin_y",
    "destination_x",
    "destination_y",
    "wkt",
]


def _declared_endpoints(routes: DataFrame, project: str = INTERCITY) -> DataFrame:
    """Distinct declared (origin, destination) texts of the project's point-to-point routes."""
    return (
        routes.where((F.col("project") == project) & F.col("matrix_project").isNull())
        .select(F.col("route_id").alias("link_id"), "origin", "destination")
        .distinct()
    )


def build_segments(links: DataFrame, routes: DataFrame, manual: DataFrame) -> DataFrame:
    """Each link line with its declared endpoints, road number and hand-kept descriptions.

    Both sides of each join are reduced to distinct rows first, so repeated
    metadata cannot multiply links.
    """
    ends = _declared_endpoints(routes)
    attrs = manual.distinct()
    joined = (
        links.withColumns(
            {"segment_id": segment_of("link_id"), "direction": direction_of("link_id")}
        )
        .join(ends, "link_id", "left")
        .join(attrs, "segment_id", "left")
    )
    oy, ox = lat_lon("origin")
    dy, dx = lat_lon("destination")
    return joined.select(
        "segment_id",
        "direction",
        parse_int_truncating("road").alias("road"),
        "length_km",
        "description",
        "from_name",
        "to_name",
        ox.alias("origin_x"),
        oy.alias("origin_y"),
        dx.alias("destination_x"),
        dy.alias("destination_y"),
        "wkt",
    )


# Encoding of the hand-kept attribute file, which is edited on Hebrew Windows.
MANUAL_ENCODING = "cp1255"


def read_manual_file(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept segment attributes as typed, from their CSV file; blanks around texts and empty texts are dropped."""
    rows = files.read_csv_in(spark, path, MANUAL, MANUAL_ENCODING)
    texts = [f.name for f in MANUAL.fields if f.name != "segment_id"]
    return rows.withColumns({c: F.nullif(F.nullif(F.trim(c), F.lit("")), F.lit(files.CSV_NULL)) for c in texts})


def load_manual_attributes(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept segment attributes with the road as a number, one row for each row of the file."""
    return read_manual_file(spark, path).withColumn("road", parse_int_truncating("road"))


def build_segments_job(spark: SparkSession, data_dir: str, manual_file: str | None = None) -> DataFrame:
    """Build the layer; its direction 1 replaces the published layer, as UTF-8 CSV with WKT.

    The hand-kept attributes come from ``manual_file``, or from the archive's table without it.
    """
    a = Archive(spark, data_dir)
    layer = build_segments(a.links, a.routes, read_manual_file(spark, manual_file) if manual_file else a.manual)
    one_way = layer.where(F.col("direction") == 1)
    publish_table(spark, "segment_layer", data_dir, lambda to: files.write_csv(one_way, to))
    return layer


def _pieces_sql(text: str, i: int) -> str:
    piece = f"trim(split_part({text}, ',', {i}))"
    return (
        f"CASE WHEN {text} IS NOT NULL AND len(string_split({text}, ',')) >= {i} "
        f"AND regexp_matches({piece}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST({piece} AS DOUBLE) END"
    )


BUILD_SEGMENTS_SQL = f"""
WITH e AS (SELECT DISTINCT route_id AS link_id, origin, destination FROM routes
           WHERE project = 'intercity' AND matrix_project IS NULL),
a AS (SELECT DISTINCT * FROM manual),
l AS (SELECT *, CASE WHEN link_id > 200 THEN link_id - 200 ELSE link_id END AS segment_id,
             CAST(CASE WHEN link_id > 200 THEN 2 ELSE 1 END AS INTEGER) AS direction FROM links)
SELECT l.segment_id, l.direction,
       CASE WHEN regexp_matches(trim(a.road), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN TRY_CAST(trunc(CAST(trim(a.road) AS DOUBLE)) AS INTEGER) END AS road,
       l.length_km, a.description, a.from_name, a.to_name,
       {_pieces_sql('e.origin', 2)} AS origin_x, {_pieces_sql('e.origin', 1)} AS origin_y,
       {_pieces_sql('e.destination', 2)} AS destination_x, {_pieces_sql('e.destination', 1)} AS destination_y,
       l.wkt
FROM l LEFT JOIN e USING (link_id) LEFT JOIN a USING (segment_id)
"""


def layer_validation(links: DataFrame) -> DataFrame:
    """Links whose geometry is missing, multi-part or malformed, with the reason."""
    return (
        links.select("link_id", "layer", geometry_problem("wkt").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def layer_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_validation(Archive(spark, data_dir).links)


def valid_lines(links: DataFrame) -> DataFrame:
    """Links with a valid LINESTRING, with their vertices as ``points``."""
    return links.withColumn("points", linestring_points("wkt")).where(F.col("points").isNotNull())


def link_vertices(links: DataFrame) -> DataFrame:
    """Every vertex of every valid link line, numbered from 1 in the order written."""
    return valid_lines(links).select("link_id", F.posexplode("points").alias("p", "v")).select(
        "link_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("v.x").alias("x"), F.col("v.y").alias("y")
    )


def link_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_vertices(Archive(spark, data_dir).links)


def layer_extent(links: DataFrame) -> DataFrame:
    """Bounding box of each layer over all vertices of its valid lines, in degrees.

    Each line contributes its own array minima and maxima, so the aggregate
    sees one row per line rather than one per vertex.
    """
    lines = valid_lines(links).select(
        "layer",
        F.array_min(F.col("points.x")).alias("x0"),
        F.array_min(F.col("points.y")).alias("y0"),
        F.array_max(F.col("points.x")).alias("x1"),
        F.array_max(F.col("points.y")).alias("y1"),
    )
    return lines.groupBy("layer").agg(
        F.min("x0").alias("min_x"),
        F.min("y0").alias("min_y"),
        F.max("x1").alias("max_x"),
        F.max("y1").alias("max_y"),
    )


def layer_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_extent(Archive(spark, data_dir).links)


def link_lengths(links: DataFrame) -> DataFrame:
    """Drawn length in metres on the Israeli grid of each valid link, against its nominal length."""
    lines = valid_lines(links).select(
        "link_id",
        planar_length(to_israeli_grid("points")).alias("drawn_m"),
        (F.lit(1000.0) * F.col("length_km")).alias("nominal_m"),
    )
    return lines.withColumn("ratio", F.try_divide(F.col("drawn_m"), F.col("nominal_m")))


def link_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_lengths(Archive(spark, data_dir).links)


def _endpoint_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Four signed differences per row: line start and end against declared endpoints."""
    pts = F.col("points")
    start, end = F.get(pts, 0), F.element_at(pts, -1)
    diffs = df.select(
        *keys,
        (start["x"] - F.col("origin_x")).alias("tst1"),
        (start["y"] - F.col("origin_y")).alias("tst2"),
        (end["x"] - F.col("destination_x")).alias("tst3"),
        (end["y"] - F.col("destination_y")).alias("tst4"),
    )
    return diffs.unpivot(keys, ENDPOINT_TESTS, "tst", "delta")


def check_endpoints(segment_layer: DataFrame) -> DataFrame:
    """Each published segment line against its declared endpoints, four rows per segment."""
    layer = segment_layer.withColumn("points", linestring_points("wkt"))
    return _endpoint_rows(layer, ["segment_id"])


def check_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_endpoints(Archive(spark, data_dir).segment_layer)


def check_link_endpoints(links: DataFrame, routes: DataFrame) -> DataFrame:
    """Every link line against each distinct pair of endpoints declared for its route."""
    ends = _declared_endpoints(routes)
    oy, ox = lat_lon("origin")
    dy, dx = lat_lon("destination")
    joined = (
        links.withColumn("points", linestring_points("wkt"))
        .join(ends, "link_id")
        .withColumns({"origin_x": ox, "origin_y": oy, "destination_x": dx, "destination_y": dy})
    )
    return _endpoint_rows(joined, ["link_id", "origin", "destination"])


def check_link_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return check_link_endpoints(a.links, a.routes)


def endpoint_axis_order(layer: DataFrame) -> DataFrame:
    """Whether each segment's declared endpoints fit its line as written, or with x and y exchanged.

    ``gap`` and ``gap_swapped`` are the greatest differences in degrees between
    the line's ends and the declared ones, read either way.  The smaller one
    decides ``axis_order``: ``xy``, ``yx``, or ``either`` if they are equal.
    """
    start, end = F.get("points", 0), F.element_at("points", -1)
    declared = ["origin_x", "origin_y", "destination_x", "destination_y"]

    def gap(*line: F.Column) -> F.Column:
        known = F.col("points").isNotNull()
        for c in declared:
            known &= F.col(c).isNotNull()
        return F.when(known, F.greatest(*[F.abs(a - F.col(b)) for a, b in zip(line, declared)]))

    gaps = layer.withColumn("points", linestring_points("wkt")).select(
        "segment_id",
        gap(start["x"], start["y"], end["x"], end["y"]).alias("gap"),
        gap(start["y"], start["x"], end["y"], end["x"]).alias("gap_swapped"),
    )
    order = (
        F.when(F.col("gap") < F.col("gap_swapped"), "xy")
        .when(F.col("gap") > F.col("gap_swapped"), "yx")
        .when(F.col("gap") == F.col("gap_swapped"), "either")
    )
    return gaps.withColumn("axis_order", order)


def endpoint_axis_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_axis_order(Archive(spark, data_dir).segment_layer)


def direction_asymmetry(
    links: DataFrame, offset: int = DIRECTION_OFFSET, tol: float = SHARED_TOLERANCE_M
) -> DataFrame:
    """Metres of each direction-1 line that its direction-2 line does not share.

    Both lines are projected to the Israeli grid; link ``s`` is compared with
    link ``s + offset`` and pairs where either line is invalid are absent.
    """
    lines = valid_lines(links).select("link_id", to_israeli_grid("points").alias("grid"))
    d1 = lines.where(F.col("link_id") <= offset).select(F.col("link_id").alias("pair"), "grid")
    d2 = lines.where(F.col("link_id") > offset).select(
        (F.col("link_id") - offset).alias("pair"), "grid"
    )
    both = d1.join(d2.select("pair"), "pair", "left_semi")
    other = d2.join(d1.select("pair"), "pair", "left_semi")
    return unshared_length(both, other, "pair", "grid", tol=tol).select(
        F.col("pair").alias("link_id"), "dist_m"
    )


def direction_asymmetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return direction_asymmetry(Archive(spark, data_dir).links)


# Reference SQL of the layer checks.  A valid line is 'LINESTRING (' + at least
# two 'x y' pieces + ')'; its vertices are the pieces in the order written.
_NUM_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_LINES_SQL = f"""
lp AS (SELECT *, string_split(substr(wkt, 13, length(wkt) - 13), ',') AS pieces FROM links),
lv AS (SELECT *, coalesce(starts_with(wkt, 'LINESTRING (') AND ends_with(wkt, ')') AND len(pieces) >= 2
                          AND list_bool_and(list_transform(pieces,
                                lambda p: regexp_matches(p, '^ *{_NUM_SQL} +{_NUM_SQL} *$'))), false) AS valid
       FROM lp),
vx AS (SELECT link_id, layer, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS pos,
              unnest(pieces) AS piece FROM lv WHERE valid),
pt AS (SELECT link_id, layer, pos,
              CAST(string_split_regex(trim(piece), ' +')[1] AS DOUBLE) AS x,
              CAST(string_split_regex(trim(piece), ' +')[2] AS DOUBLE) AS y FROM vx)
"""

LAYER_VALIDATION_SQL = f"""
WITH {_LINES_SQL}
SELECT link_id, layer, CASE WHEN wkt IS NULL THEN 'null' WHEN starts_with(wkt, 'MULTILINESTRING') THEN 'multipart'
                            ELSE 'malformed' END AS reason
FROM lv WHERE NOT valid
"""

LINK_VERTICES_SQL = f"WITH {_LINES_SQL} SELECT link_id, pos, x, y FROM pt"

LAYER_EXTENT_SQL = f"""
WITH {_LINES_SQL}
SELECT layer, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y FROM pt GROUP BY layer
"""

def _long_sql(keys: str) -> str:
    return " UNION ALL ".join(f"SELECT {keys}, '{t}' AS tst, {t} AS delta FROM d" for t in ENDPOINT_TESTS)


_ENDS_SQL = """
se AS (SELECT link_id, (SELECT x FROM pt WHERE pt.link_id = l.link_id AND pos = 1) AS sx,
              (SELECT y FROM pt WHERE pt.link_id = l.link_id AND pos = 1) AS sy,
              (SELECT x FROM pt WHERE pt.link_id = l.link_id ORDER BY pos DESC LIMIT 1) AS ex,
              (SELECT y FROM pt WHERE pt.link_id = l.link_id ORDER BY pos DESC LIMIT 1) AS ey
       FROM lv l)
"""

CHECK_LINK_ENDPOINTS_SQL = f"""
WITH {_LINES_SQL}, {_ENDS_SQL},
e AS (SELECT DISTINCT route_id AS link_id, origin, destination FROM routes
      WHERE project = 'intercity' AND matrix_project IS NULL),
d AS (SELECT e.link_id, e.origin, e.destination,
             se.sx - ({_pieces_sql('e.origin', 2)}) AS tst1, se.sy - ({_pieces_sql('e.origin', 1)}) AS tst2,
             se.ex - ({_pieces_sql('e.destination', 2)}) AS tst3,
             se.ey - ({_pieces_sql('e.destination', 1)}) AS tst4
      FROM e JOIN se USING (link_id))
{_long_sql("link_id, origin, destination")}
"""

CHECK_ENDPOINTS_SQL = f"""
WITH links AS (SELECT segment_id AS link_id, wkt, origin_x, origin_y, destination_x, destination_y,
                      'layer' AS layer FROM segment_layer),
{_LINES_SQL}, {_ENDS_SQL},
d AS (SELECT s.segment_id, se.sx - s.origin_x AS tst1, se.sy - s.origin_y AS tst2,
             se.ex - s.destination_x AS tst3, se.ey - s.destination_y AS tst4
      FROM segment_layer s JOIN se ON se.link_id = s.segment_id)
{_long_sql("segment_id")}
"""

ENDPOINT_AXIS_ORDER_SQL = f"""
WITH links AS (SELECT segment_id AS link_id, wkt, 'layer' AS layer FROM segment_layer), {_LINES_SQL}, {_ENDS_SQL},
g AS (SELECT s.segment_id,
             CASE WHEN se.sx + s.origin_x + s.origin_y + s.destination_x + s.destination_y IS NOT NULL THEN
               greatest(abs(sx - origin_x), abs(sy - origin_y), abs(ex - destination_x), abs(ey - destination_y)) END AS gap,
             CASE WHEN se.sx + s.origin_x + s.origin_y + s.destination_x + s.destination_y IS NOT NULL THEN
               greatest(abs(sy - origin_x), abs(sx - origin_y), abs(ey - destination_x), abs(ex - destination_y)) END AS gap_swapped
      FROM segment_layer s LEFT JOIN se ON se.link_id = s.segment_id)
SELECT *, CASE WHEN gap < gap_swapped THEN 'xy' WHEN gap > gap_swapped THEN 'yx' WHEN gap = gap_swapped THEN 'either' END AS axis_order
FROM g
"""
