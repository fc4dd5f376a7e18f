"""WKT parsing and validation, endpoint checks, projection, lengths and line differences."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from routewise.functions.geometry import (
    ITM_FALSE_EASTING,
    ITM_FALSE_NORTHING,
    ITM_LAT0_DEG,
    ITM_LON0_DEG,
    linestring_points,
    transverse_mercator,
)
from routewise.operators.lines import unshared_length
from routewise.plans import segments
from routewise.sources.tables import LINKS, SEGMENT_LAYER


# Link lines and layers in this file are made up for the test, unless read from the test tables.


def links_df(spark, rows):
    return spark.createDataFrame(rows, LINKS)


def test_validation_reasons(spark):
    rows = [
        (1, 1.0, "LINESTRING (34.5 31.2, 34.6 31.3)", "dir1"),
        (2, 1.0, None, "dir1"),
        (3, 1.0, "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))", "dir1"),
        (4, 1.0, "LINESTRING (34.5 31.2)", "dir1"),
        (5, 1.0, "LINESTRING (34.5 31.2, abc 31.3)", "dir2"),
        (6, 1.0, "LINESTRING ( 34.5  31.2 ,34.6 31.3 )", "dir2"),
        (7, 1.0, "LINESTRING (34.5 31.2, 34.6 31.3", "dir2"),
        (8, 1.0, "POINT (34.5 31.2)", "dir2"),
        (9, 1.0, "LINESTRING (-1 .5, 2. -3)", "dir2"),
    ]
    got = {r.link_id: r.reason for r in segments.layer_validation(links_df(spark, rows)).collect()}
    assert got == {2: "null", 3: "multipart", 4: "malformed", 5: "malformed", 7: "malformed", 8: "malformed"}


def test_vertices_in_written_order(spark):
    rows = [(1, 1.0, "LINESTRING (3 4, 1 2, 1 2, -5 6.5)", "dir1"), (2, 1.0, None, "dir1")]
    got = [tuple(r) for r in segments.link_vertices(links_df(spark, rows)).orderBy("pos").collect()]
    assert got == [(1, 1, 3.0, 4.0), (1, 2, 1.0, 2.0), (1, 3, 1.0, 2.0), (1, 4, -5.0, 6.5)]


def test_extent_per_layer(spark):
    rows = [
        (1, 1.0, "LINESTRING (3 4, 1 2)", "dir1"),
        (2, 1.0, "LINESTRING (0 9, 1 1)", "dir1"),
        (3, 1.0, "MULTILINESTRING ((100 100, 200 200))", "dir1"),
        (201, 1.0, "LINESTRING (5 5, 6 7)", "dir2"),
    ]
    got = {r.layer: tuple(r)[1:] for r in segments.layer_extent(links_df(spark, rows)).collect()}
    assert got == {"dir1": (0.0, 1.0, 3.0, 9.0), "dir2": (5.0, 5.0, 6.0, 7.0)}


def test_endpoint_check_finds_a_displaced_origin(spark):
    layer = spark.createDataFrame(
        [
            (1, 4, 1.0, "d", "a", "b", 34.25, 32.0, 35.0, 33.0, "LINESTRING (34 32, 35 33)"),
            (2, 4, 1.0, "d", "a", "b", 34.0, 32.0, 35.0, 33.0, "junk"),
        ],
        SEGMENT_LAYER,
    )
    got = {(r.segment_id, r.tst): r.delta for r in segments.check_endpoints(layer).collect()}
    assert got == {
        (1, "tst1"): -0.25,
        (1, "tst2"): 0.0,
        (1, "tst3"): 0.0,
        (1, "tst4"): 0.0,
        (2, "tst1"): None,
        (2, "tst2"): None,
        (2, "tst3"): None,
        (2, "tst4"): None,
    }


def test_projection_origin_maps_to_false_origin(spark):
    df = spark.createDataFrame([(ITM_LON0_DEG, ITM_LAT0_DEG)], "x double, y double")
    p = df.select(transverse_mercator(F.col("x"), F.col("y")).alias("p")).first().p
    assert abs(p.x - ITM_FALSE_EASTING) < 1e-6
    assert abs(p.y - ITM_FALSE_NORTHING) < 1e-6


def _local_metres(lon0, lat0, lon1, lat1):
    """Short-distance length on the GRS80 ellipsoid from its local radii of curvature."""
    a, f = 6378137.0, 1 / 298.257222101
    e2 = 2 * f - f * f
    phi = math.radians((lat0 + lat1) / 2)
    w = math.sqrt(1 - e2 * math.sin(phi) ** 2)
    m = a * (1 - e2) / w**3
    n = a / w
    dy = m * math.radians(lat1 - lat0)
    dx = n * math.cos(phi) * math.radians(lon1 - lon0)
    return math.hypot(dx, dy)


def test_projected_lengths_match_the_ellipsoid(spark):
    rnd = random.Random(7)
    rows = []
    expected = {}
    for i in range(1, 30):
        lon, lat = rnd.uniform(34.3, 35.8), rnd.uniform(29.6, 33.2)
        pts = [(lon, lat)]
        for _ in range(rnd.randint(1, 6)):
            lon += rnd.uniform(-0.01, 0.01)
            lat += rnd.uniform(-0.01, 0.01)
            pts.append((lon, lat))
        wkt = "LINESTRING (" + ", ".join(f"{x!r} {y!r}" for x, y in pts) + ")"
        rows.append((i, 1.0, wkt, "dir1"))
        expected[i] = sum(_local_metres(*pts[k], *pts[k + 1]) for k in range(len(pts) - 1))
    got = {r.link_id: r.drawn_m for r in segments.link_lengths(links_df(spark, rows)).collect()}
    for i, want in expected.items():
        assert abs(got[i] - want) / want < 1e-3, (i, got[i], want)


def lines_df(spark, lines: dict[int, list[tuple[float, float]]]):
    rows = [(k, [{"x": float(x), "y": float(y)} for x, y in pts]) for k, pts in lines.items()]
    return spark.createDataFrame(rows, "pair bigint, grid array<struct<x: double, y: double>>")


def test_line_difference_hand_cases(spark):
    a = {1: [(0, 0), (10, 0)], 2: [(0, 0), (10, 0)], 3: [(0, 0), (10, 0)], 4: [(0, 0), (4, 0), (10, 0)]}
    b = {1: [(10, 0), (0, 0)], 2: [(2, 0), (5, 0)], 3: [(5, -1), (5, 1)], 4: [(10, 0), (6, 0), (6, 3), (1, 0)]}
    got = {
        r.pair: r.dist_m
        for r in unshared_length(lines_df(spark, a), lines_df(spark, b), "pair", "grid", cell=3.0).collect()
    }
    assert got[1] == 0.0
    assert abs(got[2] - 7.0) < 1e-9
    assert abs(got[3] - 10.0) < 1e-9
    assert abs(got[4] - 6.0) < 1e-9


def brute_force_unshared(a: list, b: list, tol: float = 1e-6) -> float:
    """Every edge of A against every edge of B, with no grid."""
    total = 0.0
    for (x0, y0), (x1, y1) in zip(a, a[1:]):
        length = math.hypot(x1 - x0, y1 - y0)
        if length == 0:
            continue
        ux, uy = (x1 - x0) / length, (y1 - y0) / length
        spans = []
        for (p0, q0), (p1, q1) in zip(b, b[1:]):
            d0 = abs((p0 - x0) * uy - (q0 - y0) * ux)
            d1 = abs((p1 - x0) * uy - (q1 - y0) * ux)
            if d0 <= tol and d1 <= tol:
                t0 = (p0 - x0) * ux + (q0 - y0) * uy
                t1 = (p1 - x0) * ux + (q1 - y0) * uy
                lo, hi = max(0.0, min(t0, t1)), min(length, max(t0, t1))
                if hi > lo:
                    spans.append((lo, hi))
        covered, reach_lo, reach_hi = 0.0, None, None
        for lo, hi in sorted(spans):
            if reach_hi is None or lo > reach_hi:
                if reach_hi is not None:
                    covered += reach_hi - reach_lo
                reach_lo, reach_hi = lo, hi
            else:
                reach_hi = max(reach_hi, hi)
        if reach_hi is not None:
            covered += reach_hi - reach_lo
        total += max(0.0, length - covered)
    return total


def test_line_difference_matches_brute_force(spark):
    rnd = random.Random(11)
    a, b = {}, {}
    for k in range(1, 40):
        pts = [(rnd.randint(0, 20) * 50.0, rnd.randint(0, 20) * 50.0)]
        for _ in range(rnd.randint(1, 12)):
            x, y = pts[-1]
            pts.append((x + rnd.choice([-100.0, 0.0, 100.0, 250.0]), y + rnd.choice([-100.0, 0.0, 100.0])))
        a[k] = pts
        back = list(reversed(pts))
        if rnd.random() < 0.5 and len(back) > 2:
            i = rnd.randrange(1, len(back) - 1)
            back.insert(i, (back[i][0] + 37.0, back[i][1] - 12.0))
        if rnd.random() < 0.3:
            back = back[: max(2, len(back) // 2)]
        b[k] = back
    got = {
        r.pair: r.dist_m
        for r in unshared_length(lines_df(spark, a), lines_df(spark, b), "pair", "grid", cell=120.0).collect()
    }
    for k in a:
        want = brute_force_unshared(a[k], b[k])
        assert abs(got[k] - want) <= 1e-6 * max(1.0, want), (k, got[k], want)


def test_identical_retrace_shares_everything(spark, small_dir):
    from routewise.sources.tables import Archive

    links = Archive(spark, small_dir).links
    d1 = links.where("link_id <= 200").select("link_id", "length_km", "wkt", "layer")
    mirrored = d1.select(
        (F.col("link_id") + 200).alias("link_id"),
        "length_km",
        F.concat(
            F.lit("LINESTRING ("),
            F.array_join(
                F.reverse(F.split(F.regexp_extract("wkt", r"^LINESTRING \((.*)\)$", 1), ", ")), ", "
            ),
            F.lit(")"),
        ).alias("wkt"),
        F.lit("dir2").alias("layer"),
    )
    result = segments.direction_asymmetry(d1.unionByName(mirrored)).collect()
    assert result
    assert all(r.dist_m <= 0.01 for r in result)


def test_points_of_invalid_line_are_null(spark):
    df = spark.createDataFrame([("LINESTRING (1 2, 3 4)",), ("LINESTRING EMPTY",)], "w string")
    got = [r[0] for r in df.select(linestring_points("w")).collect()]
    assert [(p.x, p.y) for p in got[0]] == [(1.0, 2.0), (3.0, 4.0)]
    assert got[1] is None


def test_direction_asymmetry_matches_brute_force_on_the_links(spark, small_dir):
    from routewise.functions.geometry import to_israeli_grid
    from routewise.sources.tables import Archive

    links = Archive(spark, small_dir).links
    grid = {
        r.link_id: [(p.x, p.y) for p in r.g]
        for r in segments.valid_lines(links).select("link_id", to_israeli_grid("points").alias("g")).collect()
    }
    got = {r.link_id: r.dist_m for r in segments.direction_asymmetry(links).collect()}
    want = {s: brute_force_unshared(grid[s], grid[s + 200]) for s in grid if s <= 200 and s + 200 in grid}
    assert set(got) == set(want)
    assert any(v > 0 for v in want.values()) and any(v == 0 for v in want.values())
    for s, w in want.items():
        assert abs(got[s] - w) <= max(1e-3 * w, 0.01), (s, got[s], w)
