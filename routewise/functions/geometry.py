"""Geometry as Column expressions: WKT line parsing and projection to the Israeli grid.

A line is an ``array<struct<x: double, y: double>>`` with x the longitude (or
easting) and y the latitude (or northing).  Everything is built from Spark's
array and higher-order functions, so it runs in the JVM on whole layers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from routewise.functions.scalars import col

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# One vertex of a WKT line: two decimal numbers separated by blanks, blanks around allowed.
VERTEX_PATTERN = rf"^ *{_NUM} +{_NUM} *$"
LINESTRING_PREFIX = "LINESTRING ("
MULTILINESTRING_PREFIX = "MULTILINESTRING"


def _inner_pieces(wkt: Column) -> Column:
    inner = F.substring(wkt, len(LINESTRING_PREFIX) + 1, F.length(wkt) - len(LINESTRING_PREFIX) - 1)
    return F.split(inner, ",")


def is_valid_linestring(wkt: str | Column) -> Column:
    """True for ``LINESTRING (`` + at least two ``x y`` vertices + ``)``.

    The vertex list is checked piece by piece with ``forall`` rather than one
    regular expression over the whole text, so very long lines cannot exhaust
    the regex engine's stack.  NULL gives false.
    """
    w = col(wkt)
    pieces = _inner_pieces(w)
    ok = (
        w.startswith(LINESTRING_PREFIX)
        & w.endswith(")")
        & (F.size(pieces) >= 2)
        & F.forall(pieces, lambda p: p.rlike(VERTEX_PATTERN))
    )
    return F.coalesce(ok, F.lit(False))


def geometry_problem(wkt: str | Column) -> Column:
    """Why a link geometry cannot be used: 'null', 'multipart', 'malformed', or NULL if valid."""
    w = col(wkt)
    return (
        F.when(w.isNull(), F.lit("null"))
        .when(w.startswith(MULTILINESTRING_PREFIX), F.lit("multipart"))
        .when(~is_valid_linestring(w), F.lit("malformed"))
    )


def linestring_points(wkt: str | Column) -> Column:
    """Vertices of a valid WKT LINESTRING in the order written; NULL for anything else."""
    w = col(wkt)

    def vertex(p: Column) -> Column:
        xy = F.split(F.trim(p), " +")
        return F.struct(xy[0].cast("double").alias("x"), xy[1].cast("double").alias("y"))

    return F.when(is_valid_linestring(w), F.transform(_inner_pieces(w), vertex))


# Israeli Transverse Mercator grid (EPSG:2039): GRS80 ellipsoid, origin
# 31°44'03.817" N 35°12'16.261" E, scale 1.0000067, false easting 219529.584 m,
# false northing 626907.390 m.  The datum shift to the local datum moves points
# by tens of metres but barely changes lengths, so it is not applied.
ITM_A = 6378137.0
ITM_INVERSE_FLATTENING = 298.257222101
ITM_LAT0_DEG = 31.0 + 44.0 / 60.0 + 3.817 / 3600.0
ITM_LON0_DEG = 35.0 + 12.0 / 60.0 + 16.261 / 3600.0
ITM_K0 = 1.0000067
ITM_FALSE_EASTING = 219529.584
ITM_FALSE_NORTHING = 626907.390


def _meridian_arc_coefficients(e2: float) -> tuple[float, float, float, float]:
    e4, e6 = e2 * e2, e2 * e2 * e2
    return (
        1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256,
        3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024,
        15 * e4 / 256 + 45 * e6 / 1024,
        35 * e6 / 3072,
    )


def transverse_mercator(
    lon_deg: Column,
    lat_deg: Column,
    *,
    a: float = ITM_A,
    inverse_flattening: float = ITM_INVERSE_FLATTENING,
    lat0_deg: float = ITM_LAT0_DEG,
    lon0_deg: float = ITM_LON0_DEG,
    k0: float = ITM_K0,
    false_easting: float = ITM_FALSE_EASTING,
    false_northing: float = ITM_FALSE_NORTHING,
) -> Column:
    """Forward transverse Mercator on an ellipsoid, as a struct (x easting, y northing).

    The series of Snyder, *Map Projections: A Working Manual* (USGS 1987),
    equations 8-9 to 8-10 with the meridian arc of 3-21; accurate to well under
    a millimetre within a few degrees of the central meridian.
    """
    f = 1.0 / inverse_flattening
    e2 = 2 * f - f * f
    ep2 = e2 / (1 - e2)
    c0, c2, c4, c6 = _meridian_arc_coefficients(e2)

    def arc(phi: Column | float) -> Column | float:
        if isinstance(phi, float):
            return a * (c0 * phi - c2 * math.sin(2 * phi) + c4 * math.sin(4 * phi) - c6 * math.sin(6 * phi))
        return a * (c0 * phi - c2 * F.sin(2 * phi) + c4 * F.sin(4 * phi) - c6 * F.sin(6 * phi))

    m0 = arc(math.radians(lat0_deg))
    phi = F.radians(lat_deg)
    lam = F.radians(lon_deg) - math.radians(lon0_deg)
    sin_phi, cos_phi, tan_phi = F.sin(phi), F.cos(phi), F.tan(phi)
    n = a / F.sqrt(1 - e2 * sin_phi * sin_phi)
    t = tan_phi * tan_phi
    c = ep2 * cos_phi * cos_phi
    aa = lam * cos_phi
    x = k0 * n * (
        aa
        + (1 - t + c) * F.pow(aa, 3) / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * F.pow(aa, 5) / 120
    )
    y = k0 * (
        arc(phi)
        - m0
        + n
        * tan_phi
        * (
            aa * aa / 2
            + (5 - t + 9 * c + 4 * c * c) * F.pow(aa, 4) / 24
            + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * F.pow(aa, 6) / 720
        )
    )
    return F.struct((x + false_easting).alias("x"), (y + false_northing).alias("y"))


def to_israeli_grid(points: str | Column) -> Column:
    """Project every vertex of a WGS 84 line to the Israeli grid, in metres."""
    return F.transform(col(points), lambda p: transverse_mercator(p["x"], p["y"]))


def planar_length(points: str | Column) -> Column:
    """Sum of straight distances between consecutive vertices of a projected line."""
    p = col(points)
    n = F.size(p)
    steps = F.zip_with(
        F.slice(p, 1, n - 1),
        F.slice(p, 2, n - 1),
        lambda u, v: F.hypot(v["x"] - u["x"], v["y"] - u["y"]),
    )
    return F.aggregate(steps, F.lit(0.0), lambda acc, d: acc + d)


# Mean radius of the earth in metres, for distances on a sphere.
EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(x0: str | Column, y0: str | Column, x1: str | Column, y1: str | Column) -> Column:
    """Metres between two points given in degrees, along the surface of a sphere.

    Exchanging the points gives exactly the same number.
    """
    lon = F.sin(F.radians(col(x1) - col(x0)) / 2)
    lat = F.sin(F.radians(col(y1) - col(y0)) / 2)
    h = lat * lat + F.cos(F.radians(col(y0))) * F.cos(F.radians(col(y1))) * lon * lon
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
