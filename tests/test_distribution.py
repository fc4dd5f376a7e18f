"""The published archive: fixed places, the data dictionary, and hand-worked routes and lines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from routewise.operators.lines import unshared_length
from routewise.operators.source_sets import source_sets
from routewise.plans import audit, distribution, routes
from routewise.sources.tables import OBSERVATIONS, ROUTES
from tests.reference import as_bag, duckdb_rows

OBS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATIONS.fields)


def observations(spark, rows):
    """Rows of (project, route_id, ts, time_s, length_m, source), made up for the tests."""
    full = [(k, p, r, None, t, m, 1, "OK", s, ts) for k, (p, r, ts, t, m, s) in enumerate(rows)]
    df = spark.createDataFrame(full, OBS.replace("ts timestamp_ntz", "_ts string") + ", at string")
    return df.withColumn("ts", F.col("at").cast("timestamp_ntz")).select(*OBSERVATIONS.names)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_dictionary_counts_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = distribution.data_dictionary_job(spark, data_dir)
    counts = found.select("table_name", "column_name", "n_rows", "n_null", "n_distinct")
    assert as_bag(counts.collect()) == as_bag(duckdb_rows(data_dir, distribution.DATA_DICTIONARY_COUNTS_SQL)[1])


def test_dictionary_orders_values_by_their_kind(spark):
    table = spark.createDataFrame([(9, 9.5, "b", None), (10, -1.0, "B", None), (None, 9.5, "", None)], "n int, x double, t string, e date")
    twice = table.union(table)
    once = {r.column_name: tuple(r)[2:] for r in distribution.describe_columns(table, "made_up").collect()}
    assert once == {
        "n": ("int", 3, 1, 2, "9", "10"), "x": ("double", 3, 0, 2, "-1.0", "9.5"),
        "t": ("string", 3, 0, 3, "", "b"), "e": ("date", 3, 3, 0, None, None),
    }
    for r in distribution.describe_columns(twice, "made_up").collect():
        kind, n_rows, n_null, *rest = once[r.column_name]
        assert tuple(r)[2:] == (kind, 2 * n_rows, 2 * n_null, *rest)
    assert {r.n_rows for r in distribution.describe_columns(table.limit(0), "none").collect()} == {0}


def test_sources_of_measurements_beyond_64(spark):
    rows = [("p", 1, "2020-01-01 00:00:00", 5, 5, f"s{k:03}") for k in range(130)] + [("p", 2, None, 5, 5, "s129"), ("p", 2, None, 5, 5, "s129"), (None, 2, None, 5, 5, "s063")]
    obs = observations(spark, rows)
    sets = {tuple(r.sources): r.n for r in source_sets(obs).collect()}
    assert sets == {tuple(f"s{k:03}" for k in range(130)): 1, ("s129",): 1, ("s063",): 1}
    found = {(r.project, r.source): (r.n, r.n_distinct, r.n_only) for r in audit.project_sources(obs).collect()}
    assert found[("p", "s129")] == (3, 2, 1) and found[(None, "s063")] == (1, 1, 1) and found[("p", "s063")] == (1, 1, 0)


def test_straight_lines_and_shorter_lengths(spark):
    ends = [("t", "p", None, 1, None, "0, 0", "0,1, x", "s"), ("t", "p", None, 1, None, "0,1", "0,0", "s"), ("t", "p", None, 2, None, "91,0", "0,0", "s"), ("t", None, None, None, None, "0,0", "0,0", "s")]
    degree = math.radians(1) * 6_371_000
    rows = [("p", 1, None, 1, m, s) for m, s in ((int(degree), "a"), (int(degree), "b"), (int(degree) + 1, "a"), (5, "a"), (0, "a"))]
    got = routes.route_features(spark.createDataFrame(ends, ROUTES), observations(spark, rows)).collect()
    assert sorted((r.project or "", r.origin_x, round(r.straight_m, 3), r.n, r.n_shorter) for r in got) == [
        ("", 0.0, 0.0, 0, 0), ("p", 0.0, round(degree, 3), 3, 2), ("p", 1.0, round(degree, 3), 3, 2),
    ]


def test_years_are_compared_hour_by_hour(spark):
    # Mondays at 8 and 9 o'clock; 2017 lacks 9 o'clock, and there is no 2018.
    rows = [("p", 1, f"{day} {hour}:00:00", 10, m, "s") for day, hour, m in (
        ("2016-01-04", "08", 100), ("2016-01-04", "09", 500), ("2017-01-02", "08", 150), ("2019-01-07", "08", 900), ("2020-01-06", "08", 450), ("2020-01-06", "09", 450),
    )]
    got = routes.yearly_speed_change(observations(spark, rows + rows[:1])).collect()
    assert sorted((r.year, r.n_hours, round(r.speed_ratio, 9)) for r in got) == [(2017, 1, 1.5), (2020, 1, 0.5)]


def test_retraced_stretches_count_once(spark):
    def lines(*points):
        return spark.createDataFrame([(k, p) for k, p in enumerate(points)], "k int, p array<struct<x:double,y:double>>")

    out_and_back = [(0.0, 0.0), (1000.0, 0.0), (400.0, 0.0), (400.0, 300.0)]
    spur = [(0.0, 0.0), (0.0, 100.0), (0.0, 0.0), (50.0, 0.0)]
    other = [(0.0, 0.0), (100.0, 0.0)]
    got = {r.k: round(r.dist_m, 6) for r in unshared_length(lines(out_and_back, spur), lines(other, other), "k", "p").collect()}
    assert got == {0: 900 + 300, 1: 100}
