"""Distinct measurements, null-safe joins, ranking and the audits built on them."""

from __future__ import annotations

import datetime as dt

from routewise.operators.relational import anti_join, distinct_measurements, rank_by_count, semi_join
from routewise.plans import audit, metadata
from routewise.sources.tables import OBSERVATIONS

# Every observation, route and catalog row in this file is made up for the test.
T0 = dt.datetime(2016, 5, 1, 8, 0)


def obs_rows(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS)


def test_copies_in_other_sources_are_one_measurement(spark):
    rows = [
        (1, None, 3, T0, 100, 2000, 1, "OK", "a"),
        (7, None, 3, T0, 100, 2000, 1, "OK", "a_Backup"),
        (1, None, 3, T0, 100, 2000, 1, "OK", "a"),
        (2, None, 3, T0, 100, 2000, 2, "OK", "a"),
        (3, "p ", 3, T0, None, None, None, "ZERO_RESULTS", "b"),
        (4, "p", 3, T0, None, None, None, "ZERO_RESULTS", "b"),
    ]
    obs = obs_rows(spark, rows)
    assert distinct_measurements(obs).count() == 4
    twice = obs.unionByName(obs)
    assert distinct_measurements(twice).count() == 4
    summary = audit.dedup_summary(obs).first()
    assert tuple(summary) == (6, 4, 2)


def test_null_safe_semi_and_anti(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), (None,)], "k string")
    assert {r.k for r in semi_join(left, right, ["k"]).collect()} == {"a", None}
    assert [r.k for r in anti_join(left, right, ["k"]).collect()] == ["b"]


def test_semi_and_anti_partition_the_input(spark, small_dir):
    from routewise.sources.tables import Archive

    a = Archive(spark, small_dir)
    left = a.observations.select("project", "route_id")
    right = a.routes.select("project", "route_id")
    keys = ["project", "route_id"]
    assert semi_join(left, right, keys).count() + anti_join(left, right, keys).count() == left.count()


def test_ranking_breaks_ties_by_name_with_null_last(spark):
    counts = spark.createDataFrame([("b", 5), (None, 5), ("a", 5), ("c", 9)], "project string, n bigint")
    got = [tuple(r) for r in rank_by_count(counts, "project").orderBy("rank").collect()]
    assert [(p, r) for p, _, r, _ in got] == [("c", 1), ("a", 2), ("b", 3), (None, 4)]
    assert abs(sum(s for *_, s in got) - 1.0) < 1e-12


def test_coverage_gap_between_measured_days(spark):
    days = [dt.datetime(2020, 1, d, 12) for d in (1, 2, 6)] + [dt.datetime(2020, 1, 6, 13)]
    rows = [(i, "p", 1, t, 1, 1, 1, "OK", "s") for i, t in enumerate(days)]
    rows.append((9, None, 1, dt.datetime(2020, 2, 1), 1, 1, 1, "OK", "s"))
    rows.append((10, None, 1, dt.datetime(2020, 2, 3), 1, 1, 1, "OK", "s"))
    rows.append((11, "q", 1, None, 1, 1, 1, "OK", "s"))
    got = {tuple(r) for r in audit.coverage_gaps(obs_rows(spark, rows)).collect()}
    assert got == {
        ("p", dt.date(2020, 1, 3), dt.date(2020, 1, 5), 3),
        (None, dt.date(2020, 2, 2), dt.date(2020, 2, 2), 1),
    }


def test_speed_sums_skip_nulls_on_their_own(spark):
    base = [(1, "p", 1, T0, 100, 1000, 1, "OK", "s"), (2, "p", 1, T0, 100, 3000, 1, "OK", "s")]
    assert audit.route_speeds(obs_rows(spark, base)).first().speed_kmh == 72.0
    half = [(1, "p", 1, T0, 100, 1000, 1, "OK", "s"), (2, "p", 1, T0, None, 3000, 1, "OK", "s")]
    assert audit.route_speeds(obs_rows(spark, half)).first().speed_kmh == 144.0
    assert audit.route_speeds_paired(obs_rows(spark, half)).first().speed_kmh == 36.0
    untimed = [(1, "p", 1, T0, None, 3000, 1, "OK", "s")]
    row = audit.route_speeds(obs_rows(spark, untimed)).first()
    assert (row.length_m_sum, row.time_s_sum, row.speed_kmh) == (3000, 0, None)


def test_orphans_skip_aggregate_sources_and_null_project(spark):
    from routewise.sources.tables import ROUTES

    obs = obs_rows(
        spark,
        [
            (1, "p", 1, T0, 1, 1, 1, "OK", "s"),
            (2, "p", 2, T0, 1, 1, 1, "OK", "s"),
            (3, None, 2, T0, 1, 1, 1, "OK", "s"),
            (4, "p", 9, T0, 1, 1, 1, "OK", "projects_main"),
            (5, "intercity", 9, T0, 1, 1, 1, "OK", "s"),
            (6, "p", None, T0, 1, 1, 1, "OK", "s"),
        ],
    )
    routes = spark.createDataFrame(
        [
            ("trips", "p", None, 1, "r", None, None, "s"),
            ("trips", "p", "m", 2, "r", None, None, "s"),
            ("trips", "p", None, None, "r", None, None, "s"),
            ("trips_all", "p", None, 2, "r", None, None, "s"),
        ],
        ROUTES,
    )
    got = [tuple(r) for r in metadata.orphan_routes(obs, routes).collect()]
    assert got == [("p", 2, "s")]


def test_copies_without_id_and_source_are_deduplicated(spark):
    obs = obs_rows(spark, [(i, "p", 2, T0, 1, 1, 1, "OK", "s") for i in range(3)])
    assert distinct_measurements(obs.drop("id", "source")).count() == 1


def test_orphans_can_keep_rows_without_project(spark):
    from routewise.sources.tables import ROUTES

    obs = obs_rows(spark, [(1, None, 2, T0, 1, 1, 1, "OK", "s"), (2, "p", 2, T0, 1, 1, 1, "OK", "s")])
    routes = spark.createDataFrame([("trips", "p", None, 2, "r", None, None, "s")], ROUTES)
    got = [tuple(r) for r in metadata.orphan_routes(obs, routes, keep_null_project=True).collect()]
    assert got == [(None, 2, "s")]


def test_daily_coverage_can_rank_by_raw_rows(spark):
    days = [dt.datetime(2020, 1, 1, h) for h in range(3)]
    rows = [(i, "many_copies", 1, days[0], 1, 1, 1, "OK", f"s{i}") for i in range(5)]
    rows += [(10 + i, "many_days", 1, d, 1, 1, 1, "OK", "s") for i, d in enumerate(days)]
    obs = obs_rows(spark, rows)
    by_distinct = {r.project for r in audit.daily_coverage(obs, k=1).collect()}
    by_raw = {r.project for r in audit.daily_coverage(obs, k=1, rank_by_raw=True).collect()}
    assert by_distinct == {"many_days"} and by_raw == {"many_copies"}


def test_failed_calls_by_status_with_unknown_and_missing_statuses(spark):
    day2 = T0 + dt.timedelta(days=1)
    rows = [
        (1, "p", 3, T0, 100, 2000, 1, "OK", "a"),
        (2, "p", 3, T0, 100, 2000, 1, "OK", "a_Backup"),
        (3, "p", 3, T0 + dt.timedelta(minutes=5), None, None, 1, "OVER_QUERY_LIMIT", "a"),
        (4, "p", 3, T0 + dt.timedelta(minutes=10), None, None, 1, "UNKNOWN_ERROR", "a"),
        (5, "p", 3, T0 + dt.timedelta(minutes=15), None, None, 1, None, "a"),
        (6, "p", 3, day2, None, None, 1, None, "a"),
        (7, None, 3, T0, None, None, 1, "ZERO_RESULTS", "a"),
        (8, "p", 3, None, 100, 2000, 1, "OK", "a"),
    ]
    got = {(r.project, r.date): tuple(r)[2:] for r in audit.failed_calls_daily(obs_rows(spark, rows)).collect()}
    assert got == {
        ("p", T0.date()): (4, 1, 0, 1, 1, 2 / 3),
        ("p", day2.date()): (1, 0, 0, 0, 1, None),
        (None, T0.date()): (1, 0, 1, 0, 0, 1.0),
    }
