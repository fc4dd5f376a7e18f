"""Jams, estimated travel times, recovered project names and routes on the same road, on rows made up for the tests."""

from __future__ import annotations

import math
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from routewise.plans import recovery, routes, traffic
from routewise.sources.tables import ROUTES, Archive
from tests.test_distribution import observations


def test_jams_join_drives_up_to_thirty_minutes_apart_and_across_midnight(spark):
    usual = [("p", 1, f"2016-03-{day:02} {hour}:10:00", 100, 9, "a") for day in range(1, 10) for hour in (23, "00", 12)]
    slow = [
        ("p", 1, "2016-03-20 23:20:00", 150, 9, "a"),
        ("p", 1, "2016-03-20 23:50:00", 300, 9, "a"),
        ("p", 1, "2016-03-20 23:55:00", 149, 9, "a"),  # not slow, and no end of the jam
        ("p", 1, "2016-03-21 00:20:00", 200, 9, "a"),
        ("p", 1, "2016-03-21 00:20:00", 200, 9, "copy"),
        ("p", 1, "2016-03-21 00:20:00", 210, 9, "a"),
        ("p", 1, "2016-03-21 00:50:01", 160, 9, "a"),
        ("p", 2, "2016-03-21 00:50:01", 160, 9, "a"),
        ("p", None, "2016-03-21 00:50:01", 999, 9, "a"),
    ]
    found = traffic.congestion_events(observations(spark, usual + slow)).orderBy("first_ts").collect()
    assert [(r.project, r.route_id, str(r.first_ts), str(r.last_ts), r.n, r.worst_ratio) for r in found] == [
        ("p", 1, "2016-03-20 23:20:00", "2016-03-21 00:20:00", 4, 3.0),
        ("p", 1, "2016-03-21 00:50:01", "2016-03-21 00:50:01", 1, 1.6),
    ]


def test_usual_time_is_the_exact_median(spark):
    groups = {1: [5], 2: [5, 8], 3: [1, 1, 9], 4: [2, 2, 3, 9], 5: [1, 2, 4, 4, 4, 7]}
    rows = spark.createDataFrame([(k, t) for k, times in groups.items() for t in times], "k int, time_s long")
    assert {r.k: r.usual for r in traffic.usual_times(rows, ["k"]).collect()} == {k: median(times) for k, times in groups.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_estimates_beat_the_median_of_the_route(spark, request, folder):
    drives = traffic.timed_drives(Archive(spark, request.getfixturevalue(folder)).observations)
    taught, held = drives.where(~traffic.is_held_out()), drives.where(traffic.is_held_out())
    model = traffic.learn_travel_times(taught)
    found = traffic.predict_travel_times(drives, *model)
    assert found.count() == held.count() and not found.where("predicted_s is null or predicted_s <= 0").count()
    plain = held.join(traffic.usual_times(taught, traffic.ROUTE), traffic.ROUTE, "left")
    anywhere = taught.agg(F.median("time_s")).first()[0]
    error = plain.agg(F.avg(F.abs(F.coalesce("usual", F.lit(anywhere)) - F.col("time_s")))).first()[0]
    assert found.agg(F.avg(F.abs(F.col("predicted_s") - F.col("time_s")))).first()[0] <= 0.9 * error


def test_estimates_fill_whole_days_without_measurements(spark):
    obs = observations(spark, [("intercity", 7, "2016-03-01 10:00:00", 60, 9, "a"), ("other", 1, "2016-03-02 10:00:00", 60, 9, "a"), ("other", 1, "2016-03-04 01:00:00", 60, 9, "a")])
    hours = traffic.unmeasured_hours(obs)
    assert sorted(str(r.ts) for r in hours.collect()) == [f"2016-03-03 {h:02}:00:00" for h in range(24)]
    model = traffic.learn_travel_times(traffic.timed_drives(obs))
    assert {r.predicted_s for r in traffic.estimate_travel_times(hours, *model).collect()} == {60.0}
    nothing = traffic.learn_travel_times(traffic.timed_drives(obs.limit(0)))
    assert not traffic.estimate_travel_times(hours, *nothing).where("predicted_s is null").count()


def test_nameless_measurements_get_the_project_with_the_nearest_length(spark):
    rows = [
        ("a", 1, "2016-03-01 10:00:00", 60, 1000, "s"),
        ("b", 1, "2016-03-01 10:00:00", 60, 2000, "s"),
        ("b", 1, "2016-03-02 10:00:00", 60, 2000, "s"),
        ("c", 1, "2016-03-05 10:00:00", 60, 1900, "s"),  # kept from learning
        *[(None, route, "2016-03-01 11:00:00", 60, length, "s") for route, length in ((1, 900), (1, 1499), (1, 1500), (1, 1501), (1, 9000), (1, None), (2, 1000), (None, 1000))],
    ]
    found = recovery.recover_project_names(observations(spark, rows)).collect()
    assert {(r.project, r.route_id, r.length_m): r.guess for r in found} == {
        ("c", 1, 1900): "b", (None, 1, 900): "a", (None, 1, 1499): "a", (None, 1, 1500): "a", (None, 1, 1501): "b",
        (None, 1, 9000): "b", (None, 1, None): "b", (None, 2, 1000): None, (None, None, 1000): None,
    }


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_most_names_are_recovered(spark, request, folder):
    found = recovery.recover_project_names_job(spark, request.getfixturevalue(folder))
    named = found.where("project is not null and route_id is not null and length_m is not null")
    assert named.where("guess = project").count() >= 0.65 * named.count() > 0


def made_up_routes(spark, ends):
    """Routes of (project, route_id, origin, destination)."""
    rows = [("trips", p, None, n, None, o, d, "s") for p, n, o, d in ends]
    schema = "table_name string, project string, matrix_project string, route_id long, route_name string, origin string, destination string, source string"
    return spark.createDataFrame(rows, schema).select(*ROUTES.names)


def groups(found) -> set[frozenset]:
    members: dict[int, set] = {}
    for r in found.collect():
        members.setdefault(r.group_id, set()).add((r.project, r.route_id))
    return {frozenset(x) for x in members.values()}


def metres(a, b) -> float:
    (y0, x0), (y1, x1) = ([math.radians(float(v)) for v in p.split(",")] for p in (a, b))
    h = math.sin((y1 - y0) / 2) ** 2 + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_routes_between_the_same_places_equal_an_exhaustive_search(spark):
    ends = [("a", 0, "32.0,34.8", "31.5,35.0"), (" A ", 1, "32.0,34.8", "31.5,35.0"), (None, 2, "10,179.9999", "0,0"), ("b", 3, "10,-179.9999", "0,0")]
    # Chains of places some 90 m apart, and places all around one spot.
    ends += [("c", 10 + k, f"{32 + k * 0.0008:.4f},34.5", "31.0,35.0") for k in range(12)]
    ends += [("d", 100 + k, f"{30 + k % 7 * 0.0007:.4f},{34 + k // 7 * 0.0009:.4f}", f"{29.5 + k % 5 * 0.0006:.4f},34.9") for k in range(49)]
    linked = {k: {k} for k in range(len(ends))}
    for a, b in combinations(range(len(ends)), 2):
        if metres(ends[a][2], ends[b][2]) <= 100 and metres(ends[a][3], ends[b][3]) <= 100 and linked[a] is not linked[b]:
            linked[a] |= linked[b]
            for k in linked[b]:
                linked[k] = linked[a]
    found = routes.same_road_routes(made_up_routes(spark, ends))
    assert groups(found) == {frozenset(ends[k][:2] for k in x) for x in linked.values()}
    assert {(r.n_routes, r.n_projects) for r in found.where("route_id <= 3").collect()} == {(2, 1)}
    turned = routes.same_road_routes(made_up_routes(spark, [(p, n, d, o) for p, n, o, d in ends]))
    assert groups(turned) == groups(found)
