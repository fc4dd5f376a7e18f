"""Approximate queries against exact answers computed from the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from routewise.operators.relational import distinct_measurements
from routewise.plans import audit
from routewise.sources.tables import OBSERVATIONS, Archive


def test_distinct_estimates_within_bounds(spark, odd_dir):
    obs = Archive(spark, odd_dir).observations
    exact = {
        r.project: r.n
        for r in distinct_measurements(obs).groupBy("project").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    raw = {r.project: r.n for r in obs.groupBy("project").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.project: (r.n_est, r.n_raw) for r in audit.approx_distinct_per_project(obs).collect()}
    assert set(got) == set(exact)
    for project, n in exact.items():
        est, n_raw = got[project]
        assert n_raw == raw[project]
        if n < 100:
            assert est == n, (project, est, n)
        else:
            assert abs(est - n) <= 0.05 * n, (project, est, n)


def test_quantiles_are_present_values_near_the_exact_rank(spark, odd_dir):
    obs = Archive(spark, odd_dir).observations
    rows = (
        distinct_measurements(obs.where(F.col("project") == "intercity"))
        .where(F.col("route_id").isNotNull() & F.col("ts").isNotNull() & F.col("time_s").isNotNull())
        .select("route_id", F.hour("ts").alias("hour"), "time_s")
        .collect()
    )
    groups = defaultdict(list)
    for r in rows:
        groups[(r.route_id, r.hour)].append(r.time_s)
    got = {(r.route_id, r.hour): r for r in audit.travel_time_quantiles(obs).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.5, got[key].p50_s), (0.9, got[key].p90_s)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, v)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1.0), (key, q, ranks, target)


def test_histogram_covers_every_row(spark, odd_dir):
    obs = Archive(spark, odd_dir).observations
    bins = audit.time_histogram(spark, obs).orderBy("bin").collect()
    assert [b.bin for b in bins] == list(range(1, 31))
    want = (
        distinct_measurements(obs.where(F.col("project") == "intercity")).where(F.col("ts").isNotNull()).count()
    )
    assert sum(b.n for b in bins) == want
    for left, right in zip(bins, bins[1:]):
        assert left.bin_end == right.bin_start


def test_histogram_of_one_instant(spark):
    import datetime as dt

    from routewise.operators.time_bins import time_histogram

    t = dt.datetime(2019, 6, 1, 7, 0)
    df = spark.createDataFrame([(t,), (t,), (None,)], "ts timestamp_ntz")
    bins = time_histogram(spark, df, "ts", 30).orderBy("bin").collect()
    assert bins[0].n == 2 and all(b.n == 0 for b in bins[1:])
    assert all(b.bin_start == t for b in bins)


def test_shares_sum_to_one(spark, odd_dir):
    obs = Archive(spark, odd_dir).observations
    for df, key in ((audit.project_ranking(obs), None), (audit.hourly_coverage(obs), "project")):
        if key is None:
            assert math.isclose(sum(r.share for r in df.collect()), 1.0, rel_tol=1e-9)
        else:
            totals = defaultdict(float)
            for r in df.collect():
                totals[r[key]] += r.share
            assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in totals.values())


def test_distinct_estimate_keeps_values_in_swapped_null_columns_apart(spark):
    # Made-up rows: the same value sits in time_s in one and in length_m in the other.
    t = dt.datetime(2016, 5, 1, 8, 0)
    rows = [
        (1, "p", 3, t, 5, None, 1, "OK", "a"),
        (2, "p", 3, t, None, 5, 1, "OK", "a"),
        (3, "p", 3, t, None, 5, 1, "OK", "b"),
    ]
    got = audit.approx_distinct_per_project(spark.createDataFrame(rows, OBSERVATIONS)).collect()
    assert [(r.project, r.n_est, r.n_raw) for r in got] == [("p", 2, 3)]
