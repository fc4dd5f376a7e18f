"""Route median lengths and length outliers against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from routewise.plans import audit
from routewise.sources.tables import MEASUREMENT_COLUMNS, OBSERVATIONS
from tests.reference import as_bag

# Every observation in this file is made up for the test.
T0 = dt.datetime(2016, 5, 1, 8, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def brute_force(rows, factor=audit.OUTLIER_FACTOR, min_n=audit.OUTLIER_MIN_MEASUREMENTS):
    """Outliers computed row by row in Python: distinct set, sorted lengths, lower median."""
    distinct = {tuple(r[1:8]) for r in rows}
    valid = [m for m in distinct if m[0] is not None and m[1] is not None and m[4] is not None and m[4] > 0]
    by_route: dict = {}
    for m in valid:
        by_route.setdefault((m[0], m[1]), []).append(m[4])
    medians = {}
    for key, lengths in by_route.items():
        lengths.sort()
        medians[key] = (lengths[math.ceil(len(lengths) / 2) - 1], len(lengths))
    out = []
    for m in valid:
        med, n = medians[(m[0], m[1])]
        ratio = m[4] / med
        if n >= min_n and (ratio > factor or ratio < 1.0 / factor):
            out.append((*m, med, n, ratio))
    return out


def awkward_rows():
    rows = []
    i = 0

    def add(project, route_id, minute, length, source="a", time_s=600):
        nonlocal i
        i += 1
        rows.append((i, project, route_id, at(minute), time_s, length, 1, "OK", source))

    # Route p/1: twelve lengths, an even count, ties at the median, and the exact
    # boundaries (twice and half the median) that must not be flagged.
    for k, length in enumerate([1000, 1000, 1000, 1000, 1010, 1020, 990, 2000, 500, 2001, 499, 5000]):
        add("p", 1, k, length)
    # The same measurement copied into a backup source counts once.
    add("p", 1, 11, 5000, source="a_Backup")
    add("p", 1, 11, 5000, source="a_Backup")
    # Route p/2: too few measurements for a reliable median.
    for k, length in enumerate([100, 100, 9000]):
        add("p", 2, k, length)
    # Keys or lengths that take no part: NULL project, NULL route, zero and NULL length.
    for k in range(12):
        add(None, 1, k, 10 if k == 0 else 1000)
        add("p", None, k, 10 if k == 0 else 1000)
    add("p", 1, 100, 0)
    add("p", 1, 101, None)
    # Route q/7: an odd count whose median is a single middle value.
    for k, length in enumerate([300, 310, 320, 330, 340, 350, 360, 370, 380, 390, 5, 4000, 800]):
        add("q", 7, k, length)
    return rows


def test_outliers_match_brute_force_on_awkward_rows(spark):
    rows = awkward_rows()
    got = audit.length_outliers(spark.createDataFrame(rows, OBSERVATIONS))
    assert got.columns == [*MEASUREMENT_COLUMNS, "median_m", "n_route", "ratio"]
    assert as_bag(got.collect()) == as_bag(brute_force(rows))
    lengths = sorted(r.length_m for r in got.where("project = 'p' AND route_id = 1").collect())
    assert lengths == [499, 2001, 5000]


def test_medians_count_each_measurement_once(spark):
    rows = awkward_rows()
    medians = {
        (r.project, r.route_id): (r.median_m, r.n_route)
        for r in audit.route_median_lengths(spark.createDataFrame(rows, OBSERVATIONS)).collect()
    }
    assert medians[("p", 1)] == (1000, 12)
    assert medians[("p", 2)] == (100, 3)
    assert medians[("q", 7)] == (350, 13)
    assert (None, 1) not in medians and ("p", None) not in medians


def test_factor_and_minimum_are_parameters(spark):
    rows = awkward_rows()
    df = spark.createDataFrame(rows, OBSERVATIONS)
    got = audit.length_outliers(df, factor=1.5, min_measurements=3)
    assert as_bag(got.collect()) == as_bag(brute_force(rows, factor=1.5, min_n=3))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_outliers_match_brute_force_on_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "observations.parquet")
    obs = spark.read.parquet(path)
    rows = [tuple(r) for r in obs.select("id", *MEASUREMENT_COLUMNS, "source").collect()]
    assert as_bag(audit.length_outliers(obs).collect()) == as_bag(brute_force(rows))
