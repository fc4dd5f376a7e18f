"""Density clustering of lengths: the hand-sized case and a textbook DBSCAN on random groups."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from routewise.operators.clustering import density_clusters


def textbook_dbscan(values: list[int], eps: float) -> list[int]:
    """Plain DBSCAN with minPts 2 (the point and one neighbour), clusters numbered in value order."""
    pts = sorted(values)
    n = len(pts)
    labels = [None] * n
    neighbours = [[j for j in range(n) if j != i and abs(pts[i] - pts[j]) <= eps] for i in range(n)]
    core = [len(nb) >= 1 for nb in neighbours]
    cluster = 0
    for i in range(n):
        if labels[i] is not None or not core[i]:
            continue
        cluster += 1
        labels[i] = cluster
        queue = list(neighbours[i])
        while queue:
            j = queue.pop()
            if labels[j] is None:
                labels[j] = cluster
                if core[j]:
                    queue.extend(neighbours[j])
    return [0 if lab is None else lab for lab in labels]


def variants_from(clusters: list[int]) -> list[int]:
    k = max(clusters, default=0)
    out, noise = [], 0
    for c in clusters:
        if c == 0:
            noise += 1
            out.append(k + noise)
        else:
            out.append(c)
    return out


def label(spark, groups: dict[int, list[int]], eps: dict[int, float | None]):
    rows = [(g, v, eps[g]) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g int, v bigint, eps double")
    out = density_clusters(df, ["g"], "v", "eps").orderBy("g", "v").collect()
    return {g: [(r.cluster, r.variant, r.n_variants) for r in out if r.g == g] for g in groups}


def test_hand_sized_case(spark):
    lengths = [9000, 10000, 10100, 10200, 10301, 12000, 12050]
    got = label(spark, {1: lengths}, {1: 0.01 * (10.0 * 1000)})[1]
    assert [c for c, _, _ in got] == [0, 1, 1, 1, 0, 2, 2]
    assert [v for _, v, _ in got] == [3, 1, 1, 1, 4, 2, 2]
    assert {n for *_, n in got} == {4}


def test_null_radius_gives_null_labels(spark):
    got = label(spark, {1: [5, 6, 100]}, {1: None})[1]
    assert got == [(None, None, None)] * 3


def test_single_value_is_noise(spark):
    assert label(spark, {1: [42]}, {1: 10.0})[1] == [(0, 1, 1)]


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_matches_textbook_dbscan(spark, seed):
    rnd = random.Random(seed)
    groups, eps = {}, {}
    for g in range(40):
        size = rnd.randint(1, 25)
        groups[g] = rnd.sample(range(0, 3000), size)
        eps[g] = float(rnd.choice([10, 25, 50, 100, 150]))
    got = label(spark, groups, eps)
    for g, vals in groups.items():
        clusters = textbook_dbscan(vals, eps[g])
        variants = variants_from(clusters)
        assert [c for c, _, _ in got[g]] == clusters
        assert [v for _, v, _ in got[g]] == variants
        assert {n for *_, n in got[g]} == {max(variants)}


def test_fixed_radius_overrides_the_nominal_fraction(spark):
    from routewise.plans import intercity
    from routewise.sources.tables import LINKS, OBSERVATIONS
    import datetime as dt

    t = dt.datetime(2017, 3, 1, 7)
    # Made-up intercity measurements on one route, lengths 40 m and 60 m apart.
    lengths = [10000, 10040, 10100]
    obs = spark.createDataFrame(
        [(i, "intercity", 5, t, 600, n, 1, "OK", "s") for i, n in enumerate(lengths)], OBSERVATIONS
    )
    links = spark.createDataFrame([(5, 10.0, None, "dir1")], LINKS)
    wide = [r.cluster for r in intercity.route_variants(obs, links).orderBy("length_m").collect()]
    fixed = [r.cluster for r in intercity.route_variants(obs, links, eps_m=50).orderBy("length_m").collect()]
    assert wide == [1, 1, 1] and fixed == [1, 1, 0]


def test_variants_are_one_to_k_on_the_odd_tables(spark, odd_dir):
    from collections import defaultdict

    from routewise.plans import intercity
    from routewise.sources.tables import Archive

    a = Archive(spark, odd_dir)
    rows = intercity.route_variants(a.observations, a.links).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.segment_id, r.direction)].append(r)
    assert groups
    for members in groups.values():
        if members[0].nominal_m is None:
            assert all(r.variant is None and r.cluster is None for r in members)
            continue
        k = members[0].n_variants
        assert sorted({r.variant for r in members}) == list(range(1, k + 1))
        assert abs(sum(r.share for r in members) - 1.0) < 1e-9
        assert all(r.n_lengths == len(members) for r in members)
