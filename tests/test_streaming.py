"""The streaming store and coverage converge to the batch answers whatever the arrival order."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from routewise.operators.relational import distinct_measurements
from routewise.sources.tables import OBSERVATIONS
from routewise.streaming import distinct_store
from tests.reference import as_bag


def split_into_files(spark, obs, folder: str, parts: int, seed: int) -> list[str]:
    """Write the observations as ``parts`` Parquet files, rows dealt at random, copies included."""
    dealt = obs.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p:03d}"
        dealt.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, paths: list[str], order: list[int], inbox: str) -> None:
    """Move files into the inbox folder in the given order, one new file name each."""
    for i, p in enumerate(order):
        spark.read.schema(OBSERVATIONS).parquet(paths[p]).coalesce(1).write.mode("overwrite").parquet(
            f"{inbox}/arrival{i:03d}"
        )


def test_store_equals_batch_distinct_in_any_order(spark, small_dir, scratch):
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    paths = split_into_files(spark, obs, f"{scratch}/parts", 6, seed=3)
    want = as_bag(distinct_measurements(obs).collect())
    for trial, seed in enumerate((1, 2)):
        order = list(range(len(paths)))
        random.Random(seed).shuffle(order)
        inbox = f"{scratch}/inbox{trial}"
        store, ck = f"{scratch}/store{trial}", f"{scratch}/ck{trial}"
        feed(spark, paths, order[:3], inbox)
        stream = distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=1)
        distinct_store.run_distinct_store(spark, stream, store, ck)
        feed_rest = order[3:]
        for i, p in enumerate(feed_rest):
            spark.read.schema(OBSERVATIONS).parquet(paths[p]).write.parquet(f"{inbox}/late{i:03d}")
        stream = distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=1)
        got = distinct_store.run_distinct_store(spark, stream, store, ck)
        assert as_bag(got.collect()) == want
        again = distinct_store.run_distinct_store(
            spark, distinct_store.observation_stream(spark, inbox + "/*"), store, ck
        )
        assert again.count() == sum(want.values())


def test_coverage_equals_batch_counts(spark, small_dir, scratch):
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    paths = split_into_files(spark, obs, f"{scratch}/parts", 5, seed=8)
    order = [4, 0, 3, 1, 2]
    inbox = f"{scratch}/inbox"
    feed(spark, paths, order, inbox)
    stream = distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=2)
    got = distinct_store.run_daily_coverage(spark, stream, f"{scratch}/table", f"{scratch}/ck")
    want = (
        distinct_measurements(obs)
        .groupBy("project", F.col("ts").cast("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_table_stored_as_a_folder_of_parts(spark, small_dir, scratch):
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    obs.repartition(4).write.parquet(f"{scratch}/observations.parquet")
    stream = distinct_store.table_stream(spark, scratch)
    got = distinct_store.run_distinct_store(spark, stream, f"{scratch}/store", f"{scratch}/ck")
    assert as_bag(got.collect()) == as_bag(distinct_measurements(obs).collect())


def test_folder_read_in_bounded_batches_gives_the_same_store(spark, small_dir, scratch):
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    obs.repartition(6).write.parquet(f"{scratch}/observations.parquet")
    stream = distinct_store.table_stream(spark, scratch, files_per_batch=2)
    got = distinct_store.run_distinct_store(spark, stream, f"{scratch}/store", f"{scratch}/ck")
    assert as_bag(got.collect()) == as_bag(distinct_measurements(obs).collect())
    batches = [f for f in os.listdir(f"{scratch}/ck/commits") if f.isdigit()]
    assert len(batches) == 3


def test_table_stored_as_one_file(spark, small_dir, scratch):
    stream = distinct_store.table_stream(spark, small_dir)
    got = distinct_store.run_distinct_store(spark, stream, f"{scratch}/store", f"{scratch}/ck")
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    assert got.count() == distinct_measurements(obs).count()


def test_coverage_resumes_after_a_stop(spark, small_dir, scratch):
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    paths = split_into_files(spark, obs, f"{scratch}/parts", 4, seed=5)
    inbox, table, ck = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ck"
    feed(spark, paths, [2, 0], inbox)
    first = distinct_store.run_daily_coverage(
        spark, distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=1), table, ck
    )
    assert first.count() > 0
    for i, p in enumerate([3, 1]):
        spark.read.schema(OBSERVATIONS).parquet(paths[p]).write.parquet(f"{inbox}/late{i}")
    again = distinct_store.run_daily_coverage(
        spark, distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=1), table, ck
    )
    want = (
        distinct_measurements(obs)
        .groupBy("project", F.col("ts").cast("date").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert as_bag(again.collect()) == as_bag(want.collect())


def test_coverage_keeps_the_newest_version_and_the_one_before(spark, small_dir, scratch):
    import os

    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    paths = split_into_files(spark, obs, f"{scratch}/parts", 4, seed=9)
    inbox, table, ck = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ck"
    feed(spark, paths, [0, 1, 2, 3], inbox)
    distinct_store.run_daily_coverage(
        spark, distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=1), table, ck
    )
    versions = [d for d in os.listdir(table) if d.startswith("version=")]
    assert sorted(versions) == ["version=2", "version=3"]


def test_an_uncommitted_batch_is_replayed_without_loss(spark, small_dir, scratch):
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    paths = split_into_files(spark, obs, f"{scratch}/parts", 3, seed=4)
    inbox, table, ck = f"{scratch}/inbox", f"{scratch}/table", f"{scratch}/ck"
    feed(spark, paths, [0, 1, 2], inbox)
    stream = distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=1)
    first = as_bag(distinct_store.run_daily_coverage(spark, stream, table, ck).collect())
    # A stop between writing the last batch and committing it leaves no commit file.
    last = max(int(x) for x in os.listdir(f"{ck}/commits") if x.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    stream = distinct_store.observation_stream(spark, inbox + "/*", files_per_batch=1)
    assert as_bag(distinct_store.run_daily_coverage(spark, stream, table, ck).collect()) == first


def test_late_files_with_old_times_are_read(spark, small_dir, scratch):
    obs = spark.read.schema(OBSERVATIONS).parquet(f"{small_dir}/observations.parquet")
    paths = split_into_files(spark, obs, f"{scratch}/parts", 2, seed=6)
    inbox, store, ck = f"{scratch}/inbox", f"{scratch}/store", f"{scratch}/ck"
    feed(spark, paths, [0], inbox)
    distinct_store.run_distinct_store(spark, distinct_store.observation_stream(spark, inbox + "/*"), store, ck)
    spark.read.schema(OBSERVATIONS).parquet(paths[1]).write.parquet(f"{inbox}/restored")
    for name in os.listdir(f"{inbox}/restored"):
        path = f"{inbox}/restored/{name}"
        os.utime(path, (os.path.getmtime(path) - 30 * 86400,) * 2)
    got = distinct_store.run_distinct_store(spark, distinct_store.observation_stream(spark, inbox + "/*"), store, ck)
    assert as_bag(got.collect()) == as_bag(distinct_measurements(obs).collect())
