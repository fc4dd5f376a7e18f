"""Keep the distinct measurement store and the daily coverage current as observations arrive.

Copies of a measurement can arrive months after the first, so no event-time
watermark can bound the deduplication state: the state is the set of
measurements seen, exactly as large as the distinct store itself.  Use the
RocksDB state store provider (set here when the session still uses the
in-memory default), which keeps that state on local disk with checkpoints in
the shared folder.

Both jobs run with ``availableNow`` triggers: each run processes everything
that arrived since the last one and stops, and a run after a crash resumes
from the checkpoint.  The Parquet file sink commits each micro-batch once,
so a replayed batch can neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.functions.scalars import utc_date
from routewise.plans.common import run_id, state_dir
from routewise.session import data_path
from routewise.sources.tables import MEASUREMENT_COLUMNS, OBSERVATIONS

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

# Files read per micro-batch.  Streaming deduplication cannot combine copies
# before its shuffle, so a batch's size bounds what one task receives for one
# measurement; a first run over a large table proceeds in many bounded batches
# instead of one, and the state carries every batch's keys to the next.
FILES_PER_BATCH = 512

MEASUREMENTS = T.StructType([f for f in OBSERVATIONS.fields if f.name in MEASUREMENT_COLUMNS])
COVERAGE = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n", T.LongType()),
    ]
)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Switch new streaming queries to the RocksDB state store unless another one is chosen."""
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def observation_stream(
    spark: SparkSession, folder: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Observations arriving as Parquet files in ``folder`` (optionally only files matching ``glob``)."""
    # By default Spark skips files much older than the newest one it has seen.
    # A restored or moved file keeps its old time, so no age is too old here.
    # The list of files seen then grows with the number of files.
    reader = spark.readStream.schema(OBSERVATIONS).option("maxFileAge", "36500d")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str = "observations",
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """A stream of one archive table stored as ``<data_dir>/<table>.parquet``.

    The table may be a folder of Parquet parts (the stream then picks up
    every new part written into it, at most ``files_per_batch`` per
    micro-batch) or a single file (the stream then reads the data folder,
    restricted to that file name).
    """
    path = data_path(data_dir, table)
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return observation_stream(spark, path, files_per_batch=files_per_batch)
    return observation_stream(spark, data_dir, glob=f"{table}.parquet", files_per_batch=files_per_batch)


def distinct_stream(stream: DataFrame) -> DataFrame:
    """The measurements of a stream of observations, each emitted the first time it is seen."""
    return stream.select(*MEASUREMENT_COLUMNS).dropDuplicates(MEASUREMENT_COLUMNS)


def run_distinct_store(spark: SparkSession, stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Append each new distinct measurement to the store once; return the store."""
    use_rocksdb_state(spark)
    query = (
        distinct_stream(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(MEASUREMENTS).parquet(store)


def daily_coverage_stream(stream: DataFrame) -> DataFrame:
    """Distinct measurements per project and UTC date, as a streaming aggregate."""
    return (
        distinct_stream(stream)
        .groupBy("project", utc_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def run_daily_coverage(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep a coverage table current; each micro-batch rewrites the changed (project, date) rows.

    The streaming aggregate emits only the groups a batch changed (update
    mode).  Each batch writes a new version of the table: the previous
    version without the changed keys, plus the changed rows.  Versions are
    folders named by batch id, with one sub-folder per run, so a batch
    replayed after a stop writes its version again from the same previous one
    without touching what the stopped run left, and readers take the newest
    complete version.  The previous version stays until the next batch begins:
    only then is this batch committed, and a replay of it needs the version
    before.  Versions left by earlier runs are kept.
    """
    use_rocksdb_state(spark)
    written: list[str] = []

    def merge(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        previous = _latest_version(session, table, before=batch_id)
        rows = changed.select("project", "date", "n").persist()
        try:
            if previous is not None:
                kept = _without_keys(session.read.schema(COVERAGE).parquet(previous), rows)
                rows_out = kept.unionByName(rows)
            else:
                rows_out = rows
            folder = f"{table}/version={batch_id}/run={run_id(session)}"
            rows_out.write.mode("overwrite").parquet(folder)
            _mark_complete(session, folder)
        finally:
            rows.unpersist()
        # This batch isn't committed yet, so its predecessor must stay.
        for old in [w for w in written[:-1] if w != folder]:
            p, fs = _fs(session, old)
            fs.delete(p, True)
            # The batch's version folder goes too once nothing is left in it;
            # a folder still holding another run's version is kept.
            parent = p.getParent()
            if fs.exists(parent) and len(fs.listStatus(parent)) == 0:
                fs.delete(parent, False)
        written[:] = [*written[-1:], folder]

    query = (
        daily_coverage_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _latest_version(spark, table, before=None)
    if latest is None:
        return spark.createDataFrame([], COVERAGE)
    return spark.read.schema(COVERAGE).parquet(latest)


def _without_keys(table: DataFrame, changed: DataFrame) -> DataFrame:
    keys = changed.select(F.col("project").alias("_p"), F.col("date").alias("_d"))
    cond = F.col("project").eqNullSafe(F.col("_p")) & F.col("date").eqNullSafe(F.col("_d"))
    return table.join(keys, cond, "left_anti")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _mark_complete(spark: SparkSession, folder: str) -> None:
    p, fs = _fs(spark, folder + "/_VERSION_COMPLETE")
    fs.create(p, True).close()


def _latest_version(spark: SparkSession, table: str, before: int | None) -> str | None:
    """The folder of the newest complete version of the table (below batch ``before`` if given)."""
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return None
    best: tuple[int, str] | None = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("version=") or not status.isDirectory():
            continue
        v = int(name.split("=", 1)[1])
        if (before is not None and v >= before) or (best is not None and v <= best[0]):
            continue
        runs = sorted(
            r.getPath().getName()
            for r in fs.listStatus(status.getPath())
            if r.getPath().getName().startswith("run=")
            and fs.exists(_fs(spark, f"{table}/{name}/{r.getPath().getName()}/_VERSION_COMPLETE")[0])
        )
        if runs:
            best = (v, f"{table}/{name}/{runs[0]}")
    return None if best is None else best[1]


def stream_distinct_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations table of ``data_dir`` into the distinct store."""
    base = state_dir(spark, "stream_distinct", data_dir)
    stream = table_stream(spark, data_dir)
    return run_distinct_store(spark, stream, f"{base}/store", f"{base}/checkpoint")


def stream_daily_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the observations table of ``data_dir`` into the daily coverage table."""
    base = state_dir(spark, "daily_coverage_stream", data_dir)
    stream = table_stream(spark, data_dir)
    return run_daily_coverage(spark, stream, f"{base}/table", f"{base}/checkpoint")
