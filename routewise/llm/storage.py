"""Reading the text tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from routewise.session import job_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fitting(sizes: list[int], most: int) -> list[int]:
    """Numbers of the items, taken in order, whose sizes add up to at most ``most``; one that doesn't fit is passed over."""
    taken, total = [], 0
    for k, size in enumerate(sizes):
        if total + size <= most:
            taken.append(k)
            total += size
    return taken


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one intermediate table, shared by the whole cluster."""
    return job_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write a table once and read it back, so that later steps neither repeat its work nor need its executors.

    ``options`` are those of the Parquet writer.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**{"compression": "zstd", **(options or {})}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
