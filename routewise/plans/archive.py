"""The archive folder and its catalogs: which sources exist and which tables each holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.scalars import source_name
from routewise.sources.tables import Archive

USER_TABLE = "TABLE"


def list_sources(source_files: DataFrame) -> DataFrame:
    """Source databases of the archive listing: file name less six characters, no dot in it."""
    named = source_files.withColumn("source", source_name("path"))
    return named.where(~F.col("source").contains(".")).select("source", "path", "size_bytes")


def list_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_sources(Archive(spark, data_dir).source_files)


LIST_SOURCES_SQL = """
WITH f AS (SELECT *, regexp_extract(path, '[^/]*$') AS base FROM source_files),
n AS (SELECT *, CASE WHEN length(base) > 6 THEN left(base, length(base) - 6) ELSE '' END AS source FROM f)
SELECT source, path, size_bytes FROM n WHERE NOT contains(source, '.')
"""


def user_table_names(source_tables: DataFrame) -> list[str]:
    """The user table names of the catalogs, sorted; collected as pivot values.

    This is catalog metadata (a few names per database), the one thing the
    presence matrix needs to know before it can fix its columns.
    """
    rows = (
        source_tables.where(F.col("table_type") == USER_TABLE)
        .select("table_name")
        .distinct()
        .orderBy("table_name")
        .collect()
    )
    return [r["table_name"] for r in rows]


def _presence(source_tables: DataFrame, names: list[str]) -> DataFrame:
    """One row per source, one int column ``_t<i>`` per name: 1 where the source holds it.

    Internal column names keep table names that differ only in case (Spark
    resolves column names case-insensitively) or hold dots apart; the values
    are compared exactly.
    """
    user = F.col("table_type") == USER_TABLE
    cells = [
        F.max(F.when(user & (F.col("table_name") == F.lit(n)), F.lit(1))).cast("int").alias(f"_t{i}")
        for i, n in enumerate(names)
    ]
    by_source = source_tables.withColumn("source", source_name("path")).groupBy("source")
    return by_source.agg(*cells) if cells else by_source.agg(F.count(F.lit(1)).alias("_n")).select("source")


def table_status(source_tables: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Presence matrix: one row per source, one int column per user table, 1 where held.

    ``names`` fixes the columns; by default they are the user table names found
    in the catalogs.  A source that lists only system tables gets a row of NULLs.
    """
    if names is None:
        names = user_table_names(source_tables)
    return _presence(source_tables, names).toDF("source", *names)


def table_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_status(Archive(spark, data_dir).source_tables)


def source_read_report(source_tables: DataFrame, names: list[str] | None = None) -> DataFrame:
    """For every source and user table name, whether the source holds that table."""
    if names is None:
        names = user_table_names(source_tables)
    matrix = _presence(source_tables, names)
    if not names:
        return matrix.select(
            "source", F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("string").alias("status")
        ).where(F.lit(False))
    internal = [f"_t{i}" for i in range(len(names))]
    long = matrix.unpivot("source", internal, "_col", "held")
    label = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(internal[i]), F.lit(n))])
    status = F.when(F.col("held") == 1, F.lit("present")).otherwise(F.lit("missing"))
    return long.select("source", label[F.col("_col")].alias("table_name"), status.alias("status"))


def source_read_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_read_report(Archive(spark, data_dir).source_tables)


SOURCE_READ_REPORT_SQL = """
WITH t AS (SELECT *, regexp_extract(path, '[^/]*$') AS base FROM source_tables),
s AS (SELECT *, CASE WHEN length(base) > 6 THEN left(base, length(base) - 6) ELSE '' END AS source FROM t),
src AS (SELECT DISTINCT source FROM s),
nm AS (SELECT DISTINCT table_name FROM s WHERE table_type = 'TABLE'),
held AS (SELECT DISTINCT source, table_name FROM s WHERE table_type = 'TABLE')
SELECT src.source, nm.table_name,
       CASE WHEN held.source IS NOT NULL THEN 'present' ELSE 'missing' END AS status
FROM src CROSS JOIN nm LEFT JOIN held ON held.source = src.source AND held.table_name = nm.table_name
"""
