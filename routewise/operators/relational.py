"""Relational building blocks: distinct measurements, null-safe joins, ranking.

Two rows that are equal in every column but ``id`` and ``source`` are one
measurement.  Spark's ``distinct`` and ``groupBy`` already treat NULL as equal
to NULL and compare text exactly (binary collation), which is what the
archive needs, and both aggregate map-side before the shuffle, so a group of
copies that holds a large share of all rows collapses to one row per task
before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.sources.tables import MEASUREMENT_COLUMNS


# Column that ``known_distinct`` adds to a table.
DISTINCT_MARK = "_known_distinct"


def known_distinct(stored: DataFrame) -> DataFrame:
    """Declare that a table holds each measurement once, as the stored distinct table does.

    Audits of distinct measurements then skip the shuffle that deduplicates
    them.
    """
    return stored.withColumn(DISTINCT_MARK, F.lit(True))


def distinct_measurements(obs: DataFrame) -> DataFrame:
    """The observations without ``id`` and ``source``, each measurement once.

    A table passed through :func:`known_distinct` is not deduplicated again.
    """
    rows = obs.select(*MEASUREMENT_COLUMNS)
    return rows if DISTINCT_MARK in obs.columns else rows.distinct()


def measurement_copies(obs: DataFrame, *keys: str) -> DataFrame:
    """One row per measurement (within each ``keys`` group) with its number of stored copies.

    Grouping once by the measurement columns gives both counts an audit needs:
    the number of rows of the result is the distinct count, the sum of
    ``copies`` is the raw count.
    """
    return obs.groupBy(*keys, *MEASUREMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Conjunction of ``left[a] <=> right[b]``; Spark plans it as an equi-join."""
    return reduce(lambda acc, c: acc & c, [left[a].eqNullSafe(right[b]) for a, b in pairs])


def _keyed(right: DataFrame, keys: list[str]) -> tuple[DataFrame, list[tuple[str, str]]]:
    renamed = right.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)])
    return renamed, [(k, f"_rk_{i}") for i, k in enumerate(keys)]


def semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``; NULL keys match each other."""
    r, pairs = _keyed(right, keys)
    return left.join(r, null_safe_condition(left, r, pairs), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right``; NULL keys match each other."""
    r, pairs = _keyed(right, keys)
    return left.join(r, null_safe_condition(left, r, pairs), "left_anti")


def flag_membership(left: DataFrame, right: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the row's key occurs in ``right`` (null-safe).

    ``right`` is reduced to its distinct keys first, so the left join cannot
    multiply rows.
    """
    r, pairs = _keyed(right.select(*keys).distinct(), keys)
    marked = r.withColumn("_rk_hit", F.lit(True))
    joined = left.join(marked, null_safe_condition(left, marked, pairs), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_rk_hit"), F.lit(False))).drop(
        *[b for _, b in pairs], "_rk_hit"
    )


def rank_by_count(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Add ``rank`` (1, 2, ... by ``n`` descending, ties by key ascending, NULL last) and ``share``.

    ``counts`` is an aggregate with one row per key, so the global window runs
    over as many rows as there are keys, not over the data.
    """
    order = Window.orderBy(F.desc(n), F.asc_nulls_last(key))
    whole = Window.partitionBy()
    return counts.select(
        F.col(key),
        F.col(n),
        F.row_number().over(order).alias("rank"),
        (F.col(n) / F.sum(n).over(whole)).alias("share"),
    )


def counts_by(df: DataFrame, keys: list[str], n: str = "n") -> DataFrame:
    """Rows per key tuple as ``n``; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def non_null_columns(df: DataFrame) -> list[str]:
    """Columns holding at least one value, found with one aggregate of counts.

    Only that single row of counts reaches the driver.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if counts[f"_c{i}"] > 0]


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are NULL on every row."""
    keep = non_null_columns(df)
    return df.select(*[F.col(f"`{c}`") for c in keep])


def group_constant(keys: list[str], col: str) -> Column:
    """The single value ``col`` takes within each group; the query fails if a group has two.

    Use inside ``groupBy(*keys).agg(...)``; ``keys`` only names the groups in
    the error message.
    """
    c = F.col(col)
    message = F.lit(f"{col} differs within a group of {', '.join(keys)}")
    return F.when(F.min(c) == F.max(c), F.max(c)).when(F.min(c).isNull(), F.lit(None)).otherwise(
        F.raise_error(message)
    )
