"""Reading one table from per-source exports, with type drift and skipped sources."""

from __future__ import annotations

from pyspark.sql import types as T

from routewise.operators.relational import drop_null_columns, group_constant


def test_drop_null_columns(spark):
    df = spark.createDataFrame([(1, None, ""), (2, None, None)], "a int, b string, c string")
    assert drop_null_columns(df).columns == ["a", "c"]


def test_group_constant(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None)], "g int, v double")
    got = {r.g: r.c for r in df.groupBy("g").agg(group_constant(["g"], "v").alias("c")).collect()}
    assert got == {1: 5.0, 2: None}
    bad = spark.createDataFrame([(1, 5.0), (1, 6.0)], "g int, v double")
    try:
        bad.groupBy("g").agg(group_constant(["g"], "v").alias("c")).collect()
    except Exception as exc:
        assert "differs" in str(exc)
    else:
        raise AssertionError("two values in one group must fail")
