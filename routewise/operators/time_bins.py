"""Equal-width time bins over the span of a timestamp column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.scalars import epoch_micros, from_epoch_micros


def time_histogram(spark: SparkSession, df: DataFrame, ts: str, bins: int = 30) -> DataFrame:
    """Rows counted in ``bins`` equal bins from the least to the greatest ``ts``.

    A row at ``t`` falls in ``1 + floor(bins * (t - lo) / (hi - lo))`` in exact
    integer microseconds, the greatest value in the last bin, and everything
    in bin 1 when ``hi = lo``.  Every bin is returned, empty ones with 0.  The
    span is fetched first as one aggregated row (two numbers), so the binning
    pass sees it as constants and needs no join.
    """
    us = df.where(F.col(ts).isNotNull()).select(epoch_micros(ts).alias("_us"))
    span = us.agg(F.min("_us").alias("lo"), F.max("_us").alias("hi")).first()
    lo = F.lit(span["lo"]).cast("bigint")
    hi = F.lit(span["hi"]).cast("bigint")
    width = hi - lo
    raw_bin = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.lit(1) + F.expr(f"({bins} * _off) div _width"))
    )
    counted = (
        us.withColumns({"_off": F.col("_us") - lo, "_width": width})
        .select(raw_bin.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    every_bin = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    start_us = lo + F.expr(f"((bin - 1) * _width) div {bins}")
    end_us = F.when(F.col("bin") == bins, hi).otherwise(lo + F.expr(f"(bin * _width) div {bins}"))
    return (
        every_bin.join(counted, "bin", "left")
        .withColumn("_width", width)
        .select(
            "bin",
            from_epoch_micros(start_us).alias("bin_start"),
            from_epoch_micros(end_us).alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )
