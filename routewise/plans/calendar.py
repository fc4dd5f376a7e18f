"""Calendars of day types: one type per date, disagreements, and checks of the stored type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.scalars import utc_date
from routewise.operators.relational import distinct_measurements
from routewise.plans.common import DISTINCT_MEASUREMENTS_CTE
from routewise.sources.tables import Archive


def day_type_calendar(day_types: DataFrame) -> DataFrame:
    """One day type per calendar date, the greatest non-NULL type where sources disagree.

    The date is taken first, so a day recorded with an hour offset joins the
    other rows of its date.
    """
    return day_types.groupBy(utc_date("day").alias("date")).agg(F.max("day_type").alias("day_type"))


def day_type_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_type_calendar(Archive(spark, data_dir).day_types)


DAY_TYPE_CALENDAR_SQL = "SELECT CAST(day AS DATE) AS date, max(day_type) AS day_type FROM day_types GROUP BY 1"


def calendar_disagreements(day_types: DataFrame) -> DataFrame:
    """Dates on which the calendar rows give at least two different day types."""
    stats = day_types.groupBy(utc_date("day").alias("date")).agg(
        F.min("day_type").alias("min_type"),
        F.max("day_type").alias("max_type"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source").alias("n_sources"),
    )
    return stats.where(F.col("min_type") < F.col("max_type"))


def calendar_disagreements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_disagreements(Archive(spark, data_dir).day_types)


CALENDAR_DISAGREEMENTS_SQL = """
SELECT CAST(day AS DATE) AS date, min(day_type) AS min_type, max(day_type) AS max_type, count(*) AS n_rows,
       count(DISTINCT source) AS n_sources
FROM day_types GROUP BY 1 HAVING min(day_type) < max(day_type)
"""


def day_type_check(obs: DataFrame, day_types: DataFrame) -> DataFrame:
    """Measurements counted per (stored day type, calendar day type) of their UTC date.

    The measurements are aggregated to (day type, date) before the join, so
    the join runs between two tables of calendar size.
    """
    per_day = (
        distinct_measurements(obs)
        .where(F.col("ts").isNotNull())
        .groupBy(F.col("day_type").alias("recorded"), utc_date("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    cal = day_type_calendar(day_types).withColumnRenamed("day_type", "calendar")
    counted = (
        per_day.join(cal, "date", "left")
        .groupBy("recorded", "calendar")
        .agg(F.sum("c").alias("n"))
    )
    agrees = F.coalesce(F.col("recorded") == F.col("calendar"), F.lit(False))
    return counted.withColumn("agrees", agrees)


def day_type_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Archive(spark, data_dir)
    return day_type_check(a.observations, a.day_types)


DAY_TYPE_CHECK_SQL = f"""
WITH {DISTINCT_MEASUREMENTS_CTE},
c AS ({DAY_TYPE_CALENDAR_SQL})
SELECT m.day_type AS recorded, c.day_type AS calendar, count(*) AS n,
       coalesce(m.day_type = c.day_type, false) AS agrees
FROM m LEFT JOIN c ON c.date = CAST(m.ts AS DATE) WHERE m.ts IS NOT NULL GROUP BY ALL
"""
