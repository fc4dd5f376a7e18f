"""Declared schemas of the archive tables and a loader that applies them.

Every table is read with an explicit schema, so a source whose export drifted
in type fails loudly at the scan instead of silently changing a plan, and the
scan never has to sample files to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routewise.session import data_path

OBSERVATIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("time_s", T.LongType()),
        T.StructField("length_m", T.LongType()),
        T.StructField("day_type", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# The columns that identify one measurement: everything but id and source.
MEASUREMENT_COLUMNS = ["project", "route_id", "ts", "time_s", "length_m", "day_type", "status"]

ROUTES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("matrix_project", T.StringType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("length_km", T.DoubleType()),
        T.StructField("wkt", T.StringType()),
        T.StructField("layer", T.StringType()),
    ]
)

MANUAL = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("road", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("from_name", T.StringType()),
        T.StructField("to_name", T.StringType()),
    ]
)

SEGMENT_LAYER = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("road", T.IntegerType()),
        T.StructField("length_km", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("from_name", T.StringType()),
        T.StructField("to_name", T.StringType()),
        T.StructField("origin_x", T.DoubleType()),
        T.StructField("origin_y", T.DoubleType()),
        T.StructField("destination_x", T.DoubleType()),
        T.StructField("destination_y", T.DoubleType()),
        T.StructField("wkt", T.StringType()),
    ]
)

DAY_TYPES = T.StructType(
    [
        T.StructField("day", T.TimestampNTZType()),
        T.StructField("day_type", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)

SOURCE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified", T.TimestampNTZType()),
    ]
)

SOURCE_TABLES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "routes": ROUTES,
    "links": LINKS,
    "manual": MANUAL,
    "segment_layer": SEGMENT_LAYER,
    "day_types": DAY_TYPES,
    "source_files": SOURCE_FILES,
    "source_tables": SOURCE_TABLES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archive table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(data_path(data_dir, name))


class Archive:
    """The archive tables of one folder, loaded lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def links(self) -> DataFrame:
        return self.table("links")

    @property
    def manual(self) -> DataFrame:
        return self.table("manual")

    @property
    def segment_layer(self) -> DataFrame:
        return self.table("segment_layer")

    @property
    def day_types(self) -> DataFrame:
        return self.table("day_types")

    @property
    def source_files(self) -> DataFrame:
        return self.table("source_files")

    @property
    def source_tables(self) -> DataFrame:
        return self.table("source_tables")
