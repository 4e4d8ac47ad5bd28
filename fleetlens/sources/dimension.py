"""The vehicle dimension: scan, CSV load, replace and key check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import DIMENSION, names

# Columns the window stream joins; capacity_kg is not read.
SCAN_COLUMNS = ("vehicle_id", "driver_name", "route_id", "route_name", "vehicle_type",
                "max_speed_kmh", "home_depot")

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def dimension_scan(dim: DataFrame) -> DataFrame:
    """The seven joined columns, cached: the dimension is read once per stream."""
    return dim.select(*SCAN_COLUMNS).cache()


def read_dimension_csv(spark: SparkSession, path: str) -> DataFrame:
    """The dimension from comma-separated text with a header, under the declared schema."""
    reader = spark.read.schema(DIMENSION)
    for k, v in _CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_dimension_csv(dim: DataFrame, path: str) -> None:
    """Comma-separated text with a header; spaces kept, empty strings quoted apart from nulls."""
    writer = dim.select(*names(DIMENSION)).write.mode("errorifexists")
    for k, v in _CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


class DuplicateKeyError(ValueError):
    """The dimension has a vehicle_id on more than one row."""


def duplicate_keys(dim: DataFrame) -> DataFrame:
    """vehicle_ids (exact text) with more than one row, and their distinct routes."""
    return (dim.groupBy("vehicle_id")
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.array_sort(F.collect_set("route_id")).alias("route_ids"))
               .where(F.col("row_count") > 1))


def check_dimension_key(dim: DataFrame, fail: bool = True) -> DataFrame:
    """The duplicate keys; with ``fail``, a load with any duplicate raises."""
    dups = duplicate_keys(dim)
    if fail and not dups.isEmpty():
        raise DuplicateKeyError("vehicle dimension has repeated vehicle_id values")
    return dups
