"""Putting events that the watermark dropped back into the silver table.

The table is laid out by hour, so that a repair rewrites only the hours that
hold an affected window; within those, all other rows are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.functions import epoch_bucket
from fleetlens.operators.joins import join_small
from fleetlens.operators.windows import silver_rows
from fleetlens.schemas import SILVER, names

WINDOW = ["vehicle_id", "window_start", "route_id"]
_HOUR = "window_hour"


def write_silver_by_hour(rows: DataFrame, path: str) -> None:
    """Write silver rows with one folder per hour, replacing the hours that ``rows`` hold."""
    hour = F.unix_seconds(epoch_bucket(F.col("window_start"), 3600))
    (rows.select(*names(SILVER)).withColumn(_HOUR, hour).repartition(_HOUR, F.hash("vehicle_id") % 8)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_HOUR).parquet(path))


def affected_windows(dropped: DataFrame) -> DataFrame:
    """One row per window that lost events, with their number; a null route is a value."""
    return dropped.groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("late_events"))


def _same_window(left: DataFrame, affected: DataFrame, how: str) -> DataFrame:
    """Join on vehicle, window and route, null routes included."""
    keyed = affected.withColumn("_route", F.struct("route_id")).drop("route_id")
    return join_small(left.withColumn("_route", F.struct("route_id")), keyed,
                      ["vehicle_id", "window_start", "_route"], how).drop("_route")


def repaired_windows(bronze: DataFrame, dim: DataFrame, affected: DataFrame, dim_ok: bool | None = None) -> DataFrame:
    """The affected windows computed anew over all of their events, with ``late_events``."""
    events = bronze.withColumn("window_start", epoch_bucket(F.col("event_time"), 60))
    inside = _same_window(events, affected, "left_semi").drop("window_start")
    return _same_window(silver_rows(inside, dim, broadcast_ok=dim_ok), affected, "inner").select(
        *names(SILVER), "late_events")


def replace_windows(spark: SparkSession, silver: str, repaired: DataFrame) -> None:
    """Put ``repaired`` (a written table) in the place of its windows in the table at ``silver``.

    An hour is replaced whole once its new files are complete, and a second
    run gives the same table.
    """
    stored = spark.read.schema(StructType([*SILVER.fields, StructField(_HOUR, LongType())])).parquet(silver)
    windows = repaired.select(*WINDOW).distinct()
    hours = repaired.select(F.unix_seconds(epoch_bucket(F.col("window_start"), 3600)).alias(_HOUR)).distinct()
    others = _same_window(join_small(stored, hours, _HOUR, "left_semi"), windows, "left_anti")
    write_silver_by_hour(others.select(*names(SILVER)).unionByName(repaired.select(*names(SILVER))), silver)
