"""Erasing one vehicle, and with it its driver's movements, from stored layers.

Layers are stored in parts by vehicle, so that an erasure writes only the parts that
hold the vehicle and leaves no file that still does.  A part is replaced whole once its
new files are complete; a part without any other rows is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.workspace import data_files, remove_own

PARTS = 64
_PART = "erasure_part"


def store_layer(rows: DataFrame, path: str, by: Column) -> None:
    """Write a layer in parts; rows that are alike in ``by`` share one."""
    (rows.withColumn(_PART, F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int")).hint("rebalance", _PART)
     .write.partitionBy(_PART).parquet(path))


def erase_rows(spark: SparkSession, path: str, matches: Column) -> tuple[int, int, int]:
    """Remove the rows for which ``matches`` holds from a layer that ``store_layer`` wrote in this run.

    Returns the rows before, erased and left, the last counted afterwards.
    """
    if not data_files(spark, path):
        return 0, 0, 0
    stored, hit = spark.read.parquet(path), F.coalesce(matches, F.lit(False))
    # One row per part.
    parts = {r[_PART]: r for r in stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("hits")).collect()}
    touched = [p for p, r in parts.items() if r["hits"]]
    if touched:
        (stored.where(F.col(_PART).isin(touched) & ~hit).hint("rebalance", _PART)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_PART).parquet(path))
    for part in touched:
        if parts[part]["hits"] == parts[part]["rows"]:
            remove_own(spark, f"{path}/{_PART}={part}")
    erased = sum(r["hits"] for r in parts.values())
    left = spark.read.schema(stored.schema).parquet(path).count()
    return sum(r["rows"] for r in parts.values()), erased, left


def same_vehicle(vehicle_id: Column, vehicle: str) -> Column:
    """Whether an id is the vehicle's, in whatever case and with whatever spaces around it."""
    return F.upper(F.trim(vehicle_id)) == vehicle.strip().upper()
