"""The vehicle dimension over time: every row with the time for which it held.

Each load is compared with the rows that hold now.  Those it repeats stay as
they are, those it lacks end at the time of the load, and new ones start there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetlens.schemas import DIMENSION, names
from fleetlens.sources.snapshots import committed_snapshots, read_snapshot, write_snapshot

HISTORY = StructType([*DIMENSION.fields, StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())])


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with a key that tells copies of one row apart."""
    row = F.struct(*names(DIMENSION))
    copy = F.row_number().over(Window.partitionBy(*names(DIMENSION)).orderBy(F.lit(1)))
    return rows.withColumn("_key", F.struct(row.alias("row"), copy.alias("copy")))


def extended(history: DataFrame, load: DataFrame, at: datetime | None) -> DataFrame:
    """``history`` after a load of the whole dimension at a time; without one, the load holds from the beginning."""
    moment = F.lit(at).cast("timestamp")
    current = _numbered(history.where("valid_to IS NULL")).select("_key", "valid_from", F.lit(True).alias("_held"))
    both = current.join(_numbered(load.select(*names(DIMENSION))).select("_key", F.lit(True).alias("_loaded")), "_key", "full")
    rows = both.select("_key.row.*", F.when(F.col("_held"), F.col("valid_from")).otherwise(moment).alias("valid_from"),
                       F.when(F.col("_loaded").isNull(), moment).alias("valid_to"))
    return history.where("valid_to IS NOT NULL").unionByName(rows)


def load_dimension(spark: SparkSession, path: str, load: DataFrame, at: datetime | None = None) -> DataFrame:
    """Extend the history stored at ``path`` by a load, and return it."""
    version = max(committed_snapshots(spark, path), default=-1) + 1
    write_snapshot(extended(read_snapshot(spark, path, HISTORY), load, at), path, version)
    return read_snapshot(spark, path, HISTORY)


def held_at(time: Column) -> Column:
    """Whether a row of the history held at ``time``."""
    return (F.coalesce(F.col("valid_from") <= time, F.lit(True)) & F.coalesce(time < F.col("valid_to"), F.lit(True)))
