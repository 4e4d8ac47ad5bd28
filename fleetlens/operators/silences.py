"""Vehicles that stop reporting, told by the broker's clock.

Messages are first summed up to one row per vehicle and stretch of the length
of the limit.  Within a stretch no silence can reach the limit, so only the
ends of the stretches are compared, however much a vehicle sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from fleetlens.functions import epoch_bucket

# Each vehicle's last message, and whether an alarm was raised since.
HEARD = StructType([StructField("vehicle_id", StringType()), StructField("last_heard", TimestampType()),
                    StructField("alarmed", BooleanType())])
LIMIT_MINUTES = 15


def silences(bronze: DataFrame, heard: DataFrame, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Each vehicle's silences since ``heard`` that exceed the limit, and its last message, marked ``last``.

    ``heard_again_at`` is null while a silence lasts; it is over the limit once the broker
    has stamped any message later.  ``alarmed`` marks a silence that was known before.  Messages stamped
    earlier than the vehicle's last known one change nothing.  Vehicle ids are compared without case and outer spaces.
    """
    limit = F.expr(f"INTERVAL {limit_minutes} MINUTES")
    stretches = bronze.groupBy(F.upper(F.trim("vehicle_id")).alias("vehicle_id"),
                               epoch_bucket(F.col("kafka_enqueue_time"), 60 * limit_minutes).alias("_stretch")).agg(
        F.min("kafka_enqueue_time").alias("first"), F.max("kafka_enqueue_time").alias("silent_since")).drop("_stretch")
    known = heard.select("vehicle_id", F.col("last_heard").alias("first"), F.col("last_heard").alias("silent_since"),
                         "alarmed", F.col("last_heard").alias("_known"))
    in_order = Window.partitionBy("vehicle_id").orderBy("first")
    rows = (stretches.unionByName(known, allowMissingColumns=True)
            .withColumn("_known", F.max("_known").over(Window.partitionBy("vehicle_id")))
            .where("_known IS NULL OR silent_since >= _known")
            .withColumn("first", F.greatest("first", "_known"))
            .groupBy("vehicle_id", "first").agg(F.max("silent_since").alias("silent_since"),
                                                F.bool_or("alarmed").alias("alarmed")))
    now = rows.agg(F.max("silent_since").alias("_now"))
    rows = rows.withColumn("heard_again_at", F.lead("first").over(in_order)).join(F.broadcast(now))  # one row
    over = F.coalesce("heard_again_at", "_now") > F.col("silent_since") + limit
    return (rows.withColumn("last", F.col("heard_again_at").isNull()).withColumn("silent", over).where("silent OR last")
            .select("vehicle_id", "silent_since", (F.col("silent_since") + limit).alias("alarm_at"), "heard_again_at",
                    "silent", "last", F.coalesce("alarmed", F.lit(False)).alias("alarmed")))
