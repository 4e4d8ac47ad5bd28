"""Ranges of seen broker offsets, and what a delivery adds to them.

Ranges are kept apart at multiples of ``STRETCH`` offsets, so that each stretch
of a partition is compared and merged by itself, in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from fleetlens.functions import epoch_bucket

PARTITION = ["topic", "partition"]
RANGES = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                     StructField("from_offset", LongType()), StructField("to_offset", LongType())])
STRETCH = 1_000_000


def judged_offsets(messages: DataFrame, seen: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Seen ranges and new messages in one table, each offset of the messages once.

    ``delivery_start`` is the hour that first delivered an offset, null for ranges; ``known`` says that a seen range holds it.
    """
    new = messages.groupBy(*PARTITION, F.col("offset").alias("from_offset")).agg(
        F.min(epoch_bucket(F.col("timestamp"), 3600)).alias("delivery_start")).withColumn("to_offset", F.col("from_offset"))
    both = seen.unionByName(new, allowMissingColumns=True).withColumn("_stretch", F.floor(F.col("from_offset") / stretch))
    before = (Window.partitionBy(*PARTITION, "_stretch").orderBy("from_offset", F.col("delivery_start").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    held = F.max(F.when(F.col("delivery_start").isNull(), F.col("to_offset"))).over(before)
    return both.withColumn("known", F.coalesce(held >= F.col("from_offset"), F.lit(False)))


def merged_ranges(judged: DataFrame) -> DataFrame:
    """The ranges that hold every offset of ``judged_offsets``."""
    stretch = Window.partitionBy(*PARTITION, "_stretch").orderBy("from_offset", "to_offset")
    reached = F.max("to_offset").over(stretch.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("from_offset") > reached + 1, F.lit(True))
    return (judged.withColumn("_starts", starts).withColumn("_range", F.count_if("_starts").over(stretch))
            .groupBy(*PARTITION, "_stretch", "_range")
            .agg(F.min("from_offset").alias("from_offset"), F.max("to_offset").alias("to_offset"))
            .select(*PARTITION, "from_offset", "to_offset"))


def delivery_account(messages: DataFrame, judged: DataFrame) -> DataFrame:
    """Per partition and delivery: its messages, the offsets new with it, and those missing after it."""
    delivery = [*PARTITION, "delivery_start"]
    counts = messages.groupBy(*PARTITION, epoch_bucket(F.col("timestamp"), 3600).alias("delivery_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("low"), F.max("offset").alias("high"))
    new = judged.where("delivery_start IS NOT NULL AND NOT known").groupBy(*delivery).agg(F.count(F.lit(1)).alias("new_offsets"))
    before = judged.where("delivery_start IS NULL").groupBy(*PARTITION).agg(
        F.min("from_offset").alias("low"), F.max("to_offset").alias("high"),
        F.sum(F.col("to_offset") - F.col("from_offset") + 1).alias("new_offsets"))
    so_far = Window.partitionBy(*PARTITION).orderBy(F.col("delivery_start").asc_nulls_first())
    rows = counts.join(new, delivery, "left").fillna(0, ["new_offsets"]).unionByName(before, allowMissingColumns=True)
    missing = F.max("high").over(so_far) - F.min("low").over(so_far) + 1 - F.sum("new_offsets").over(so_far)
    return rows.withColumn("missing", missing).where("delivery_start IS NOT NULL").select(
        *delivery, "messages", "new_offsets", "missing")
