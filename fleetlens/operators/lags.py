"""Lag percentiles of any period of whole hours, from one stored summary per hour.

A summary holds the number of lags and a quantile sketch of them.  Sketches of
several hours merge into one with the same error in rank, which stays below a thousandth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import epoch_bucket, seconds_between

# Size of a sketch; up to so many lags are kept as they are.
SKETCH_SIZE = 4000
QUANTILES = {"p50_lag_s": 0.5, "p95_lag_s": 0.95, "p99_lag_s": 0.99}


def hourly_lags(bronze: DataFrame) -> DataFrame:
    """``hour``, ``lags`` and ``sketch`` of the event-to-broker lags, by hour of broker time."""
    lag = seconds_between(F.col("kafka_enqueue_time"), F.col("event_time"))
    return (bronze.where(F.col("event_time").isNotNull())
            .groupBy(epoch_bucket(F.col("kafka_enqueue_time"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("lags"), F.kll_sketch_agg_double(lag, F.lit(SKETCH_SIZE)).alias("sketch")))


def rolling_percentiles(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """Percentiles of the ``hours`` up to the end of each hour that has a summary."""
    ends = F.transform(F.sequence(F.lit(1), F.lit(hours)),
                       lambda h: F.timestamp_micros(F.unix_micros("hour") + h.cast("bigint") * 3_600_000_000))
    asked = summaries.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("period_end"))
    merged = (summaries.withColumn("period_end", F.explode(ends)).join(asked, "period_end", "left_semi")
              .groupBy("period_end").agg(F.sum("lags").alias("lags"), F.kll_merge_agg_double("sketch").alias("_all")))
    return merged.select("period_end", "lags", *(F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name)
                                                 for name, q in QUANTILES.items()))
