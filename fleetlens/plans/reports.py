"""Dashboard and alert-board reports.

The alert table holds one row per vehicle, so these are small; the feed
reports (route SLA, speed histogram, label counts) aggregate with partial
aggregation before their only shuffle.  Orderings use a rank expression
over a priority list, so each board states its own severity order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import half_up, risk_weight, severity_rank
from fleetlens.schemas import SEVERITY_ORDER


def _round1(c: str, alias: str) -> Column:
    return half_up(F.col(c), 1).alias(alias)


def alert_board(gold: DataFrame, priority: Sequence[str] = SEVERITY_ORDER) -> DataFrame:
    """Every vehicle's current alert, rounded metrics, most severe first."""
    return (gold.select("vehicle_id", "driver_name", "route_name", "alert_status", "severity",
                        "alert_type", _round1("avg_speed_kmh", "avg_speed"),
                        _round1("avg_engine_temp_c", "engine_temp"), _round1("min_fuel_pct", "fuel_pct"),
                        "last_updated_at")
                .orderBy(severity_rank("severity", priority), "vehicle_id"))


def alert_board_brief(gold: DataFrame, priority: Sequence[str] = ("CRITICAL", "MEDIUM")) -> DataFrame:
    """The board without temperature and update time, by a short priority list."""
    return (gold.select("vehicle_id", "driver_name", "route_name", "alert_status", "severity",
                        "alert_type", _round1("avg_speed_kmh", "avg_speed"), _round1("min_fuel_pct", "fuel_pct"))
                .orderBy(severity_rank("severity", priority), "vehicle_id"))


def alert_board_check(gold: DataFrame, priority: Sequence[str] = ("CRITICAL", "HIGH")) -> DataFrame:
    """Five stored columns, critical and high first."""
    return (gold.select("vehicle_id", "driver_name", "severity", "alert_type", "alert_status")
                .orderBy(severity_rank("severity", priority), "vehicle_id"))


def fleet_status(gold: DataFrame, priority: Sequence[str] = SEVERITY_ORDER) -> DataFrame:
    """Current alert, rounded metrics, rated speed and last position per vehicle."""
    return (gold.select("vehicle_id", "driver_name", "route_name", "alert_status", "severity", "alert_type",
                        _round1("avg_speed_kmh", "avg_speed_kmh"),
                        F.col("rated_max_speed").alias("rated_max_kmh"),
                        _round1("speed_pct_of_max", "speed_pct"),
                        _round1("avg_engine_temp_c", "engine_temp_c"),
                        _round1("min_fuel_pct", "fuel_pct"),
                        "last_lat", "last_lon", "alert_raised_at", "last_updated_at")
                .orderBy(severity_rank("severity", priority), F.col("alert_raised_at").desc_nulls_last(),
                         "vehicle_id"))


def recent_windows(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k newest window rows (top-k: a bounded sort per task, then a k-row merge)."""
    return (feed.orderBy(F.col("window_start").desc(), F.col("vehicle_id").asc(),
                         F.col("route_id").asc_nulls_last())
                .limit(k)
                .select("vehicle_id", "driver_name", "window_start", "window_end",
                        _round1("avg_speed_kmh", "avg_speed"), "alert_type", "severity", "event_count"))


def label_distribution(df: DataFrame) -> DataFrame:
    """Rows per (alert_type, severity), largest first; null is a group."""
    return (df.groupBy("alert_type", "severity").count()
              .orderBy(F.col("count").desc(), F.col("alert_type").asc_nulls_last(),
                       F.col("severity").asc_nulls_last()))


def trailing_period(feed: DataFrame, now: datetime, period: str = "1 hour") -> DataFrame:
    """Windows starting at or after ``now - period``; later windows count too."""
    start = F.lit(now).cast("timestamp") - F.expr(f"INTERVAL {period}")
    return feed.where(F.col("window_start") >= start)


def route_sla(feed: DataFrame, now: datetime, period: str = "1 hour") -> DataFrame:
    """Per route_name: windows, anomalous windows and the clean share in percent."""
    recent = trailing_period(feed, now, period)
    return (recent.groupBy("route_name")
                  .agg(F.count(F.lit(1)).alias("total_windows"),
                       F.count_if(F.col("anomaly_event_count") > 0).alias("anomaly_windows"),
                       F.count_if(F.col("anomaly_event_count") == 0).alias("_clean"))
                  .select("route_name", "total_windows", "anomaly_windows",
                          half_up(F.lit(100.0) * F.col("_clean") / F.col("total_windows"), 1)
                          .alias("sla_pct")))


SPEED_BUCKETS = ((60, "0-60%"), (80, "60-80%"), (100, "80-100%"), (115, "100-115%"))
BREACH_BUCKET = "115%+ BREACH"


def speed_histogram(feed: DataFrame, now: datetime, period: str = "1 hour") -> DataFrame:
    """Windows per bucket of speed as a share of rated speed; null lands in the breach bucket."""
    pct = F.col("speed_pct_of_max")
    label, order = None, None
    for i, (upper, name) in enumerate(SPEED_BUCKETS, start=1):
        cond = pct < upper
        label = F.when(cond, name) if label is None else label.when(cond, name)
        order = F.when(cond, i) if order is None else order.when(cond, i)
    label = label.otherwise(BREACH_BUCKET)
    order = order.otherwise(len(SPEED_BUCKETS) + 1)
    recent = trailing_period(feed, now, period)
    return (recent.groupBy(label.alias("speed_bucket"), order.cast("int").alias("bucket_order"))
                  .agg(F.count(F.lit(1)).alias("window_count"))
                  .orderBy("speed_bucket"))


def fleet_kpis(gold: DataFrame) -> DataFrame:
    """Fleet size, open and critical alerts, and the share of resolved vehicles."""
    return gold.agg(
        F.count(F.lit(1)).alias("fleet_size"),
        F.count_if(F.col("alert_status") == "OPEN").alias("open_alerts"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_alerts"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("alert_status") == "RESOLVED"),
                     F.count(F.lit(1))).alias("health_score"),
    )


def severity_share(gold: DataFrame) -> DataFrame:
    """Vehicles and percentage per severity; the total comes from a window over the few groups."""
    per = gold.groupBy("severity").agg(F.count(F.lit(1)).alias("vehicles"))
    total = F.sum("vehicles").over(Window.partitionBy())
    return per.select("severity", "vehicles", (F.lit(100.0) * F.col("vehicles") / total).alias("pct"))


def route_risk(gold: DataFrame) -> DataFrame:
    """Routes ranked by total risk weight of their vehicles' current alerts."""
    per = (gold.groupBy("route_name")
               .agg(F.sum(risk_weight("severity")).cast("bigint").alias("total_risk"),
                    F.count(F.lit(1)).alias("vehicles"),
                    F.count_if(F.col("alert_status") == "OPEN").alias("open_alerts")))
    rank = F.dense_rank().over(Window.orderBy(F.col("total_risk").desc()))
    return (per.withColumn("risk_rank", rank.cast("int"))
               .orderBy("risk_rank", F.col("route_name").asc_nulls_last()))


def top_risk_vehicles(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k open alerts with the highest risk weight, then anomaly count."""
    w = risk_weight("severity").cast("int")
    ranked = (gold.where(F.col("alert_status") == "OPEN")
                  .withColumn("risk_weight", w)
                  .orderBy(F.col("risk_weight").desc(), F.col("anomaly_event_count").desc_nulls_last(),
                           F.col("vehicle_id").asc())
                  .limit(k))
    order = Window.orderBy(F.col("risk_weight").desc(), F.col("anomaly_event_count").desc_nulls_last(),
                           F.col("vehicle_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "vehicle_id", "driver_name",
                         "route_name", "severity", "alert_type", "risk_weight", "anomaly_event_count")


def fuel_critical_vehicles(gold: DataFrame, below: float = 15.0) -> DataFrame:
    """Vehicles whose lowest fuel reading is below ``below``, lowest first."""
    return (gold.where(F.col("min_fuel_pct") < below)
                .select("vehicle_id", "driver_name", "route_name", "home_depot", "min_fuel_pct",
                        "alert_status", "severity")
                .orderBy("min_fuel_pct", "vehicle_id"))


def attention_now(latest: DataFrame, priority: Sequence[str] = SEVERITY_ORDER) -> DataFrame:
    """The board over each vehicle's latest enriched window, most severe first."""
    status = F.when(F.col("severity") != "NORMAL", "OPEN").otherwise("RESOLVED")
    return (latest.select("vehicle_id", "driver_name", "route_name", status.alias("alert_status"),
                          "severity", "alert_type", _round1("avg_speed_kmh", "avg_speed"),
                          _round1("avg_engine_temp_c", "engine_temp"), _round1("min_fuel_pct", "fuel_pct"))
                  .orderBy(severity_rank("severity", priority), "vehicle_id"))
