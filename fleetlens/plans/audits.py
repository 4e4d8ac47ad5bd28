"""Delivery, sequence and data-quality audits over bronze and the window feed.

Shapes used for scale:

* offsets are scanned in fixed offset ranges per broker partition, so no
  task holds a whole partition's history; gaps across range edges come
  from a per-range summary.
* resent payloads are found on (partition, 64-bit hash, length) first;
  only candidate rows carry their full bytes into the exact grouping.
* per-vehicle "previous reading" scans use ``sequences.previous_non_nulls``,
  bucketed by hour, so a gateway sending a large share of all messages is
  split across many tasks; repeated readings are dropped inside that scan
  rather than by a separate de-duplication shuffle.
* per-batch feed audits pre-aggregate to one row per (vehicle, batch)
  before any window over a vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import epoch_bucket, escalation_rank, exceeds_pct, seconds_between
from fleetlens.operators.joins import join_small
from fleetlens.operators.late import with_late_mark
from fleetlens.operators.rules import (
    SPEED_BREACH_ABOVE_PCT,
    route_geofence,
    window_escalation,
    with_dimension,
)
from fleetlens.operators.sequences import previous_non_nulls, running_max_before
from fleetlens.operators.windows import anomaly_flag

# Offsets per scan range of the offset audit.
OFFSET_RANGE = 1_000_000

_LINEAGE = ["kafka_partition", "kafka_offset"]


def offset_audit(bronze: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Missing offset runs and repeated offsets per broker partition."""
    offs = (bronze.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("_range", F.floor(F.col("kafka_offset") / offset_range)))
    repeats = offs.where(F.col("n") > 1).select(
        "kafka_partition", F.lit("repeat").alias("kind"), F.col("kafka_offset").alias("from_offset"),
        F.col("kafka_offset").alias("to_offset"), F.col("n").alias("rows"))
    nxt = F.lead("kafka_offset").over(Window.partitionBy("kafka_partition", "_range").orderBy("kafka_offset"))
    inner = (offs.withColumn("_next", nxt).where(F.col("_next") - F.col("kafka_offset") > 1)
                 .select("kafka_partition", F.lit("gap").alias("kind"),
                         (F.col("kafka_offset") + 1).alias("from_offset"),
                         (F.col("_next") - 1).alias("to_offset"),
                         (F.col("_next") - F.col("kafka_offset") - 1).alias("rows")))
    ranges = offs.groupBy("kafka_partition", "_range").agg(F.min("kafka_offset").alias("lo"),
                                                            F.max("kafka_offset").alias("hi"))
    next_lo = F.lead("lo").over(Window.partitionBy("kafka_partition").orderBy("_range"))
    across = (ranges.withColumn("_next", next_lo).where(F.col("_next") - F.col("hi") > 1)
                    .select("kafka_partition", F.lit("gap").alias("kind"), (F.col("hi") + 1).alias("from_offset"),
                            (F.col("_next") - 1).alias("to_offset"),
                            (F.col("_next") - F.col("hi") - 1).alias("rows")))
    return inner.unionByName(across).unionByName(repeats)


def resent_messages(messages: DataFrame) -> DataFrame:
    """Payloads held at more than one distinct offset of the same partition."""
    m = (messages.where(F.col("value").isNotNull())
                 .select("partition", "offset", "value", F.xxhash64("value").alias("_h"),
                         F.length("value").alias("_n")))
    candidates = (m.select("partition", "_h", "_n", "offset").distinct()
                   .groupBy("partition", "_h", "_n").agg(F.count(F.lit(1)).alias("c"))
                   .where(F.col("c") > 1).select("partition", "_h", "_n"))
    exact = m.join(candidates, ["partition", "_h", "_n"], "left_semi")
    return (exact.select("partition", "value", "offset").distinct()
                 .groupBy("partition", "value")
                 .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"),
                      F.array_sort(F.collect_list("offset")).alias("offsets"))
                 .where(F.col("copies") > 1)
                 .select("partition", "first_offset", "copies", "offsets"))


def ingest_metrics(bronze: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Throughput, anomaly share and lags per epoch-aligned bucket of broker time."""
    enq, et = F.col("kafka_enqueue_time"), F.col("event_time")
    broker_lag = F.when(et.isNotNull(), seconds_between(enq, et))
    return (bronze.groupBy(epoch_bucket(enq, bucket_seconds).alias("bucket_start"))
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.count_if(anomaly_flag(F.col("alert_type"))).alias("_anomalies"),
                       F.avg(broker_lag).alias("avg_broker_lag_s"),
                       F.max(broker_lag).alias("max_broker_lag_s"),
                       F.avg(seconds_between(F.col("ingestion_time"), enq)).alias("avg_ingest_lag_s"))
                  .select("bucket_start", "events",
                          (F.col("events") / F.lit(float(bucket_seconds))).alias("events_per_sec"),
                          (F.col("_anomalies") / F.col("events")).alias("anomaly_share"),
                          "avg_broker_lag_s", "max_broker_lag_s", "avg_ingest_lag_s"))


def ingest_lag_percentiles(bronze: DataFrame, bucket_seconds: int = 3600,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of event-to-broker lag per bucket (rank error 1/accuracy)."""
    enq, et = F.col("kafka_enqueue_time"), F.col("event_time")
    lag = seconds_between(enq, et)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return (bronze.where(et.isNotNull())
                  .groupBy(epoch_bucket(enq, bucket_seconds).alias("bucket_start"))
                  .agg(F.count(F.lit(1)).alias("lags"), q.alias("_q"))
                  .select("bucket_start", "lags", F.col("_q")[0].alias("p50_lag_s"),
                          F.col("_q")[1].alias("p95_lag_s"), F.col("_q")[2].alias("p99_lag_s")))


def readings(bronze: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a time; copies at one (time, partition, offset) are dropped by the scans."""
    keys = ["vehicle_id", "event_time"] + _LINEAGE
    return bronze.where(F.col("event_time").isNotNull()).select(*keys, *cols)


def previous_readings(bronze: DataFrame, cols: list[str], values: dict[str, str]) -> DataFrame:
    """Each distinct reading of a vehicle with the previous non-null values of ``values``."""
    return previous_non_nulls(readings(bronze, cols), "vehicle_id", "event_time", _LINEAGE, values,
                              drop_repeats=True)


def odometer_rollbacks(bronze: DataFrame) -> DataFrame:
    """Readings whose odometer is below the vehicle's previous odometer reading."""
    r = previous_readings(bronze, ["odometer_km"], {"odometer_km": "previous_km"})
    return (r.where(F.col("odometer_km") < F.col("previous_km"))
             .select("vehicle_id", "event_time", *_LINEAGE, "previous_km", "odometer_km"))


def fuel_rises(bronze: DataFrame) -> DataFrame:
    """Normal readings whose fuel is above the vehicle's previous fuel reading."""
    r = previous_readings(bronze, ["fuel_pct", "alert_type"], {"fuel_pct": "previous_fuel_pct"})
    return (r.where((F.col("alert_type") == "normal") & (F.col("fuel_pct") > F.col("previous_fuel_pct")))
             .select("vehicle_id", "event_time", *_LINEAGE, "previous_fuel_pct", "fuel_pct"))


def dimension_routes(dim: DataFrame) -> DataFrame:
    """Per vehicle_id: its distinct non-null dimension route_ids, ascending."""
    return dim.groupBy("vehicle_id").agg(F.array_sort(F.collect_set("route_id")).alias("dimension_route_ids"))


def route_mismatches(bronze: DataFrame, dim: DataFrame, dim_ok: bool | None = None) -> DataFrame:
    """Events naming a route that none of the vehicle's dimension rows lists."""
    per = (bronze.where(F.col("route_id").isNotNull())
                 .groupBy("vehicle_id", "route_id").agg(F.count(F.lit(1)).alias("events")))
    j = join_small(per, dimension_routes(dim), "vehicle_id", "inner", checked=dim_ok)
    return (j.where(~F.array_contains(F.col("dimension_route_ids"), F.col("route_id")))
             .select("vehicle_id", "route_id", "events", "dimension_route_ids"))


def speed_breach_candidates(bronze: DataFrame, dim: DataFrame, dim_ok: bool | None = None) -> DataFrame:
    """speed_breach rows with a speed, per dimension row with a rated speed."""
    rows = bronze.where((F.col("alert_type") == "speed_breach") & F.col("speed_kmh").isNotNull())
    rated = dim.where(F.col("max_speed_kmh").isNotNull())
    return with_dimension(rows, rated, ("max_speed_kmh",), dim_ok).where(F.col("_dim_vehicle").isNotNull())


def false_speed_breaches(bronze: DataFrame, dim: DataFrame, dim_ok: bool | None = None) -> DataFrame:
    """speed_breach events not above 115 % of the rated speed."""
    c = speed_breach_candidates(bronze, dim, dim_ok)
    return (c.where(~exceeds_pct(F.col("speed_kmh"), F.col("max_speed_kmh"), SPEED_BREACH_ABOVE_PCT))
             .select("vehicle_id", "event_time", *_LINEAGE, "speed_kmh",
                     F.col("max_speed_kmh").alias("rated_max_speed")))


def normal_rule_checks(bronze: DataFrame, dim: DataFrame, bounds: DataFrame,
                       dim_ok: bool | None = None, bounds_ok: bool | None = None) -> DataFrame:
    """Normal-labelled rows, per dimension row, with over_speed and outside_route."""
    rows = route_geofence(bronze.where(F.col("alert_type") == "normal"), bounds, bounds_ok)
    j = with_dimension(rows, dim, ("max_speed_kmh",), dim_ok)
    return j.withColumn("over_speed", F.col("speed_kmh") > F.col("max_speed_kmh"))


def normal_rule_breaks(bronze: DataFrame, dim: DataFrame, bounds: DataFrame,
                       dim_ok: bool | None = None, bounds_ok: bool | None = None) -> DataFrame:
    """Normal events above rated speed or outside their route box."""
    c = normal_rule_checks(bronze, dim, bounds, dim_ok, bounds_ok)
    return (c.where(F.coalesce(F.col("over_speed"), F.lit(False)) | F.coalesce(F.col("outside_route"), F.lit(False)))
             .select("vehicle_id", "event_time", *_LINEAGE, "over_speed", "outside_route"))


def unmatched_vehicles(bronze: DataFrame, dim: DataFrame, dim_ok: bool | None = None) -> DataFrame:
    """Vehicles that send telemetry but have no dimension row (exact text)."""
    per = bronze.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("events"),
                                           F.min("event_time").alias("first_event_time"),
                                           F.max("event_time").alias("last_event_time"))
    known = dim.select("vehicle_id").distinct()
    return join_small(per, known, "vehicle_id", "left_anti", checked=dim_ok)


def _rule_rows(agg: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<rule>_checked`` / ``<rule>_violations`` into rule rows."""
    structs = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_checked").cast("bigint").alias("checked"),
                        F.col(f"{r}_violations").cast("bigint").alias("violations")) for r in rules]
    return agg.select(F.inline(F.array(*structs)))


def telemetry_quality(bronze: DataFrame, dim: DataFrame, bounds: DataFrame,
                      dim_ok: bool | None = None, bounds_ok: bool | None = None) -> DataFrame:
    """Rows checked and violations for each telemetry rule, one row per rule.

    ``checked`` counts the bronze rows that a rule looks at, each once however many dimension rows its vehicle has;
    the two rules on sequences look at readings, of which repeated rows are one.

    Two passes: bronze joined with a one-row-per-vehicle dimension summary
    and the route boxes, and one bucketed scan of the readings for the
    odometer and fuel sequences.  Rules that count per dimension row count
    through the summary's arrays instead of multiplying the rows.
    """
    payload = ["vehicle_id", "event_time", "lat", "lon", "speed_kmh", "fuel_pct", "engine_temp_c",
               "odometer_km", "alert_type", "route_id"]
    any_null = None
    for c in payload:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    summary = dim.groupBy(F.col("vehicle_id").alias("_dim_vehicle")).agg(
        F.count(F.lit(1)).alias("_dim_rows"),
        F.collect_list("max_speed_kmh").alias("_rated"),
        F.collect_set("route_id").alias("_routes"))
    rows = route_geofence(bronze, bounds, bounds_ok)
    rows = join_small(rows, summary, rows["vehicle_id"] == summary["_dim_vehicle"], "left", checked=dim_ok)
    has_dim = F.col("_dim_vehicle").isNotNull()
    fuel, speed, label = F.col("fuel_pct"), F.col("speed_kmh"), F.col("alert_type")
    outside = F.coalesce(F.col("outside_route"), F.lit(False))
    breach = SPEED_BREACH_ABOVE_PCT
    false_breaches = F.when((label == "speed_breach") & speed.isNotNull() & has_dim, F.size(F.filter(
        "_rated", lambda r: ~(speed.cast("double") * 100.0 > r.cast("double") * float(breach))))).otherwise(0)
    over = F.size(F.filter("_rated", lambda r: speed > r))
    normal_breaks = F.when(label == "normal", F.when(~has_dim, outside.cast("int"))
                           .when(outside, F.col("_dim_rows")).otherwise(over)).otherwise(0)
    route_checked = has_dim & F.col("route_id").isNotNull()
    first = rows.agg(
        F.count(F.lit(1)).alias("missing_field_checked"),
        F.count_if(any_null).alias("missing_field_violations"),
        F.count_if(fuel.isNotNull()).alias("fuel_out_of_range_checked"),
        F.count_if(fuel.isNotNull() & ((fuel < 0) | (fuel > 100))).alias("fuel_out_of_range_violations"),
        F.count_if(route_checked).alias("route_mismatch_checked"),
        F.count_if(route_checked & ~F.array_contains("_routes", F.col("route_id"))).alias("route_mismatch_violations"),
        F.count_if((label == "speed_breach") & has_dim).alias("false_speed_breach_checked"),
        F.coalesce(F.sum(false_breaches), F.lit(0)).alias("false_speed_breach_violations"),
        F.count_if(label == "normal").alias("normal_rule_break_checked"),
        F.coalesce(F.sum(normal_breaks), F.lit(0)).alias("normal_rule_break_violations"))
    r = previous_readings(bronze, ["odometer_km", "fuel_pct", "alert_type"],
                          {"odometer_km": "_prev_km", "fuel_pct": "_prev_fuel"})
    normal_fuel = (F.col("alert_type") == "normal") & F.col("fuel_pct").isNotNull()
    second = r.agg(
        F.count_if(F.col("odometer_km").isNotNull()).alias("odometer_rollback_checked"),
        F.count_if(F.col("odometer_km") < F.col("_prev_km")).alias("odometer_rollback_violations"),
        F.count_if(normal_fuel).alias("fuel_rise_checked"),
        F.count_if(normal_fuel & (F.col("fuel_pct") > F.col("_prev_fuel"))).alias("fuel_rise_violations"))
    return _rule_rows(first, ["missing_field", "fuel_out_of_range", "route_mismatch", "false_speed_breach",
                              "normal_rule_break"]).unionByName(
        _rule_rows(second, ["odometer_rollback", "fuel_rise"]))


def out_of_order_windows(feed: DataFrame) -> DataFrame:
    """Feed rows older than the vehicle's newest window of any earlier batch."""
    per = feed.groupBy("vehicle_id", "ingestion_time").agg(F.max("window_end").alias("_batch_max"))
    prior = running_max_before(per, "vehicle_id", "ingestion_time", "_batch_max", "newest_before")
    j = feed.join(prior.select("vehicle_id", "ingestion_time", "newest_before"),
                  ["vehicle_id", "ingestion_time"])
    behind = F.floor(seconds_between(F.col("newest_before"), F.col("window_end")) / 60).cast("bigint")
    return (j.where(F.col("window_end") < F.col("newest_before"))
             .select("vehicle_id", "route_id", "window_end", "ingestion_time", "newest_before",
                     behind.alias("minutes_behind")))


def multi_route_windows(feed: DataFrame) -> DataFrame:
    """(vehicle, window) pairs reported on more than one route, null counting as a route."""
    per = feed.groupBy("vehicle_id", "window_start").agg(
        (F.count_distinct("route_id") + F.max(F.col("route_id").isNull().cast("int"))).alias("route_count"),
        F.array_sort(F.collect_set("route_id")).alias("route_ids"))
    return per.where(F.col("route_count") > 1).select(
        "vehicle_id", "window_start", F.col("route_count").cast("bigint"), "route_ids")


def latest_escalation(feed: DataFrame) -> DataFrame:
    """Per vehicle: escalation of its latest window, the worst reached, and level counts."""
    e = window_escalation(feed).withColumn("_rank", escalation_rank("escalation_level"))
    key = F.struct((-F.unix_micros("window_end")).alias("a"), F.col("route_id").isNull().alias("b"),
                   F.col("route_id").alias("c"), (-F.col("_rank")).alias("d"))
    agg = e.groupBy("vehicle_id").agg(
        F.max("window_end").alias("latest_window_end"),
        F.min_by("escalation_level", key).alias("latest_level"),
        F.max("_rank").alias("_worst"),
        F.count_if(F.col("escalation_level") == "CRITICAL").alias("critical_windows"),
        F.count_if(F.col("escalation_level") == "WARNING").alias("warning_windows"))
    worst = F.when(F.col("_worst") == 2, "CRITICAL").when(F.col("_worst") == 1, "WARNING").otherwise("NORMAL")
    return agg.select("vehicle_id", "latest_window_end", "latest_level", worst.alias("worst_level"),
                      "critical_windows", "warning_windows")


def late_event_drop(bronze: DataFrame) -> DataFrame:
    """The rows that a one-minute watermark drops when bronze arrives in 30-second micro-batches."""
    return (with_late_mark(bronze).where("late")
            .select("vehicle_id", "route_id", "event_time", *_LINEAGE, "window_start", "batch_start",
                    "late_threshold"))


def late_drop_counts(dropped: DataFrame) -> DataFrame:
    """Dropped rows per micro-batch."""
    return dropped.groupBy("batch_start").agg(F.count(F.lit(1)).alias("dropped_rows")).orderBy("batch_start")


def label_rule_agreement(classified: DataFrame) -> DataFrame:
    """How often the sent label equals the label the threshold rules derive."""
    return (classified.groupBy("sent_type", "rule_type").agg(F.count(F.lit(1)).alias("events"))
                      .withColumn("agree", F.coalesce(F.col("sent_type") == F.col("rule_type"), F.lit(False)))
                      .orderBy(F.col("events").desc(), F.col("sent_type").asc_nulls_last(), "rule_type"))


def layer_reconciliation(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per vehicle of bronze: its events, its windows and their events, and its current alert.

    A window that the dimension doubled counts once.
    """
    events = bronze.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("bronze_events"))
    windows = (silver.groupBy("vehicle_id", "window_start", "route_id").agg(F.max("event_count").alias("_events"))
               .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("windows"), F.sum("_events").alias("window_events")))
    return (events.join(windows, "vehicle_id", "left")
            .join(gold.select("vehicle_id", "alert_status", "severity"), "vehicle_id", "left")
            .select("vehicle_id", "bronze_events", F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
                    F.coalesce("window_events", F.lit(0)).cast("bigint").alias("window_events"),
                    "alert_status", "severity"))
