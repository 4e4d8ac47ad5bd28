"""One function per job, each taking (spark, tables_dir) and returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``.  Jobs that
write (streams, layouts, snapshots) do so in a fresh run folder under the
session's checkpoint directory and return a DataFrame that reads the
written table back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts as alert_ops
from fleetlens.operators.drift import level_shifts
from fleetlens.operators.ingest import PAYLOAD_COLUMNS, payload_rows, rejected_messages, repaired_messages
from fleetlens.operators.lags import hourly_lags, rolling_percentiles
from fleetlens.operators.positions import routes_at
from fleetlens.operators.rules import route_geofence as geofence_op
from fleetlens.operators.rules import threshold_alerts as threshold_op
from fleetlens.operators.rules import window_escalation as escalation_op
from fleetlens.operators.windows import enrich_vehicle, latest_window_stats, silver_rows, speed_utilization
from fleetlens.plans import audits, deliveries, erasure, incidents, repair, reports
from fleetlens.plans import trips as trips_plan
from fleetlens.plans.context import FleetTables
from fleetlens.schemas import BRONZE, SILVER
from fleetlens.sources import dimension as dimension_src
from fleetlens.sources.envelope import encode_envelope as encode_op
from fleetlens.sources.envelope import publish_messages
from fleetlens.sources.layers import (
    BRONZE_TABLE,
    GOLD_TABLE,
    SILVER_TABLE,
    create_layers,
    describe_layers,
    enforce_schema,
    load_dimension_table,
)
from fleetlens.sources.sinks import TARGET_FILE_BYTES, clustered_write, read_partitioned
from fleetlens.sources.tables import read_table, table_path
from fleetlens.sources.workspace import checkpoint_root, data_files, new_run_dir
from fleetlens.streaming.clock_windows import read_clock_windows, start_clock_windows
from fleetlens.streaming.gold import read_gold, start_gold
from fleetlens.streaming.live_windows import read_live_windows, start_live_windows
from fleetlens.streaming.offset_ledger import read_ledger, start_offset_ledger
from fleetlens.streaming.pipeline import FleetChain, stream_status as status_op
from fleetlens.streaming.silence_alarms import read_alarms, start_silence_alarms
from fleetlens.streaming.stages import (
    BACKFILL_TRIGGER,
    start_bronze,
    start_rejects,
    start_silver,
    start_unique_readings,
)

# Clock of the trailing-period reports over the stored feed.
REPORT_NOW = datetime(2025, 3, 4, 12, 0, 0, tzinfo=timezone.utc)
REPORT_PERIOD = "1 hour"


def _t(spark: SparkSession, tables_dir: str) -> FleetTables:
    return FleetTables(spark, tables_dir)


# ---------------------------------------------------------------- alert table reports

def alert_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's current alert with rounded metrics, most severe first."""
    return reports.alert_board(_t(spark, tables_dir).alerts())


def alert_board_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert board without temperature and update time, critical then medium first."""
    return reports.alert_board_brief(_t(spark, tables_dir).alerts())


def alert_board_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle, driver, severity, type and status of every alert, critical and high first."""
    return reports.alert_board_check(_t(spark, tables_dir).alerts())


def fleet_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current alert, rounded metrics, rated speed and last position per vehicle, for the live map."""
    return reports.fleet_status(_t(spark, tables_dir).alerts())


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet size, open alerts, critical alerts and the share of resolved vehicles."""
    return reports.fleet_kpis(_t(spark, tables_dir).alerts())


def severity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles and percentage per severity level."""
    return reports.severity_share(_t(spark, tables_dir).alerts())


def route_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes ranked by the total risk weight of their vehicles' current alerts."""
    return reports.route_risk(_t(spark, tables_dir).alerts())


def top_risk_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten open alerts with the highest risk weight, then anomaly count."""
    return reports.top_risk_vehicles(_t(spark, tables_dir).alerts(), k=10)


def fuel_critical_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose lowest fuel reading is below 15 percent, lowest first."""
    return reports.fuel_critical_vehicles(_t(spark, tables_dir).alerts(), below=15.0)


# ---------------------------------------------------------------- window feed reports

def recent_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest rows of the window feed."""
    return reports.recent_windows(_t(spark, tables_dir).feed(), k=10)


def silver_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rows per last label and severity, largest first."""
    return reports.label_distribution(_t(spark, tables_dir).feed())


def route_sla(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW,
              period: str = REPORT_PERIOD) -> DataFrame:
    """Share of clean windows per route in the ``period`` before ``now`` (later windows count too)."""
    return reports.route_sla(_t(spark, tables_dir).feed(), now, period)


def speed_histogram(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW,
                    period: str = REPORT_PERIOD) -> DataFrame:
    """Windows per bucket of speed as a share of rated speed, over the same period as route_sla."""
    return reports.speed_histogram(_t(spark, tables_dir).feed(), now, period)


def window_escalation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-level escalation of every feed window from its worst readings."""
    e = escalation_op(_t(spark, tables_dir).feed())
    return e.select("vehicle_id", "route_id", "window_start", "window_end", "escalation_level",
                    "escalation_type")


def latest_escalation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: escalation of its latest window, the worst level reached and level counts."""
    return audits.latest_escalation(_t(spark, tables_dir).feed())


def out_of_order_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed windows older than the vehicle's newest window of an earlier batch."""
    return audits.out_of_order_windows(_t(spark, tables_dir).feed())


def multi_route_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vehicle, minute) pairs reported on more than one route."""
    return audits.multi_route_windows(_t(spark, tables_dir).feed())


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed batch: rows received, vehicles kept, and open and resolved winners."""
    return alert_ops.status_counts(_t(spark, tables_dir).feed())


def enforce_window_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails on columns outside the silver schema; returns the rows it would reject.

    The feed is read with the schema its files carry, not the declared one,
    so an extra or retyped column is seen instead of silently dropped.
    """
    feed = spark.read.option("mergeSchema", "true").parquet(table_path(tables_dir, "vehicle_window_stats"))
    _, rejected = enforce_schema(feed, SILVER, key="vehicle_id")
    return rejected


# ---------------------------------------------------------------- alert upsert

def _gold_run(spark: SparkSession, tables_dir: str, job: str, **options) -> DataFrame:
    t = _t(spark, tables_dir)
    root = new_run_dir(spark, job)
    q = start_gold(spark, table_path(tables_dir, "vehicle_window_stats"), f"{root}/gold",
                   f"{root}/_checkpoints/gold", BACKFILL_TRIGGER,
                   initial=table_path(t.tables_dir, "fleet_alerts"), **options)
    q.awaitTermination()
    return read_gold(spark, f"{root}/gold", initial=table_path(t.tables_dir, "fleet_alerts"))


def gold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert table after streaming the window feed into the stored alerts, batch by batch."""
    return _gold_run(spark, tables_dir, "gold_alerts")


def gold_alerts_keep_raised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert upsert that keeps an alert's first opening time while it stays open."""
    return _gold_run(spark, tables_dir, "gold_alerts_keep_raised", keep_raised=True)


def gold_alerts_unguarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert upsert without the recency test: a late older window overwrites newer state."""
    return _gold_run(spark, tables_dir, "gold_alerts_unguarded", guarded=False)


def gold_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert upsert with every micro-batch applied twice, failing if the replay changes anything."""
    return _gold_run(spark, tables_dir, "gold_replay", replay_check=True)


def alert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed between the stored alerts and the alerts after the upsert run."""
    before = _t(spark, tables_dir).alerts()
    return alert_ops.alert_changes(before, gold_alerts(spark, tables_dir))


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state the alert table goes through in the upsert run, with the time each was valid."""
    t = _t(spark, tables_dir)
    return alert_ops.alert_history(t.alerts(), t.feed())


# ---------------------------------------------------------------- bronze audits

def bronze_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per sent label and severity, largest first."""
    return reports.label_distribution(_t(spark, tables_dir).bronze().select("alert_type", "severity"))


def offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset runs and repeated offsets per broker partition in bronze."""
    return audits.offset_audit(_t(spark, tables_dir).bronze())


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads held at more than one offset of a partition (at-least-once duplicates)."""
    return audits.resent_messages(_t(spark, tables_dir).messages())


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of broker time: throughput, anomaly share and event, broker and ingest lags."""
    return audits.ingest_metrics(_t(spark, tables_dir).bronze())


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of event-to-broker lag per hour."""
    return audits.ingest_lag_percentiles(_t(spark, tables_dir).bronze())


def odometer_rollbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose odometer is below the vehicle's previous reading."""
    return audits.odometer_rollbacks(_t(spark, tables_dir).bronze())


def fuel_rises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal readings whose fuel is above the vehicle's previous reading."""
    return audits.fuel_rises(_t(spark, tables_dir).bronze())


def route_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose events name a route that none of their dimension rows lists."""
    t = _t(spark, tables_dir)
    return audits.route_mismatches(t.bronze(), t.dimension(), t.is_small("vehicle_reference"))


def false_speed_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """speed_breach events not above 115 percent of the rated speed."""
    t = _t(spark, tables_dir)
    return audits.false_speed_breaches(t.bronze(), t.dimension(), t.is_small("vehicle_reference"))


def normal_rule_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal events above rated speed or outside their route box."""
    t = _t(spark, tables_dir)
    return audits.normal_rule_breaks(t.bronze(), t.dimension(), t.bounds(),
                                     t.is_small("vehicle_reference"), t.is_small("route_bounds"))


def unmatched_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that send telemetry but have no dimension row."""
    t = _t(spark, tables_dir)
    return audits.unmatched_vehicles(t.bronze(), t.dimension(), t.is_small("vehicle_reference"))


def telemetry_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows checked and violations for each telemetry rule."""
    t = _t(spark, tables_dir)
    return audits.telemetry_quality(t.bronze(), t.dimension(), t.bounds(),
                                    t.is_small("vehicle_reference"), t.is_small("route_bounds"))


def late_event_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped as late; the per-micro-batch counts are written to ``<run>/dropped_per_batch``."""
    root = new_run_dir(spark, "late_event_drop")
    dropped = audits.late_event_drop(_t(spark, tables_dir).bronze())
    dropped.write.parquet(f"{root}/dropped_rows")
    written = spark.read.parquet(f"{root}/dropped_rows")
    audits.late_drop_counts(written).write.parquet(f"{root}/dropped_per_batch")
    return written


def route_geofence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze position flagged against its route's bounding box."""
    t = _t(spark, tables_dir)
    g = geofence_op(t.bronze(), t.bounds(), t.is_small("route_bounds"))
    return g.select("vehicle_id", "route_id", "event_time", "kafka_partition", "kafka_offset", "lat", "lon",
                    "outside_route")


def routes_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routes on which every bronze position lies, whatever route its message names."""
    t = _t(spark, tables_dir)
    return routes_at(t.bronze(), t.bounds()).select("vehicle_id", "event_time", "kafka_partition", "kafka_offset", "lat", "lon",
                                                    "route_id", "found_routes")


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vehicle's engine temperature readings moved most to another level, and by how much."""
    return level_shifts(_t(spark, tables_dir).bronze())


def rolling_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-to-broker lag percentiles of the last 24 hours, for every hour, from stored hourly summaries."""
    path = new_run_dir(spark, "rolling_lag_percentiles") + "/hourly_lags"
    hourly_lags(_t(spark, tables_dir).bronze()).write.parquet(path)
    return rolling_percentiles(spark.read.parquet(path))


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze event labelled by the threshold rules, beside the label the device sent."""
    t = _t(spark, tables_dir)
    c = threshold_op(t.bronze(), t.dimension(), t.bounds(), dim_ok=t.is_small("vehicle_reference"),
                     bounds_ok=t.is_small("route_bounds"))
    return c.select("vehicle_id", "event_time", "kafka_partition", "kafka_offset",
                    F.col("alert_type").alias("sent_type"), "rule_type", "rule_severity")


def label_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the sent label agrees with the threshold label."""
    return audits.label_rule_agreement(threshold_alerts(spark, tables_dir))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the bronze, silver, dimension and gold layers."""
    t = _t(spark, tables_dir)
    parts = [("bronze", t.bronze()), ("silver", t.feed()), ("dimension", t.dimension()), ("gold", t.alerts())]
    out = None
    for layer, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips: runs of a vehicle's readings on one known route without a gap above 20 minutes."""
    t = _t(spark, tables_dir)
    routes = t.dimension().select("route_id").union(t.bounds().select("route_id")).distinct()
    trips = trips_plan.trips(t.bronze(), routes)
    return trips.select(*trips_plan.TRIP_KEYS, "trip_start", "last_reading", "readings",
                        F.round((F.unix_micros("last_reading") - F.unix_micros("trip_start")) / F.lit(60_000_000.0), 3)
                        .alias("duration_min"),
                        (F.col("last_odometer_km") - F.col("first_odometer_km")).cast("double").alias("distance_km"))


def _delivery_progress(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    booked, path = read_table(spark, tables_dir, "deliveries"), new_run_dir(spark, job) + "/leg_readings"
    deliveries.leg_readings(_t(spark, tables_dir).bronze(), booked).write.parquet(path)
    return deliveries.delivery_progress(booked, spark.read.parquet(path))


def sla_breach_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery under a deadline, judged half-way: when it should arrive, and whether that is too late."""
    return _delivery_progress(spark, tables_dir, "sla_breach_prediction").drop("arrived_at")


def delivery_sla_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: deliveries on time, late or not arrived, and how well the half-way prediction foresaw the late ones."""
    return deliveries.delivery_sla_report(_delivery_progress(spark, tables_dir, "delivery_sla_report"))


def deliveries_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries under way while their vehicle has an alert, with the minutes left until their deadline."""
    found = incidents.alert_incidents(silver_backfill(spark, tables_dir))
    return deliveries.deliveries_at_risk(_delivery_progress(spark, tables_dir, "deliveries_at_risk"),
                                         read_table(spark, tables_dir, "deliveries"), found)


def alert_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident log: when each vehicle's alerts opened and resolved, their worst severity and the delay until seen."""
    return incidents.alert_incidents(_t(spark, tables_dir).feed())


def fleet_last_seen(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Every vehicle's last contact and last known position at ``now``, silent vehicles included."""
    t = _t(spark, tables_dir)
    return incidents.fleet_last_seen(t.bronze(), t.dimension(), now)


def reject_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages dropped for want of a vehicle id, published again with the id of their key, and ingested."""
    root = new_run_dir(spark, "reject_recovery")
    publish_messages(repaired_messages(_t(spark, tables_dir).messages()), path=f"{root}/messages")
    start_bronze(spark, f"{root}/messages", f"{root}/bronze/raw_telemetry", f"{root}/_checkpoints/bronze",
                 BACKFILL_TRIGGER).awaitTermination()
    recovered = spark.read.schema(BRONZE).parquet(f"{root}/bronze/raw_telemetry")
    return recovered.select(*PAYLOAD_COLUMNS, F.col("kafka_partition").alias("source_partition"),
                            F.col("kafka_offset").alias("source_offset"))


# ---------------------------------------------------------------- windows in batch

def silver_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All one-minute windows of bronze, newest included, overwriting a silver table."""
    t = _t(spark, tables_dir)
    target = new_run_dir(spark, "silver_backfill") + "/vehicle_window_stats"
    rows = silver_rows(t.bronze(), t.dimension(), "1 minute", broadcast_ok=t.is_small("vehicle_reference"))
    rows.write.mode("overwrite").parquet(target)
    return spark.read.schema(SILVER).parquet(target)


def silver_late_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that lost late events, computed anew and put back into the silver table; the rows written."""
    t, root = _t(spark, tables_dir), new_run_dir(spark, "silver_late_repair")
    silver, repaired = f"{root}/silver/vehicle_window_stats", f"{root}/repaired_windows"
    small = t.is_small("vehicle_reference")
    marked = audits.with_late_mark(t.bronze())
    closed = t.bronze().agg((F.max("event_time") - F.expr("INTERVAL 1 MINUTE")).alias("_closed_at"))
    streamed = silver_rows(marked.where("NOT late"), t.dimension(), broadcast_ok=small)
    # One row: the watermark after the last micro-batch.
    repair.write_silver_by_hour(streamed.join(F.broadcast(closed), F.col("window_end") <= F.col("_closed_at")), silver)
    repair.affected_windows(marked.where("late")).write.parquet(f"{root}/affected_windows")
    affected = spark.read.parquet(f"{root}/affected_windows")
    repair.repaired_windows(t.bronze(), t.dimension(), affected, small).write.parquet(repaired)
    repair.replace_windows(spark, silver, spark.read.parquet(repaired))
    return spark.read.parquet(repaired)


def daily_vehicle_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day windows per vehicle and route over all bronze rows."""
    t = _t(spark, tables_dir)
    return silver_rows(t.bronze(), t.dimension(), "1 day", broadcast_ok=t.is_small("vehicle_reference"))


def attention_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's latest one-minute window, enriched, most severe first."""
    t = _t(spark, tables_dir)
    latest = latest_window_stats(t.bronze(), "1 minute")
    enriched = speed_utilization(enrich_vehicle(latest, t.dimension(), t.is_small("vehicle_reference")))
    return reports.attention_now(enriched)


# ---------------------------------------------------------------- streams

def _chain(spark: SparkSession, tables_dir: str, job: str, threshold: bool = False,
           quarantine: bool = False, catalog: bool = False) -> FleetChain:
    t = _t(spark, tables_dir)
    return FleetChain(spark, table_path(t.tables_dir, "telemetry_messages"), t.dimension(),
                      new_run_dir(spark, job), bounds=t.bounds() if threshold else None,
                      quarantine=quarantine, catalog=catalog)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages streamed into bronze (and rejects into quarantine), read back."""
    chain = _chain(spark, tables_dir, "bronze_ingest", quarantine=True)
    p = chain.paths
    queries = [start_bronze(spark, chain.messages, p.bronze, p.checkpoint("bronze"), BACKFILL_TRIGGER),
               start_rejects(spark, chain.messages, p.rejects, p.checkpoint("bronze_rejects"), BACKFILL_TRIGGER)]
    for q in queries:
        q.awaitTermination()
    return chain.bronze()


def bronze_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the ingest drops, streamed into the quarantine table with the reason."""
    chain = _chain(spark, tables_dir, "bronze_rejects", quarantine=True)
    p = chain.paths
    start_rejects(spark, chain.messages, p.rejects, p.checkpoint("bronze_rejects"),
                  BACKFILL_TRIGGER).awaitTermination()
    return chain.rejects()


def _silver_stream(spark: SparkSession, tables_dir: str, job: str, slide: str | None = None,
                   size: str = "1 minute", threshold: bool = False) -> DataFrame:
    """Stream the bronze layer table into closed windows, in one micro-batch, and read them back."""
    t = _t(spark, tables_dir)
    chain = _chain(spark, tables_dir, job, threshold=threshold)
    p = chain.paths
    start_silver(spark, t.bronze_path(), chain.dim, p.silver, p.checkpoint("silver"), BACKFILL_TRIGGER,
                 size=size, slide=slide, bounds=chain.bounds).awaitTermination()
    return chain.silver()


def silver_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze streamed into closed one-minute windows under a one-minute watermark, enriched."""
    return _silver_stream(spark, tables_dir, "silver_windows")


def sliding_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute windows sliding by one minute, emitted when closed."""
    return _silver_stream(spark, tables_dir, "sliding_window_stats", size="5 minutes", slide="1 minute")


def threshold_silver_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver windows with labels derived from readings by the threshold rules."""
    return _silver_stream(spark, tables_dir, "threshold_silver_windows", threshold=True)


def unique_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze streamed into a table that holds each reading once, and read back."""
    root = new_run_dir(spark, "unique_readings")
    start_unique_readings(spark, _t(spark, tables_dir).bronze_path(), f"{root}/unique_readings",
                          f"{root}/_checkpoints/unique_readings", BACKFILL_TRIGGER).awaitTermination()
    return spark.read.schema(BRONZE).parquet(f"{root}/unique_readings")


def vehicle_clock_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute windows closed by each vehicle's own clock, so that one fast clock can't close those of others."""
    t, root = _t(spark, tables_dir), new_run_dir(spark, "vehicle_clock_windows")
    start_clock_windows(spark, t.bronze_path(), t.dimension(), root, BACKFILL_TRIGGER).awaitTermination()
    return read_clock_windows(spark, root)


def live_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute windows as every micro-batch brings them up to date, those still open included."""
    t, root = _t(spark, tables_dir), new_run_dir(spark, "live_windows")
    start_live_windows(spark, t.bronze_path(), root, BACKFILL_TRIGGER).awaitTermination()
    return read_live_windows(spark, root, t.dimension(), t.is_small("vehicle_reference"))


def silence_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alarm for each time that a vehicle stopped reporting for over 15 minutes, and when it was heard again."""
    root = new_run_dir(spark, "silence_alarms")
    start_silence_alarms(spark, _t(spark, tables_dir).bronze_path(), root, trigger=BACKFILL_TRIGGER).awaitTermination()
    return read_alarms(spark, root)


def offset_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broker partition and hourly delivery: its messages, how many offsets were new, and how many are missing."""
    root = new_run_dir(spark, "offset_ledger")
    start_offset_ledger(spark, table_path(tables_dir, "telemetry_messages"), root, BACKFILL_TRIGGER).awaitTermination()
    return read_ledger(spark, root)


def fleet_stream_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold streams run to completion; the resulting alert table."""
    chain = _chain(spark, tables_dir, "fleet_stream_chain", quarantine=True)
    chain.run_backfill()
    return chain.gold()


def fleet_catalog_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three streams run into the catalogue tables, and those tables reconciled per vehicle.

    Afterwards ``bronze.raw_telemetry``, ``silver.vehicle_window_stats`` and
    ``gold.fleet_alerts`` show this run.
    """
    create_layers(spark, location=f"{checkpoint_root(spark)}/fleetlens-warehouse")
    _chain(spark, tables_dir, "fleet_catalog_run", catalog=True).run_backfill()
    return audits.layer_reconciliation(spark.table(BRONZE_TABLE), spark.table(SILVER_TABLE), spark.table(GOLD_TABLE))


def threshold_fleet_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream chain on the threshold path; the resulting alert table."""
    chain = _chain(spark, tables_dir, "threshold_fleet_chain", threshold=True)
    chain.run_backfill()
    return chain.gold()


def stream_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of the chain's running streams, the quarantine's included, taken after each has run a batch."""
    chain = _chain(spark, tables_dir, "stream_status", quarantine=True)
    queries = chain.start({"processingTime": "1 second"})
    try:
        chain.drain()
        status = status_op(spark, queries)
        rows = status.collect()
    finally:
        chain.stop()
    return spark.createDataFrame(rows, status.schema)


# ---------------------------------------------------------------- layouts and tables

def setup_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the layer databases and tables if missing, replace the dimension, list columns."""
    create_layers(spark, location=f"{checkpoint_root(spark)}/fleetlens-warehouse")
    load_dimension_table(spark, _t(spark, tables_dir).dimension())
    return describe_layers(spark)


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """vehicle_ids with more than one dimension row (none means the key is unique).

    The outcome of the load check is recorded under ``<run>/load_status``:
    ``failed`` with the number of repeated keys, or ``passed``.
    """
    root = new_run_dir(spark, "dimension_key_check")
    dups = dimension_src.check_dimension_key(_t(spark, tables_dir).dimension(), fail=False)
    dups.write.parquet(f"{root}/repeated_keys")
    found = spark.read.parquet(f"{root}/repeated_keys")
    (found.agg(F.count(F.lit(1)).alias("repeated_keys"))
          .select(F.when(F.col("repeated_keys") > 0, "failed").otherwise("passed").alias("status"),
                  "repeated_keys")
          .write.parquet(f"{root}/load_status"))
    return found


def encode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze events encoded back into broker messages (key and JSON value), written to files and read back."""
    target = new_run_dir(spark, "encode_envelope") + "/messages"
    publish_messages(encode_op(_t(spark, tables_dir).bronze()), path=target)
    return spark.read.parquet(target)


def envelope_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze encoded as messages, written, read back and parsed by the bronze rules."""
    target = new_run_dir(spark, "envelope_roundtrip") + "/messages"
    publish_messages(encode_op(_t(spark, tables_dir).bronze()), path=target)
    return payload_rows(spark.read.parquet(target))


def partitioned_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze written with one folder per route and read back."""
    return read_partitioned(spark, _t(spark, tables_dir).route_layout_path(), BRONZE)


def route_pruned_scan(spark: SparkSession, tables_dir: str, route: str = "R101") -> DataFrame:
    """One route's bronze rows, read from the route-partitioned layout (partition pruning)."""
    return read_partitioned(spark, _t(spark, tables_dir).route_layout_path(), BRONZE, value=route)


def clustered_bronze(spark: SparkSession, tables_dir: str, least_files: int = 64) -> DataFrame:
    """Bronze written by vehicle and time together, so that a search by either reads few files, and read back."""
    t, target = _t(spark, tables_dir), new_run_dir(spark, "clustered_bronze") + "/raw_telemetry"
    size = sum(n for _, n in data_files(spark, t.bronze_path()))
    clustered_write(t.bronze(), target, "vehicle_id", "event_time", max(least_files, size // TARGET_FILE_BYTES))
    return spark.read.schema(BRONZE).parquet(target)


def vehicle_erasure(spark: SparkSession, tables_dir: str, vehicle: str = "VH9990001") -> DataFrame:
    """One vehicle erased from copies of every layer and the quarantine: rows before, erased and left in each."""
    t, root = _t(spark, tables_dir), new_run_dir(spark, "vehicle_erasure")
    by_id, same = F.upper(F.trim("vehicle_id")), erasure.same_vehicle(F.col("vehicle_id"), vehicle)
    key = F.col("key").cast("string")
    named = F.upper("raw_value").contains(vehicle.strip().upper())
    layers = {"bronze": (t.bronze(), by_id, same),
              "quarantine": (rejected_messages(t.messages(), keep=("key",)), F.upper(F.trim(key)),
                             F.coalesce(erasure.same_vehicle(key, vehicle), F.lit(False)) | F.coalesce(named, F.lit(False))),
              "silver": (t.feed(), by_id, same), "gold": (t.alerts(), by_id, same), "dimension": (t.dimension(), by_id, same)}
    report = []
    for layer, (rows, by, matches) in layers.items():
        erasure.store_layer(rows, f"{root}/{layer}", by)
        report.append((layer, *erasure.erase_rows(spark, f"{root}/{layer}", matches)))
    return spark.createDataFrame(report, "layer string, rows_before bigint, rows_erased bigint, rows_left bigint")
