"""Streams equal their batch counterparts over the rows they have emitted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.alerts import latest_per_vehicle, with_status
from fleetlens.operators.windows import silver_rows, threshold_silver_rows
from fleetlens.plans import jobs
from fleetlens.plans.context import FleetTables
from fleetlens.schemas import BRONZE, SILVER, names
from fleetlens.sources.workspace import data_files
from fleetlens.streaming.stages import dealt_for_sliding
from tests.oracle import assert_same_rows

NO_STAMP = [c for c in names(SILVER) if c != "ingestion_time"]


def _closed(df, bronze):
    m = bronze.agg(F.max("event_time")).first()[0]
    return df.where(F.col("window_end") <= F.lit(m) - F.expr("INTERVAL 1 MINUTE"))


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return FleetTables(spark, sf001)


def test_bronze_stream_equals_batch_and_rejects_complete_it(spark, sf001, tables):
    streamed = jobs.bronze_ingest(spark, sf001)
    cols = [c for c in names(BRONZE) if c != "ingestion_time"]
    assert_same_rows(_rows(streamed, cols), _rows(tables.bronze(), cols))
    rejects = jobs.bronze_rejects(spark, sf001)
    assert streamed.count() + rejects.count() == tables.messages().count()
    reasons = {r[0] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "malformed", "missing_vehicle_id"}


def test_silver_stream_equals_backfill_on_closed_windows(spark, sf001, tables):
    streamed = jobs.silver_windows(spark, sf001)
    backfill = jobs.silver_backfill(spark, sf001)
    assert_same_rows(_rows(streamed, NO_STAMP), _rows(_closed(backfill, tables.bronze()), NO_STAMP), digits=9)
    # The backfill also holds the still-open newest windows.
    assert backfill.count() >= streamed.count()


def test_sliding_stream_equals_batch(spark, sf001, tables):
    streamed = jobs.sliding_window_stats(spark, sf001)
    batch = silver_rows(tables.bronze(), tables.dimension(), "5 minutes", "1 minute")
    assert_same_rows(_rows(streamed, NO_STAMP), _rows(_closed(batch, tables.bronze()), NO_STAMP), digits=9)


def test_sliding_windows_deal_a_large_backlog_out(spark, sf001, tables):
    path = tables.bronze_path()
    dealt = dealt_for_sliding(tables.bronze(), path, task_bytes=10_000)
    stored = sum(size for _, size in data_files(spark, path))
    assert dealt.rdd.getNumPartitions() == max(-(-stored // 10_000), spark.sparkContext.defaultParallelism) > 8
    sizes = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[1] == tables.bronze().count() and sizes[0] < sizes[1] / 4
    whole = dealt_for_sliding(tables.bronze(), path, task_bytes=stored)
    assert whole.rdd.getNumPartitions() == tables.bronze().rdd.getNumPartitions()


def test_threshold_stream_equals_batch(spark, sf001, tables):
    streamed = jobs.threshold_silver_windows(spark, sf001)
    batch = threshold_silver_rows(tables.bronze(), tables.dimension(), tables.bounds())
    assert_same_rows(_rows(streamed, NO_STAMP), _rows(_closed(batch, tables.bronze()), NO_STAMP), digits=9)


def test_chain_gold_is_latest_closed_window_per_vehicle(spark, sf001, tables):
    gold = jobs.fleet_stream_chain(spark, sf001)
    silver = _closed(silver_rows(tables.bronze(), tables.dimension(), "1 minute"), tables.bronze())
    latest = with_status(latest_per_vehicle(silver))
    cols = ["vehicle_id", "alert_type", "severity", "alert_status", "avg_speed_kmh", "avg_engine_temp_c",
            "min_fuel_pct", "anomaly_event_count", "last_lat", "last_lon", "window_start", "window_end"]
    assert_same_rows(_rows(gold, cols), _rows(latest, cols), digits=9)
    assert gold.count() == gold.select("vehicle_id").distinct().count()
    bad = gold.where("(alert_status = 'OPEN' AND (alert_raised_at IS NULL OR resolved_at IS NOT NULL)) OR "
                     "(alert_status = 'RESOLVED' AND (resolved_at IS NULL OR alert_raised_at IS NOT NULL))")
    assert bad.count() == 0


def test_stream_status_reports_every_stream(spark, sf0001):
    status = jobs.stream_status(spark, sf0001)
    rows = {r["name"]: r for r in status.collect()}
    assert set(rows) == {"bronze", "bronze_rejects", "silver", "gold"}
    assert all(r["id"] and r["run_id"] and r["message"] for r in rows.values())


def test_threshold_chain_gold_is_latest_closed_threshold_window(spark, sf001, tables):
    gold = jobs.threshold_fleet_chain(spark, sf001)
    silver = _closed(threshold_silver_rows(tables.bronze(), tables.dimension(), tables.bounds()), tables.bronze())
    latest = with_status(latest_per_vehicle(silver))
    cols = ["vehicle_id", "alert_type", "severity", "alert_status", "avg_speed_kmh", "min_fuel_pct",
            "anomaly_event_count", "window_start", "window_end"]
    assert_same_rows(_rows(gold, cols), _rows(latest, cols), digits=9)
    assert gold.where("alert_type NOT IN ('normal', 'engine_overheat', 'fuel_critical', 'speed_breach', "
                      "'route_deviation', 'gps_signal_loss')").count() == 0


def test_service_mode_starts_empty_and_picks_up_new_files(spark, sf0001):
    import time

    from fleetlens.sources.workspace import new_run_dir
    from fleetlens.streaming.pipeline import FleetChain, stream_status

    t = FleetTables(spark, sf0001)
    root = new_run_dir(spark, "service-test")
    landing = f"{root}/landing"
    spark.createDataFrame([], t.messages().schema).write.parquet(landing)
    chain = FleetChain(spark, landing, t.dimension(), f"{root}/pipeline", quarantine=True)
    queries = chain.start({"processingTime": "1 second"})
    try:
        assert {r.name for r in stream_status(spark, queries).collect()} == \
            {"bronze", "bronze_rejects", "silver", "gold"}
        t.messages().coalesce(1).write.mode("append").parquet(landing)
        # Windows close in a later trigger than the data that closes them; wait for gold to see them.
        deadline = time.monotonic() + 60
        while True:
            chain.drain()
            if chain.gold().count() > 0 or time.monotonic() > deadline:
                break
            time.sleep(1)
    finally:
        chain.stop()
    assert chain.bronze().count() + chain.rejects().count() == t.messages().count()
    assert chain.silver().count() > 0 and chain.gold().count() > 0
