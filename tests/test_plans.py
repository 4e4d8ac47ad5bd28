"""Plan shapes: no Python in the hot path, one shuffle per window aggregation, checked broadcasts."""

from __future__ import annotations

import pytest

from fleetlens.operators.ingest import bronze_rows
from fleetlens.operators.windows import silver_rows
from fleetlens.plans import jobs
from fleetlens.plans.context import FleetTables

BATCH_JOBS = ["attention_now", "silver_backfill", "daily_vehicle_stats", "alert_board", "route_sla",
              "speed_histogram", "route_risk", "status_counts", "latest_escalation", "out_of_order_windows",
              "offset_audit", "resent_messages", "ingest_metrics", "ingest_lag_percentiles",
              "odometer_rollbacks", "fuel_rises", "route_mismatches", "false_speed_breaches",
              "normal_rule_breaks", "unmatched_vehicles", "telemetry_quality", "threshold_alerts",
              "route_geofence", "label_rule_agreement", "late_event_drop", "encode_envelope"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_window_stats_shuffle_once_and_broadcast_the_dimension(spark, sf001):
    t = FleetTables(spark, sf001)
    df = silver_rows(t.bronze(), t.dimension(), broadcast_ok=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.count()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastHashJoin" in final
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = [line for line in formatted.splitlines() if "ReadSchema" in line and "speed_kmh" in line]
    assert schemas and all("odometer_km" not in s and "ingestion_time" not in s for s in schemas)


def test_large_dimension_is_not_broadcast(spark, sf001):
    t = FleetTables(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(silver_rows(t.bronze(), t.dimension(), broadcast_ok=False))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and "BroadcastExchange" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.route_sla(spark, sf001))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan


def test_each_message_is_hashed_once_and_not_for_every_field(spark, sf0001):
    plan = bronze_rows(FleetTables(spark, sf0001).messages())._jdf.queryExecution().optimizedPlan().toString()
    # Once to write the hash behind the message, once to compare it.
    assert plan.count("xxhash64(") == 2
