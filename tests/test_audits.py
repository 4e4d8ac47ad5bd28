"""Audits: percentile tolerance, offset scan ranges and quality totals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import audits, jobs
from fleetlens.plans.context import FleetTables
from fleetlens.functions import epoch_bucket, seconds_between


def test_lag_percentiles_are_within_rank_tolerance(spark, sf001):
    b = FleetTables(spark, sf001).bronze().where("event_time IS NOT NULL")
    lags = (b.select(epoch_bucket(F.col("kafka_enqueue_time"), 3600).alias("bucket_start"),
                     seconds_between(F.col("kafka_enqueue_time"), F.col("event_time")).alias("lag"))
             .groupBy("bucket_start").agg(F.sort_array(F.collect_list("lag")).alias("lags")))
    exact = {r.bucket_start: r.lags for r in lags.collect()}
    for r in jobs.ingest_lag_percentiles(spark, sf001).collect():
        values = exact[r.bucket_start]
        assert r.lags == len(values)
        for q, got in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9


@pytest.mark.parametrize("offset_range", [7, 100, 1_000_000])
def test_offset_audit_does_not_depend_on_scan_range(spark, odd, offset_range):
    b = FleetTables(spark, odd).bronze()
    base = sorted(map(tuple, audits.offset_audit(b).collect()))
    assert sorted(map(tuple, audits.offset_audit(b, offset_range).collect())) == base


def test_quality_scorecard_matches_the_lists(spark, odd):
    q = {r.rule: (r.checked, r.violations) for r in jobs.telemetry_quality(spark, odd).collect()}
    assert len(q) == 7
    assert q["false_speed_breach"][1] == jobs.false_speed_breaches(spark, odd).count()
    assert q["normal_rule_break"][1] == jobs.normal_rule_breaks(spark, odd).count()
    assert q["odometer_rollback"][1] == jobs.odometer_rollbacks(spark, odd).count()
    assert q["fuel_rise"][1] == jobs.fuel_rises(spark, odd).count()
    mism = jobs.route_mismatches(spark, odd).agg(F.sum("events")).first()[0] or 0
    assert q["route_mismatch"][1] == mism
    assert all(c >= v for c, v in q.values())


def test_scorecard_checks_each_row_once(spark):
    from fleetlens.schemas import DIMENSION, ROUTE_BOUNDS
    from tests.helpers import bronze

    # A vehicle with two dimension rows, one without any, and a message without a speed.
    rows = bronze(spark, [dict(vehicle_id=v, alert_type=label, speed_kmh=s, kafka_offset=i) for i, (v, label, s) in enumerate(
        [("VA", "speed_breach", 50.0), ("VA", "speed_breach", None), ("VB", "speed_breach", 50.0), ("VA", "normal", 95.0)])])
    dim = spark.createDataFrame([("VA", None, "R1", None, None, speed, None, None) for speed in (60, 90)], DIMENSION)
    got = {r.rule: (r.checked, r.violations) for r in audits.telemetry_quality(
        rows, dim, spark.createDataFrame([], ROUTE_BOUNDS)).collect()}
    assert got["false_speed_breach"] == (2, 2) and got["normal_rule_break"] == (1, 2) and got["missing_field"] == (4, 4)


def test_resent_groups_hold_identical_payloads(spark, odd):
    t = FleetTables(spark, odd)
    resent = jobs.resent_messages(spark, odd)
    exploded = resent.select("partition", F.explode("offsets").alias("offset"), "first_offset")
    joined = exploded.join(t.messages(), ["partition", "offset"])
    per = joined.groupBy("partition", "first_offset").agg(F.count_distinct("value").alias("n"))
    assert per.where("n <> 1").count() == 0
