"""Alert versions, repaired windows and unique readings against the jobs they must agree with."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators.alerts import upsert_alerts
from fleetlens.plans import jobs
from fleetlens.plans.context import FleetTables
from fleetlens.schemas import GOLD, SILVER, names
from fleetlens.streaming.stages import BACKFILL_TRIGGER, READING, start_unique_readings


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_current_versions_are_the_alert_table_and_any_moment_has_one(spark, sf001):
    t = FleetTables(spark, sf001)
    history = jobs.alert_history(spark, sf001).cache()
    assert _bag(history.where("valid_to IS NULL"), names(GOLD)) == _bag(upsert_alerts(t.alerts(), t.feed()), names(GOLD))
    moment = t.feed().agg(F.expr("percentile_approx(ingestion_time, 0.5)")).first()[0]
    then = history.where((F.coalesce("valid_from", F.lit("1970-01-01").cast("timestamp")) <= F.lit(moment))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
    as_of = upsert_alerts(t.alerts(), t.feed().where(F.col("ingestion_time") <= F.lit(moment)))
    assert _bag(then, names(GOLD)) == _bag(as_of, names(GOLD))
    history.unpersist()


def test_repaired_windows_equal_a_backfill(spark, sf001):
    cols = [c for c in names(SILVER) if c != "ingestion_time"]
    repaired = jobs.silver_late_repair(spark, sf001)
    table = spark.read.parquet(repaired.inputFiles()[0].rsplit("/", 2)[0] + "/silver/vehicle_window_stats")
    backfill = jobs.silver_backfill(spark, sf001)
    closed = FleetTables(spark, sf001).bronze().agg(F.max("event_time") - F.expr("INTERVAL 1 MINUTE")).first()[0]
    assert _bag(table, cols) == _bag(backfill.where(F.col("window_end") <= F.lit(closed)), cols)
    dropped = jobs.late_event_drop(spark, sf001)
    windows = repaired.dropDuplicates(["vehicle_id", "window_start", "route_id"])
    assert windows.agg(F.sum("late_events")).first()[0] == dropped.count() > 0


def test_a_reading_delivered_again_adds_no_row(spark, sf001, tmp_path):
    bronze = FleetTables(spark, sf001).bronze()
    source, target, checkpoint = (str(tmp_path / d) for d in ("in", "out", "checkpoint"))
    for offset in (0, 1_000_000):
        bronze.withColumn("kafka_offset", F.col("kafka_offset") + offset).write.mode("append").parquet(source)
        start_unique_readings(spark, source, target, checkpoint, BACKFILL_TRIGGER).awaitTermination()
        assert spark.read.parquet(target).count() == bronze.select(*READING).distinct().count() < bronze.count()
