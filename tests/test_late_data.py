"""Late events under a one-minute watermark: the real stream and the batch replay agree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.plans.audits import late_drop_counts, late_event_drop
from fleetlens.schemas import DIMENSION, SILVER
from fleetlens.sources.workspace import new_run_dir
from fleetlens.streaming.pipeline import watermark_drops
from fleetlens.streaming.stages import BACKFILL_TRIGGER, start_silver
from tests.helpers import bronze, ts

# Made-up arrival of one vehicle's events in five 30-second micro-batches.
BATCHES = [
    ["00:00:50", "00:00:10", None],
    ["00:02:30"],
    ["00:00:20"],
    ["00:00:30", "00:00:31", "00:01:10"],
    ["00:04:00"],
]


def _rows():
    rows, offset = [], 0
    for k, times in enumerate(BATCHES):
        for t in times:
            rows.append(dict(vehicle_id="VH1", route_id="R1", speed_kmh=50.0, alert_type="normal",
                             severity="NORMAL", kafka_partition=0, kafka_offset=offset,
                             kafka_enqueue_time=ts("2024-01-01 00:00:00") + dt.timedelta(seconds=30 * k + 1),
                             event_time=ts(f"2024-01-01 {t}") if t else None))
            offset += 1
    return rows


def test_stream_drops_late_rows_and_keeps_last_window_open(spark):
    root = new_run_dir(spark, "late-data-test")
    all_rows = _rows()
    for k in range(len(BATCHES)):
        part = [r for r in all_rows if r["kafka_enqueue_time"] < ts("2024-01-01 00:00:00")
                + dt.timedelta(seconds=30 * (k + 1)) and r["kafka_enqueue_time"] >= ts("2024-01-01 00:00:00")
                + dt.timedelta(seconds=30 * k)]
        # One file per micro-batch, appended in arrival order.
        bronze(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/bronze")
    dim = spark.createDataFrame([], DIMENSION)
    q = start_silver(spark, f"{root}/bronze", dim, f"{root}/silver", f"{root}/_ck", BACKFILL_TRIGGER,
                     maxFilesPerTrigger="1")
    q.awaitTermination()
    drops = {r.batch_id: r.dropped_rows for r in watermark_drops(spark, q).collect()}
    # Spark counts rows dropped after partial aggregation: the two late events of batch 3 share a window.
    assert drops.get(3) == 1 and sum(drops.values()) == 1
    out = spark.read.schema(SILVER).parquet(f"{root}/silver")
    got = {r.window_start.strftime("%H:%M"): r.event_count for r in out.collect()}
    assert got == {"00:00": 3, "00:01": 1, "00:02": 1}


def test_batch_replay_finds_the_same_dropped_rows(spark):
    dropped = late_event_drop(bronze(spark, _rows()))
    times = sorted(r.event_time.strftime("%H:%M:%S") for r in dropped.collect())
    assert times == ["00:00:30", "00:00:31"]
    counts = late_drop_counts(dropped).collect()
    assert [r.dropped_rows for r in counts] == [2]
    threshold = dropped.select(F.max("late_threshold")).first()[0]
    assert threshold.strftime("%H:%M:%S") == "00:01:30"
