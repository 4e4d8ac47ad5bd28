"""The dimension's history over its loads, and windows that keep the driver of their time."""

from __future__ import annotations

from fleetlens.operators.windows import silver_rows
from fleetlens.plans.histories import windows_by_history
from fleetlens.schemas import DIMENSION, SILVER, names
from fleetlens.sources.dimension_history import load_dimension
from fleetlens.sources.workspace import new_run_dir
from tests.helpers import bronze, instant, ts
from tests.oracle import assert_same_rows

NOON, LATER = ts("2024-01-01 12:00:00"), ts("2024-01-02 12:00:00")
COLUMNS = [c for c in names(SILVER) if c != "ingestion_time"]


def row(vehicle, driver, speed=90):
    return vehicle, driver, "R1", "One", "Van", speed, 1, "D"


def test_windows_name_the_driver_of_their_time(spark):
    loads = [spark.createDataFrame(rows, DIMENSION) for rows in (
        [row("VA", "Ann"), row("VB", "Ben"), row("VB", "Ben"), row("VC", None)],
        [row("VA", "Eve", 45), row("VB", "Ben"), row("VC", None), row("VD", "Dan")])]
    events = bronze(spark, [dict(vehicle_id=v, route_id="R1", event_time=ts(f"2024-01-01 {t}"), speed_kmh=45.0, kafka_offset=1)
                            for v in ("VA", "VB", "VC", "VD", "VE") for t in ("11:59:59", "12:00:00", "23:00:00")])
    path = new_run_dir(spark, "history") + "/dimension"
    first = load_dimension(spark, path, loads[0])
    before = windows_by_history(events, first).select(*COLUMNS).collect()
    assert_same_rows(before, silver_rows(events, loads[0]).select(*COLUMNS).collect())
    second = load_dimension(spark, path, loads[1], NOON)
    held = [(r.vehicle_id, r.driver_name, instant(r.valid_from), instant(r.valid_to)) for r in second.collect()]
    assert_same_rows(held, [("VA", "Ann", None, NOON), ("VA", "Eve", NOON, None), ("VB", "Ben", None, None), ("VB", "Ben", None, NOON),
                            ("VC", None, None, None), ("VD", "Dan", NOON, None)])
    after = windows_by_history(events, second).select(*COLUMNS)
    assert_same_rows(after.where("window_start < timestamp '2024-01-01 12:00:00 UTC'").collect(),
                     [r for r in before if instant(r.window_start) < NOON])
    assert_same_rows(after.where("window_start >= timestamp '2024-01-01 12:00:00 UTC'").collect(),
                     silver_rows(events.where("event_time >= timestamp '2024-01-01 12:00:00 UTC'"), loads[1]).select(*COLUMNS).collect())
    assert_same_rows(load_dimension(spark, path, loads[1], LATER).collect(), second.collect())
