"""Incident log, last contact, recovered messages and catalogue tables against plain counterparts."""

from __future__ import annotations

import json
from collections import defaultdict

from fleetlens.operators.ingest import bronze_rows, repaired_messages
from fleetlens.plans import jobs
from fleetlens.plans.context import FleetTables
from fleetlens.schemas import ENVELOPE, SEVERITY_ORDER
from tests.helpers import bronze, ts


def test_incidents_equal_a_walk_over_each_vehicle(spark, sf001):
    steps = defaultdict(lambda: defaultdict(list))
    for r in FleetTables(spark, sf001).feed().collect():
        steps[r.vehicle_id][r.window_end].append(r)
    expected = {}
    for vehicle, ends in steps.items():
        run = None
        for end in sorted(ends):
            bad = [r for r in ends[end] if r.severity != "NORMAL"]
            if not bad:
                if run:
                    run["resolved"] = end
                run = None
                continue
            if run is None:
                run = expected[vehicle, end] = {"resolved": None, "n": 0, "rows": [],
                                                "seen": min(r.ingestion_time for r in bad)}
            run["n"] += 1
            run["rows"] += bad
    got = {(r.vehicle_id, r.opened_at): tuple(r)[2:] for r in jobs.alert_incidents(spark, sf001).collect()}
    assert got == {
        (v, end): (run["resolved"], run["n"], min((r.severity for r in run["rows"]), key=SEVERITY_ORDER.index),
                   sorted({r.alert_type for r in run["rows"]} - {None}), (run["seen"] - end).total_seconds())
        for (v, end), run in expected.items()}


def test_repaired_messages_keep_every_other_field(spark):
    # Made-up messages: id missing, null, of a wrong type, or only mentioned inside a text.
    values = ['{"lat": 1.5, "note": "a \\"vehicle_id\\": null b"}', '{"vehicle_id" : null, "lat": 1.5}', "{ }",
              '{"lat": 1.5, "vehicle_id": 12}', '{"vehicle_id": {"a": [1]}, "lat": 1.5} ']
    other = ['{"vehicle_id": "VH2"}', "not json", None]
    rows = [(b'K"1$', v.encode() if v is not None else None, "t", 0, i, ts("2025-03-03 00:00:00"))
            for i, v in enumerate(values + other)]
    rows.append((None, b"{}", "t", 0, 99, ts("2025-03-03 00:00:00")))
    repaired = repaired_messages(spark.createDataFrame(rows, ENVELOPE))
    got = {r.offset: json.loads(bytes(r.value)) for r in repaired.collect()}
    assert got == {i: {**json.loads(v), "vehicle_id": 'K"1$'} for i, v in enumerate(values)}
    assert {r.vehicle_id for r in bronze_rows(repaired).collect()} == {'K"1$'}
    assert bronze_rows(repaired).count() == len(values)


def test_catalogue_tables_show_the_newest_run(spark, sf0001):
    first = {r.vehicle_id: r for r in jobs.fleet_catalog_run(spark, sf0001).collect()}
    again = {r.vehicle_id: r for r in jobs.fleet_catalog_run(spark, sf0001).collect()}
    assert first == again
    assert all((r.alert_status is not None) == (r.windows > 0) and r.window_events <= r.bronze_events
               for r in first.values())
    assert spark.table("bronze.raw_telemetry").count() == FleetTables(spark, sf0001).bronze().count()
    gold = spark.sql("SELECT vehicle_id, severity FROM gold.fleet_alerts").collect()
    assert sorted(map(tuple, gold)) == sorted((r.vehicle_id, r.severity) for r in first.values() if r.windows)


def test_trailing_reports_follow_their_clock(spark, sf001):
    later = ts("2025-03-04 20:00:00")
    assert jobs.route_sla(spark, sf001).collect() != jobs.route_sla(spark, sf001, now=later).collect()
    assert jobs.speed_histogram(spark, sf001).collect() != jobs.speed_histogram(spark, sf001, now=later).collect()
