"""Input that changes or is unusual: late files, strict JSON, odd values in layouts, extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.ingest import bronze_rows, rejected_messages
from fleetlens.plans import jobs
from fleetlens.plans.context import FleetTables
from fleetlens.schemas import BRONZE, DIMENSION
from fleetlens.sources.dimension import read_dimension_csv, write_dimension_csv
from fleetlens.sources.layers import SchemaMismatchError
from fleetlens.sources.sinks import partitioned_write, read_partitioned
from fleetlens.sources.workspace import new_run_dir
from tests.helpers import bronze, envelope


def test_messages_that_arrive_later_are_read(spark):
    root = new_run_dir(spark, "arrivals-test")
    table = f"{root}/telemetry_messages.parquet"
    # Two made-up readings, delivered one after the other.
    envelope(spark, [{"vehicle_id": "VH1", "event_type": "normal"}]).write.parquet(table)
    assert jobs.encode_envelope(spark, root).count() == 1
    envelope(spark, [{"vehicle_id": "VH2", "event_type": "normal"}], start_offset=9).write.mode("append").parquet(table)
    assert jobs.encode_envelope(spark, root).count() == 2
    envelope(spark, [{"vehicle_id": "VH3", "event_type": "normal"}]).write.mode("overwrite").parquet(table)
    assert jobs.encode_envelope(spark, root).count() == 1


def test_route_layout_takes_in_later_messages(spark):
    root = new_run_dir(spark, "route-layout-test")
    table, tables = f"{root}/telemetry_messages.parquet", FleetTables(spark, root)
    # Made-up readings on two routes, delivered one after the other.
    for i, route in enumerate(["R1", "R2", "R1"]):
        envelope(spark, [{"vehicle_id": f"VH{i}", "route_id": route}], start_offset=i).write.mode("append").parquet(table)
        found = jobs.partitioned_bronze(spark, root).collect()
        assert sorted(r.vehicle_id for r in found) == [f"VH{k}" for k in range(i + 1)]
        assert tables.route_layout_path() == tables.route_layout_path()
    assert sorted(r.vehicle_id for r in jobs.route_pruned_scan(spark, root, "R1").collect()) == ["VH0", "VH2"]


def test_only_whole_json_objects_become_bronze(spark):
    # Deliberately broken messages, made up for the test.
    bad = ['{"vehicle_id":"VH1"} junk', '{"vehicle_id":"VH1"}}', "{'vehicle_id':'VH1'}", '[{"vehicle_id":"VH1"}]',
           '{"vehicle_id":"VH1"},{"vehicle_id":"VH2"}', "5", ""]
    messages = envelope(spark, [*bad, '{"vehicle_id":"VH1","speed_kmh":"NaN","lat":"Infinity","lon":2.5} '])
    rows = bronze_rows(messages).collect()
    assert [(r.vehicle_id, r.speed_kmh, r.lat, r.lon) for r in rows] == [("VH1", None, None, 2.5)]
    assert [(r.raw_value, r.reason) for r in rejected_messages(messages).orderBy("offset").collect()] == \
        [(b, "malformed") for b in bad]


def test_partitioned_layout_tells_empty_text_from_null(spark):
    root = new_run_dir(spark, "layout-test")
    partitioned_write(bronze(spark, [{"vehicle_id": v, "route_id": r} for v, r in
                                     (("a", ""), ("b", None), ("c", "null"), ("d", "R/1=2"))]), root)
    found = {r.vehicle_id: r.route_id for r in read_partitioned(spark, root, BRONZE).collect()}
    assert found == {"a": "", "b": None, "c": "null", "d": "R/1=2"}
    assert [r.vehicle_id for r in read_partitioned(spark, root, BRONZE, value="").collect()] == ["a"]


def test_extra_column_in_a_later_file_is_refused(spark, sf0001):
    root = new_run_dir(spark, "schema-test")
    feed = spark.read.parquet(f"{sf0001}/vehicle_window_stats.parquet").limit(5)
    feed.coalesce(1).write.parquet(f"{root}/vehicle_window_stats.parquet")
    feed.withColumn("extra", F.lit(1)).coalesce(1).write.mode("append").parquet(f"{root}/vehicle_window_stats.parquet")
    with pytest.raises(SchemaMismatchError, match="extra"):
        jobs.enforce_window_schema(spark, root)


def test_quotes_and_commas_survive_csv(spark):
    root = new_run_dir(spark, "csv-test")
    row = ("VH1", 'Ann "Ace", Lee', "R1", None, "Box Van", 95, 100, "North, 2")  # made-up driver
    write_dimension_csv(spark.createDataFrame([row], DIMENSION), f"{root}/dim")
    assert [tuple(r) for r in read_dimension_csv(spark, f"{root}/dim").collect()] == [row]
