"""Written layouts read back the same rows; route filters prune partitions."""

from __future__ import annotations

from fleetlens.plans import jobs
from fleetlens.plans.context import FleetTables
from fleetlens.schemas import BRONZE, names
from fleetlens.sources.sinks import compact_table
from fleetlens.sources.workspace import data_files, new_run_dir

COLS = [c for c in names(BRONZE) if c != "ingestion_time"]


def _bag(df):
    return sorted((tuple(r) for r in df.select(*COLS).collect()), key=repr)


def test_partitioned_bronze_round_trips(spark, odd):
    out = jobs.partitioned_bronze(spark, odd)
    assert out.columns == names(BRONZE)
    assert _bag(out) == _bag(FleetTables(spark, odd).bronze())


def test_route_scan_prunes_partitions(spark, sf001):
    scan = jobs.route_pruned_scan(spark, sf001)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(route_id_folder" in plan and "= =R101)" in plan
    b = FleetTables(spark, sf001).bronze()
    assert _bag(scan) == _bag(b.where("route_id = 'R101'"))


def test_compaction_writes_fewer_files_with_same_rows(spark, sf001):
    root = new_run_dir(spark, "compact-test")
    b = FleetTables(spark, sf001).bronze()
    b.repartition(16).write.parquet(f"{root}/small")
    files = compact_table(spark, f"{root}/small", f"{root}/big", BRONZE)
    assert files == 1 and len(data_files(spark, f"{root}/big")) < len(data_files(spark, f"{root}/small"))
    assert _bag(spark.read.parquet(f"{root}/big")) == _bag(b)


def test_compaction_of_a_large_table_is_shared_by_several_tasks(spark, sf001, monkeypatch):
    root = new_run_dir(spark, "compact-large-test")
    b = FleetTables(spark, sf001).bronze()
    b.write.parquet(f"{root}/small")
    # The size is made up for the test: that of a table of 600 MB.
    monkeypatch.setattr("fleetlens.sources.sinks.data_files", lambda *_: [("part", 600 * 1024 * 1024)])
    assert compact_table(spark, f"{root}/small", f"{root}/big", BRONZE) == 5
    assert len(data_files(spark, f"{root}/big")) == 5
    assert _bag(spark.read.parquet(f"{root}/big")) == _bag(b)


def test_setup_layers_is_idempotent(spark, sf0001):
    first = sorted(map(tuple, jobs.setup_layers(spark, sf0001).collect()))
    second = sorted(map(tuple, jobs.setup_layers(spark, sf0001).collect()))
    assert first == second and len(first) == 66
    dim = FleetTables(spark, sf0001).dimension()
    assert spark.table("reference.vehicle_dimension").count() == dim.count()


def test_window_feed_with_unexpected_columns_is_refused(spark, sf0001):
    import os

    import pytest
    from pyspark.sql import functions as F

    from fleetlens.sources.layers import SchemaMismatchError
    from fleetlens.streaming.gold import start_gold
    from fleetlens.streaming.stages import BACKFILL_TRIGGER

    feed = spark.read.parquet(f"{sf0001}/vehicle_window_stats.parquet")
    for variant, frame in (("extra", feed.withColumn("extra", F.lit(1))),
                           ("retyped", feed.withColumn("event_count", F.col("event_count").cast("string")))):
        folder = new_run_dir(spark, f"feed-{variant}")
        os.makedirs(folder, exist_ok=True)
        for name in ("fleet_alerts", "vehicle_reference", "route_bounds", "telemetry_messages"):
            os.symlink(f"{sf0001}/{name}.parquet", f"{folder}/{name}.parquet")
        frame.write.parquet(f"{folder}/vehicle_window_stats.parquet")
        with pytest.raises(SchemaMismatchError):
            jobs.enforce_window_schema(spark, folder)
        with pytest.raises(SchemaMismatchError):
            start_gold(spark, f"{folder}/vehicle_window_stats.parquet", f"{folder}/gold", f"{folder}/ck",
                       BACKFILL_TRIGGER)
    assert jobs.enforce_window_schema(spark, sf0001).count() == 0


def test_dimension_load_with_repeated_keys_fails(spark, odd):
    import pytest

    from fleetlens.sources.dimension import DuplicateKeyError
    from fleetlens.sources.layers import create_layers, load_dimension_table

    dim = FleetTables(spark, odd).dimension()
    assert jobs.dimension_key_check(spark, odd).count() > 0
    create_layers(spark, location=new_run_dir(spark, "layers-dup-test"))
    with pytest.raises(DuplicateKeyError):
        load_dimension_table(spark, dim, check_key=True)


def test_clustered_layout_skips_files_by_vehicle_and_by_hour(spark, sf001):
    from datetime import timedelta

    import pyarrow.parquet as pq

    from fleetlens.plans import jobs

    out = jobs.clustered_bronze(spark, sf001)
    source = jobs._t(spark, sf001).bronze()
    assert out.exceptAll(source).count() == source.exceptAll(out).count() == 0
    files = [p.removeprefix("file://").removeprefix("file:") for p in out.inputFiles()]
    assert len(files) >= 60

    def ranges(column):
        found = []
        for path in files:
            meta = pq.ParquetFile(path).metadata
            at = meta.schema.names.index(column)
            stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
            stats = [s for s in stats if s.has_min_max]
            if stats:
                found.append((min(s.min for s in stats), max(s.max for s in stats)))
        return found

    total = source.count()
    by_vehicle = ranges("vehicle_id")
    for r in source.groupBy("vehicle_id").count().where(f"count < {total} / 100").collect():
        assert sum(low <= r.vehicle_id <= high for low, high in by_vehicle) <= len(files) / 2
    by_time = ranges("event_time")
    first = min(low for low, _ in by_time).replace(minute=0, second=0, microsecond=0)
    for hour in range(60):
        start = first + timedelta(hours=hour)
        assert sum(low < start + timedelta(hours=1) and high >= start for low, high in by_time) <= len(files) / 2
