"""Erasing a vehicle: what goes, what stays, and what the files still hold."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from fleetlens.operators.ingest import rejected_messages
from fleetlens.plans import erasure, jobs
from fleetlens.plans.context import FleetTables
from fleetlens.sources.workspace import new_run_dir
from tests.oracle import assert_same_rows


def test_only_the_vehicle_goes_and_no_file_holds_it(spark):
    rows = [(v, i) for i, v in enumerate(["VH1", " vh1", "VH10", "VH2", None, "VH1", *(f"V{n}" for n in range(200))])]
    path = new_run_dir(spark, "erasure-test") + "/layer"
    erasure.store_layer(spark.createDataFrame(rows, "vehicle_id string, n int"), path, F.upper(F.trim("vehicle_id")))
    gone = erasure.same_vehicle(F.col("vehicle_id"), "vh1 ")
    assert erasure.erase_rows(spark, path, gone) == (206, 3, 203)
    assert erasure.erase_rows(spark, path, gone) == (203, 0, 203)
    left = [r for r in rows if r[0] is None or r[0].strip().upper() != "VH1"]
    assert_same_rows(spark.read.parquet(path).select("vehicle_id", "n").collect(), left)
    files = glob.glob(path.removeprefix("file://").removeprefix("file:") + "/**/*.parquet", recursive=True)
    assert files
    assert_same_rows(spark.read.parquet(*files).select("vehicle_id", "n").collect(), left)


def test_a_layer_of_one_vehicle_is_left_empty(spark):
    path = new_run_dir(spark, "erasure-test") + "/layer"
    erasure.store_layer(spark.createDataFrame([("VH1", 1)] * 3, "vehicle_id string, n int"), path, F.col("vehicle_id"))
    gone = erasure.same_vehicle(F.col("vehicle_id"), "VH1")
    assert erasure.erase_rows(spark, path, gone) == (3, 3, 0)
    assert erasure.erase_rows(spark, path, gone) == (0, 0, 0)


def test_every_layer_is_cleared(spark, odd):
    t, vehicle = FleetTables(spark, odd), "VH9990001"
    rejects = rejected_messages(t.messages(), keep=("key",)).selectExpr("upper(trim(cast(key AS string))) AS k", "upper(raw_value) AS v")
    want = {"quarantine": (rejects.count(), rejects.where(f"k = '{vehicle}' OR contains(v, '{vehicle}')").count())}
    for layer, rows in (("bronze", t.bronze()), ("silver", t.feed()), ("gold", t.alerts()), ("dimension", t.dimension())):
        want[layer] = rows.count(), rows.where(f"upper(trim(vehicle_id)) = '{vehicle}'").count()
    got = {r.layer: tuple(r)[1:] for r in jobs.vehicle_erasure(spark, odd, vehicle).collect()}
    assert got == {layer: (n, gone, n - gone) for layer, (n, gone) in want.items()}
    assert got["bronze"][1] and got["quarantine"][1]
