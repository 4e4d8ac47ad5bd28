"""The alert upsert equals a literal batch-by-batch fold, in all three merge variants."""

from __future__ import annotations

import pandas as pd
import pytest

from fleetlens.operators.alerts import alert_changes, upsert_alerts
from fleetlens.plans import jobs
from fleetlens.schemas import GOLD, names
from tests.fold_model import fold
from tests.oracle import assert_same_rows


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf[names(GOLD)].itertuples(index=False):
        out.append(tuple(None if (not isinstance(v, str) and pd.isna(v)) else
                         (v.to_pydatetime().replace(tzinfo=None) if isinstance(v, pd.Timestamp) else v)
                         for v in r))
    return out


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("variant", [dict(), dict(guarded=False), dict(keep_raised=True)])
def test_upsert_equals_batch_by_batch_fold(spark, request, folder, variant):
    from fleetlens.plans.context import FleetTables

    t = FleetTables(spark, request.getfixturevalue(folder))
    state, feed = t.alerts(), t.feed().where("vehicle_id IS NOT NULL")
    got = upsert_alerts(state, feed, **variant)
    model = fold(_pdf(state), _pdf(feed), guarded=variant.get("guarded", True),
                 keep_raised=variant.get("keep_raised", False))
    assert_same_rows([tuple(r) for r in got.select(*names(GOLD)).collect()], _rows(model))


def test_stream_upsert_and_replay_equal_the_fold(spark, sf001):
    from fleetlens.plans.context import FleetTables

    t = FleetTables(spark, sf001)
    expected = _rows(fold(_pdf(t.alerts()), _pdf(t.feed())))
    for job in (jobs.gold_alerts, jobs.gold_replay):
        assert_same_rows([tuple(r) for r in job(spark, sf001).collect()], expected)


def test_twice_applied_batches_change_nothing(spark, sf0001):
    from fleetlens.plans.context import FleetTables

    t = FleetTables(spark, sf0001)
    once = fold(_pdf(t.alerts()), _pdf(t.feed()))
    twice = fold(_pdf(t.alerts()), _pdf(t.feed()), apply_twice=True)
    assert _rows(once) == _rows(twice)
    doubled = upsert_alerts(t.alerts(), t.feed().unionByName(t.feed()))
    assert_same_rows([tuple(r) for r in doubled.collect()], _rows(once))


def test_gold_keys_unique_and_stamps_follow_status(spark, sf001):
    gold = jobs.gold_alerts(spark, sf001)
    assert gold.count() == gold.select("vehicle_id").distinct().count()
    bad = gold.where("(alert_status = 'OPEN') <> (severity <> 'NORMAL') "
                     "OR (alert_status = 'OPEN' AND resolved_at IS NOT NULL) "
                     "OR (alert_status = 'RESOLVED' AND alert_raised_at IS NOT NULL)")
    assert bad.count() == 0


def test_alert_changes_pair_images(spark, sf001):
    from fleetlens.plans.context import FleetTables

    t = FleetTables(spark, sf001)
    after = jobs.gold_alerts(spark, sf001)
    changes = alert_changes(t.alerts(), after)
    counts = {r["change_type"]: r["count"] for r in changes.groupBy("change_type").count().collect()}
    assert counts.get("update_preimage", 0) == counts.get("update_postimage", 0)
    assert counts.get("delete", 0) == 0
    inserted = after.join(t.alerts(), "vehicle_id", "left_anti").count()
    assert counts.get("insert", 0) == inserted
    # Applying the change feed to the before image gives the after image.
    before_kept = t.alerts().join(changes.where("change_type IN ('update_preimage', 'delete')")
                                  .select("vehicle_id"), "vehicle_id", "left_anti")
    rebuilt = before_kept.unionByName(changes.where("change_type IN ('insert', 'update_postimage')")
                                      .drop("change_type"))
    assert_same_rows([tuple(r) for r in rebuilt.select(*names(GOLD)).collect()],
                     [tuple(r) for r in after.collect()])


def test_stream_reports_counts_per_micro_batch(spark, sf001):
    from fleetlens.plans.context import FleetTables
    from fleetlens.sources.tables import table_path
    from fleetlens.sources.workspace import new_run_dir
    from fleetlens.streaming.gold import batch_counts, start_gold
    from fleetlens.streaming.stages import BACKFILL_TRIGGER

    t = FleetTables(spark, sf001)
    root = new_run_dir(spark, "gold-counts-test")
    start_gold(spark, table_path(sf001, "vehicle_window_stats"), f"{root}/gold", f"{root}/ck", BACKFILL_TRIGGER,
               initial=table_path(sf001, "fleet_alerts")).awaitTermination()
    counts = batch_counts(spark, f"{root}/gold").collect()
    feed = t.feed()
    assert len(counts) == feed.select("ingestion_time").distinct().count()
    assert sum(c.input_rows for c in counts) == feed.count()
    assert all(c.open_count + c.resolved_count == c.vehicles for c in counts)


def _fold(spark, feed, root, checkpoint, **options):
    from fleetlens.streaming.gold import start_gold
    from fleetlens.streaming.stages import BACKFILL_TRIGGER

    start_gold(spark, feed, f"{root}/gold", f"{root}/{checkpoint}", BACKFILL_TRIGGER, **options).awaitTermination()


def test_new_checkpoint_keeps_stored_alerts(spark, sf0001):
    from fleetlens.sources.workspace import new_run_dir
    from fleetlens.streaming.gold import read_gold

    root = new_run_dir(spark, "gold-checkpoint-test")
    feed = spark.read.parquet(f"{sf0001}/vehicle_window_stats.parquet").where("vehicle_id is not null")
    ids = [r[0] for r in feed.select("vehicle_id").distinct().orderBy("vehicle_id").limit(4).collect()]
    for k in (0, 1):
        feed.where(feed.vehicle_id.isin(ids[2 * k:2 * k + 2])).write.parquet(f"{root}/feed{k}")
        _fold(spark, f"{root}/feed{k}", root, f"checkpoint{k}")
    assert sorted(r.vehicle_id for r in read_gold(spark, f"{root}/gold").collect()) == ids


def test_replay_check_catches_a_merge_that_adds_up(spark, sf0001, monkeypatch):
    import pytest
    from pyspark.sql import functions as F

    from fleetlens.sources.workspace import new_run_dir
    from fleetlens.streaming import gold

    merge = gold.upsert_alerts
    monkeypatch.setattr(gold, "upsert_alerts", lambda base, batch, **options: merge(base, batch, **options).withColumn(
        "anomaly_event_count", F.lit(base.count()).cast("long")))
    with pytest.raises(Exception, match="ReplayMismatchError"):
        _fold(spark, f"{sf0001}/vehicle_window_stats.parquet", new_run_dir(spark, "gold-replay-test"), "checkpoint",
              replay_check=True)
