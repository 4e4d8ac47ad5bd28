"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.alerts import upsert_alerts
from fleetlens.operators.windows import silver_rows
from fleetlens.plans import audits
from fleetlens.plans.context import FleetTables
from fleetlens.schemas import SILVER, names
from tests.oracle import assert_same_rows

NO_STAMP = [c for c in names(SILVER) if c != "ingestion_time"]


def _shuffled(df, parts: int, seed: int):
    return df.repartition(parts).orderBy(F.rand(seed)).repartition(parts)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return FleetTables(spark, odd)


@pytest.mark.parametrize("parts,seed", [(1, 1), (7, 2), (23, 3)])
def test_windows_independent_of_layout(spark, tables, parts, seed):
    base = silver_rows(tables.bronze(), tables.dimension()).select(*NO_STAMP)
    moved = silver_rows(_shuffled(tables.bronze(), parts, seed), tables.dimension()).select(*NO_STAMP)
    assert_same_rows([tuple(r) for r in moved.collect()], [tuple(r) for r in base.collect()], digits=9)


@pytest.mark.parametrize("parts,seed", [(1, 1), (9, 2)])
@pytest.mark.parametrize("variant", [dict(), dict(guarded=False), dict(keep_raised=True)])
def test_upsert_independent_of_layout(spark, tables, parts, seed, variant):
    base = upsert_alerts(tables.alerts(), tables.feed(), **variant)
    moved = upsert_alerts(_shuffled(tables.alerts(), parts, seed), _shuffled(tables.feed(), parts, seed + 1),
                          **variant)
    assert_same_rows([tuple(r) for r in moved.collect()], [tuple(r) for r in base.collect()])


@pytest.mark.parametrize("parts,seed", [(1, 1), (11, 5)])
def test_sequence_audits_independent_of_layout(spark, tables, parts, seed):
    moved = _shuffled(tables.bronze(), parts, seed)
    for audit in (audits.odometer_rollbacks, audits.fuel_rises, audits.offset_audit):
        assert sorted(map(tuple, audit(moved).collect()), key=repr) == \
            sorted(map(tuple, audit(tables.bronze()).collect()), key=repr)
