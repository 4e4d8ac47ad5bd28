"""The newest-window shortcut equals picking the newest of all windows."""

from __future__ import annotations

import pytest

from fleetlens.operators.alerts import latest_per_vehicle
from fleetlens.operators.windows import latest_window_stats, window_stats
from fleetlens.plans.context import FleetTables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("size", ["1 minute", "1 hour"])
def test_latest_window_shortcut(spark, request, folder, size):
    b = FleetTables(spark, request.getfixturevalue(folder)).bronze()
    full = latest_per_vehicle(window_stats(b, size))
    quick = latest_window_stats(b, size)
    assert_same_rows([tuple(r) for r in quick.collect()], [tuple(r) for r in full.select(*quick.columns).collect()],
                     digits=9)
