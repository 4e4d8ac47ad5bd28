"""Report orderings and ranks, which an order-insensitive comparison does not see."""

from __future__ import annotations

from fleetlens.plans import jobs

RANK = {"CRITICAL": 0, "HIGH": 1, "MEDIUM": 2, "LOW": 3}


def test_alert_board_is_most_severe_first(spark, odd):
    rows = jobs.alert_board(spark, odd).collect()
    keys = [(RANK.get(r.severity, 4), r.vehicle_id) for r in rows]
    assert keys == sorted(keys)


def test_brief_board_uses_the_short_priority_list(spark, odd):
    rows = jobs.alert_board_brief(spark, odd).collect()
    short = {"CRITICAL": 0, "MEDIUM": 1}
    keys = [(short.get(r.severity, 2), r.vehicle_id) for r in rows]
    assert keys == sorted(keys)


def test_fleet_status_orders_by_severity_then_newest_alert(spark, sf001):
    rows = jobs.fleet_status(spark, sf001).collect()
    def key(r):
        raised = r.alert_raised_at
        return (RANK.get(r.severity, 4), raised is None, -(raised.timestamp() if raised else 0), r.vehicle_id)
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_route_risk_dense_ranks(spark, sf001):
    rows = jobs.route_risk(spark, sf001).collect()
    totals = sorted({r.total_risk for r in rows}, reverse=True)
    for r in rows:
        assert r.risk_rank == totals.index(r.total_risk) + 1


def test_top_risk_ranks_count_up(spark, sf001):
    rows = jobs.top_risk_vehicles(spark, sf001).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) <= 10


def test_speed_histogram_sorted_as_text(spark, sf001):
    rows = jobs.speed_histogram(spark, sf001).collect()
    assert [r.speed_bucket for r in rows] == sorted(r.speed_bucket for r in rows)


def test_severity_share_sums_to_100(spark, odd):
    assert abs(sum(r.pct for r in jobs.severity_share(spark, odd).collect()) - 100.0) < 1e-9
