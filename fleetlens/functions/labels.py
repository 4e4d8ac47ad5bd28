"""Label, severity and status expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schemas import DEFAULT_SEVERITY, RISK_WEIGHT, SEVERITY_BY_LABEL, SEVERITY_ORDER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def severity_of(label: Column | str, mapping: Mapping[str, str] = SEVERITY_BY_LABEL,
                default: str = DEFAULT_SEVERITY) -> Column:
    """Severity of a label: exact, case-sensitive lookup; anything else is ``default``."""
    label = _col(label)
    expr = None
    for name, level in mapping.items():
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def alert_status(severity: Column | str = "severity") -> Column:
    """OPEN when severity is not NORMAL; otherwise, a null severity included, RESOLVED."""
    return F.when(_col(severity) != F.lit(DEFAULT_SEVERITY), F.lit("OPEN")).otherwise(F.lit("RESOLVED"))


def severity_rank(severity: Column | str = "severity",
                  priority: Sequence[str] = SEVERITY_ORDER) -> Column:
    """Position of a severity in ``priority`` (0 first); any other value, null included, last."""
    severity = _col(severity)
    expr = None
    for i, level in enumerate(priority):
        cond = severity == F.lit(level)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(priority))
    return last if expr is None else expr.otherwise(last)


def risk_weight(severity: Column | str = "severity", weights: Mapping[str, int] = RISK_WEIGHT) -> Column:
    """Dashboard risk weight of a severity; any other value weighs 0."""
    severity = _col(severity)
    expr = None
    for level, weight in weights.items():
        cond = severity == F.lit(level)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


ESCALATION_LEVELS = ("NORMAL", "WARNING", "CRITICAL")


def escalation_level(max_temp: Column, min_fuel: Column, max_speed: Column, rated: Column,
                     anomalies: Column, *, critical_temp: float = 110.0, warning_temp: float = 95.0,
                     fuel_below: float = 15.0, speed_factor_pct: int = 115,
                     anomaly_limit: int = 3) -> Column:
    """Two-level window escalation from the worst readings of a window.

    A test with a null operand does not hold, so it falls through to the next.
    """
    from fleetlens.functions.numeric import exceeds_pct

    return (
        F.when(max_temp > F.lit(critical_temp), F.lit("CRITICAL"))
        .when(max_temp > F.lit(warning_temp), F.lit("WARNING"))
        .when(min_fuel < F.lit(fuel_below), F.lit("WARNING"))
        .when(exceeds_pct(max_speed, rated, speed_factor_pct), F.lit("WARNING"))
        .when(anomalies >= F.lit(anomaly_limit), F.lit("WARNING"))
        .otherwise(F.lit("NORMAL"))
    )


def escalation_rank(level: Column | str) -> Column:
    """NORMAL 0, WARNING 1, CRITICAL 2."""
    level = _col(level)
    return F.when(level == "CRITICAL", 2).when(level == "WARNING", 1).otherwise(0)
