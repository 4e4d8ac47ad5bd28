"""Column expressions shared by the operators: labels, rounding, time and ids.

Each helper returns a built-in Spark ``Column`` expression, so every
operator stays inside whole-stage code generation.
"""

from fleetlens.functions.labels import (
    alert_status,
    escalation_level,
    escalation_rank,
    risk_weight,
    severity_of,
    severity_rank,
)
from fleetlens.functions.numeric import exceeds_pct, half_up, pct_of
from fleetlens.functions.time import (
    epoch_bucket,
    iso_utc_text,
    parse_iso_instant,
    seconds_between,
)
from fleetlens.functions.ids import uuid_from

__all__ = [
    "alert_status",
    "epoch_bucket",
    "escalation_level",
    "escalation_rank",
    "exceeds_pct",
    "half_up",
    "iso_utc_text",
    "parse_iso_instant",
    "pct_of",
    "risk_weight",
    "seconds_between",
    "severity_of",
    "severity_rank",
    "uuid_from",
]
