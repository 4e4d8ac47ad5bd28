"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from fleetlens.schemas import BRONZE, ENVELOPE

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def instant(collected: dt.datetime | None) -> dt.datetime | None:
    """A collected timestamp, which carries the machine's local time, as a UTC instant."""
    return collected and collected.astimezone(UTC)


def envelope(spark, values, partition: int = 0, start_offset: int = 0):
    """Broker messages with the given values (str, dict or None), one offset apart."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        rows.append((None, v.encode() if v is not None else None, "fleet-telemetry", partition,
                     start_offset + i, ts("2024-01-01 00:00:00") + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, ENVELOPE)


def bronze(spark, rows):
    """Bronze rows from dicts; missing columns are null."""
    cols = [f.name for f in BRONZE.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], BRONZE)
