"""Reference SQL, one ``<job>.sql`` file per job that plain SQL can state exactly.

The statements read the input tables by name (``fleet_alerts``,
``vehicle_window_stats``, ...) and are run by the tests on DuckDB to
cross-check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
