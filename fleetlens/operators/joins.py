"""Joins against small reference tables, broadcast only behind a size check.

A dimension is broadcast when its row count is at most ``max_rows``;
beyond that the join falls back to a shuffle join on the key, where
adaptive execution splits a skewed key of the large side.  The check runs
once per reference table (a count over its, usually tiny, files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table broadcast to every task; a million short rows
# stays well below executor memory and the broadcast size limit.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    if small.isStreaming:
        return False
    return small.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = DEFAULT_BROADCAST_ROWS, checked: bool | None = None) -> DataFrame:
    """Join ``big`` with a reference table, broadcasting it only when it is small.

    ``checked`` skips the count when the caller already knows the answer.
    """
    ok = fits_broadcast(small, max_rows) if checked is None else checked
    return big.join(F.broadcast(small) if ok else small, on, how)
