"""Deterministic identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(*parts: Column) -> Column:
    """A uuid-shaped id (8-4-4-4-12 hex) hashed from ``parts``.

    Unlike ``uuid()``, replaying the same input gives the same id, so a
    re-run micro-batch rewrites identical rows.
    """
    text = F.concat_ws("|", *[p.cast("string") for p in parts])
    h = F.sha2(text, 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
