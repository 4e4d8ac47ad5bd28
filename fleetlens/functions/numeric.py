"""Numeric expressions: rounding and rated-speed comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, scale: int = 1) -> Column:
    """Round half up (Spark's ``round``); null stays null, floats stay floats."""
    return F.round(c, scale)


def pct_of(value: Column, rated: Column, scale: int = 1) -> Column:
    """``value / rated * 100`` rounded half up; null when rated is null or zero."""
    ratio = F.try_divide(value.cast("double"), rated.cast("double"))
    return F.round(ratio * F.lit(100.0), scale)


def exceeds_pct(value: Column, rated: Column, pct: int = 115) -> Column:
    """``value > rated * pct / 100`` compared as ``value * 100 > rated * pct`` in doubles.

    Scaling both sides by 100 keeps an exact 115 % from counting as a breach
    through floating-point noise in ``1.15``.
    """
    return value.cast("double") * F.lit(100.0) > rated.cast("double") * F.lit(float(pct))
