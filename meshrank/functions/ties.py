"""Ordering keys that treat nearly equal doubles as equal.

Scores that are equal in exact arithmetic can differ in their last bits,
depending on the order in which partial sums were added. For places and top-k
lists, values are compared by their sign and the base-10 logarithm of their
magnitude rounded to 13 decimals, so values within about 1e-13 relative of each
other share a place instead of being ranked by rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_DECIMALS = 13


def tie_sign(value: Column) -> Column:
    return F.signum(value).cast("int")


def tie_magnitude(value: Column) -> Column:
    """Signed, rounded log10 of the magnitude (0 for 0); larger means larger value."""
    return F.when(value == 0, F.lit(0.0)).otherwise(
        F.signum(value) * F.round(F.log10(F.abs(value)), LOG_DECIMALS))


def descending(value: Column) -> list[Column]:
    """Sort expressions placing larger values first, near-ties together."""
    return [tie_sign(value).desc(), tie_magnitude(value).desc()]
