"""Reusable column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NODATA_Z = -9999.0  # the no-data sentinel surveyors write for a missing height
_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def sq_dist_xy(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """Squared Euclidean distance as a sum of squared differences."""
    dx = x - cx
    dy = y - cy
    return dx * dx + dy * dy


def norm_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 so that equal coordinates group together."""
    return c + F.lit(0.0)


def uniform_hash(*cols: Column) -> Column:
    """A deterministic pseudo-uniform double in [0, 1) from the given columns.

    Unlike ``rand(seed)`` it does not depend on how the rows are partitioned,
    so sampling decisions are reproducible on any cluster layout.
    """
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
