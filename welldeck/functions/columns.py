"""Scalar column expressions.

Each returns a ``Column`` built from ``pyspark.sql.functions`` only, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Calendar date of a zoneless timestamp, with no zone shift."""
    return F.to_date(_col(ts))


def date_key(c: Column | str) -> Column:
    """Date or timestamp as ``YYYY-MM-DD``."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 of a zoneless timestamp, as a long."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional hours from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    return F.bround(_col(c), scale)


def downtime_pct(minutes: Column | str) -> Column:
    """Share of a 1,440-minute day, in percent to 2 places, half to even.

    The divisor stays 1,440 for partial days and there is no cap at 100.
    """
    return F.bround(_col(minutes).cast("double") / MINUTES_PER_DAY * 100, 2)


def cost_per_km(cost: Column | str, km: Column | str) -> Column:
    """Cost over distance; NULL when either is NULL or the distance is 0."""
    return F.try_divide(_col(cost), F.nullif(_col(km), F.lit(0.0)))


def residual(actual: Column | str, predicted: Column | str) -> Column:
    return _col(actual) - _col(predicted)


def prefixed_id(prefix: str, c: Column | str) -> Column:
    """A derived identifier such as a pump id from a well id."""
    return F.concat(F.lit(prefix), _col(c))


def as_int_rounded(c: Column | str) -> Column:
    """Double to integer rounding half to even, as a database cast does (Spark truncates)."""
    return F.rint(_col(c)).cast("int")


def missing_to_null(c: Column | str) -> Column:
    """Float NaN as NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
