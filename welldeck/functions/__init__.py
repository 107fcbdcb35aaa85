"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from welldeck.functions.columns import (
    as_int_rounded,
    cost_per_km,
    date_key,
    day_of,
    downtime_pct,
    hours_between,
    micros_since_epoch,
    missing_to_null,
    prefixed_id,
    residual,
    round_half_even,
)

__all__ = [
    "as_int_rounded", "cost_per_km", "date_key", "day_of", "downtime_pct", "hours_between",
    "micros_since_epoch", "missing_to_null", "prefixed_id", "residual", "round_half_even",
]
