"""Arrival-order and coverage checks on time series.

A running maximum over each well's readings in arrival order is a window per
well, which puts a hot well (a tenth or more of all rows) in one task. Here it is
a two-level scan: readings are cut into chunks of at most ``CHUNK_IDS``
consecutive ids, the running maximum is taken inside each (well, chunk), and
each chunk's carry-in comes from a running maximum over the per-chunk maxima, a
table with one row per (well, chunk). No window holds more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welldeck.functions.columns import hours_between
from welldeck.operators.joins import hourly_gaps

CHUNK_IDS = 1 << 20


def prior_maximum(df: DataFrame, key: str, order_col: str, value: str,
                  name: str = "prior_max", chunk: int = CHUNK_IDS) -> DataFrame:
    """Add the largest ``value`` among earlier rows of the same key (by unique ``order_col``).

    NULL when the row is its key's first.
    """
    staged = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    inside = Window.partitionBy(key, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in", F.max(value).over(inside))
    per_chunk = staged.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(key, "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    return (staged.join(carry, [key, "_chunk"], "left")
            .withColumn(name, F.greatest("_in", "_carry"))
            .drop("_chunk", "_in", "_carry"))


def late_arrivals(readings: DataFrame, key: str = "well_id", order_col: str = "id",
                  ts: str = "ts") -> DataFrame:
    """Per non-NULL key: rows, rows arriving after a later-stamped earlier row, and the largest delay in hours."""
    keyed = readings.where(F.col(key).isNotNull()).select(key, order_col, ts)
    scanned = prior_maximum(keyed, key, order_col, ts, "_prior")
    late: Column = F.col("_prior").isNotNull() & (F.col("_prior") > F.col(ts))
    return scanned.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, hours_between(ts, "_prior"))), F.lit(0.0)).alias("max_late_hours"))


def missing_hours(readings: DataFrame, key: str = "well_id", ts: str = "ts") -> DataFrame:
    """Whole hours with no reading between each key's first and last reading."""
    hours = (readings.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
             .groupBy(key, F.date_trunc("hour", F.col(ts)).alias("hour")).agg(F.lit(1).alias("_x"))
             .drop("_x"))
    return hourly_gaps(hours, key, "hour", "missing_hour")
