"""Joins of the marts and the hourly grid.

A dimension side is broadcast only after its row count is checked against a
limit; above it the join stays a shuffle join, which AQE may still turn into a
broadcast or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.functions.columns import day_of, hours_between

BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as it is."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def join_targets(daily: DataFrame, targets: DataFrame) -> DataFrame:
    """Inner join of daily rows to targets on well and day; keeps both dates and the target id."""
    t = targets.select(F.col("well_id").alias("_t_well"), "id", "target_date", "daily_flow_tpd")
    return (daily.join(t, (daily["well_id"] == t["_t_well"])
                       & (daily["feature_date"] == t["target_date"]), "inner")
            .drop("_t_well"))


def join_failures(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Each reading paired with every failure of its pump (past ones too); one NULL row without.

    Adds failure_ts and the signed fractional hours from the reading to the failure.
    """
    f = sized_broadcast(failures.select(F.col("pump_id").alias("_f_pump"), "failure_ts"))
    return (readings.join(f, readings["pump_id"] == f["_f_pump"], "left").drop("_f_pump")
            .withColumn("hours_to_failure", hours_between("ts", "failure_ts")))


def failure_windows(failures: DataFrame, hours: int = 48) -> DataFrame:
    """Each failure once per calendar day its [failure_ts - hours, failure_ts] window touches.

    Joining readings on (pump_id, day) then matches each reading against only the
    failures of its own pump and day, so a hot pump is spread across its days.
    """
    start = F.col("failure_ts") - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (failures.withColumn("_start", start)
            .withColumn("_day", F.explode(F.sequence(day_of("_start"), day_of("failure_ts")))))


def hourly_gaps(hours: DataFrame, key: str, hour_col: str = "hour",
                out_col: str = "missing_hour") -> DataFrame:
    """Hours missing between consecutive covered hours of each key.

    ``hours`` holds distinct (key, hour) rows. Only gaps are expanded, so the
    output is the missing hours, not the full grid.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(hour_col)
    prev = F.lag(hour_col).over(w)
    one_hour = F.expr("INTERVAL 1 HOUR")
    return (hours.withColumn("_prev", prev)
            .where(F.col("_prev").isNotNull() & (F.col(hour_col) > F.col("_prev") + one_hour))
            .select(key, F.explode(F.sequence(F.col("_prev") + one_hour,
                                              F.col(hour_col) - one_hour, one_hour)).alias(out_col)))


def time_spine(entities: DataFrame, start_col: str, end_col: str, step: str = "1 DAY",
               name: str = "ts") -> DataFrame:
    """Each entity row expanded to its own series from ``start_col`` to ``end_col``, both included.

    Every row carries its own bounds, so the series is generated per row (no cross
    join with a shared calendar).
    """
    return entities.withColumn(
        name, F.explode(F.sequence(F.col(start_col), F.col(end_col), F.expr(f"INTERVAL {step}"))))
