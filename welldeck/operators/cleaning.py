"""Cleaning steps: fills, outlier removal, anomaly flags, labels and corrections.

Global statistics (means, sample sd, exact medians) are computed in a small
statistics pass and applied as literals, so the row-level work stays a single
narrow stage with no join or shuffle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.operators.stats import exact_medians, mean_and_sd


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """NULL values of the named columns become the given constants."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def fill_median(df: DataFrame, cols: list[str]) -> DataFrame:
    """NULL values take their column's exact median over all rows."""
    medians = exact_medians(df, cols)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(m).cast(df.schema[c].dataType))
        for c, m in medians.items() if m is not None
    })


def zscore_keep(col: str, mean: float | None, sd: float | None, z: float) -> Column:
    """Row predicate of ``drop_outliers`` for known statistics."""
    if sd is None or sd == 0 or mean is None or sd != sd:
        return F.lit(True)
    return F.abs((F.col(col) - F.lit(mean)) / F.lit(sd)) <= F.lit(z)


def drop_outliers(df: DataFrame, col: str, z: float = 3.0) -> DataFrame:
    """Keep rows with |(x - mean) / sd| <= z; global mean and sample sd over all rows.

    The input is returned unchanged if it lacks the column or sd is 0 or
    undefined (an empty input included); otherwise rows with a NULL value go too.
    """
    if col not in df.columns:
        return df
    mean, sd = mean_and_sd(df, col)
    if sd is None or sd == 0:
        return df
    return df.where(zscore_keep(col, mean, sd, z))


def zscore(col: str, mean: float | None, sd: float | None) -> Column:
    """(x - mean) / sd, NULL when x is NULL or sd is 0 or undefined."""
    if sd is None or sd == 0 or mean is None:
        return F.lit(None).cast("double")
    return (F.col(col) - F.lit(mean)) / F.lit(sd)


def flag_anomalies(df: DataFrame, col: str, z: float = 2.5,
                   z_col: str | None = None, flag_col: str = "is_anomaly") -> DataFrame:
    """Add the global z-score of ``col`` and a strict |z| > threshold flag; drops nothing."""
    z_col = z_col or f"{col.split('_')[0]}_z"
    mean, sd = mean_and_sd(df, col)
    return (df.withColumn(z_col, zscore(col, mean, sd))
            .withColumn(flag_col, F.coalesce(F.abs(F.col(z_col)) > F.lit(z), F.lit(False))))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.dropna(subset=cols)


def label_horizon(df: DataFrame, hours_col: str = "hours_to_failure", hours: float = 48,
                  label_col: str = "failed_within_48h") -> DataFrame:
    """1 when 0 <= hours_col <= hours, else 0 (NULL too)."""
    return df.withColumn(
        label_col,
        F.when(F.col(hours_col).between(0, hours), F.lit(1)).otherwise(F.lit(0)).cast("int"))


def derive_targets(production: DataFrame, since: date | str = "2025-02-01",
                   factor: float = 1.02) -> DataFrame:
    """Daily flow targets from recorded oil: oil_tons * factor from ``since`` on.

    Rows without oil are skipped, as the target is required.
    """
    return (production
            .where((F.col("prod_date") >= F.lit(since).cast("date")) & F.col("oil_tons").isNotNull())
            .select("id", "well_id", F.col("prod_date").alias("target_date"),
                    (F.col("oil_tons") * F.lit(factor)).alias("daily_flow_tpd")))


def adjust_range(df: DataFrame, entity_col: str, entity: str, start: datetime | str,
                 end: datetime | str, deltas: dict[str, float], ts_col: str = "ts") -> DataFrame:
    """Add offsets to measures of one entity for ``start <= ts < end``; NULLs stay NULL."""
    cond = ((F.col(entity_col) == F.lit(entity))
            & (F.col(ts_col) >= F.lit(start).cast("timestamp_ntz"))
            & (F.col(ts_col) < F.lit(end).cast("timestamp_ntz")))
    return df.withColumns({
        c: F.when(cond, F.col(c) + F.lit(d)).otherwise(F.col(c)) for c, d in deltas.items()
    })
