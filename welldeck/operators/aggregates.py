"""Grouped aggregations of the marts and the model reports.

All are hash aggregations whose partial phase runs before the shuffle, so a hot
key (one well sending a tenth of all telemetry, one driver with a large share of
deliveries) is collapsed per task before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.functions.columns import cost_per_km, day_of, downtime_pct


def daily_production(production: DataFrame) -> DataFrame:
    """Per prod_date: total_oil_tons and total_water_tons."""
    return production.groupBy("prod_date").agg(
        F.sum("oil_tons").alias("total_oil_tons"),
        F.sum("water_tons").alias("total_water_tons"))


def daily_telemetry(telemetry: DataFrame, date_name: str = "feature_date") -> DataFrame:
    """Per non-NULL well and calendar day: mean measures, summed downtime and its share."""
    return (telemetry.where(F.col("well_id").isNotNull())
            .groupBy("well_id", day_of("ts").alias(date_name))
            .agg(F.avg("flow_rate_tpd").alias("avg_flow"),
                 F.avg("pressure_bar").alias("avg_pressure"),
                 F.avg("temperature_c").alias("avg_temperature"),
                 F.avg("power_kw").alias("avg_power"),
                 F.sum("downtime_min").cast("long").alias("downtime_min"))
            .withColumn("downtime_pct", downtime_pct("downtime_min")))


def well_averages(daily: DataFrame) -> DataFrame:
    """Per well: the unweighted means of its daily means and daily downtime shares."""
    return daily.groupBy("well_id").agg(
        F.avg("avg_flow").alias("avg_flow_tpd"),
        F.avg("avg_pressure").alias("avg_pressure_bar"),
        F.avg("avg_temperature").alias("avg_temperature_c"),
        F.avg("downtime_pct").alias("downtime_pct"))


def driver_weather_stats(deliveries: DataFrame) -> DataFrame:
    """Per driver and non-NULL weather (exact text): count, mean delay, mean cost per km, volume."""
    return (deliveries.where(F.col("weather").isNotNull())
            .groupBy("driver_id", "weather")
            .agg(F.count(F.lit(1)).alias("deliveries_count"),
                 F.avg("delay_hours").alias("avg_delay_hours"),
                 F.avg(cost_per_km("cost_usd", "distance_km")).alias("avg_cost_per_km"),
                 F.coalesce(F.sum("volume_m3"), F.lit(0.0)).alias("total_volume_m3")))


def weather_stats(deliveries: DataFrame) -> DataFrame:
    """Per weather value, NULL weather its own group: mean delay and mean cost per km."""
    return deliveries.groupBy("weather").agg(
        F.avg("delay_hours").alias("avg_delay"),
        F.avg(cost_per_km("cost_usd", "distance_km")).alias("cost_per_km"))


def driver_rollup(logistics: DataFrame) -> DataFrame:
    """Per driver from driver-and-weather groups: summed counts and volume, count-weighted means."""
    n = F.col("deliveries_count")

    def weighted(c: str) -> Column:
        valid = F.col(c).isNotNull()
        return F.try_divide(F.sum(F.when(valid, F.col(c) * n)),
                            F.sum(F.when(valid, n)).cast("double"))

    return logistics.groupBy("driver_id").agg(
        F.sum(n).cast("long").alias("deliveries_count"),
        F.sum("total_volume_m3").alias("total_volume_m3"),
        weighted("avg_delay_hours").alias("avg_delay_hours"),
        weighted("avg_cost_per_km").alias("avg_cost_per_km"))


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: mean absolute error and root mean squared error."""
    e = F.col(actual) - F.col(predicted)
    return df.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


def anomaly_summary(scored: DataFrame, flag: str = "is_anomaly_iso") -> DataFrame:
    """One row: share of flagged rows and the row count."""
    return scored.agg(F.avg(flag).alias("anomaly_rate"), F.count(F.lit(1)).alias("samples"))
