"""Small hand-built frames for the cleaning, aggregation and join rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from welldeck.functions.columns import downtime_pct, hours_between
from welldeck.operators.aggregates import (daily_telemetry, driver_weather_stats, regression_metrics,
                                           weather_stats, well_averages)
from welldeck.operators.cleaning import drop_outliers, fill_median, flag_anomalies, label_horizon
from welldeck.operators.joins import join_failures, join_targets


def test_fill_median_uses_the_exact_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "x double")
    assert sorted(r.x for r in fill_median(df, ["x"]).collect()) == [1.0, 2.0, 3.0, 4.0, 9.0]


@pytest.mark.parametrize("rows", [[], [(5.0,)], [(7.0,), (7.0,), (None,)]])
def test_drop_outliers_leaves_degenerate_input_unchanged(spark, rows):
    df = spark.createDataFrame(rows, "x double")
    assert drop_outliers(df, "x").count() == len(rows)
    assert drop_outliers(df, "missing").count() == len(rows)


def test_drop_outliers_removes_the_outlier_and_nulls(spark):
    df = spark.createDataFrame([(10.0,)] * 20 + [(1000.0,), (None,)], "x double")
    kept = [r.x for r in drop_outliers(df, "x").collect()]
    assert kept == [10.0] * 20


def test_thresholds_are_inclusive_and_strict(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,)], "x double")
    assert drop_outliers(df, "x", z=1.0).count() == 3
    assert flag_anomalies(df, "x", z=1.0, flag_col="f").where("f").count() == 0


@pytest.mark.parametrize("rows", [[(2.0,), (2.0,)], [(None,), (None,)], [(float("nan"),), (1.0,)]])
def test_undefined_z_scores_are_null_and_unflagged(spark, rows):
    df = spark.createDataFrame(rows, "x double").withColumn(
        "x", F.nanvl("x", F.lit(None).cast("double")))
    out = flag_anomalies(df, "x", 2.5, z_col="z", flag_col="f").collect()
    if rows[0][0] is not None and rows[0][0] == rows[1][0]:
        assert all(r.z is None for r in out)
    assert not any(r.f for r in out)


def test_well_average_is_a_mean_of_daily_means(spark):
    rows = [(i, "W-1", datetime(2025, 1, 1, i), 10.0, 1.0, 1.0, 1.0, 0) for i in range(3)]
    rows.append((9, "W-1", datetime(2025, 1, 2, 0), 30.0, 1.0, 1.0, 1.0, 0))
    df = spark.createDataFrame(rows, "id bigint, well_id string, ts timestamp_ntz, flow_rate_tpd double, "
                                     "pressure_bar double, temperature_c double, power_kw double, "
                                     "downtime_min int")
    kpi = well_averages(daily_telemetry(df)).first()
    assert kpi.avg_flow_tpd == 20.0


def test_downtime_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(9,), (45,), (2880,)], "m int")
    assert [r.p for r in df.select(downtime_pct("m").alias("p")).collect()] == [0.62, 3.12, 200.0]


def test_driver_weather_stats_handles_zero_distance_and_missing_volume(spark):
    rows = [(1, "D1", "clear", 100.0, 10.0, None, 1.0), (2, "D1", "clear", 100.0, 50.0, None, 2.0),
            (3, "D1", "clear", 100.0, 0.0, None, 3.0), (4, "D1", None, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "delivery_id bigint, driver_id string, weather string, "
                                     "cost_usd double, distance_km double, volume_m3 double, "
                                     "delay_hours double")
    out = driver_weather_stats(df).collect()
    assert len(out) == 1
    assert (out[0].deliveries_count, out[0].avg_cost_per_km, out[0].total_volume_m3) == (3, 6.0, 0.0)
    assert {r.weather for r in weather_stats(df).collect()} == {"clear", None}


def test_join_targets_drops_unmatched_days_and_targets(spark):
    daily = spark.createDataFrame([("W-1", date(2025, 2, 1)), ("W-1", date(2025, 2, 2))],
                                  "well_id string, feature_date date")
    targets = spark.createDataFrame([(1, "W-1", date(2025, 2, 2), 5.0), (2, "W-1", date(2025, 2, 9), 5.0),
                                     (3, None, date(2025, 2, 1), 5.0)],
                                    "id bigint, well_id string, target_date date, daily_flow_tpd double")
    out = join_targets(daily, targets).collect()
    assert [(r.feature_date, r.id) for r in out] == [(date(2025, 2, 2), 1)]


def test_join_failures_repeats_readings_per_failure(spark):
    readings = spark.createDataFrame(
        [(1, "P0", datetime(2025, 1, 1)), (2, "P1", datetime(2025, 1, 1)),
         (3, "P2", datetime(2025, 1, 1))], "id bigint, pump_id string, ts timestamp_ntz")
    failures = spark.createDataFrame(
        [("P1", datetime(2025, 1, 2)), ("P2", datetime(2025, 1, 3)), ("P2", datetime(2025, 1, 4))],
        "pump_id string, failure_ts timestamp_ntz")
    counts = {r.id: r["count"] for r in join_failures(readings, failures).groupBy("id").count().collect()}
    assert counts == {1: 1, 2: 1, 3: 2}


def test_hours_and_horizon_label(spark):
    base = datetime(2025, 1, 10)
    offsets = [-0.5, 0.0, 48.0, 48.5, None]
    rows = [(base, None if h is None else base + timedelta(hours=h)) for h in offsets]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, failure_ts timestamp_ntz")
    out = label_horizon(df.withColumn("hours_to_failure", hours_between("ts", "failure_ts"))).collect()
    assert [r.failed_within_48h for r in out] == [0, 1, 1, 0, 0]
    assert [r.hours_to_failure for r in out] == offsets


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 6.0)], "a double, p double")
    m = regression_metrics(df, "a", "p").first()
    assert m.mae == 1.0 and math.isclose(m.rmse, math.sqrt(3))
