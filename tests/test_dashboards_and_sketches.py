"""Sketch quantiles against exact ranks, and the datasets built on the prediction marts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from table_checks import data_dir, duck
from welldeck.plans import pumps, quality


def _rank_window(values: np.ndarray, value: float, q: float, tolerance: float) -> bool:
    ordered = np.sort(values)
    n = len(ordered)
    target = math.ceil(q * n)
    lo = np.searchsorted(ordered, value, side="left") + 1
    hi = np.searchsorted(ordered, value, side="right")
    return lo <= target + tolerance * n and hi >= target - tolerance * n


def test_vibration_percentiles_are_within_rank_tolerance(spark):
    source = data_dir("sf0.01")
    got = pumps.pump_vibration_percentiles(spark, source).collect()
    raw = duck(source, "SELECT pump_id, vibration_mm_s FROM pump_sensors "
                       "WHERE vibration_mm_s IS NOT NULL AND NOT isnan(vibration_mm_s)")
    by_pump: dict[str, list[float]] = {}
    for pump, v in raw:
        by_pump.setdefault(pump, []).append(v)
    assert {r.pump_id for r in got} == set(by_pump)
    for r in got:
        values = np.array(by_pump[r.pump_id])
        assert r.readings == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in values and _rank_window(values, v, q, 0.01)


def test_telemetry_medians_are_within_rank_tolerance(spark):
    source = data_dir("sf0.01")
    for r in quality.telemetry_medians_approx(spark, source).collect():
        raw = duck(source, f"SELECT {r.column_name} FROM telemetry WHERE {r.column_name} IS NOT NULL "
                           f"AND NOT isnan({r.column_name})")
        values = np.array([x[0] for x in raw])
        assert r.n == len(values)
        assert _rank_window(values, r.median, 0.5, 0.001)


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("dash"))


def test_pump_dashboards(spark, store):
    source = data_dir("sf0.01")
    mart = pumps.mart_failure_predictions(spark, source, store).toPandas()
    risk = pumps.pump_risk(spark, source, store).toPandas()
    assert risk.rows.sum() == len(mart)
    assert ((0 <= risk.avg_risk) & (risk.avg_risk <= risk.max_risk + 1e-12) & (risk.max_risk <= 1)).all()
    timeline = pumps.anomaly_timeline(spark, source, store).toPandas()
    assert len(timeline) == len(mart) and timeline.ts.is_monotonic_increasing
    pump = mart.pump_id.iloc[0]
    vib = pumps.pump_vibration(spark, source, pump, store).toPandas()
    assert len(vib) == (mart.pump_id == pump).sum() and vib.ts.is_monotonic_increasing
    latest = pumps.pump_latest_readings(spark, source, pump, 10, store).toPandas()
    rows = mart[mart.pump_id == pump].sort_values(["ts", "id"], ascending=False).head(10)
    assert len(latest) == min(10, (mart.pump_id == pump).sum())
    assert set(zip(latest.id, latest.ts)) == set(zip(rows.id, rows.ts))
    assert latest.ts.is_monotonic_increasing
    assert pumps.pump_vibration(spark, source, "P-NONE", store).count() == 0
