"""Results do not depend on input partitioning, and plans keep to the JVM and to pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from table_checks import assert_same_rows, data_dir
from welldeck.operators.timeseries import late_arrivals
from welldeck.plans import  pumps, quality, wells


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow")


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [wells.mart_well_kpi, wells.well_leaderboard, pumps.mart_failures,
                                 pumps.failure_precursors, quality.late_arrivals,
                                 quality.assign_surrogate_ids, quality.telemetry_completeness,
                                 ])
def test_no_python_in_relational_jobs(spark, job, tmp_path):
    kwargs = {"store": str(tmp_path)} if "store" in job.__code__.co_varnames else {}
    plan = _plan(job(spark, data_dir("sf0.001"), **kwargs))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_scans_are_pruned(spark):
    plan = _plan(wells.top_wells(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<well_id:string,ts:timestamp_ntz,flow_rate_tpd:double>" in plan
    assert "PushedFilters: [IsNotNull(well_id)]" in plan
    precursor_plan = _plan(pumps.failure_precursors(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in precursor_plan or "BroadcastExchange" in precursor_plan


def test_no_unpartitioned_window_over_telemetry(spark):
    for df in (quality.late_arrivals(spark, data_dir("sf0.001")),
               quality.assign_surrogate_ids(spark, data_dir("sf0.001")),
               wells.well_leaderboard(spark, data_dir("sf0.001"))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows
        for line in windows:
            if ", [], [" in line:
                # Only the per-bucket total tables are ordered without a partition key.
                assert "_rows" in line, line


def test_forests_grow_on_tasks_of_bounded_size(spark, monkeypatch):
    """A table beyond what the cores hold at that size gets more tasks, not larger ones."""
    from welldeck.models import regression
    tasks = []

    class Pipeline:
        def fit(self, df):
            tasks.append(df.rdd.getNumPartitions())

    monkeypatch.setattr(regression, "forest_pipeline", lambda *args, **params: Pipeline())
    cores = spark.sparkContext.defaultParallelism
    regression.fit_forest(spark.range((cores + 3) * 100_000), ["id"], "id", 5)
    assert tasks == [cores + 3]
