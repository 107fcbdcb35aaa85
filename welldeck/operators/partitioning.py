"""Partition-count guards for stages that do heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 100_000


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the cluster's cores).

    Model fitting and Python scoring cost far more per row than a scan, so an
    input that arrives in fewer partitions than there are cores (one small file)
    is spread first. Inputs that already have enough partitions pass unchanged.
    ``df`` should be a scan or a checkpoint: counting the partitions of a join or an
    aggregate runs its shuffles.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def bound_task_rows(df: DataFrame, rows: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` spread so that a task holds about ``task_rows`` rows at most, however large the table is.

    For steps that keep much more per row than the row itself, as forests do while they grow.
    ``rows`` is the number of rows, if known. A table that fits the cores at that size is only
    spread over them.
    """
    needed = -(-(df.count() if rows is None else rows) // task_rows)
    if needed > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(needed)
    return ensure_parallelism(df)
