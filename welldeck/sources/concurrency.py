"""Running independent Spark jobs at the same time from driver threads."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 8


def run_together(fn: Callable[[T], R], items: Iterable[T], workers: int = MAX_CONCURRENT_JOBS) -> list[R]:
    """``[fn(x) for x in items]`` with the Spark jobs of different items submitted concurrently.

    Jobs over different tables share the cluster instead of queueing behind each
    other; results keep the order of ``items`` and the first failure is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
