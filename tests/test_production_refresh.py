"""The production mart refreshed in portions against one built from all rows."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from table_checks import assert_same_rows

from welldeck.plans import production_refresh as refresh
from welldeck.sources.schemas import RAW_SCHEMAS


def feed(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["production"])


def made_up_rows(seed: int, n: int = 240) -> list[tuple]:
    """Ordinary volumes with a few far-off ones that a wider or narrower spread lets in or out."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        oil = draw.choice([None, float("nan")]) if i % 40 == 7 else float(round(draw.gauss(50, 5 if i < n // 2 else 12)))
        if i % 17 == 3:
            oil = draw.choice([-1, 1]) * draw.uniform(20, 45) + 50
        day = None if i % 60 == 11 else date(2025, 1, 1) + timedelta(days=draw.randrange(20) + (10 if i > n // 2 else 0))
        rows.append((i, f"W-{i % 7}", day, oil, float(i % 9), None))
    return rows


def test_only_days_whose_kept_rows_change_are_rewritten(spark, store):
    steady = [(i, "W-1", date(2025, 1, 1 + i % 4), 50.0 + i % 3, 1.0, None) for i in range(40)]
    refresh.refresh_production(feed(spark, steady + [(40, "W-1", date(2025, 1, 5), 60.0, 1.0, None)]), store)
    days = refresh.production_tables(spark, store)[1]
    before = days.latest()
    assert {r["prod_date"].day for r in refresh.stored_mart(spark, store).collect()} == {1, 2, 3, 4}  # 60 is an outlier
    wide = [(50 + i, "W-1", date(2025, 2, 1), 40.0 + 20 * (i % 2), 1.0, None) for i in range(20)]
    found = {r["prod_date"]: tuple(r)[1:] for r in refresh.refresh_production(feed(spark, wide), store).collect()}
    assert found == {date(2025, 1, 5): (None, None, 60.0, 1.0), date(2025, 2, 1): (None, None, 1000.0, 20.0)}
    after = days.latest()
    assert {d for d in after.folders if after.folders[d] != before.folders.get(d)} == {"2025-01-05", "2025-02-01"}
