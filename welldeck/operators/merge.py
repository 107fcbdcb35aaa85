"""Keyed merges: keep the latest row per key, drop repeated readings.

Both are single aggregations (``max_by`` / ``min``) with a partial phase,
so a key holding many rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, row_key: str) -> DataFrame:
    """For each key with no NULL part, the row with the largest ``order_col``.

    Rows with a NULL key part conflict with nothing: they are all kept, once per
    ``row_key`` value.
    """
    cols = df.columns
    full = F.lit(True)
    for k in keys:
        full = full & F.col(k).isNotNull()
    keyed = (df.where(full).groupBy(*keys)
             .agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
             .select("_row.*"))
    loose = df.where(~full).dropDuplicates([row_key])
    return keyed.unionByName(loose).select(*cols)


def drop_repeats(df: DataFrame, compare: list[str], keep_min: str) -> DataFrame:
    """Of rows equal in every ``compare`` column (NULL equal to NULL), keep the smallest ``keep_min``."""
    cols = df.columns
    return df.groupBy(*compare).agg(F.min(keep_min).alias(keep_min)).select(*cols)
