"""Embedding vectors as whole numbers, and running queries against all rows in bounded blocks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.session import shared_dir, ship_package

SCALE = 256                 # steps to a unit of an embedding's component
BLOCK_BYTES = 16 << 20      # vectors of the queries that are sent to the executors at once
LONGEST = (1 << 63) - 1


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``rows`` with the column ``x``, floor(scale * component) as longs, in place of ``vector``.

    Rows whose vector is NULL or holds a NULL, NaN or infinite component are left out. A
    vector shorter than the longest one counts as filled up with zeros. A component too large
    for a long becomes the nearest long.
    """
    usable = rows.where(F.col(vector).isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    width = usable.agg(F.max(F.size(vector)).alias("n")).first()["n"] or 0
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    filled = F.when(F.size(vector) == width, x).otherwise(
        F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector))))
    return usable.withColumn("x", filled).select(*[c for c in rows.columns if c not in (vector, "x")], "x")


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.zeros((0, 0), np.int64)


def pieces(batches: Iterator[pa.RecordBatch], first: int, size: int) -> Iterator[pa.RecordBatch]:
    """Batches cut to ``size`` rows, the very first piece to ``first``."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            yield batch.slice(at, first)
            at, first = at + first, size


def largest_product(a: np.ndarray, b: np.ndarray) -> int:
    """No inner product of a row of ``a`` and one of ``b``, nor a part of its sum, is larger than this."""
    if not a.size or not b.size:
        return 0
    return max(int(a.max()), -int(a.min())) * max(int(b.max()), -int(b.min())) * a.shape[1]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner product of each row of ``a`` with the same row of ``b``; the nearest long if it does not fit one."""
    if largest_product(a, b) <= LONGEST:
        return np.einsum("ij,ij->i", a, b)
    sums = (sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b))
    return np.array([max(-LONGEST, min(LONGEST, s)) for s in sums], dtype=np.int64)


def answer_in_blocks(queries: DataFrame, answer: Callable[[pa.Table], DataFrame]) -> DataFrame:
    """The results of ``answer`` for all ``queries``, which it gets in blocks of bounded size.

    ``queries`` has a column ``x``. ``answer`` broadcasts its block, an Arrow table of about
    ``BLOCK_BYTES``, so the rows searched are read where they lie and never moved. A block's
    results are written to the shared folder before the next one starts.
    """
    spark = queries.sparkSession
    ship_package(spark)
    root = f"{shared_dir(spark)}/welldeck/search/{uuid.uuid4().hex}"
    queries = queries.checkpoint()
    size = queries.agg(F.sum(8 * F.size("x") + 64).alias("n")).first()["n"] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    number = F.pmod(F.xxhash64(*queries.columns), F.lit(blocks))
    for i in range(blocks):
        answer(queries.where(number == i).toArrow()).write.parquet(f"{root}/block={i}")
    return spark.read.parquet(root).drop("block")
