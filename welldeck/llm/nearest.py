"""Exact search for the highest inner products, by statistics of vector segments.

Cut into segments of m components, two vectors with segment means p and r and standard
deviations s and t are at least sqrt(sum m * ((p - r)^2 + (s - t)^2)) apart. As the lengths
of both are known, this lower bound on their distance is an upper bound on their inner
product. Long segments are compared first; pairs that can still reach the query's floor are
compared by shorter ones, and the survivors by all components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welldeck.llm.vectors import answer_in_blocks, inner_products, matrix, pieces, whole_vectors
from welldeck.session import shared_dir

SEGMENTS = (16, 4, 2)       # components to a segment, coarse to fine
SAMPLED = 64                # one row in so many is searched first, for each query's floor
QUERIES, ROWS, FIRST_ROWS = 512, 4_096, 64
SPARSE = 0.1                # below this share, pairs are compared one by one


def segment_statistics(x: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that distances between them bound those of the vectors."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % length)))
    parts = x.reshape(len(x), x.shape[1] // length, length)
    return np.sqrt(length) * np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1)


def resolutions(x: np.ndarray) -> list[np.ndarray]:
    """A vector set at every resolution, the vectors themselves last."""
    x = x.astype(float)
    return [*(segment_statistics(x, n) for n in SEGMENTS), x]


def even_parts(pairs: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
    """Places of the pairs, in parts whose vectors take about 16 MB."""
    return np.array_split(np.arange(len(pairs)), 1 + len(pairs) * x.shape[1] // (1 << 21))


def promising_pairs(queries: list[np.ndarray], rows: list[np.ndarray], floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the (query, row) pairs whose inner product can be ``floor`` or more.

    With lengths a and b and a distance of d at least, it is at most (a^2 + b^2 - d^2) / 2,
    which is the inner product of the statistics.
    """
    slack = 1e-9 * np.outer(np.linalg.norm(queries[-1], axis=1), np.linalg.norm(rows[-1], axis=1))
    least = floor[:, None] - slack - 1e-9
    alive = np.ones(least.shape, dtype=bool)
    for q, r in zip(queries, rows):
        if np.count_nonzero(alive) > SPARSE * alive.size:
            alive &= q @ r.T >= least
            continue
        i, j = np.nonzero(alive)
        for part in even_parts(i, q):
            a, b = i[part], j[part]
            alive[a, b] = np.einsum("ij,ij->i", q[a], r[b]) >= least[a, b]
    return np.nonzero(alive)


def highest(query: np.ndarray, row_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller id, ordered by query."""
    order = np.lexsort((row_id, -score, query))
    q = query[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < k]


def _search(shared: Broadcast, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, floor = shared.value
        ids, x, floor = table["query_id"].to_numpy(), matrix(table["x"]), floor.copy()
        tiles = [slice(i, i + QUERIES) for i in range(0, len(ids), QUERIES)]
        levels = [resolutions(x[t]) for t in tiles]
        best = [np.zeros((3, 0), dtype=np.int64) for _ in tiles]  # query, row id, score
        for piece in pieces(batches, FIRST_ROWS, ROWS):
            row_id, rows = piece.column("vec_id").to_numpy(), matrix(piece.column("x"))
            row_levels = resolutions(rows)
            for n, tile in enumerate(tiles):
                i, j = promising_pairs(levels[n], row_levels, floor[tile])
                other = ids[tile][i] != row_id[j]
                i, j = i[other], j[other]
                if not len(i):
                    continue
                score = np.concatenate([inner_products(x[tile][i[part]], rows[j[part]]) for part in even_parts(i, x)])
                found = np.concatenate([best[n], np.stack([i, row_id[j], score])], axis=1)
                best[n] = found = found[:, highest(*found, k)]
                full = np.flatnonzero(np.bincount(found[0]) == k)
                last = np.searchsorted(found[0], full, side="right") - 1
                floor[tile][full] = np.maximum(floor[tile][full], found[2][last])
        for tile, (i, row_id, score) in zip(tiles, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(i + tile.start), pa.array(ids[tile][i]), pa.array(row_id), pa.array(score)],
                ["query", "query_id", "vec_id", "score"])
    return run


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Both sides have ``vec_id`` and whole-number vectors ``x`` of one length. Ties go to the
    smaller ``vec_id``. A row with the query's own ``vec_id`` is no answer to it; rows without
    one take no part. Every row counts, repeated ones too, but a repeated query is answered once.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = rows.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "x").checkpoint()
    asked = queries.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("query_id"), "x").distinct()
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))

    def best_of(part: DataFrame, table: pa.Table, floor: np.ndarray) -> DataFrame:
        search = _search(spark.sparkContext.broadcast((table, floor)), k)
        return (part.mapInArrow(search, "query long, query_id long, vec_id long, score long")
                .withColumn("rank", place).where(F.col("rank") <= k))

    def answer(table: pa.Table) -> DataFrame:
        floor = np.full(len(table), -np.inf)
        some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLED)) == 0)
        last = best_of(some, table, floor).where(F.col("rank") == k).select("query", "score").toArrow()
        floor[last["query"].to_numpy()] = last["score"].to_numpy()
        return best_of(rows, table, floor).select("query_id", "rank", "vec_id", "score")

    return answer_in_blocks(asked, answer)


def nearest_embeddings(spark, source_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every fiftieth one."""
    rows = whole_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return nearest_rows(rows.where(F.col("vec_id") % 50 == 0), rows, 5)
