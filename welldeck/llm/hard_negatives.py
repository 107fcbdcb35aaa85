"""Hard negatives for contrastive training, found by pruning on single coordinates.

Rows are sorted by length and cut into buckets. For an anchor and a least score, a bucket's
greatest length gives the least cosine a row needs. With the anchor's own coordinates, that
confines each coordinate of the row to a range (Teflioudi et al., LEMP, 2015). The ranges of
the anchor's largest coordinates are looked up in the bucket's sorted coordinate lists, their
row sets are intersected, and only the rows left are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from welldeck.llm.vectors import LONGEST, answer_in_blocks, inner_products, largest_product, matrix, pieces
from welldeck.session import shared_dir

POSITIVES, NEGATIVES = 5, 3
LEAST_PERCENT, MOST_PERCENT = 50, 95    # a negative's score, in percent of the positive's
FOCUS = 3                               # coordinates looked up for each anchor
SAMPLED = 64                            # one row in so many is searched first, for each anchor's floor
BUCKET, FIRST_ROWS, ANCHORS = 4_096, 64, 512
DENSE = 0.1                             # above this share, all pairs are scored in one product


class Bucket:
    """Rows of similar length with a sorted list of every coordinate."""

    def __init__(self, x: np.ndarray):
        self.x = x
        norms = np.linalg.norm(x.astype(float), axis=1)
        self.shortest, self.longest = norms.min(), norms.max()
        self.unit = x / np.maximum(norms, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, floor: float) -> np.ndarray:
        """Rows whose inner product with ``anchor`` can be ``floor`` or more."""
        every, norm = np.arange(len(self.x)), np.linalg.norm(anchor)
        length = norm * (self.longest if floor > 0 else self.shortest)
        if length == 0:
            return every if floor <= 0 else every[:0]
        cosine = floor / length - 1e-9
        if cosine > 1:
            return every[:0]
        if cosine <= -1:
            return every
        unit = anchor / norm
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        # A row within the angle reach of the anchor is within this range of angles to the coordinate's axis.
        reach, angle = np.arccos(cosine), np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, angle + reach)) - 1e-7
        high = np.cos(np.maximum(0, angle - reach)) + 1e-7
        first = [np.searchsorted(self.sorted[:, f], v) for f, v in zip(focus, low)]
        last = [np.searchsorted(self.sorted[:, f], v, side="right") for f, v in zip(focus, high)]
        narrow = np.subtract(last, first).argmin()
        rows = self.order[first[narrow]:last[narrow], focus[narrow]]
        values = self.unit[rows[:, None], focus]
        return rows[((values >= low) & (values <= high)).all(axis=1)]


def _scores(anchors: np.ndarray, bucket: Bucket, sets: list[np.ndarray]) -> list[np.ndarray]:
    """Exact inner products of each anchor with its candidates, in one product where they are many."""
    if sum(map(len, sets)) > DENSE * len(anchors) * len(bucket.x) and largest_product(anchors, bucket.x) < 1 << 53:
        every = anchors.astype(float) @ bucket.x.T.astype(float)  # whole numbers below 2^53 are exact
        return [every[a, rows].astype(np.int64) for a, rows in enumerate(sets)]
    return [inner_products(bucket.x[rows], np.broadcast_to(anchor, (len(rows), len(anchor))))
            for anchor, rows in zip(anchors, sets)]


WINDOW = "anchor_id long, anchor_key long, positive_id long, positive_score long"


def _search(shared: Broadcast, k: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, floor = shared.value
        ids, labels, x = table["anchor_id"].to_numpy(), table["label"].to_numpy(), matrix(table["x"])
        # The windows of an anchor, each a least and a greatest score, stand next to each other.
        lists = table["windows"].combine_chunks()
        windows, ends = lists.flatten(), np.cumsum(lists.value_lengths().to_numpy())
        least, most = windows.field("least").to_numpy(), windows.field("most").to_numpy()
        floor = np.maximum(least, floor)
        best = [np.zeros((2, 0), dtype=np.int64) for _ in least]  # row id, score
        for piece in pieces(batches, FIRST_ROWS, BUCKET):
            bucket = Bucket(matrix(piece.column("x")))
            row_id, row_label = piece.column("vec_id").to_numpy(), piece.column("label").to_numpy()
            for first in range(0, len(x), ANCHORS):
                tile = range(first, min(first + ANCHORS, len(x)))
                sets = []
                for a in tile:
                    rows = bucket.candidates(x[a].astype(float), floor[ends[a - 1] if a else 0:ends[a]].min())
                    sets.append(rows[((row_label[rows] == labels[a]) == same_label) & (row_id[rows] != ids[a])])
                for a, rows, score in zip(tile, sets, _scores(x[first:first + ANCHORS], bucket, sets)):
                    for w in range(ends[a - 1] if a else 0, ends[a]):
                        inside = np.flatnonzero((score >= floor[w]) & (score <= most[w]))
                        if len(inside):
                            found = np.concatenate([best[w], [row_id[rows[inside]], score[inside]]], axis=1)
                            best[w] = found = found[:, np.lexsort((found[0], -found[1]))[:k]]
                            if found.shape[1] == k:
                                floor[w] = max(floor[w], found[1, -1])
        row_id, score = np.concatenate([np.zeros((2, 0), np.int64), *best], axis=1)
        window = pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [b.shape[1] for b in best]))
        anchor = lists.value_parent_indices().take(window)
        yield pa.RecordBatch.from_arrays(
            [window, table["anchor_id"].combine_chunks().take(anchor), table["anchor_key"].combine_chunks().take(anchor),
             windows.field("positive_id").take(window), windows.field("positive_score").take(window),
             pa.array(row_id), pa.array(score)],
            ["window", "anchor_id", "anchor_key", "positive_id", "positive_score", "vec_id", "score"])
    return run


class LengthBuckets:
    """Labelled rows sorted by length over all tasks, searched for the best rows inside windows of scores."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        length = F.aggregate("x", F.lit(0.0), lambda s, c: s + c.cast("double") * c)
        self.rows = (rows.withColumn("length", length).repartitionByRange("length", F.xxhash64("vec_id", "x"))
                     .sortWithinPartitions("length").select("vec_id", "label", "x").checkpoint())

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` highest-scored rows in each window of every anchor, of its label or of all others.

        ``anchors`` has anchor_id, anchor_key, label, x and windows, an array of structs: least and
        most bound the scores, both included; positive_id and positive_score are handed through.
        Returns those and anchor_id, anchor_key, rank, vec_id and score.
        """
        place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))

        def best_of(part: DataFrame, table: pa.Table, floor: np.ndarray) -> DataFrame:
            search = _search(self.spark.sparkContext.broadcast((table, floor)), k, same_label)
            return (part.mapInArrow(search, f"window int, {WINDOW}, vec_id long, score long")
                    .withColumn("rank", place).where(F.col("rank") <= k))

        def answer(table: pa.Table) -> DataFrame:
            floor = np.full(len(table["windows"].combine_chunks().flatten()), -LONGEST)
            some = self.rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(SAMPLED)) == 0)
            last = best_of(some, table, floor).where(F.col("rank") == k).select("window", "score").toArrow()
            floor[last["window"].to_numpy()] = last["score"].to_numpy()
            return best_of(self.rows, table, floor).drop("window")

        return answer_in_blocks(anchors, answer)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Rows of other labels that score almost as high for an anchor as its positives do.

    Both tables have ``vec_id``, ``label`` and whole-number vectors ``x`` of one length. An anchor's
    positives are the ``positives`` rows of its label with the highest inner products. For each,
    the ``negatives`` best rows of other labels between ``least_percent`` and ``most_percent`` of
    its score are returned: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Ties go to the smaller ``vec_id``. A row with the anchor's own ``vec_id`` is
    neither; rows without a ``vec_id`` or label take no part. Every row counts, repeated ones too,
    but a repeated anchor is asked once.
    """
    shared_dir(rows.sparkSession)
    known = lambda df: df.where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "x")
    buckets = LengthBuckets(known(rows))
    asked = (known(anchors).withColumnRenamed("vec_id", "anchor_id").distinct()
             .withColumn("anchor_key", F.xxhash64("label", "x")).checkpoint())
    none = F.lit(None).cast("long")
    window = lambda least, most, row_id=none, score=none: F.struct(
        row_id.alias("positive_id"), score.alias("positive_score"), least.alias("least"), most.alias("most"))
    anywhere = F.array(window(F.lit(-LONGEST), F.lit(LONGEST)))
    positive = buckets.best(asked.withColumn("windows", anywhere), positives, same_label=True)
    # A score below zero has no score between two shares of it, the smaller share first.
    exact = F.col("score").cast("decimal(20, 0)")
    near = window(F.ceil(exact * least_percent / 100).cast("long"), F.floor(exact * most_percent / 100).cast("long"),
                  F.col("vec_id"), F.col("score"))
    windows = (positive.where("score >= 0").groupBy("anchor_id", "anchor_key")
               .agg(F.collect_list(near).alias("windows")))
    found = buckets.best(asked.join(windows, ["anchor_id", "anchor_key"]), negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
