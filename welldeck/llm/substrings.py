"""Repeated passages of every document, found by hashes of all passages of ``min_words`` words.

The reference is every document with a smaller ``doc_id``. It is indexed by blocks of
``BLOCK`` words whose places follow from the words themselves: among the blocks that begin
in a passage of ``min_words``, the one with the smallest hash is indexed. Equal passages
thus index an equal block, and a passage whose block stands in one document only cannot
repeat. Passages around each block that does recur are grouped by their hash. Those that
an earlier document holds are repeats, and overlapping ones form one range, whichever
documents they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import broadcast_if_small, join_counted, prepare_workers
from welldeck.llm.words import U64, WORD_BASE, Words, batch_words, span_hashes
from welldeck.session import shared_dir

MIN_WORDS = 50


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    out = x
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def _passages(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text number and indexed block of every passage of ``length`` words."""
    block = length // 2
    n = len(words.hashes)
    if n < length:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(U64)
    at = np.arange(n - block + 1)
    blocks = span_hashes(words.hashes, at, at + block, WORD_BASE)
    smallest = _sliding_min(blocks, length - block + 1)
    first, doc = words.runs(length)
    return first, doc, smallest[first]


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    """One list per row from values ordered by their row number."""
    at = np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values.view(np.int64)))


def _index_blocks(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch.column("text")):
                _, doc, block = _passages(words, length)
                new = np.ones(len(block), dtype=bool)
                new[1:] = (block[1:] != block[:-1]) | (doc[1:] != doc[:-1])
                part = batch.slice(words.rows.start, words.rows.stop - words.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("content"),
                     _lists(block[new], doc[new], part.num_rows)], ["doc_id", "content", "blocks"])
    return run


def _match_passages(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in batch_words(batch.column("text")):
                part = batch.slice(words.rows.start, words.rows.stop - words.rows.start)
                known = np.unique(part.column("blocks").flatten().to_numpy().view(U64))
                first, doc, block = _passages(words, length)
                hit = np.zeros(len(block), dtype=bool)
                if len(known) and len(block):
                    hit = known[np.minimum(np.searchsorted(known, block), len(known) - 1)] == block
                first, doc = first[hit], doc[hit]
                if not len(first):
                    continue
                passage = span_hashes(words.hashes, first, first + length, WORD_BASE ^ 0xFF00)
                new = np.ones(len(first), dtype=bool)
                new[1:] = (np.diff(first) != 1) | (np.diff(doc) != 0)
                begins = np.flatnonzero(new)
                owner = pa.array(doc[begins])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(owner), part.column("content").take(owner),
                     pa.array((first[begins] - words.bounds[doc[begins]]).astype(np.int32)),
                     _lists(passage, np.cumsum(new) - 1, len(begins))],
                    ["doc_id", "content", "start", "passages"])
    return run


def repeated_factors(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Word ranges of each document that repeat passages of documents with a smaller ``doc_id``.

    Returns doc_id, content (hash of the text) and factors, an array of (first, last) word
    numbers: the union of all passages of ``min_words`` words that also start in a document
    with a smaller id. Documents without such a passage have no row.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    prepare_workers(spark)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
    indexed = texts.mapInArrow(_index_blocks(min_words),
                               "doc_id long, content long, blocks array<long>").checkpoint()
    block = indexed.select("doc_id", "content", F.explode("blocks").alias("block"))
    recurring = (block.groupBy("block").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count("*").alias("n"))
                 .where("lo < hi").select("block", "n"))
    wanted = (join_counted(block, recurring, "block").groupBy("doc_id", "content")
              .agg(F.collect_set("block").alias("blocks"))).checkpoint()
    candidates = texts.join(broadcast_if_small(wanted, 64 + 8 * F.size("blocks")), ["doc_id", "content"])
    runs = candidates.mapInArrow(
        _match_passages(min_words),
        "doc_id long, content long, start int, passages array<long>").checkpoint()
    passage = runs.select("doc_id", "content", "start",
                          F.posexplode("passages").alias("shift", "passage"))
    first = (passage.groupBy("passage").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count("*").alias("n"))
             .where("lo < hi").select("passage", "lo", "n"))
    hits = (join_counted(passage, first, "passage").where("doc_id > lo")
            .select("doc_id", "content", (F.col("start") + F.col("shift")).alias("at")))
    # Neighbouring passages overlap; each maximal chain of them is one factor.
    return (hits.groupBy("doc_id", "content").agg(F.sort_array(F.collect_set("at")).alias("at"))
            .withColumn("heads", F.expr(f"""
                filter(transform(at, (a, i) -> struct(a AS at, i AS i)),
                       x -> x.i = 0 OR x.at > at[x.i - 1] + {min_words})"""))
            .select("doc_id", "content", F.expr(f"""
                transform(heads, (h, k) -> struct(
                    h.at AS first,
                    at[if(k + 1 < size(heads), heads[k + 1].i, size(at)) - 1] + {min_words} - 1 AS last))
                """).alias("factors")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        for text, factors in zip(batch.column("text"), batch.column("factors")):
            words = (text.as_py() or "").encode().split()  # bytes split at just these six characters
            kept, at = [], 0
            for f in factors.as_py() or ():
                kept += words[at:f["first"]]
                at = f["last"] + 1
            kept += words[at:]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([r[0] for r in out], pa.int64()),
             pa.array([r[1] for r in out], pa.int64()), pa.array([r[2] for r in out], pa.string())],
            ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the passages that an earlier document already holds.

    Returns doc_id, n_words, n_removed and text (the kept words, joined by one space), one
    row per input row. A NULL text has no words. A row without doc_id keeps all its words
    and is no reference for others; rows that share a doc_id are no references for each
    other. Other input columns are ignored.
    """
    factors = repeated_factors(docs, min_words).checkpoint()
    parts = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    small = broadcast_if_small(factors, 64 + 32 * F.size("factors"))
    return (parts.join(small, ["doc_id", "content"], "left").select("doc_id", "text", "factors")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string"))


def passages_removed(spark, source_dir: str) -> DataFrame:
    """Every document of the corpus with its repeated 50-word passages counted and removed."""
    kept = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
