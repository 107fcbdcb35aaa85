"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.llm.components import connected_components
from welldeck.llm.hamming import links_within
from welldeck.llm.tables import broadcast_if_small, join_counted, packed, prepare_workers
from welldeck.llm.words import release_memory
from welldeck.session import shared_dir

SHINGLE_WORDS, MAX_BITS, SEED = 4, 4, 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: each bit as most shingle hashes (XXH64) have it; 0 for a text without words.

    A to Z are lower-cased. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and spaces are touched
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in
                       zip(starts[:len(words) - k].tolist(), ends[k:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        some = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["doc_id", "fp"])
            release_memory()
    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp (SimHash as a long) and component_id of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id a chain of links reaches, the document's own
    included (NULL if no document of the group has an id). One row per input row; a NULL
    text counts as a text without words, and all such texts are linked to each other.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    prepare_workers(spark)
    prints = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(_fingerprint(shingle_words), "doc_id long, fp long").checkpoint())
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(links_within(classes.select("fp"), max_bits)).checkpoint()
    grouped = classes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    member = join_counted(grouped, least, "root").select("fp", "component_id")  # one group may hold most fingerprints
    return prints.join(broadcast_if_small(member, F.lit(24)), "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller ``doc_id``.

    All columns are kept. Of rows that repeat the same ``doc_id`` one stays; rows without
    ``doc_id`` cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id IS NOT NULL").checkpoint()
    dropped = groups.where("doc_id > component_id").select(F.col("doc_id").alias("_id")).distinct()
    repeated = groups.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    dropped, repeated = (broadcast_if_small(x.checkpoint(), F.lit(16)) for x in (dropped, repeated))
    row = packed(docs)
    kept = row.join(dropped, F.col("_row.doc_id") == F.col("_id"), "left_anti")
    once = kept.join(repeated, F.col("_row.doc_id") == F.col("_id"), "left_anti")
    again = (kept.join(repeated, F.col("_row.doc_id") == F.col("_id")).groupBy("_id")
             .agg(F.min_by("_row", F.xxhash64("_row.text")).alias("_row")).select("_row"))
    return once.union(again).select("_row.*")


def near_duplicates(spark, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
