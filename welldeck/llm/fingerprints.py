"""SimHash fingerprints of documents, and the search for fingerprints within a distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import prepare_workers
from welldeck.llm.words import U64, batch_words, mix
from welldeck.session import shared_dir

LANES = 4                       # 64-bit parts of a fingerprint
BITS = 64 * LANES
_LANE = np.array([0x632BE59BD9B4E019 * k % 2**64 for k in range(1, LANES + 1)], dtype=U64)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """SimHash of each text as ``LANES`` 64-bit numbers.

    A term is a pair of neighbouring words (a lone word in a text of one). Its hash votes for
    or against each bit with the weight 1 + log(times it occurs); zero votes clear the bit.
    """
    out = np.zeros((len(texts), LANES), dtype=U64)
    for words in batch_words(texts):
        hashes = words.hashes
        pairs = mix(hashes[:-1] * U64(3) + hashes[1:]) if len(hashes) > 1 else hashes
        for row, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            if a == b:
                continue
            terms, times = np.unique(pairs[a:b - 1] if b - a > 1 else hashes[a:b], return_counts=True)
            votes = np.zeros(BITS, dtype=np.float64)
            for part in range(0, len(terms), 1 << 14):
                weight = (1 + np.log(times[part:part + (1 << 14)])).astype(np.float32)
                drawn = mix(terms[part:part + (1 << 14), None] ^ _LANE)
                ones = np.unpackbits(drawn.view(np.uint8), axis=1).astype(np.float32)
                votes += 2 * (weight @ ones) - weight.sum()
            out[words.rows.start + row] = np.packbits(votes > 1e-3).view(U64)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _hex(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints]


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = fingerprints(batch.column("text"))
        lanes = pa.FixedSizeListArray.from_arrays(pa.array(prints.view(np.int64).ravel()), LANES)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lanes.cast(pa.list_(pa.int64()))], ["doc_id", "fp"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fp (``LANES`` longs) of every row; a NULL text counts as empty, with all bits clear."""
    prepare_workers(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprint, "doc_id long, fp array<long>")


def similar_fingerprints(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints of ``prints`` within ``radius`` bits of each distinct one in ``queries``.

    The bits are cut into radius + 1 blocks. Of two fingerprints within the radius one block at
    least is equal, so each block in turn leads a permuted table, in which the query's block is
    looked up, and what is found there is compared in full. Both inputs have a column fp; the
    result has query, fp and distance. Join it back on fp for the documents.
    """
    cuts = [BITS * i // (radius + 1) for i in range(radius + 2)]

    def blocks(df: DataFrame, name: str) -> DataFrame:
        parts = []
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            lanes = []
            for lane in range(a // 64, (b - 1) // 64 + 1):
                first, end = max(a - 64 * lane, 0), min(b - 64 * lane, 64)
                mask = F.lit((1 << (end - first)) - 1 if end - first < 64 else -1).cast("long")
                lanes.append(F.shiftrightunsigned(F.col(name)[lane], first).bitwiseAND(mask))
            parts.append(F.xxhash64(F.lit(k), *lanes))
        return df.where("fp IS NOT NULL").select(F.col("fp").alias(name)).distinct().select(
            name, F.explode(F.array(*parts)).alias("block"))

    distance = sum((F.bit_count(F.col("query")[k].bitwiseXOR(F.col("fp")[k])) for k in range(LANES)), F.lit(0))
    return (blocks(queries, "query").join(blocks(prints, "fp"), "block")
            .select("query", "fp", distance.alias("distance")).where(F.col("distance") <= radius).distinct())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text against its edited form and its follower; rows come ordered within their range."""
    ranges: list = []
    ids, texts, guests = [], [], []

    def finished(last: bool) -> Iterator[pa.RecordBatch]:
        # A row is finished once its follower in the same range is known.
        n = len(texts) if last else len(texts) - 1
        at = [i for i in range(n) if not guests[i] and i + 1 < len(texts) and ranges[i + 1] == ranges[i]]
        if at:
            edited = []
            for i in at:
                cut = len(texts[i]) // 2
                edited.append(texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut])
            own = fingerprints(pa.array(texts, pa.large_string()))
            new = fingerprints(pa.array(edited, pa.large_string()))
            here = np.array(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
                 pa.array(edited, pa.string()), pa.array(_hex(own[here])), pa.array(_hex(new)),
                 pa.array(likeness(own[here], new)), pa.array(likeness(own[here], own[here + 1]))],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        for kept in (ranges, ids, texts, guests):
            del kept[:n]

    for batch in batches:
        for first in range(0, batch.num_rows, 1_000):
            part = batch.slice(first, 1_000)
            ranges += part.column("range").to_pylist()
            ids += part.column("doc_id").to_pylist()
            texts += [t or "" for t in part.column("text").to_pylist()]
            guests += part.column("guest").to_pylist()
            yield from finished(False)
    yield from finished(True)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for every document.

    The edited text has its last half replaced by the beginning of the next document in
    ascending doc_id (after the last, the first). Returns doc_id, n_chars, edited,
    fingerprint, edited_fingerprint, near_edited and near_next. Rows without doc_id come
    first; rows that share one are ordered by text. Documents are dealt out in ranges of
    doc_id, and the first of each range also goes to the range before it as its last follower.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    prepare_workers(spark)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    keyed = docs.select(F.col("doc_id").cast("long"), "text", place.alias("place"),
                        place.cast("double").alias("at"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = keyed.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    dealt = keyed.withColumn("range", F.lit(0.0))
    if cuts:
        dealt = Bucketizer(splits=[-float("inf"), *sorted(set(cuts)), float("inf")],
                           inputCol="at", outputCol="range").transform(keyed)
    firsts = [(r["range"], r["first"]) for r in
              dealt.groupBy("range").agg(F.min("place").alias("first")).orderBy("range").collect()]
    guest_of = [x for (before, _), (_, first) in zip([firsts[-1], *firsts[:-1]], firsts)
                for x in (F.lit(first), F.lit(before))] if firsts else [F.lit(0), F.lit(0.0)]
    other = F.try_element_at(F.create_map(*guest_of), F.col("place"))
    rows = dealt.select("doc_id", "text", "place", F.explode(F.array_compact(F.array(
        F.struct("range", F.lit(False).alias("guest")),
        F.when(other.isNotNull(), F.struct(other.alias("range"), F.lit(True).alias("guest")))))).alias("to"))
    return (rows.select("doc_id", "text", "place", "to.range", "to.guest").repartition(n, "range")
            .sortWithinPartitions("range", "guest", "place", "text").select("range", "guest", "doc_id", "text")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def fingerprinted_corpus(spark, source_dir: str) -> DataFrame:
    """Fingerprint of every document of the corpus, beside that of its edited text."""
    rows = compare_with_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       "edited_fingerprint", "near_edited", "near_next")
