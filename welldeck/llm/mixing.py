"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import broadcast_if_small, packed
from welldeck.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
DRAWS = 32
WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Words in a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, so that sources share the corpus size by weight.

    ``sizes`` has one row per source: source, source_size. Sources in code-point order (NULL
    last) take the weights in turn. No target exceeds ``max_repeats`` times its source's
    size; what is cut off is shared out again by weight until no target is above.
    """
    shared_dir(sizes.sparkSession)
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).checkpoint()
    # Rank without gathering the sources: place in the sorted part plus the rows of the parts before.
    placed = ordered.withColumn("id", F.monotonically_increasing_id()).withColumn("part", F.shiftright("id", 33))
    counts = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    before, offsets = 0, []
    for part in sorted(counts):
        offsets += [F.lit(part), F.lit(before)]
        before += counts[part]
    rank = (F.create_map(*offsets)[F.col("part")] if offsets else F.lit(0)) + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    share = F.array(*map(F.lit, weights))[F.pmod(rank, F.lit(len(weights))).cast("int")]
    rows = placed.select("source", "source_size", share.alias("weight"),
                         (F.col("source_size") * max_repeats).alias("most")).checkpoint()
    total, weight = rows.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total or 0) / (weight or 1), -1
    while True:
        capped = F.col("most") <= F.col("weight") * level
        n, taken, rest = rows.agg(F.count_if(capped), F.sum(F.when(capped, F.col("most"))),
                                  F.sum(F.when(~capped, F.col("weight")))).first()
        if n == full or not rest:
            break
        full, level = n, (total - (taken or 0)) / rest
    target = F.least(F.col("most").cast("double"), F.col("weight") * level)
    return rows.select("source", "source_size", target.alias("target"))


def _draw(seed: Column | int, key: Column) -> Column:
    """A number from 0 up to 1, fixed by the seed and the document."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11) / float(1 << 53)


def repetition_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                    max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size, target, rate (copies per document) and the seed of its draws.

    ``sizes`` has source, size and key (what identifies a document). Of ``DRAWS`` seeds each
    source uses the one whose draws come nearest its target, which keeps a source of few or
    very unequal documents close to it.
    """
    shared_dir(sizes.sparkSession)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(sources, weights, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    rates = rates.checkpoint()
    small = broadcast_if_small(rates.withColumnRenamed("source", "of"), F.lit(64))
    part = F.col("rate") - F.floor("rate")
    drawn = sizes.join(small, F.col("source").eqNullSafe(F.col("of"))).groupBy("source").agg(
        F.array(*[F.sum(F.when(_draw(k, F.col("key")) < part, F.col("size")).otherwise(0))
                  for k in range(DRAWS)]).alias("drawn"))
    best = drawn.withColumnRenamed("source", "of").join(
        rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("missing", part * F.col("source_size"))
    return best.select("source", "source_size", "target", "rate", F.expr(
        "array_min(transform(drawn, (d, k) -> struct(abs(d - missing) AS off, k AS seed))).seed").alias("seed")).checkpoint()


def copies(rate: Column, seed: Column, key: Column) -> Column:
    """How often the mix holds a document: the whole part of the rate, and one more by chance."""
    return (F.floor(rate) + (_draw(seed, key) < rate - F.floor(rate)).cast("int")).cast("int")


def _key(doc_id: str, text: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row repeated, or left out, so that sources reach their targets.

    Columns stay as they are. Reruns over the same rows return the same mix. Documents
    without words count nothing towards a target; a source that has only such documents
    gives nothing to the mix.
    """
    sizes = docs.select("source", text_size(F.col("text")).alias("size"), _key("doc_id", "text").alias("key")).checkpoint()
    plan = broadcast_if_small(repetition_plan(sizes, weights, max_repeats), F.lit(64))
    row = packed(docs).join(plan, F.col("_row.source").eqNullSafe(plan["source"]))
    times = copies(plan["rate"], plan["seed"], _key("_row.doc_id", "_row.text"))
    return row.select("_row", F.explode(F.array_repeat(F.lit(0), times))).select("_row.*")


def mixed_corpus(spark, source_dir: str) -> DataFrame:
    """What the mix takes of every document of the corpus, beside its source's size and target."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    shared_dir(spark)
    sizes = docs.select("doc_id", "source", text_size(F.col("text")).alias("size"),
                        _key("doc_id", "text").alias("key")).checkpoint()
    plan = broadcast_if_small(repetition_plan(sizes).withColumnRenamed("source", "of"), F.lit(64))
    times = copies(F.col("rate"), F.col("seed"), F.col("key"))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), "source",
        times.alias("copies"))
