"""Runs of lines that stand earlier in the corpus.

From every line a window reaches over as many lines as hold ``min_words`` words, so a long line is
a window of its own. The smallest line hash of a window is its fingerprint: copies of a run
share it wherever they stand. Windows whose fingerprint has only one place cannot repeat and are
dropped; the others are joined by their content, and all but the earliest are repeats.
Overlapping windows extend a match over the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import broadcast_if_small, join_counted, packed, replace_text
from welldeck.session import shared_dir

MIN_WORDS = 8           # a line such as "And." alone is no repeat, a long one is
_BLANKS = r" \t\u000B\u000C\r"


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges of each document that repeat an earlier run of lines with ``min_words`` words or more.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one.
    Lines are compared without white space at their ends, by two hashes of 96 bits together;
    blank lines are passed over. Returns doc_id, content (hash of the text) and runs, an array
    of (first, last) line numbers.
    """
    shared_dir(docs.sparkSession)
    line = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), F.expr(rf"""
                filter(transform(split(text, '\n'), (l, i) -> struct(i AS at, btrim(l, '{_BLANKS}') AS line)),
                       x -> x.line <> '')""").alias("lines"))
            .select("doc_id", "content", F.expr("lines.at").alias("at"),
                    F.expr("transform(lines, x -> xxhash64(x.line))").alias("lines"),
                    F.expr("transform(lines, x -> hash(x.line))").alias("others"),
                    F.expr(rf"transform(lines, x -> size(split(x.line, '[{_BLANKS}]+')))").alias("words")))
    line = line.distinct().checkpoint()
    # reach: lines from this one on that hold min_words words, or more than there are.
    window = line.select("doc_id", "content", "at", "lines", "others", F.posexplode(F.expr(f"""
        transform(words, (w, i) -> IF(w >= {min_words}, 1, aggregate(slice(words, i + 1, {min_words}), struct(0 AS n, 0 AS sum),
            (a, x) -> IF(a.sum >= {min_words}, a, struct(a.n + 1 AS n, a.sum + x AS sum)),
            a -> IF(a.sum >= {min_words}, a.n, NULL))))""")).alias("start", "reach")).where("reach IS NOT NULL").select(
        "doc_id", "content", "start", F.expr("at[start]").alias("first"), F.expr("at[start + reach - 1]").alias("last"),
        F.expr("array_min(slice(lines, start + 1, reach))").alias("fingerprint"),
        F.expr("struct(xxhash64(slice(lines, start + 1, reach)) AS a, hash(slice(others, start + 1, reach)) AS b)").alias("run"))
    # An occurrence is one place of a fingerprint; neighbouring windows may share it.
    shared = (window.groupBy("fingerprint").agg(F.min(F.struct("doc_id", "content", "start")).alias("a"),
                                                F.max(F.struct("doc_id", "content", "start")).alias("b"),
                                                F.count("*").alias("n"))
              .where("a <> b").select("fingerprint", "n"))
    match = join_counted(window, shared, "fingerprint")
    origin = (match.groupBy("run").agg(F.min(F.struct("doc_id", "start")).alias("origin"), F.count("*").alias("n"))
              .where("n > 1"))
    later = join_counted(match, origin, "run").where(
        "doc_id > origin.doc_id OR (doc_id = origin.doc_id AND start > origin.start)")
    return later.groupBy("doc_id", "content").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of line runs cut out of ``text``; every row and column stays.

    A document that only repeats earlier ones is left with an empty text. A NULL text stays
    NULL, and a row without ``doc_id`` stays as it is. ``n_chars`` follows the new text.
    """
    runs = repeated_runs(docs, min_words).checkpoint()
    runs = broadcast_if_small(runs, 64 + 32 * F.size("runs"))
    row = packed(docs).withColumn("_content", F.xxhash64("_row.text"))
    found = row.join(runs, (F.col("_row.doc_id") == runs["doc_id"]) & (F.col("_content") == runs["content"]), "left")
    text = F.when(F.col("runs").isNull(), F.col("_row.text")).otherwise(F.expr(r"""
        array_join(filter(split(_row.text, '\n'), (l, i) -> NOT exists(runs, r -> i BETWEEN r.first AND r.last)), '\n')"""))
    return replace_text(found, docs.columns, text)


def deduplicated_lines(spark, source_dir: str) -> DataFrame:
    """Every document of the corpus without the line runs that stand earlier in it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", F.col("text").alias("before"))
    kept = remove_repeated_lines(docs)
    count = lambda c: F.when(F.coalesce(c, F.lit("")) == "", 0).otherwise(F.size(F.split(c, "\n"))).cast("long")
    return kept.select("doc_id", count(F.col("before")).alias("n_lines"),
                       (count(F.col("before")) - count(F.col("text"))).alias("n_removed"), "text")
