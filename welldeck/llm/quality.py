"""Quality rules as a short-circuit cascade of column expressions."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.session import shared_dir

SAMPLE_ROWS, SAMPLE_CHARS = 1_000, 20_000   # texts that the rules are timed on, and the longest of them
TIMED_RUNS, REPEATS = 3, 10
REPEAT_WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
SPACES = r"[\x20\x09-\x0D]+"

# What a text must not be, as conditions over its text and the measures of ``measure``.
RULES: dict[str, str] = {
    "symbols": "n_symbols > 0.1 * word_chars",
    "capitals": r"char_length(regexp_replace(text, '[^\\p{Lu}]+', '')) > 0.4 * word_chars",
    "word length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "repeated lines": r"n_dup_lines > 0.3 * size(split(text, '\n'))",
    "few letters": r"char_length(regexp_replace(text, '[^\\p{L}]+', '')) < 0.6 * word_chars",
}


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and text with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    n_repeat_words counts the words that stand in a window of five words found twice or more
    in the text. A NULL text is measured as an empty one.
    """
    k = REPEAT_WINDOW
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", text.alias("text"), F.expr(
        f"filter(split(coalesce(text, ''), r'{SPACES}'), w -> w <> '')").alias("words"))
    hashed = words.select("doc_id", "text", F.size("words").cast("long").alias("n_words"),
                          F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          F.expr("transform(words, w -> xxhash64(w))").alias("h"))
    later = ", ".join(f"h[i + {j}]" for j in range(1, k))
    windows = hashed.select("doc_id", "text", "n_words", "word_chars", F.expr(
        f"transform(slice(h, 1, greatest(0, size(h) - {k - 1})), (x, i) -> xxhash64(x, {later}))").alias("windows"))
    # Sorted by hash, equal windows are neighbours; their places, sorted, give the words they cover.
    repeated = F.expr("""
        transform(array(array_sort(transform(windows, (x, i) -> struct(x AS x, i AS i)))), s -> array_sort(transform(
            filter(transform(s, (e, n) -> struct(e.i AS i,
                (n > 0 AND s[greatest(n - 1, 0)].x = e.x)
                OR (n + 1 < size(s) AND s[least(n + 1, size(s) - 1)].x = e.x) AS again)), e -> e.again), e -> e.i)))[0]""")
    places = windows.withColumn("places", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), repeated).otherwise(F.array().cast("array<int>")))
    covered = F.expr(f"""
        aggregate(transform(places, (p, n) -> if(n + 1 < size(places), least(places[least(n + 1, size(places) - 1)] - p, {k}), {k})),
                  0L, (a, x) -> a + x)""")
    lines = F.expr(r"filter(split(text, '\n'), l -> l RLIKE r'[^\x20\x09-\x0D]')")
    return places.select(
        "doc_id", "text", "n_words", "word_chars",
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))


def sample_texts(docs: DataFrame) -> DataFrame:
    """The measures of the first ``SAMPLE_ROWS`` texts that are not too long; no more partitions are read than they need."""
    some = docs.where(F.char_length("text") <= SAMPLE_CHARS).select("text").take(SAMPLE_ROWS)
    texts = F.lit([r["text"] for r in some]).cast("array<string>")
    return measure(docs.sparkSession.range(0, 1, 1, 1).select(F.lit(0).alias("doc_id"), F.explode(texts).alias("text")))


def order_rules(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Rule names by texts rejected per second of work on the sample, the best first.

    A rule is timed over ``REPEATS`` copies of each row, its fastest of ``TIMED_RUNS`` counts, and what
    the same job takes without a rule is subtracted. Rules whose worth differs by less than about
    a factor of two keep their given order, so that runs on equal rows agree. Only the speed of
    the cascade depends on the order, never its verdict.
    """
    rows = sample.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def timed(rule: str) -> tuple[float, int]:
        job = rows.agg(F.count_if(F.expr(rule)))
        spent = []
        for _ in range(TIMED_RUNS):
            began = time.perf_counter()
            rejected = job.first()[0]
            spent.append(time.perf_counter() - began)
        return min(spent), rejected // REPEATS

    idle, _ = timed("copy < 0")
    worth = {}
    for name, rule in rules.items():
        spent, rejected = timed(rule)
        worth[name] = round(math.log2((rejected + 0.5) / max(spent - idle, idle / 4)))
    return sorted(rules, key=worth.get, reverse=True)


def cascade(rules: Mapping[str, str], order: list[str]) -> Column:
    """True if no rule rejects the row; a row that one rule rejects is not shown to the next."""
    passed = F.lit(True)
    for name in reversed(order):
        passed = F.when(F.coalesce(F.expr(rules[name]), F.lit(False)), F.lit(False)).otherwise(passed)
    return passed


def apply_rules(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """The measures of every document with base_failed and kept.

    base_failed: fewer than ten words, or over a fifth of them in repeated windows. kept: not
    base_failed and rejected by none of ``rules``. One row per input row.
    """
    shared_dir(docs.sparkSession)
    order = order_rules(sample_texts(docs).checkpoint(), rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measure(docs).withColumn("base_failed", failed).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(cascade(rules, order)))


def judged_documents(spark, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept")
