"""URL filter: listed sites and rules, looked up through a blocked Bloom filter.

Every URL is reduced to host and path. An entry such as ``example.net/en/`` fits its host,
all subdomains, and every path that starts as the entry's does, so a URL has one possible key
for each domain above its host and each length a listed path has. A Bloom filter of the
entries, cut into blocks that each fit one row, drops nearly all keys that are not listed;
an exact join removes the few false hits.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import broadcast_if_small

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Sites that only sell or advertise, by name; each is listed under the three common endings.
LISTED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
LISTED_ENDINGS = ("example.com/", "example.net/", "example.org/")
WORDS, BITS_PER_ENTRY = 4, 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.concat(F.lit("x"), url), "://", 1)).otherwise(None)
    rest = F.substr(url, F.char_length(rest) + 3)
    part = lambda k: F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def canonical_parts(host: Column, path: Column) -> tuple[Column, Column]:
    """Host without user, port and outer dots; path without repeated slashes, an empty one as ``/``."""
    host = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), ":[0-9]*$", "")
    path = F.regexp_replace(path, "/{2,}", "/")
    return F.regexp_replace(host, "^[.]+|[.]+$", ""), F.when(path == "", "/").otherwise(path)


def bloom_blocks(entries: DataFrame, n_entries: int) -> tuple[DataFrame, int]:
    """The filter as a table: one row of ``WORDS`` 64-bit words for each block in use."""
    n_blocks = max(1, ceil(n_entries * BITS_PER_ENTRY / (64 * WORDS)))
    h = F.xxhash64("key")
    bits = [F.bit_or(_bit(h, w)).alias(f"w{w}") for w in range(WORDS)]
    return entries.groupBy(_block(h, n_blocks).alias("block")).agg(*bits), n_blocks


def _block(h: Column, n_blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(h, 24), F.lit(n_blocks))


def _bit(h: Column, word: int) -> Column:
    """The bit that a key sets in one word of its block."""
    place = F.shiftrightunsigned(h, 6 * word).bitwiseAND(F.lit(63).cast("long")).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def possible_keys(host: str, path: str, lengths: list[int]) -> Column:
    """Every entry that could fit: the host and the domains above it, with each listed path length."""
    return F.expr(f"""
        flatten(transform(sequence(1, size(split({host}, '[.]'))), i -> transform(
            filter(array({", ".join(map(str, lengths))}), n -> n <= char_length({path})),
            n -> concat(array_join(slice(split({host}, '[.]'), i, 1000), '.'), substring({path}, 1, n)))))""")


def judge_urls(pages: DataFrame, entries: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block) in place of columns so named.

    ``entries`` has key (domain and start of the path, as ``example.net/en/``), verdict and
    is_rule. The longest rule that fits decides; without one, a URL is blocked if it is
    listed, else allowed. Rules are held against host and path as they are written, listed
    sites against their canonical form. Entries of equal length rank by text. A URL that is NULL or has no
    ``://`` has an empty host and path and fits nothing.
    """
    entries = entries.select("key", "verdict", "is_rule").distinct()
    length = F.char_length("key") - F.char_length(F.substring_index("key", "/", 1))
    stats = entries.agg(F.count("*").alias("n"), F.collect_set(F.when(F.col("is_rule"), length)).alias("rules"),
                        F.collect_set(F.when(~F.col("is_rule"), length)).alias("sites")).first()
    blocks, n_blocks = bloom_blocks(entries, stats["n"])
    host, path = url_parts(F.col(url))
    old = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(F.struct(*old).alias("_row"), host.alias("host"), path.alias("path"))
    site, page = canonical_parts(F.col("host"), F.col("path"))

    def keys(host: str, path: str, lengths: list[int], is_rule: bool) -> Column:
        return F.transform(possible_keys(host, path, sorted(lengths) or [0]),
                           lambda key: F.struct(key.alias("key"), F.lit(is_rule).alias("is_rule")))

    either = F.concat(keys("host", "path", stats["rules"], True), keys("site", "page", stats["sites"], False))
    asked = (parsed.select("host", "path").where("host <> ''").distinct()
             .select("host", "path", site.alias("site"), page.alias("page"))
             .select("host", "path", F.explode(either).alias("k")).select("host", "path", "k.key", "k.is_rule"))
    h = F.xxhash64("key")
    maybe = asked.withColumn("block", _block(h, n_blocks)).join(
        broadcast_if_small(blocks, F.lit(8 * WORDS + 24)), "block")
    for w in range(WORDS):
        maybe = maybe.where(F.col(f"w{w}").bitwiseAND(_bit(h, w)) != 0)
    hits = maybe.select("host", "path", "key", "is_rule").join(
        broadcast_if_small(entries, 48 + F.char_length("key")), ["key", "is_rule"])
    best = hits.groupBy("host", "path").agg(
        F.max(F.when(F.col("is_rule"), F.struct(F.char_length("key").alias("n"), "key", "verdict"))).alias("rule"),
        F.bool_or(~F.col("is_rule") & (F.col("verdict") == "block")).alias("listed"))
    verdict = F.coalesce("rule.verdict", F.when(F.col("listed"), "block"), F.lit("allow"))
    return parsed.join(best, ["host", "path"], "left").select(
        "_row.*", "host", "path", F.col("rule.key").alias("rule"), verdict.alias("verdict"))


def default_entries(spark) -> DataFrame:
    """The default rules and listed sites."""
    listed = [(f"{s}.{e}", "block", False) for s in LISTED_SITES for e in LISTED_ENDINGS]
    return spark.createDataFrame([(k, v, True) for k, v in RULES] + listed, "key string, verdict string, is_rule boolean")


def judged_pages(spark, source_dir: str, entries: DataFrame | None = None) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL, by the caller's table of entries or the default ones."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, default_entries(spark) if entries is None else entries).select("page_id", "host", "path", "rule", "verdict")
