"""Small helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.session import ship_package

BROADCAST_BYTES = 64 << 20
BATCH_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000")  # setting, its default, for whole texts
FREQUENT_KEYS = 10_000


def prepare_workers(spark: SparkSession) -> None:
    """Make the package known to Python workers, and have whole texts sent to them in small batches.

    A batch size that the session sets itself stays.
    """
    ship_package(spark)
    name, default, small = BATCH_ROWS
    if spark.conf.get(name) == default:
        spark.conf.set(name, small)


def broadcast_if_small(df: DataFrame, row_bytes: Column, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its measured size is below the limit, else as it is.

    ``row_bytes`` estimates a row's size. Above the limit the join stays a shuffle join.
    """
    size = df.agg(F.coalesce(F.sum(row_bytes), F.lit(0)).alias("n")).first()["n"]
    return F.broadcast(df) if size <= max_bytes else df


def join_counted(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``keyed``, which has one row per key and the key's number of rows as ``n``.

    Keys that hold more than 1 in ``FREQUENT_KEYS`` of the rows are joined by broadcast, so
    their rows stay spread over the tasks they are in. There can be no more than
    ``FREQUENT_KEYS`` of them. All others meet in a shuffle join.
    """
    keyed = keyed.checkpoint()
    total = keyed.agg(F.sum("n").alias("n")).first()["n"] or 0
    often = F.col("n") > total / FREQUENT_KEYS
    frequent, rare = F.broadcast(keyed.where(often)), keyed.where(~often)
    return (rows.join(frequent, key)
            .unionByName(rows.join(frequent, key, "left_anti").join(rare, key)).drop("n"))


def packed(df: DataFrame, name: str = "_row") -> DataFrame:
    """All columns as one struct, so that added columns never clash with the caller's."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))


def replace_text(row: DataFrame, columns: list[str], text: Column, name: str = "_row") -> DataFrame:
    """Unpack ``name`` with a new text, keeping ``n_chars`` (where there is one) in step with it."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return row.select(*[new.get(c, F.col(f"{name}.`{c}`")).alias(c) for c in columns])
