"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge: columns node, root.

    ``edges`` has two long columns, ``a`` and ``b``. Alternating large-star and small-star
    steps (Kiveris et al., 2014) rewire the edges until each node hangs on its root; every
    step is a partially aggregated minimum and a join, so no component is gathered in one
    place, and each round's edges are written to the shared checkpoint folder.
    """
    shared_dir(edges.sparkSession)
    now = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
           .where("u <> v").distinct().checkpoint())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("u") % 1_000_003)).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                now.select("v", "v").distinct())
        seen = state
        both = now.union(now.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .where("u <> v").distinct())
        root = large.groupBy("u").agg(F.min("v").alias("low"))
        now = (large.join(root, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
               .where("u <> v").union(root.select("u", "low")).distinct().checkpoint())
