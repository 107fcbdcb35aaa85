"""All links between 64-bit fingerprints that differ in few bits, by the general pigeonhole principle.

The 64 bits are split into groups. If the groups' thresholds t satisfy sum(t + 1) =
radius + 1, two fingerprints within the radius differ in at most t bits in one group at
least, so it is enough to compare fingerprints that agree there up to t bits. Bits that go
together share a group, which keeps the other groups selective, and the thresholds are
chosen by dynamic programming on the candidates each would bring (Qin et al., GPH, 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welldeck.llm.tables import broadcast_if_small
from welldeck.session import shared_dir, ship_package

SAMPLE = 2_000          # fingerprints the bit groups are planned on; results do not depend on it
BUCKET = 4_096          # fingerprints compared with each other in one block
ROW_COST = 30           # work of moving one probe, in comparisons


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_groups(bits: np.ndarray, n_groups: int) -> list[list[int]]:
    """Bit numbers in ``n_groups`` groups of about equal size, correlated bits together."""
    x = bits - bits.mean(axis=0)
    scale = np.sqrt((x * x).sum(axis=0)) + 1e-9
    alike = np.abs((x / scale).T @ (x / scale))
    left, groups = set(range(64)), []
    for k in range(n_groups):
        size = len(left) // (n_groups - k)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (alike[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def plan_search(sample: np.ndarray, n: int, radius: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, at the least estimated work for ``n`` fingerprints."""
    bits = _bits(sample).astype(np.float64) if len(sample) else np.zeros((1, 64))
    best: tuple[float, list] = (float("inf"), [])
    half = 2 * bits.mean(axis=0) * (1 - bits.mean(axis=0))
    n = max(n, SAMPLE)
    for n_groups in range(min(2, radius + 1), radius + 2):  # one group alone would need a probe for every pattern
        groups = bit_groups(bits, n_groups)
        # Work of each group at each threshold: comparisons plus probes to move.
        work = []
        for g in groups:
            part = bits[:, g]
            apart = part @ (1 - part).T + (1 - part) @ part.T
            seen = np.bincount(apart[np.triu_indices(len(part), 1)].round().astype(int), minlength=65)
            chance = np.zeros(len(g) + 1)
            chance[0] = 1.0
            for b in g:  # distance of two fingerprints whose bits are independent
                chance[1:] = chance[1:] * (1 - half[b]) + chance[:-1] * half[b]
                chance[0] *= 1 - half[b]
            row = [0.0]
            for t in range(radius + 1):
                share = max(seen[:t + 1].sum() / max(1, seen.sum()), chance[:t + 1].sum())
                row.append(float(n) * n * share + ROW_COST * n * sum(comb(len(g), i) for i in range(t + 1)))
            work.append(row)
        # spent[s]: least work with thresholds whose t + 1 add up to s.
        spent: list[tuple[float, list[int]]] = [(0.0, [])] + [(float("inf"), [])] * (radius + 1)
        for row in work:
            spent = [min(((spent[s - k][0] + row[k], [*spent[s - k][1], k - 1]) for k in range(s + 1)
                          if spent[s - k][0] < float("inf")), default=(float("inf"), []))
                     for s in range(radius + 2)]
        if spent[-1][0] < best[0]:
            best = (spent[-1][0], [(g, t) for g, t in zip(groups, spent[-1][1]) if t >= 0])
    return best[1]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as edges a-b, as one edge from each node to the least one it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, low[a], low[b])
        np.minimum.at(new, low[b], low[a])
        new = new[new]
        while (new[new] != new).any():
            new = new[new]
        new = new[low]
        if (new == low).all():
            break
        low = new
    rest = low != np.arange(len(nodes))
    return nodes[rest], nodes[low[rest]]


def _close(bucket: np.ndarray, probe: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside buckets: every stored fingerprint against all rows that follow it in its bucket."""
    last = np.searchsorted(bucket, bucket, side="right")
    at = np.flatnonzero(~probe)
    a, b = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
    held, shift = 0, 1
    while True:
        at = at[at + shift < last[at]]
        if not len(at):
            return _forest(np.concatenate(a), np.concatenate(b))
        near = at[np.bitwise_count(fp[at] ^ fp[at + shift]) <= radius]
        a.append(fp[near])
        b.append(fp[near + shift])
        held += len(near)
        if held > 2_000_000:
            x, y = _forest(np.concatenate(a), np.concatenate(b))
            a, b, held = [x], [y], 0
        shift += 1


def _link_buckets(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                now = [batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy(zero_copy_only=False),
                       batch.column(2).to_numpy().view(np.uint64)]
                rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            if rest is None or not len(rest[0]):
                continue
            # The last bucket may go on in the next batch.
            cut = len(rest[0]) if batch is None else int(np.searchsorted(rest[0], rest[0][-1]))
            x, y = _close(*[c[:cut] for c in rest], radius)
            rest = [c[cut:] for c in rest]
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["a", "b"])
    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _group_value(bits: list[int]):
    """The bits of one group, moved together into a small number."""
    value = F.lit(0).cast("long")
    for i, b in enumerate(bits):
        value = value.bitwiseOR(F.shiftleft(F.shiftrightunsigned("fp", b).bitwiseAND(F.lit(1).cast("long")), i))
    return value


def _flipped(part: int, value: Column, flips: list[int]) -> Column:
    """The keys of all values that differ from ``value`` by one of the bit patterns."""
    patterns = F.array(*map(F.lit, flips)).cast("array<long>")
    return F.transform(patterns, lambda f: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(f).alias("value")))


def links_within(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most ``radius`` bits apart.

    ``fingerprints`` has one long column ``fp`` without repeats. Two fingerprints are
    connected by the result exactly if a chain of links within the radius joins them; a
    dense group is returned as a tree, not as all its pairs. A bucket above ``BUCKET``
    fingerprints is compared block against block in separate tasks.
    """
    spark = fingerprints.sparkSession
    shared_dir(spark)
    ship_package(spark)
    n = fingerprints.count()
    some = fingerprints.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()
    plan = plan_search(np.array([r["fp"] for r in some], dtype=np.int64).view(np.uint64), n, radius)
    stored, probes = [], []
    for k, (bits, threshold) in enumerate(plan):
        value = _group_value(bits)
        stored.append(F.struct(F.lit(k).alias("part"), value.alias("value")))
        flips = [sum(1 << i for i in c) for t in range(1, threshold + 1) for c in combinations(range(len(bits)), t)]
        if flips:
            probes.append(_flipped(k, value, flips))
    held = fingerprints.select("fp", F.explode(F.array(*stored)).alias("key"))
    hot = (held.groupBy("key").count().where(F.col("count") > BUCKET)
           .select("key", F.ceil(F.col("count") / BUCKET).cast("int").alias("blocks"))).checkpoint()
    hot = broadcast_if_small(hot, F.lit(24))
    blocks = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    own = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
    # Block (i, j) compares the fingerprints of block i with those of block j.
    rows = (held.join(hot, "key", "left").withColumn("own", own).withColumn("other", F.explode(blocks))
            .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    (F.col("other") < F.col("own")).alias("probe"), "fp"))
    if probes:
        asked = fingerprints.select("fp", F.explode(F.concat(*probes)).alias("key"))
        rows = rows.union(asked.join(hot, "key", "left").withColumn("i", F.explode(blocks))
                          .select("key", "i", F.col("i").alias("j"), F.lit(True), "fp"))
    return (rows.select(F.xxhash64("key", "i", "j").alias("bucket"), "probe", "fp")
            .repartition("bucket").sortWithinPartitions("bucket", "probe")
            .mapInArrow(_link_buckets(radius), "a long, b long"))
