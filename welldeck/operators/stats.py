"""Global column statistics: mean, sample sd, exact and approximate quantiles.

Exact order statistics are found without sorting a column or gathering it in one
task: approximate quantile sketches (mergeable, fixed size) give pivots that
bracket the wanted rank, and one counting pass tells whether the rank falls on a pivot or
between them. Pivots themselves are never searched again, so a value that fills half a
column is either the answer or out of the way. The loop narrows the bracket until the rows
inside are few enough to fetch; no more than that bound ever reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
MAX_BRACKET_ROWS = 50_000


def mean_and_sd(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation of ``col`` over all rows, NULLs skipped."""
    row = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).first()
    return row["m"], row["s"]


def _bracket_filter(c: Column, lo, hi) -> Column:
    """Strictly between two values; None is no limit."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond


def kth_values(df: DataFrame, ranks: dict[str, list[int]], counts: dict[str, int],
               max_bracket_rows: int = MAX_BRACKET_ROWS, accuracy: int = SKETCH_ACCURACY,
               initial_pivots: dict[str, list] | None = None) -> dict[str, dict[int, float]]:
    """Exact k-th smallest non-NULL values (1-based ranks) for several columns at once.

    Each rank is searched in a bracket of its own, which two neighbouring ranks share.
    ``counts`` holds each column's non-NULL count; ``initial_pivots`` may supply
    sketch pivots around a column's only bracket, taken over the whole column. Returns
    ``{col: {rank: value}}``.
    """
    brackets = []
    for col, wanted in ranks.items():
        runs: list[list[int]] = []
        for rank in sorted(set(wanted)):
            if runs and runs[-1] == [rank - 1]:
                runs[-1].append(rank)
            else:
                runs.append([rank])
        given = (initial_pivots or {}).get(col) if len(runs) == 1 else None
        brackets += [{"col": col, "ranks": run, "lo": None, "hi": None, "below": 0, "inside": counts[col],
                      "margin": 2.0 / accuracy, "pivots": given} for run in runs]
    found: dict[str, dict[int, float]] = {}
    while still_open := [b for b in brackets if b["ranks"] and b["inside"] > max_bracket_rows]:
        _propose_pivots(df, still_open, accuracy)
        _count_brackets(df, still_open, accuracy, found)
    return _fetch_brackets(df, [b for b in brackets if b["ranks"]], found)


def _inside(b: dict) -> Column:
    return _bracket_filter(F.col(b["col"]), b["lo"], b["hi"])


def _propose_pivots(df: DataFrame, brackets: list[dict], accuracy: int) -> None:
    """Sketch pivots around the wanted ranks of each bracket, in one pass."""
    missing = [b for b in brackets if b["pivots"] is None]
    aggs = []
    for i, b in enumerate(missing):
        first, last = b["ranks"][0] - b["below"] - 1, b["ranks"][-1] - b["below"]
        around = [max(0.0, first / b["inside"] - b["margin"]), min(1.0, last / b["inside"] + b["margin"])]
        aggs.append(F.percentile_approx(F.when(_inside(b), F.col(b["col"])), around, accuracy).alias(f"b{i}"))
    if aggs:
        for b, pivots in zip(missing, df.agg(*aggs).first()):
            b["pivots"] = pivots


def _count_brackets(df: DataFrame, brackets: list[dict], accuracy: int, found: dict[str, dict[int, float]]) -> None:
    """Count the rows below, at and between the pivots in one pass; note ranks found there, narrow to the others."""
    aggs = []
    for i, b in enumerate(brackets):
        c, (lo, hi) = F.col(b["col"]), b["pivots"]
        aggs += [F.count_if(_inside(b) & (c < F.lit(lo))).alias(f"below{i}"),
                 F.count_if(_inside(b) & (c == F.lit(lo))).alias(f"low{i}"),
                 F.count_if(_inside(b) & (c > F.lit(lo)) & (c < F.lit(hi))).alias(f"between{i}"),
                 F.count_if(_inside(b) & (c > F.lit(lo)) & (c == F.lit(hi))).alias(f"high{i}")]
    counted = df.agg(*aggs).first()
    for i, b in enumerate(brackets):
        (lo, hi), b["pivots"] = b["pivots"], None
        below = b["below"] + counted[f"below{i}"]
        first = below + counted[f"low{i}"]
        last = first + counted[f"between{i}"]
        if b["ranks"][0] <= below or b["ranks"][-1] > last + counted[f"high{i}"]:
            b["margin"] *= 4  # a rank lies outside the pivots
            continue
        on_pivot = {rank: float(lo if rank <= first else hi) for rank in b["ranks"] if rank <= first or rank > last}
        found.setdefault(b["col"], {}).update(on_pivot)
        b.update(ranks=[r for r in b["ranks"] if r not in on_pivot], lo=lo, hi=hi, below=first, margin=2.0 / accuracy,
                 inside=counted[f"between{i}"])


def _fetch_brackets(df: DataFrame, brackets: list[dict], result: dict[str, dict[int, float]]) -> dict[str, dict[int, float]]:
    """``result`` with the wanted values inside all brackets, from their (value, count) pairs, fetched in one pass."""
    if not brackets:
        return result
    cells = [F.when(F.col(b["col"]).isNotNull() & _inside(b), F.struct(
        F.lit(i).alias("bracket"), F.col(b["col"]).cast("double").alias("value"))) for i, b in enumerate(brackets)]
    pairs: list[list[tuple[float, int]]] = [[] for _ in brackets]
    for r in (df.select(F.explode(F.array_compact(F.array(*cells))).alias("cell"))
              .groupBy("cell.bracket", "cell.value").count().collect()):
        pairs[r["bracket"]].append((r["value"], r["count"]))
    for b, found in zip(brackets, pairs):
        result.setdefault(b["col"], {}).update(_walk(sorted(found), b["below"], b["ranks"]))
    return result


def _walk(pairs: list[tuple[float, int]], below: int, ranks: list[int]) -> dict[int, float]:
    """Values at the given ranks, from sorted (value, count) pairs that follow ``below`` smaller values."""
    found, seen, wanted = {}, below, list(ranks)
    for value, cnt in pairs:
        seen += cnt
        while wanted and wanted[0] <= seen:
            found[wanted.pop(0)] = value
        if not wanted:
            break
    return found


def exact_quantiles(df: DataFrame, cols: list[str], q: float,
                    interpolation: str = "midpoint") -> dict[str, float | None]:
    """Exact quantile ``q`` of each column, NULLs skipped; NULL for an empty column.

    ``interpolation='midpoint'`` with q=0.5 is the median (the mean of the two
    middle values for an even count); ``'linear'`` is NumPy's default percentile.
    The first pass takes each column's count together with sketch pivots around
    ``q``, so a column that fits the fetch bound costs two passes, a larger one three or more.
    """
    return exact_quantiles_with(df, cols, q, interpolation)[0]


def exact_quantiles_with(df: DataFrame, cols: list[str], q: float, interpolation: str = "midpoint",
                         extra: dict[str, Column] | None = None):
    """``exact_quantiles`` plus other aggregates computed in its first pass.

    Returns (quantiles by column, first-pass row holding the ``extra`` aggregates).
    """
    margin = 2.0 / SKETCH_ACCURACY
    probes = [max(0.0, q - margin), min(1.0, q + margin)]
    first = df.agg(*[F.count(c).alias(f"{c}__n") for c in cols],
                   *[F.percentile_approx(c, probes, SKETCH_ACCURACY).alias(f"{c}__p")
                     for c in cols],
                   *[agg.alias(name) for name, agg in (extra or {}).items()]).first()
    counts = {c: first[f"{c}__n"] for c in cols}
    pivots = {c: first[f"{c}__p"] for c in cols}
    ranks = {}
    for col in cols:
        n = counts[col]
        if n == 0:
            continue
        pos = q * (n - 1)
        ranks[col] = [math.floor(pos) + 1, math.ceil(pos) + 1]
    values = kth_values(df, ranks, counts, initial_pivots=pivots)
    out: dict[str, float | None] = {}
    for col in cols:
        n = counts[col]
        if n == 0:
            out[col] = None
            continue
        pos = q * (n - 1)
        lo_v = values[col][math.floor(pos) + 1]
        hi_v = values[col][math.ceil(pos) + 1]
        if interpolation == "linear":
            out[col] = lo_v + (pos - math.floor(pos)) * (hi_v - lo_v)
        else:
            out[col] = lo_v if lo_v == hi_v else (lo_v + hi_v) / 2.0
    return out, first


def moments_aggs(col: str) -> dict[str, Column]:
    """Aggregates from which the mean and sd of ``col`` after a constant fill follow."""
    return {f"{col}__cnt": F.count(col), f"{col}__all": F.count(F.lit(1)),
            f"{col}__avg": F.avg(col), f"{col}__var": F.var_samp(col),
            f"{col}__min": F.min(col), f"{col}__max": F.max(col)}


def filled_mean_and_sd(row, col: str, fill: float | None) -> tuple[float | None, float | None]:
    """Mean and sample sd of ``col`` once its NULLs take ``fill``, from ``moments_aggs``.

    The non-NULL values and the filled copies are pooled with the parallel
    variance formula (Chan, Golub and LeVeque), so no pass over the filled
    column is needed.
    """
    n1, total = row[f"{col}__cnt"], row[f"{col}__all"]
    m1, v1 = row[f"{col}__avg"], row[f"{col}__var"]
    if n1 and row[f"{col}__min"] == row[f"{col}__max"]:
        m1, v1 = row[f"{col}__min"], 0.0  # the mean of equal values can be off by a rounding error
    n0 = total - n1 if fill is not None else 0
    n = n1 + n0
    if n == 0 or (n1 == 0 and fill is None):
        return None, None
    if n1 == 0:
        return float(fill), (0.0 if n > 1 else None)
    m2 = (v1 or 0.0) * (n1 - 1)
    if n0:
        mean = (n1 * m1 + n0 * fill) / n
        m2 += (m1 - fill) ** 2 * n1 * n0 / n
    else:
        mean = m1
    return mean, (math.sqrt(m2 / (n - 1)) if n > 1 else None)


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column over all rows (mean of the two middle values)."""
    return exact_quantiles(df, cols, 0.5, "midpoint")
