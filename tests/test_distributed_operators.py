"""The distributed order statistics, positions and running maxima against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from welldeck.operators import stats
from welldeck.operators.stats import exact_quantiles, kth_values
from welldeck.operators.timeseries import prior_maximum


def test_exact_quantiles_match_numpy_beyond_the_fetch_bound(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([np.full(5_000, 1.25), rng.normal(size=20_000).round(3)])
    df = spark.createDataFrame(pd.DataFrame({"x": values})).repartition(5)
    counts = {"x": len(values)}
    ordered = np.sort(values)
    ranks = [1, 777, 12_500, 25_000]
    got = kth_values(df, {"x": ranks}, counts, max_bracket_rows=1_000)["x"]
    assert got == {r: float(ordered[r - 1]) for r in ranks}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.sampled_from([0.05, 0.5, 0.95]))
def test_exact_quantiles_property(spark, xs, q):
    df = spark.createDataFrame([(float(x),) for x in xs] + [(None,)], "x double")
    got = exact_quantiles(df, ["x"], q, "linear")["x"]
    assert abs(got - float(np.percentile(np.array(xs, dtype=float), q * 100))) < 1e-9


@pytest.fixture()
def many_parts(spark):
    """Sorts keep all their partitions, however small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_prior_maximum_across_chunks_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 2_000
    pdf = pd.DataFrame({"key": rng.choice(["hot", "a", "b"], n, p=[0.8, 0.1, 0.1]),
                        "id": np.arange(n) * 3, "v": rng.integers(0, 10_000, n)})
    got = prior_maximum(spark.createDataFrame(pdf), "key", "id", "v", "prior", chunk=64).toPandas()
    expect = pdf.sort_values("id").copy()
    expect["prior"] = expect.groupby("key").v.transform(lambda s: s.cummax().shift(1))
    merged = got.merge(expect[["id", "prior"]], on="id", suffixes=("", "_e"))
    same = (merged.prior == merged.prior_e) | (merged.prior.isna() & merged.prior_e.isna())
    assert same.all()


def test_exact_quantiles_on_a_column_beyond_the_fetch_bound(spark):
    rng = np.random.default_rng(12)
    values = np.concatenate([rng.normal(size=120_000), np.full(60_000, 0.25)])
    df = spark.createDataFrame(pd.DataFrame({"x": values})).repartition(4)
    for q, how in ((0.5, "midpoint"), (0.95, "linear"), (0.3, "linear")):
        got = exact_quantiles(df, ["x"], q, how)["x"]
        expect = float(np.median(values)) if how == "midpoint" else float(np.percentile(values, q * 100))
        assert abs(got - expect) < 1e-12


@pytest.mark.parametrize("share", [0.2, 0.5, 0.97])
def test_quantiles_beside_a_heavy_tie_fetch_no_more_than_the_bound(spark, monkeypatch, share):
    """One value fills much of the column, and the median lies on it or at its edge."""
    n, fetched = 20_001, []
    walk = stats._walk
    monkeypatch.setattr(stats, "_walk", lambda pairs, *rest: fetched.append(len(pairs)) or walk(pairs, *rest))
    df = spark.range(n).select(F.when(F.col("id") < share * n, 0.0).otherwise(F.col("id") * 1.5).alias("x")).checkpoint()
    x = np.sort(df.toPandas()["x"].to_numpy())
    ranks = [1, 2, n // 2, n // 2 + 1, int(share * n), int(share * n) + 1, int(share * n) + 2, n]
    got = kth_values(df, {"x": ranks}, {"x": n}, max_bracket_rows=50, accuracy=100)["x"]
    assert got == {r: x[r - 1] for r in ranks}
    assert max(fetched, default=0) <= 50
