"""Whitening, nearest rows and hard negatives, against brute-force versions of the same results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from welldeck.llm.hard_negatives import Bucket, mine_hard_negatives
from welldeck.llm.nearest import nearest_rows, promising_pairs, resolutions
from welldeck.llm.vectors import whole_vectors
from welldeck.llm.whitening import Spectrum, fit_whitening, secular_roots

SCHEMA = "vec_id long, label int, embedding array<float>, x string, rank string"


def embeddings(n: int, width: int = 6, seed: int = 1) -> list[tuple]:
    """Random vectors with ties and repeated vectors, and rows that take no part."""
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(n, width)) * 4).round() / 8
    vectors[n // 3] = vectors[n // 2] = vectors[0]
    rows = [(i, int(rng.integers(3)), v.tolist(), "clash", "clash") for i, v in enumerate(vectors)]
    return rows + [(n, 1, None, "x", "y"), (n + 1, 1, [1.0, None], "x", "y"), (n + 2, 1, [float("nan")] * width, "x", "y"),
                   (n + 3, 1, [float("inf")] * width, "x", "y"), (None, 1, [0.5] * width, "x", "y"),
                   (n + 4, None, [0.5] * width, "x", "y"), (n + 5, 2, [0.5], "x", "y"), (n + 6, 2, [], "x", "y")]


def usable(rows: list[tuple], width: int = 6) -> list[tuple]:
    """(vec_id, label, whole numbers) of the rows whose vector takes part."""
    return [(i, label, [math.floor(256 * c) for c in v] + [0] * (width - len(v))) for i, label, v, *_ in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("n", [0, 3, 400])
def test_nearest_rows_equal_a_full_comparison(spark, n):
    rows = embeddings(n) if n else []
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = nearest_rows(vectors.where("vec_id % 5 = 0"), vectors, 4).collect()
    known = [(i, x) for i, _, x in usable(rows) if i is not None]
    expected = set()
    for i, x in known:
        if i % 5 == 0:
            best = sorted((-product(x, y), j) for j, y in known if j != i)[:4]
            expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == expected
    assert len(found) == len(expected)


def test_scores_beyond_a_long_are_the_nearest_long(spark):
    rows = [(0, 1, [1e30, 1.0]), (1, 1, [1e30, 0.0]), (2, 1, [-1e30, 0.0]), (3, 1, [0.0, 1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    found = nearest_rows(vectors.where("vec_id = 0"), vectors, 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 2 ** 63 - 1), (3, 65536), (2, 1 - 2 ** 63)]


def test_segment_bounds_lose_no_pair():
    rng = np.random.default_rng(3)
    q, r = rng.integers(-99, 99, (20, 37)), rng.integers(-99, 99, (300, 37))
    score = q @ r.T
    floor = np.sort(score, axis=1)[:, -10].astype(float)
    i, j = promising_pairs(resolutions(q), resolutions(r), floor)
    assert set(zip(i, j)) == set(zip(*np.nonzero(score >= floor[:, None])))


def test_coordinate_ranges_lose_no_row_and_leave_others_out():
    rng = np.random.default_rng(4)
    x = rng.integers(-99, 99, (500, 5)) * rng.integers(1, 4, (500, 1))
    x[7] = 0
    bucket = Bucket(x)
    for anchor in [*x[:40].astype(float), np.zeros(5)]:
        score = x @ anchor
        for floor in (*np.sort(score)[[-1, -5, -50, 100]], -1e18, 0, 1):
            rows = bucket.candidates(anchor, floor)
            assert set(np.flatnonzero(score >= floor)) <= set(rows)
    score = x @ x[0]
    assert len(bucket.candidates(x[0].astype(float), np.sort(score)[-3])) < 250


@pytest.mark.parametrize("n", [0, 4, 300])
def test_hard_negatives_equal_a_full_comparison(spark, n):
    rows = embeddings(n, seed=2) if n else []
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 6 = 0")).collect()
    known = [r for r in usable(rows) if r[0] is not None and r[1] is not None]
    expected = []
    for i, label, x in known:
        if i % 6:
            continue
        scored = sorted((-product(x, y), j, other) for j, other, y in known if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
            expected += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted(expected)
    assert n < 300 or expected


def test_repeated_anchors_are_asked_once_and_repeated_rows_all_count(spark):
    rows = [(0, 1, [1.0, 0.0])] * 2 + [(1, 1, [1.0, 0.0])] * 2 + [(2, 2, [0.75, 0.0])] * 2
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    nearest = nearest_rows(vectors.where("vec_id = 0"), vectors, 3).orderBy("rank").collect()
    assert [r["vec_id"] for r in nearest] == [1, 1, 2]
    negatives = mine_hard_negatives(vectors, vectors.where("vec_id = 0")).orderBy("positive_id", "rank").collect()
    assert [(r["positive_id"], r["rank"], r["negative_id"]) for r in negatives] == [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]


def test_secular_roots_are_eigenvalues():
    rng = np.random.default_rng(5)
    for k in (1, 2, 3, 20, 64):
        poles, z = np.sort(rng.random(k)) * 1000, rng.normal(size=k) * 10 ** rng.uniform(-4, 2, size=k)
        origin, distance = secular_roots(poles, z)
        expected = np.linalg.eigvalsh(np.diag(poles) + np.outer(z, z))
        assert np.allclose(poles[origin] + distance, expected, rtol=0, atol=1e-13 * expected[-1])


def test_joined_spectra_hold_the_scatter_of_all_rows():
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(200, 12)) * 50)
    x[:, 3], x[:, 4], x[20:40] = x[:, 2], 7, x[0]  # equal, constant and repeated directions
    parts = []
    for rows in (x[:90], x[90:91], x[:0], x[91:]):
        parts.append(Spectrum.empty(12))
        for row in rows:
            parts[-1].add(row)
    for part in parts[1:]:
        parts[0].join(part)
    s, apart = parts[0], x - x.mean(axis=0)
    assert s.n == 200 and np.allclose(s.mean, x.mean(axis=0))
    assert np.allclose(s.axes * s.roots @ s.axes.T, apart.T @ apart, atol=1e-8 * s.roots[-1])
    assert np.allclose(s.axes.T @ s.axes, np.eye(12), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rows = embeddings(9_000, seed=7)
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    fitted = fit_whitening(vectors)
    distinct = np.unique([x for *_, x in usable(rows)], axis=0)
    variances = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert fitted.n == len(distinct) and fitted.sums == distinct.sum(axis=0).tolist()
    assert np.allclose(fitted.variances, variances[:4], rtol=1e-12)
    assert np.allclose(fitted.explained, variances[:4] / variances.sum(), rtol=1e-12)
    assert fitted.identity_error < 1e-12
    out = fitted.transform(vectors).toPandas()
    assert len(out) == len(usable(rows)) and set(out["rank"]) == {"clash", "y"}  # the caller's own column of that name
    x = np.stack(out["x"].to_numpy())
    assert (out["deviation"] == ((fitted.n * x - distinct.sum(axis=0)) ** 2).sum(axis=1)).all()
    white = np.stack(out["whitened"].to_numpy())[np.unique(x, axis=0, return_index=True)[1]]
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)


def test_directions_without_variance_are_left_out(spark):
    def fit(*vectors):
        return fit_whitening(whole_vectors(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)],
                                                                 "vec_id long, embedding array<float>")))
    line = fit([0.0, 1.0, 2.0], [1.0, 1.0, 3.0], [3.0, 1.0, 5.0], [3.0, 1.0, 5.0])
    assert line.n == 3 and line.variances.shape == (1,)
    assert np.allclose(line.axes[:, 0], [2 ** -0.5, 0, 2 ** -0.5])
    assert fit() is None and fit([1.0, 2.0]) is None and fit([1.0], [1.0]) is None and fit(None) is None


def test_deviation_beyond_a_long_is_the_greatest_long(spark):
    vectors = whole_vectors(spark.createDataFrame([(0, [1e9]), (1, [-1e9]), (2, [0.0])], "vec_id long, embedding array<float>"))
    out = fit_whitening(vectors).transform(vectors).select("vec_id", F.col("deviation")).orderBy("vec_id").collect()
    assert [r["deviation"] for r in out] == [2 ** 63 - 1, 2 ** 63 - 1, 0]
