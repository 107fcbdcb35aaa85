"""Whitening of embeddings, with an eigendecomposition that is kept up to date row by row.

Each task turns its rows into a spectrum: number, mean, and eigenvalues and eigenvectors of
the scatter around the mean. A new row changes the scatter by one centred rank-one term, whose
eigenvalues are the roots of a secular equation; directions the row does not touch are set
aside first (deflation). Spectra of two tasks are joined by the same rank-one steps. A last
pass over all rows projects their covariance on the joined eigenvectors and solves that small
problem (Rayleigh-Ritz), which removes the rounding errors of the many updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welldeck.llm.vectors import LONGEST, matrix, whole_vectors
from welldeck.session import shared_dir, ship_package

COMPONENTS = 4
ROWS_A_SPECTRUM, SPECTRA = 4_096, 10_000    # rows to a task at least, and tasks at most
JOINED = 32                                 # spectra that one task joins
TINY = 1e-14                                # of the largest eigenvalue
SPECTRUM = "part int, n long, mean array<double>, roots array<double>, axes array<double>"
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(poles) + z z', each as the number of a pole and the distance from it.

    ``poles`` rise strictly and no ``z`` is zero, so one root lies above each pole and below the next.
    On either side of a root the sum is replaced by one fraction of equal value and slope.
    """
    k, squares = len(poles), z * z
    above = np.append(poles[1:], poles[-1] + squares.sum())
    middle = (poles + above) / 2
    # The nearer end is the origin, so that small distances from it keep their digits.
    value = 1 + (squares / (poles - middle[:, None])).sum(axis=1)
    origin = np.where((value < 0) & (np.arange(k) < k - 1), np.minimum(np.arange(k) + 1, k - 1), np.arange(k))
    gaps = poles - poles[origin][:, None]
    own, gap = np.arange(k), above - poles
    low = np.where(origin == own, 0.0, -gap / 2)
    high = np.where(origin == own, np.where(own < k - 1, gap / 2, gap), 0.0)
    left = np.tri(k, dtype=bool)
    near = np.where(origin == own, 0.0, -gap)
    far = near + np.where(own < k - 1, gap, 4 * gap)
    t = (low + high) / 2
    for _ in range(60):
        apart = gaps - t[:, None]
        term = squares / apart
        value = 1 + term.sum(axis=1)
        low, high = np.where(value < 0, t, low), np.where(value < 0, high, t)
        slope = term / apart
        below = (slope * left).sum(axis=1) * (near - t) ** 2
        beyond = (slope * ~left).sum(axis=1) * (far - t) ** 2
        rest = value - below / (near - t) - beyond / (far - t)
        # rest + below / (near - s) + beyond / (far - s) = 0
        b = rest * (near + far) + below + beyond
        c = rest * near * far + below * far + beyond * near
        root = np.sqrt(np.maximum(b * b - 4 * rest * c, 0))
        new = np.where(b > 0, 2 * c / (b + root), (b - root) / (2 * rest))
        done = np.abs(new - t) <= 1e-9 * np.abs(t)  # the next step would only change its square
        t = np.where(done | (new > low) & (new < high), new, (low + high) / 2)
        if done.all():
            break
    return origin, t


@dataclass
class Spectrum:
    """Number and mean of some rows, and the eigenvalues (rising) and eigenvectors (columns) of their scatter."""
    n: int
    mean: np.ndarray
    roots: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def update(self, v: np.ndarray) -> None:
        """Add the rank-one term ``v v'`` to the scatter."""
        z, roots = v @ self.axes, self.roots
        least = TINY * max(roots[-1], z @ z)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(roots) > least) + 1, [len(roots)]])
        for first, last in zip(starts[:-1], starts[1:]):
            # Among equal eigenvalues the axes are free: turn them so that only the last one meets v.
            if last - first > 1 and (size := np.linalg.norm(z[first:last])) > 0:
                mirror = z[first:last].copy()
                size = size if mirror[-1] >= 0 else -size
                mirror[-1] += size
                part = self.axes[:, first:last]
                part -= np.outer(part @ mirror, mirror) * (2 / (mirror @ mirror))
                z[first:last] = 0
                z[last - 1] = -size
        met = np.flatnonzero(z * z > least)
        if not len(met):
            return
        poles, z = roots[met], z[met]
        origin, t = secular_roots(poles, z)
        apart = poles[:, None] - poles[origin] - t  # pole i less root j
        # The z for which these roots are exact keep the eigenvectors at right angles (Gu and Eisenstat, 1994).
        ratio = -apart
        ratio[:, :-1] /= np.where(np.tri(len(met), len(met) - 1, -1, dtype=bool), poles[:-1], poles[1:]) - poles[:, None]
        z = np.sign(z) * np.sqrt(np.abs(ratio.prod(axis=1)))
        turn = z[:, None] / apart
        turn /= np.linalg.norm(turn, axis=0)
        self.roots = roots.copy()
        self.roots[met] = poles[origin] + t
        self.axes[:, met] = self.axes[:, met] @ turn
        order = np.argsort(self.roots, kind="stable")
        self.roots, self.axes = self.roots[order], self.axes[:, order]

    def add(self, x: np.ndarray) -> None:
        """Take in one more row."""
        gap = x - self.mean
        if self.n:
            self.update(gap * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + gap / self.n

    def join(self, other: Spectrum) -> None:
        """Take in the rows of another spectrum: each of its axes is one more term, the means' distance the last."""
        if other.n == 0:
            return
        for root, axis in zip(other.roots, other.axes.T):
            if root > 0:
                self.update(np.sqrt(root) * axis)
        n, gap = self.n + other.n, other.mean - self.mean
        if self.n:
            self.update(gap * np.sqrt(self.n * other.n / n))
        self.mean = self.mean + gap * (other.n / n)
        self.n = n


def _spectra(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(width)
        for batch in batches:
            for x in matrix(batch.column("x")).astype(float):
                found.add(x)
        yield _as_table(found, TaskContext.get().partitionId()).to_batches()[0]
    return run


def _join(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    found = Spectrum.empty(len(rows[0]["mean"]))
    for r in sorted(rows, key=lambda r: r["part"]):
        found.join(_spectrum(r))
    return _as_table(found, rows[0]["part"] // JOINED)


def _as_table(s: Spectrum, part: int) -> pa.Table:
    return pa.table({"part": pa.array([part], pa.int32()), "n": [s.n], "mean": [s.mean], "roots": [s.roots],
                     "axes": [s.axes.ravel()]})


def _spectrum(row) -> Spectrum:
    mean = np.array(row["mean"])
    return Spectrum(row["n"], mean, np.array(row["roots"]), np.array(row["axes"]).reshape(len(mean), -1))


def fit_spectrum(rows: DataFrame, n: int, width: int) -> Spectrum:
    """The spectrum of all ``n`` vectors ``x``, joined from those of single tasks, ``JOINED`` at a time."""
    tasks = -(-n // max(ROWS_A_SPECTRUM, n // SPECTRA))
    spectra = rows.repartition(tasks).mapInArrow(_spectra(width), SPECTRUM).checkpoint()
    while tasks > 1:
        tasks = -(-tasks // JOINED)
        spectra = spectra.groupBy((F.col("part") / JOINED).cast("int")).applyInArrow(_join, SPECTRUM).checkpoint()
    return _spectrum(spectra.first())


def projected_covariance(rows: DataFrame, n: int, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of ``n`` vectors ``x`` along ``axes``, summed over all tasks; as large as the axes' number squared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((axes.shape[1], axes.shape[1]))
        for batch in batches:
            along = (matrix(batch.column("x")) - mean) @ axes
            total += along.T @ along
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.ravel()})

    sums = rows.mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("sum")).toArrow()
    covariance = np.zeros(axes.shape[1] ** 2)
    covariance[sums["place"].to_numpy()] = sums["sum"].to_numpy()
    return covariance.reshape(axes.shape[1], -1) / n


@dataclass
class Whitening:
    """The strongest components of the distinct vectors ``x`` of a table."""
    n: int                      # distinct vectors
    sums: list[int]             # of each dimension
    variances: np.ndarray
    axes: np.ndarray            # unit eigenvectors, one a column
    explained: np.ndarray       # share of the total variance
    identity_error: float       # largest difference of the whitened vectors' covariance from the identity

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with whitened (one double for each component) and deviation.

        deviation is the exact sum of (n * x - sum)^2 over all dimensions, or the greatest long if it is larger.
        """
        n, sums = self.n, self.sums
        mean, onto = np.array([s / n for s in sums]), self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whitened(x: pa.Array) -> pa.Array:
            return pa.array(list((matrix(x) - mean) @ onto), pa.list_(pa.float64()))

        @F.arrow_udf("long")
        def deviation(x: pa.Array) -> pa.Array:
            x = matrix(x)
            reach = n * max(int(x.max()), -int(x.min())) + max(map(abs, sums))
            if reach * reach * len(sums) <= LONGEST:
                gaps = n * x - np.array(sums)
                return pa.array(np.einsum("ij,ij->i", gaps, gaps))
            return pa.array([min(LONGEST, sum((n * int(c) - s) ** 2 for c, s in zip(row, sums))) for row in x])

        return rows.withColumns({"whitened": whitened("x"), "deviation": deviation("x")})


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector ``x`` once; None if no two vectors differ.

    Components come by falling variance, those without variance are left out. An axis points
    to where its largest entry is positive.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    ship_package(spark)
    rows = rows.select("x").distinct().checkpoint()
    n = rows.count()
    sums = [int(r["sum"]) for r in rows.select(F.posexplode("x").alias("place", "c")).groupBy("place").agg(
        F.sum(F.col("c").cast("decimal(20, 0)")).alias("sum")).orderBy("place").collect()]
    if n < 2:
        return None
    mean = np.array([s / n for s in sums])
    basis = np.linalg.qr(fit_spectrum(rows, n, len(sums)).axes)[0]
    variances, turn = np.linalg.eigh(projected_covariance(rows, n, mean, basis))
    total = variances.sum()
    best = np.argsort(-variances)[:components]
    best = best[variances[best] > TINY * total]
    axes = basis @ turn[:, best]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(best))])
    check = projected_covariance(rows, n, mean, axes / np.sqrt(variances[best]))
    return Whitening(n, sums, variances[best], axes, variances[best] / total, float(np.abs(check - np.eye(len(best))).max()))


def whitened_embeddings(spark, source_dir: str) -> DataFrame:
    """The first components of every whitened embedding."""
    rows = whole_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding"))
    fitted = fit_whitening(rows)
    if fitted is None:
        return spark.createDataFrame([], RESULT)
    share = F.array(*map(F.lit, fitted.explained.tolist()))
    return (fitted.transform(rows).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", share[F.col("place")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))
