"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

The spectrum of the covariance is built up one vector at a time.  Each partition keeps the
mean, eigenvalues and eigenvectors of what it has seen; a new vector is a centred rank-one
update, solved by the secular equation after deflation.  Spectra of partitions are joined
by as many rank-one updates as they have eigenvectors, in two rounds, so no task meets more
than the square root of the number of partitions.  One more pass over all vectors projects
them on the result and solves the small problem that remains (Rayleigh-Ritz), which brings
the components to double precision.

Entries are first put on a whole-number grid.  The covariance is taken over distinct grid
vectors, so copies weigh once.  Vectors that are null or hold null or non-finite entries are
left out, and so are vectors of another length than most.  Grid values beyond 2 ** 44 are
set to that limit.  Components without variance are left out: a table with fewer than two
distinct vectors gives no rows.  Repeated rows are all returned; ids may be null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

LARGEST = 1 << 44
_EPS = np.finfo(float).eps
_SPECTRUM = "part int, n long, mean array<double>, spread array<double>, vectors array<double>"


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(d) + z z', and the table d[i] - root[j] without cancellation.

    ``d`` ascends strictly and ``z`` has no zero.  Each root is sought from the nearer of the
    two values around it, by rational steps that never leave the root's bracket.
    """
    k, square = len(d), z * z
    above = np.append(d[1:], d[-1] + square.sum())
    gap = above - d
    value = 1 + (square / (d - (d + gap / 2)[:, None])).sum(1)
    near = np.where((value >= 0) | (np.arange(k) == k - 1), np.arange(k), np.minimum(np.arange(k) + 1, k - 1))
    low_side = near == np.arange(k)
    delta = d - d[near][:, None]  # delta[j, i] = d[i] - origin of root j
    low, high = np.where(low_side, 0.0, -gap / 2), np.where(low_side, np.where(np.arange(k) == k - 1, gap, gap / 2), 0.0)
    root = (low + high) / 2
    left = np.tri(k)  # the terms left of a root; they are negative there
    row_sums = partial(np.einsum, "ij,ij->i")
    with np.errstate(all="ignore"):
        for _ in range(60):
            apart = delta - root[:, None]
            terms = square / apart
            value = 1 + terms.sum(1)
            found = np.abs(value) <= _EPS * k * (value - 2 * row_sums(terms, left))
            if found.all():
                break
            low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
            slopes = terms / apart
            below = row_sums(slopes, left)
            over = slopes.sum(1) - below
            one, two = np.diagonal(apart), np.append(np.diagonal(apart, 1), gap[-1] - root[-1])
            c = value - one * below - two * over
            a = (one + two) * value - one * two * (below + over)
            b = one * two * value
            width = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - width) / (2 * c), 2 * b / (a + width))
            moved = root + step
            found |= np.abs(step) <= _EPS * np.abs(root)
            moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
            root = np.where(found, root, moved)
    return d[near] + root, (delta - root[:, None]).T


@dataclass
class Spectrum:
    """Count, mean and eigenpairs of the summed squares around the mean; eigenvalues ascend."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _update(self, direction: np.ndarray) -> None:
        """Add the outer product of ``direction`` with itself."""
        d, q, z = self.values, self.vectors, self.vectors.T @ direction
        small = 8 * _EPS * max(d[-1], float(z @ z))
        if small == 0:
            return
        # Deflation: of nearly equal eigenvalues only one is touched, after a rotation.
        for j in np.flatnonzero(np.diff(d) <= small):
            length = np.hypot(z[j], z[j + 1])
            if length:
                c, s = z[j + 1] / length, z[j] / length
                q[:, j], q[:, j + 1] = c * q[:, j] - s * q[:, j + 1], s * q[:, j] + c * q[:, j + 1]
                z[j], z[j + 1] = 0.0, length
                d[j + 1] = max(d[j], d[j + 1])
        live = np.flatnonzero(z * z > small * _EPS)
        if not len(live):
            return
        live = live[np.append(np.diff(d[live]) > 0, True)]
        k = len(live)
        roots, apart = secular_roots(d[live], z[live])
        # The z for which these roots are exact keeps the eigenvectors orthogonal.
        base = d[live][:, None] - d[live]
        np.fill_diagonal(base, 1.0)
        exact = np.sqrt(np.abs(np.prod((apart / base).T, axis=0)))
        turned = (np.copysign(exact, z[live])[:, None]) / np.where(apart == 0, -_EPS * small, apart)
        turned /= np.linalg.norm(turned, axis=0)
        q[:, live], d[live] = q[:, live] @ turned, roots
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], q[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        off = vector - self.mean
        self._update(off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + off / self.n

    def join(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self._update(vector * np.sqrt(value))
        off, total = other.mean - self.mean, self.n + other.n
        self._update(off * np.sqrt(self.n * other.n / total))
        self.mean, self.n = self.mean + off * (other.n / total), total


def _matrix(column: pa.Array, size: int, kind: type = np.float64) -> np.ndarray:
    return np.asarray(column.flatten()).astype(kind, copy=False).reshape(-1, size)


def _batch(part: int, s: Spectrum) -> pa.RecordBatch:
    row = {"part": part, "n": s.n, "mean": s.mean.tolist(), "spread": s.values.tolist(), "vectors": s.vectors.ravel().tolist()}
    return pa.RecordBatch.from_pylist([row], pa.schema([
        ("part", pa.int32()), ("n", pa.int64()), *[(c, pa.list_(pa.float64())) for c in ("mean", "spread", "vectors")]]))


def _spectra(fit: DataFrame, size: int) -> DataFrame:
    """One spectrum for each partition of the fit list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = Spectrum.empty(size), 0
        for batch in batches:
            for vector in _matrix(batch.column("grid"), size):
                own.add(vector)
            part = batch.column("part")[0].as_py() if len(batch) else part
        if own.n:
            yield _batch(part, own)

    return fit.select("grid", F.spark_partition_id().alias("part")).mapInArrow(run, _SPECTRUM)


def _joined(spectra: DataFrame, size: int, group: Column) -> DataFrame:
    """The spectra of each group as one."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        total = Spectrum.empty(size)
        for row in table.to_pylist():
            total.join(Spectrum(row["n"], np.array(row["mean"]), np.array(row["spread"]), np.array(row["vectors"]).reshape(size, size)))
        return pa.Table.from_batches([_batch(table.column("part")[0].as_py(), total)])

    return spectra.groupBy(group.alias("group")).applyInArrow(run, _SPECTRUM)


def _gram(fit: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The summed outer products of all fit vectors, centred and projected on the columns of ``basis``."""
    size, width = basis.shape
    at = [(i, j) for i in range(width) for j in range(i, width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            own = (_matrix(batch.column("grid"), size) - centre) @ basis
            total += own.T @ own
        upper = total[tuple(np.array(at).T)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(at)), pa.int32()), pa.array(upper)], ["cell", "total"])

    out = np.zeros((width, width))
    for cell, total in fit.select("grid").mapInArrow(run, "cell int, total double").groupBy("cell").agg(F.sum("total")).collect():
        i, j = at[cell]
        out[i, j] = out[j, i] = total
    return out


@dataclass
class Whitening:
    """Fitted components: ``basis`` has one column each, divided by its standard deviation."""

    n: int
    sums: list[int]
    basis: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(rows: DataFrame, vector: str = "embedding", steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Add ``grid``: floor(steps * entry) + offset for each entry; rows without a usable vector go."""
    entries = F.col(vector)
    usable = entries.isNotNull() & (F.size(entries) > 0) & ~F.exists(
        entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    found = rows.where(F.coalesce(usable, F.lit(False)))
    most = found.groupBy(F.size(entries).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    grid = F.transform(entries, lambda c: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(c.cast("double") * steps))).cast("long") + offset)
    return found.where(F.size(entries) == (most["size"] if most else 0)).withColumn("grid", grid)


def fit_whitening(spark: SparkSession, grid: DataFrame, most: int = 16) -> Whitening | None:
    """Components of the distinct vectors in column ``grid``; None if they have no variance."""
    path = f"{run_folder(spark, 'whitening')}/fit"
    grid.select("grid").distinct().write.parquet(path)
    fit = spark.read.schema("grid array<long>").parquet(path)
    entry = fit.select(F.posexplode("grid").alias("at", "x")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()
    if not entry or entry[0]["n"] < 2:
        return None
    n, sums, size = entry[0]["n"], [int(r["total"]) for r in entry], len(entry)
    centre = np.array([s / n for s in sums])
    spectra = _spectra(fit, size)
    fan_in = isqrt(fit.rdd.getNumPartitions()) + 1
    total = _joined(_joined(spectra, size, F.floor(F.col("part") / fan_in)), size, F.lit(0)).first()
    basis, _ = np.linalg.qr(np.array(total["vectors"]).reshape(size, size)[:, ::-1])
    values, turned = np.linalg.eigh(_gram(fit, centre, basis) / n)
    trace, order = values.sum(), np.argsort(-values)[:most]
    order = order[values[order] > 1e-12 * trace]
    if not len(order):
        return None
    vectors = basis @ turned[:, order]
    vectors *= np.sign(vectors[np.abs(vectors).argmax(0), range(len(order))])  # a rerun gives the same signs
    whitened = vectors / np.sqrt(values[order])
    error = float(np.abs(_gram(fit, centre, whitened) / n - np.eye(len(order))).max())
    return Whitening(n, sums, whitened, values[order] / trace, error)


def whiten(grid: DataFrame, model: Whitening | None, key: str = "vec_id") -> DataFrame:
    """Each row's value on each component.

    Returns the key, component (from 1), n (vectors fitted), deviation, whitened, explained (the
    component's share of all variance) and identity_error.  ``deviation`` is the exact sum of
    (n * x - sum of x) ** 2 over all dimensions; null if it does not fit into 64 bits.
    """
    schema = (f"`{key}` {grid.schema[key].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if model is None:
        return grid.sparkSession.createDataFrame([], schema)
    size, width = model.basis.shape
    sums, centre = np.array(model.sums, object), np.array([s / model.n for s in model.sums])

    def deviations(x: np.ndarray) -> pa.Array:
        most = int(np.abs(x).max(initial=0)) * model.n + max(map(abs, model.sums))
        if most < 1 << 62:
            off = x * model.n - sums.astype(np.int64)
            if int(np.abs(off).max(initial=0)) ** 2 * size < 1 << 63:
                return pa.array((off * off).sum(1))
        return pa.array([v if v < 1 << 63 else None for v in ((x.astype(object) * model.n - sums) ** 2).sum(1)], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 2000):
                batch = whole.slice(start, 2000)
                x = _matrix(batch.column("grid"), size, np.int64)
                row = pa.array(np.repeat(np.arange(len(x)), width))
                yield pa.RecordBatch.from_arrays([
                    batch.column(key).take(row), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), model.n)), deviations(x).take(row), pa.array(((x - centre) @ model.basis).ravel()),
                    pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(row), model.identity_error)),
                ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.select(key, "grid").mapInArrow(run, schema)
