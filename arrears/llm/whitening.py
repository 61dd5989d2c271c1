"""Whitening of embeddings by an eigendecomposition that grows with the rows.

Every partition keeps the eigenpairs of the scatter of its rows around their
mean. Rows arrive in batches. A batch's centred rows are first reduced to
their triangular factor, which has the same scatter, and each row ``v`` of
the factor enters as a rank-one update ``A + v v'``; so does the distance
between the means. The new eigenvalues are the roots of the secular equation

    1 + sum(z_j**2 / (d_j - x)) = 0,    z = V' v

one between each two old ones. Directions that ``v`` doesn't touch and equal
eigenvalues are deflated first: their pairs stay as they are.

Spectra of partitions are combined in the same way, the eigenpairs of one
entering the other, a few at a time in a tree of tasks. What rounding is left
is removed by a Rayleigh-Ritz step: the covariance of all rows is summed up in
the basis found, and the small matrix that results is solved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.shared_tables import saved
from arrears.llm.vectors import filled, matrix

MERGED_AT_ONCE = 16  # spectra that one task combines
_EPS = np.finfo(float).eps
_HALVINGS = 60
_SPECTRUM = "node int, n long, sums array<long>, mean array<double>, eigenvalues array<double>, basis array<double>"


def _merge_equal(d: np.ndarray, z: np.ndarray, basis: np.ndarray, close: float) -> None:
    """Turn the basis of each group of equal eigenvalues so that only its last vector keeps a part in ``z``."""
    edges = np.flatnonzero(np.diff(d) > close) + 1
    for start, stop in zip([0, *edges], [*edges, len(d)]):
        part = z[start:stop]
        length = np.linalg.norm(part)
        if stop - start > 1 and length > 0:
            mirror = part.copy()
            mirror[-1] += np.copysign(length, part[-1])
            own = basis[:, start:stop]
            own -= np.outer(own @ mirror, mirror * (2 / (mirror @ mirror)))
            last = -np.copysign(length, part[-1])
            part[:] = 0
            part[-1] = last


def _secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """``root_i - d_j`` for the root above each ``d_i``; taken from the nearer pole, so that close ones stay exact."""
    gaps = np.append(np.diff(d), z2.sum())
    poles = d - d[:, None]
    middle = 1 + (z2 / (poles - gaps[:, None] / 2)).sum(axis=1)
    upper = middle < 0  # the root lies nearer to the next pole
    upper[-1] = False
    origin = np.arange(len(d)) + upper
    poles = d - d[origin][:, None]
    low = np.where(upper, -gaps / 2, 0.0)
    high = np.where(upper, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(_HALVINGS):
        at = (low + high) / 2
        above = (z2 / (poles - at[:, None])).sum(axis=1) > -1
        high = np.where(above, at, high)
        low = np.where(above, low, at)
    return (low + high)[:, None] / 2 - poles


def rank_one_update(d: np.ndarray, basis: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of ``basis diag(d) basis' + v v'``."""
    z = basis.T @ v
    total = z @ z
    if total == 0:
        return d, basis
    basis = basis.copy()
    size = max(d[-1], total)
    close = 8 * _EPS * size
    _merge_equal(d, z, basis, close)
    live = np.abs(z) * np.sqrt(total) > close
    if not live.any():
        return d, basis
    old, weights = d[live], z[live] ** 2
    apart = _secular_roots(old, weights)
    # The part in z for which the computed roots are exact; it keeps the new vectors orthogonal.
    poles = old[:, None] - old
    np.fill_diagonal(poles, 1.0)
    exact = np.copysign(np.sqrt(np.abs(np.prod(apart / poles, axis=0))), z[live])
    turned = exact / -apart
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    d = d.copy()
    d[live] = old + np.diagonal(apart)
    basis[:, live] = basis[:, live] @ turned.T
    order = np.argsort(d, kind="stable")
    return d[order], basis[:, order]


@dataclass
class Spectrum:
    """Count, exact sums and mean of some rows, and the eigenpairs of their scatter around that mean."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    eigenvalues: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, mean: np.ndarray, factor: np.ndarray) -> None:
        """Take in ``n`` more rows whose scatter around ``mean`` is ``factor' factor``."""
        between = np.sqrt(self.n * n / (self.n + n)) * (mean - self.mean)
        for v in [*factor, between]:
            self.eigenvalues, self.basis = rank_one_update(self.eigenvalues, self.basis, v)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        first = rows[0]
        mean = first + (rows - first).mean(axis=0)  # small differences first: entries may be large and close
        self.add(len(rows), rows.sum(axis=0), mean, np.linalg.qr(rows - mean, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        scaled = other.basis * np.sqrt(np.maximum(other.eigenvalues, 0))
        self.add(other.n, other.sums, other.mean, scaled.T)

    def row(self, node: int) -> pa.RecordBatch:
        lists = (self.sums, self.mean, self.eigenvalues, self.basis.ravel())
        names = ["node", "n", "sums", "mean", "eigenvalues", "basis"]
        return pa.RecordBatch.from_arrays([pa.array([node], pa.int32()), pa.array([self.n], pa.int64()), *[pa.array([x.tolist()]) for x in lists]], names)

    @classmethod
    def of(cls, row) -> Spectrum:
        sums = np.array(row["sums"], np.int64)
        mean, eigenvalues, basis = (np.array(row[name], float) for name in ("mean", "eigenvalues", "basis"))
        return cls(row["n"], sums, mean, eigenvalues, basis.reshape(len(sums), len(sums)))


def _partition_spectrum(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            if len(batch):
                spectrum.add_rows(matrix(batch.column("x"), size))
        if spectrum.n:
            yield spectrum.row(TaskContext.get().partitionId())

    return run


def _combined(rows: pa.Table) -> pa.Table:
    first, *others = sorted(rows.to_pylist(), key=lambda r: r["node"])
    spectrum = Spectrum.of(first)
    for other in others:
        spectrum.add_spectrum(Spectrum.of(other))
    return pa.Table.from_batches([spectrum.row(first["node"] // MERGED_AT_ONCE)])


def spectrum_of(rows: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of the vectors ``rows.x``, None without rows."""
    nodes = saved(rows.select("x").mapInArrow(_partition_spectrum(size), _SPECTRUM), "spectra")
    last = nodes.agg(F.max("node")).first()[0]
    while last:
        nodes = nodes.groupBy(F.floor(F.col("node") / MERGED_AT_ONCE)).applyInArrow(_combined, _SPECTRUM)
        last //= MERGED_AT_ONCE
    found = nodes.first()
    return None if found is None else Spectrum.of(found)


@dataclass
class Centre:
    """The exact mean ``whole + rest / n`` of ``n`` integer vectors."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest / self.n


def covariance(rows: DataFrame, centre: Centre, directions: np.ndarray) -> np.ndarray:
    """Covariance of the vectors ``rows.x`` after projection on the columns of ``directions``."""
    size, k = directions.shape
    upper = np.triu_indices(k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            projected = centre.centred(matrix(batch.column("x"), size)) @ directions
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]), dtype=np.int32)), pa.array(total[upper])], ["entry", "part"])

    parts = rows.select("x").mapInArrow(run, "entry int, part double")
    found = np.zeros((k, k))
    for entry, value in parts.groupBy("entry").agg(F.sum("part")).collect():  # one row per entry of the small matrix
        i, j = upper[0][entry], upper[1][entry]
        found[i, j] = found[j, i] = value / centre.n
    return found


def whitened(df: DataFrame, *, components: int = 32, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """A row for each vector and principal component: the vector's whitened coordinate.

    ``vector_col`` holds whole numbers (array<long>), so that sums over any
    number of partitions are exact. ``component`` counts from 1 by falling
    variance, ``n`` is the number of vectors, ``deviation`` the exact sum of
    ``(n * x - sum of x)**2`` over the vector's entries (NULL if it exceeds a
    long), ``explained`` the component's share of all variance and
    ``identity_error`` the largest difference between the covariance of the
    whitened coordinates and the identity matrix.

    NULL vectors and those with a NULL entry are left out; shorter vectors
    count as filled up with zeros. Repeated rows and NULL ids are rows like
    any other. Components without variance are left out, so equal vectors, a
    single one or an empty table give no rows.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vector = F.col(vector_col)
    usable = df.where(F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))).select(F.col(id_col).alias("id"), vector.alias("x"))
    size = usable.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    rows = saved(usable.select("id", filled(F.col("x"), size).alias("x")), "vectors")

    spectrum = spectrum_of(rows, size)
    centre = Centre(spectrum.n, spectrum.sums // spectrum.n, spectrum.sums % spectrum.n)
    basis = np.linalg.qr(spectrum.basis)[0]
    variances, turn = np.linalg.eigh(covariance(rows, centre, basis))
    variances, directions = variances[::-1], (basis @ turn)[:, ::-1]
    k = int(min(components, (variances > size * _EPS * variances[0]).sum()))
    explained = variances[:k] / variances.sum()
    scaled = directions[:, :k] / np.sqrt(variances[:k])
    error = float(np.abs(covariance(rows, centre, scaled) - np.eye(k)).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), size)
            centred = centre.centred(x)
            exact = centre.n * (x - centre.whole) - centre.rest
            fits = (centred**2).sum(axis=1) * float(centre.n) ** 2 < 2.0**63
            deviation = pa.array((exact**2).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                batch.column("id").take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, centre.n)),
                deviation.take(each),
                pa.array((centred @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
