"""Embedding whitening: leading principal components, and every vector's coordinates of unit variance along them.

Spark sums up the covariance over all vectors.  The matrix, whose size depends
only on the length of a vector, is then solved on the driver: Householder
reflections make it tridiagonal, Sturm counts bisect for its largest
eigenvalues, and inverse iteration finds their components.  These go to every
task to project the vectors.

Entries are held in fixed point, as whole multiples of 1/1024, so that sums are
exact and do not depend on the order in which tasks end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidledger.llm.corpus import read_table

STEPS = 1024  # steps of fixed point in 1
TOO_LARGE = 2.0**43  # from here on, fixed-point entries are no longer exact
SUMMING_TASKS = 16  # tasks that add up all others' sums before the last one
EPSILON = np.finfo("f8").eps


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``axes`` holds one component a row, ``variances`` and ``explained`` go with them."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Fixed-point vectors less their mean; the whole part is taken off first, so nothing is rounded away."""
        whole, rest = np.divmod(self.sums, self.n)
        return (points - whole) - rest / self.n

    def project(self, points: np.ndarray) -> np.ndarray:
        """Coordinates along each component, scaled to unit variance."""
        return self.centred(points) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Each vector's sum of ``(n * x - sum)^2`` over its entries; null where a 64-bit integer cannot hold it."""
        far = self.n * points - self.sums
        about = (far.astype("f8") ** 2).sum(axis=1)
        # Integers wrap around, so a sum that fits is exact even if the steps to it do not fit.
        return [int(d) if a < 2.0**62 else None for d, a in zip((far * far).sum(axis=1), about)]


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflections that turn a symmetric matrix into a tridiagonal one."""
    a = matrix.astype("f8").copy()
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        if length:
            mirror[0] += length
            mirror /= np.linalg.norm(mirror)
        rest = a[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1, k] = a[k, k + 1] = -length
        mirrors.append(mirror)
    return a.diagonal().copy(), a.diagonal(1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``x``: the negative pivots of its Sturm sequence."""
    least = np.finfo("f8").tiny / EPSILON
    found, pivot = np.zeros(len(x), int), np.ones(len(x))
    for entry, square in zip(diagonal, np.append(0.0, off**2)):
        pivot = entry - x - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        found += pivot < 0
    return found


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each found by halving an interval until it cannot shrink."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(1, k + 1)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) <= wanted  # the eigenvalue is at the middle or above it
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one a row, by inverse iteration.

    Vectors of eigenvalues that lie close together are kept orthogonal to each
    other in every step, as they would otherwise all turn to the same one.
    """
    size = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = max(np.abs(matrix).sum(axis=1).max(), np.finfo("f8").tiny)
    random = np.random.default_rng(1)
    found: list[np.ndarray] = []
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * norm:
            cluster = i
        # A shift by a few roundings keeps the system solvable and equal eigenvalues apart.
        shifted = matrix - (value + (2 + i - cluster) * EPSILON * norm) * np.eye(size)
        vector = random.standard_normal(size)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                for other in found[cluster:]:
                    vector -= (other @ vector) * other
        found.append(vector / np.linalg.norm(vector))
    return np.array(found).reshape(len(values), size)


def principal_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, up to ``k``, and their components; those without variance are left out."""
    diagonal, off, mirrors = tridiagonal(covariance)
    values = largest_eigenvalues(diagonal, off, min(k, len(diagonal)))
    values = values[values > len(diagonal) * EPSILON * max(values[0], 0)]
    axes = eigenvectors(diagonal, off, values)
    for start, mirror in reversed(list(enumerate(mirrors, 1))):
        axes[:, start:] -= 2 * np.outer(axes[:, start:] @ mirror, mirror)
    return values, axes


def fixed_points(column: pa.Array, length: int) -> np.ndarray:
    """A column of vectors as one matrix of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    return np.floor(entries * STEPS).astype("i8").reshape(-1, length)


def total(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over the matrices of all batches; tasks add up what others summed, one row reaches the driver."""

    def one_row(sums: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = next(sums, None)
        if held is not None:
            for more in sums:
                held = held + more
            yield pa.RecordBatch.from_arrays([pa.array([held.tolist()])], names=["sums"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from one_row(measure(fixed_points(b.column(0), length)).ravel() for b in batches if len(b))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from one_row(row for b in batches for row in (np.array(v.as_py()) for v in b.column(0)))

    schema = f"sums array<{kind}>"
    parts = vectors.select("vector").mapInArrow(measured, schema)
    for tasks in (SUMMING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(added, schema)
    return np.array(parts.first()["sums"])


def usable_vectors(vectors: DataFrame, vector: str = "embedding", vector_id: str = "vec_id") -> tuple[DataFrame, int]:
    """``vec_id`` and ``vector`` of the rows that can be whitened, and the length of their vectors (0 without any).

    Left out are vectors that are null or empty, hold null or non-finite entries
    or entries of 2^43 or more, and those of another length than most have.
    """
    rows = vectors.select(F.col(f"`{vector_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE)))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().where("length > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    return rows.where(F.size("vector") == length), length


def fit_whitening(vectors: DataFrame, length: int, components: int = 8) -> Whitening | None:
    """Fit to all ``vectors``, as ``usable_vectors`` gives them; None without any."""
    if not length:
        return None

    def count_and_sum(points: np.ndarray) -> np.ndarray:
        return np.append(points.sum(axis=0), len(points))

    *sums, n = total(vectors, length, count_and_sum, "long").tolist()
    start = Whitening(n, np.array(sums, "i8"), np.empty((0, length)), np.empty(0), np.empty(0))

    def products(points: np.ndarray) -> np.ndarray:
        centred = start.centred(points)
        return centred.T @ centred

    covariance = total(vectors, length, products, "double").reshape(length, length) / n
    values, axes = principal_components(covariance, components)
    return Whitening(n, start.sums, axes, values, values / max(np.trace(covariance), np.finfo("f8").tiny))


def identity_error(vectors: DataFrame, length: int, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(fitted.variances)

    def moments(points: np.ndarray) -> np.ndarray:
        at = np.hstack([fitted.project(points), np.ones((len(points), 1))])
        return at.T @ at

    sums = total(vectors, length, moments, "double").reshape(k + 1, k + 1) / fitted.n
    return float(np.abs(sums[:k, :k] - np.outer(sums[k, :k], sums[k, :k]) - np.eye(k)).max())


def whitened(vectors: DataFrame, components: int = 8, vector: str = "embedding", vector_id: str = "vec_id") -> DataFrame:
    """One row per usable vector and principal component, at most ``components`` of them, numbered by falling variance.

    ``vec_id``; ``component``; ``n``, the vectors fitted to; ``deviation``, the
    sum of ``(n * x - sum)^2`` over the fixed-point entries; ``whitened``, the
    coordinate scaled to unit variance; ``explained``, the component's share of
    all variance; ``identity_error``, how far the whitened vectors' covariance
    is from the identity.  Other columns are not read.

    ``usable_vectors`` says which vectors are left out.  Repeated rows count and
    return each time.  Components without variance are left out, so an empty
    table, or one whose vectors are all equal, gives no rows.  Components of
    equal variance may be turned within the space they share.
    """
    spark = vectors.sparkSession
    rows, length = usable_vectors(vectors, vector, vector_id)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    fitted = fit_whitening(rows, length, components)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema)
    error = identity_error(rows, length, fitted)
    k = len(fitted.variances)
    shared = spark.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = len(batch)
            points = fixed_points(batch.column(1), length)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), rows)),
                pa.array(np.full(rows * k, model.n)),
                pa.array([d for d in model.deviations(points) for _ in range(k)], pa.int64()),
                pa.array(model.project(points).ravel()),
                pa.array(np.tile(model.explained, rows)),
                pa.array(np.full(rows * k, error)),
            ]
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, schema)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of all embeddings, for searches in which every direction counts alike."""
    return whitened(read_table(spark, root, "embeddings"))
