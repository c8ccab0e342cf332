"""Embedding whitening: centre vectors, turn them onto their main axes and scale each to variance one.

The covariance is summed by Spark about a centre known beforehand, so large
offsets cancel before anything is multiplied. The driver then gets one matrix,
as wide as a vector is long, whatever the number of rows. Its leading
eigenvalues come from bisection on Sturm counts of the tridiagonal form, their
vectors from inverse iteration, and the projection goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Rows of a batch multiplied at a time.
BLOCK = 4096


def _blocks(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The vectors of an Arrow list column as matrices of at most ``BLOCK`` rows."""
    for start in range(0, len(column), BLOCK):
        part = column.slice(start, BLOCK)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a vector that has no null, NaN or infinite entry, of the length that most such rows have."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    sound = rows.where((F.size(vector_col) > 0) & F.forall(vector_col, entry_ok))
    common = sound.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sound.where(F.size(vector_col) == (common["n"] if common else 0))


def centred_sums(rows: DataFrame, vector_col: str, centre: np.ndarray, multiply: bool = True
                 ) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, sums, sums of products) of the vectors minus ``centre``; zeros for the last unless ``multiply``.

    Each task adds up its own rows and sends one triangle of numbers; those are
    added up by position, so the work of the shuffle depends on tasks, not rows.
    """
    size = len(centre)
    upper = tuple(i[:None if multiply else 0] for i in np.triu_indices(size))
    places = np.concatenate([[-1 - size], np.arange(size) - size, upper[0] * size + upper[1]])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            for block in _blocks(batch.column(0), size):
                z = block - centre
                count, sums = count + len(z), sums + z.sum(0)
                if multiply:
                    products += z.T @ z
        if count:
            yield pa.RecordBatch.from_arrays(
                [pa.array(places), pa.array(np.concatenate([[count], sums, products[upper]]))], ["place", "value"])

    totals = np.zeros(1 + size + size * size)
    for place, value in (rows.select(vector_col).mapInArrow(partial, "place long, value double")
                         .groupBy("place").agg(F.sum("value")).collect()):
        totals[place + size + 1] = value
    products = totals[size + 1:].reshape(size, size)
    return int(totals[0]), totals[1:size + 1], products + np.triu(products, 1).T


def covariance(count: int, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``count``; ``sums`` mends what the centre was off by."""
    return products / count - np.outer(sums / count, sums / count)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflectors) of a symmetric matrix by Householder reflections."""
    a, size, reflectors = matrix.copy(), len(matrix), []
    for k in range(size - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        v = x / length if length else x
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        q = p - (v @ p) * v
        rest -= 2 * (np.outer(v, q) + np.outer(q, v))
        head = a[k + 1:, k] - 2 * v * (v @ a[k + 1:, k])
        a[k + 1:, k] = a[k, k + 1:] = head
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def counts_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of ``at`` (Sturm counts)."""
    least = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) * EPS + np.finfo(float).tiny
    pivot = diagonal[0] - at
    below = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - at - e * e / pivot
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, all bisected at once."""
    size = len(diagonal)
    edge = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    rank = size - np.arange(min(most, size))
    low = np.full(len(rank), (diagonal - edge).min())
    high = np.full(len(rank), np.nextafter((diagonal + edge).max(), np.inf))
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        under = counts_below(diagonal, off, middle) >= rank
        low, high = np.where(under, low, middle), np.where(under, middle, high)
    return (low + high) / 2


def _solver(diagonal: np.ndarray, off: np.ndarray, shift: float, tiny: float):
    """Solves (T - shift) y = b by elimination with row exchanges."""
    size = len(diagonal)
    main, above, second = diagonal - shift, np.append(off, 0.0), np.zeros(size)
    steps = []
    for i in range(size - 1):
        below, under, over = off[i], main[i + 1], above[i + 1]
        if swap := abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], above[i], second[i], main[i + 1], above[i + 1] = below, under, over, above[i] - factor * under, -factor * over
        else:
            main[i] = main[i] if abs(main[i]) > tiny else tiny
            factor = below / main[i]
            main[i + 1] = under - factor * above[i]
        steps.append((swap, factor))
    main[-1] = main[-1] if abs(main[-1]) > tiny else tiny

    def solve(b: np.ndarray) -> np.ndarray:
        y = b.copy()
        for i, (swap, factor) in enumerate(steps):
            if swap:
                y[i], y[i + 1] = y[i + 1], y[i]
            y[i + 1] -= factor * y[i]
        for i in range(size - 1, -1, -1):
            if i + 1 < size:
                y[i] -= above[i] * y[i + 1]
            if i + 2 < size:
                y[i] -= second[i] * y[i + 2]
            y[i] /= main[i]
        return y

    return solve


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix as columns, by inverse iteration.

    Vectors of values closer than a thousandth of the matrix's norm are kept
    orthogonal to each other while they are found.
    """
    norm = float(np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)) or 1.0
    random, found, cluster, shift = np.random.Generator(np.random.PCG64(1)), [], 0, np.inf
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * norm:
            cluster = i
        # Equal values get shifts apart, else the same vector would come out again.
        shift = value if i == cluster else min(value, shift - 10 * EPS * norm)
        solve = _solver(diagonal, off, shift, EPS * norm)
        near = np.array(found[cluster:]).reshape(-1, len(diagonal))
        y = random.standard_normal(len(diagonal))
        for _ in range(5):
            y = solve(y / np.linalg.norm(y))
            for _ in range(2):
                y -= near.T @ (near @ y)
        found.append(y / np.linalg.norm(y))
    return np.array(found).T


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, falling, at most ``most``."""
    diagonal, off, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, most)
    vectors = eigenvectors(diagonal, off, values)
    for k in range(len(reflectors) - 1, -1, -1):
        v, rest = reflectors[k], vectors[k + 1:]
        rest -= 2 * np.outer(v, v @ rest)
    return values, vectors


@dataclass
class Whitening:
    """What centres, turns and scales a vector: ``(x - centre - offset) @ axes``."""

    count: int
    centre: np.ndarray
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, block: np.ndarray) -> np.ndarray:
        return (block - self.centre - self.sums / self.count) @ self.axes


def fit(rows: DataFrame, vector_col: str, components: int = 32) -> Whitening | None:
    """Learn the whitening of all ``rows``, whose vectors are whole numbers or floats of one length.

    Axes along which the rows do not vary have no scale and are left out, so few
    or equal rows give fewer ``components``. None if there are no rows.
    """
    size = rows.select(F.size(vector_col)).first()
    if size is None:
        return None
    count, sums, _ = centred_sums(rows, vector_col, np.zeros(size[0]), multiply=False)
    # Whole numbers near the means keep differences of whole numbers exact.
    centre = np.rint(sums / count)
    count, sums, products = centred_sums(rows, vector_col, centre)
    matrix = covariance(count, sums, products)
    values, vectors = leading_components(matrix, components)
    varies = values > len(matrix) * EPS * max(np.trace(matrix), 0)
    values, vectors = values[varies], vectors[:, varies]
    model = Whitening(count, centre, sums, vectors / np.sqrt(values), values / max(np.trace(matrix), np.finfo(float).tiny))
    if len(values):
        check = centred_sums(projected(rows, model, vector_col).select("projected"), "projected", np.zeros(len(values)))
        model.identity_error = float(np.abs(covariance(*check) - np.eye(len(values))).max())
    return model


def projected(rows: DataFrame, model: Whitening, vector_col: str) -> DataFrame:
    """The whitened vector of every row in ``projected``, and nothing else. No shuffle."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(0), len(model.centre)):
                yield pa.RecordBatch.from_arrays([_lists(model.project(block))], ["projected"])

    return rows.select(vector_col).mapInArrow(project, "projected array<double>")


def _lists(block: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1, dtype=np.int32) * block.shape[1]), pa.array(block.ravel()))


def _deviations(block: np.ndarray, model: Whitening) -> pa.Array:
    """Per row the sum of (count * x - sum of all x) ** 2, exact for whole numbers; null beyond 64 bits."""
    reach = model.count * (np.abs(block - model.centre).max(initial=0) + 1)
    exact = np.int64 if len(model.centre) * reach ** 2 < 1 << 62 else object
    far = model.count * (block - model.centre).astype(np.int64).astype(exact) - model.sums.astype(np.int64).astype(exact)
    return pa.array([int(v) if v < 1 << 63 else None for v in (far * far).sum(1)], pa.int64())


def whiten(rows: DataFrame, model: Whitening | None, id_col: str, vector_col: str) -> DataFrame:
    """(id, component, whitened, deviation) of every row and component, numbered from 1.

    ``deviation`` is the row's squared distance from the mean times the squared
    number of rows, for vectors of whole numbers. Repeated rows and ids come out
    as often as they go in. No shuffle.
    """
    schema = "id long, component int, whitened double, deviation long"
    narrow = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    if model is None:
        return narrow.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch.column(1), len(model.centre)):
                ids, values = batch.column(0).slice(done, len(block)), model.project(block)
                done += len(block)
                row, component = np.divmod(np.arange(values.size), max(values.shape[1], 1))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row)), pa.array((component + 1).astype(np.int32)), pa.array(values.ravel()),
                     _deviations(block, model).take(pa.array(row))], ["id", "component", "whitened", "deviation"])

    return narrow.mapInArrow(project, schema).withColumnRenamed("id", id_col)
