"""Whiten vectors: turn them into uncorrelated components of variance 1.

The components are the main eigenvectors of the covariance, found by the Jacobi-Davidson
method. The covariance itself is never built: Spark only multiplies it with a few vectors at
a time, centring each row first, and returns one small block of sums. The eigenvectors of
the covariance within the subspace searched so far are the current guesses. For each that
isn't exact yet, a correction is found by solving an equation projected onto what the guess
and the finished ones leave open, with a few steps of MINRES; all corrections share their
products. A finished eigenvector is locked. The search ends when every residual is as small
as double precision allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 4096            # vectors in a block, at most
INNER_STEPS = 6        # of MINRES for each correction
GUESSES = 4            # the subspace holds up to this many directions for each component
EXACT = 2e-14          # residual that counts as double precision, as a share of the largest eigenvalue
MOST_SEARCHES = 200

Product = Callable[[np.ndarray], np.ndarray]


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` without those whose ``vector`` is null or holds a null, NaN or infinite entry."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return rows.where(F.col(vector).isNotNull() & ~bad)


def _matrix(column: pa.Array) -> np.ndarray:
    n = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1) if n else np.zeros((0, 0), np.int64)


def _blocks(vectors: DataFrame) -> DataFrame:
    """The vectors as blocks of 64-bit integers, so that each pass over them is one matrix product a block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield pa.record_batch({"block": pa.array([_matrix(batch.column(0)[at:at + ROWS]).astype("<i8").tobytes()], pa.binary())})

    return vectors.mapInArrow(pack, "block binary")


def _sum_over(blocks: DataFrame, tasks: int, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(block)`` over all blocks. Each of the ``tasks`` adds up its own, and a few further ones the sums of those."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(part(np.frombuffer(b, "<i8").reshape(-1, dims)) for batch in batches for b in batch.column(0).to_pylist())

    def add(parts) -> Iterator[pa.RecordBatch]:
        total = None
        for p in parts:
            total = p if total is None else total + p
        if total is not None:
            yield pa.record_batch({"shape": pa.array([list(total.shape)]), "type": pa.array([total.dtype.str]), "sum": pa.array([total.tobytes()], pa.binary())})

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add(_array(r) for batch in batches for r in batch.to_pylist())

    sums = blocks.mapInArrow(first, "shape array<bigint>, type string, sum binary")
    if tasks > 1:
        sums = sums.repartition(int(np.ceil(np.sqrt(tasks)))).mapInArrow(again, "shape array<bigint>, type string, sum binary")
    return sum(_array(r.asDict()) for r in sums.collect())


def _array(row: dict) -> np.ndarray:
    return np.frombuffer(bytes(row["sum"]), row["type"]).reshape(row["shape"])


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; exact until the one division, however far the mean is from zero."""
    return (n * x - sums) / n


def _minres(product: Product, shift: np.ndarray, right: np.ndarray, project: Callable[[np.ndarray], np.ndarray], steps: int) -> np.ndarray:
    """Solve ``(P A P - shift P) x = right`` for each column at once, by ``steps`` steps of MINRES from zero.

    ``right`` lies in the range of the projection P, and so do the solutions.
    """
    x, size = np.zeros_like(right), np.linalg.norm(right, axis=0)
    size = np.where(size > 0, size, 1)
    basis, last = right / size, np.zeros_like(right)
    rest, beta = size.copy(), np.zeros_like(size)
    way, way_before = np.zeros_like(right), np.zeros_like(right)
    cos, sin = np.ones_like(size), np.zeros_like(size)
    cos_before, sin_before = np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        grown = project(product(basis)) - shift * basis - beta * last
        alpha = np.sum(basis * grown, axis=0)
        grown -= alpha * basis
        following = np.linalg.norm(grown, axis=0)
        # Turn the new column of the tridiagonal matrix by the last two rotations, then by a new one.
        far, near = sin_before * beta, cos_before * beta
        middle, here = cos * near + sin * alpha, cos * alpha - sin * near
        length = np.hypot(here, following)
        length = np.where(length > 0, length, 1)
        cos_before, sin_before = cos, sin
        cos, sin = here / length, following / length
        way_before, way = way, (basis - middle * way - far * way_before) / length
        x = x + way * (cos * rest)
        rest = -sin * rest
        last, basis, beta = basis, grown / np.where(following > 0, following, 1), following
        if np.all(following <= 1e-15 * size):
            break
    return x


def _against(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``x`` with what lies along ``basis`` taken out; twice, against rounding."""
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def main_eigenvectors(product: Product, dims: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their eigenvectors as columns.

    ``product`` multiplies the matrix with a block of columns.
    """
    k = min(k, dims)
    r = np.random.default_rng(1)
    basis = np.linalg.qr(r.standard_normal((dims, min(dims, 2 * k))))[0]
    image = product(basis)
    best, since = np.inf, 0
    locked = np.zeros((dims, 0))
    for _ in range(MOST_SEARCHES):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        guess, moved = basis @ turn[:, :k], image @ turn[:, :k]
        gap = moved - guess * values[:k]
        error = np.linalg.norm(gap, axis=0)
        scale = max(abs(values[0]), np.finfo(float).tiny)
        exact = error <= EXACT * scale
        since, best = (0, error.max()) if error.max() < best / 2 else (since + 1, best)
        if exact.all() or basis.shape[1] == dims or since > 3 and best <= 1e3 * EXACT * scale:
            return values[:k], guess
        locked = guess[:, exact]  # the equations of the others leave these out
        open_ = ~exact

        def project(x: np.ndarray) -> np.ndarray:
            x = _against(x, locked)
            for _ in range(2):
                x = x - guess[:, open_] * np.sum(guess[:, open_] * x, axis=0)
            return x

        more = _minres(product, values[:k][open_], project(-gap[:, open_]), project, INNER_STEPS)
        if basis.shape[1] + more.shape[1] > GUESSES * k and basis.shape[1] > 2 * k:
            basis, image = basis @ turn[:, :2 * k], image @ turn[:, :2 * k]
        more = _against(more / np.maximum(np.linalg.norm(more, axis=0), np.finfo(float).tiny), basis)
        left, size, _ = np.linalg.svd(more, full_matrices=False)
        new = left[:, size > 1e-10 * max(size[0], 1e-300)][:, :dims - basis.shape[1]]
        if not new.shape[1]:
            new = r.standard_normal((dims, 1))
        new = np.linalg.qr(_against(new, basis))[0]
        basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])
    raise ArithmeticError(f"no exact eigenvectors after {MOST_SEARCHES} searches")


def whitened(rows: DataFrame, components: int = 16) -> DataFrame:
    """Whiten ``rows`` (``vec_id`` and ``vector``, an array of bigint), and measure how well it went.

    The covariance is that of the distinct vectors, so copies don't weigh more. Integers (fixed-point
    numbers) keep counts and sums exact. Returns for each row and component: ``vec_id``, ``component``
    (from 1, by falling eigenvalue), ``n`` (distinct vectors), ``deviation`` (decimal: squared distance from
    the mean, times n squared, exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of the whitened distinct vectors and the
    identity matrix).

    Rows whose vector is null or holds a null are left out, as are those that haven't the most frequent
    length. Repeated rows are all returned. Components without variance are left out: a table with less
    than two different vectors gives no rows. Other columns are not looked at.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", lambda c: c.isNull()) & (F.size("vector") > 0))
    schema = ("vec_id bigint, component int, n bigint, squares bigint, across bigint, whitened double, explained double, "
              "identity_error double")
    lengths = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).head()
    dims = lengths["d"] if lengths else 1
    rows = rows.where(F.size("vector") == dims)
    blocks = _blocks(rows.select("vector").distinct()).persist()
    try:
        found = _fit(blocks, dims, components) if lengths else None
    finally:
        blocks.unpersist()
    if found is None:
        return spark.createDataFrame([], schema).select(
            "vec_id", "component", "n", F.col("squares").cast("decimal(38,0)").alias("deviation"), "whitened", "explained", "identity_error")
    n, sums, turn, explained, error = found
    middle = np.array([round(int(s) / n) for s in sums])  # near the mean, so that the products below stay small
    rest = sums - n * middle
    k = turn.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                x = _matrix(part.column(1))
                near = x - middle
                yield pa.record_batch({
                    "vec_id": part.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(x) * k, n)),
                    "squares": pa.array(np.repeat((near * near).sum(axis=1), k)),
                    "across": pa.array(np.repeat(near @ rest, k)),
                    "whitened": pa.array((_centred(x, n, sums) @ turn).ravel()),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(x) * k, error))})

    whole, squares = F.lit(Decimal(sum(int(v) ** 2 for v in rest))), F.col("squares").cast("decimal(38,0)")
    deviation = ((squares * n - F.col("across") * 2) * n + whole).cast("decimal(38,0)")
    return rows.mapInArrow(project, schema).select(
        "vec_id", "component", "n", deviation.alias("deviation"), "whitened", "explained", "identity_error")


def _fit(blocks: DataFrame, dims: int, components: int):
    """``n``, the sums, the projection that whitens, each component's share, and the error."""
    tasks = blocks.rdd.getNumPartitions()
    first = _sum_over(blocks, tasks, dims, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(first[-1]), first[:-1]

    def product(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = _centred(x, n, sums)
            return x.T @ (x @ q)
        return _sum_over(blocks, tasks, dims, part) / n

    total = float(_sum_over(blocks, tasks, dims, lambda x: np.array([(_centred(x, n, sums) ** 2).sum()]))[0]) / n
    if total == 0:
        return None
    values, vectors = main_eigenvectors(product, dims, components)
    there = values > 1e-12 * values[0]
    turn = vectors[:, there] / np.sqrt(values[there])

    def moments(x: np.ndarray) -> np.ndarray:
        z = _centred(x, n, sums) @ turn
        return np.vstack([z.T @ z, z.sum(axis=0)])

    made = _sum_over(blocks, tasks, dims, moments) / n
    covariance = made[:-1] - np.outer(made[-1], made[-1])
    return n, sums, turn, values[there] / total, float(np.abs(covariance - np.eye(len(covariance))).max())
