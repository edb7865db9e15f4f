"""Whitening embeddings along their principal components, from exact integers.

Vectors are taken in whole steps, so the sums behind their covariance are exact whatever the
order in which tasks add them up. From these follows the characteristic polynomial of the
scatter matrix, also exactly: tasks compute it modulo one prime each, through a Hessenberg
form, and the remainders combine. Its greatest roots are isolated by counting sign
changes, and each component is the null space that is left when its root is taken off the diagonal.

Only sums of the size of one matrix reach the driver, however many vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 256
#: Binary places of roots and components.
PLACES = 64
PRECISION = 192


def whole_steps(column: pa.Array, dims: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and all vectors in whole steps of 1 / ``steps``, short ones filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    matrix = np.zeros((len(column), dims))
    matrix[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    usable = np.isfinite(matrix).all(axis=1) & ~column.is_null().to_numpy(zero_copy_only=False)
    matrix = np.floor(np.where(usable[:, None], matrix, 0) * steps)
    whole = np.clip(matrix, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
    whole[matrix >= 2.0**63] = np.iinfo(np.int64).max
    return usable, whole


def packed_steps(vector: Column, dims: int, steps: int) -> Column:
    """A vector's whole steps in as few bytes as its greatest one allows; null if it isn't usable."""

    @F.arrow_udf("binary")
    def run(vectors: pa.Array) -> pa.Array:
        usable, whole = whole_steps(vectors, dims, steps)
        size = np.select([(whole == whole.astype(t)).all(axis=1) for t in (np.int8, np.int16, np.int32)], [1, 2, 4], 8)
        return pa.array([x.astype(f"i{s}").tobytes() if ok else None for x, s, ok in zip(whole, size, usable, strict=True)], pa.binary())

    return run(vector)


def _matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An exact product of integer matrices, as Python's integers."""
    if len(b) * (int(np.abs(a.astype(object)).max(initial=0)) * int(np.abs(b.astype(object)).max(initial=0))) < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.astype(object) @ b.astype(object)


def sums(dims: int):
    """For mapInArrow: number, sums and products of the vectors of a task, as rows (cell, place, digit) to base 2**32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            rows = [np.frombuffer(x, f"i{len(x) // dims}") for x in batch.column("packed").to_pylist()]
            matrix = np.ones((len(rows), dims + 1), np.int64)
            for i, row in enumerate(rows):
                matrix[i, 1:] = row
            total += _matmul(matrix.T, matrix)
        cells, places, digits = [], [], []
        for cell in np.flatnonzero(np.triu(np.ones_like(total, bool))).tolist():
            value, place = total.flat[cell], 0
            while value or not place:
                digit = value if -(2**31) <= value < 2**31 else value & 0xFFFFFFFF
                cells.append(cell)
                places.append(place)
                digits.append(digit)
                value, place = (value - digit) >> 32, place + 1
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(places, pa.int32()), pa.array(digits, pa.int64())], names=["cell", "place", "digit"])

    return run


def primes(product: int) -> list[int]:
    """The greatest primes below 2**31 whose product exceeds ``product``."""
    small = np.flatnonzero(np.array([n > 1 and all(n % d for d in range(2, math.isqrt(n) + 1)) for n in range(46341)]))
    found, candidate = [], 2**31 - 1
    while product >= 1:
        if (candidate % small).all():
            found.append(candidate)
            product //= candidate
        candidate -= 2
    return found


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The coefficients of a square matrix' characteristic polynomial modulo a prime, constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for j in range(d - 2):
        below = np.flatnonzero(h[j + 1 :, j])
        if not len(below):
            continue
        swap = [j + 1 + below[0], j + 1]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[j + 2 :, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2 :] = (h[j + 2 :] - factors[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2 :] * factors % p).sum(axis=1)) % p
    # The polynomial of the first k rows and columns follows from all the smaller ones.
    polynomials = np.zeros((d + 1, d + 1), np.int64)
    polynomials[0, 0] = 1
    weights = np.zeros(0, np.int64)
    for k in range(d):
        weights = np.append(weights * (h[k, k - 1] if k else 0) % p, 1)
        parts = (weights * h[: k + 1, k] % p)[:, None] * polynomials[: k + 1] % p
        polynomials[k + 1] = (np.roll(polynomials[k], 1) - parts.sum(axis=0)) % p
    return polynomials[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a positive semidefinite integer matrix, constant first."""
    # No coefficient exceeds the product of all (1 + root), which is greatest for equal roots.
    moduli = primes(2 * (2 + int(np.trace(matrix)) // len(matrix)) ** len(matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [(p, characteristic_modulo(matrix, p)) for p in (moduli[i] for i in batch.column("id").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rest], pa.int64()), pa.array([r.tolist() for _, r in rest], pa.list_(pa.int64()))], names=["p", "rest"])

    value, modulus = np.zeros(len(matrix) + 1, object), 1
    for p, rest in spark.range(len(moduli)).mapInArrow(run, "p long, rest array<long>").collect():
        value = value + modulus * ((np.array(rest, object) - value) * pow(modulus, -1, p) % p)
        modulus *= p
    return [x - modulus if 2 * x > modulus else x for x in value.tolist()]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with real roots only lie above ``x``: the sign changes after moving it there."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += moved[i - 1] * x
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def greatest_roots(polynomial: list[int], upto: int, count: int) -> list[int]:
    """The ``count`` greatest roots, none above ``upto``, in steps of 2**-PLACES and rounded up."""
    degree = len(polynomial) - 1
    fine = [c << PLACES * (degree - i) for i, c in enumerate(polynomial)]
    found = []
    for k in range(1, count + 1):
        low, high = -1, (found[-1] if found else upto << PLACES)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(fine, middle) >= k else (low, middle)
        found.append(high)
    return found


def solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves a linear system in fixed-point numbers of PRECISION binary places; a vanishing pivot counts as the least step."""
    rows = np.column_stack([matrix, right])
    for j in range(len(rows)):
        pivot = j + int(np.argmax(np.abs(rows[j:, j])))
        rows[[j, pivot]] = rows[[pivot, j]]
        rows[j, j] = rows[j, j] or 1
        factors = (rows[j + 1 :, j] << PRECISION) // rows[j, j]
        rows[j + 1 :] -= factors[:, None] * rows[j] >> PRECISION
    answer = np.zeros(len(rows), object)
    for j in range(len(rows) - 1, -1, -1):
        answer[j] = ((rows[j, -1] << PRECISION) - rows[j, j + 1 : -1] @ answer[j + 1 :]) // rows[j, j]
    return answer


def null_vectors(matrix: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root, at right angles to the earlier ones, as columns of fixed-point numbers."""
    found = []
    for number, root in enumerate(roots):
        nearly_singular = (matrix << PLACES) - np.diag([root] * len(matrix))
        vector = np.array([(i * 7919 + number * 104729) % 1009 + 1 for i in range(len(matrix))], object) << PRECISION
        for _ in range(3):
            vector = solve(nearly_singular, vector)
            for other in found:
                vector = vector - (other * ((vector @ other) >> PRECISION) >> PRECISION)
            vector = (vector << PRECISION) // math.isqrt(vector @ vector)
        found.append(vector)
    return np.array(found, object).reshape(len(roots), len(matrix)).T


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: ``n`` and ``sums`` of the vectors learned from, components as columns, roots of their scatter."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    scales: np.ndarray
    explained: list[float]
    identity_error: float


def fit(vectors: DataFrame, vector: str, dims: int, count: int, steps: int = STEPS) -> Whitening:
    """Learns the ``count`` strongest components from all different vectors; fewer if the others have no variance."""
    distinct = vectors.select(packed_steps(F.col(vector), dims, steps).alias("packed")).where("packed IS NOT NULL").distinct()
    digits = distinct.mapInArrow(sums(dims), "cell int, place int, digit long").groupBy("cell", "place").agg(F.sum("digit").alias("digit"))
    total = np.zeros((dims + 1) ** 2, object)
    for cell, place, digit in digits.collect():
        total[cell] += digit << 32 * place
    total = total.reshape(dims + 1, dims + 1)
    n, first = total[0, 0], total[0, 1:]
    products = np.triu(total[1:, 1:]) + np.triu(total[1:, 1:], 1).T
    # n * n times the covariance
    scatter = n * products - np.outer(first, first)
    trace = int(np.trace(scatter))
    roots = []
    if trace:
        roots = [r for r in greatest_roots(characteristic_polynomial(vectors.sparkSession, scatter), trace, min(count, dims)) if r > 0]
    components = null_vectors(scatter, roots)
    scales = np.array([math.sqrt(r / 2**PLACES) for r in roots])
    exact = np.array([[float(x / 2**PRECISION) for x in row] for row in components]).reshape(dims, len(roots))
    rounded = np.array([[int(x * 2**80) for x in row] for row in exact.tolist()], object).reshape(dims, len(roots))
    covariance = np.array((rounded.T @ scatter @ rounded) / 2**160, float).reshape(len(roots), len(roots)) / np.outer(scales, scales)
    error = float(np.abs(covariance - np.eye(len(roots))).max(initial=0))
    return Whitening(n, first, exact, scales, [r / 2**PLACES / trace for r in roots], error)


def whitened(vector: Column, model: Whitening, dims: int, steps: int) -> Column:
    """The exact squared distance from the mean, times n * n (null beyond the range of a long), and the whitened values."""

    @F.arrow_udf("deviation long, whitened array<double>")
    def run(vectors: pa.Array) -> pa.Array:
        usable, whole = whole_steps(vectors, dims, steps)
        reach = model.n * int(np.abs(whole.astype(object)).max(initial=0)) + max(map(abs, model.sums), default=0)
        kind = np.int64 if reach * reach * dims < 2**63 else object
        centred = whole.astype(kind) * model.n - model.sums.astype(kind)
        deviations = [x if x < 2**63 else None for x in (centred * centred).sum(axis=1).tolist()]
        values = centred.astype(float) @ model.components / model.scales
        return pa.StructArray.from_arrays([pa.array(deviations, pa.int64()), pa.array(values.tolist(), pa.list_(pa.float64()))],
                                          ["deviation", "whitened"], mask=pa.array(~usable))

    return run(vector)


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", count: int = 4, steps: int = STEPS) -> DataFrame:
    """The whitened values of every vector along the ``count`` strongest components, a row for each.

    Returns ``id``, ``component`` (from 1, strongest first), ``n`` (different vectors), ``deviation``
    (squared distance from the mean in steps, times n * n), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the whitened values' covariance is from the identity at most).

    Vectors that are null or hold a null or non-finite component take no part; missing
    trailing components count as 0. Repeated vectors are learned from once and all
    returned, as are repeated keys. Components without variance are left out, so that a
    table of equal vectors, or an empty one, gives no rows. Other columns are ignored.
    """
    dims = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    if dims < 1:
        return vectors.sparkSession.createDataFrame([], "id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    model = fit(vectors, vector, dims, count, steps)
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    rows = vectors.select(F.col(key).alias("id"), whitened(F.col(vector), model, dims, steps).alias("w")).where("w IS NOT NULL")
    return rows.select("id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened")).select(
        "id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
