"""Whitening embeddings: uncorrelated components of variance one, the strongest first.

Entries are read as whole numbers (64 to a unit), so sums over all vectors are
exact and the same in any order. The covariance of a fixed number of
dimensions is all that reaches the driver. There its leading eigenvalues are
found by spectrum slicing: the signs of an LDL^T factorisation of the shifted
covariance count the eigenvalues above the shift. Shifts close in until one
eigenvalue is alone between two of them; Rayleigh quotient iteration then finds
it with its vector, and the two counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIT, SHIFT = 64, 1_000_000
_BLOCK = 4096
_EPS = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` exceed ``shift``: the positive signs of its LDL^T factorisation.

    Pivots are the largest entries left: one on the diagonal, or a pair
    beside it, which always adds one eigenvalue of each sign.
    """
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        size = np.abs(a)
        one = int(size.diagonal().argmax())
        pivot = [one]
        np.fill_diagonal(size, 0)
        pair = np.unravel_index(size.argmax(), a.shape)
        if abs(a[one, one]) < 0.64 * size[pair]:
            pivot = [int(i) for i in pair]
        elif a[one, one] == 0:
            break
        above += 1 if len(pivot) == 2 else int(a[one, one] > 0)
        rest = np.delete(np.arange(len(a)), pivot)
        beside = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - beside @ np.linalg.solve(a[np.ix_(pivot, pivot)], beside.T)
    return above


def _eigenpair(matrix: np.ndarray, low: float, high: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near the middle of ``low`` and ``high`` with its unit vector, at right angles to those ``found``."""

    def step(x: np.ndarray, shift: float) -> np.ndarray:
        try:
            x = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (shift + _EPS * high) * np.eye(len(matrix)), x)
        for _ in range(2):
            x = x - found.T @ (found @ x)
            x = x / np.linalg.norm(x)
        return x

    x = np.random.default_rng(seed).normal(size=len(matrix))
    for _ in range(3):
        x = step(x, (low + high) / 2)
    value = x @ matrix @ x
    for _ in range(10):
        x = step(x, value)
        value, before = x @ matrix @ x, value
        if abs(value - before) <= 4 * _EPS * abs(value):
            break
    return float(value), x


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that rounding cannot tell from 0 are left out.
    """
    top = float(np.abs(matrix).sum(1).max(initial=0)) * (1 + 1e-9)
    zero = top * len(matrix) * _EPS * 4
    if not top > 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    above = {zero: eigenvalues_above(matrix, zero), top: 0}
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(most, above[zero]) + 1):
        while True:
            low = max(s for s, n in above.items() if n >= number)
            high = min(s for s, n in above.items() if n < number and s > low)
            alone = above[low] == number and above[high] == number - 1
            equal = high - low <= 1e-13 * top  # several eigenvalues that rounding cannot tell apart
            if alone or equal:
                value, vector = _eigenpair(matrix, low, high, vectors, number)
                if equal or low <= value <= high:
                    break
            middle = (low + high) / 2
            above[middle] = eigenvalues_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: their sums, and components with their share of all variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def components(self, x: np.ndarray) -> np.ndarray:
        """Vectors x components, for whole-number vectors ``x``."""
        centred = (self.n * x - self.sums) / self.n
        return centred @ self.vectors.T / np.sqrt(self.values)


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    cells = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(UNIT * cells).astype(np.int64).reshape(batch.num_rows, -1) + SHIFT


def usable(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and ``vector`` (doubles) of the rows whose vector has entries and no null or non-finite one."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    rows = rows.select("vec_id", F.col(vector).cast("array<double>").alias("vector"))
    return rows.where((F.size("vector") > 0) & ~F.exists("vector", bad))


def _cells(name: str, sums: np.ndarray) -> pa.RecordBatch:
    flat = sums.ravel()
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", name])


def _summed(rows: DataFrame, sums: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], kind: str) -> np.ndarray:
    """The sum over all tasks of the array that ``sums`` makes of a task's batches."""
    total = rows.mapInArrow(sums, f"cell bigint, part {kind}").groupBy("cell").agg(F.sum("part").alias("part")).toPandas()
    return total.sort_values("cell")["part"].to_numpy()


def fit(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Learn up to ``most`` components from ``vectors`` (see ``usable``), all of one length; None without any."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + np.append(_whole(batch).sum(0), batch.num_rows)
        if not np.isscalar(total):
            yield _cells("part", total)

    found = _summed(vectors, first, "bigint")
    if not len(found):
        return None
    sums, n = found[:-1].astype(np.int64), int(found[-1])
    centre = sums // n

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)), np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, _BLOCK):
                x = _whole(batch.slice(lo, _BLOCK)) - centre
                # Doubles multiply faster, and exactly while all sums stay below 2**53.
                small = np.abs(x).max(initial=0) < 1 << 20
                total += (x.T.astype(float) @ x.astype(float)).astype(np.int64) if small else x.T @ x
        yield _cells("part", total)

    products = _summed(vectors, second, "bigint").reshape(len(centre), -1)
    off = (sums - n * centre).astype(object)
    exact = n * products.astype(object) - np.outer(off, off)
    covariance = (exact / (n * n)).astype(float)
    return Whitening(n, sums, *leading_eigenpairs(covariance, most), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity: the largest difference of an entry."""
    size = len(model.values)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([model.components(_whole(batch)), np.ones(batch.num_rows)])
                total += x.T @ x
        yield _cells("part", total)

    found = _summed(vectors, moments, "double").reshape(size + 1, -1) / model.n
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, vector: str = "embedding", most: int = 32) -> DataFrame:
    """One row per usable vector of ``rows`` (vec_id and ``vector``) and component, numbered from 1.

    Returns vec_id, component, n (vectors learned from), deviation (the
    vector's squared distance from the mean, times n squared; NULL beyond 64
    bits), whitened, explained (the component's share of all variance) and
    identity_error. Vectors of another length than most are left out (of two
    lengths as frequent, the shorter ones). Components without variance are
    left out, so equal vectors alone give no rows. Ids may be null or repeat.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    good = usable(rows, vector)
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    good = good.where(F.size("vector") == (sizes["size"] if sizes else 0))
    model = fit(good, most) if sizes else None
    if model is None or not len(model.values):
        return rows.sparkSession.createDataFrame([], schema)
    size, error = len(model.values), identity_error(good, model)

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(lo, _BLOCK)
                x = _whole(part)
                off = model.n * x - model.sums
                deviation = pa.array((off * off).sum(1), mask=(off.astype(float) ** 2).sum(1) >= 2.0**63)
                each = pa.array(np.repeat(np.arange(len(x)), size))
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), model.n)), deviation.take(each), pa.array(model.components(x).ravel()),
                    pa.array(np.tile(model.values / model.trace, len(x))), pa.array(np.full(len(each), error)),
                ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return good.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").mapInArrow(components, schema)
