"""Whitening of embeddings: their strongest components, each scaled to variance one.

Sums and covariances are gathered by Spark. Their eigenvectors come from spectral divide and conquer:
the polar factor of the covariance, shifted by a value inside its spectrum, is a matrix sign function. It gives the
projector onto all components above the shift. Each side is split again until single components are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

_SLOTS = 32
_BLOCK_ROWS = 4096


class Moments(NamedTuple):
    """Number of vectors, sum and covariance."""

    n: int
    total: np.ndarray
    covariance: np.ndarray


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps in their QR form (QDWH)."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = np.finfo(float).eps  # the smallest singular value that the weights allow for
    for _ in range(12):
        root = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        done = np.linalg.norm(new - x) <= 1e-14 * size
        x = new
        if done:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if all eigenvalues are equal."""
    size, scale = len(matrix), np.linalg.norm(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * np.finfo(float).eps * scale:
        return None
    best, least = None, np.inf
    start = np.random.default_rng(3).standard_normal((size, size))
    # The mean lies inside the spectrum. If an eigenvalue is too close to it for a clean cut, a shift beside it serves better.
    for step in (0, 0.05, -0.05, 0.15, -0.15, 0.4, -0.4):
        sign = polar_factor(matrix - (middle + step * spread) * np.eye(size))
        above = round((np.trace(sign) + size) / 2)
        if not 0 < above < size:
            continue
        projector = (sign + np.eye(size)) / 2
        upper, _ = np.linalg.qr(projector @ start[:, :above])
        basis, _ = np.linalg.qr(projector @ upper, mode="complete")
        upper, lower = basis[:, :above], basis[:, above:]
        mixed = np.linalg.norm(upper.T @ matrix @ lower) / scale
        if mixed < least:
            best, least = (upper, lower), mixed
        if least <= 4 * np.finfo(float).eps * np.sqrt(size):
            break
    return best


def components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    if k == 0 or len(matrix) == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    parts = _split(matrix) if len(matrix) > 1 else None
    if parts is None:
        return np.diag(matrix)[:k], np.eye(len(matrix))[:, :k]
    values, vectors = [], []
    for basis in parts:
        inner = basis.T @ matrix @ basis
        found, inside = components((inner + inner.T) / 2, min(k - sum(map(len, values)), len(inner)))
        values.append(found)
        vectors.append(basis @ inside)
    return np.concatenate(values), np.hstack(vectors)


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``measure`` over all blocks of vectors, the rows of its argument; None without vectors.

    Each partition gives one array. A few tasks add those, so that the driver gets few arrays at any size.
    """

    def adding(measure: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            added = None
            for batch in batches:
                for low in range(0, batch.num_rows, _BLOCK_ROWS):
                    part = measure(_matrix(batch.column(0).slice(low, _BLOCK_ROWS)))
                    added = part if added is None else added + part
            if added is not None:
                yield pa.RecordBatch.from_arrays([pa.array([added])], ["part"])

        return add

    parts = vectors.mapInArrow(adding(measure), f"part array<{kind}>")
    few = parts.repartition(_SLOTS).mapInArrow(adding(lambda arrays: arrays.sum(0)), f"part array<{kind}>").toArrow().column(0)
    return _matrix(few.combine_chunks()).sum(0) if len(few) else None


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def moments(vectors: DataFrame) -> Moments | None:
    """Number, sum and covariance (with the number as divisor) of a column of equally long vectors; None without vectors.

    Values are centred before they are multiplied. The sums of whole numbers are exact.
    """
    n, whole = vectors.count(), "bigint" in vectors.dtypes[0][1]
    total = _added(vectors, lambda block: block.sum(0), "long" if whole else "double")
    if total is None:
        return None
    products = _added(vectors, lambda block: (centred := (n * block - total) / n).T.dot(centred).ravel(), "double")
    return Moments(n, total, products.reshape(len(total), -1) / n)


def whiten(vectors: DataFrame, *, k: int = 8) -> DataFrame:
    """Project ``vector`` (whole numbers) on its ``k`` strongest components, each scaled to variance one.

    Returns for every row and component: the other columns of ``vectors``, ``component`` (from 1, by falling
    variance), ``n`` (number of vectors), ``deviation`` (squared distance from the mean, times n squared; null if
    that is beyond a long), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, by how much the covariance of all whitened values is off the identity matrix at most.

    Rows whose vector is null or has another length than most are left out, and so are components without any variance.
    """
    others = [column for column in vectors.columns if column != "vector"]
    schema = "struct<component: int, n: bigint, deviation: bigint, whitened: double, explained: double, identity_error: double>"
    vectors = vectors.where("size(vector) > 0")
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors = saved(vectors.where(F.size("vector") == (length[0] if length else 0)), "vectors")
    fitted = moments(vectors.select("vector"))
    if fitted is None:
        return vectors.select(*others, F.lit(None).cast(schema).alias("row")).select(*others, "row.*")
    n, total = fitted.n, fitted.total
    values, axes = components(fitted.covariance, min(k, len(total)))
    varies = values > values.max() * len(total) * np.finfo(float).eps
    values, axes = values[varies], axes[:, varies]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _matrix(batch.column("vector")) - total
            exact = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            rows = [pa.array((apart**2).sum(1), mask=~exact), pa.array(list(apart / n @ (axes / np.sqrt(values))), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *rows], [*others, "deviation", "whitened"])

    kept = vectors.select(others).schema.simpleString()[7:-1]
    projected = saved(vectors.mapInArrow(project, f"{kept}{',' * bool(kept)} deviation long, whitened array<double>"), "whitened")
    error = np.abs(moments(projected.select("whitened")).covariance - np.eye(len(values))).max() if len(values) else 0.0
    explained = F.lit((values / np.trace(fitted.covariance)).tolist()).cast("array<double>")
    return projected.select(*others, "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        *others,
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
