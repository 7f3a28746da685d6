"""Whitens embeddings: projects them on the main directions of their spread, each scaled to unit variance.

Components are scaled to whole numbers first, so that sums over any partitioning
are exact.  The covariance counts equal vectors once.  It is summed on the
executors around a whole-number centre near the mean, in which nothing cancels
however far from zero the vectors lie.

The eigenvectors start in single precision.  Each pass of the Ogita-Aishima
iteration then corrects all of them at once by a few matrix products in extended
precision, which doubles the number of right digits.  Directions whose eigenvalues
lie too close together for that are turned within the space that they span, by a
small eigenproblem of their own.

Null vectors, and vectors with null or non-finite components, are left out, as are
directions without spread: one distinct vector gives no rows.  Rows that share a
``vec_id`` are whitened one by one.  Components are held within 8 million, so that
sums fit 64 bits; a ``deviation`` beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadimpact.llm.vectors import usable_vectors, whole_numbers

SCALE = 256.0
LIMIT = 2 ** 31


@dataclass
class Whitening:
    """The spread of a collection of vectors, all of it in units of 1 / SCALE."""

    n: int  # distinct vectors
    sums: np.ndarray  # of each dimension over them, whole numbers
    explained: np.ndarray  # share of the variance along each kept direction, falling
    to_unit: np.ndarray  # one kept direction in each column, over the deviation along it
    identity_error: float  # of the whitened vectors' covariance


def correct(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One Ogita-Aishima pass: better eigenvectors, the values, the gap below which it can't tell two apart, the change."""
    excess = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    turned = (turned + turned.T) / 2
    values = np.diag(turned) / (1 - np.diag(excess))
    gaps = values[None, :] - values[:, None]
    norms = [float(np.linalg.norm(part.astype(float))) for part in (turned - np.diag(values), matrix, excess)]
    doubt = 2 * (norms[0] + norms[1] * norms[2])
    close = np.abs(gaps) <= doubt
    # Half of the excess makes the vectors orthogonal; the rest only turns them, so rounding can't undo that.
    middles = (values[None, :] + values[:, None]) / 2
    change = excess / 2 + np.where(close, 0, (turned + middles * excess) / np.where(close, 1, gaps))
    return vectors + vectors @ change, values, doubt, float(np.abs(change).max())


def clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Positions of values that lie within ``width`` of a neighbour, cluster by cluster."""
    order = np.argsort(-values)
    return [part for part in np.split(order, np.flatnonzero(-np.diff(values[order]) > width) + 1) if len(part) > 1]


def eigenvectors(matrix: np.ndarray, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, right to double precision.

    Up to 512 dimensions the products are in extended precision, beyond in double.
    """
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = (matrix / scale).astype(np.longdouble if len(matrix) <= 512 else np.float64)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(matrix.dtype)
    for _ in range(passes):
        vectors, values, doubt, change = correct(matrix, vectors)
        for part in clusters(values, doubt):
            # Within its own space, shifted to its middle, a cluster's values are far apart again.
            basis = vectors[:, part]
            small = basis.T @ (matrix @ basis - values[part].mean() * basis)
            size = np.abs(small).max()
            if size > 0:
                vectors[:, part] = basis @ np.linalg.eigh(((small + small.T) / size).astype(float))[1]
        if change < 64 * np.finfo(matrix.dtype).eps:
            break
    vectors = vectors / np.sqrt((vectors * vectors).sum(axis=0))
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def packed(vectors: DataFrame, size: int, column: str) -> DataFrame:
    """Each distinct vector of whole numbers once, as bytes: two for each number where all fit, else eight."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                numbers = whole_numbers(batch.column(0), size, SCALE, LIMIT)
                small = np.abs(numbers).max(axis=1) < 2 ** 15
                rows = [row.astype("<i2" if fits else "<i8").tobytes() for row, fits in zip(numbers, small)]
                yield pa.RecordBatch.from_pydict({"x": pa.array(rows, pa.binary())})

    return vectors.select(column).mapInArrow(pack, "x binary").distinct()


def moments(distinct: DataFrame, size: int, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of distinct vectors, and the sums of them and of their products, all around ``centre``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = [np.frombuffer(x, "<i2" if len(x) == 2 * size else "<i8") for x in batch.column(0).to_pylist()]
            if rows:
                rows = np.hstack([np.ones((len(rows), 1)), np.array(rows, np.int64) - centre])
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"row": pa.array(np.arange(size + 1), pa.int32()),
                                          "products": pa.array(list(total), pa.list_(pa.float64()))})

    parts = distinct.mapInArrow(add_up, "row int, products array<double>")
    cells = parts.select("row", F.posexplode("products").alias("column", "product"))
    total = np.zeros((size + 1, size + 1))
    for cell in cells.groupBy("row", "column").agg(F.sum("product").alias("sum")).toLocalIterator():
        total[cell["row"], cell["column"]] = cell["sum"]
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def near_mean(vectors: DataFrame, size: int, column: str) -> np.ndarray:
    """Whole numbers near the mean of all vectors, copies included."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size), 0
        for batch in batches:
            total += whole_numbers(batch.column(0), size, SCALE, LIMIT).sum(axis=0)
            rows += len(batch)
        yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(size), pa.int32()), "total": pa.array(total),
                                          "n": pa.array(np.full(size, rows))})

    parts = vectors.select(column).mapInArrow(add_up, "i int, total double, n long")
    means = parts.groupBy("i").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("i").collect()
    return np.rint([row["mean"] for row in means]).astype(np.int64)


def fit(vectors: DataFrame, size: int, components: int, column: str = "embedding") -> Whitening:
    """Learns up to ``components`` directions from usable vectors of length ``size``."""
    centre = near_mean(vectors, size, column)
    n, sums, products = moments(packed(vectors, size, column), size, centre)
    rest = sums.astype(np.longdouble) / n
    covariance = products.astype(np.longdouble) / n - np.outer(rest, rest)
    values, directions = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = min(components, int((values > size * np.finfo(float).eps * trace).sum()))
    to_unit = directions[:, :kept] / np.sqrt(values[:kept])
    error = np.abs(to_unit.T @ covariance @ to_unit - np.eye(kept)).max(initial=0)
    return Whitening(n, np.rint(sums).astype(np.int64) + n * centre, values[:kept] / (trace or 1), to_unit, float(error))


def whiten(vectors: DataFrame, components: int = 4, column: str = "embedding") -> DataFrame:
    """Each usable vector along the first ``components`` directions.

    Columns: vec_id, component (from 1), n (distinct vectors), deviation (squared
    distance from the mean, times n squared), whitened, explained (the component's
    share of the variance) and identity_error (of the kept components' covariance).
    """
    usable, size = usable_vectors(vectors, column)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    model = fit(usable, size, components, column)
    kept = len(model.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            if not rows or not kept:
                continue
            numbers = whole_numbers(batch.column(1), size, SCALE, LIMIT)
            far = model.n * numbers - model.sums
            fits = (far.astype(float) ** 2).sum(axis=1) < 9.2e18
            whitened = (far / model.n) @ model.to_unit
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(rows), kept))),
                "component": pa.array(np.tile(np.arange(1, kept + 1), rows), pa.int32()),
                "n": pa.array(np.full(rows * kept, model.n)),
                "deviation": pa.array(np.repeat((far * far).sum(axis=1), kept), mask=np.repeat(~fits, kept)),
                "whitened": pa.array(whitened.ravel()),
                "explained": pa.array(np.tile(model.explained, rows)),
                "identity_error": pa.array(np.full(rows * kept, model.identity_error))})

    return usable.select("vec_id", column).mapInArrow(project, schema)
