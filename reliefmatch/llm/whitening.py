"""Whitening of embeddings: coordinates along the principal axes, each with variance 1.

Sums and products are added up over the whole table in tasks; only matrices as
wide as the vectors reach the driver. There the covariance is decomposed with
mixed precision: eigenvectors in single precision are the start, and
matrix-multiplication steps after Ogita and Aishima correct them in double precision.
Eigenvalues too close together for such a step are told apart by a small problem
of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 64        # an entry c counts as the whole number floor(64 c)
MERGE_TASKS = 16  # tasks that add up the sums of all others
COORDINATES = T.StructType([
    T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
    T.StructField("whitened", T.DoubleType()), T.StructField("explained", T.DoubleType()),
    T.StructField("identity_error", T.DoubleType())])


def _whole_numbers(vectors: pa.Array, dims: int) -> np.ndarray:
    """The entries as whole numbers, in the float type that matrix products are fast in."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims) * SCALE)


def _total(vectors: DataFrame, dims: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` (a flat array per batch of vectors) over all rows.

    Every task adds up its own rows, a few tasks add up these sums, and the
    driver adds up theirs.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_whole_numbers(b.column("vector"), dims)) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"total": [total]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.asarray(row) for b in batches for row in b.column("total").to_pylist())
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"total": [total]})

    schema = "total array<double>"
    sums = vectors.select("vector").mapInArrow(add, schema).repartition(MERGE_TASKS).mapInArrow(merge, schema)
    return sum(np.asarray(row) for row in sums.toArrow().column("total").to_pylist())


def refined_eigenvectors(a: np.ndarray, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(a).max() or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)[:, ::-1]
    identity, tiny = np.eye(len(a)), np.finfo(np.float64).eps
    for _ in range(steps):
        r = identity - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = np.linalg.norm(s - np.diag(values))
        # Dividing by smaller gaps than this would let rounding errors grow.
        near = max(2 * (off + np.linalg.norm(a) * np.linalg.norm(r)), np.sqrt(tiny))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > near
        correction = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ correction
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        # Runs of eigenvalues that the step could not tell apart are solved among themselves.
        edges = np.flatnonzero(np.concatenate([[True], values[:-1] - values[1:] > near, [True]]))
        for begin, end in zip(edges, edges[1:]):
            if end - begin > 1:
                block, _ = np.linalg.qr(x[:, begin:end])
                centre = values[begin:end].mean()
                inner = np.linalg.eigh(block.T @ (a @ block - centre * block))[1]
                x[:, begin:end] = block @ inner[:, ::-1]
        if np.abs(correction).max() < 8 * tiny * len(a):
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order] / np.linalg.norm(x[:, order], axis=0)


def _squares(y: np.ndarray, n: int, rest: np.ndarray) -> list[int | None]:
    """Exact sums of ``(n y - rest)^2`` per row; null beyond the range of a long."""
    largest = n * float(np.abs(y).max(initial=0)) + float(np.abs(rest).max(initial=0))
    if largest * largest * y.shape[1] < 2 ** 62:
        return ((n * y.astype(np.int64) - rest) ** 2).sum(axis=1).tolist()
    sums = (sum((n * int(v) - int(r)) ** 2 for v, r in zip(row, rest)) for row in y)
    return [total if total < 2 ** 63 else None for total in sums]


def whiten(embeddings: DataFrame, components: int = 32, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector: a row per vector and component.

    Entries ``c`` count as the whole numbers ``x = floor(64 c)``; adding any
    constant to them would change no result. The covariance of all rows (divisor ``n``, their number) gives the
    components, numbered from 1 by falling variance. ``whitened`` is the centred
    vector along the component over its standard deviation, ``explained`` the
    component's share of the whole variance, ``deviation`` the exact sum of
    ``(n x - S)^2`` over the dimensions with their sums ``S`` (null beyond the range of a long).
    ``identity_error`` is measured on the result: how far the covariance of the
    whitened coordinates is from the identity, at most.

    Rows whose vector is null or has null or non-finite entries are left out, as
    are components without variance; so equal vectors alone, or an empty table,
    give no rows. Repeated rows each count. Vectors of different lengths cannot
    share a covariance: each length is whitened for itself. Other columns are ignored.
    """
    finite = F.forall(F.col("vector"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    valid = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("vector").isNotNull() & finite)
    lengths = sorted(row["dims"] for row in valid.select(F.size("vector").alias("dims")).distinct().collect())
    schema = T.StructType([T.StructField(id_col, embeddings.schema[id_col].dataType), *COORDINATES.fields])
    parts = [_whiten_length(valid.filter(F.size("vector") == dims), dims, components, schema) for dims in lengths if dims]
    result = embeddings.sparkSession.createDataFrame([], schema)
    for part in parts:
        result = result.unionByName(part)
    return result


def _whiten_length(vectors: DataFrame, dims: int, components: int, schema: T.StructType) -> DataFrame:
    sums = _total(vectors, dims, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(sums[-1]), sums[:-1]
    middle = np.rint(sums / n)   # whole numbers next to the means, so that differences stay exact
    rest = sums - n * middle
    mean = rest / n              # what is left of the means after that
    products = _total(vectors, dims, lambda x: ((x - middle).T @ (x - middle)).ravel()).reshape(dims, dims)
    covariance = products / n - np.outer(mean, mean)
    values, axes = refined_eigenvectors((covariance + covariance.T) / 2)
    count = int((values[:components] > dims * np.finfo(np.float64).eps * max(values[0], 0)).sum())
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes[:, :count] / np.sqrt(values[:count])
    explained = values[:count] / np.trace(covariance)

    def coordinates(x: np.ndarray) -> np.ndarray:
        return (x - middle - mean) @ scaled

    spread = _total(vectors, dims, lambda x: (coordinates(x).T @ coordinates(x)).ravel()).reshape(count, count) / n
    error = float(np.abs(spread - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _whole_numbers(batch.column("vector"), dims)
                rows = np.repeat(np.arange(len(x)), count)
                deviation = pa.array(_squares(x - middle, n, rest.astype(np.int64)), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)), pa.array(coordinates(x).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))], schema.names)

    return vectors.mapInArrow(project, schema)
