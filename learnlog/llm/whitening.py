"""Whitening of embeddings, fitted on an exact covariance from bit-sliced vectors.

Vectors are rounded down to whole multiples of ``1 / scale``, and the fit counts
each distinct rounded vector once. Each task shifts its vectors' entries to start
at 0 and slices them into bit planes: one bit per vector, packed into 64-bit words
along the vectors. The sum of products of two dimensions is then the number of
common bits of each pair of their planes, weighted by the planes' powers of two.
These sums are whole numbers; they are brought together, centred as whole numbers
and only then turned into a covariance matrix, whose eigenvectors and eigenvalues
whiten every vector. No rounding depends on how the rows were spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.llm.tables import stored

# Entries of this size or more count as not finite; smaller ones keep all sums within 38 digits.
LARGEST = 2.0 ** 36
# Vectors sliced at a time, a multiple of 64.
SLICED = 1 << 15


def usable(vector: str, scale: int) -> tuple[Column, Column]:
    """Whether a vector can be rounded, and the rounded vector."""
    whole = F.transform(F.col(vector), lambda c: F.floor(c.cast("double") * scale))
    fits = F.forall(F.col(vector), lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce(fits, F.lit(False)) & (F.size(vector) > 0), whole


def bit_planes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes of the non-negative columns of ``x``: packed bits, dimension and power of two of each."""
    bits = [int(high).bit_length() for high in x.max(0)]
    dims = np.repeat(np.arange(x.shape[1]), bits)
    powers = np.concatenate([np.arange(b) for b in bits]).astype(np.int64)
    planes, columns = np.zeros((len(dims), -(-len(x) // 64) * 8), np.uint8), np.ascontiguousarray(x.T)
    for k in range(len(dims)):
        packed = np.packbits((columns[dims[k]] >> powers[k]).astype(np.uint8) & 1)
        planes[k, :len(packed)] = packed
    return planes.view(np.uint64), dims, powers


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of each pair of columns of at most :data:`SLICED` rows, as Python integers."""
    low = x.min(0)
    planes, dims, powers = bit_planes(x - low)
    shifted = np.zeros((x.shape[1], x.shape[1]), object)
    used, first = np.unique(dims, return_index=True)
    for d, at, end in zip(range(len(used)), first, np.append(first, len(dims))[1:], strict=True):
        for k in range(at, end):
            common = np.bitwise_count(planes[at:] & planes[k]).sum(1, dtype=np.int64)
            weighted = np.add.reduceat(common << powers[at:], first[d:] - at)
            shifted[used[d], used[d:]] += weighted.astype(object) * (1 << int(powers[k]))
    shifted += np.triu(shifted, 1).T
    low, sums = low.astype(object), (x - low).sum(0).astype(object)
    return shifted + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


@dataclass
class Whitening:
    """A fitted transform: ``axes`` has one column per component, divided by its deviation."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of rounded vectors, one column per component."""
        n = max(1, self.n)
        whole = np.array([s // n for s in self.sums], np.int64)
        rest = np.array([s % n / n for s in self.sums])
        return (x - whole - rest) @ self.axes


def fit_whitening(distinct: DataFrame, components: int = 4) -> Whitening:
    """Fit on ``distinct (x array<long>)``, rounded vectors of one length.

    Only directions in which the vectors differ become components, so there can
    be fewer than ``components``.
    """
    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, None, None
        for x in matrices(batches, SLICED):
            here = cross_products(x), x.sum(0).astype(object)
            products, sums = here if sums is None else (products + here[0], sums + here[1])
            n += len(x)
        if n:
            rows = [np.append(row, [total, n]) for row, total in zip(products, sums, strict=True)]
            places = [(i, j, Decimal(int(v))) for i, row in enumerate(rows) for j, v in enumerate(row) if j >= i]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in places], kind) for k, kind in enumerate([pa.int32(), pa.int32(), pa.decimal128(38, 0)])],
                                             names=["i", "j", "total"])

    # One row per pair of dimensions, whatever the number of vectors.
    totals = distinct.mapInArrow(sliced, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()
    dim = max((r.i + 1 for r in totals), default=0)
    if not dim:
        return Whitening(0, [], np.zeros((0, 0)), [])
    table = np.zeros((dim, dim + 2), object)
    for r in totals:
        table[r.i, r.j] = int(r.total)
        if r.j < dim:
            table[r.j, r.i] = int(r.total)
    n, sums = table[0, dim + 1], table[:, dim]
    centred = n * table[:, :dim] - np.outer(sums, sums)
    variance = np.array([[v / (n * n) for v in row] for row in centred], np.float64)
    values, vectors = np.linalg.eigh(variance)
    values, vectors = values[::-1], vectors[:, ::-1]
    used = min(components, int((values > values[0] * dim * 1e-15).sum())) if values[0] > 0 else 0
    vectors = vectors[:, :used] * np.sign(vectors[np.abs(vectors[:, :used]).argmax(0), np.arange(used)])
    trace = sum(int(centred[i, i]) for i in range(dim)) / (n * n)
    return Whitening(n, [int(s) for s in sums], vectors / np.sqrt(values[:used]), [float(v) / trace for v in values[:used]])


def matrices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[np.ndarray]:
    """The vectors of the first column, up to ``most`` rows at a time."""
    held, n = [], 0
    for batch in batches:
        column = batch.column(0)
        if len(column):
            held.append(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))
            n += len(column)
        if n >= most:
            x = np.concatenate(held)
            for at in range(0, n - n % most, most):
                yield x[at:at + most]
            held, n = [x[n - n % most:]], n % most
    if n:
        yield np.concatenate(held)


def squared_distances(x: np.ndarray, fit: Whitening) -> pa.Array:
    """Per vector, the sum over dimensions of ``(n * x - sum) ** 2``, exact."""
    sums = np.array(fit.sums, object)
    reach = float(fit.n) * float(np.abs(x).max(initial=0)) + float(max(map(abs, fit.sums), default=0))
    if reach * reach * x.shape[1] < 2.0 ** 62:
        return pa.array((((x * fit.n) - sums.astype(np.int64)) ** 2).sum(1)).cast(pa.decimal128(38, 0))
    totals = ((x.astype(object) * fit.n - sums) ** 2).sum(1)
    return pa.array([Decimal(int(t)) if t < 10 ** 38 else None for t in totals], pa.decimal128(38, 0))


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """``vec, component, n, deviation, whitened, explained, identity_error`` for each vector and component.

    ``n`` is the number of distinct rounded vectors, ``deviation`` a vector's
    exact squared distance from their mean times ``n`` squared (null beyond 38
    digits), ``whitened`` its value on the component, and ``explained`` the
    component's share of the variance. ``identity_error`` is how far the
    covariance of the whitened distinct vectors is from the identity matrix.

    Vectors that are null or empty, or hold entries that are null, not finite or
    2**36 or more in size, give no rows; neither do those of another length than
    most vectors have (of equally frequent lengths, the smallest counts).
    Repeated rows give rows each. If all vectors are equal, there are no components and no rows.
    """
    fits, whole = usable(vector_col, scale)
    size = vectors.where(fits).groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = vectors.where(fits & (F.size(vector_col) == (size["size"] if size else 0))).select(whole.alias("x"), F.col(id_col).alias("vec"))
    kind = rows.schema["vec"].dataType.simpleString()
    schema = f"vec {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double"
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, components)
    used = len(fit.explained)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in matrices(batches, SLICED):
            yield pa.RecordBatch.from_arrays([pa.array(w) for w in fit.apply(x).T], names=[f"w{k}" for k in range(used)])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in matrices(iter([batch]), max(1, len(batch))):
                row = np.repeat(np.arange(len(x)), used)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(row)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), fit.n)),
                     squared_distances(x, fit).take(pa.array(row)), pa.array(fit.apply(x).ravel()), pa.array(np.tile(fit.explained, len(x)))],
                    names=["vec", "component", "n", "deviation", "whitened", "explained"])

    error = 0.0
    if used:
        pairs = [(i, j) for i in range(used) for j in range(i + 1)]
        found = distinct.mapInArrow(values, ", ".join(f"w{k} double" for k in range(used))).agg(*[F.covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
        error = max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))
    return rows.where(F.lit(used > 0)).mapInArrow(whiten, schema).withColumn("identity_error", F.lit(float(error)))
