"""Whitening of embeddings from exact cross-products, counted on bit planes.

Entries become whole numbers.  Each dimension is shifted to start at 0, and each bit
of it is packed across rows into 64-bit words.  The ones that two planes share, times
the value of both bits, add up to the cross-product of two dimensions without any
rounding, whatever the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeledger.session import shared_root

SCALE = 256
PRODUCTS = "dims int, a int, b int, total decimal(38,0)"
WHITE = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)
EXACT = pa.decimal128(38, 0)


class Fit(NamedTuple):
    """Whitening of vectors of one length."""

    n: int
    sums: np.ndarray
    weights: np.ndarray  # one column per component
    explained: np.ndarray
    identity_error: float


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """The bits of non-negative whole numbers, by column and bit, packed across rows into words."""
    rows, columns = numbers.shape
    bits = max(int(numbers.max()).bit_length(), 1)
    padded = np.zeros((-(-rows // 64) * 64, columns), numbers.dtype)
    padded[:rows] = numbers
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8).T, axis=1) for bit in range(bits)]
    return np.ascontiguousarray(np.stack(planes, axis=1)).view(np.uint64)


def cross_products(numbers: np.ndarray) -> np.ndarray:
    """The exact sums over rows of the products of every two columns, as Python integers."""
    low = numbers.min(axis=0)
    planes = bit_planes(numbers - low)
    columns, bits, _ = planes.shape
    value = np.array([1 << bit for bit in range(bits)], object)
    sums = np.bitwise_count(planes).sum(axis=2, dtype=np.int64) @ value
    shared = np.zeros((columns, columns), object)
    for i in range(columns):
        for bit in range(bits):
            ones = np.bitwise_count(planes[i, bit] & planes[i:]).sum(axis=2, dtype=np.int64)
            shared[i, i:] += (ones @ value) << bit
    shared = np.triu(shared) + np.triu(shared, 1).T
    low = low.astype(object)
    return shared + np.outer(low, sums) + np.outer(sums, low) + len(numbers) * np.outer(low, low)


def by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of a batch for each length of their lists, with the lists as a matrix."""
    sizes = pc.list_value_length(batch[column])
    for size in pc.unique(sizes).to_pylist():
        rows = batch.filter(pc.equal(sizes, size))
        if size:
            yield size, rows, rows[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def fit_whitening(vectors: DataFrame, most: int) -> dict[int, Fit]:
    """Whitening for each length of the lists of whole numbers ``x``, every list counting once.

    A constant 1 goes before each vector, so its cross-products are the sums and the
    number of vectors.  Only these products, a number for every two dimensions, reach
    the driver.  Components whose variance is no more than rounding error are left out.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, numbers in by_length(batch, "x"):
                found = cross_products(np.c_[np.ones(len(numbers), np.int64), numbers])
                totals[size] = totals[size] + found if size in totals else found
        for size, total in totals.items():
            a, b = np.triu_indices(size + 1)
            columns = [np.full(len(a), size, np.int32), a.astype(np.int32), b.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(total[a, b].tolist(), EXACT)], ["dims", "a", "b", "total"])

    cells = vectors.select("x").distinct().mapInArrow(products, PRODUCTS).groupBy("dims", "a", "b").agg(F.sum("total").alias("total"))
    found: dict[int, np.ndarray] = {}
    for dims, a, b, total in cells.collect():
        matrix = found.setdefault(dims, np.zeros((dims + 1, dims + 1), object))
        matrix[a, b] = matrix[b, a] = int(total)
    return {dims: components(matrix, most) for dims, matrix in found.items()}


def components(products: np.ndarray, most: int) -> Fit:
    """The first unit eigenvectors of the covariance by falling eigenvalue, each over the root of its eigenvalue."""
    n, sums = products[0, 0], products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    total = np.trace(covariance)
    real = values > total * len(covariance) * np.finfo(float).eps
    weights = vectors[:, real] / np.sqrt(values[real])
    off = weights.T @ covariance @ weights - np.eye(real.sum())
    return Fit(n, sums.astype(np.int64), weights, values[real] / total if total else values[real], float(np.abs(off).max(initial=0)))


def whiten(embeddings: DataFrame, most: int = 4) -> DataFrame:
    """The first ``most`` whitened components of every embedding, one row each.

    An entry c counts as ``floor(256 * c)``.  Vectors that are null or hold null or
    non-finite entries are left out.  Means and covariance are over the ``n`` distinct
    vectors, however often one repeats.  ``deviation`` is the squared distance of n
    times the vector from the sum of all, ``explained`` the component's share of the
    variance, ``identity_error`` how far the covariance of the returned components is
    from the identity.  Vectors of different lengths are whitened apart; where all are
    equal there is no variance and no row.  Repeated rows stay; an empty table gives no
    rows; other columns are ignored.
    """
    shared_root(embeddings.sparkSession)
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    number = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    vectors = embeddings.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("x"))
    fits = fit_whitening(vectors, most)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, numbers in by_length(batch, "x"):
                fit = fits[size]
                count = fit.weights.shape[1]
                if not count:
                    continue
                centred = numbers * fit.n - fit.sums
                wide = int(np.abs(centred).max()) ** 2 * size >= 2**63
                deviation = ((centred.astype(object) if wide else centred) ** 2).sum(axis=1)
                each = np.repeat(np.arange(len(numbers)), count)
                component = np.tile(np.arange(count), len(numbers))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["vec_id"].take(pa.array(each)),
                        pa.array((component + 1).astype(np.int32)),
                        pa.array(np.full(len(each), fit.n, np.int64)),
                        pa.array(deviation[each].tolist(), EXACT),
                        pa.array(((centred / fit.n) @ fit.weights).ravel()),
                        pa.array(fit.explained[component]),
                        pa.array(np.full(len(each), fit.identity_error)),
                    ],
                    [c.split()[0] for c in WHITE.replace("(38,0)", "").split(", ")],
                )

    return vectors.mapInArrow(project, WHITE)
