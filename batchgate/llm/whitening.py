"""Whitening embeddings: directions of equal variance, from exact integer cross-products.

Entries become integers, and a block of vectors is turned into bit planes: plane b of a
dimension holds bit b of its entries, packed 64 vectors to a word. The sum of products of two
dimensions is then the weighted sum of how many bits two planes have in common, which an AND
and a population count give for 64 vectors at once. These sums are exact whatever the order in
which blocks arrive, so the components are the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.storage import stored
from batchgate.llm.vectors import integer_matrix, whole_vectors

SCALE = 1024
#: An entry's integer is below this, so that it and its differences fit 64 bits.
LARGEST = 1 << 60
BLOCK_ROWS = 8192
EXACT = pa.decimal128(38, 0)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes of non-negative integers (vectors x dimensions): dimension, bit, word of 64 vectors."""
    n, dimensions = values.shape
    bits = max(1, int(values.max(initial=0)).bit_length())
    planes = np.zeros((dimensions, bits, -(-n // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((values >> bit & 1).astype(np.uint8), axis=0)
        planes[:, bit, : len(packed)] = packed.T
    return planes.view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of an integer matrix, as Python integers.

    Columns are shifted to start at 0, which keeps the planes few; the shift is taken
    back out of the sums afterwards.
    """
    n, dimensions = values.shape
    low = values.min(axis=0)
    shifted = values - low
    planes = bit_planes(shifted)
    bits = planes.shape[1]
    flat = planes.reshape(dimensions * bits, -1)
    common = np.zeros((dimensions * bits, dimensions * bits), np.int64)
    for plane in range(len(flat)):
        common[plane, plane:] = np.bitwise_count(flat[plane] & flat[plane:]).sum(axis=1, dtype=np.int64)
    common = common + np.triu(common, 1).T
    # A sum of n products of two numbers below 2**bits must fit the type it is added up in.
    kind = np.int64 if 2 * bits + n.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], kind)
    products = np.einsum("ibjc,b,c->ij", common.reshape(dimensions, bits, dimensions, bits).astype(kind), weights, weights)
    low, sums = low.astype(object), shifted.sum(axis=0, dtype=kind).astype(object)
    return products.astype(object) + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def exact_sums(vectors: DataFrame, column: str, scale: int = SCALE) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum of each dimension, and sums of products of every two, of floor(scale * entry)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                values = integer_matrix(batch[column].slice(at, BLOCK_ROWS), scale, LARGEST)
                # With a first dimension that is always 1, products are also the number and the plain sums.
                block = cross_products(np.insert(values, 0, 1, axis=1))
                sums = block if sums is None else sums + block
        if sums is not None:
            a, b = np.triu_indices(len(sums))
            yield pa.record_batch({"a": a.astype(np.int32), "b": b.astype(np.int32), "total": pa.array([Decimal(v) for v in sums[a, b]], EXACT)})

    parts = vectors.select(column).mapInArrow(partial, "a int, b int, total decimal(38,0)")
    found = parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    size = max((r.b for r in found), default=0) + 1
    sums = np.zeros((size, size), object)
    for r in found:
        sums[r.a, r.b] = sums[r.b, r.a] = int(r.total)
    return sums[0, 0], sums[0, 1:], sums[1:, 1:]


def whiten(vectors: DataFrame, components: int = 8, column: str = "embedding") -> DataFrame:
    """One row for each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Component 1 is the direction of greatest variance. ``whitened`` is a vector's distance from the
    mean along it, in standard deviations; ``explained`` the component's share of all variance;
    ``deviation`` the exact squared distance from the mean, times n * n, of the integer vectors;
    ``identity_error`` how far the covariance of the whitened columns is from the identity.

    Vectors that are null, not finite or of an odd length have no rows (see ``whole_vectors``), and
    directions without variance are no components: fewer vectors than components, or equal ones, give
    fewer rows. Repeated rows count as often as they come. An empty table gives an empty result; other
    columns are ignored.
    """
    vectors = whole_vectors(vectors.select(F.col("vec_id").cast("long"), column), column)
    n, sums, products = exact_sums(vectors, column)
    spread = n * products - np.outer(sums, sums)
    covariance = np.array([[v / (n * n) for v in row] for row in spread], np.float64).reshape(len(sums), len(sums))
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > len(values) * np.finfo(float).eps * values.max(initial=0)]
    mean = np.array([int(s) / n for s in sums], np.float64)
    project = directions[:, order] / np.sqrt(values[order])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integer_matrix(batch[column], SCALE, LARGEST)
            kind = np.int64 if (2 * n * int(np.abs(x).max(initial=0) + 1)) ** 2 * len(sums) < 1 << 63 else object
            deviation = ((n * x.astype(kind) - sums.astype(kind)) ** 2).sum(axis=1)
            exact = pa.array(deviation).cast(EXACT) if kind is np.int64 else pa.array([Decimal(v) for v in deviation], EXACT)
            whitened = pa.FixedSizeListArray.from_arrays(((x - mean) @ project).reshape(-1), len(order))
            yield pa.record_batch({"vec_id": batch["vec_id"], "deviation": exact, "whitened": whitened.cast(pa.list_(pa.float64()))})

    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if not len(order):
        rows, error = vectors.sparkSession.createDataFrame([], schema), 0.0
    else:
        rows = stored(vectors.mapInArrow(apply, schema), "whitened")
        pairs = [(a, b) for a in range(len(order)) for b in range(a + 1)]
        found = rows.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
        error = max(abs(v - (a == b)) for v, (a, b) in zip(found, pairs))
    explained = F.array(*[F.lit(float(values[k] / values.sum())) for k in order]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
