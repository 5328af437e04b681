"""Embedding vectors as integer matrices, for operators that must add them up exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector holds finite entries only and is as long as most vectors are.

    Null vectors and those with a null, NaN or infinite entry go. So do those of
    another length than the commonest one (the longer of two equally common ones),
    as nothing can be compared with them.
    """
    # In Spark's order NaN is above infinity, and a comparison with null is null.
    finite = F.coalesce(F.forall(column, lambda entry: F.abs(entry) < F.lit(float("inf"))), F.lit(False))
    rows = rows.where(finite)
    commonest = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (commonest["length"] if commonest else 0))


def integer_matrix(column: pa.Array, scale: int, largest: int) -> np.ndarray:
    """floor(scale * entry) of vectors of one length, a row for each vector.

    Raises ValueError for entries whose integer is beyond ``largest``, which the
    caller could not calculate with exactly.
    """
    scaled = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) > largest:
        raise ValueError(f"a vector has an entry beyond {largest // scale}, too large for exact integers")
    return scaled.astype(np.int64).reshape(len(column), -1)
