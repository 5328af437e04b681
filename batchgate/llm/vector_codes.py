"""Compressing embeddings to a few bytes: each part of a vector is named by its nearest codebook entry.

Codebooks are learned by repeated assignment over all vectors. Nearest entries are found by slices
and intersections: the entries' coordinates are sorted in every dimension, and beside the k-th stands
a mask of the first k entries. All entries within a radius of a value are then the difference of two
masks, and the AND over all dimensions leaves the few entries that can be nearest at all; only these
are measured. Everything is integer arithmetic, so codes and codebooks are the same on every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.storage import stored
from batchgate.llm.vectors import integer_matrix, whole_vectors

SCALE = 4096
#: Squared distances of vectors with smaller entries than this fit 64 bits up to 8,192 dimensions.
LARGEST = 1 << 24
#: A mask of entries is one word.
MOST_ENTRIES = 64


class Slices:
    """One part's codebook (entries x dimensions), ready to find the entry nearest to each of many parts."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.ascontiguousarray(np.take_along_axis(entries, order, axis=0).T)
        first = np.zeros((1, entries.shape[1]), np.uint64)
        self.masks = np.concatenate([first, np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)]).T.copy()
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))
        self.at_widest = order[:, self.widest]

    def _distances(self, parts: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        apart = parts - self.entries[entry]
        return np.einsum("ij,ij->i", apart, apart)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry nearest to each part, the first of equally near ones, and its squared distance."""
        # Some entry close in the widest dimension bounds the distance, and so the radius.
        above = np.searchsorted(self.coordinates[self.widest], parts[:, self.widest])
        bound = self._distances(parts, self.at_widest[np.minimum(above, len(self.entries) - 1)])
        radius = np.ceil(np.sqrt(bound)).astype(np.int64) + 1
        candidates = np.full(len(parts), ~np.uint64(0))
        for values, coordinates, masks in zip(parts.T, self.coordinates, self.masks):
            low = np.searchsorted(coordinates, values - radius, "left")
            high = np.searchsorted(coordinates, values + radius, "right")
            candidates &= masks[high] ^ masks[low]
        best, distance = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(candidates >> np.uint64(entry) & np.uint64(1))
            found = self._distances(parts[rows], entry)
            nearer = found < distance[rows]
            best[rows[nearer]], distance[rows[nearer]] = entry, found[nearer]
        return best, distance


@dataclass
class Codebooks:
    """Entries of each part: parts x entries x dimensions of a part."""

    entries: np.ndarray

    def split(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        return iter(np.split(vectors, len(self.entries), axis=1))

    def sha256(self) -> str:
        """Digest of all entries as decimal text, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _assigned_sums(vectors: DataFrame, column: str, books: Codebooks) -> DataFrame:
    """For each part and entry: how many parts are nearest to it, and their sum."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(entries) for entries in books.entries]
        parts, entries, width = books.entries.shape
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for part, values in enumerate(books.split(integer_matrix(batch[column], SCALE, LARGEST))):
                entry, _ = slices[part].nearest(values)
                counts[part] += np.bincount(entry, minlength=entries)
                order = np.argsort(entry, kind="stable")
                found, starts = np.unique(entry[order], return_index=True)
                sums[part, found] += np.add.reduceat(values[order], starts, axis=0)
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": part, "entry": entry, "n": counts[part, entry], "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    found = vectors.select(column).mapInArrow(partial, "part long, entry long, n long, total array<long>")
    width = books.entries.shape[2]
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[k]) for k in range(width)]).alias("total"))


def learn_codebooks(vectors: DataFrame, column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> Codebooks:
    """Codebooks for vectors of one length, over all of them.

    They start as the parts of the vectors with the smallest vec_id. Each round assigns every
    part to its nearest entry and moves the entry to the floor of the parts' mean; an entry that
    is nearest to none stays. With fewer vectors than entries, each vector is an entry.
    """
    if entries > MOST_ENTRIES:
        raise ValueError(f"a codebook holds {MOST_ENTRIES} entries at most")
    first = [r[0] for r in vectors.orderBy("vec_id", column).limit(entries).select(column).collect()]
    start = integer_matrix(pa.array(first, pa.list_(pa.float64())), SCALE, LARGEST)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} entries can't be cut into {parts} equal parts")
    books = Codebooks(np.stack(np.split(start, parts, axis=1)))
    for _ in range(rounds):
        moved = books.entries.copy()
        for r in _assigned_sums(vectors, column, books).collect():
            moved[r.part, r.entry] = np.array(r.total) // r.n
        books = Codebooks(moved)
    return books


def compress_vectors(rows: DataFrame, column: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """One row for each vector: vec_id, label, code, error, label_error, codebooks_sha256.

    ``code`` names the codebook entry of each part by two hex digits, ``error`` is the squared distance
    from the vector to what the code stands for, and ``label_error`` its sum over all vectors of the
    same label (those without one together).

    Vectors that are null, not finite or of an odd length have no rows (see ``whole_vectors``). Rows
    that repeat a vec_id are vectors of their own. An empty table gives an empty result; columns other
    than vec_id, label and ``column`` are ignored.
    """
    vectors = whole_vectors(rows.select(F.col("vec_id").cast("long"), "label", column), column)
    schema = f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, code string, error long"
    if vectors.isEmpty():
        empty = rows.sparkSession.createDataFrame([], schema)
        return empty.withColumns({"label_error": F.lit(0).cast("long"), "codebooks_sha256": F.lit("")})
    books = learn_codebooks(vectors, column, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(entries) for entries in books.entries]
        for batch in batches:
            found = [s.nearest(values) for s, values in zip(slices, books.split(integer_matrix(batch[column], SCALE, LARGEST)))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0)
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "code": [code.tobytes().hex() for code in codes], "error": error})

    codes = stored(vectors.mapInArrow(encode, schema), "codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).drop("of").withColumn("codebooks_sha256", F.lit(books.sha256()))
