"""Removing runs of lines that repeat across a corpus.

A rolling hash over the hashes of the last lines ends a chunk wherever it meets a fixed
pattern, so equal runs fall into equal chunks wherever they begin. Of chunks with equal bytes,
only the first needs a closer look. Short runs, and the ends of long ones, hold no whole
chunk: they are found by their pairs of neighbouring lines, which are chunks of the least size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.bitmaps import bitmap, contains, fetched, slot_of
from batchgate.llm.spans import with_spans
from batchgate.llm.storage import stored
from batchgate.llm.text_arrays import IS_SPACE, Block, blocks, hash_ranges

#: Lines that the rolling hash covers.
ROLLING_LINES = 4
#: A chunk has about this many lines; a power of two.
CHUNK_LINES = 8

_FOUND = "doc_id long, begin long, end long, n_lines long, chunk long, content binary"


@dataclass
class Runs:
    """Byte ranges of neighbouring lines, and their hashes. Blank lines only count between others."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    n_lines: np.ndarray
    hashes: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(self.text[chosen], self.begin[chosen], self.end[chosen], self.n_lines[chosen], self.hashes[chosen])


def _runs(block: Block) -> tuple[Runs, Runs]:
    """The chunks of three lines or more, and every two neighbouring lines."""
    after = np.flatnonzero(block.data == 0x0A) + 1
    filled = np.diff(block.offsets) > 0
    starts = np.unique(np.concatenate([block.offsets[:-1][filled], after[after < len(block.data)]]))
    ends = np.append(starts[1:], len(block.data))[: len(starts)]
    # A last line has no line feed but is the same line.
    ends = ends - (block.data[ends - 1] == 0x0A)
    letters = np.append(0, np.cumsum(~IS_SPACE[block.data]))
    solid = letters[ends] > letters[starts]
    starts, ends = starts[solid], ends[solid]
    text = np.searchsorted(block.offsets, starts, "right") - 1

    def runs(first: np.ndarray, last: np.ndarray) -> Runs:
        return Runs(text[first], starts[first], ends[last], last - first + 1, hash_ranges(block.data, starts[first], ends[last]))

    line = np.arange(len(starts))
    opens = np.searchsorted(text, text)
    rolling = hash_ranges(hash_ranges(block.data, starts, ends), np.maximum(line - ROLLING_LINES + 1, opens), line + 1)
    last_of_text = np.append(text[1:] != text[:-1], True)[: len(text)]
    last = np.flatnonzero((rolling & np.uint64(CHUNK_LINES - 1) == 0) | last_of_text)
    first = np.append(0, last[:-1] + 1)[: len(last)]
    long = last - first >= 2
    pair = np.flatnonzero(~last_of_text)
    return runs(first[long], last[long]), runs(pair, pair + 1)


def _outside(pairs: Runs, chunks: Runs) -> Runs:
    """The pairs that no chunk holds whole. Chunks are in order and don't overlap."""
    if not len(chunks.begin):
        return pairs
    near = np.searchsorted(chunks.begin, pairs.begin, "right") - 1
    return pairs.where((near < 0) | (pairs.end > chunks.end[near]))


def _firsts(found: DataFrame) -> DataFrame:
    """Where each content stands first. The bytes are compared; their hash only makes sorting cheap."""
    return found.groupBy("chunk", "content").agg(F.min(F.struct("doc_id", "begin", "end")).alias("stays"), F.count("*").alias("n"))


def _repeats(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """The places of each content but the first. Lines that repeat themselves don't remove the first of them."""
    later: Column = ~F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) | (F.col("begin") > F.col("stays.end"))
    return found.join(firsts.where("n > 1"), ["chunk", "content"]).where(later).select("doc_id", "begin", "end")


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed (lines) and text, without repeated runs of lines.

    A line goes if it and a neighbour stand together in a document of a smaller doc_id, or
    further up in the same one. Blank lines are no neighbours: they go only between two lines
    that go together. Null texts count as empty, which have no lines. Rows that repeat a doc_id
    count as one document and lose the same lines. An empty table gives an empty result; other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found, n = np.unique(np.concatenate([runs.hashes for runs in _runs(block)]), return_counts=True)
                yield pa.record_batch({"chunk": found.astype(np.int64), "n": n})

    often = texts.select("text").mapInArrow(hashes, "chunk long, n long").groupBy("chunk").agg(F.sum("n").alias("n")).where("n > 1")
    repeated = docs.sparkSession.sparkContext.broadcast(fetched(stored(bitmap(often.select(slot_of(F.col("chunk")).alias("slot"))), "chunks")))

    def rows(block: Block, runs: Runs, ids: pa.Array, shift: np.ndarray | int = 0) -> pa.RecordBatch:
        begin = runs.begin - block.offsets[runs.text] + shift
        return pa.record_batch({
            "doc_id": ids.take(pa.array(block.first + runs.text)),
            "begin": begin,
            "end": begin + runs.end - runs.begin,
            "n_lines": runs.n_lines,
            "chunk": runs.hashes.astype(np.int64),
            "content": pa.array([block.data[a:b].tobytes() for a, b in zip(runs.begin, runs.end)], pa.binary()),
        })

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                chunks, pairs = (runs.where(contains(repeated.value, runs.hashes)) for runs in _runs(block))
                yield rows(block, chunks, batch["doc_id"])
                yield rows(block, _outside(pairs, chunks), batch["doc_id"])

    def pairs_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = batch["begin"].to_numpy()
            for block in blocks(batch["content"]):
                pairs = _runs(block)[1]
                pairs = pairs.where(contains(repeated.value, pairs.hashes))
                yield rows(block, pairs, batch["doc_id"], begin[block.first + pairs.text])

    found = stored(texts.mapInArrow(candidates, _FOUND), "runs")
    chunks = found.where("n_lines > 2")
    first_chunks = stored(_firsts(chunks), "first-chunks")
    within = first_chunks.select("stays.doc_id", "stays.begin", "content").mapInArrow(pairs_within, _FOUND)
    pairs = stored(found.where("n_lines = 2").unionByName(within), "pairs")
    spans = _repeats(chunks, first_chunks).unionByName(_repeats(pairs, stored(_firsts(pairs).where("n > 1"), "first-pairs"))).distinct()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, removed, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data = text.encode()
                lines.append(data.count(b"\n") + 1 if data else 0)
                at, parts, gone = 0, [], 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                    if end < at:
                        continue
                    begin = max(begin, at)
                    parts.append(data[at:begin])
                    gone += data.count(b"\n", begin, end) + 1
                    at = end + 1
                parts.append(data[at:])
                rest = b"".join(parts)
                removed.append(gone)
                # Without its last line, a text ends before the line feed that led to it.
                kept.append((rest.removesuffix(b"\n") if at > len(data) else rest).decode())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_lines": pa.array(lines, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    return with_spans(texts, spans).select("doc_id", "text", "spans").mapInArrow(remove, "doc_id long, n_lines long, n_removed long, text string")
