"""Removing passages that an earlier document has too, by suffix automata.

A passage repeats if a window of WINDOW words does. Each window has an anchor, the smallest
hash of the GRAM words' runs in it, which equal windows share. Only windows that share an
anchor, and then their own hash, with another document are looked at further. They are the
reference. It is split into shards by anchor, each shard becomes a suffix automaton that knows
the smallest document of every passage in it, and the documents' passages stream through the
automaton of their shard. As the reference grows with the corpus, shards and passages meet by
a shuffle; only bitmaps of a fixed size are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.bitmaps import bitmap, contains, fetched, slot_of
from batchgate.llm.spans import with_spans
from batchgate.llm.storage import stored
from batchgate.llm.text_arrays import blocks, hash_ranges

WINDOW = 50
GRAM = 16
#: Words of one automaton. A shard holds whole anchors, so it can have the last one's words more.
SHARD_WORDS = 50_000


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window over consecutive words."""
    gram = min(GRAM, window)
    n = len(hashes) - gram + 1
    least = hash_ranges(hashes, np.arange(n), np.arange(n) + gram)
    size, wanted = 1, window - gram + 1
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return least


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


class PassageAutomaton:
    """A suffix automaton of passages; each state knows the smallest document it occurs in."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [1 << 63]

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.first.append(1 << 63)
        return len(self.next) - 1

    def _split(self, state: int, word: int, old: int) -> int:
        """The state for what ``state`` and ``word`` spell, which so far shares one with longer passages."""
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], self.next[old].copy())
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[int], document: int) -> None:
        state = 0
        for word in words:
            known = self.next[state].get(word)
            if known is not None:
                state = self._split(state, word, known)
            else:
                new, at = self._state(self.length[state] + 1, 0, {}), state
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    self.link[new] = self._split(at, word, self.next[at][word])
                state = new
            if document < self.first[state]:
                self.first[state] = document

    def finish(self) -> None:
        """Tell every state the documents of the longer passages that end in it."""
        first, link = self.first, self.link
        for state in np.argsort(-np.array(self.length), kind="stable").tolist()[:-1]:
            if first[state] < first[link[state]]:
                first[link[state]] = first[state]

    def first_documents(self, words: list[int], window: int) -> list[int]:
        """Of each window of the words, the smallest document that has it; 2**63 if none."""
        out, state, length = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            while state and self.length[self.link[state]] >= window:
                state = self.link[state]
                length = self.length[state]
            if i >= window - 1:
                out.append(self.first[state] if length >= window else 1 << 63)
        return out


def _first_documents(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Rows come in the order of their anchors; a shard ends between two of them."""
    shard: list[tuple[int, list[int], int]] = []

    def searched() -> pa.RecordBatch:
        automaton = PassageAutomaton()
        for _, words, document in shard:
            automaton.add(words, document)
        automaton.finish()
        found = [automaton.first_documents(words, window) for _, words, _ in shard]
        return pa.record_batch({"piece": pa.array([p for p, _, _ in shard], pa.int64()), "firsts": pa.array(found, pa.list_(pa.int64()))})

    size, last = 0, None
    for batch in batches:
        for anchor, piece, words, document in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "words", "first"))):
            if size >= SHARD_WORDS and anchor != last:
                yield searched()
                shard, size = [], 0
            shard.append((piece, np.frombuffer(words, np.int64).tolist(), document))
            size += len(words) // 8
            last = anchor
    if shard:
        yield searched()


def passages_of_earlier_documents(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, begin and end of runs of words that a document with a smaller doc_id has too."""
    context = texts.sparkSession.sparkContext

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"]):
                words = block.words()
                if len(words.starts) < window:
                    continue
                least, text = _anchors(words.hashes, window), words.texts()
                inside = np.flatnonzero(text[window - 1 :] == text[: len(least)])
                least, text = least[inside], text[inside]
                new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))[: len(least)]
                yield pa.record_batch({"key": least[new].astype(np.int64), "doc_id": ids[block.first + text[new]]})

    def in_two(keys: DataFrame) -> np.ndarray:
        """Bitmap of the keys that two documents have."""
        both = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a != b")
        return fetched(stored(bitmap(both.select(slot_of(F.col("key")).alias("slot"))), "keys"))

    shared_anchors = context.broadcast(in_two(texts.mapInArrow(anchors, "key long, doc_id long")))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"]):
                words = block.words()
                if len(words.starts) < window:
                    continue
                text = words.texts()
                inside = text[window - 1 :] == text[: len(text) - window + 1]
                begin, end = _runs(inside & contains(shared_anchors.value, _anchors(words.hashes, window)))
                of = text[begin]
                yield pa.record_batch({
                    "doc_id": ids[block.first + of],
                    "begin": begin - words.bounds[of],
                    "words": pa.array([words.hashes[a : b + window - 1].tobytes() for a, b in zip(begin, end)], pa.binary()),
                })

    found = stored(texts.mapInArrow(passages, "doc_id long, begin long, words binary"), "passages")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for document, words in zip(batch["doc_id"][at : at + 1000].to_pylist(), batch["words"][at : at + 1000].to_pylist()):
                    hashes = np.frombuffer(words, np.uint64)
                    start = np.arange(len(hashes) - window + 1)
                    keys.append(hash_ranges(hashes, start, start + window))
                    ids.append(np.full(len(start), document))
                yield pa.record_batch({"key": np.concatenate(keys).astype(np.int64), "doc_id": np.concatenate(ids)})

    shared_windows = context.broadcast(in_two(found.select("doc_id", "words").mapInArrow(windows, "key long, doc_id long")))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for document, offset, words in zip(*(batch[c].to_pylist() for c in ("doc_id", "begin", "words"))):
                hashes = np.frombuffer(words, np.uint64)
                start = np.arange(len(hashes) - window + 1)
                hit = contains(shared_windows.value, hash_ranges(hashes, start, start + window))
                anchor = _anchors(hashes, window)
                for a, b in zip(*_runs(hit)):
                    steps = np.concatenate([[a], a + 1 + np.flatnonzero(anchor[a + 1 : b] != anchor[a : b - 1]), [b]])
                    names = hash_ranges(hashes, steps[:-1], steps[1:] + window - 1).astype(np.int64).tolist()
                    for i, (s, e) in enumerate(zip(steps[:-1].tolist(), steps[1:].tolist())):
                        rows.append((document, offset + s, int(anchor[s].astype(np.int64)), names[i], hashes[s : e + window - 1].tobytes()))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["doc_id", "begin", "anchor", "piece", "words"])

    cut = stored(found.mapInArrow(pieces, "doc_id long, begin long, anchor long, piece long, words binary"), "pieces")
    reference = cut.groupBy("anchor", "piece", "words").agg(F.min("doc_id").alias("first"))
    reference = reference.repartition("anchor").sortWithinPartitions("anchor", "piece")
    firsts = reference.mapInArrow(lambda batches: _first_documents(batches, window), "piece long, firsts array<long>")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["firsts"]
            sizes = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids, begin = batch["doc_id"].to_numpy(), batch["begin"].to_numpy()
            hit = lists.flatten().to_numpy() < ids[row]
            at = begin[row] + place
            joint = np.append(False, hit[1:] & hit[:-1] & (row[1:] == row[:-1]))[: len(hit)]
            head = np.flatnonzero(hit & ~joint)
            tail = np.flatnonzero(hit & ~np.append(joint[1:], False)[: len(hit)])
            yield pa.record_batch({"doc_id": ids[row[head]], "begin": at[head], "end": at[tail] + window})

    joined = cut.select("doc_id", "begin", "piece").join(stored(firsts, "firsts"), "piece")
    return joined.select("doc_id", "begin", "firsts").mapInArrow(spans, "doc_id long, begin long, end long")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, texts: bool = True) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and, if wanted, text.

    A word goes if a window of words around it also stands in a document with a smaller doc_id.
    What stays is joined by single blanks. Null texts count as empty. Rows that repeat a doc_id count
    as one document and lose the same places. An empty table gives an empty result; other columns
    are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for document, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                words = text.encode().split()
                kept, at = [], 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                    kept += words[at:begin]
                    at = max(at, end)
                kept += words[at:]
                body = b" ".join(kept)
                out.append((document, len(words), len(words) - len(kept), sha256(body).hexdigest(), *([body.decode()] if texts else [])))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * texts
    names = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["text"] * texts
    return with_spans(rows, passages_of_earlier_documents(rows, window)).select("doc_id", "text", "spans").mapInArrow(remove, schema)
