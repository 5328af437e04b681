"""Encoding and decoding with a byte-pair vocabulary that marks word ends.

The different words of many texts are put in order, which is the order of a depth-first
walk over their trie. Each node keeps only the last token of its prefix's encoding: the
encoding itself is that token after the encoding of what comes before it. So what words
begin with in common is encoded once. Which token is the last follows from the merge
rules: it is the one that stays apart from the last token before it.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
#: How the vocabulary splits what stands between white space. Digits stand alone.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: These characters are blanks for str.split(), but not for the pattern.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Different words, and pairs of tokens, that a task remembers at a time.
REMEMBERED = 1 << 20
TEXTS_AT_ONCE = 2000


_chunks = regex.compile(r"\S+").findall
#: From here on, the library's tables of letters and digits can be of another Unicode version than ours.
_rare = regex.compile("[^\x00-\u052f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes words by a walk over their trie."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.merged[pair] = rank
            self.parts.setdefault(self.ids[left + right], (rank, *pair))
        spelled = {token.removesuffix(WORD_END) for token in self.ids}
        self.heads = {token[:n] for token in spelled for n in range(1, len(token) + 1)}
        self.symbols = _byte_symbols()
        self.apart: dict[int, bool] = {}

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are.

        Undoes their merges, latest first. The tokens would have come out otherwise if the
        parts that touched had a merge that was due before the one undone.
        """
        due = len(self.merged)
        while True:
            if self.merged.get((left, right), due) < due:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                due, _, left = a
            else:
                due, right = b[0] + 1, b[1]

    def _last(self, prefix: str, end: str, states: list[tuple[int, int, int]]) -> tuple[int, int, int]:
        """The last token of a prefix's encoding, its length, and that of the longest suffix that begins a token.

        A token that ends here began as such a suffix one symbol earlier, which bounds the search.
        """
        n, ids, head = len(prefix), self.ids, 0
        for size in range(states[n - 1][2] + 1, 0, -1):
            tail = prefix[n - size :]
            if not head:
                if tail not in self.heads:
                    continue
                head = size
            token = ids.get(tail + end)
            if token is None:
                continue
            if size == n:
                apart = self._whole(token)
            else:
                left = states[n - size][0]
                pair = left << 32 | token
                apart = self.apart.get(pair)
                if apart is None:
                    apart = self.apart[pair] = self._stays_apart(left, token)
            if apart:
                return token, size, head
        raise ValueError(f"the vocabulary has no token for the end of {prefix!r}")

    def _whole(self, token: int) -> bool:
        """Whether merging makes the token from its own symbols."""
        if token not in self.parts:
            return True
        _, left, right = self.parts[token]
        return self._whole(left) and self._whole(right)

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each different word, as little-endian unsigned 32-bit integers."""
        if len(self.apart) > REMEMBERED:
            self.apart = {}
        symbols = self.symbols
        spelled = sorted((w if w.isascii() and w.isprintable() else "".join([symbols[b] for b in w.encode()]), w) for w in words)
        states = [(-1, 0, 0)]
        before, out = "", {}
        for text, word in spelled:
            common, most = 0, min(len(before), len(text) - 1)
            while common < most and before[common] == text[common]:
                common += 1
            del states[common + 1 :]
            for n in range(common + 1, len(text)):
                states.append(self._last(text[:n], "", states))
            token, size, _ = self._last(text, WORD_END, states)
            ids, at = [token], len(text) - size
            while at:
                token, size, _ = states[at]
                ids.append(token)
                at -= size
            ids.reverse()
            out[word] = array("I", ids).tobytes()
            before = text[:-1]
        return out


class TextCodec:
    """Encodes and decodes whole texts as the tokenizers library does, without added special tokens."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.words = WordEncoder(path)
        self.known: dict[str, bytes] = {}
        self.find = regex.compile(PATTERN).findall
        self.special = {t.content: array("I", [i]).tobytes() for i, t in self.library.get_added_tokens_decoder().items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]

    def _pieces(self, chunk: str) -> list[str]:
        """What is encoded by itself of a chunk without white space."""
        if self.marks and self.marks.search(chunk):
            parts = self.marks.split(chunk)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._pieces(part))]
        if chunk.isascii():
            return self.find(chunk.lower())
        chunk = self.library.normalizer.normalize_str(chunk)
        if _rare.search(chunk):
            return [chunk[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(chunk)]
        return self.find(chunk)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        chunks = [_chunks(t) if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.known.update(self.special)
        new = {chunk: self._pieces(chunk) for chunk in set().union(*chunks) - self.known.keys()}
        self.known.update(self.words.encode(list(set().union(*new.values()) - self.known.keys())))
        ids = self.known.__getitem__
        self.known.update({chunk: b"".join(map(ids, pieces)) for chunk, pieces in new.items() if pieces != [chunk]})
        return [b"".join(map(ids, own)) for own in chunks]

    def forget(self) -> None:
        """Give back the memory of remembered words."""
        self.known, self.words.apart = {}, {}

    def decode(self, ids: bytes) -> str:
        """The text of some ids. This kind of vocabulary keeps word ends and sets blanks between tokens."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[str, TextCodec] = {}


def encode_texts(docs: DataFrame, vocabulary: str, folder: str | None = None, ids: bool = True) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if wanted, ids.

    ids are little-endian unsigned 32-bit integers, which decoded_sha256 is decoded from. ``vocabulary``
    is a BPE file of the tokenizers library with word ends, in ``folder`` or in the folder that
    TOKENIZER_DIR names on the executors. Null texts count as empty, which have no ids. Repeated rows are
    encoded each for itself, an empty table gives an empty result, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary)
        codec = _codecs.get(path) or _codecs.setdefault(path, TextCodec(path))
        try:
            for batch in batches:
                for at in range(0, len(batch), TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    encoded = codec.encode([t or "" for t in part["text"].to_pylist()])
                    columns = {
                        "doc_id": part["doc_id"],
                        "n_tokens": pa.array([len(x) // 4 for x in encoded], pa.int64()),
                        "ids_sha256": [sha256(x).hexdigest() for x in encoded],
                        "decoded_sha256": [sha256(codec.decode(x).encode()).hexdigest() for x in encoded],
                    }
                    yield pa.record_batch(columns | ({"ids": pa.array(encoded, pa.binary())} if ids else {}))
        finally:
            # The worker goes on to other tasks, which need the memory.
            codec.forget()

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
