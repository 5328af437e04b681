"""Token counts of whole texts, also of very long ones.

A huge text is encoded in overlapping chunks. The encodings of two neighbours are
spliced where both have a token boundary that no text before or after it can move: where
a blank follows a character that isn't one, since no token crosses such a place. Without
one in the overlap, the overlap is doubled. What a chunk says before its first such
place is not used, so a chunk may begin anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
#: Different words whose token counts a worker remembers at a time.
REMEMBERED = 1 << 20

_stable = regex.compile(r"(?<=\S)(?=\s)")
#: White space before a blank. Without it, every blank follows a character that isn't one.
_runs = ("  ", "\n ", "\t ", "\r ", "\v ", "\f ")


class TokenCounter:
    """Counts tokens as the library's encode() gives them without added special tokens."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}

    def _offsets(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)

    def of_huge(self, text: str) -> int:
        """Tokens of a text, encoded chunk by chunk."""
        total, begin, splice = 0, 0, 0
        while True:
            overlap = self.overlap
            while True:
                stop = begin + self.chunk
                end = stop + overlap
                if end >= len(text):
                    own = self._offsets(text[begin:]) + begin
                    return total + int((own[:, 0] >= splice).sum())
                own = self._offsets(text[begin:end]) + begin
                ahead = self._offsets(text[stop : end + self.overlap]) + stop
                both = np.intersect1d(own[:, 1], ahead[:, 0])
                places = [m.start() for m in _stable.finditer(text, stop + 1, end)]
                common = np.intersect1d(both, places)
                common = common[common > splice]
                if len(common):
                    break
                overlap *= 2
            place = int(common[0])
            total += int(((own[:, 0] >= splice) & (own[:, 1] <= place)).sum())
            begin, splice = stop, place

    def _words(self, text: str) -> list[str]:
        """The text, cut at places that no token crosses; each word begins with its white space."""
        if text.isascii() and not any(run in text for run in _runs):
            first, *rest = text.split(" ")
            return [first, *[" " + word for word in rest]]
        return _stable.split(text)

    def of_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Words that come again are encoded once."""
        words = [self._words(t) if len(t) <= self.chunk else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*words) - self.known.keys())
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, map(len, encoded)))
        count = self.known.__getitem__
        return [sum(map(count, own)) if len(t) <= self.chunk else self.of_huge(t) for t, own in zip(texts, words)]


_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024, folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``vocabulary`` is a byte-level BPE file of the tokenizers library, in ``folder`` or in the folder
    that TOKENIZER_DIR names on the executors. Null texts count as empty, which have no tokens. Repeated
    rows are counted each for itself, an empty table gives an empty result, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary)
        counter = _counters.get(path) or _counters.setdefault(path, TokenCounter(path))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part["text"].to_pylist()]
                tokens = np.array(counter.of_texts(texts), np.int64)
                yield pa.record_batch({"doc_id": part["doc_id"], "n_bytes": part["n_bytes"], "n_tokens": tokens, "over_limit": tokens > limit})

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), n_bytes.alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
