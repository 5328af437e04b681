"""Language identification, also of texts that mix languages.

A word's script narrows down which languages it can be in. Its letter sequences give
it a score for each of those, and a Viterbi pass over the words of a text finds the most
likely languages when every switch costs a penalty. Runs of one language are its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.text_arrays import Block, Words, blocks, sum_by

UNDETERMINED = "und"
#: The score, in nats, that a change of language must gain.
SWITCH_PENALTY = 12.0
#: A script belongs to a language if it has this share of the language's words.
SCRIPT_SHARE = 0.001
#: Texts looked at together. The pass steps through the words of all of them at once.
BLOCK_BYTES = 1 << 22
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS

#: The first UTF-8 byte of each script's letters. Punctuation and symbols (0xE2, 0xEF, 0xF0) have none.
SCRIPT_RANGES = [
    ("latin", 0x00, 0xCC), ("greek", 0xCD, 0xCF), ("cyrillic", 0xD0, 0xD4), ("armenian", 0xD5, 0xD5), ("hebrew", 0xD6, 0xD7),
    ("arabic", 0xD8, 0xDD), ("indic", 0xE0, 0xE0), ("kana", 0xE3, 0xE3), ("han", 0xE4, 0xE9), ("hangul", 0xEA, 0xED),
]
OTHER_SCRIPT = 0xE1
SCRIPTS = len(SCRIPT_RANGES) + 1
SCRIPT_OF = np.zeros(256, np.int64)
for _i, (_, _from, _to) in enumerate(SCRIPT_RANGES):
    SCRIPT_OF[_from : _to + 1] = _i
SCRIPT_OF[OTHER_SCRIPT] = SCRIPTS - 1

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _features(block: Block, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the three-byte sequences of words, where each word's begin, and its script."""
    sizes = words.ends - words.starts + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    inner = np.arange(begin[-1]) - np.repeat(begin[:-1], sizes)
    data = np.append(block.data, np.uint8(0x20))[np.repeat(words.starts, sizes) + inner]
    data[begin[1:] - 1] = 0x20
    last = np.full(len(data) + 2, 0x20, np.uint32)
    last[2:] = data
    one = np.where(inner >= 1, last[1:-1], 0x20)
    two = np.where(inner >= 2, last[:-2], 0x20)
    slots = ((two << 16 | one << 8 | data).astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
    script = SCRIPT_OF[np.maximum.reduceat(np.where((data == 0xE2) | (data >= 0xEF), 0, data), begin[:-1])] if len(sizes) else sizes
    return slots, begin, script


def _distinct(words: Words) -> tuple[Words, np.ndarray, np.ndarray]:
    """Each different word once, and for every word which one it is."""
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return Words(words.starts[first], words.ends[first], words.hashes[first], np.array([0, len(first)])), first, which


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for block in blocks(batch["text"]):
            words = block.words()
            of = np.repeat(langs[block.first : block.first + len(block)], words.counts())
            distinct, _, which = _distinct(words)
            slots, begin, script = _features(block, distinct)
            for lang in set(langs[block.first : block.first + len(block)]):
                own = counts.setdefault(lang, np.zeros(SLOTS + SCRIPTS))
                n = np.bincount(which[of == lang], minlength=len(distinct.starts))
                own[:SLOTS] += np.bincount(slots, np.repeat(n, np.diff(begin)), SLOTS)
                own[SLOTS:] += np.bincount(script, n, SCRIPTS)
    for lang, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "slot": at, "n": n[at].astype(np.int64)})


@dataclass
class LanguageModel:
    """Languages, log probabilities by slot and language, and which scripts each language uses."""

    languages: list[str]
    logs: np.ndarray
    scripts: np.ndarray

    def of_words(self, block: Block, words: Words) -> np.ndarray:
        """The index of each word's language on the best path."""
        distinct, _, which = _distinct(words)
        slots, begin, script = _features(block, distinct)
        scores = np.empty((len(distinct.starts), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            scores[:, k] = np.add.reduceat(self.logs[k][slots], begin[:-1]) if len(slots) else 0
        allowed = self.scripts[script]
        scores[~allowed & allowed.any(1)[:, None]] -= 1e4
        return self._best_path(scores, which, words.bounds)

    def _best_path(self, scores: np.ndarray, which: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts = bounds[:-1][order]
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        n = len(self.languages)
        came = np.empty((len(which), n), np.uint16 if n > 256 else np.uint8)
        best = np.zeros((len(sizes), n), np.float32)
        own = np.arange(n)
        for step, k in enumerate(active):
            now, at = best[:k], starts[:k] + step
            top = now.argmax(1)
            switched = (now[np.arange(k), top] - SWITCH_PENALTY)[:, None]
            came[at] = np.where(now >= switched, own, top[:, None])
            now = np.maximum(now, switched) + scores[which[at]]
            best[:k] = now - now.max(1, keepdims=True)
        path = np.empty(len(which), np.int64)
        lang = best.argmax(1)
        for step in range(len(active) - 1, -1, -1):
            at = starts[: active[step]] + step
            path[at] = lang[: active[step]]
            lang[: active[step]] = came[at, lang[: active[step]]]
        return path


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every whole text with a lang. Needs one number per language and slot on the Spark driver."""
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = rows.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(counts.lang.unique())
    logs, scripts = np.zeros((len(languages), SLOTS), np.float32), np.zeros((SCRIPTS, len(languages)), bool)
    for k, lang in enumerate(languages):
        own = counts[counts.lang == lang]
        n = np.bincount(own.slot, own.n, SLOTS + SCRIPTS)
        logs[k] = np.log((n[:SLOTS] + 0.5) / (n[:SLOTS].sum() + 0.5 * SLOTS))
        scripts[:, k] = n[SLOTS:] >= SCRIPT_SHARE * n[SLOTS:].sum()
    return LanguageModel(languages, logs, scripts)


def _has_letter(block: Block) -> np.ndarray:
    found = sum_by(ASCII_LETTER[block.data].astype(np.int64), block.offsets) > 0
    for i in np.flatnonzero(~found):
        text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def _judged(model: LanguageModel, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The index of each text's language, -1 where it has none, and the language's share of the text."""
    words, n = block.words(), max(len(model.languages), 1)
    size = np.zeros((len(block), n))
    if model.languages and len(words.starts):
        cell = words.texts() * n + model.of_words(block, words)
        size = np.bincount(cell, words.ends - words.starts, len(block) * n).reshape(-1, n)
    known = _has_letter(block) & (size.sum(1) > 0)
    top = size.argmax(1)
    score = size[np.arange(len(block)), top] / np.maximum(size.sum(1), 1)
    return np.where(known, top, -1), np.where(known, score, 0.0)


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows, with all their columns, whose text has a language.

    Null texts and those without a letter have none. If no language was learned, every other text stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                stays = _judged(model, block)[0] >= 0 if model.languages else _has_letter(block)
                yield batch.slice(block.first, len(block)).filter(pa.array(stays))

    return docs.mapInArrow(keep, docs.schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and score.

    lang_pred is the language of most of the text, by bytes of words, and score its share. A null
    text, one without a letter, and every text if nothing was learned, is UNDETERMINED with score
    0. Between languages with equal shares the first in the alphabet wins. Repeated rows are judged
    each for itself, an empty table gives an empty result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for block in blocks(batch["text"], BLOCK_BYTES):
                found, score = _judged(model, block)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][block.first : block.first + len(block)],
                    "lang_pred": pa.array(names[found], pa.string()),
                    "score": score,
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The spans of each text: doc_id, first_word, n_words and lang. Texts without words have none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"], BLOCK_BYTES):
                words = block.words()
                if not len(words.starts) or not shared.value.languages:
                    continue
                path, text = shared.value.of_words(block, words), words.texts()
                first = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (text[1:] != text[:-1])))
                yield pa.record_batch({
                    "doc_id": pa.array(ids[block.first + text[first]], pa.int64()),
                    "first_word": first - words.bounds[text[first]],
                    "n_words": np.diff(np.append(first, len(path))),
                    "lang": pa.array(np.array(shared.value.languages, object)[path[first]], pa.string()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(spans, "doc_id long, first_word long, n_words long, lang string")
