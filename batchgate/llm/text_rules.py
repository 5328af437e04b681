"""Counts that base quality rules need, for whole texts."""

from __future__ import annotations

import numpy as np

from batchgate.llm.text_arrays import Block, Words, hash_ranges, mix, sum_by

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5


def _same_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a value is equal to an earlier one of its text, and whether it is equal to any other there."""
    key = mix(hashes + mix(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    earlier, other = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = True
    other[order[:-1][same]] = True
    return earlier, other


def _repeated_lines(block: Block, words: Words) -> np.ndarray:
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1][np.diff(block.offsets) > 0], breaks + 1]))
    starts = starts[starts < len(block.data)]
    if not len(starts):
        return np.zeros(len(block), np.int64)
    after = np.append(starts[1:], len(block.data))
    ends = after - (block.data[after - 1] == 0x0A)
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    text = np.searchsorted(block.offsets, starts, "right") - 1
    earlier, _ = _same_before(text, hash_ranges(block.data, starts, ends))
    return np.bincount(text[earlier], minlength=len(block))


def _words_in_repeats(words: Words) -> np.ndarray:
    first, hashes = words.windows(REPEAT_WINDOW)
    _, other = _same_before(words.texts()[first], hashes)
    edge = np.zeros(len(words.starts) + 1, np.int64)
    edge[first[other]] += 1
    edge[first[other] + REPEAT_WINDOW] -= 1
    return sum_by((np.cumsum(edge)[:-1] > 0).astype(np.int64), words.bounds)


def text_counts(block: Block, words: Words) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    new_char = ((block.data & 0xC0) != 0x80).astype(np.int64)
    chars = np.concatenate([[0], np.cumsum(new_char)])
    return {
        "n_words": words.counts(),
        "word_chars": sum_by(chars[words.ends] - chars[words.starts], words.bounds),
        "n_symbols": sum_by(SYMBOLS[block.data].astype(np.int64), block.offsets),
        "n_dup_lines": _repeated_lines(block, words),
        "n_repeat_words": _words_in_repeats(words),
    }
