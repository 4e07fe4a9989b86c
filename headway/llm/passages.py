"""Passages of whole texts, each described by its characters, its repeated words and its wording."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from headway.llm.text_batches import utf8_view

PASSAGE_BYTES = 512
# a class for each ASCII punctuation character, and for lower case, upper case, digits, white space and the rest
CLASSES = np.zeros(256, np.int64)
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
CLASSES[_MARKS] = np.arange(5, 5 + len(_MARKS))
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[[9, 10, 11, 12, 13, 32]] = 1, 2, 3, 4
N_CLASSES = 5 + len(_MARKS)
HASHED = 32  # features for words, and as many for their first three bytes
N_FEATURES = N_CLASSES + 4 + 2 * HASHED


def _hashed(passage: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Adds +1 or -1 for each value of a passage to one of ``HASHED`` sums, both chosen by the value's hash."""
    mixed = (value ^ value >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    sign = 1.0 - 2 * (mixed >> np.uint64(58) & np.uint64(1)).astype(float)
    return np.bincount(passage * HASHED + (mixed >> np.uint64(59)).astype(np.int64), sign, n * HASHED).reshape(n, HASHED)


def describe_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage of every text, and where each text's passages start, with the end.

    Features are the shares of the character classes, the shares of words
    equal to the one before and the one before that, words per byte, the
    passage's length, and hashed sums of its words and of their beginnings. An empty text is one passage of zeros.
    """
    body, offsets = utf8_view(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    number = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    start = np.repeat(offsets[:-1], counts) + number * np.repeat(sizes // counts, counts)
    length = np.diff(np.append(start, len(body)))
    owner = np.repeat(np.arange(len(length)), length)
    kinds = CLASSES[body]
    mix = np.bincount(owner * N_CLASSES + kinds, minlength=len(length) * N_CLASSES).reshape(-1, N_CLASSES)

    blank = kinds == 4
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])) if len(body) else np.zeros(0, np.int64)
    stop = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])) + 1 if len(body) else first
    # a word counts as equal by its length and up to eight of its bytes
    wide = np.concatenate([body, np.zeros(8, np.uint8)])
    head = np.zeros(len(first), np.uint64)
    for i in range(8):
        if i == 3:
            start3 = head + np.uint64(1)
        head = head * np.uint64(257) + np.where(first + i < stop, wide[first + i], 0).astype(np.uint64)
    head += (stop - first).astype(np.uint64) << np.uint64(48)
    same1 = np.concatenate([[False], head[1:] == head[:-1]])[: len(head)]
    same2 = np.concatenate([[False, False], head[2:] == head[:-2]])[: len(head)]
    of_word = owner[first]
    n_words = np.bincount(of_word, minlength=len(length))
    again = [np.bincount(of_word[same], minlength=len(length)) / np.maximum(n_words, 1) for same in (same1, same2)]
    wording = [_hashed(of_word, h, len(length)) / np.sqrt(np.maximum(n_words, 1))[:, None] for h in (head, start3)]
    share = mix / np.maximum(length, 1)[:, None]
    extra = np.stack([*again, n_words / np.maximum(length, 1), np.minimum(length / PASSAGE_BYTES, 1)], axis=1)
    return np.concatenate([share, extra, *wording], axis=1).astype(np.float32), bounds
