"""Lossless compression of token ids: context mixing in front of a range coder.

A block of ids is cut into lanes of equal length that are coded side by side,
one id of every lane a step, so that NumPy does the work of a step at once.
All lanes of a block share one adaptive model, which starts empty with every
block, so blocks decode independently of each other. The model holds

* order 2: the id last seen after the same two ids, with a confidence,
* order 1: the id last seen after the same id, with a confidence,
* order 0: how often each id occurred so far.

For every pair of confidences the model learns how often each prediction
holds, and these learned weights mix the three orders into one distribution,
whose intervals drive the range coder. A block carries a checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_LANES = 2048
LANE_IDS = 32
ID_LIMIT = 1 << 16
MIX_BITS = 16
ORDER0_BITS = 22
CONTEXT_BITS = 18
CONFIDENCES = 4
HEADER = struct.Struct("<4sIHII")
MAGIC = b"CMI1"
LOW32 = np.uint64(0xFFFFFFFF)
U32 = np.uint64(32)


class Mixer:
    """The adaptive model of one block, moved on by one id of every lane a step."""

    def __init__(self, lanes: int):
        self.next1 = np.zeros(ID_LIMIT, np.uint32)  # predicted id * 4 + confidence
        self.next2 = np.zeros(1 << CONTEXT_BITS, np.uint32)
        self.last = np.zeros(lanes, np.uint32)
        self.context = np.zeros(lanes, np.uint32)
        self.seen = np.ones((CONFIDENCES * CONFIDENCES, 3))  # outcomes: order 2, order 1, order 0
        self.bounds = np.zeros((CONFIDENCES * CONFIDENCES, 4), np.uint64)
        self.bounds[:, 3] = 1 << MIX_BITS
        self.counts = np.zeros(ID_LIMIT, np.int64)
        self.pending: list[np.ndarray] = []
        self.steps, self.refresh = 0, 1
        self._order0()

    def _order0(self) -> None:
        if self.pending:
            self.counts += np.bincount(np.concatenate(self.pending), minlength=ID_LIMIT)
            self.pending = []
        total = max(int(self.counts.sum()), 1)
        widths = self.counts * ((1 << ORDER0_BITS) - ID_LIMIT) // total + 1
        self.order0 = np.concatenate([[0], np.cumsum(widths)]).astype(np.uint64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose order-0 intervals hold the values; sorted look-ups stay in the cache."""
        order = np.argsort(value)
        found = np.empty(len(value), np.int64)
        found[order] = np.searchsorted(self.order0, value[order], side="right") - 1
        return np.minimum(found, ID_LIMIT - 1)

    def predict(self) -> None:
        """Sets the two predicted ids and the mixing state of every lane, and the intervals of each state."""
        entry2, entry1 = self.next2[self.context], self.next1[self.last]
        self.id2, self.id1 = entry2 >> 2, entry1 >> 2
        self.sure2, self.sure1 = entry2 & 3, entry1 & 3
        self.state = (self.sure2 * CONFIDENCES + self.sure1).astype(np.int64) * 4
        share = self.seen[:, :2] / self.seen.sum(axis=1, keepdims=True)
        self.bounds[:, 1:3] = np.cumsum(1 + (share * ((1 << MIX_BITS) - 3)).astype(np.int64), axis=1)

    def update(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        """Learns from the ids just coded; where lanes share a context, the last lane's id is kept."""
        self.seen += np.bincount(self.state + outcome, minlength=4 * len(self.seen)).reshape(-1, 4)[:, :3]
        if self.steps % 64 == 63:
            self.seen = self.seen / 2 + 0.5
        self.next2[self.context] = ids * 4 + (ids == self.id2) * np.minimum(self.sure2 + 1, 3)
        self.next1[self.last] = ids * 4 + (ids == self.id1) * np.minimum(self.sure1 + 1, 3)
        self.context = (self.last * np.uint32(2654435761) ^ ids * np.uint32(40503 << 8)) >> (32 - CONTEXT_BITS)
        self.last = ids
        self.pending.append(ids)
        self.steps += 1
        if self.steps == self.refresh:
            self._order0()
            self.refresh += max(1, min(self.steps // 4, 64))


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, size: np.ndarray, bits: int) -> None:
    unit = width >> np.uint64(bits)
    low += unit * start
    np.multiply(unit, size, out=width)


def _choose(low: np.ndarray, width: np.ndarray, model: Mixer, outcome: np.ndarray) -> None:
    bounds, at = model.bounds.reshape(-1), model.state + outcome
    start = bounds[at]
    _narrow(low, width, start, bounds[at + 1] - start, MIX_BITS)


def _settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose upper 32 bits are final; cuts the interval of those that straddle a boundary."""
    full = np.flatnonzero(width <= LOW32)
    if len(full):
        edge = (LOW32 - (low[full] & LOW32)) + np.uint64(1)
        width[full] = np.minimum(width[full], edge)
    return full


def _lanes(n: int) -> tuple[int, int]:
    lanes = max(1, min(MAX_LANES, n // LANE_IDS))
    return lanes, -(-n // lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One block: header, words of each lane, then the coded words lane after lane."""
    n = len(ids)
    lanes, steps = _lanes(n)
    grid = np.zeros(lanes * steps, np.uint32)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    model, words, owners = Mixer(lanes), [], []

    def shift() -> None:
        full = _settle(low, width)
        if len(full):
            words.append((low[full] >> U32).astype(np.uint32))
            owners.append(full.astype(np.uint16))
            low[full] <<= U32
            width[full] <<= U32

    for step in range(steps):
        now = grid[step]
        model.predict()
        outcome = (now != model.id2) * (1 + (now != model.id1))
        _choose(low, width, model, outcome)
        shift()
        rest = np.flatnonzero(outcome == 2)
        if len(rest):
            at, part_low, part_width = now[rest], low[rest], width[rest]
            _narrow(part_low, part_width, model.order0[at], model.order0[at + 1] - model.order0[at], ORDER0_BITS)
            low[rest], width[rest] = part_low, part_width
            shift()
        model.update(now, outcome)
    for _ in range(2):
        words.append((low >> U32).astype(np.uint32))
        owners.append(np.arange(lanes, dtype=np.uint16))
        low <<= U32
    owner = np.concatenate(owners)
    coded = np.concatenate(words)[np.argsort(owner, kind="stable")]
    sizes = np.bincount(owner, minlength=lanes).astype(np.uint32)
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return HEADER.pack(MAGIC, n, lanes, len(coded), check) + sizes.astype("<u4").tobytes() + coded.astype("<u4").tobytes()


def decode_block(data: memoryview) -> tuple[np.ndarray, int]:
    """The ids of the block at the start of ``data``, and the length of the block in bytes."""
    magic, n, lanes, n_words, check = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    sizes = np.frombuffer(data, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.frombuffer(data, "<u4", n_words, HEADER.size + 4 * lanes).astype(np.uint64)
    steps = -(-n // lanes)
    at = np.cumsum(sizes) - sizes
    code = (words[at] << U32) | words[at + 1]
    at += 2
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    model, grid = Mixer(lanes), np.empty((steps, lanes), np.uint32)

    def shift() -> None:
        full = _settle(low, width)
        if len(full):
            code[full] = (code[full] << U32) | words[np.minimum(at[full], n_words - 1)]
            at[full] += 1
            low[full] <<= U32
            width[full] <<= U32

    for step in range(steps):
        model.predict()
        value = (code - low) // (width >> np.uint64(MIX_BITS))
        bounds = model.bounds.reshape(-1)
        outcome = (value >= bounds[model.state + 1]).astype(np.int64) + (value >= bounds[model.state + 2])
        _choose(low, width, model, outcome)
        shift()
        now = model.id2 + (outcome != 0) * (model.id1 - model.id2)
        rest = np.flatnonzero(outcome == 2)
        if len(rest):
            part_low, part_width = low[rest], width[rest]
            value = (code[rest] - part_low) // (part_width >> np.uint64(ORDER0_BITS))
            found = model.find(value)
            now[rest] = found
            _narrow(part_low, part_width, model.order0[found], model.order0[found + 1] - model.order0[found],
                    ORDER0_BITS)
            low[rest], width[rest] = part_low, part_width
            shift()
        grid[step] = now
        model.update(now, outcome)
    ids = grid.T.reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != check:
        raise ValueError("a block of token ids is damaged: its checksum differs")
    return ids, HEADER.size + 4 * lanes + 4 * n_words
