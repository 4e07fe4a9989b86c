"""Token counts and token ids of whole texts.

Tokenizing is the costliest pass over a corpus, and natural text repeats its
words. Texts are cut at boundaries no token crosses (a single space between
two visible characters), equal pieces of a batch are encoded once, and a
bounded memo carries encoded pieces from batch to batch. The result equals
encoding each whole text with the same tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.text_batches import slices, utf8_view

MEMO_PIECES = 400_000
MEMO_PIECE_CHARS = 64
ENCODE_CHARS = 1 << 18
CLASS = np.array([1 if 97 <= c | 32 <= 122 else 2 if c in b"!,.:;?" else 0 for c in range(256)], np.uint8)


def piece_offsets(body: np.ndarray, offsets: np.ndarray, marks: bool = False) -> np.ndarray:
    """Where the pieces start, with the end of the last: at text starts and before safe spaces.

    A space is safe between two visible characters. White space beyond ASCII
    starts with the bytes C2, E1, E2 or E3; a space next to a character that
    starts so is left inside its piece. With ``marks``, for tokenizers whose
    tokens hold letters or punctuation but never both, pieces also end
    between an ASCII letter and one of ``!,.:;?``.
    """
    at = np.flatnonzero(body == 32)
    at = at[(at > 2) & (at < len(body) - 1)]
    after, last, second, third = body[at + 1], body[at - 1], body[at - 2], body[at - 3]
    wide_after = (after == 0xC2) | ((after >= 0xE1) & (after <= 0xE3))
    wide_before = (last >= 0x80) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    plain = (after > 32) & (after != 0x7F) & (last > 32) & (last != 0x7F)
    cuts = [offsets, at[plain & ~wide_after & ~wide_before]]
    if marks:
        cuts.append(np.flatnonzero((CLASS[body[:-1]] == 1) & (CLASS[body[1:]] == 2)) + 1)
    cuts = np.sort(np.concatenate(cuts), kind="stable")
    return cuts[np.diff(cuts, prepend=-1) > 0]


class PieceEncoder:
    """Encodes the distinct pieces of text batches with a tokenizer, remembering what it has seen."""

    def __init__(self, tokenizer_json: str, lengths_only: bool = False):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths_only = lengths_only
        self.memo: dict[str, bytes | int] = {}

    def _encode(self, pieces: list[str]) -> list:
        memo = self.memo
        values = [memo.get(piece) for piece in pieces]
        new = [i for i, value in enumerate(values) if value is None]
        while new:
            size = stop = 0
            while stop < len(new) and size < ENCODE_CHARS:
                size += len(pieces[new[stop]]) + 1
                stop += 1
            part, new = new[:stop], new[stop:]
            if len(memo) > MEMO_PIECES:
                memo.clear()
            coded = self.tokenizer.encode_batch_fast([pieces[i] for i in part], add_special_tokens=False)
            for i, encoding in zip(part, coded):
                value = len(encoding) if self.lengths_only else np.array(encoding.ids, np.uint32).tobytes()
                values[i] = value
                if len(pieces[i]) <= MEMO_PIECE_CHARS:
                    memo[pieces[i]] = value
        return values

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        body, offsets = utf8_view(texts)
        starts = piece_offsets(body, offsets, marks=True)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(body)))
        return pieces.dictionary_encode(), np.searchsorted(starts, offsets)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; for an encoder that keeps lengths only."""
        pieces, bounds = self._pieces(texts)
        lengths = np.array(self._encode(pieces.dictionary.to_pylist()), np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths[pieces.indices.to_numpy()] if len(pieces) else [])])
        return np.diff(ends[bounds]).astype(np.int64)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and the number of tokens of each text."""
        pieces, bounds = self._pieces(texts)
        coded = self._encode(pieces.dictionary.to_pylist())
        lengths = np.array([len(c) // 4 for c in coded], np.int64)
        flat = np.frombuffer(b"".join(coded), np.uint32)
        used = pieces.indices.to_numpy() if len(pieces) else np.zeros(0, np.int64)
        taken = lengths[used]
        ends = np.concatenate([[0], np.cumsum(taken)]).astype(np.int64)
        begins = (np.cumsum(lengths) - lengths)[used]
        where = np.repeat(begins - ends[:-1], taken) + np.arange(ends[-1])
        return flat[where], np.diff(ends[bounds])


@lru_cache(maxsize=4)
def piece_encoder(tokenizer_json: str, lengths_only: bool) -> PieceEncoder:
    """One encoder a worker process and use, kept from task to task."""
    return PieceEncoder(tokenizer_json, lengths_only)


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it exceeds a context of ``limit`` tokens.

    Returns one row per input row: the key, ``n_bytes``, ``n_tokens``,
    ``over_limit``. A NULL text counts as empty (0 bytes, 0 tokens); repeated
    rows are counted each; other columns are not read. No special tokens are
    added; their strings inside a text are encoded as the tokenizer does by
    default. ``tokenizer_path`` names a tokenizer file read by this process
    and sent to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_json, True)
        for batch in batches:
            for part in slices(batch, "text"):
                n_tokens = encoder.counts(part.column("text"))
                n_bytes = np.diff(utf8_view(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                    names=[key, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
