"""Aligns the tokens that two tokenizers give the same texts, and counts aligned pairs over the corpus.

Copies are common, so documents are shuffled by their full text and each
distinct text is tokenised and aligned once; its links count once for every
copy. Documents get their measures back by the digest of their text.

Tokens are compared by the bytes they cover. Tokens of the two sides that
overlap are linked; places where tokens of both sides end cut a text into
groups. Both tokenizers begin a new token at a single space between visible
characters, so texts are cut there, and the alignment of a word is worked out
once for a batch of texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.shared_tables import written
from headway.llm.text_batches import slices, utf8_view
from headway.llm.tokens import piece_offsets

B_BITS = 15  # a link is one number: the first tokenizer's id, then the second's in so many bits
BLOCK_LINKS = 4_000_000
SLICE_BYTES = 2 << 20
KEPT_PIECES = 300_000
KEPT_LINKS = 4_000_000
MERGE_LINKS = 4_000_000


def sentence_token_bytes(model) -> list[bytes]:
    """The bytes each id of a SentencePiece model stands for: ``<0xHH>`` is one byte, U+2581 a space."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]


def byte_level_token_bytes(tokenizer) -> list[bytes]:
    """The bytes each id of a byte-level tokenizer stands for.

    Its entries write printable Latin-1 characters as themselves and the
    other bytes, in order, as the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    decode = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    vocabulary = {i: token for token, i in tokenizer.get_vocab().items()}
    return [bytes(decode[c] for c in vocabulary[i]) for i in range(len(vocabulary))]


def _repeat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` many, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


class Rows:
    """Numbers end to end with the bounds of each row, to which rows can be added."""

    def __init__(self, kind: type):
        self.values, self.bounds = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the given rows end to end, and how many each has."""
        sizes = np.diff(self.bounds)[rows]
        return self.values[_repeat_ranges(self.bounds[:-1][rows], sizes)], sizes


class Aligner:
    """Two tokenizers and the alignment of their tokens for batches of texts.

    The alignments of pieces seen before are kept, up to ``KEPT_PIECES``
    pieces and ``KEPT_LINKS`` links.
    """

    def __init__(self, tokenizer_json: str, sentence_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=sentence_model)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.bytes_a = pa.array(byte_level_token_bytes(self.a), pa.large_binary())
        self.bytes_b = pa.array(sentence_token_bytes(self.b), pa.large_binary())
        if len(self.bytes_b) > 1 << B_BITS or len(self.bytes_a) > 1 << 32 - B_BITS:
            raise ValueError("links need vocabularies of at most 131,072 and 32,768 tokens")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.measures = np.zeros((5, 0), np.int64)  # tokens of either side, groups, links, and 1 for a piece that a side changes
        self.links, self.groups = Rows(np.uint32), Rows(np.uint8)

    @staticmethod
    def _tokens(coded: list[list[int]], token_bytes: pa.Array, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids end to end, each id's end (piece number, then bytes in it), ids a piece, and which pieces they reproduce."""
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = np.fromiter(chain.from_iterable(coded), np.int64, bounds[-1])
        found = token_bytes.take(pa.array(ids))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(bounds), found), pa.scalar(b"", pa.large_binary()))
        whole = pc.equal(joined, pieces.cast(pa.large_binary())).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.binary_length(found).to_numpy())
        before = np.concatenate([[0], ends])[bounds[:-1]]
        return ids, (np.repeat(np.arange(len(pieces)), counts) << 32) + ends - np.repeat(before, counts), counts, whole

    def _learn(self, pieces: list[str]) -> None:
        """Aligns new pieces, each with the space before it, and keeps the result."""
        n, column = len(pieces), pa.array(pieces, pa.large_string())
        coded_a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        ids_a, end_a, n_a, whole_a = self._tokens(coded_a, self.bytes_a, column)
        ids_b, end_b, n_b, whole_b = self._tokens(self.b.encode([p[1:] for p in pieces], num_threads=1), self.bytes_b, column)
        whole = whole_a & whole_b
        keep_a, keep_b = np.repeat(whole, n_a), np.repeat(whole, n_b)
        ids_a, end_a, ids_b, end_b = ids_a[keep_a], end_a[keep_a], ids_b[keep_b], end_b[keep_b]
        n_a, n_b = n_a * whole, n_b * whole

        # between two neighbouring ends of either side lies the overlap of one pair of tokens
        cuts = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        at_a, at_b = np.searchsorted(end_a, cuts), np.searchsorted(end_b, cuts)
        common = cuts[(end_a[at_a] == cuts) & (end_b[at_b] == cuts)]
        n_link, n_group = (np.bincount(c >> 32, minlength=n) for c in (cuts, common))
        groups, group_ends = self._group_texts(ids_a, end_a, ids_b, end_b, common)
        group_sizes = np.diff(np.concatenate([[0], group_ends])[np.concatenate([[0], np.cumsum(n_a + n_b)])])
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + n)))
        self.measures = np.concatenate([self.measures, np.stack([n_a, n_b, n_group, n_link, ~whole])], axis=1)
        self.links.add(ids_a[at_a] << B_BITS | ids_b[at_b], n_link)
        self.groups.add(groups, group_sizes)

    def align(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        """Measures and links of each text, read with a space before it; texts that a side can't reproduce have no tokens.

        ``links`` holds each text's distinct links, ascending, end to end,
        ``times`` how often each occurs in it and ``link_bounds`` where each
        text's links start.
        """
        body, offsets = utf8_view(pc.binary_join_element_wise("", texts, " "))
        starts = piece_offsets(body, offsets)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(body)))
        pieces, bounds = pieces.dictionary_encode(), np.searchsorted(starts, offsets)
        names = [p or " " for p in pieces.dictionary.to_pylist()]  # a text that is NULL is empty here, and has no tokens below
        if len(self.known) > KEPT_PIECES or len(self.links.values) > KEPT_LINKS:
            self._forget()
        if new := [p for p in dict.fromkeys(names) if p not in self.known]:
            self._learn(new)
        used = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[pieces.indices.to_numpy()]

        *measures, changed = (_segment_sums(m[used], bounds) for m in self.measures)
        good = (changed == 0) & (pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0)
        result = {name: m * good for name, m in zip(MEASURES, measures)}
        text, sizes = self.groups.take(used)
        ends, text = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist(), memoryview(text)
        result["groups"] = [text[a : b - 1] if ok else text[:0] for a, b, ok in zip(ends, ends[1:], good.tolist())]

        links, sizes = self.links.take(used)
        owner = np.repeat(np.arange(len(texts)), _segment_sums(sizes, bounds))
        links = np.sort((owner << 32 | links)[good[owner]])
        first = np.flatnonzero(np.diff(links, prepend=-1))
        links, times = links[first], np.diff(first, append=len(links))
        result["link_bounds"] = np.searchsorted(links >> 32, np.arange(len(texts) + 1))
        return result | {"links": links.astype(np.uint32), "times": times.astype(np.uint32)}

    @staticmethod
    def _group_texts(ids_a, end_a, ids_b, end_b, common) -> tuple[np.ndarray, np.ndarray]:
        """Groups as text, ids in decimal: ``a1,a2|b1;`` and so on, and where each token's part ends."""
        upto_a, upto_b = np.searchsorted(end_a, common, side="right"), np.searchsorted(end_b, common, side="right")
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        mark = np.full(len(order), ord(","), np.uint8)
        place_a = np.arange(len(ids_a)) + np.concatenate([[0], upto_b])[group_a]
        place_b = np.arange(len(ids_b)) + upto_a[group_b]
        order[place_a], order[place_b] = ids_a, ids_b
        mark[place_a[upto_a - 1]], mark[place_b[upto_b - 1]] = ord("|"), ord(";")
        digits = np.stack([*(order // 10**k % 10 + 48 for k in range(4, -1, -1)), mark], axis=1).astype(np.uint8)
        shown = np.stack([*(order >= 10**k for k in range(4, 0, -1)), np.ones(len(order), bool), np.ones(len(order), bool)], axis=1)
        return digits[shown], np.cumsum(shown.sum(axis=1))


@lru_cache(maxsize=2)
def aligner(tokenizer_json: str, sentence_model: bytes) -> Aligner:
    """One aligner a worker process, kept from task to task."""
    return Aligner(tokenizer_json, sentence_model)


def pack_links(links: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending links and their counts, compressed: most steps and counts are small."""
    steps = np.diff(links, prepend=np.uint32(0)).astype("<u4")
    planes = np.concatenate([steps, times.astype("<u4")]).view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpack_links(packed: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), np.uint8).reshape(4, -1)
    both = np.ascontiguousarray(planes.T).view("<u4").ravel()
    return np.cumsum(both[:n], dtype=np.uint32), both[n:]


def _links_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for packed, n in zip(batch.column("links"), batch.column("n_distinct").to_pylist()):
        yield unpack_links(packed.as_buffer(), n)


def align_texts(docs: DataFrame, tokenizer_path: str, sentence_model_path: str, text: str = "text") -> DataFrame:
    """Aligns each distinct text once.

    Returns ``digest`` (SHA-256 of the text), ``copies`` (rows with it),
    ``n_a``, ``n_b`` (tokens of either side), ``n_groups``, ``n_links``,
    ``groups_sha256`` and the packed distinct links. NULL and empty texts are
    left out. Equal texts are counted before the shuffle, so a text that very
    many rows share costs a task no more than another.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(sentence_model_path, "rb") as f:
        sentence_model = f.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(tokenizer_json, sentence_model)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = both.align(part.column("text"))
                at = found["link_bounds"]
                digests = [hashlib.sha256(g).hexdigest() if len(g) else "" for g in found["groups"]]
                packed = [pack_links(found["links"][a:b], found["times"][a:b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), part.column("copies"), *(pa.array(found[c], pa.int64()) for c in MEASURES),
                     pa.array(digests, pa.string()), pa.array(np.diff(at), pa.int64()), pa.array(packed, pa.binary())],
                    names=["digest", "copies", *MEASURES, "groups_sha256", "n_distinct", "links"])

    filled = docs.select(F.col(text).alias("text")).where("text <> ''")
    distinct = filled.groupBy("text").agg(F.count("*").alias("copies")).select(F.unhex(F.sha2("text", 256)).alias("digest"), "copies", "text")
    return distinct.mapInArrow(align, f"digest binary, copies long, {', '.join(m + ' long' for m in MEASURES)}, "
                                      "groups_sha256 string, n_distinct long, links binary")


MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each link: ``a``, ``b`` (the ids) and ``n``. Copies of a text count each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, weights, held = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            values, where = np.unique(np.concatenate(links or [np.zeros(0, np.uint32)]), return_inverse=True)
            return values, np.bincount(where, np.concatenate(weights or [np.zeros(0)]), len(values))

        for batch in batches:
            for (found, _), copies in zip(_links_of(batch), batch.column("copies").to_pylist()):
                links.append(found)
                weights.append(np.full(len(found), copies, np.float64))
                held += len(found)
                if held > MERGE_LINKS:
                    values, sums = merged()
                    if len(values) > MERGE_LINKS // 2:
                        yield rows(values, sums)
                        values, sums = values[:0], sums[:0]
                    links, weights, held = [values], [sums], len(values)
        yield rows(*merged())

    def rows(values: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(sums.astype(np.int64))], names=["link", "n"])

    partial = aligned.select("copies", "n_distinct", "links").mapInArrow(count, "link long, n long")
    total = partial.groupBy("link").agg(F.sum("n").alias("n"))
    return total.select(F.shiftright("link", B_BITS).alias("a"), F.col("link").bitwiseAND((1 << B_BITS) - 1).alias("b"), "n")


def _blocks(counts: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges of first ids that hold at most ``most`` links each, or a single id's."""
    blocks, start, held = [], None, 0
    for row in counts.groupBy("a").count().orderBy("a").collect():  # a row an id of the vocabulary
        if start is None or held + row["count"] > most:
            start, held = row["a"], 0
            blocks.append((start, start))
        held += row["count"]
        blocks[-1] = (start, row["a"])
    return blocks


def score_links(aligned: DataFrame, counts: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """``digest``, ``n_best`` (links as frequent as any of their first id) and ``count_sum`` of each aligned text.

    The counts are sent to the tasks in blocks of at most ``block_links``
    links, each a pass over the packed links, so memory doesn't grow with
    the corpus.
    """
    passes = []
    for low, high in _blocks(counts, block_links):
        rows = counts.where(F.col("a").between(low, high)).select((F.shiftleft("a", B_BITS) + F.col("b")).alias("link"), "n").toArrow()
        order = np.argsort(rows["link"].to_numpy())
        link, n = rows["link"].to_numpy()[order].astype(np.uint32), rows["n"].to_numpy()[order]
        first = np.flatnonzero(np.diff(link >> B_BITS, prepend=-1))
        best = n == np.repeat(np.maximum.reduceat(n, first), np.diff(first, append=len(n)))
        block = aligned.sparkSession.sparkContext.broadcast((link, n, best))

        def score(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            link, n, best = block.value
            for batch in batches:
                found = list(_links_of(batch))
                links = np.concatenate([x for x, _ in found] or [link[:0]])
                times = np.concatenate([t for _, t in found] or [link[:0]]).astype(np.int64)
                at = np.minimum(np.searchsorted(link, links), len(link) - 1)
                times[link[at] != links] = 0
                bounds = np.concatenate([[0], np.cumsum([len(x) for x, _ in found])]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest"), pa.array(_segment_sums(times * best[at], bounds)), pa.array(_segment_sums(times * n[at], bounds))],
                    names=["digest", "n_best", "count_sum"])

        passes.append(aligned.select("digest", "n_distinct", "links").mapInArrow(score, "digest binary, n_best long, count_sum long"))
    if not passes:
        return aligned.select("digest", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    total = passes[0]
    for more in passes[1:]:
        total = total.unionByName(more)
    return total.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, tokenizer_path: str, sentence_model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer align in every document.

    Returns one row per input row: the key, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``. Every text
    is read with a space before it. NULL and empty texts, and texts that a
    tokenizer changes, have no tokens: zeros and an empty digest. Other
    columns are not read.
    """
    aligned = written(align_texts(docs, tokenizer_path, sentence_model_path, text), "aligned-texts")
    counts = written(link_counts(aligned), "token-links")
    measures = aligned.drop("copies", "n_distinct", "links").join(score_links(aligned, counts), "digest", "left")
    digests = docs.select(F.col(key).alias("_key"), F.unhex(F.sha2(text, 256)).alias("digest"))
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    return digests.join(measures, "digest", "left").select(F.col("_key").alias(key), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
