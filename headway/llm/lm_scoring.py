"""Cross-entropy difference of documents under a target and a background language model.

Both are word bigram models over one vocabulary, that of all documents, with
the same smoothing: a word pair falls back to the word, and the word to its
spelling, for which there are trigram models over 128 symbols. Background
counts are scaled to the size of the target text. A document whose words cost
less under the target model than under the background model reads like the
target documents.

Vocabulary and pair counts grow with the corpus and never reach the driver.
Documents are cut into frames of bounded size. Each frame sends the counts of
its words and word pairs, packed by hash range, to the task that adds up the
range, and gets the counts in all frames back in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.shared_tables import BROADCAST_ROWS, written
from headway.llm.text_batches import slices, utf8_view

SYMBOLS = 128
TRIGRAMS = SYMBOLS**3
START = "\n\n"
SMOOTHING = 10.0
# white space and control characters are 0 and 1, printable ASCII 2 to 96, other bytes 97 to 127
SYMBOL = np.array([0 if c in (9, 10, 13, 32) else 1 if c < 32 or c == 127 else c - 31 if c < 127 else 97 + c % 31 for c in range(256)],
                  np.int32)

IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
FRAME_BYTES = 8 << 20
PIECE_BYTES = 1 << 20  # the words of a frame are found piece by piece, in little memory
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
U32 = np.uint64(32)
HASH_BITS = np.uint64(0xFFFFFFFFFFFF << 16)  # 48 bits tell grams apart; the rest would only cost space
LEAST_RANGE_BITS = 10
RANGE_BYTES = 32 << 20  # text whose pairs one hash range holds, about


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One trigram for each byte of each text, ending there; where each text's begin, and how many it has."""
    padded = pc.binary_join_element_wise(START, pc.fill_null(texts, ""), "")
    body, offsets = utf8_view(padded)
    symbols = SYMBOL[body]
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    return codes, offsets[:-1], np.diff(offsets) - len(START)


def losses(counts: np.ndarray) -> np.ndarray:
    """The loss in bits of each trigram's last symbol, smoothed by shorter contexts."""
    three = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    two, one = three.sum(axis=0), three.sum(axis=(0, 1))
    p1 = (one + 0.5) / (one.sum() + 0.5 * SYMBOLS)
    p2 = (two + SMOOTHING * p1) / (two.sum(axis=1, keepdims=True) + SMOOTHING)
    p3 = (three + SMOOTHING * p2[None]) / (three.sum(axis=2, keepdims=True) + SMOOTHING)
    return -np.log2(p3).astype(np.float32).reshape(-1)


def _with_target(docs: DataFrame, target: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text`` and ``chosen``, which is 1 for target documents and else NULL."""
    keys = written(target.select(F.col(key).alias("key")).distinct(), "target").withColumn("chosen", F.lit(1))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), "key", "left")
    return written(rows.join(keys, "key", "left"), "documents")  # a shuffle gives rows in another order each time


def count_trigrams(docs: DataFrame, target: DataFrame, key: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Trigram counts of all documents and of those whose key is in ``target``, over whole texts."""
    return tuple(_count(_with_target(docs, target, key, text))[:, :TRIGRAMS])


def _count(rows: DataFrame) -> np.ndarray:
    """How often each trigram occurs in all documents and in the chosen ones, and last the number of words.

    Tasks add up their own rows first; at most ``TRIGRAMS`` + 1 sums reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, TRIGRAMS + 1), np.int64)
        for batch in batches:
            chosen = batch.column("chosen").is_valid().to_numpy(zero_copy_only=False)
            for of_target in (False, True):
                for part in slices(batch.filter(pa.array(chosen == of_target)), "text"):
                    codes, begin, sizes = trigrams(part.column("text"))
                    own = np.ones(len(codes), bool)
                    over = (begin + sizes)[:-1]  # two trigrams reach from each text into the next
                    own[over], own[over + 1] = False, False
                    totals[int(of_target), :-1] += np.bincount(codes[own], minlength=TRIGRAMS)
                    totals[int(of_target), -1] += word_starts(*utf8_view(pc.binary_join_element_wise(START, pc.fill_null(part.column("text"), ""), ""))).sum()
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[:, used].sum(axis=0)), pa.array(totals[1, used])],
                                         names=["code", "everywhere", "chosen"])

    partial = rows.select("text", "chosen").mapInArrow(count, "code long, everywhere long, chosen long")
    sums = partial.groupBy("code").agg(F.sum("everywhere").alias("everywhere"), F.sum("chosen").alias("chosen")).toArrow()
    tables = np.zeros((2, TRIGRAMS + 1))
    tables[:, sums["code"].to_numpy()] = sums["everywhere"].to_numpy(), sums["chosen"].to_numpy()
    return tables


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> U32) * BASE
    return x ^ x >> U32


def word_starts(body: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a word begins at each byte of texts that have ``START`` before them."""
    in_word, begins = IN_WORD[body], np.zeros(len(body), bool)
    begins[1:] = in_word[:-1] & ~in_word[1:]
    begins[offsets[:-1]] = False
    begins[offsets[:-1][np.diff(offsets) > len(START)] + len(START)] = True
    return begins


def text_words(texts: pa.Array, spelling: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts end to end, as hashes.

    A word is a run of letters, digits and characters beyond ASCII with what
    stands before it; what ends a text is a word, too. Also returns the loss
    of each word's spelling under each table of ``spelling``, and how many
    words each text has.
    """
    padded = pc.binary_join_element_wise(START, pc.fill_null(texts, ""), "")
    body, offsets = utf8_view(padded)
    start = np.flatnonzero(word_starts(body, offsets))
    text = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(body)), offsets[text + 1])[: len(start)]

    powers = np.full((2, len(body) + 1), [[BASE], [UNBASE]], np.uint64)  # odd numbers have inverses modulo 2^64
    np.multiply.accumulate(powers, axis=1, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((body + np.uint64(1)) * powers[0, :-1], dtype=np.uint64)])
    word = _mixed((sums[end] - sums[start]) * powers[1, start])

    symbols = SYMBOL[body]
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    spelt = np.empty((len(spelling), len(start)), np.float32)
    for row, table in zip(spelt, spelling):
        total = np.concatenate([np.zeros(1), np.cumsum(table[codes], dtype=np.float64)])
        row[:] = total[end - len(START)] - total[start - len(START)]
    return word, spelt, np.bincount(text, minlength=len(texts))


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte of their place value."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, kind: np.dtype) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(-1)


def _stream(batch: pa.RecordBatch) -> bytes:
    """A batch as one binary value, which Spark moves faster than nested columns."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


COUNTS = np.dtype([("n", "<i8"), ("of_target", "<i8"), ("spelt_target", "<f4"), ("spelt_background", "<f4")])
SENT = np.dtype([("hash", "<u8"), *[(name, COUNTS[name]) for name in COUNTS.names]])


class Grams:
    """The distinct words, words before another and word pairs of some texts.

    ``words`` are the hashes of distinct words and ``codes`` the texts' words
    as places in it. The start of a text counts as a word before its first.
    ``pair`` has the place of each word's pair, whose two words are ``first``
    and ``second``. ``order`` sorts all grams by ``hashes``: words come
    before the others.
    """

    def __init__(self, words: np.ndarray, codes: np.ndarray, sizes: np.ndarray):
        self.n_words, self.codes = len(words), codes
        before = np.concatenate([[len(words)], codes[:-1]]).astype(np.int64)[: len(codes)]
        before[(np.cumsum(sizes) - sizes)[sizes > 0]] = len(words)
        distinct, self.pair = np.unique(before * len(words) + codes, return_inverse=True)
        self.first, self.second = np.divmod(distinct, max(len(words), 1))
        contexts = np.append(words, np.uint64(0))
        others = np.concatenate([_mixed(contexts + np.uint64(1)), _mixed(contexts[self.first] * UNBASE + words[self.second])])
        self.hashes = np.concatenate([words >> np.uint64(1), others >> np.uint64(1) | np.uint64(1 << 63)]) & HASH_BITS
        self.order = np.argsort(self.hashes, kind="stable")

    def counts(self, weights: np.ndarray | None = None) -> np.ndarray:
        """How often each gram occurs, or the sum of the weights of the words that end it."""
        pairs = np.bincount(self.pair, weights, len(self.first))
        return np.concatenate([np.bincount(self.codes, weights, self.n_words), np.bincount(self.first, pairs, self.n_words + 1), pairs])


def _frames(spelling, range_bits: int, documents: bool):
    """Cuts documents into frames: a row for each hash range of a frame's grams or, with ``documents``, one for its documents.

    Both kinds come from passes of their own over the same rows, which costs
    less than storing one while the other is used. ``check`` shows whether
    the passes saw the same frame.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = None
        for batch in batches:
            for part in slices(batch, "text", FRAME_BYTES):
                number = part.column("part")[0].as_py() << 32 if number is None else number + 1
                found = [text_words(piece.column("text"), [] if documents else spelling.value) for piece in slices(part, "text", PIECE_BYTES)]
                word, spelt, sizes = (np.concatenate(x, axis=-1) for x in zip(*found))
                del found
                chosen = part.column("chosen").is_valid().to_numpy(zero_copy_only=False)
                distinct, codes, n = np.unique(word, return_inverse=True, return_counts=True)
                common = np.argsort(-n, kind="stable")  # small numbers for common words compress well
                place = np.empty(len(n), np.uint32)
                place[common] = np.arange(len(n))
                codes, words = place[codes], distinct[common]
                check = zlib.crc32(codes)
                if documents:
                    held = pa.RecordBatch.from_arrays([part.column("key"), pa.array(chosen), pa.array(sizes)], ["key", "chosen", "sizes"])
                    rows = {"size": [len(words)], "grams": [packed(words)], "documents": [_stream(held)], "words": [packed(codes)]}
                else:
                    grams = Grams(words, codes, sizes)
                    sent = np.zeros(len(grams.order), SENT)  # filled in order, column by column
                    sent["hash"], sent["n"] = grams.hashes[grams.order], grams.counts()[grams.order]
                    sent["of_target"] = grams.counts(np.repeat(chosen, sizes))[grams.order]
                    for name, costs in zip(("spelt_target", "spelt_background"), spelt):
                        sent[name][: len(words)] = np.bincount(codes, costs, len(words))[grams.order[: len(words)]]
                    of_range = (sent["hash"] >> np.uint64(64 - range_bits)).astype(np.int32)
                    sent["hash"][1:] -= sent["hash"][:-1].copy()  # steps are shorter than hashes
                    cuts = np.flatnonzero(np.diff(of_range, prepend=-1, append=-1))
                    sent["hash"][cuts[:-1]] = grams.hashes[grams.order[cuts[:-1]]]
                    rows = {"range": of_range[cuts[:-1]], "size": np.diff(cuts), "grams": [packed(sent[a:b]) for a, b in zip(cuts, cuts[1:])]}
                size = len(rows["size"])
                rows |= {"frame": np.full(size, number), "check": np.full(size, check)}
                yield pa.RecordBatch.from_arrays([pa.array(rows[name], t) if name in rows else pa.nulls(size, t) for name, t in FRAME_FIELDS],
                                                 schema=pa.schema(FRAME_FIELDS))

    return frames


FRAME_FIELDS = [
    ("frame", pa.int64()), ("check", pa.int64()), ("range", pa.int32()), ("size", pa.int32()), ("grams", pa.binary()),
    ("documents", pa.binary()), ("words", pa.binary()),
]
FRAME = "frame long, check long, range int, size int, grams binary, documents binary, words binary"


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the counts of each frame's grams by those in all frames; rows come sorted by range."""

    def added(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        run = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        sizes = run.column("size").to_numpy()
        sent = [unpacked(data.as_buffer(), n, SENT) for data, n in zip(run.column("grams"), sizes.tolist())]
        hashes = np.concatenate([np.cumsum(s["hash"], dtype=np.uint64) for s in sent])
        distinct, place = np.unique(hashes, return_inverse=True)
        total = np.zeros(len(distinct), COUNTS)
        for name in COUNTS.names:
            total[name] = np.bincount(place, np.concatenate([s[name] for s in sent]), len(distinct))
        for name in ("spelt_target", "spelt_background"):
            total[name] /= np.maximum(total["n"], 1)
        ends = np.cumsum(sizes)
        data = [packed(total[place[a:b]]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        return run.set_column(run.schema.get_field_index("grams"), "grams", pa.array(data, pa.binary()))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        of_range = batch.column("range").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(of_range)) + 1).tolist(), len(of_range)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                if held and held[0].column("range")[0].as_py() != of_range[a]:
                    yield added(held)
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield added(held)


def _smoothed(count: np.ndarray, of: np.ndarray | float, fallback: np.ndarray) -> np.ndarray:
    """The loss in bits of what occurs ``count`` times among ``of``, smoothed by a loss known without them."""
    with np.errstate(divide="ignore"):  # 2^-fallback may be too small for a double, its logarithm is not
        return np.log2(of + SMOOTHING) - np.logaddexp2(np.log2(count), np.log2(SMOOTHING) - fallback)


def pair_losses(grams: Grams, counts: np.ndarray, total: int, of_target: int) -> list[np.ndarray]:
    """The losses of the second word of each pair, from the grams' counts in the corpus.

    The first are the target model's in documents outside the target, the
    second its losses in target documents, the third the background model's.
    Every word is predicted from all others: its own occurrence does not
    count. A word's spelling costs what it does on average where it occurs.
    """
    words, contexts, pairs = np.split(counts, [grams.n_words, 2 * grams.n_words + 1])
    words, contexts = words[grams.second], contexts[grams.first]

    def loss(count, spelt: str) -> np.ndarray:
        word = _smoothed(count(words), float(of_target), words[spelt].astype(np.float64))
        return _smoothed(count(pairs), count(contexts), word)

    return [loss(lambda c: c["of_target"].astype(np.float64), "spelt_target"),
            loss(lambda c: np.maximum(c["of_target"] - 1.0, 0), "spelt_target"),
            loss(lambda c: (c["n"] - 1.0) * (of_target / max(total, 1)), "spelt_background")]


def _score(key: str, total: int, of_target: int):
    """Scores the documents of whole frames; the counts of each frame's grams come first, in order."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, checks = [], set()
        for batch in batches:
            for i, (of_range, size) in enumerate(zip(batch.column("range").to_pylist(), batch.column("size").to_pylist())):
                data = batch.column("grams")[i].as_buffer()
                checks.add(batch.column("check")[i].as_py())
                if of_range is not None:
                    held.append(unpacked(data, size, COUNTS))
                    continue
                if len(checks) > 1:
                    raise RuntimeError("the documents changed their order between two passes: store them first")
                checks = set()
                keys, chosen, sizes = pa.ipc.open_stream(batch.column("documents")[i].as_buffer()).read_next_batch().columns
                sizes = sizes.to_numpy()
                codes = unpacked(batch.column("words")[i].as_buffer(), int(sizes.sum()), np.dtype("<u4"))
                grams = Grams(unpacked(data, size, np.dtype("<u8")), codes, sizes)
                counts = np.empty(len(grams.order), COUNTS)
                counts[grams.order] = np.concatenate(held)
                held, ends, means = [], np.cumsum(sizes), []
                for losses_of in pair_losses(grams, counts, total, of_target):
                    sums = np.concatenate([np.zeros(1), np.cumsum(losses_of[grams.pair])])
                    means.append((sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1))
                target, own, background = means
                target = np.where(chosen.to_numpy(zero_copy_only=False), own, target)
                columns = [pa.array(m, mask=sizes == 0) for m in (target, background, target - background)]
                yield pa.RecordBatch.from_arrays([keys, pa.array(sizes), *columns],
                                                 names=[key, "n_tokens", "target_loss", "background_loss", "difference"])

    return score


def score_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How much closer each whole document is to the target documents than to the corpus.

    ``target`` lists the keys of the target documents in its column ``key``.
    Returns one row per input row: the key, ``n_tokens`` (words, see
    ``text_words``), ``target_loss`` and ``background_loss`` (mean bits a
    word) and ``difference`` (target minus background; lower is closer to the
    target). Empty and NULL texts have no words and NULL losses. Without any
    target text both models know only spelling, the target model not even
    that. Other columns are not read. ``docs`` is read several times and has
    to keep its order, as stored tables do; else the job stops with an error.
    """
    rows = _with_target(docs, target, key, text)
    counts = _count(rows)
    (everywhere, chosen), (total, of_target) = counts[:, :-1], counts[:, -1].astype(int).tolist()
    scale = chosen.sum() / max(everywhere.sum(), 1)
    spelling = docs.sparkSession.sparkContext.broadcast(np.stack([losses(chosen), losses(everywhere * scale)]))

    kind = rows.schema["key"].dataType.simpleString()
    range_bits = max(LEAST_RANGE_BITS, int(everywhere.sum() / RANGE_BYTES).bit_length() + 1)
    numbered = rows.withColumn("part", F.spark_partition_id())
    ranges = numbered.mapInArrow(_frames(spelling, range_bits, False), FRAME).select("frame", "check", "range", "size", "grams")
    counted = ranges.repartition("range").sortWithinPartitions("range").mapInArrow(_added_up, ranges.schema)
    together = counted.unionByName(numbered.mapInArrow(_frames(spelling, range_bits, True), FRAME), allowMissingColumns=True)
    ordered = together.repartition("frame").sortWithinPartitions("frame", F.asc_nulls_last("range"))
    return ordered.mapInArrow(_score(key, total, of_target), f"`{key}` {kind}, n_tokens long, target_loss double, "
                                                             "background_loss double, difference double")
