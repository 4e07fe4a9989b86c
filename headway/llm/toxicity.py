"""Toxic spans in documents, tagged by a linear-chain conditional random field.

Labels come for whole documents only, so tokens are labelled first: a word,
or a beginning that words share, marks toxic tokens when it occurs in so many
toxic documents and no others that chance can't explain it. The field is then
trained on the labelled tokens. Its features are hashed words, their
beginnings and their neighbours, so that inflected and unseen forms count. The
marginals of forward and backward sums give each token's probability; a
document scores as its most probable token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.text_batches import slices, utf8_view

BITS = 18
STARTS = (4, 5, 6)  # lengths in bytes of the word beginnings that count as features
WORD_BYTES = 16  # words that agree in length and in so many bytes count as equal
LETTER = np.array([c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256)], np.uint64)
CHANCE = 0.01
PURITY = 0.9


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters in all texts: feature hashes (word first, then beginnings), starts, ends and each text's first word.

    Starts and ends are byte positions in the texts end to end. A-Z count as
    a-z. The last array has one more item, the number of words.
    """
    body, offsets = utf8_view(texts)
    code = np.concatenate([LETTER[body], np.zeros(WORD_BYTES, np.uint64)])
    letter = code[: len(body)] > 0
    edge = np.zeros(len(body) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], letter])[:-1] & ~edge[:-1]
    after = np.concatenate([letter, [False]])[1:] & ~edge[1:]
    start, end = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    length, rolling, hashes = end - start, np.zeros(len(start), np.uint64), []
    for i in range(WORD_BYTES):
        if i in STARTS:
            hashes.append(rolling + np.uint64(i))
        rolling = (rolling + np.where(i < length, code[start + i], 0).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        rolling ^= rolling >> np.uint64(29)
    features = np.stack([rolling + length.astype(np.uint64), *hashes]) * np.uint64(0xD6E8FEB86659FD93)
    return features, start, end, np.searchsorted(start, offsets)


def chain_odds(score: np.ndarray, first: np.ndarray, step: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of label 1 against 0 for every token of many chains laid end to end.

    ``score`` favours label 1 at a token, ``first`` marks where chains start,
    ``step`` holds the log weights of passing from one label to the next and
    ``start`` those of the first label. Tokens are cut into equal lanes that
    are worked through side by side: first each lane's matrix product, then,
    with the odds that enter it, its tokens.
    """
    n = len(score)
    size = int(np.sqrt(n)) + 1
    lanes = -(-n // size)
    favour, begins = np.ones(lanes * size), np.ones(lanes * size, bool)
    favour[:n], begins[:n] = np.exp(np.clip(score, -30, 30)), first
    favour, begins = np.ascontiguousarray(favour.reshape(lanes, size).T), np.ascontiguousarray(begins.reshape(lanes, size).T)
    w, s = np.exp(step), np.exp(start)
    m00, m10 = np.where(begins, s[0], w[0, 0]), np.where(begins, s[0], w[1, 0])
    m01, m11 = np.where(begins, s[1], w[0, 1]) * favour, np.where(begins, s[1], w[1, 1]) * favour

    p = np.eye(2)[:, :, None] * np.ones(lanes)
    for t in range(size):
        p = np.stack([p[:, 0] * m00[t] + p[:, 1] * m10[t], p[:, 0] * m01[t] + p[:, 1] * m11[t]], axis=1)
        p /= p.sum(axis=(0, 1))
    enter, leave = np.zeros(lanes), np.ones(lanes)
    for i in range(1, lanes):
        r = enter[i - 1]
        enter[i] = (p[0, 1, i - 1] + r * p[1, 1, i - 1]) / (p[0, 0, i - 1] + r * p[1, 0, i - 1])
        j = lanes - i
        q = leave[j]
        leave[j - 1] = (p[1, 0, j] + q * p[1, 1, j]) / (p[0, 0, j] + q * p[0, 1, j])
    forward, backward = np.empty((size, lanes)), np.empty((size, lanes))
    for t in range(size):
        enter = forward[t] = (m01[t] + enter * m11[t]) / (m00[t] + enter * m10[t])
    for t in range(size - 1, -1, -1):
        backward[t] = leave
        leave = (m10[t] + leave * m11[t]) / (m00[t] + leave * m01[t])
    return forward.T.ravel()[:n], backward.T.ravel()[:n]


class SpanTagger:
    """The weights of the field: three tables of hashed features, and those of neighbouring labels."""

    def __init__(self):
        self.own, self.before, self.after = (np.zeros(1 << BITS, np.float32) for _ in range(3))
        self.step, self.start = np.zeros((2, 2)), np.zeros(2)

    def scores(self, slots: np.ndarray, word: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How much each token favours the toxic label; ``slots`` holds the features of each distinct word."""
        score = self.own[slots].sum(axis=0, dtype=np.float64)[word]
        score[1:] += np.where(first[1:], 0, self.before[slots[0]][word[:-1]])
        score[:-1] += np.where(first[1:], 0, self.after[slots[0]][word[1:]])
        return score

    def fit(self, features: np.ndarray, first: np.ndarray, toxic: np.ndarray, steps: int = 25, decay: float = 2e-6) -> None:
        """Ascends the likelihood of the token labels, each weight at a rate that falls with its slopes so far."""
        words, word = np.unique(features[0], return_index=True)[1], np.unique(features[0], return_inverse=True)[1]
        slots = (features[:, words] >> np.uint64(64 - BITS)).astype(np.int64)
        inner = ~first[1:]
        tables = [self.own, self.before, self.after, self.step, self.start]
        speed = [np.full(t.shape, 1e-8) for t in tables]
        labels = toxic.astype(np.int64)
        for _ in range(steps):
            forward, backward = chain_odds(self.scores(slots, word, first), first, self.step, self.start)
            odds = forward * backward
            slope = (toxic - odds / (1 + odds)) / max(toxic.sum(), 1)
            by_word = np.bincount(word, slope, len(words))
            n = 1 << BITS
            own = np.bincount(slots.ravel(), np.tile(by_word, len(slots)), n)
            before = np.bincount(slots[0][word[:-1]], np.where(inner, slope[1:], 0), n)
            after = np.bincount(slots[0][word[1:]], np.where(inner, slope[:-1], 0), n)
            # how probable each pair of neighbouring labels is, against how often it occurs
            favour = np.exp(np.clip(self.scores(slots, word, first)[1:], -30, 30))
            pair = np.exp(self.step)[:, :, None] * np.stack([np.ones(len(favour)), favour * backward[1:]])[None] \
                * np.stack([np.ones(len(favour)), forward[:-1]])[:, None]
            pair = (pair / pair.sum(axis=(0, 1)) * inner).sum(axis=2)
            seen = np.bincount((labels[:-1] * 2 + labels[1:])[inner], minlength=4).reshape(2, 2)
            begun = np.bincount(labels[first], minlength=2) - np.array([(1 / (1 + odds[first])).sum(), (odds / (1 + odds))[first].sum()])
            slopes = [own, before, after, (seen - pair) / max(toxic.sum(), 1), begun / max(toxic.sum(), 1)]
            for table, total, move in zip(tables, speed, slopes):
                move = move - decay * table
                total += move**2
                table += 0.5 * move / np.sqrt(total)

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, with its start, end and the first token of each text."""
        features, start, end, bounds = tokenize(texts)
        first = np.zeros(len(start), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        slots = (features >> np.uint64(64 - BITS)).astype(np.int64)
        if not len(start):
            return np.zeros(0), start, end, bounds
        forward, backward = chain_odds(self.scores(slots, np.arange(len(start)), first), first, self.step, self.start)
        return forward * backward / (1 + forward * backward), start, end, bounds


def label_tokens(features: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which tokens are toxic, from the labels of their documents.

    A feature marks its tokens when nearly all documents with it are toxic,
    and so many that it would happen to less than ``CHANCE`` features by luck.
    """
    share = toxic.mean()
    marked = np.zeros(features.shape[1], bool)
    if not 0 < share < 1:
        return marked
    for hashes in features:
        values, kind = np.unique(hashes, return_inverse=True)
        once = np.unique(kind.astype(np.int64) * len(toxic) + document)
        of, doc = once // len(toxic), once % len(toxic)
        n, bad = np.bincount(of, minlength=len(values)), np.bincount(of, toxic[doc], len(values))
        least = np.log(CHANCE / len(values)) / np.log(share)
        marked |= ((bad >= least) & (bad >= PURITY * n))[kind]
    return marked & (toxic[document] > 0)


def train_tagger(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 4000, max_text_bytes: int = 20_000) -> SpanTagger | None:
    """Learns from a bounded sample of labelled documents; None when it holds no toxic span.

    The sample is the ``max_rows`` labelled keys that come first by hash,
    without texts over ``max_text_bytes``: at most 80 MB of text reach the
    driver. Of documents with equal keys, one teaches each label. Rows with a
    NULL label teach nothing.
    """
    sample = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label is not null")
    sample = sample.orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.octet_length("text") <= max_text_bytes)
    rows = rows.join(F.broadcast(sample), "key").groupBy("key", "label").agg(F.min("text").alias("text")).orderBy("key", "label").toArrow()
    if not len(rows):
        return None
    features, _, _, bounds = tokenize(rows["text"].combine_chunks())
    first = np.zeros(features.shape[1], bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    document = np.repeat(np.arange(len(rows)), np.diff(bounds))
    toxic = label_tokens(features, document, rows["label"].to_numpy())
    if not toxic.any():
        return None
    tagger = SpanTagger()
    tagger.fit(features, first, toxic)
    return tagger


def score_toxicity(docs: DataFrame, tagger: SpanTagger | None, threshold: float = 0.5, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """How toxic every whole text is, and where.

    Returns one row per input row: the key, ``score`` (0 to 1, the
    probability of its most probably toxic word), ``predicted`` (1 from
    ``threshold`` on, else 0) and ``spans``, the character positions
    (``start``, ``end``) of runs of words that reach the threshold. Texts
    without letters, NULL ones too, and all texts without a tagger score 0.
    No other column is read.
    """
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                best, spans = np.zeros(len(part)), [[] for _ in range(len(part))]
                if tagger is not None:
                    p, start, end, bounds = tagger.tag(part.column("text"))
                    filled = np.diff(bounds) > 0
                    if len(p):
                        best[filled] = np.maximum.reduceat(p, bounds[:-1][filled])
                    body, offsets = utf8_view(part.column("text"))
                    hits = np.flatnonzero(p >= threshold)
                    owner = np.searchsorted(bounds, hits, side="right") - 1
                    chars = np.concatenate([[0], np.cumsum((body & 0xC0) != 0x80)])
                    for i, row in zip(hits.tolist(), owner.tolist()):
                        at, to = (int(chars[x] - chars[offsets[row]]) for x in (start[i], end[i]))
                        if spans[row] and i and p[i - 1] >= threshold:
                            spans[row][-1]["end"] = to
                        else:
                            spans[row].append({"start": at, "end": to})
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(best), pa.array((best >= threshold).astype(np.int32)), pa.array(spans, pa.list_(span))],
                    names=[key, "score", "predicted", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"`{key}` {kind}, score double, predicted int, spans array<struct<start:int,end:int>>")
