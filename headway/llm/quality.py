"""A document quality classifier by attention-based multiple-instance learning.

Only whole documents are labelled, while bad text often fills only part of
one. Every passage is encoded, a gated attention network learns from the
document labels which passages decide, and a document is scored by the
attention-weighted mean of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.passages import N_FEATURES, describe_passages
from headway.llm.text_batches import slices

HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)
        shapes = {"encode": (N_FEATURES, HIDDEN), "encode0": (HIDDEN,), "look": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                  "attend": (HIDDEN,), "score": (HIDDEN,), "score0": (1,)}
        self.p = {k: (rng.normal(0, shape[0] ** -0.5, shape) * (k[-1] != "0")).astype(np.float32) for k, shape in shapes.items()}

    def _forward(self, features: np.ndarray, bounds: np.ndarray):
        p, first, counts = self.p, bounds[:-1], np.diff(bounds)
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ p["encode"] + p["encode0"])
        look, gate = np.tanh(h @ p["look"]), _sigmoid(h @ p["gate"])
        raw = (look * gate) @ p["attend"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), counts))
        weight /= np.repeat(np.add.reduceat(weight, first), counts)
        pooled = np.add.reduceat(h * weight[:, None], first)
        return _sigmoid(pooled @ p["score"] + p["score0"]), (x, h, look, gate, weight, pooled)

    def predict(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The score of each document; ``bounds`` says where its passages start. No document may lack a passage."""
        return self._forward(features, bounds)[0]

    def fit(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.03) -> None:
        """Full-batch Adam with falling steps on the cross entropy, both labels weighing alike."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        counts, p = np.diff(bounds), self.p
        positive = labels.mean()
        importance = np.where(labels > 0, 0.5 / max(positive, 1e-9), 0.5 / max(1 - positive, 1e-9)) / len(labels)
        if positive in (0, 1):
            importance = np.full(len(labels), 1 / len(labels))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        for step in range(1, steps + 1):
            scores, (x, h, look, gate, weight, pooled) = self._forward(features, bounds)
            error = ((scores - labels) * importance).astype(np.float32)
            d_pooled = np.repeat(error[:, None] * p["score"], counts, axis=0)
            d_weight = (h * d_pooled).sum(axis=1)
            mean = np.repeat(np.add.reduceat(weight * d_weight, bounds[:-1]), counts)
            d_raw = weight * (d_weight - mean)
            d_both = d_raw[:, None] * p["attend"]
            d_look, d_gate = d_both * gate * (1 - look**2), d_both * look * gate * (1 - gate)
            d_h = (weight[:, None] * d_pooled + d_look @ p["look"].T + d_gate @ p["gate"].T) * (1 - h**2)
            slopes = {"encode": x.T @ d_h, "encode0": d_h.sum(axis=0), "look": h.T @ d_look, "gate": h.T @ d_gate,
                      "attend": (look * gate).T @ d_raw, "score": pooled.T @ error, "score0": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                first, second = moments[k]
                first += 0.1 * (slope + 1e-5 * p[k] - first)
                second += 0.01 * (slope**2 - second)
                now = rate * (1 - (step - 1) / steps) / (1 - 0.9**step)
                p[k] -= now * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-5)


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  max_rows: int = 6000, max_text_bytes: int = 200_000, steps: int = 150) -> AttentionModel | None:
    """Learns from a bounded sample of labelled documents; None when there are none.

    The sample is the ``max_rows`` labelled keys that come first by hash, of
    which texts over ``max_text_bytes`` are left out, so at most
    ``max_rows * max_text_bytes / 512`` passages reach the driver. Of documents
    with equal keys, one teaches each label. Rows with a NULL label teach
    nothing.
    """
    sample = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label is not null")
    sample = sample.orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_text_bytes).join(F.broadcast(sample), "key")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, bounds = describe_passages(part.column("text"))
                packed = [features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("label"), pa.array(packed, pa.binary())],
                                                 names=["key", "label", "passages"])

    kind = rows.schema["key"].dataType.simpleString()
    described = rows.mapInArrow(describe, f"key {kind}, label double, passages binary")
    bags = sorted(described.groupBy("key", "label").agg(F.min("passages").alias("passages")).collect(), key=lambda r: (r["key"], r["passages"]))
    if not bags:
        return None
    passages = [np.frombuffer(r["passages"], np.float32).reshape(-1, N_FEATURES) for r in bags]
    model = AttentionModel()
    model.fit(np.concatenate(passages), np.concatenate([[0], np.cumsum([len(p) for p in passages])]),
              np.array([r["label"] for r in bags]), steps)
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, threshold: float = 0.3, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The quality score of every whole text.

    Returns one row per input row: the key, ``score`` (0 to 1, higher is
    better) and ``predicted`` (1 from ``threshold`` on, else 0). A NULL text
    is scored as the empty one. Without a model all scores are 1, so nothing
    is rejected. No other column is read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.ones(len(part)) if model is None else model.predict(*describe_passages(part.column("text")))
                found = np.clip(found.astype(np.float64), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                    names=[key, "score", "predicted"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(score, f"`{key}` {rows.schema['key'].dataType.simpleString()}, score double, predicted int")


def drop_low_quality(docs: DataFrame, model: AttentionModel | None, threshold: float = 0.3, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The documents predicted to be good, all columns unchanged.

    Rows with equal keys go if one of them is bad; a row without a key stays.
    """
    bad = score_quality(docs, model, threshold, key, text).where("predicted = 0").select(key).distinct()
    return docs.join(bad, key, "left_anti")
