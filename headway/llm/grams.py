"""Hashed byte trigrams of texts, and naive Bayes statistics over them.

Every text is read with a space on either side, A-Z in lower case and other
ASCII characters than letters as spaces. Trigrams fall into ``BUCKETS``
buckets, so a class is described by a table of fixed size, however large the
corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.text_batches import slices, utf8_view

BUCKETS = 1 << 14
LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint32)


def gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all trigrams end to end, and where each text's trigrams start, with the end."""
    padded = pc.binary_join_element_wise("", pc.fill_null(texts, ""), "", " ")
    body, offsets = utf8_view(padded)
    code = LETTERS[body]
    grams = code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA6B) + code[2:] * np.uint32(0xC2B2AE35)
    inside = np.ones(len(body), bool)  # the last two bytes of a text begin no trigram of its own
    inside[offsets[1:] - 1] = inside[offsets[1:] - 2] = False
    return (grams >> np.uint32(18))[inside[:-2]], offsets - 2 * np.arange(len(offsets))


def count_grams(labelled: DataFrame, label: str, text: str) -> dict[str, np.ndarray]:
    """How often each bucket occurs in the texts of each label, over all rows; NULL labels are left out.

    Tasks add up their own rows first. The result, ``BUCKETS`` numbers for
    each label, comes to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, bounds = gram_buckets(part.column("text"))
                labels = part.column("label").dictionary_encode()
                size = len(labels.dictionary) * BUCKETS
                rows = np.repeat(labels.indices.to_numpy().astype(np.int64) * BUCKETS, np.diff(bounds))
                table = np.bincount(rows + buckets[: bounds[-1]], minlength=size).reshape(-1, BUCKETS)
                for name, counts in zip(labels.dictionary.to_pylist(), table):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                names=["label", "bucket", "n"])

    rows = labelled.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
    partial = rows.where("label is not null").mapInArrow(count, "label string, bucket long, n long")
    tables: dict[str, np.ndarray] = {}
    totals = partial.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    for name, rows in totals.groupby("label"):
        tables[name] = np.zeros(BUCKETS)
        tables[name][rows["bucket"]] = rows["n"]
    return dict(sorted(tables.items()))


def log_odds(counts: np.ndarray, against: np.ndarray) -> np.ndarray:
    """For each bucket, how much likelier it is under one table of counts than under another (log ratio)."""
    def share(c: np.ndarray) -> np.ndarray:
        return np.log((c + 0.5) / (c.sum() + 0.5 * len(c)))

    return (share(counts) - share(against)).astype(np.float32)


def evidence(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each row of ``weights`` (tables over the buckets) over the trigrams of each text, and the trigram counts."""
    buckets, bounds = gram_buckets(texts)
    sums = np.empty((len(texts), len(weights)))
    for i, table in enumerate(weights):
        ends = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
        sums[:, i] = np.diff(ends[bounds])
    return sums, np.diff(bounds)
