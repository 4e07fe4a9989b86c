"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For every bit a binary naive Bayes
classifier over byte trigrams tells the languages with a 1 from those with a
0. A text takes the language whose codeword loses least against the margins
of all classifiers, so single wrong bits are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.grams import BUCKETS, count_grams, evidence, log_odds
from headway.llm.text_batches import slices

UNKNOWN = "und"
SHORT_CODE_CLASSES = 7


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 for each of ``n`` classes: all ways to split few classes, else balanced random splits."""
    if n <= SHORT_CODE_CLASSES:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(n)
    halves = np.where(np.arange(n) % 2, 1, -1)
    return np.stack([rng.permutation(halves) for _ in range(int(15 * np.log2(n)))], axis=1)


class LanguageModel:
    """Codewords and bit classifiers learned from trigram counts of each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.names = list(counts)
        self.code = codewords(len(counts))
        tables = np.array([c / max(c.sum(), 1) for c in counts.values()]).reshape(len(counts), BUCKETS) * 1e6
        self.weights = [log_odds(tables[bit > 0].sum(axis=0), tables[bit < 0].sum(axis=0)) for bit in self.code.T]

    def losses(self, texts: pa.Array) -> np.ndarray:
        """The logistic loss of every codeword for every text.

        Margins are mean log-odds a trigram, so a text that mixes languages
        stays ambiguous however long it is; very short texts count for less.
        """
        sums, n = evidence(texts, self.weights)
        margins = 4 * sums / (n + 8)[:, None]
        return np.logaddexp(0, -margins[:, None, :] * self.code[None, :, :]).sum(axis=2)


def train_languages(labelled: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Learns from all rows with a language; NULL texts are empty."""
    return LanguageModel(count_grams(labelled, lang, text))


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
                      ambiguity: float = 0.6) -> DataFrame:
    """The language of every whole text.

    Returns one row per input row: the key, ``lang_pred``, ``score`` (0 to 1,
    the share of the best codeword) and ``ambiguous`` (score below
    ``ambiguity``). Texts that are NULL or hold no letter, and all texts when
    nothing was learned, are ``und`` with score 0. Of equally near codewords
    the first in the order of language names wins.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.names)
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                if model.names:
                    loss = model.losses(texts)
                    best = loss.argmin(axis=1)
                    score = np.where(known, 1 / np.exp(loss.min(axis=1, keepdims=True) - loss).sum(axis=1), 0)
                names = np.where(known, np.array(model.names or [UNKNOWN], object)[best], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(names, pa.string()), pa.array(score), pa.array(score < ambiguity)],
                    names=[key, "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, ambiguous boolean")
