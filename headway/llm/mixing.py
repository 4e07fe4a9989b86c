"""Mixing a corpus to target domain weights with soft domain membership.

A classifier learned from labelled documents gives every document a
probability for each domain. Rates, the number of times each document is to
be used, are then fitted so that the expected tokens of each domain match the
targets: a least-squares problem with one bounded unknown for each document,
solved by projected gradient steps. Each step is one aggregation over the
written posteriors; a few sums reach the driver, and rates are recomputed from
the steps taken instead of being stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.grams import count_grams, evidence
from headway.llm.shared_tables import written
from headway.llm.text_batches import slices
from headway.llm.tokens import piece_encoder

MAX_STEPS = 25
TOLERANCE = 1e-4


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domain: str, tokenizer_path: str, key: str = "doc_id",
                      text: str = "text") -> tuple[DataFrame, list[str]]:
    """The key, ``n_tokens`` (of the tokenizer at that path) and ``p``, a probability for each domain, of every document.

    Learns from all rows of ``labelled`` (columns ``domain`` and ``text``)
    with a domain. Also returns the domains in the order of ``p``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    counts = count_grams(labelled, domain, text)
    names = list(counts)
    weights = [np.log((c + 0.5) / (c.sum() + 0.5 * len(c))).astype(np.float32) for c in counts.values()]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                sums, n = evidence(texts, weights)
                logits = 8 * sums / (n + 8)[:, None]  # of the mean trigram: a mixed text keeps a mixed membership
                odds = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
                p = odds / odds.sum(axis=1, keepdims=True)
                n_tokens = piece_encoder(tokenizer_json, True).counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(n_tokens), pa.array(list(p), pa.list_(pa.float64()))],
                    names=[key, "n_tokens", "p"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(classify, f"`{key}` {kind}, n_tokens long, p array<double>"), names


def _rates(steps: list[np.ndarray], least: float) -> Column:
    """Every document starts at rate 1 and moves along its posteriors at each step, never below ``least``."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.col("p")[i] * float(s) for i, s in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), rate + move)
    return rate


def fit_rates(posteriors: DataFrame, domains: list[str], targets: Mapping[str, float], least: float = 0.0) -> DataFrame:
    """Adds ``rate`` to each row of ``posteriors`` so that expected domain tokens match ``targets``.

    ``targets`` are shares of the corpus's token total; domains without one
    have target 0, and targets of domains nobody labelled are left out. With
    ``least`` above 0, totals grow until the domain that is most over its
    target can keep that rate. Among the solutions, rates stay close to 1.
    Unreachable targets are met as nearly as possible.
    """
    n, share = len(domains), np.array([float(targets.get(d, 0)) for d in domains])
    steps: list[np.ndarray] = []
    if not n or not share.sum():
        return posteriors.withColumn("rate", F.lit(1.0))
    share, aim = share / share.sum(), None
    for _ in range(MAX_STEPS):
        rate, tokens = F.col("rate"), F.col("n_tokens")
        free = (rate > least) | F.lit(not steps)  # documents held at the bound do not move
        sums = [F.sum(tokens * rate * F.col("p")[i]) for i in range(n)]
        sums += [F.sum(F.when(free, tokens * F.col("p")[i] * F.col("p")[j])) for i in range(n) for j in range(i, n)]
        got = np.array([x or 0.0 for x in posteriors.withColumn("rate", _rates(steps, least)).agg(*sums).first()])
        total, curve = got[:n], np.zeros((n, n))
        curve[np.triu_indices(n)] = got[n:]
        curve = np.maximum(curve, curve.T)
        if aim is None:
            aimed = share > 0
            grown = max(1.0, least * (total[aimed] / share[aimed]).max() / max(total.sum(), 1)) if least else 1.0
            aim = share * total.sum() * grown
        if np.abs(aim - total).max() <= TOLERANCE * max(aim.sum(), 1):
            break
        # the gradient, scaled by the curvature that the free documents give
        steps.append(np.linalg.lstsq(curve, aim - total, rcond=1e-9)[0])
    return posteriors.withColumn("rate", _rates(steps, least))


def mix(docs: DataFrame, labelled: DataFrame, domain: str, targets: Mapping[str, float], tokenizer_path: str,
        least: float = 0.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rate of every document: the key, ``n_tokens``, ``membership`` (domain to probability) and ``rate``.

    One row per input row. NULL texts are empty and have no tokens. Without
    labelled documents every rate is 1.
    """
    posteriors, domains = domain_posteriors(docs, labelled, domain, tokenizer_path, key, text)
    fitted = fit_rates(written(posteriors, "posteriors"), domains, targets, least)
    names = F.array(*map(F.lit, domains)).cast("array<string>")
    return fitted.select(key, "n_tokens", F.map_from_arrays(names, "p").alias("membership"), "rate")


def apply_rates(docs: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repeats each document by its rate, all columns unchanged.

    A rate of 1.3 gives one copy, and a second one for three in ten
    documents, drawn by a hash of the key. Rows with equal keys share a rate.
    """
    draw = F.pmod(F.xxhash64(F.lit("copies"), F.col("key")), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("rate") + draw).cast("int")
    per_key = rates.groupBy(F.col(key).alias("key")).agg(F.max("rate").alias("rate"))
    drawn = per_key.select("key", F.explode(F.array_repeat(F.lit(0), copies)))
    return docs.join(drawn, docs[key].eqNullSafe(drawn["key"])).select(*[docs[c] for c in docs.columns])
