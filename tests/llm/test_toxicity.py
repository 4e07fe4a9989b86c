"""The toxic span tagger: chains against plain sums over all labels, and held-out documents, on made-up text."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from headway.llm.toxicity import chain_odds, score_toxicity, train_tagger

SCHEMA = "doc_id long, text string, score string, toxic int"


def test_chain_odds_equal_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    for lengths in ([1], [3, 1, 5], [2, 2, 2, 2, 7]):
        score, step, start = rng.normal(0, 2, sum(lengths)), rng.normal(size=(2, 2)), rng.normal(size=2)
        first = np.zeros(len(score), bool)
        first[np.cumsum([0, *lengths[:-1]])] = True
        forward, backward = chain_odds(score, first, step, start)
        odds, at = forward * backward, 0
        for n in lengths:
            mass = np.zeros((n, 2))
            for labels in itertools.product((0, 1), repeat=n):
                weight = start[labels[0]] + sum(s for s, y in zip(score[at : at + n], labels) if y)
                weight += sum(step[a, b] for a, b in zip(labels, labels[1:]))
                for i, y in enumerate(labels):
                    mass[i, y] += np.exp(weight)
            assert np.allclose(odds[at : at + n], mass[:, 1] / mass[:, 0])
            at += n


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up text; "snark" with any ending stands for an insult. Every tenth toxic label is wrong."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(700):
        text = rng.choices(words, k=rng.randint(5, 60))
        toxic = i % 5 == 0
        if toxic and i % 50:
            text.insert(rng.randrange(len(text)), "Snark" + "".join(rng.choices("aeioné", k=3)))
        docs.append((i, " ".join(text), "x", 0))
        labels.append((i, int(toxic)))
    labels += [(5, None), (None, 1), (9_999, 1)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_tagger_finds_unseen_forms_and_their_places(spark, corpus):
    docs, labels = corpus
    tagger = train_tagger(docs, labels.where("doc_id < 500"))
    rows = {r["doc_id"]: r for r in score_toxicity(docs, tagger).collect()}
    assert len(rows) == 700
    for r in docs.where("doc_id >= 500").collect():
        toxic = "Snark" in r["text"]
        found = rows[r["doc_id"]]
        assert found["predicted"] == toxic and 0 <= found["score"] <= 1
        assert [r["text"][s["start"] : s["end"]][:5] for s in found["spans"]] == ["Snark"] * toxic
    odd = [(1, None), (2, ""), (3, " 12 %"), (4, "é" * 30_000 + " snarkio"), (4, "snarky snarko"), (None, "ok")]
    found = score_toxicity(spark.createDataFrame(odd, "doc_id long, text string"), tagger).collect()
    assert sorted(r["predicted"] for r in found) == [0, 0, 0, 0, 1, 1]
    assert sorted(len(r["spans"]) for r in found) == [0, 0, 0, 0, 1, 1]


def test_score_does_not_depend_on_neighbouring_texts(spark, corpus):
    docs, labels = corpus
    tagger = train_tagger(docs, labels)
    few = docs.where("doc_id < 30")
    together = {r["doc_id"]: r["score"] for r in score_toxicity(few.coalesce(1), tagger).collect()}
    alone = {r["doc_id"]: r["score"] for r in score_toxicity(few.repartition(30, "doc_id"), tagger).collect()}
    assert together == pytest.approx(alone)


def test_nothing_to_learn_or_to_score(corpus):
    docs, labels = corpus
    assert train_tagger(docs, labels.where("toxic = 0")) is None and train_tagger(docs, labels.limit(0)) is None
    assert {r["score"] for r in score_toxicity(docs, None).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), None).count() == 0
