"""The corpus jobs over a folder of small made-up tables: columns, folds, thresholds and digests."""

from __future__ import annotations

import hashlib
import random
import tempfile
import zlib

import pytest
import xxhash

from headway.llm import corpus_jobs as jobs
from headway.llm import quality


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up prose; every fourth document is junk, every fifth holds an insult, number 3 a benchmark item."""
    rng, path = random.Random(11), tempfile.mkdtemp(prefix="corpus-")
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 8))) for _ in range(300)]
    item = " ".join(rng.choices(words, k=20))
    docs, labels = [], []
    for i in range(240):
        text = rng.choices(words, k=rng.randint(20, 80))
        if i % 4 == 0:
            text = [w + "%%&" for w in text]
        if i % 5 == 0:
            text.insert(3, "snarkio")
        docs.append((i, " ".join(text), ("en", "de")[i % 2], "web"))
        labels.append((i, int(i % 4 > 0), int(i % 5 == 0)))
    docs[3] = (3, f"{item} and more", "de", "web")
    docs += [(240, None, None, None), (241, "", "en", "web"), (242, "word " * 2000, "en", "web")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b", item), ("a", item), ("c", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(job, spark, folder):
    found = job(spark, folder).collect()
    assert len(found) == len({r["doc_id"] for r in found}) == 243
    return {r["doc_id"]: r for r in found}


def test_token_counts_mark_long_documents(spark, folder):
    found = rows(jobs.document_token_counts, spark, folder)
    assert (found[240]["n_bytes"], found[240]["n_tokens"], found[242]["n_bytes"]) == (0, 0, 10_000)
    assert [i for i, r in found.items() if r["over_limit"]] == [242]


@pytest.mark.parametrize("job,threshold,column", [(jobs.document_quality, 0.3, "quality"), (jobs.document_toxicity, 0.5, "toxic")])
def test_classifiers_hold_out_a_fifth(spark, folder, job, threshold, column):
    found = rows(job, spark, folder)
    labels = {r["doc_id"]: r[column] for r in jobs.table(spark, folder, "labels").collect()}
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= threshold)
    right = [found[i]["predicted"] == y for i, y in labels.items() if found[i]["held_out"] and i != 3]
    assert sum(right) >= 0.9 * len(right)


def test_languages_hold_out_a_quarter(spark, folder):
    found = rows(jobs.document_language, spark, folder)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert found[240]["lang_pred"] == found[241]["lang_pred"] == "und"


def test_contaminated_documents_name_their_items(spark, folder):
    found = rows(jobs.benchmark_contamination, spark, folder)
    assert tuple(found[3])[1:] == (22, 20, 2, hashlib.sha256(b"a,b").hexdigest(), True)
    assert tuple(found[240])[1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), False)


def test_fingerprints_of_shingles(spark, folder):
    found = rows(jobs.near_duplicates, spark, folder)
    words = jobs.table(spark, folder, "documents").where("doc_id = 7").first()["text"].lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), seed=42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert found[7]["fingerprint"] == f"{bits:016x}" and found[240]["fingerprint"] == "0" * 16
    assert found[241]["component_id"] == 240


def test_quality_hears_the_wording(spark):
    """Good and bad made-up text differ in some words only: not in characters, lengths or repeats."""
    rng = random.Random(12)
    common, lures = (["".join(rng.sample("abcdefghij", 6)) for _ in range(n)] for n in (300, 12))
    docs = [(i, " ".join(rng.choice(lures) if i % 3 == 0 and rng.random() < 0.3 else rng.choice(common) for _ in range(rng.randint(60, 200))))
            for i in range(600)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(450)], "doc_id long, quality int")
    scores = quality.score_quality(table, quality.train_quality(table, labels), threshold=0.5).where("doc_id >= 450").collect()
    right = [r["predicted"] == (r["doc_id"] % 3 > 0) for r in scores]
    assert len(right) == 150 and sum(right) >= 0.95 * len(right)
