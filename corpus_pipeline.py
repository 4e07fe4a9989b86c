"""Prepares a document table for training: five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.llm import decontamination, mixing, quality, simhash, token_store
from headway.llm.corpus_jobs import LANGUAGE_SHARES, STORE_END_ID, STORE_TOKENIZER, table, tokenizer_file
from headway.llm.shared_tables import new_path, written


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, quality.train_quality(docs, table(spark, folder, "labels")), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages cover a twentieth or more; cuts passages over 50 words from the others."""
    benchmark = table(spark, folder, "benchmark")
    kept = decontamination.drop_contaminated(docs, benchmark, window=13, least_share=0.05)
    return decontamination.cut_passages(kept, benchmark, window=13, longest=50, least_share=0.05)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents so that languages get their shares of the tokens; every document stays at least once."""
    return mixing.apply_rates(docs, mixing.mix(docs, docs, "lang", LANGUAGE_SHARES, tokenizer_file(STORE_TOKENIZER), least=1.0))


def store_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token ids to a compressed store and returns the place of each document in it."""
    path = new_path(spark, "token-store")
    token_store.write_tokens(docs, tokenizer_file(STORE_TOKENIZER), path, STORE_END_ID)
    return token_store.token_index(spark, path)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("language mixing", mix_languages),
    ("token-id store", store_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents under ``folder``; returns the last stage's result."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
