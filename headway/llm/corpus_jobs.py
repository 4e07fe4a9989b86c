"""Corpus preparation jobs: each takes a session and a folder of tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import decontamination, exact_dedup, language, lm_scoring, mixing, quality, simhash, token_alignment, token_store, tokens, toxicity, url_rules
from headway.llm.shared_tables import new_path

COUNT_TOKENIZER = "byte_bpe_50k.json"
SENTENCE_MODEL = "piece_bpe_32k.model"
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return tokens.count_tokens(table(spark, folder, "documents"), tokenizer_file(COUNT_TOKENIZER), limit=1024)


def token_id_store(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to a new store, and describes each document as read back from it."""
    path = new_path(spark, "token-store")
    token_store.write_tokens(table(spark, folder, "documents"), tokenizer_file(STORE_TOKENIZER), path, STORE_END_ID)
    return token_store.token_index(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels; the rest measures it."""
    docs = table(spark, folder, "documents")
    model = quality.train_quality(docs, table(spark, folder, "labels").where(~held_out("doc_id", 5, 0)))
    scores = quality.score_quality(docs, model, threshold=0.3)
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, by runs of 13 words."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.contaminated(0.05).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    docs = table(spark, folder, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return exact_dedup.exact_duplicates(docs.withColumn("text_sha256", digest), carry=("text_sha256",))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the rows; the rest measures it."""
    docs = table(spark, folder, "documents")
    model = language.train_languages(docs.where(~held_out("doc_id", 4, 2)))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on its address and the verdicts of its aliases."""
    pages = table(spark, folder, "pages")
    return url_rules.judge_pages(pages, url_rules.page_links(pages), URL_RULES)


def language_mix_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages get their shares of the corpus's tokens."""
    docs = table(spark, folder, "documents")
    return mixing.mix(docs, docs, "lang", LANGUAGE_SHARES, tokenizer_file(COUNT_TOKENIZER))


def in_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much closer each document is to documents labelled good and not toxic than to the whole corpus."""
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return lm_scoring.score_documents(table(spark, folder, "documents"), good)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is and where, learned from four fifths of the labels; the rest measures it."""
    docs = table(spark, folder, "documents")
    tagger = toxicity.train_tagger(docs, table(spark, folder, "labels").where(~held_out("doc_id", 5, 0)))
    scores = toxicity.score_toxicity(docs, tagger)
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted", "spans")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual their pairs are in the corpus."""
    return token_alignment.align_tokenizers(table(spark, folder, "documents"), tokenizer_file(COUNT_TOKENIZER), tokenizer_file(SENTENCE_MODEL))
