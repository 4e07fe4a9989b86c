"""Exact duplicate texts by progressive refinement, in DataFrame operations only.

Only texts of equal length can be equal, and of those only texts with equal
beginnings. Lengths and hashes of the beginnings are gathered first, as a few
bytes a row; the full content is hashed only where both are shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.shared_tables import sized, written

HEAD_CHARS = 256


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """The group of equal texts of every row; the row with the largest key of each group is the one to keep.

    Returns one row per input row: the key, ``keep_id``, ``group_size``,
    ``kept`` and the columns named in ``carry``. NULL counts as the empty
    text. Of rows that share text and key, each is marked kept; other columns
    are not read. Groups are told apart by length and SHA-256.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.struct(*carry).alias("carried") if carry else F.lit(None).alias("carried"),
                       body.alias("body"), F.octet_length(body).alias("size"),
                       F.xxhash64(F.substring(body, 1, HEAD_CHARS)).alias("head"))
    outlines = written(rows.select("size", "head"), "outlines")
    heads = outlines.groupBy("size", "head").agg(F.count("*").alias("n"))
    lengths = heads.groupBy("size").agg(F.sum("n").alias("of_size")).where("of_size > 1").select("size")
    heads = heads.join(lengths, "size", "left_semi")
    shared = sized(written(heads.where("n > 1").select("size", "head", F.lit(True).alias("shared")), "heads"))
    # rows with a length and beginning of their own get a hash of their key, which no group has
    digest = F.when(F.col("shared"), F.sha2("body", 256)).otherwise(F.hex(F.xxhash64("key")))
    hashed = written(rows.join(shared, ["size", "head"], "left").select("key", "carried", "size", "shared", digest.alias("digest")), "hashes")
    groups = hashed.where("shared").groupBy("size", "digest").agg(F.max("key").alias("keep"), F.count("*").alias("n"))
    groups = sized(written(groups.where("n > 1"), "groups"))
    out = hashed.join(groups, ["size", "digest"], "left")
    keep = F.coalesce("keep", "key")
    return out.select(F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                      F.col("key").eqNullSafe(keep).alias("kept"), *[F.col("carried")[c].alias(c) for c in carry])


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents to keep, all columns unchanged.

    Rows with equal keys stay or go together; a row without a key stays.
    """
    dropped = exact_duplicates(docs, key, text).where("not kept").select(key).distinct()
    return docs.join(dropped, key, "left_anti")
