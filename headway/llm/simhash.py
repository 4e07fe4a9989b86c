"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within a few bits of each other agree completely on at least one
of ``max_bits + 1`` bit ranges. Distinct fingerprints are dealt into shards by
the value of each range, every shard builds a BK-tree in the task that holds
it and searches it for its own members, and connected components join the
links of all shards. Shards that grow too large are cut again by their
remaining bits, which loses no link. Equal fingerprints meet once, so large
groups of copies cost one tree node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.bk_tree import linked
from headway.llm.components import connected_components
from headway.llm.shared_tables import written
from headway.llm.text_batches import slices

SHARD_PRINTS = 1 << 15
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text; see ``fingerprints`` for its rules."""
    words = text.encode().lower().split()  # ASCII letters and ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([digest(join(run), HASH_SEED) for run in runs], np.uint64)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        block = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += block.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ``print`` (long) of each whole text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; every run of ``shingle_words`` words, repeats included, is
    hashed by XXH64, and a bit is set where over half the hashes have it. A
    shorter text is one shingle; a text without words, or NULL, has print 0.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [fingerprint(t or "", shingle_words) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.array(found, np.uint64).view(np.int64))], names=[key, "print"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(prints, T.StructType([T.StructField(key, rows.schema["key"].dataType), T.StructField("print", T.LongType())]))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _ranges(fixed: int, parts: int) -> list[int]:
    """``fixed`` with each of ``parts`` equal shares of the other bits added."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    cuts = [len(free) * i // parts for i in range(parts + 1)]
    return [fixed | sum(1 << bit for bit in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _tree_links(max_bits: int):
    """Searches whole shards; rows come sorted by shard."""

    def search(held: pa.Table) -> pa.RecordBatch:
        mask, value, found = (held.column(c).to_numpy() for c in ("mask", "value", "print"))
        new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])])
        root = linked(np.cumsum(new), found.view(np.uint64), max_bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(found[root[moved]])], names=["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            mask, value = held.column("mask").to_numpy(), held.column("value").to_numpy()
            # the last shard may go on in the next batch
            done = len(mask) - int(np.argmin(np.append((mask == mask[-1])[::-1] & (value == value[-1])[::-1], False)))
            if done:
                yield search(held.slice(0, done).combine_chunks())
                held = held.slice(done)
        if held is not None and len(held):
            yield search(held.combine_chunks())

    return links


def print_links(prints: DataFrame, max_bits: int = 2, shard_prints: int = SHARD_PRINTS) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints joined by chains of at most ``max_bits`` differing bits.

    ``prints`` holds distinct values in its column ``print``.
    """
    parts, fixed, rows, links = max_bits + 1, [0], None, None
    source = prints.select("print", F.lit(0).cast("long").alias("mask"))
    while True:
        finer = F.create_map(*[x for m in fixed for x in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(r)).cast("long") for r in _ranges(m, parts)]))])
        keyed = source.select("print", F.explode(finer[F.col("mask")]).alias("mask"))
        finest = [r for m in fixed for r in _ranges(m, parts)]
        fixed = list(dict.fromkeys(finest))
        if len(fixed) < len(finest):  # different masks can have a finer one in common
            keyed = keyed.distinct()
        keyed = keyed.withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("n")).where("n > 1")
        rows = written(keyed.join(sizes, ["mask", "value"]), "shards")
        last = min(bin(m).count("1") for m in fixed) >= 40  # then a shard has 2^24 members at most
        small = rows if last else rows.where(F.col("n") <= shard_prints)
        found = (small.select("mask", "value", "print").repartition("mask", "value")
                 .sortWithinPartitions("mask", "value", "print").mapInArrow(_tree_links(max_bits), "a long, b long"))
        links = found if links is None else links.unionByName(found)
        source = rows.where(F.col("n") > shard_prints).select("print", "mask")
        if last or source.isEmpty():
            return links


def _print_groups(named: DataFrame, max_bits: int) -> DataFrame:
    """Each ``print`` with the smallest key (``component_id``) and the smallest print (``least_print``) of its group."""
    distinct = named.groupBy("print").agg(F.min("key").alias("first"))
    components = connected_components(print_links(distinct, max_bits))
    joined = distinct.join(components, distinct["print"] == components["node"]).select("print", "first", "component")
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    moved = joined.join(least, "component").select("print", "component_id", "component")
    return distinct.join(moved, "print", "left").select(
        "print", F.coalesce("component_id", "first").alias("component_id"), F.coalesce("component", "print").alias("least_print"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the key, ``print`` and ``component_id``,
    the smallest key reachable over links of at most ``max_bits`` differing
    bits, the row's own included. Texts without words share print 0 and so
    one group. Repeated rows give repeated result rows. Other columns are
    not read.
    """
    named = written(fingerprints(docs, shingle_words, key, text), "prints").withColumnRenamed(key, "key")
    return named.join(_print_groups(named, max_bits), "print").select(F.col("key").alias(key), "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest key of each near-duplicate group, all columns unchanged.

    Rows with equal keys count as one document and stay or go together. Rows
    without a key are documents of their own: a group that has no key at all
    keeps one of them.
    """
    named = written(fingerprints(docs, shingle_words, key, text), "prints").withColumnRenamed(key, "key")
    groups = written(_print_groups(named, max_bits), "groups")
    kept = named.join(groups, "print").where("key = component_id").select(F.col("key").alias(key)).distinct()
    keyless = docs.where(F.col(key).isNull()).select(F.struct("*").alias("row"), F.col(text).alias("text"))
    alone = groups.where("component_id is null and print = least_print").select("print")
    one_each = fingerprints(keyless, shingle_words, "row", "text").join(alone, "print", "left_semi").groupBy("print").agg(F.first("row").alias("row"))
    return docs.join(kept, key, "left_semi").unionByName(one_each.select("row.*"))
