"""A binary store of token ids: tokenised documents in key order, losslessly compressed.

The store is a Parquet dataset, so Spark commits it file by file and any store
Spark reaches can hold it. One row is a frame: the keys and lengths of
consecutive documents and their ids as a chain of independently decodable
blocks (see ``id_coder``). A document never spans two frames.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.id_coder import decode_block, encode_block
from headway.llm.text_batches import slices
from headway.llm.tokens import piece_encoder

FRAME_IDS = 1 << 20
BLOCK_IDS = 1 << 20

FRAME = T.StructType([
    T.StructField("part", T.IntegerType()),  # range partition of the keys, in key order
    T.StructField("before", T.LongType()),  # ids in earlier frames of the same part
    T.StructField("n_tokens", T.LongType()),
    T.StructField("keys", T.ArrayType(T.LongType())),
    T.StructField("lengths", T.ArrayType(T.LongType())),
    T.StructField("blocks", T.BinaryType()),
])


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None,
                 key: str = "doc_id", text: str = "text") -> None:
    """Tokenises every whole text and writes the ids in ascending key order to the store at ``path``.

    ``key`` is an integer column; rows with equal keys follow each other,
    ordered by text, and a NULL key comes first. A NULL text is empty. Each
    document ends with ``end_id`` when one is given. No special tokens are
    added. Ids must be below 65,536. An empty table gives an empty store.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    kind = FRAME_ARROW

    def frame(part: int, before: int, keys: list, ids: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
        flat, counts = np.concatenate(ids), np.concatenate(lengths)
        blocks = b"".join(encode_block(flat[i : i + BLOCK_IDS]) for i in range(0, len(flat), BLOCK_IDS))
        row = [part, before, len(flat), pa.concat_arrays(keys).to_pylist(), counts.tolist(), blocks]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, kind)], schema=kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_json, False)
        part = TaskContext.get().partitionId()
        before, held, keys, ids, lengths = 0, 0, [], [], []
        for batch in batches:
            for rows in slices(batch, "text", 1 << 20):
                flat, counts = encoder.ids(rows.column("text"))
                if end_id is not None:
                    flat = np.insert(flat, np.cumsum(counts), end_id)
                    counts = counts + 1
                keys.append(rows.column("key"))
                ids.append(flat)
                lengths.append(counts)
                held += len(flat)
                if held >= FRAME_IDS:
                    yield frame(part, before, keys, ids, lengths)
                    before, held, keys, ids, lengths = before + held, 0, [], [], []
        if keys:
            yield frame(part, before, keys, ids, lengths)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(encode, FRAME).write.parquet(path)


FRAME_ARROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.binary()),
])


def decode_frame(blocks: bytes) -> np.ndarray:
    """All ids of a frame; raises ValueError when a block is damaged."""
    view, at, found = memoryview(blocks), 0, [np.zeros(0, np.uint32)]
    while at < len(view):
        ids, size = decode_block(view[at:])
        found.append(ids)
        at += size
    return np.concatenate(found)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """The frames of a store with ``start``, the number of ids before each frame in the whole store."""
    frames = spark.read.schema(FRAME).parquet(path)
    parts = frames.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row a written partition
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    return frames.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("before"))


def token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Reads every id of a store back and describes each document.

    Returns one row per document: the key, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                keys, lengths, start, blocks = (batch.column(c)[i] for c in ("keys", "lengths", "start", "blocks"))
                counts = lengths.values.to_numpy()
                data = memoryview(decode_frame(blocks.as_py()).astype("<u4").tobytes())
                ends = np.cumsum(counts)
                checks = [zlib.crc32(data[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - counts), pa.array(counts), pa.array(checks, pa.int64())],
                    names=[key, "start", "n_tokens", "ids_crc32"])

    frames = read_frames(spark, path).select("keys", "lengths", "start", "blocks")
    return frames.mapInArrow(describe, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
