"""Benchmark passages in training documents, found with a suffix automaton of the test items."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.suffix_automaton import WORD_BYTES, SuffixAutomaton, words_of

AUTOMATON_BYTES = 4 << 20


def _automata(benchmark: DataFrame, window: int, item: str, text: str, automaton_bytes: int):
    """Broadcast automata that together hold every item, each of a bounded share of the items' text."""
    sc = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // automaton_bytes + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = [(r["item"], r["text"]) for r in part.toLocalIterator()]
        # workers build the automaton once; the items are far smaller than it
        yield sc.broadcast((block, window, rows))


_BUILT: dict = {}


def _automaton(shared) -> SuffixAutomaton:
    """The automaton of a broadcast block, kept by the worker from task to task; one at a time."""
    if shared.value is not _BUILT.get("rows"):
        _BUILT.clear()
        _, window, rows = shared.value
        _BUILT.update(rows=shared.value, automaton=SuffixAutomaton([(i, words_of(t)) for i, t in rows], window))
    return _BUILT["automaton"]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a test item, or a whole shorter item.

    Words are runs of digits, letters (A-Z in lower case) and characters
    beyond ASCII. Returns one row per input row: the key, ``n_words``,
    ``n_hit`` (words inside any occurrence), ``spans`` (first and last word
    position of each covered stretch) and ``items`` (ids of the occurring
    items, sorted as strings, each once). NULL texts have no words; items
    without words never occur, and items without an id cover words but are
    not named. Benchmarks beyond ``automaton_bytes`` of text are searched in
    blocks of that size, one after the other in the same tasks.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    blocks = list(_automata(benchmark, window, item, item_text, automaton_bytes))
    for number, shared in enumerate(blocks, 1):
        def search(batches: Iterator[pa.RecordBatch], shared=shared, first=number == 1, last=number == len(blocks)) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared)
            for batch in batches:
                n_words, edges, items = [], [], []
                for value in batch.column("text"):
                    words = words_of(value.as_py())
                    spans, names = automaton.matches(words)
                    n_words.append(len(words))
                    edges.append([x for span in spans for x in span])
                    items.append([n for n in names if n is not None])
                if not first:
                    edges = [a + b for a, b in zip(batch.column("edges").to_pylist(), edges)]
                    items = [a + b for a, b in zip(batch.column("items").to_pylist(), items)]
                found = {"key": batch.column("key"), "n_words": pa.array(n_words, pa.int64())}
                if last:
                    spans = [sorted(zip(e[::2], e[1::2])) for e in edges]
                    found["starts"] = pa.array([[s for s, _ in x] for x in spans], pa.list_(pa.int32()))
                    found["ends"] = pa.array([[e for _, e in x] for x in spans], pa.list_(pa.int32()))
                    items = [sorted(set(x)) for x in items]
                else:
                    found |= {"text": batch.column("text"), "edges": pa.array(edges, pa.list_(pa.int32()))}
                found["items"] = pa.array(items, pa.list_(pa.string()))
                yield pa.RecordBatch.from_pydict(found)

        carried = "starts array<int>, ends array<int>" if number == len(blocks) else "text string, edges array<int>"
        rows = rows.mapInArrow(search, f"key {kind}, n_words long, {carried}, items array<string>")
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    found = rows.select("key", "n_words", spans.alias("spans"), "items")
    # spans come in ascending order: count each word once where spans of different blocks overlap
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")), lambda a: a["n"])
    return found.select(F.col("key").alias(key), "n_words", covered.cast("long").alias("n_hit"), "spans", "items")


def contaminated(least_share: float = 0.05):
    """Whether benchmark passages cover at least ``least_share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share).cast("decimal(9,6)") * F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated, all columns unchanged.

    Documents below ``least_share`` stay as they are. Rows with equal keys
    stay or go together; a row without a key stays.
    """
    found = find_passages(docs, benchmark, window, key, text)
    return docs.join(found.where(contaminated(least_share)).select(key).distinct(), key, "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, longest: int = 50, least_share: float = 0.05,
                 text: str = "text", automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The documents with benchmark passages cut out of their texts, other columns unchanged.

    A passage goes if it covers more than ``longest`` words, or if all
    passages together cover at least ``least_share`` of the document. What
    stood before and after it is joined by a space. Benchmarks beyond
    ``automaton_bytes`` of text are searched in blocks of that size; both
    limits apply to the passages of all blocks together.
    """
    fields = [T.StructField(f.name, f.dataType, True) for f in docs.schema]
    edges = max(docs.columns, key=len) + " edges"  # longer than any other name
    blocks = list(_automata(benchmark, window, "item_id", "text", automaton_bytes))
    for number, shared in enumerate(blocks, 1):
        def search(batches: Iterator[pa.RecordBatch], shared=shared, first=number == 1, last=number == len(blocks)) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared)
            for batch in batches:
                texts = batch.column(text).to_pylist()
                found = [[x for span in automaton.matches(words_of(t))[0] for x in span] for t in texts]
                if not first:
                    found = [a + b for a, b in zip(batch.column(edges).to_pylist(), found)]
                    batch = batch.drop_columns([edges])
                if last:
                    at = batch.schema.get_field_index(text)
                    texts = [_without(t, _merged(zip(f[::2], f[1::2])), longest, least_share) for t, f in zip(texts, found)]
                    yield batch.set_column(at, batch.schema.field(at), pc.cast(pa.array(texts, pa.string()), batch.schema.field(at).type))
                else:
                    yield batch.append_column(edges, pa.array(found, pa.list_(pa.int32())))

        added = [] if number == len(blocks) else [T.StructField(edges, T.ArrayType(T.IntegerType()))]
        docs = docs.mapInArrow(search, T.StructType(fields + added))
    return docs


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in ascending order, those that touch or overlap made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _without(text: str | None, spans: list[tuple[int, int]], longest: int, least_share: float) -> str | None:
    if not spans:
        return text
    body = text.encode()
    at = [m.span() for m in re.finditer(rb"[^\x00-\x20]+", body.translate(WORD_BYTES))]
    share = sum(end - start for start, end in spans) >= least_share * len(at)
    spans = [s for s in spans if share or s[1] - s[0] > longest]
    if not spans:
        return text
    edges = [0, *(x for start, end in spans for x in (at[start][0], at[end - 1][1])), len(body)]
    kept = [body[a:b].decode().strip() for a, b in zip(edges[::2], edges[1::2])]
    return " ".join(k for k in kept if k)
