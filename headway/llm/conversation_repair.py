"""Repairs the turn structure of conversations at least cost.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Keeping, re-labelling, deleting and
inserting turns have costs, and the cheapest edits follow from a dynamic
programme over the conversation's turns. A turn matters to it only by the
initial of its role and its fault, so a conversation is a short string, its
pattern. Patterns of all conversations are compressed with one grammar
(Re-Pair: the most frequent neighbours become a new symbol, again and again).
Each symbol has one min-plus transfer matrix over the states of the turn
order; that of a rule is the product of the matrices of its two parts, worked
out once and shared by every conversation that holds the symbol.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.shared_tables import written

BLANKS = " \t\n\x0b\x0c\r"
FIRST_RULE = 0xE000  # rules are characters of Unicode's private use area
RULES_A_ROUND = 64
MAX_ROUNDS = 8
OUTPUT_BYTES = 1 << 20

# States of the turn order: nothing yet, after system, after user, after assistant.
USER_AFTER, ASSISTANT_AFTER = (0, 1, 3), (2,)
ENDS = (0, 3)
INSERT, DELETE, RELABEL, CUT_OFF = 2, 3, 2, 1

# A rope is a text or a pair of ropes, so that joining two audits copies nothing.
Rope = str | tuple
Transfer = list[list[tuple[int, Rope] | None]]


def rope_text(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += (part[1], part[0])
    return "".join(parts)


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    """Whether ``new`` costs less, or as much with an audit that sorts first."""
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    return rope_text(new[1]) < rope_text(old[1])


def compose(first: Transfer, then: Transfer) -> Transfer:
    """The min-plus product: the cheapest way from each state to each other through both parts."""
    result: Transfer = [[None] * 4 for _ in range(4)]
    for i in range(4):
        for k in range(4):
            if first[i][k] is None:
                continue
            for j in range(4):
                if then[k][j] is not None:
                    way = (first[i][k][0] + then[k][j][0], (first[i][k][1], then[k][j][1]))
                    if _better(way, result[i][j]):
                        result[i][j] = way
    return result


def _insertions() -> Transfer:
    """The cheapest insertions that lead from one state to another; none stay in place."""
    result: Transfer = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for i in USER_AFTER:
        result[i][2] = (INSERT, "I")
    result[2][3] = (INSERT, "I")
    result[0][3] = result[1][3] = (2 * INSERT, "II")
    return result


INSERTIONS = _insertions()


def turn_transfer(symbol: str) -> Transfer:
    """Insertions before a turn, and what may become of the turn itself.

    ``x`` is a turn that has to go. Others are the initial of their role, in
    upper case when the text is cut off.
    """
    result: Transfer = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if symbol != "x":
        more = CUT_OFF if symbol.isupper() else 0
        for initial, starts, end in (("u", USER_AFTER, 2), ("a", ASSISTANT_AFTER, 3)):
            for i in starts:
                result[i][end] = (more, "K") if symbol.lower() == initial else (RELABEL + more, "R")
        if symbol.lower() == "s":
            result[0][1] = (more, "K")
    return compose(INSERTIONS, result)


class RepairGrammar:
    """The transfer matrices of all symbols, rules evaluated from the bottom up."""

    def __init__(self, rules: list[str]):
        self.rules = rules
        self.transfer = {symbol: turn_transfer(symbol) for symbol in "xsuaoSUAO"}
        for i, (first, then) in enumerate(rules):
            self.transfer[chr(FIRST_RULE + i)] = compose(self.transfer[first], self.transfer[then])

    def cheapest(self, pattern: str) -> tuple[int, str]:
        """The least cost of a pattern, and the initials of the edits: of equal ones those that sort first."""
        parts = [self.transfer[symbol] for symbol in compress(pattern, self.rules)]
        while len(parts) > 1:  # in pairs, so that long conversations keep short products
            pairs = [compose(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(parts) - len(parts) % 2 :]
        ways = compose(parts[0], INSERTIONS) if parts else INSERTIONS
        return min((ways[0][end][0], rope_text(ways[0][end][1])) for end in ENDS if ways[0][end] is not None)


def compress(pattern: str, rules: list[str]) -> str:
    for i, pair in enumerate(rules):
        pattern = pattern.replace(pair, chr(FIRST_RULE + i))
    return pattern


def learn_grammar(patterns: DataFrame, column: str = "pattern") -> RepairGrammar:
    """Re-Pair over all patterns: each round turns the most frequent pairs of neighbours into symbols.

    Tasks count pairs over their patterns; the most frequent ones, at most
    ``RULES_A_ROUND``, reach the driver. A pair seen once gets no symbol.
    Results never depend on the grammar, only the work for them does.
    """
    known = patterns.groupBy(F.col(column).alias("pattern")).agg(F.count("*").alias("n")).persist()
    rules: list[str] = []
    for _ in range(MAX_ROUNDS):

        def count(batches: Iterator[pa.RecordBatch], rules: tuple[str, ...] = tuple(rules)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lines = compress("\n".join(batch.column("pattern").to_pylist()), rules)
                code = np.frombuffer(lines.encode("utf-16-le"), np.uint16).astype(np.int64)
                inside = (code[:-1] != 10) & (code[1:] != 10)
                weight = batch.column("n").to_numpy()[np.cumsum(code == 10)[:-1]]
                pairs, where = np.unique((code[:-1] << 16 | code[1:])[inside], return_inverse=True)
                found = np.bincount(where, weight[inside], len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(found)], names=["pair", "n"])

        pairs = known.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        best = pairs.where("n > 1").orderBy(F.desc("n"), "pair").limit(RULES_A_ROUND).collect()
        rules += [chr(row["pair"] >> 16) + chr(row["pair"] & 0xFFFF) for row in best]
        if not best:
            break
    known.unpersist()
    return RepairGrammar(rules)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns under fixed names, with a 128-bit digest of role and text that settles the order of equal turn numbers."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    named = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), *filled)
    return named.withColumns({"d1": F.xxhash64("role", "text"), "d2": F.xxhash64("text", F.lit(1), "role")})


def conversation_faults(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """The faults of every conversation, and its ``pattern``: one character a turn.

    Returns one row per conversation: the key, ``gaps`` (turn numbers missing
    between the first and the last), ``blank`` (turns of white space),
    ``duplicate`` (role and text seen earlier), ``truncated`` (no closing
    mark), each turn counted for its first fault, ``illegal`` (neighbours that
    may not follow each other) and ``pattern``. Turns are taken by number,
    NULL first; turns with equal numbers in a fixed order of their content.
    NULL roles and texts are empty; a NULL key is a conversation of its own.

    Texts stay where they are: only digests and marks are shuffled. The turns
    of one conversation stream through one task, which keeps a character each.
    """
    rows = _turns(turns, conversation, turn, role, text).withColumn("end", F.rtrim("text", F.lit(BLANKS)))
    narrow = rows.select("conversation", "turn", "d1", "d2", F.substring("role", 1, 1).alias("initial"),
                         (F.col("end") == "").alias("blank"), F.substring("end", -1, 1).isin(".", "!", "?").alias("closed"))
    seen = Window.partitionBy("conversation", "d1", "d2").orderBy(F.asc_nulls_first("turn"))
    marked = narrow.repartition("conversation").withColumn("again", F.row_number().over(seen) > 1)
    ordered = marked.sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "d1", "d2")
    kind = rows.schema["conversation"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        for key, group in groupby(_rows(batches), key=lambda row: row[0]):
            faults, pattern, numbers, illegal, before = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], 0, 0, None
            first = last = None
            for _, number, _, _, initial, blank, closed, again in group:
                if number is not None and number != last:
                    first, last, numbers = number if first is None else first, number, numbers + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                fault = "blank" if blank else "duplicate" if again else None if closed else "truncated"
                symbol = initial if initial in ("s", "u", "a") else "o"
                pattern.append("x" if blank or again else symbol if closed else symbol.upper())
                if fault:
                    faults[fault] += 1
            gaps = last - first + 1 - numbers if numbers else 0
            found.append({"key": key, "gaps": gaps, **faults, "illegal": illegal, "pattern": "".join(pattern)})
            if len(found) == 5000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    key_type = pa.string() if kind == "string" else pa.int64()
    schema = pa.schema([("key", key_type), *[(c, pa.int64()) for c in counts], ("pattern", pa.string())])
    counted = ordered.withColumn("conversation", F.col("conversation").cast("string" if kind == "string" else "long"))
    described = counted.mapInArrow(describe, f"key {'string' if kind == 'string' else 'long'}, {', '.join(c + ' long' for c in counts)}, pattern string")
    return described.select(F.col("key").cast(kind).alias(conversation), *counts, "pattern")


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """The faults of every conversation with ``cost`` and ``audit``, the cheapest edits in order.

    The audit holds K for a kept turn, R for one given the role user or
    assistant, D for a deleted and I for an inserted one. An empty table
    gives no rows. For ties and NULLs see ``conversation_faults``.
    """
    faults = written(conversation_faults(turns, conversation, turn, role, text), "conversation-faults")
    grammar = learn_grammar(faults)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cheapest = lru_cache(maxsize=50_000)(grammar.cheapest)
        for batch in batches:
            solved = [cheapest(pattern) for pattern in batch.column("pattern").to_pylist()]
            extra = [pa.array([cost for cost, _ in solved], pa.int64()), pa.array([audit for _, audit in solved], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=[*batch.schema.names, "cost", "audit"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in faults.schema)
    return written(faults.mapInArrow(solve, f"{columns}, cost long, audit string").drop("pattern"), "conversation-repairs")


def repair_conversations(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns of every conversation.

    ``repairs`` comes from ``plan_repairs`` over the same turns. Returns the
    key, ``position`` (from 0), ``turn`` (NULL for an inserted turn), ``role``,
    ``text`` and ``edit`` (K, R or I). A conversation that loses all turns has
    no rows. Texts are shuffled once; a conversation streams through a task.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    plain = "string" if kind == "string" else "long"
    rows = _turns(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select(F.col(conversation).alias("conversation"), "audit")  # an audit goes before its turns
    both = rows.withColumn("is_turn", F.lit(1)).unionByName(heads.withColumn("is_turn", F.lit(0)), allowMissingColumns=True)
    ordered = both.repartition("conversation").sortWithinPartitions("conversation", "is_turn", F.asc_nulls_first("turn"), "d1", "d2")
    schema = pa.schema([("key", pa.string() if plain == "string" else pa.int64()), ("position", pa.int64()), ("turn", pa.int64()),
                        ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def edited(group: Iterator[tuple]) -> Iterator[tuple]:
        _, _, _, _, edits = next(group)
        expected = "user"
        for edit in edits:
            if edit == "I":
                number, role, text = None, expected, ""
            else:
                _, number, role, text, _ = next(group)
                if edit == "D":
                    continue
                if edit == "R":
                    role = expected
            expected = "assistant" if role[:1] == "u" else "user"
            yield number, role, text, edit

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for key, group in groupby(_rows(batches), key=lambda row: row[0]):
            for position, row in enumerate(edited(group)):
                found.append((key, position, *row))
                size += len(row[2]) + 50
                if size > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    needed = ordered.select(F.col("conversation").cast(plain), "turn", "role", "text", "audit")
    result = needed.mapInArrow(repair, f"key {plain}, position long, turn long, role string, text string, edit string")
    return result.withColumnRenamed("key", conversation).withColumn(conversation, F.col(conversation).cast(kind))


def conversation_digests(turns: DataFrame, conversation: str = "conv_id", position: str = "position") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines in order of ``position``, as lowercase hex in ``sha256``.

    A digest needs its lines one after the other, so a conversation streams
    through one task, a batch at a time.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    plain = "string" if kind == "string" else "long"
    line: Column = F.concat("role", F.lit(":"), "text").alias("line")
    ordered = turns.select(F.col(conversation).cast(plain).alias("key"), F.col(position).alias("at"), line)
    ordered = ordered.repartition("key").sortWithinPartitions("key", "at").select("key", "line")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, digests = [], []
        for key, group in groupby(_rows(batches), key=lambda row: row[0]):
            found = hashlib.sha256(next(group)[1].encode())
            for _, text in group:
                found.update(b"\n" + text.encode())
            keys.append(key)
            digests.append(found.hexdigest())
        key_type = pa.string() if plain == "string" else pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(digests, pa.string())], names=["key", "sha256"])

    found = ordered.mapInArrow(digest, f"key {plain}, sha256 string")
    return found.select(F.col("key").cast(kind).alias(conversation), "sha256")
