"""Cheapest repair of conversations, with block tables after the Four Russians.

A good conversation has an optional system turn, then user and assistant turns by
turns, or no turns at all. Each turn is one of nine symbols: whose turn it is,
whether its text breaks off, or that it has to go. What the rest of a conversation
costs at least, for each of four states, is a cost vector. Less its smallest entry,
only few different vectors occur. A table, made once, holds the vector before
every block of ``BLOCK`` symbols for every vector after it.

1. Turns go by from last to first. Each block is one table lookup, and its turns
   keep the number of the vector after it.
2. Turns go by from first to last. Within a block the vectors are expanded
   backward again, and the first edit in ASCII order that is still on a cheapest way is taken.

Both passes hold one block at a time, so a conversation of any length fits into a task's
memory. One shuffle brings a conversation's turns together; Spark's sorts spill to disk.

Edits are ``K`` keep, ``R`` change the role, ``D`` delete and ``I`` insert a turn without text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 3
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an inserted or changed turn leads to; nothing else can follow a state but a first system turn.
FOLLOWS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# Symbols: 0 to 3 for the role's initial, 4 more if the text is truncated, or 8 for a turn that has to go.
INITIALS = "uas"
OTHER, MUST_GO, SYMBOLS = 3, 8, 9

Vector = tuple[int, ...]


def _kept(state: int, symbol: int) -> int | None:
    """The state after keeping a turn, or None if its role can't follow."""
    initial = symbol % 4
    if initial == INITIALS.index("s"):
        return SYSTEM if state == START else None
    return FOLLOWS[state] if initial != OTHER and FOLLOWS[state] == (USER, ASSISTANT)[initial] else None


def _with_inserts(costs: list[float]) -> Vector:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[FOLLOWS[state]]) for state, cost in enumerate(costs)]
    return tuple(int(c) for c in costs)


#: What is left to pay behind the last turn.
END = _with_inserts([0, float("inf"), float("inf"), 0])


def _options(state: int, symbol: int, after: Vector) -> Iterator[tuple[str, int, int]]:
    """``(edit, next state, least total cost)`` for a turn, in ASCII order."""
    yield "D", state, DELETE + after[state]
    if symbol != MUST_GO:
        extra = TRUNCATED * (symbol >= 4)
        kept = _kept(state, symbol)
        if kept is not None:
            yield "K", kept, KEEP + extra + after[kept]
        yield "R", FOLLOWS[state], REROLE + extra + after[FOLLOWS[state]]


def cost_before(after: Vector, symbol: int) -> Vector:
    """The cost vector before a turn, from the one after it."""
    return _with_inserts([min(cost for _, _, cost in _options(state, symbol, after)) for state in range(4)])


@cache
def block_table() -> tuple[list[Vector], np.ndarray]:
    """All normalised vectors (the first is ``END``), and ``table[vector, block]``, the
    vector's number before a block, whose symbols are the digits of its number, last turn first."""
    vectors, numbers, step = [END], {END: 0}, []
    for vector in vectors:  # grows while new ones turn up
        row = []
        for symbol in range(SYMBOLS):
            before = cost_before(vector, symbol)
            before = tuple(c - min(before) for c in before)
            if before not in numbers:
                numbers[before] = len(vectors)
                vectors.append(before)
            row.append(numbers[before])
        step.append(row)
    single = np.array(step)
    table = np.arange(len(vectors))[:, None]
    for _ in range(BLOCK):
        table = single[table].reshape(len(vectors), -1)
    return vectors, table


@cache
def trace(after: int, symbols: tuple[int, ...], state: int) -> tuple[int, tuple[str, ...]]:
    """The state behind a block and the edits of each of its turns, inserted turns first.

    Of all cheapest ways, it is the one whose edits come first in ASCII order.
    """
    costs = [block_table()[0][after]]
    for symbol in reversed(symbols):
        costs.append(cost_before(costs[-1], symbol))
    edits = []
    for symbol, before, behind in zip(symbols, costs[:0:-1], costs[-2::-1], strict=True):
        done = ""
        while True:
            ways = {edit: to for edit, to, cost in _options(state, symbol, behind) if cost == before[state]}
            if "D" not in ways and before[state] == INSERT + before[FOLLOWS[state]]:
                done, state = done + "I", FOLLOWS[state]
                continue
            edit = min(ways)
            done, state = done + edit, ways[edit]
            break
        edits.append(done)
    return state, tuple(edits)


def _symbols(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, seen, fault, symbol)`` with a conversation's turns in one partition."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = F.when(said == "", "blank").when(F.col("seen") > 1, "duplicate").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated")
    initial = F.coalesce(*[F.when(F.col("role").startswith(c), i) for i, c in enumerate(INITIALS)], F.lit(OTHER))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", initial + 4).otherwise(initial)
    marked = turns.repartition("conv_id").withColumn("seen", F.row_number().over(same)).withColumn("fault", fault)
    return marked.withColumn("initial", initial).withColumn("symbol", symbol)


def _order(direction: str) -> list[Column]:
    first, rest = (F.asc_nulls_first, F.asc) if direction == "asc" else (F.desc_nulls_last, F.desc)
    return [F.col("conv_id"), first("turn"), *[rest(c) for c in ("role", "text", "seen")]]


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks of each conversation from its end, and add the vector after each."""
    table = block_table()[1].tolist()
    conversation, vector, block, code, length = None, 0, 0, 0, 0
    for batch in batches:
        blocks, vectors = [], []
        for own, symbol in zip(batch.column("conv_id").to_pylist(), batch.column("symbol").to_pylist(), strict=True):
            if own != conversation:
                conversation, vector, block, code, length = own, 0, 0, 0, 0
            blocks.append(block)
            vectors.append(vector)
            code, length = code * SYMBOLS + symbol, length + 1
            if length == BLOCK:
                vector, block, code, length = table[vector][code], block + 1, 0, 0
        added = [pa.array(blocks, pa.int64()), pa.array(vectors, pa.int32())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "block", "after"])


def _blocks(conversations: DataFrame) -> DataFrame:
    """All turns, first to last, with their block and the vector after it."""
    backward = _symbols(conversations).sortWithinPartitions(*_order("desc"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in backward.schema)
    return backward.mapInArrow(_add_vectors, f"{schema}, block bigint, after int").sortWithinPartitions(*_order("asc"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, object]]:
    """``(turn, edits, conversation)`` for all turns in order. A turn of None ends a
    conversation, with the inserts behind its last turn."""
    held: list[dict] = []
    state = START

    def flush() -> Iterator[tuple[dict | None, str, object]]:
        nonlocal state
        if held:
            state, edits = trace(held[0]["after"], tuple(t["symbol"] for t in held), state)
            yield from ((turn, edit, turn["conv_id"]) for turn, edit in zip(held, edits, strict=True))

    for batch in batches:
        for turn in batch.to_pylist():
            if held and (turn["conv_id"], turn["block"]) != (held[0]["conv_id"], held[0]["block"]):
                yield from flush()
                if turn["conv_id"] != held[0]["conv_id"]:
                    yield None, "I" * (END[state] // INSERT), held[0]["conv_id"]
                    state = START
                held = []
            held.append(turn)
    if held:
        yield from flush()
        yield None, "I" * (END[state] // INSERT), held[0]["conv_id"]


def _applied(turn: dict | None, edits: str, state: int) -> Iterator[tuple[str, int, str, str]]:
    """``(edit, state behind it, role, text)`` for each edit; a deleted turn keeps its role and text."""
    for edit in edits:
        if edit in "KD":
            if edit == "K":
                state = SYSTEM if turn["initial"] == INITIALS.index("s") else FOLLOWS[state]
            yield edit, state, turn["role"], turn["text"]
        else:
            state = FOLLOWS[state]
            yield edit, state, ROLES[state], "" if edit == "I" else turn["text"]


@dataclass
class _Report:
    """What is known about a conversation so far."""

    turns: int = 0
    first: int | None = None
    last: int | None = None
    faults: dict[str, int] = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    initial: int | None = None
    cost: int = 0
    state: int = START
    audit: list[str] = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    started: bool = False

    def add(self, turn: dict | None, edits: str) -> None:
        if turn:
            if turn["turn"] is not None and turn["turn"] != self.last:
                self.turns += 1
                self.first = turn["turn"] if self.first is None else self.first
                self.last = turn["turn"]
            if turn["fault"]:
                self.faults[turn["fault"]] += 1
            if self.initial is not None:
                self.illegal += (self.initial, turn["initial"]) not in {(2, 0), (0, 1), (1, 0)}
            self.initial = turn["initial"]
            self.cost += TRUNCATED * (turn["fault"] == "truncated" and "D" not in edits)
        for edit, self.state, role, text in _applied(turn, edits, self.state):
            self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "D":
                self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
                self.started = True
        self.audit.append(edits)

    def row(self, conversation: object) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _written(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _run(conversations: DataFrame, rows: object, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ids = conversations.schema["conv_id"].dataType.simpleString()
    fields = StructType.fromDDL(f"conv_id {ids}, {columns}")
    schema = to_arrow_schema(fields)
    return _blocks(conversations).mapInArrow(lambda batches: _written(rows(batches), schema), fields)


def edited_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, step, edit, turn, role, text)``: every edit of every conversation, in order.

    Without the deleted turns (``D``), these are the repaired conversations.
    Takes ``(conv_id, turn, role, text)``; see :func:`repair_reports` for the rules.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        step, state = 0, START
        for turn, edits, conversation in _edited(batches):
            for edit, state, role, text in _applied(turn, edits, state):
                step += 1
                yield conversation, step, edit, turn["turn"] if turn and edit != "I" else None, role, text
            if turn is None:
                step, state = 0, START

    return _run(conversations, rows, "step bigint, edit string, turn bigint, role string, text string")


def repair_reports(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cheapest repair and the SHA-256 of the repaired turns.

    Takes ``(conv_id, turn, role, text)`` and ignores other columns. Turns are in order of ``turn``
    (nulls first), those with an equal one in order of role and text. A turn's first fault counts: ``blank``;
    ``duplicate`` (same role and text as an earlier one, so repeated rows are duplicates); ``truncated`` (no
    full stop, exclamation or question mark at the end). Blank and duplicate turns are always deleted. ``gaps`` is how many
    turn numbers are missing and ``illegal`` how many neighbours have roles that can't follow each other. A
    null role or text counts as empty; a role that begins with none of s, u and a can't be kept. Rows without
    ``conv_id`` take no part. ``repaired_sha256`` is over ``role:text``, joined by line feeds.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        report = _Report()
        for turn, edits, conversation in _edited(batches):
            report.add(turn, edits)
            if turn is None:
                yield report.row(conversation)
                report = _Report()

    counts = ", ".join(f"{c} bigint" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _run(conversations, rows, f"{counts}, audit string, repaired_sha256 string")
