"""Finding faults in conversations and repairing their structure at the least cost.

Rows of a conversation are sorted by Spark and stream through the tasks, which
keep a letter for each row but no texts, so that one conversation may be far
longer than a task's memory. A first pass judges the rows and chooses edits, a
second one meets the edits again in front of the texts and applies them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticktape.llm.turn_tables import DELETE, INSERT, KEEP, NEXT, WRITTEN, symbol, tables

_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}
_IN_ORDER = {"su", "ua", "au"}
_ROWS = 4096
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_VERDICT = "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string"
#: NULL turns come first.
_ORDER = ("turn", "role", "said")


def _with_digest(turns: DataFrame) -> DataFrame:
    """The turns without NULL roles and texts, and a digest of both."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), said.alias("said"))


class _Judged:
    """Counts and row letters of the conversation that passes through."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.rows, self.last, self.turns = conv_id, [], None, []
        self.counts = dict.fromkeys(_COUNTS, 0)

    def add(self, turn: int | None, initial: str, fault: str) -> None:
        if self.last is not None:
            self.counts["illegal"] += self.last + initial not in _IN_ORDER
        self.last = initial
        if turn is not None and turn not in self.turns[1:]:
            self.turns = [*(self.turns[:1] or [turn]), turn]  # the first and the latest
            self.counts["gaps"] -= 1
        if fault:
            self.counts[fault] += 1
        self.rows.append(symbol(initial, fault in ("blank", "duplicate"), fault == "truncated"))

    def verdict(self) -> tuple:
        if self.turns:
            self.counts["gaps"] += self.turns[-1] - self.turns[0] + 1
        self.counts["cost"], audit = tables().repair("".join(self.rows))
        return (self.conv_id, *self.counts.values(), audit)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, _ROWS).columns))


def judge_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    Rows count in the order of their turn, NULL first; rows of the same turn by
    role and a digest of their text. The first fault of a row counts: blank,
    duplicate (role and text stood before) or truncated (does not end with
    ``.``, ``!`` or ``?``). gaps are missing turn numbers, illegal neighbours
    are those whose roles do not follow each other. audit lists the cheapest
    edits that leave an optional system turn and pairs of user and assistant:
    K keeps a row (free), R gives it another role (3), D deletes it (4, and
    required for blank and duplicate rows), I inserts an empty turn (3); a
    truncated row that stays costs 3. Of equally cheap edits, those that sort
    first are taken. ``conversations`` (conv_id) may name some without turns:
    they have no faults and no edits.
    """
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    repeated = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("turn")) > 1
    rows = (_with_digest(turns).select("conv_id", "turn", "role", "said", last.alias("last"))
            .select("conv_id", "turn", "role", "said", F.when(F.col("last") == "", "blank").when(repeated, "duplicate")
                    .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("").alias("fault")))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    in_order = (rows.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
                .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def verdicts() -> Iterator[tuple]:
            now = None
            for conv_id, turn, initial, fault in _rows(batches):
                if now is None or now.conv_id != conv_id:
                    if now:
                        yield now.verdict()
                    now = _Judged(conv_id)
                if fault is not None:
                    now.add(turn, initial, fault)
            if now:
                yield now.verdict()

        fields = [("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())]
        yield from _batches(verdicts(), pa.schema(fields))

    return in_order.mapInArrow(judge, _VERDICT)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Applies each conversation's edits, which come as its first row, to the rows that follow."""
    conv_id, edits, state, place = None, iter(""), 0, 0

    def inserted() -> Iterator[tuple]:
        """Turns inserted before the next edit of a row, then that edit."""
        nonlocal state, place
        for edit in edits:
            if edit != INSERT:
                return edit
            yield conv_id, place, _ROLES[WRITTEN[state]], ""
            state, place = NEXT[state][WRITTEN[state]], place + 1

    for row_id, is_row, role, text in rows:
        if not is_row:
            yield from inserted()
            conv_id, edits, state, place = row_id, iter(text), 0, 0
            continue
        edit = yield from inserted()
        if edit != DELETE:
            initial = role[0] if edit == KEEP else WRITTEN[state]
            yield conv_id, place, role if edit == KEEP else _ROLES[initial], text
            state, place = NEXT[state][initial], place + 1
    yield from inserted()


def repair_turns(turns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text, after the edits that ``judge_conversations`` chose.

    The rows of a conversation follow each other in one partition, in order.
    """
    edits = verdicts.select("conv_id", F.lit(False).alias("is_row"), F.col("audit").alias("text"))
    in_order = (_with_digest(turns).withColumn("is_row", F.lit(True)).unionByName(edits, allowMissingColumns=True)
                .repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *_ORDER).select("conv_id", "is_row", "role", "text"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(_edited(_rows(batches)), pa.schema(
            [("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    return in_order.mapInArrow(edit, "conv_id long, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as hexadecimal text: conv_id and sha256.

    Takes the result of ``repair_turns`` as it is, since its rows are in order.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            now, running = None, None
            for conv_id, place, role, text in _rows(batches):
                if place == 0:
                    if running:
                        yield now, running.hexdigest()
                    now, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if running:
                yield now, running.hexdigest()

        yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")
