"""Cheapest repair of conversations whose turns are damaged or out of order.

A conversation should read: perhaps a system turn, then pairs of a user and
an assistant turn; or nothing at all.  As a grammar::

    conversation : nothing | [system] pairs
    pairs        : user assistant | pairs user assistant

A generalised LR parser reads the turns and, next to keeping a turn, may
rerole it, delete it or insert one, each at a cost.  All readings share one
graph-structured stack, in which equal tops merge: only the one with the
smallest (cost, audit) goes on, where the audit spells the edits so far.

Spark numbers the turns, finds repeats and gathers two letters per turn,
which are all that the parser reads.  Texts only meet the finished plan.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from academart.llm.common import per_batch, ship_by_value
from academart.operators.numbering import with_sequence_id

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: What else ends a turn than a full sentence; blank and repeated turns must go.
WHOLE, OPEN, REPEATED, BLANK = "w", "t", "d", "b"
NEIGHBOURS = ("su", "ua", "au")
#: Turns parsed at a time; longer conversations join the parses of their pieces.
PIECE = 256
_SPACES = "\t\n\x0b\x0c\r "


def advance(stack: str, role: str) -> str | None:
    """The stack after a turn of ``role``, fully reduced, or None if the grammar has no such turn here.

    It holds initials of roles, and P for pairs.
    """
    top = stack[-1:]
    if role == "s":
        return None if stack else "s"
    if role == "u":
        return None if top == "u" else stack + "u"
    if role == "a" and top == "u":
        return stack[:-1].removesuffix("P") + "P"
    return None


def _merge(tops: dict, stack: str | None, cost: int, audit: str) -> bool:
    """Let a reading go on unless one with an equal top is better."""
    if stack is None or tops.get(stack[-1:], (cost + 1,))[:2] <= (cost, audit):
        return False
    tops[stack[-1:]] = (cost, audit, stack)
    return True


def _insert_turns(tops: dict) -> dict:
    changed = True
    while changed:
        changed = False
        for cost, audit, stack in list(tops.values()):
            for role in "ua":
                changed |= _merge(tops, advance(stack, role), cost + INSERT, audit + "I")
    return tops


@lru_cache(maxsize=1 << 16)
def parse_piece(marks: str, stack: str) -> dict[str, tuple[int, str, str]]:
    """Best (cost, audit, stack) for every stack top after some turns that begin at ``stack``."""
    tops = _insert_turns({stack[-1:]: (0, "", stack)})
    for role, fault in zip(marks[::2], marks[1::2], strict=True):
        after: dict = {}
        for cost, audit, stack in tops.values():
            _merge(after, stack, cost + DELETE, audit + "D")
            if fault in (WHOLE, OPEN):
                more = cost + TRUNCATED * (fault == OPEN)
                _merge(after, advance(stack, role), more, audit + "K")
                for new in "ua":
                    _merge(after, advance(stack, new), more + REROLE, audit + "R")
        tops = _insert_turns(after)
    return tops


def cheapest_repair(marks: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: K, R, D for each turn and I for each new one; ties to the first by ASCII."""
    tops = {"": (0, "", "")}
    for at in range(0, len(marks), 2 * PIECE):
        after: dict = {}
        for cost, audit, stack in tops.values():
            for more, edits, reached in parse_piece(marks[at : at + 2 * PIECE], stack).values():
                _merge(after, reached, cost + more, audit + edits)
        tops = after
    return min(tops[top][:2] for top in ("", "P") if top in tops)


def planned_turns(marks: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The turns after repair: place of the old turn (None if new) and new role (None if kept)."""
    at, last = 0, ""
    for edit in audit:
        role = "assistant" if last == "u" else "user"
        if edit == "I":
            yield None, role
        elif edit != "D":
            yield at, None if edit == "K" else role
        if edit != "D":
            last = marks[2 * at] if edit == "K" else role[0]
        at += edit != "I"


def _parse(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = []
    for marks in batch.column(2).to_pylist():
        roles, faults = marks[::2], marks[1::2]
        illegal = sum(a + b not in NEIGHBOURS for a, b in zip(roles, roles[1:], strict=False))
        rows.append((faults.count(BLANK), faults.count(REPEATED), faults.count(OPEN), illegal, *cheapest_repair(marks)))
    yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, zip(*rows, strict=True))], names=[*batch.schema.names, "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _plan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for conversation, first, marks, audit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        turns = list(planned_turns(marks, audit))
        for at in range(0, len(turns), 10_000):
            olds, roles = zip(*turns[at : at + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([conversation] * len(olds), batch.column(0).type),
                    pa.array(range(at, at + len(olds)), pa.int64()),
                    pa.array([-1 - first - at - i if old is None else first + old for i, old in enumerate(olds)], pa.int64()),
                    pa.array(roles, pa.string()),
                ],
                names=["conversation", "position", "number", "new_role"],
            )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (conversation, line) rows to one digest each, line by line."""
    last = kind = None
    for batch in batches:
        done, kind = [], batch.column(0).type
        for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if last and last[0] == conversation:
                last[1].update(b"\n" + line)
                continue
            if last:
                done.append((last[0], last[1].hexdigest()))
            last = (conversation, hashlib.sha256(line))
        if done:
            ids, found = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(found)], names=["conversation", "digest"])
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([last[0]], kind), pa.array([last[1].hexdigest()])], names=["conversation", "digest"])


def _joined(first: str, marks: str) -> Column:
    """Marks of a group put together in order of ``first``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(first, marks))), lambda x: x[marks]), "")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows of conv_id (long), turn (long), role and text.

    Turns are read by number, those without one first; the first letter of
    the role, then a digest of role and text order turns of one number.  A null role or text is one space.  A turn is blank
    without any character but ASCII white space, a repeat if its role and
    text came before, and truncated if no ``.``, ``!`` or ``?`` ends it; the
    first of these counts.

    Returns two tables.  Per conversation: conv_id, gaps (numbers missing
    between the smallest and the largest), blank, duplicate, truncated,
    illegal (neighbours whose roles cannot follow each other), cost and audit
    of the repair.  Per turn after repair: conv_id, position, role and text.
    Other columns are ignored; a null conv_id is a conversation too.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    said = turns.select(F.col("conv_id").cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    said = said.withColumn("content", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))
    place = F.concat_ws(":", F.coalesce(F.col("conversation").cast("string"), F.lit("-")), F.coalesce(F.col("turn").cast("string"), F.lit("-")), F.hex("content"))
    said = said.withColumn("row", F.unhex(F.md5(place)))
    trimmed = F.rtrim("text", F.lit(_SPACES))
    fault = F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(*".!?"), WHOLE).otherwise(OPEN)
    initial = F.substring("role", 1, 1)
    numbered = with_sequence_id(
        said.select("conversation", "turn", "content", "row", F.when(initial.isin(*"sua"), initial).otherwise("x").alias("initial"), fault.alias("fault")),
        [F.col("conversation").asc(), F.col("turn").asc_nulls_first(), F.col("initial").asc(), F.col("content").asc()],
        "number",
    )
    news = numbered.groupBy("conversation", "content").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("new"))
    marked = numbered.join(news, "number", "left").select(
        "conversation", "turn", "number", F.concat("initial", F.when(F.col("new") | (F.col("fault") == BLANK), F.col("fault")).otherwise(REPEATED)).alias("marks")
    )
    pieces = marked.groupBy("conversation", "turn", F.floor(F.col("number") / 4096).alias("piece")).agg(F.min("number").alias("first"), _joined("number", "marks").alias("marks"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    whole = pieces.groupBy("conversation").agg(F.min("first").alias("first"), _joined("first", "marks").alias("marks"), gaps.alias("gaps"))
    counts = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    parsed = whole.mapInArrow(per_batch(_parse), f"conversation long, first long, marks string, gaps long, {counts}")

    planned = parsed.select("conversation", "first", "marks", "audit").mapInArrow(per_batch(_plan), "conversation long, position long, number long, new_role string")
    texts = said.groupBy("row").agg(F.first(F.struct("role", "text")).alias("old"))
    # New turns have negative numbers, which match nothing and spread over all tasks.
    rows = planned.join(numbered.select("number", "row"), "number", "left").withColumn("row", F.coalesce("row", F.unhex(F.md5(F.col("number").cast("string")))))
    repaired = rows.join(texts, "row", "left")
    return (
        parsed.select(F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        repaired.select(
            F.col("conversation").alias("conv_id"),
            "position",
            F.coalesce("new_role", "old.role").alias("role"),
            F.coalesce("old.text", F.lit("")).alias("text"),
        ),
    )


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order of position: conv_id, digest.

    Lines pass one by one, so a long conversation needs no more memory.
    """
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return ordered.mapInArrow(_digest, "conversation long, digest string").withColumnRenamed("conversation", "conv_id")


ship_by_value(sys.modules[__name__])
