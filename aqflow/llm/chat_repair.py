"""Repairs broken chat transcripts at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, without blank, repeated or truncated messages. A repair keeps, re-roles or
deletes every turn and may insert empty ones. The cheapest repair is the lightest derivation
of a weighted hypergraph. An item says that the first i turns have been dealt with and that
the repaired roles have reached some point of the pattern; an edit combines it with the next
turn into a further item. A derivation weighs its cost and then its audit, the initials of
its edits. Adding an edit never makes a derivation lighter, so an agenda that pops the
lightest item first finds every item's best derivation when it pops it, as in Knuth's
generalisation of Dijkstra's algorithm.

Long conversations are cut into spans of turns. The best ways through a span are
derivations of their own, joined to those of the turns before it, so memory grows with the
length of a conversation and not with its square.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_SPAN = 64  # turns that are solved together
_BLANKS = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}
# What the repaired roles may go on with, by what they ended with: "" at the start.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = ("", "a")
_LEGAL = ("su", "ua", "au")
_REPAIR = (
    "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired array<struct<role:string,text:string>>"
)


@lru_cache(1 << 16)
def _ways(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The lightest (cost, audit) through a span of turns, by what the roles end with.

    turns has the role's initial for each turn, in capitals if it is truncated, or "-" for a
    turn that must be deleted.
    """
    agenda, done, ways = [(0, "", 0, before)], set(), {}
    while agenda and len(ways) < len(_NEXT):
        cost, audit, i, end = heapq.heappop(agenda)
        if (i, end) in done:
            continue
        done.add((i, end))

        def derive(edit: str, weight: int, i: int, end: str) -> None:
            if (i, end) not in done:
                heapq.heappush(agenda, (cost + weight, audit + edit, i, end))

        for role in _NEXT[end]:
            if role != "s":
                derive("I", INSERT, i, role)
        if i == len(turns):
            ways[end] = cost, audit
            continue
        turn = turns[i]
        derive("D", DELETE, i + 1, end)
        if turn == "-":
            continue
        extra = TRUNCATED if turn.isupper() else 0
        for role in _NEXT[end]:
            if role == turn.lower():
                derive("K", extra, i + 1, role)
            if role != "s":
                derive("R", REROLE + extra, i + 1, role)
    return ways


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair (see `_ways` for `turns`); ties go to the least audit."""
    best = {"": (0, "")}
    for at in range(0, len(turns), _SPAN):
        joined = {}
        for before, (cost, audit) in best.items():
            for end, (more, edits) in _ways(turns[at : at + _SPAN], before).items():
                way = cost + more, audit + edits
                joined[end] = min(joined.get(end, way), way)
        best = joined
    return min(best[end] for end in _COMPLETE if end in best)


def apply_edits(audit: str, rows: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The (role, text) pairs that a repair leaves."""
    left, kept = iter(rows), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            kept.append((role, text, edit))
    # Roles alternate from the first user turn, which only a system turn may precede.
    first = len(kept) % 2
    return [(role if edit == "K" else _ROLES["ua"[(k - first) % 2]], text) for k, (role, text, edit) in enumerate(kept)]


def _repair(turns: list[dict]) -> tuple:
    """Faults, cheapest edits and repaired turns of one conversation."""
    rows = [(turn["role"], turn["text"]) for turn in turns]
    counts, codes, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for role, text in rows:
        said = text.rstrip(_BLANKS)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in _NEXT else ""
        if fault:
            counts[fault] += 1
        codes.append("-" if fault in ("blank", "duplicate") else (initial or "x").upper() if fault else initial or "x")
    numbers = {turn["turn"] for turn in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:1] + b[:1] not in _LEGAL for (a, _), (b, _) in zip(rows, rows[1:]))
    cost, audit = cheapest_edits("".join(codes))
    repaired = [{"role": role, "text": text} for role, text in apply_edits(audit, rows)]
    return gaps, *counts.values(), illegal, cost, audit, repaired


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per conv_id: its faults, the cheapest repair and the repaired turns.

    messages: conv_id, turn, role and text; null roles and texts count as empty, other columns
    are ignored. Turns go by number, null first, then by role and text; repeated rows are
    turns like others. Rows with a null conv_id are one conversation. A conversation is one
    value, so it must fit in a row.

    gaps counts missing turn numbers. Each turn's first fault counts: blank, duplicate (role
    and text occurred before) or truncated (doesn't end in . ! or ?). illegal counts
    neighbours whose roles may not follow each other. cost adds REROLE, DELETE and INSERT
    for each such edit and TRUNCATED for each truncated turn left in; audit has the edits in
    order: K(eep), R(erole), D(elete), I(nsert).
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    conversations = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    layout = _REPAIR.format(messages.schema["conv_id"].dataType.simpleString())

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
        for batch in batches:
            columns = zip(*map(_repair, batch["turns"].to_pylist()))
            found = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.record_batch([batch["conv_id"], *found], names=["conv_id", *names])

    return conversations.mapInArrow(repair, layout)
