"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept, given another role or
deleted, and empty turns can be inserted.  Each way to repair a conversation is
a path through a graph over its turns and the role last emitted, and each path
has one integer weight: the high digits are its cost, the low digits its edits
as letters, first edit first, filled up with zeros.  The smallest integer is
thus the cheapest repair and, among equals, the one whose letters sort first,
and its own digits say what to do.

Turns are streamed in order through each task, so memory holds one code of a
few bytes per turn of the current conversation, never its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import stored

ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs
# What may follow the start, a system, a user and an assistant turn.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
LEGAL_PAIRS = {"su", "ua", "au"}
LETTERS = " DIKR"  # a letter's digit is its place here, in ASCII order
DIGIT_BITS = 3
LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=100_000)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and edits that repair ``turns``: two characters each, role initial and fault (``x``, ``t`` or ``.``).

    ``x`` turns must be deleted, ``t`` turns are truncated.  Edits are K (keep),
    R (rerole), D (delete) and I (insert).
    """
    n = len(turns) // 2
    # Deleting every turn and inserting a pair bounds the cost, and with it the number of inserts.
    width = DIGIT_BITS * (n + (DELETE * n + 2 * INSERT) // INSERT + 1)
    low = (1 << width) - 1

    def before(letter: str, cost: int, rest: int) -> int:
        """The weight of ``rest`` with one more edit in front."""
        edits = LETTERS.index(letter) << (width - DIGIT_BITS) | (rest & low) >> DIGIT_BITS
        return (cost + (rest >> width)) << width | edits

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in range(len(NEXT) - 1):
            for state, follows in NEXT.items():
                ways = [before("I", INSERT, best[then]) for role, then in follows.items() if role in ROLES and then in best]
                if ways:
                    best[state] = min(ways + ([best[state]] if state in best else []))
        return best

    best = with_inserts(dict.fromkeys(COMPLETE, 0))
    for i in range(n - 1, -1, -1):
        initial, fault = turns[2 * i], turns[2 * i + 1]
        extra = TRUNCATED if fault == "t" else 0
        now = {}
        for state, follows in NEXT.items():
            ways = [before("D", DELETE, best[state])]
            if fault != "x":
                if initial in follows:
                    ways.append(before("K", KEEP + extra, best[follows[initial]]))
                ways += [before("R", REROLE + extra, best[then]) for role, then in follows.items() if role in ROLES]
            now[state] = min(ways)
        best = with_inserts(now)
    weight = best[""]
    digits = [weight >> shift & 7 for shift in range(width - DIGIT_BITS, -1, -DIGIT_BITS)]
    return weight >> width, "".join(LETTERS[d] for d in digits if d)


def _in_order(rows: DataFrame) -> DataFrame:
    """Conversations whole within partitions, each with its heading row first and then its turns in order."""
    order = ["conv_id", F.col("audit").isNull(), "turn", "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "turn", "role", "text")))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of counts and edits per conversation, from its rows in order."""
    names = [c.split()[0] for c in AUDIT.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in AUDIT.split(", ")]
    done: list[tuple] = []

    def finish() -> None:
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(codes[0::2], codes[2::2]))
        gaps = last - first + 1 - distinct if distinct else 0
        cost, edits = cheapest_repair("".join(codes))
        done.append((conv, gaps, blank, duplicate, truncated, illegal, cost, edits))

    def packed() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        done.clear()
        return batch

    started = False
    for conv_id, heading, turn, role, text in _rows(batches):
        if heading is not None:
            if started:
                finish()
            started, conv, codes, seen = True, conv_id, [], set()
            first = last = None
            distinct = blank = duplicate = truncated = 0
            if len(done) >= 10_000:
                yield packed()
            continue
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = LAST_CHARACTER.search(text)
        fault = "."
        if end is None:
            fault, blank = "x", blank + 1
        elif key in seen:
            fault, duplicate = "x", duplicate + 1
        elif end.group() not in ".!?":
            fault, truncated = "t", truncated + 1
        seen.add(key)
        codes += [role[:1] or " ", fault]
    if started:
        finish()
    if done:
        yield packed()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str | None]]:
    """``conv_id, role, text`` of each turn left after repair, after one heading without role per conversation."""

    def inserts() -> Iterator[tuple[int, str, str]]:
        nonlocal place, state
        while place < len(edits) and edits[place] == "I":
            state = next(r for r in NEXT[state] if r in ROLES)
            place += 1
            yield conv, ROLES[state], ""

    conv, edits, place, state = None, "", 0, ""
    for conv_id, heading, _, role, text in _rows(batches):
        if heading is not None:
            yield from inserts()
            conv, edits, place, state = conv_id, heading, 0, ""
            yield conv, None, None
            continue
        yield from inserts()
        edit, place = edits[place], place + 1
        if edit == "D":
            continue
        if edit == "R":
            role = ROLES[next(r for r in NEXT[state] if r in ROLES)]
        state = role[:1]
        yield conv, role, text
    yield from inserts()


def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(None).cast("string").alias("audit"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _with_headings(turns: DataFrame, headings: DataFrame) -> DataFrame:
    return _in_order(turns.unionByName(headings.select("conv_id", "audit"), allowMissingColumns=True))


def audit_conversations(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    Turns stand in order of ``turn`` (null first), then role and text.  The first
    fault of a turn counts: blank, a repeat of an earlier role and text, or a text
    that does not end in a full stop, exclamation or question mark.  ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours in the wrong order, and ``audit``
    holds the edits of the cheapest repair.

    Null roles and texts are empty, and rows without a ``conv_id`` form one
    conversation.  ``expected`` lists conversations to report even without turns,
    with zeros and no edits.  Further columns are ignored.
    """
    turns = _turns(conversations)
    ids = turns.select("conv_id") if expected is None else turns.select("conv_id").unionByName(expected.select("conv_id"))
    return _with_headings(turns, ids.distinct().withColumn("audit", F.lit(""))).mapInArrow(_audit, AUDIT)


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns left after the edits of ``audits``: ``conv_id, place, role, text``, with ``place`` from 0."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place = [], 0
        for conv, role, text in _repaired(batches):
            place = 0 if role is None else place + 1
            if role is not None:
                rows.append((conv, place - 1, role, text))
            if len(rows) >= 1000:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["conv_id", "place", "role", "text"])
                rows = []
        if rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
            yield pa.record_batch(columns, ["conv_id", "place", "role", "text"])

    return _with_headings(_turns(conversations), audits).mapInArrow(repair, "conv_id long, place long, role string, text string")


def conversation_report(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``, a digest of the repaired turns as ``role:text`` lines."""
    audits = stored(audit_conversations(conversations, expected), "conversation-audits")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, lines = [], None, 0
        for conv, role, text in _repaired(batches):
            if role is None:
                current, lines = hashlib.sha256(), 0
                done.append((conv, current))
            else:
                current.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
        ids = pa.array([c for c, _ in done], "int64")
        yield pa.record_batch([ids, pa.array([h.hexdigest() for _, h in done], "string")], ["digest_id", "repaired_sha256"])

    digests = _with_headings(_turns(conversations), audits).mapInArrow(digest, "digest_id long, repaired_sha256 string")
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id"))).drop("digest_id")
