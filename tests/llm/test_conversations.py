"""Conversation repair against trying out every edit, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from labgaps.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def _every_way(turns: str, inserts: int = 2):
    """Cheapest cost and then first letters over all edits with a few inserts."""
    found = []

    def go(i, cost, edits, roles, left):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if left:
            for role in "ua":
                go(i, cost + 5, edits + "I", roles + role, left - 1)
        if i < len(turns):
            role, fault = turns[i], turns[i + 1]
            go(i + 2, cost + 2, edits + "D", roles, left)
            if fault != "x":
                extra = 5 * (fault == "t")
                go(i + 2, cost + extra, edits + "K", roles + role, left)
                for new in "ua":
                    go(i + 2, cost + extra + 1, edits + "R", roles + new, left)

    go(0, 0, "", "", inserts)
    return min(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suaUx"), st.sampled_from("...tx")), max_size=5))
def test_cheapest_repair_equals_every_way(turns):
    codes = "".join(a + b for a, b in turns)
    assert C.cheapest_repair(codes) == _every_way(codes)


def test_inserts_are_used_when_they_are_cheapest(monkeypatch):
    monkeypatch.setattr(C, "INSERT", 1)
    C.cheapest_repair.cache_clear()
    assert C.cheapest_repair("s.a.") == (1, "KIK")
    assert C.cheapest_repair("u.") == (1, "KI")
    C.cheapest_repair.cache_clear()


def _turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 4, "assistant", "Hello."),
        (1, 5, "assistant", "Hello."),
        (2, None, "user", " \n"),
        (2, 3, "user", "What?"),
        (2, 4, "user", "Why?"),
        (3, 1, None, None),
        (None, 1, "user", "No id."),
        (5, 1, "user", "cut of"),
        (5, 2, "assistant", "Fine."),
    ]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


def test_faults_costs_and_repaired_turns(spark):
    turns = _turns(spark)
    expected = spark.createDataFrame([(i,) for i in (1, 2, 3, 5, 6)], "conv_id long")
    found = {r.conv_id: r for r in C.conversation_report(turns, expected).collect()}

    def counts(i):
        r = found[i]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    assert set(found) == {1, 2, 3, 5, 6, None}
    assert counts(1) == (2, 0, 1, 0, 1, 2, "KKKD")
    assert counts(2) == (0, 1, 0, 0, 2, 3, "DKR")
    assert counts(3) == (0, 1, 0, 0, 0, 2, "D")
    assert counts(5) == (0, 0, 0, 1, 0, 4, "DD")
    assert counts(6) == (0, 0, 0, 0, 0, 0, "")
    assert found[6].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[2].repaired_sha256 == hashlib.sha256(b"user:What?\nassistant:Why?").hexdigest()
    repaired = C.repair_conversations(turns, C.audit_conversations(turns)).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in repaired] == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 2, "assistant", "Hello."),
        (2, 0, "user", "What?"),
        (2, 1, "assistant", "Why?"),
    ]


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert C.conversation_report(empty).collect() == []
    assert C.repair_conversations(empty, C.audit_conversations(empty)).collect() == []
