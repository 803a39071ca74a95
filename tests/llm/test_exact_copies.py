"""Exact copies against a plain dictionary of texts, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import string

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from labgaps.llm import exact_copies as E

SCHEMA = "doc_id long, text string, bucket string, bits int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ROWS = [
    (1, "Same text"),
    (9, "same TEXT"),
    (4, "same text "),
    (5, "ÄB"),
    (6, "äb"),
    (7, None),
    (8, ""),
    (None, "Same text"),
    (None, "alone without id"),
    (10, "x" * 300_000),
    (11, "X" * 300_000),
    (12, "twice"),
    (12, "twice"),
    *[(100 + i, "very common") for i in range(400)],
    *[(1000 + i, f"text {i}") for i in range(300)],
]


def _expected():
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    rows = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        rows += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(rows, key=str)


def _found(docs):
    return sorted((tuple(r) for r in E.find_exact_copies(docs).collect()), key=str)


def test_groups_equal_those_of_a_dictionary(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in ROWS], SCHEMA).repartition(3)
    assert _found(docs) == _expected()
    # Several blocks per partition and several owners of fingerprints.
    monkeypatch.setattr(E, "BLOCK_ROWS", 50)
    monkeypatch.setattr(E, "OWNER_PRINTS", 100)
    assert _found(docs) == _expected()


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in ROWS], SCHEMA)
    kept = E.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(t or "").translate(LOWER) for _, t in ROWS})


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert E.find_exact_copies(empty).collect() == [] and E.drop_exact_copies(empty).collect() == []


@given(st.sets(st.integers(0, 2**61), min_size=1, max_size=200))
def test_golomb_code_round_trip(values):
    ordered = np.array(sorted(values), np.int64)
    if np.diff(ordered, prepend=0).max() > 1000 * max(1, np.diff(ordered, prepend=0).mean()):
        return
    shift, high, low = E.golomb_encode(ordered)
    assert (E.golomb_decode(len(ordered), shift, high, low) == ordered).all()
