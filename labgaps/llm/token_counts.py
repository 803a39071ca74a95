"""Token counts of byte-level pair-merging tokenizers, without producing the tokens.

Each pre-token starts as one symbol per byte.  A heap holds the adjacent
pairs by merge rank and a linked list holds the symbols; popping the lowest
rank joins two symbols.  The count is the number of bytes minus the merges,
so a pre-token of n bytes costs O(n log n), however long it is.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabulary, with white space by its Unicode property.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PRE_TOKENS = 500_000
CACHED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    names = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in names)
    names.update({b: chr(256 + i) for i, b in enumerate(hidden)})
    return [names[b] for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts under one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.byte_ids = [vocab[s] for s in byte_symbols()]
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def merge_count(self, data: bytes) -> int:
        """Tokens of one pre-token: its bytes minus the merges applied."""
        ids = [self.byte_ids[b] for b in data]
        n = len(ids)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            found = self.merges.get((ids[i], ids[i + 1]))
            if found:
                heap.append((found[0], i, ids[i], ids[i + 1], found[1]))
        heapq.heapify(heap)
        left = n
        while heap:
            _, i, a, b, joined = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two symbols has been merged since
            ids[i], ids[j] = joined, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            left -= 1
            for x in (before[i], i):
                y = after[x] if x >= 0 else n
                found = self.merges.get((ids[x], ids[y])) if y < n else None
                if found:
                    heapq.heappush(heap, (found[0], x, ids[x], ids[y], found[1]))
        return left

    def _plain(self, text: str) -> int:
        known, total = self.known, 0
        for match in PRE_TOKEN.finditer(text):
            piece = match[0]
            n = known.get(piece)
            if n is None:
                n = self.merge_count(piece.encode("utf-8"))
                if len(piece) <= CACHED_LENGTH:
                    if len(known) >= CACHED_PRE_TOKENS:
                        known.clear()
                    known[piece] = n
            total += n
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        if self.special is None:
            return self._plain(text)
        total, start = 0, 0
        for match in self.special.finditer(text):
            total += self._plain(text[start : match.start()]) + 1
            start = match.end()
        return total + self._plain(text[start:] if start else text)


@lru_cache(maxsize=2)
def counter(path: str) -> MergeCounter:
    """The counter of a vocabulary file, read once per Python worker."""
    return MergeCounter(path)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text``; null counts as empty, which has none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        c = counter(vocabulary)
        return pd.Series([c.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    Repeated rows and null ids are counted like any other row, an empty table
    gives an empty result, and further columns of ``docs`` are ignored.
    """
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
