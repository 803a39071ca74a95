"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut at multiples of the sequence length.  Whole pieces fill a
sequence each.  What is left of every document is packed first-fit decreasing,
independently in randomised groups, so no task ever sees more than one group,
and of it only the lengths.  A tournament tree over the free space of the
group's sequences finds the first one with room in O(log n).
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import TEXT_ROWS, stored

GROUP_DOCUMENTS = 20_000
PART_CHARS = 200_000
BLOCK_CHARS = 2_000_000
KNOWN_WORDS = 1_000_000
LONGEST_WORD = 64
JOINED_WORDS = 5_000
SEPARATOR = "|"
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]*)")
# Python ends a word at these, or lower-cases them by their place in the word; tokenizers do neither.
SPECIAL = re.compile("[\x1c-\x1fΣ]")
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first, each into the first bin with room."""
    n = len(lengths)
    leaves = 1 << max(0, (n - 1).bit_length())
    free = [capacity] * (2 * leaves)  # the winner of two bins is the one with more room
    used = [0] * n
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        chosen = node - leaves
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += size
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


class WordTable:
    """Token ids of texts, put together from the ids of their words.

    For a vocabulary that ignores case and lets no token span white space.  Each
    word is encoded once and then looked up; the table is emptied when it is full.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Words of letters alone need no further splitting.
        steps = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(steps)
        self.separator = self.whole(SEPARATOR)
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers, without the table."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _add(self, tokenizer, words: list[str]) -> None:
        """Encode many words in one call, with a separator between them."""
        mark = np.frombuffer(self.separator, "<u4")[0]
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at : at + JOINED_WORDS]
            ids = np.array(tokenizer.encode(f" {SEPARATOR} ".join(part), add_special_tokens=False).ids, "<u4")
            cuts = (4 * np.flatnonzero(ids == mark)).tolist()
            data, start = ids.tobytes(), 0
            for word, end in zip(part, [*cuts, len(data)], strict=True):
                self.known[word] = data[start:end]
                start = end + 4

    def learn(self, words: Iterable[str]) -> None:
        plain, others = {}, []
        for word in words:
            match = PLAIN_WORD.fullmatch(word)
            if match:
                plain[word] = match.groups()
            elif SEPARATOR in word:
                self.known[word] = self.whole(word)
            else:
                others.append(word)
        others += {mark for _, mark in plain.values() if mark and mark not in self.known}.difference(others)
        self._add(self.tokenizer, others)
        self._add(self.letters, list({stem for stem, _ in plain.values()}.difference(self.known)))
        for word, (stem, mark) in plain.items():
            if mark:
                self.known[word] = self.known[stem] + self.known[mark]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as ``whole`` gives them."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        split = [None if SPECIAL.search(t) else t.lower().split() for t in texts]
        new = set(chain.from_iterable(s for s in split if s)).difference(self.known)
        rare = {w: self.whole(w) for w in new if len(w) > LONGEST_WORD}
        self.learn(new.difference(rare))
        look_up = self.known.__getitem__ if not rare else lambda w: rare[w] if w in rare else self.known[w]
        for text, words in zip(texts, split):
            yield self.whole(text) if words is None else b"".join(map(look_up, words))


@lru_cache(maxsize=2)
def _words(path: str) -> WordTable:
    return WordTable(path)


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut at spaces into parts of about ``size`` characters.

    The tokenizer drops white space and no token spans it, so the parts'
    tokens are those of the whole text; encoding them one by one bounds memory.
    """
    start = 0
    while len(text) - start > size:
        end = text.find(" ", start + size)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def token_pieces(docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` ids per document, each document ending with ``end_id``.

    A null text is empty and gives one piece with the end id alone.
    ``keep_ids`` adds the ids themselves as ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def pieces(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
        parts = [list(text_parts(t)) for t in texts]
        encoded = _words(vocabulary).encode(list(chain.from_iterable(parts)))
        rows, ids = [], []
        for doc_id, own in zip(doc_ids, parts):
            data = b"".join([*(next(encoded) for _ in own), end])
            for start in range(0, len(data), 4 * length):
                piece = data[start : start + 4 * length]
                rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4))
                if keep_ids:
                    ids.append(piece)
        columns = [pa.array(c, "int64") for c in zip(*rows)]
        if not keep_ids:
            return pa.record_batch(columns, names)
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        return pa.record_batch([*columns, lists], [*names, "ids"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > BLOCK_CHARS:
                    yield pieces(doc_ids, texts)
                    doc_ids, texts, held = [], [], 0
            if doc_ids:
                yield pieces(doc_ids, texts)
        if keep_ids:
            # The same Python processes go on to other steps, which need the memory.
            _words.cache_clear()

    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(blocks, schema)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents with the ``sequence_id`` and ``offset`` they are packed at.

    Groups are drawn at random by document, and their number grows with the
    documents.  Every row counts as its own document, repeated ones too.  An
    empty table gives no pieces; further columns are ignored.
    """
    pieces = token_pieces(docs, vocabulary, length, keep_ids=keep_ids)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces", TEXT_ROWS)
    whole = pieces.filter(F.col("length") == length)
    whole = whole.withColumns({"sequence_id": -1 - F.col("piece"), "offset": F.lit(0).cast("long")})
    rest = pieces.filter(F.col("length") < length)
    groups = max(1, math.ceil(rest.count() / GROUP_DOCUMENTS))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece", ignore_index=True)
        bins, offsets = first_fit_decreasing(frame["length"].to_numpy(), length)
        group = int(frame["pack"].iloc[0])
        return pd.DataFrame({"piece": frame["piece"], "sequence_id": (group << 32) + bins, "offset": offsets})

    lengths = rest.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("pack"))
    places = lengths.groupBy("pack").applyInPandas(pack, "piece long, sequence_id long, offset long")
    return rest.join(places, "piece").unionByName(whole).drop("piece")
