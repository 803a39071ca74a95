"""Scores texts with a smoothed word-pair model held in compact tries.

The pairs of all texts are dealt to tasks by word, so each task owns the
whole trie of its words: a sorted first level of words, Elias-Fano coded
pointers into the second level, and there each word's contexts in order with
quantised probabilities.  A query finds its word, then searches for the
context between that word's two pointers only.  No task or driver ever holds
the model of the whole corpus, which grows with the input.

With Dirichlet smoothing, log P(w | v) = log(c(v, w) + m p(w)) - log(c(v) + m).
Every word is the context of the next one, so both terms can be added up
where the word itself is counted, and one shuffle serves training and scoring.

Texts travel in blocks: a task gets one row per block with the pairs of its
words, and returns one row per block with what they add to each of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import TEXT_ROWS, let, lower_ascii, spaced_words, stored

END = -1  # stands for the end of a text, and as the context of its first word
SMOOTHING = 20.0
LEVELS = 65535
PART_TOKENS = 2_000_000
# A part is scored in slices of about so many pairs, which bounds the memory of its trie.
SLICE_PAIRS = 600_000
BLOCK_TOKENS = 1_000_000
# A word with more than this share of all tokens is spread by its contexts; there are at most 1000.
FREQUENT_SHARE = 0.001
# What a block's rows say about it, and what a part adds to its texts.
ABOUT = ("block", "ids", "held", "tokens")
SUMS = ("texts", "counts", "scores")
BIT_COUNT = np.array([bin(b).count("1") for b in range(256)], np.uint8)
BIT_PLACE = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


class MonotoneSequence:
    """Non-decreasing integers in Elias-Fano form: low bits plainly, high bits as gaps in unary."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.shift = max(0, (top // max(n, 1)).bit_length() - 1)
        low = values & ((1 << self.shift) - 1)
        self.low = low.astype(np.min_scalar_type(max(1, (1 << self.shift) - 1)))
        bits = np.zeros((top >> self.shift) + n + 1, np.uint8)
        bits[(values >> self.shift) + np.arange(n)] = 1
        self.high = np.packbits(bits, bitorder="little")
        self.ones = np.cumsum(BIT_COUNT[self.high], dtype=np.int64)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.ones, index, side="right")
        before = self.ones[byte] - BIT_COUNT[self.high[byte]]
        place = byte * 8 + BIT_PLACE[self.high[byte], index - before]
        return ((place - index) << self.shift) | self.low[index]


class PairTrie:
    """Words, and below each the contexts it was seen after, with quantised smoothed counts."""

    def __init__(self, word: np.ndarray, context: np.ndarray, n: np.ndarray, prior, smoothing: float):
        order = np.lexsort((context, word))
        word, context, n = word[order], context[order], n[order]
        fresh = np.ones(len(word), bool)
        fresh[1:] = (word[1:] != word[:-1]) | (context[1:] != context[:-1])
        starts = np.flatnonzero(fresh)
        counts = np.add.reduceat(n, starts) if len(n) else n
        self.contexts = context[starts]
        self.words, first = np.unique(word[starts], return_index=True)
        self.pointers = MonotoneSequence(np.append(first, len(starts)).astype(np.int64))
        self.totals = np.add.reduceat(counts, first) if len(first) else counts
        exact = np.log10(counts + smoothing * prior(word[starts], np.repeat(self.totals, np.diff(np.append(first, len(starts))))))
        self.least = float(exact.min()) if len(exact) else 0.0
        self.step = (float(exact.max()) - self.least) / LEVELS if len(exact) else 0.0
        self.codes = np.round((exact - self.least) / (self.step or 1.0)).astype(np.uint16)

    def find(self, word: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per query: the word's count here, whether the pair is known, and its smoothed log count."""
        if not len(self.words):
            return np.zeros(len(word), np.int64), np.zeros(len(word), bool), np.zeros(len(word))
        node = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        known = self.words[node] == word
        low, end = self.pointers[node], self.pointers[node + 1]
        high = end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            right = (low < high) & (self.contexts[np.minimum(middle, len(self.contexts) - 1)] < context)
            high = np.where(right | (low >= high), high, middle)
            low = np.where(right, middle + 1, low)
        place = np.minimum(low, len(self.contexts) - 1)
        pair = known & (low < end) & (self.contexts[place] == context)
        return np.where(known, self.totals[node], 0), pair, self.least + self.codes[place] * self.step


def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``BLOCK_TOKENS`` words, one text at least."""
    ends = np.cumsum(batch["words"].value_lengths().to_numpy())
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_TOKENS, side="right")))
        yield batch.slice(start, end - start)
        start = end


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where the rows of sorted ``columns`` differ from the row before."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(fresh)


class BlockPairs:
    """The pairs of one block of texts that belong to one part, ordered by word.

    ``words`` are distinct and have ``sizes`` pairs each.  A pair has its context,
    its text and how often it occurs there; the lowest bit of ``texts`` marks held-out ones.
    """

    NAMES = ("words", "sizes", "contexts", "texts", "n")

    def __init__(self, words: pa.Buffer, sizes: pa.Buffer, contexts: pa.Buffer, texts: pa.Buffer, n: pa.Buffer):
        self.words, self.sizes = np.frombuffer(words, "<i8"), np.frombuffer(sizes, "<i4")
        self.contexts, self.n = np.frombuffer(contexts, "<u4"), np.frombuffer(n, "<i4")
        marked = np.frombuffer(texts, f"<u{texts.size // len(self.n)}")
        self.held = (marked & 1).astype(bool)
        self.texts, place = np.unique(marked >> 1, return_inverse=True)
        self.place = place.astype(marked.dtype)
        self.ends = np.append(0, np.cumsum(self.sizes))
        self.counts, self.scores = np.zeros((2, len(self.texts)), "<i4"), np.zeros((2, len(self.texts)))

    @staticmethod
    def packed(word: np.ndarray, context: np.ndarray, text: np.ndarray, n: np.ndarray) -> tuple[bytes, ...]:
        starts = run_starts(word)
        sizes = np.diff(np.append(starts, len(word)))
        return tuple(c.tobytes() for c in (word[starts], sizes.astype("<i4"), context, text, n.astype("<i4")))

    def between(self, low: int, high: int) -> tuple[slice, np.ndarray]:
        """The pairs whose words are from ``low`` to ``high``, and their words."""
        first, last = np.searchsorted(self.words, low), np.searchsorted(self.words, high, side="right")
        return slice(self.ends[first], self.ends[last]), np.repeat(self.words[first:last], self.sizes[first:last])

    def add(self, pairs: slice, known: np.ndarray, chance: np.ndarray, seen: np.ndarray) -> None:
        """Add up tokens, known tokens and both log probabilities of ``pairs`` for each text."""
        place, n, size = self.place[pairs], self.n[pairs], len(self.texts)
        for sums, values in zip((*self.counts, *self.scores), (n, n * known, n * chance, n * seen)):
            sums += np.bincount(place, values, size).astype(sums.dtype)


def score_texts(docs: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs``.

    ``docs`` has ``doc_id, text, held_out``; the model learns from the other
    rows.  A null text is empty and has the end token alone.  Repeated rows
    count as often as they occur and each get the same score.
    """
    words = let(spaced_words(lower_ascii(F.col("text"))), lambda w: F.transform(w, lambda x: F.xxhash64(x)))
    keyed = docs.select("doc_id", "held_out", F.concat(words, F.array(F.lit(END).cast("long"))).alias("words"))
    counts = keyed.filter(~F.col("held_out")).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "word-counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = sorted((r["word"], r["n"]) for r in counts.filter(F.col("n") > FREQUENT_SHARE * train_tokens).collect())
    common = np.array([w for w, _ in frequent], np.int64)
    common_n = np.array([n for _, n in frequent], np.int64)
    parts = max(1, train_tokens // PART_TOKENS)
    mass = train_tokens + 0.5 * (distinct + 1)

    def total_of(word: np.ndarray, here: np.ndarray) -> np.ndarray:
        """A word's count in the corpus: from the list of frequent words, else all of it is here."""
        if not len(common):
            return here
        place = np.minimum(np.searchsorted(common, word), len(common) - 1)
        return np.where(common[place] == word, common_n[place], here)

    def prior(word: np.ndarray, here: np.ndarray) -> np.ndarray:
        return (total_of(word, here) + 0.5) / mass

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(chain.from_iterable(map(sliced, batches)), first_block):
            lists = batch["words"]
            word, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            held = batch["held_out"].to_numpy(zero_copy_only=False)
            # The end token closes every list, so it is also what stands before each first word.
            before = np.append(np.int64(END), word[:-1]).view(np.uint64)
            context = (before >> np.uint64(32)).astype(np.uint32)
            text = np.repeat((2 * np.arange(len(sizes)) + held).astype(np.min_scalar_type(2 * len(sizes))), sizes)
            mixed = word.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            spread = np.isin(word, common)
            mixed[spread] += context[spread].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            part = ((mixed >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((text, context, word, part))
            columns = [c[order] for c in (part, word, context, text)]
            starts = run_starts(*columns)
            n = np.diff(np.append(starts, len(word)))
            part, *columns = [c[starts] for c in columns]
            cuts = run_starts(part)
            rows = [BlockPairs.packed(*(c[i:j] for c in (*columns, n))) for i, j in pairwise([*cuts, len(part)])]
            # The block's first row says which texts it has.
            rest = [None] * (len(rows) - 1)
            about = [pa.array([batch["doc_id"].to_pylist(), *rest], pa.list_(batch["doc_id"].type))]
            about += [pa.array([c.tobytes(), *rest], "binary") for c in (held, sizes.astype("<i4"))]
            packed = [pa.array(c, "binary") for c in zip(*rows)]
            yield pa.record_batch([pa.array(part[cuts]), pa.array([block] * len(rows)), *about, *packed], ["part", *ABOUT, *BlockPairs.NAMES])

    def score(table: pa.Table) -> pa.Table:
        blocks = [BlockPairs(*(value.as_buffer() for value in row)) for row in zip(*(table[c] for c in BlockPairs.NAMES))]
        slices = -(-sum(len(b.n) for b in blocks) // SLICE_PAIRS)
        edges = [i * 2**64 // slices - 2**63 for i in range(slices + 1)]
        for low, end in pairwise(edges):
            pairs, words = zip(*(b.between(low, end - 1) for b in blocks))
            word = np.concatenate(words)
            context, n, held = (np.concatenate([getattr(b, c)[p] for b, p in zip(blocks, pairs)]) for c in ("contexts", "n", "held"))
            trie = PairTrie(word[~held], context[~held], n[~held].astype(np.int64), prior, smoothing)
            here, known, found = trie.find(word, context)
            total = total_of(word, here)
            chance = np.log10((total + 0.5) / mass)
            seen = np.where(known, found, chance + np.log10(smoothing)) - np.log10(total + smoothing)
            cuts = np.cumsum([len(w) for w in words])[:-1]
            for b, p, *values in zip(blocks, pairs, *(np.split(v, cuts) for v in (total > 0, chance, seen))):
                b.add(p, *values)
        sums = [[b.texts.astype("<i4").tobytes(), b.counts.tobytes(), b.scores.tobytes()] for b in blocks]
        return pa.table([*(table[c] for c in ABOUT), *(pa.array(c, "binary") for c in zip(*sums))], [*ABOUT, *SUMS])

    def add_up(table: pa.Table) -> pa.Table:
        ids, held, tokens = (table[c].drop_null()[0] for c in ABOUT[1:])
        tokens = np.frombuffer(tokens.as_py(), "<i4")
        counts, scores = np.zeros((2, len(tokens)), np.int64), np.zeros((2, len(tokens)))
        for texts, *sums in zip(*(table[c].to_pylist() for c in SUMS)):
            texts = np.frombuffer(texts, "<i4")
            counts[:, texts] += np.frombuffer(sums[0], "<i4").reshape(2, -1)
            scores[:, texts] += np.frombuffer(sums[1], "<f8").reshape(2, -1)
        if (counts[0] != tokens).any():
            raise RuntimeError("the texts came in another order when a lost task was repeated; store them first")
        return pa.table([ids.values, np.frombuffer(held.as_py(), bool), *counts, *scores], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    about = f"block long, ids array<{id_type}>, held binary, tokens binary"
    dealt = keyed.mapInArrow(deal, f"part long, {about}, " + ", ".join(f"{c} binary" for c in BlockPairs.NAMES))
    partial = dealt.groupBy("part").applyInArrow(score, f"{about}, " + ", ".join(f"{c} binary" for c in SUMS))
    partial = stored(partial, "block-scores", 2 * TEXT_ROWS)
    found = partial.groupBy("block").applyInArrow(
        add_up, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
