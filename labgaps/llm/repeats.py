"""Removes passages that an earlier document already holds, byte for byte.

The corpus is parsed by content alone: the lowest rolling hash inside each
window of ``WINDOW`` bytes is its trigger, and consecutive windows with the
same trigger form a phrase.  Equal windows have equal triggers wherever they
stand, so only phrases whose trigger stands in several documents matter.

The phrases meet in groups of triggers, each with its own dictionary: every
distinct phrase with the first document that holds it.  A later use of a phrase
is removed whole.  For the first use, the suffixes of the dictionary's phrases
are sorted up to the window length, which shows the windows that other phrases
brought earlier.  Phrases that stand in very many documents would fill a group,
so their dictionary is a table of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import mark_possible, stored

WINDOW = 50
HASHED = 20
PHRASE_WINDOWS = 1024
BLOCK = 1 << 20
GROUP_BYTES = 1 << 20
PHRASE_BYTES = 64  # of an average phrase
# A trigger whose phrases hold more bytes than this, in all texts, is counted and compared over all tasks.
COMMON_BYTES = 1 << 18
# Triggers are kept to 40 bits, which tell them apart well enough and move as 5 bytes.
TRIGGER_MASK = np.uint64((1 << 40) - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def window_triggers(data: np.ndarray) -> np.ndarray:
    """For each window of ``data``, the lowest hash of the ``HASHED``-byte strings inside it."""
    eight = np.zeros(len(data) - 7, np.uint64)
    for j in range(8):
        eight = (eight << np.uint64(8)) | data[j : j + len(eight)]
    n = len(data) - HASHED + 1
    h = _mixed(eight[:n].copy())
    for j in (8, HASHED - 8):
        h = _mixed(h ^ eight[j : j + n])
    width, span = WINDOW - HASHED + 1, 1
    while span * 2 <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return np.minimum(h[: len(h) - (width - span)], h[width - span :])


def phrases(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, place in ``data``, windows and trigger of each phrase, a block at a time.

    ``data`` holds texts side by side, from each of the ``offsets`` to the next.  No phrase crosses them.
    """
    stops = np.maximum(offsets[1:] - WINDOW + 1, offsets[:-1])
    edges = np.unique(np.concatenate([offsets, stops]))
    for at in range(int(offsets[0]), int(offsets[-1]) - WINDOW + 1, BLOCK):
        triggers = window_triggers(data[at : min(at + BLOCK + WINDOW - 1, int(offsets[-1]))])
        inside = edges[np.searchsorted(edges, at) : np.searchsorted(edges, at + len(triggers))] - at
        changes = np.flatnonzero(triggers[1:] != triggers[:-1]) + 1
        starts = np.unique(np.concatenate([changes, inside, np.arange(0, len(triggers), PHRASE_WINDOWS)]))
        counts = np.diff(np.append(starts, len(triggers)))
        text = np.searchsorted(offsets, starts + at, "right") - 1
        whole = starts + at < stops[text]
        starts, counts, text = starts[whole], counts[whole], text[whole]
        yield text, starts + at, counts, (triggers[starts] & TRIGGER_MASK).view(np.int64)


def _buffers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a batch's texts side by side, and where each begins."""
    column = batch["data"].cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), offsets


def list_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trigger of every phrase, once for each text and block."""
    for batch in batches:
        if len(batch):
            for text, _, _, triggers in phrases(*_buffers(batch)):
                order = np.lexsort((triggers, text))
                text, triggers = text[order], triggers[order]
                new = np.concatenate([[True], (np.diff(text) != 0) | (triggers[1:] != triggers[:-1])])[: len(text)]
                yield pa.record_batch([pa.array(triggers[new])], ["trigger"])


def cut_phrases(batches: Iterator[pa.RecordBatch], common: np.ndarray, wanted: bool) -> Iterator[pa.RecordBatch]:
    """``order_id, text_id, start, trigger, phrase`` of every phrase whose trigger is ``common``, or of all others."""
    for batch in batches:
        if not len(batch):
            continue
        data, offsets = _buffers(batch)
        order_ids, text_ids = batch["order_id"].to_numpy(), batch["text_id"].to_numpy()
        for text, places, counts, triggers in phrases(data, offsets):
            chosen = np.isin(triggers, common) == wanted
            text, places, triggers, sizes = text[chosen], places[chosen], triggers[chosen], counts[chosen] + WINDOW - 1
            ends = np.concatenate([[0], np.cumsum(sizes)])
            content = data[np.repeat(places - ends[:-1], sizes) + np.arange(ends[-1])]
            phrase = pa.BinaryArray.from_buffers(
                pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)]
            )
            columns = [pa.array(x) for x in (order_ids[text], text_ids[text], places - offsets[text], triggers)]
            yield pa.record_batch([*columns, phrase], ["order_id", "text_id", "start", "trigger", "phrase"])


def earlier_windows(words: pa.Array, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the phrases ``words`` that a phrase of an earlier owner also has: phrase, first and last of each run."""
    words = words.cast(pa.large_binary())
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    counts = np.diff(bounds) - WINDOW + 1
    phrase = np.repeat(np.arange(len(words)), counts)
    inside = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    # Suffixes in order, equal ones side by side; 7 big-endian words of 8 bytes compare like the bytes.
    keys = np.zeros((len(phrase), 56), np.uint8)
    keys[:, :WINDOW] = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[bounds[phrase] + inside]
    keys = keys.view(">u8").astype(np.uint64)
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
    first = np.minimum.reduceat(owner[phrase[order]], np.flatnonzero(new))
    earliest = np.empty(len(order), np.int64)
    earliest[order] = first[np.cumsum(new) - 1]
    hit = earliest < owner[phrase]
    phrase, inside = phrase[hit], inside[hit]
    fresh = np.concatenate([[True], (np.diff(phrase) != 0) | (np.diff(inside) != 1)])[: len(phrase)]
    begin = np.flatnonzero(fresh)
    last = np.append(begin[1:], len(phrase))[: len(begin)] - 1
    return phrase[begin], inside[begin], inside[last]


def group_spans(table: pa.Table) -> pa.Table:
    """``order_id, text_id, first, end``: what earlier documents hold of the phrases in one group of triggers."""
    uses = table["phrase"].combine_chunks().dictionary_encode()
    code, words = uses.indices.to_numpy(), uses.dictionary
    order_id, start, trigger = (table[c].to_numpy() for c in ("order_id", "start", "trigger"))
    owner, trigger_of = np.full(len(words), np.iinfo(np.int64).max), np.empty(len(words), np.int64)
    np.minimum.at(owner, code, order_id)
    trigger_of[code] = trigger
    later = np.flatnonzero(order_id > owner[code])
    sizes = np.diff(np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1])
    row, first, end = [later], [start[later]], [start[later] + sizes[code[later]]]

    # Only phrases that share their trigger with another phrase can hold windows of it.
    _, place, n = np.unique(trigger_of, return_inverse=True, return_counts=True)
    contested = np.flatnonzero(n[place] > 1)
    if len(contested):
        phrase, run_first, run_last = earlier_windows(words.take(pa.array(contested)), owner[contested])
        phrase = contested[phrase]
        # Every run holds for each use of its phrase in the owner's own texts.
        runs = np.bincount(phrase, minlength=len(words))
        run_start = np.cumsum(runs) - runs
        own = np.flatnonzero((order_id == owner[code]) & (runs[code] > 0))
        repeats = runs[code[own]]
        user = np.repeat(own, repeats)
        run = np.repeat(run_start[code[own]] - np.cumsum(repeats) + repeats, repeats) + np.arange(len(user))
        row.append(user)
        first.append(start[user] + run_first[run])
        end.append(start[user] + run_last[run] + WINDOW)
    found = table.select(["order_id", "text_id"]).take(pa.array(np.concatenate(row)))
    return found.append_column("first", pa.array(np.concatenate(first))).append_column("end", pa.array(np.concatenate(end)))


def common_spans(parse: DataFrame) -> DataFrame:
    """The same as ``group_spans`` for phrases of any number of uses, with joins instead of groups."""
    parse = stored(parse, "common-phrases")
    # With the trigger, the phrase's hash makes an identity of over 100 bits.
    parse = parse.withColumn("phrase_id", F.xxhash64("phrase"))
    key = ["trigger", "phrase_id"]
    known = parse.groupBy(*key, "phrase").agg(F.min("order_id").alias("owner"), F.max("order_id").alias("latest"))
    known = stored(known, "known-phrases")
    size = F.octet_length("phrase")
    places = F.sequence(F.lit(0), size - WINDOW)
    windows = known.select(*key, "owner", "phrase", F.explode(places).alias("first"))
    windows = windows.withColumn("window", F.substring("phrase", F.col("first") + 1, F.lit(WINDOW))).drop("phrase")
    firsts = windows.groupBy("window").agg(F.min("owner").alias("earliest"), F.max("owner").alias("newest")).filter("earliest < newest")
    own = windows.join(firsts, "window").filter("earliest < owner")
    own = own.select(*key, "owner", "first", (F.col("first") + WINDOW).alias("end"), F.lit(False).alias("later"))
    later = known.filter("latest > owner").select(*key, "owner", F.lit(0).alias("first"), size.alias("end"), F.lit(True).alias("later"))
    rules = stored(own.unionByName(later), "phrase-rules")
    applies = F.when(F.col("later"), F.col("order_id") > F.col("owner")).otherwise(F.col("order_id") == F.col("owner"))
    found = parse.drop("phrase").join(rules, key).filter(applies)
    return found.select("order_id", "text_id", *[(F.col("start") + F.col(c)).alias(c) for c in ("first", "end")])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``order_id, text_id, spans``: sorted byte spans ``first, end`` of ``data`` covered by windows of earlier documents."""
    long_enough = texts.filter(F.octet_length("data") >= WINDOW).select("order_id", "text_id", "data")
    triggers = long_enough.select("data").mapInArrow(list_triggers, "trigger long")
    shared = stored(triggers.groupBy("trigger").count().filter("count > 1"), "shared-triggers")
    size = F.col("count") * PHRASE_BYTES
    common = np.array([r["trigger"] for r in shared.filter(size > COMMON_BYTES).select("trigger").collect()], np.int64)
    groups = max(1, (shared.filter(size <= COMMON_BYTES).agg(F.sum(size)).first()[0] or 0) // GROUP_BYTES)

    def cut(wanted: bool) -> DataFrame:
        schema = "order_id long, text_id long, start long, trigger long, phrase binary"
        return long_enough.mapInArrow(lambda batches: cut_phrases(batches, common, wanted), schema)

    parse = mark_possible(cut(False), shared, "trigger", "shared").filter("shared").drop("shared")
    grouped = parse.groupBy(F.pmod("trigger", F.lit(groups)).alias("part"))
    found = grouped.applyInArrow(group_spans, "order_id long, text_id long, first long, end long")
    if len(common):
        found = found.unionByName(common_spans(cut(True)))
    return found.groupBy("order_id", "text_id").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("spans"))


def later_copies(texts: DataFrame) -> DataFrame:
    """``order_id, text_id, size`` of the texts that an earlier document holds as a whole."""
    keys = texts.select("order_id", "text_id", F.octet_length("data").cast("long").alias("size"), F.sha2("data", 256).alias("digest"))
    keys = keys.filter(F.col("size") >= WINDOW)
    firsts = keys.groupBy("digest").agg(F.min("order_id").alias("owner"), F.max("order_id").alias("latest")).filter("owner < latest")
    copies = keys.join(stored(firsts.drop("latest"), "first-copies"), "digest").filter("order_id > owner")
    return copies.select("order_id", "text_id", "size").distinct()


def without_spans(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text without its sorted, possibly overlapping spans."""
    out = []
    for text, found in zip(data, spans):
        parts, at, removed, n = [], 0, 0, 0
        for span in found if found is not None else []:
            if span["first"] > at or n == 0:
                parts.append(text[at : span["first"]])
                n += 1
                at = span["first"]
            if span["end"] > at:
                removed += span["end"] - at
                at = span["end"]
        parts.append(text[at:])
        out.append((b"".join(parts), removed, n))
    return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, kept`` (the remaining bytes), ``n_bytes, n_removed, n_spans``.

    Null texts are empty.  Rows with the same id belong to one document and
    never remove each other's bytes; a null id counts as larger than any other.
    A whole copy of an earlier document is removed without being parsed.  An
    empty table gives an empty one, and other columns are not read.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("order_id"),
        F.xxhash64("text").alias("text_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    key = ["order_id", "text_id"]
    copies = stored(later_copies(texts), "later-copies")
    spans = repeated_spans(texts.join(copies, key, "left_anti"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("end")))
    spans = stored(spans.unionByName(copies.select(*key, whole.alias("spans"))), "repeated-spans")
    cut = F.pandas_udf(without_spans, "kept binary, n_removed long, n_spans long")
    # Only texts that may have spans are moved to them.
    marked = mark_possible(texts, spans, "text_id", "touched")
    touched = marked.filter("touched").join(spans, key, "left")
    untouched = marked.filter("not touched").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    done = touched.unionByName(untouched).withColumn("cut", cut("data", "spans"))
    return done.select("doc_id", F.octet_length("data").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept")
