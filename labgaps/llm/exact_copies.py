"""Exact copies of texts, found by exchanging compressed fingerprints instead of texts.

Each partition sorts the fingerprints of its rows and sends every owner of a
fingerprint range its part, Golomb-coded.  The owner answers with a bitmap that
marks the fingerprints held elsewhere too.  Only texts marked that way, or
repeated within their own partition, are then shuffled and compared byte by
byte.  Fingerprints are as short as the number of rows allows: about one unique
text in a thousand is marked by chance, and the comparison clears it again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import lower_ascii, possible_rows, stored

BLOCK_ROWS = 100_000
OWNER_PRINTS = 2_000_000
SPARE_BITS = 10
DIGEST_BYTES = 32
# Groups with more than this share of the compared rows are joined by broadcast; there are at most 1000.
LARGE_SHARE = 0.001
LEDGER = (
    "block long, ids array<long>, digests binary, "
    "messages array<struct<owner: long, count: int, shift: int, high: binary, low: binary>>"
)


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted integers as Golomb-coded gaps: the divisor's exponent, quotients in unary, remainders in binary."""
    gaps = np.diff(values, prepend=0)
    shift = max(0, int(gaps.mean()).bit_length() - 1)
    quotients = gaps >> shift
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients) + np.arange(len(gaps))] = 1
    remainders = (gaps[:, None] >> np.arange(shift)) & 1
    return shift, np.packbits(unary).tobytes(), np.packbits(remainders.astype(np.uint8)).tobytes()


def golomb_decode(count: int, shift: int, high: bytes, low: bytes) -> np.ndarray:
    """The integers behind ``golomb_encode``."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[: count * shift].reshape(count, shift).astype(np.int64)
    return np.cumsum((quotients << shift) + bits @ (1 << np.arange(shift, dtype=np.int64)))


def fingerprints(digests: bytes, bits: int) -> np.ndarray:
    """The first ``bits`` bits of each digest as an integer."""
    first = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)[:, :8].copy().view(">u8").ravel()
    return (first.astype(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _ledger(rows: DataFrame, bits: int, range_size: int) -> DataFrame:
    """One row per block of a partition: its ids and digests in order of fingerprint, and a message per owner."""

    def entry(block: int, ids: pa.Array, digests: bytes) -> pa.RecordBatch:
        prints = fingerprints(digests, bits)
        order = np.argsort(prints, kind="stable")
        distinct = np.unique(prints)
        owners, first = np.unique(distinct // range_size, return_index=True)
        messages = []
        for owner, part in zip(owners.tolist(), np.split(distinct % range_size, first[1:])):
            shift, high, low = golomb_encode(part)
            messages.append({"owner": owner, "count": len(part), "shift": shift, "high": high, "low": low})
        ordered = np.frombuffer(digests, f"V{DIGEST_BYTES}")[order].tobytes()
        message = pa.struct([("owner", "int64"), ("count", "int32"), ("shift", "int32"), ("high", "binary"), ("low", "binary")])
        columns = [pa.array([block], "int64"), pa.ListArray.from_arrays([0, len(order)], ids.take(pa.array(order)))]
        columns += [pa.array([ordered], "binary"), pa.array([messages], pa.list_(message))]
        return pa.record_batch(columns, ["block", "ids", "digests", "messages"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, digests, held = [], [], 0
        for batch in batches:
            ids.append(batch["doc_id"])
            digests.append(b"".join(batch["digest"].to_pylist()))
            held += len(batch)
            if held >= BLOCK_ROWS:
                yield entry(block, pa.concat_arrays(ids), b"".join(digests))
                ids, digests, held, block = [], [], 0, block + 1
        if held:
            yield entry(block, pa.concat_arrays(ids), b"".join(digests))

    return rows.mapInArrow(entries, LEDGER)


def repeated_prints(table: pa.Table) -> pa.Table:
    """An owner's answer to each block: a bitmap over the block's fingerprints, set where another block has it too."""
    parts = [golomb_decode(*m) for m in zip(*(table[c].to_pylist() for c in ("count", "shift", "high", "low")))]
    _, place, blocks = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    marks = np.split(blocks[place] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"block": table["block"], "owner": table["owner"], "bitmap": pa.array([np.packbits(m).tobytes() for m in marks], "binary")})


def _marked_rows(ledger: DataFrame, answers: DataFrame, bits: int, range_size: int) -> DataFrame:
    """``doc_id, digest, suspect`` for every row, from the blocks and the answers they received."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, digests, answer in zip(batch["ids"], batch["digests"].to_pylist(), batch["answers"].to_pylist()):
                distinct, place, here = np.unique(fingerprints(digests, bits), return_inverse=True, return_counts=True)
                counts = np.unique(distinct // range_size, return_counts=True)[1]
                bitmaps = [a["bitmap"] for a in sorted(answer, key=lambda a: a["owner"])]
                elsewhere = [np.unpackbits(np.frombuffer(b, np.uint8))[:n] for b, n in zip(bitmaps, counts)]
                suspect = (here > 1) | np.concatenate(elsewhere).astype(bool)
                split = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST_BYTES), len(place), [None, pa.py_buffer(digests)])
                yield pa.record_batch([ids.values, split.cast("binary"), pa.array(suspect[place])], ["doc_id", "digest", "suspect"])

    received = answers.groupBy("block").agg(F.collect_list(F.struct("owner", "bitmap")).alias("answers"))
    return ledger.drop("messages").join(received, "block").select("ids", "digests", "answers").mapInArrow(
        mark, "doc_id long, digest binary, suspect boolean"
    )


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty.  Of equal texts the row with the largest ``doc_id`` stays, a null id
    only where no other row has the text.  Rows that repeat both id and text
    count in ``group_size`` and are all marked as kept.  An empty table gives no
    rows; further columns are ignored.
    """
    base = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = base.count()
    bits = min(62, max(1, total).bit_length() + SPARE_BITS)
    range_size = math.ceil((1 << bits) / max(1, total // OWNER_PRINTS))
    digest = F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest")
    ledger = stored(_ledger(base.select("doc_id", digest), bits, range_size), "fingerprints")
    sent = ledger.select("block", F.inline("messages"))
    answers = sent.groupBy("owner").applyInArrow(repeated_prints, "block long, owner long, bitmap binary")
    rows = stored(_marked_rows(ledger, answers, bits, range_size), "marked-rows")
    suspects = rows.filter("suspect").select("doc_id", "digest")

    # Grouping by the text itself compares whole texts; copies collapse before the shuffle.
    texts = possible_rows(base, suspects, "doc_id").groupBy(lower_ascii(F.col("text")).alias("same"))
    groups = texts.agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.select(F.unhex(F.sha2("same", 256)).alias("digest"), "keep_id", "group_size"), "equal-texts")
    large = F.col("group_size") > LARGE_SHARE * suspects.count()
    hot = F.broadcast(groups.filter(large))
    joined = suspects.join(hot, "digest").unionByName(
        suspects.join(hot.select("digest"), "digest", "left_anti").join(groups.filter(~large), "digest")
    )
    alone = rows.filter("not suspect").select("digest", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return joined.unionByName(alone).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest ``doc_id``; all columns stay."""
    found = find_exact_copies(docs).filter("group_size > 1")
    found = found.select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__sha"), F.col("kept").alias("__kept")).distinct()
    keyed = docs.withColumn("__text", F.sha2(lower_ascii(F.col("text")), 256))
    joined = keyed.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__sha")), "left")
    kept = joined.filter("__kept is null").unionByName(joined.filter("__kept").dropDuplicates(["__text"]))
    return kept.select(*docs.columns)
