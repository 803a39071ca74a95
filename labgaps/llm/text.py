"""Word and shingle expressions, and small storage helpers, shared by the corpus operators.

Everything that returns a ``Column`` is built from Spark's own functions.
A null text has no words.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labgaps.plans.storage import fresh_dir

NOT_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPACES = r"[\x20\x09-\x0D]+"
# A filter of wanted keys has 2**27 bits, so its broadcast never exceeds 16 MB.
FILTER_BITS = 1 << 27
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Both Spark and Python hold a batch in memory, so rows with whole texts are sent a few at a time.
TEXT_ROWS = 500
OTHER_UPPER = r"[^\P{IsUppercase}A-Z]|\p{Lt}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with only A to Z lower-cased; null becomes empty.

    Where no other letter has a lower case, the fast ``lower`` does the same as ``translate``.
    """
    text = F.coalesce(text, F.lit(""))
    same = (F.length(text) == F.octet_length(text)) | ~text.rlike(OTHER_UPPER)
    return F.when(same, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def alnum_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), NOT_ALNUM), "")


def spaced_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _runs(h: Column, k: int) -> Column:
    """Per place of ``h``, a hash of the ``k`` values from there on, joined from two shorter runs."""
    if k == 1:
        return h
    if k % 2:
        return F.transform(_runs(h, k - 1), lambda x, i: F.xxhash64(x, F.get(h, i + (k - 1))))
    return let(_runs(h, k // 2), lambda half: F.transform(half, lambda x, i: F.xxhash64(x, F.get(half, i + k // 2))))


def shingle_hashes(words: Column, k: int) -> Column:
    """One 64-bit hash per run of ``k`` consecutive words, in order; empty below ``k`` words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.slice(_runs(h, k), F.lit(1), F.greatest(F.size(h) - (k - 1), F.lit(0))))


def stored(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then read files instead of recomputing, also after a lost
    executor, and Spark plans its joins from the true size.  ``batch_rows`` is how
    many rows at most are sent to a Python function at once while ``df`` is computed.
    """
    spark = df.sparkSession
    path, usual = fresh_dir(spark, purpose), spark.conf.get(BATCH_SETTING)
    try:
        if batch_rows:
            spark.conf.set(BATCH_SETTING, batch_rows)
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)


def possible_rows(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the ``wanted`` ones, and a few others, without a shuffle of ``df``.

    The wanted keys set bits of a fixed-size filter, which is broadcast.  The more
    keys are wanted, the more other rows pass, so an exact step must follow.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place).cast("int")
    bits = wanted.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(bit.cast("long")).alias("__bits"))
    byte = F.conv(F.hex(F.substring(F.col("__bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = df.join(F.broadcast(bits), bucket == F.col("__bucket"))
    return joined.filter(F.getbit(byte, bit % 8) == 1).select(*df.columns)


def mark_possible(df: DataFrame, wanted: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: false only where ``key`` is surely none of the ``wanted`` ones.

    Like ``possible_rows``, but keeps every row.  The filter is broadcast in slices of
    128 bytes, which makes each lookup cheap enough for tables of very many short rows.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    # Spark numbers buckets and their bits from the value 1 on; a bucket has 32768 bits, which are 32 slices of 1024.
    counted = place + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(counted).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(counted)).alias("__bits"))
    slices = bits.select("__bucket", "__bits", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("__n"))
    slices = slices.select(
        ((F.col("__bucket") - 1) * 32 + F.col("__n")).alias("__slice"), F.substring("__bits", F.col("__n") * 128 + 1, F.lit(128)).alias("__bits")
    )
    joined = df.withColumn("__place", place).join(F.broadcast(slices), F.shiftright("__place", 10) == F.col("__slice"), "left")
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright("__place", 3) % 128 + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (F.col("__place") % 8).cast("int")) == 1, F.lit(False))
    return joined.select(*df.columns, held.alias(name))
