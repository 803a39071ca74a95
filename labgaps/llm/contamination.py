"""Finds passages of benchmark items inside documents.

Every item is cut into windows of consecutive words.  A window can only
occur where its rarest shingle occurs, so documents are joined on that one
shingle; its position inside the window gives the only place where the
window can start.  Words are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labgaps.llm.text import alnum_words, let, shingle_hashes, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``item_id, words`` windows; a shorter item is one window, an empty one has none."""

    def cut_words(words):
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        return F.transform(starts, lambda i: F.slice(words, i + 1, size))

    windows = let(alnum_words(F.col("text")), cut_words)
    cut = items.select(F.col("item_id"), F.explode(windows).alias("words"))
    return cut.filter(F.size("words") > 0).distinct()


def find_benchmark_words(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    A word is hit if it lies in any occurrence of a window.  Null texts have
    no words; repeated rows each get their own result; an empty benchmark hits
    nothing.  A null ``item_id`` marks words as hit but is not counted as an
    item.  The result keeps the other columns of ``docs`` under their names.
    """
    windows = stored(item_windows(items, size), "item-windows")
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = sorted(r[0] for r in windows.select(width.alias("k")).distinct().collect())
    keys = docs.select(F.xxhash64("text").alias("text_key"), "text")
    found = docs.withColumn("__text_key", F.xxhash64("text"))
    if widths:
        shingles = None
        places = None
        for k in widths:
            of_items = windows.filter(width == k).select(
                "item_id", "words", F.posexplode(shingle_hashes(F.col("words"), k)).alias("offset", "shingle")
            )
            of_docs = keys.select("text_key", F.posexplode(shingle_hashes(alnum_words(F.col("text")), k)).alias("place", "shingle"))
            wanted = of_items.select("shingle").distinct()
            seen = of_docs.join(stored(wanted, "item-shingles"), "shingle", "left_semi")
            shingles = of_items if shingles is None else shingles.unionByName(of_items)
            places = seen if places is None else places.unionByName(seen)
        places = stored(places.distinct(), "shingle-places")
        # The prefix of a window that must match whole is its single rarest shingle.
        counts = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"))
        by_rarity = Window.partitionBy("item_id", "words").orderBy("uses", "offset")
        rarest = (
            shingles.join(counts, "shingle", "left")
            .fillna(0, ["uses"])
            .withColumn("rank", F.row_number().over(by_rarity))
            .filter("rank = 1 and uses > 0")
        )
        starts = places.join(rarest, "shingle").withColumnRenamed("text_key", "__text_key").withColumn("start", F.col("place") - F.col("offset")).filter("start >= 0")
        per_text = starts.groupBy("__text_key").agg(F.collect_set(F.struct("start", "words", "item_id")).alias("__candidates"))
        found = found.join(stored(per_text, "window-candidates"), "__text_key", "left")
    else:
        found = found.withColumn("__candidates", F.lit(None).cast("array<struct<start:int,words:array<string>,item_id:long>>"))

    def verify(words):
        hits = F.filter(
            F.coalesce("__candidates", F.array()), lambda c: F.slice(words, c["start"] + 1, F.size(c["words"])) == c["words"]
        )
        return F.struct(F.size(words).cast("long").alias("n_words"), hits.alias("hits"))

    checked = found.withColumn("__found", let(alnum_words(F.col("text")), verify))
    hits = F.col("__found.hits")
    covered = F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + F.size(h["words"]) - 1)))
    names = F.array_sort(F.array_distinct(F.filter(F.transform(hits, lambda h: h["item_id"].cast("string")), lambda n: n.isNotNull())))
    out = checked.withColumns(
        {
            "n_words": F.col("__found.n_words"),
            "n_hit": F.size(F.array_distinct(covered)).cast("long"),
            "__items": names,
        }
    )
    return out.withColumns(
        {
            "n_items": F.size("__items").cast("long"),
            "items_sha256": F.sha2(F.array_join("__items", ","), 256),
            "contaminated": F.col("n_hit") > 0,
        }
    ).drop("__found", "__items", "__candidates", "__text_key")
