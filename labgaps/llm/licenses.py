"""License texts inside documents, found by diagonal voting.

Every run of consecutive words votes for the places in the license texts where
the same run stands.  Votes on one diagonal (place in the document minus place
in the license) come from one continuous copy; neighbouring diagonals are the
same copy with a word added or left out.  A span is verified by the share of its
own words that votes cover, so a single paragraph of a license counts as well.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labgaps.llm.text import alnum_words, let, shingle_hashes, stored

RUN_WORDS = 4
DIAGONAL_GAP = 4
# A span ends where so many words in a row fit no longer.
WORD_GAP = 8
LEAST_SCORE = 0.75
# So many words of a license must stand together; a shorter notice must be complete.
LEAST_WORDS = 14

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

CREATIVE_COMMONS = {"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
CREATIVE_COMMONS_KINDS = ("by", "by-sa", "by-nc", "by-nc-sa", "by-nd", "by-nc-nd")


def license_templates() -> list[tuple[str, str]]:
    """Label and wording of the whole license texts, and of the lines that name a Creative Commons license."""
    texts = sorted((f.name, f.read_text("utf-8")) for f in files(__package__).joinpath("license_texts").iterdir())
    whole = [(name.removesuffix(".txt").split("-")[0], text) for name, text in texts]
    notices = []
    for kind in CREATIVE_COMMONS_KINDS:
        name = " ".join(CREATIVE_COMMONS[part] for part in kind.split("-"))
        lines = (f"licensed under cc {kind}", f"under a creative commons {name}", f"under the creative commons {name}")
        notices += [(f"cc-{kind}", line) for line in lines]
    return whole + notices


def phrase_places(words: Column, phrase: str) -> Column:
    """Word positions at which the phrase starts."""
    parts = phrase.split()

    def start(word: Column, i: Column) -> Column:
        here = word == parts[0]
        for offset, part in enumerate(parts[1:], 1):
            here = here & (F.get(words, i + offset) == part)
        return F.when(here, i)

    return F.filter(F.transform(words, start), lambda i: i.isNotNull())


def template_runs(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """``template, label, size, place, run`` for every run of words of every template."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, wording string")
    words = rows.withColumn("words", alnum_words(F.col("wording")))
    return words.select("template", "label", F.size("words").alias("size"), F.posexplode(shingle_hashes(F.col("words"), RUN_WORDS)).alias("place", "run"))


def license_spans(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``text_key, label, first, last, matched, share``: verified spans of words from a license.

    Where licenses share their wording, the one with the most matching words is
    kept, and all of them if they are equal.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(shingle_hashes(alnum_words(F.col("text")), RUN_WORDS)).alias("at", "run"))
    # The templates are a fixed list of some 20,000 runs, so every task can hold them.
    runs = F.broadcast(template_runs(docs.sparkSession, templates))
    copy = ["text_key", "template", "label", "size"]
    votes = texts.join(runs, "run").select(*copy, "at", (F.col("at") - F.col("place")).alias("diagonal")).distinct()

    def begins(value: str, most: int, window) -> Column:
        return F.coalesce(F.col(value) - F.lag(value).over(window) > most, F.lit(True)).cast("int")

    across = Window.partitionBy(*copy).orderBy("diagonal", "at")
    bands = votes.withColumn("begins", begins("diagonal", DIAGONAL_GAP, across)).withColumn("band", F.sum("begins").over(across))
    along = Window.partitionBy(*copy, "band").orderBy("at", "diagonal")
    new_words = F.least(F.lit(RUN_WORDS), F.coalesce(F.col("at") - F.lag("at").over(along), F.lit(RUN_WORDS)))
    parts = bands.withColumns({"begins": begins("at", RUN_WORDS + WORD_GAP, along), "new": new_words}).withColumn("part", F.sum("begins").over(along))
    spans = parts.groupBy(*copy, "band", "part").agg(
        F.min("at").alias("first"), (F.max("at") + RUN_WORDS - 1).alias("last"), F.sum("new").alias("matched")
    )
    spans = spans.withColumn("share", F.col("matched") / (F.col("last") - F.col("first") + 1))
    good = spans.filter((F.col("share") >= LEAST_SCORE) & (F.col("matched") >= F.least(F.lit(LEAST_WORDS), "size")))
    # Spans that overlap compete for the same words.
    in_text = Window.partitionBy("text_key").orderBy("first", F.desc("last"), "template")
    reach = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    placed = good.withColumn("begins", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int")).withColumn("place", F.sum("begins").over(in_text))
    most = F.max("matched").over(Window.partitionBy("text_key", "place"))
    return placed.withColumn("most", most).filter("matched = most").select("text_key", "label", "first", "last", "matched", "share")


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with ``n_words, n_base, first_word, last_word, base_labels, labels, score``.

    The base columns count and place the fixed phrases.  ``labels`` adds the
    licenses of which a passage or a notice is found (``templates``: label and
    wording, by default ``license_templates()``), and ``score`` is the best share
    of a passage's words that fit, or 1 where a phrase stands.  Null and empty
    texts have no words and no labels; all rows are kept, an empty table stays empty.
    """
    spans = license_spans(docs, templates or license_templates()).groupBy(F.col("text_key").alias("__text_key"))
    spans = spans.agg(F.collect_set("label").alias("__found"), F.max("share").alias("__share"))
    keyed = docs.withColumn("__text_key", F.xxhash64("text")).join(stored(spans, "license-spans"), "__text_key", "left")

    def examine(words: Column) -> Column:
        may_hold = F.lower("text").contains("license")
        none = F.array().cast("array<int>")
        phrases = [F.when(may_hold, phrase_places(words, p)).otherwise(none).alias(label) for p, label in PHRASES.items()]
        return F.struct(F.size(words).cast("long").alias("n_words"), *phrases)

    out = keyed.withColumn("__at", let(alnum_words(F.col("text")), examine))
    places = F.concat(*[F.col(f"__at.{label}") for label in PHRASES.values()])
    base = F.filter(F.array(*[F.when(F.size(f"__at.{x}") > 0, F.lit(x)) for x in PHRASES.values()]), lambda x: x.isNotNull())
    out = out.withColumns({"__places": places, "__base": F.array_sort(base)})
    labels = F.array_sort(F.array_union("__base", F.coalesce("__found", F.array().cast("array<string>"))))
    return out.withColumns(
        {
            "n_words": F.col("__at.n_words"),
            "n_base": F.size("__places").cast("long"),
            "first_word": F.array_min("__places").cast("long"),
            "last_word": F.array_max("__places").cast("long"),
            "base_labels": F.array_join("__base", ","),
            "labels": F.array_join(labels, ","),
            "score": F.when(F.size("__base") > 0, 1.0).otherwise(F.coalesce("__share", F.lit(0.0))),
        }
    ).drop("__at", "__places", "__base", "__found", "__share", "__text_key")
