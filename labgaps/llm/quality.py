"""Quality rules as a ledger: every rule is evaluated once and its outcome kept as a bit.

The ledger holds the measurements and one bit per failed rule.  A policy is
a versioned set of rules, that is a bit mask, so applying another policy or
finding what each rule alone removes never reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import let, shingle_hashes, spaced_words

REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]+"

# Each rule fails where its condition on the measurements holds; its bit is its place in this list.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
BASE_RULES = ("too_few_words", "repeated_windows")
# Policies by version; a new version is a new entry, so earlier verdicts stay reproducible.
POLICIES = {1: BASE_RULES, 2: tuple(RULES)}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in set(rules))


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the places of
    those are sorted again and each adds the words the one before left uncovered.
    """

    def repeats(ordered: Column) -> Column:
        marked = F.transform(
            ordered,
            lambda e, i: F.when((F.get(ordered, i - 1)["h"] == e["h"]) | (F.get(ordered, i + 1)["h"] == e["h"]), e["i"]),
        )
        return F.array_sort(F.filter(marked, lambda p: p.isNotNull()))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: total + g)

    def count(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        found = let(let(F.sort_array(windows), repeats), covered)
        # Most texts repeat no window and need no sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(found)

    return let(shingle_hashes(words, REPEAT_WINDOW), count)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of each text and ``failed``, the bits of the rules it fails.

    A null or empty text has no words and fails the first rule.  Repeated rows
    are measured each for itself.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def line_counts(found: Column) -> Column:
        n = F.size(found).cast("long")
        return F.struct(n.alias("n"), (n - F.size(F.array_distinct(found))).alias("repeated"))

    def word_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n"),
            F.length(F.array_join(words, "")).cast("long").alias("chars"),
            repeated_words(words).alias("repeated"),
        )

    measured = docs.withColumns({"__words": let(spaced_words(text), word_counts), "__lines": let(lines, line_counts)}).withColumns(
        {
            "n_words": F.col("__words.n"),
            "word_chars": F.col("__words.chars"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
            "n_lines": F.col("__lines.n"),
            "n_dup_lines": F.col("__lines.repeated"),
            "n_repeat_words": F.col("__words.repeated"),
        }
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long")).drop("__words", "__lines")


def apply_policy(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """``ledger`` with ``base_failed`` and ``kept`` under one policy."""
    return ledger.withColumns(
        {
            "base_failed": F.col("failed").bitwiseAND(F.lit(rule_mask(BASE_RULES))) != 0,
            "kept": F.col("failed").bitwiseAND(F.lit(rule_mask((*BASE_RULES, *POLICIES[version])))) == 0,
        }
    )


def ablation(ledger: DataFrame, version: int = max(POLICIES)) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only this rule removes."""
    mask = rule_mask(POLICIES[version])
    # At most 2^rules combinations of bits remain after the first aggregate.
    combos = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("docs"))
    named = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit")) for r in POLICIES[version]])
    return (
        combos.withColumn("r", F.explode(named))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("docs")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("docs")).otherwise(0)).alias("removed_alone"),
        )
    )
