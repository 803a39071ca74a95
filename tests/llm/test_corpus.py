"""Corpus operators on small rows made up for these tests, against direct computations."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labgaps.llm import (
    contamination,
    language,
    language_model,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    secrets,
    token_counts,
)
from labgaps.llm.text import lower_ascii, mark_possible, stored
from labgaps.plans.storage import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "dor", "fil", "gum", "hep", "jot", "kiv")]


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


LONG = _text(1, 3000)
# Ordinary, repeated, null, empty, blank, non-ASCII and long rows; the made-up token is no real credential.
ROWS = [
    (1, _text(2, 60)),
    (2, _text(2, 60) + " end"),
    (2, _text(2, 60) + " end"),
    (3, None),
    (None, _text(3, 40)),
    (4, ""),
    (5, " \n\t"),
    (6, "Ünïcode ß 𝒳 <|endoftext|> don't"),
    (7, LONG),
    (8, "x " + LONG[500:9000]),
    (9, 'api_key = "a8f3k2m9q7w1"\nreleased under the MIT License'),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", 0, 0.5) for i, t in ROWS], SCHEMA)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = _vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect())
    assert got == sorted((i or 0, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS)


def test_word_table_equals_the_tokenizer():
    path = _vocabulary("word_bpe_49k.json")
    table = packing.WordTable(path)
    odd = ["a|b | c||", "don't I'VE ÀÉ ß 12a3 x.,y ...", "ΑΣ ΟΔΟΣ", "a\x1cb c\x85d\u00a0e", "<|endoftext|>x İ ǅ", "e\u0301a \u0301b", "w" * 500, "", " \n"]
    texts = [t or "" for _, t in ROWS] + odd
    assert list(table.encode(texts)) == [table.whole(t) for t in texts]
    assert list(table.encode(texts[::-1])) == [table.whole(t) for t in texts[::-1]]


def test_packing_keeps_every_id_once(docs):
    from tokenizers import Tokenizer

    path = _vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.filter("doc_id <> 2"), path, length=256, keep_ids=True).toPandas()
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = np.concatenate(list(pieces.sort_values("start")["ids"]))
        assert list(ids) == [*tokenizer.encode(dict(ROWS)[doc_id] or "", add_special_tokens=False).ids, 2]
    for _, sequence in rows.groupby("sequence_id"):
        ordered = sequence.sort_values("offset")
        assert list(ordered["offset"]) == [0, *ordered["length"].cumsum()[:-1]] and ordered["length"].sum() <= 256


def test_stored_texts_are_sent_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], ["rows"])

    rows = spark.range(100).repartition(1).mapInArrow(sizes, "rows long")
    assert [r.rows for r in stored(rows, "batches", 30).collect()] == [30, 30, 30, 10]
    assert [r.rows for r in stored(rows, "batches").collect()] == [100]


def test_repeated_words_and_policies(spark):
    text = " ".join(f"w{i}" for i in range(12)) + " x " + " ".join(f"w{i}" for i in range(10))
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    ledger = quality.quality_ledger(rows)
    found = {r.doc_id: r for r in quality.apply_policy(ledger).collect()}
    assert found[1].n_repeat_words == 20 and found[1].base_failed and not found[1].kept
    assert found[2].n_words == 0 and not found[2].kept
    assert {r.rule: r.removed_alone for r in quality.ablation(ledger).collect()}["repeated_windows"] == 1


def _without_repeats(rows) -> dict[tuple, tuple[int, bytes]]:
    """Removed bytes and the rest of each text, found window by window."""
    seen, out = {}, {}
    for doc_id, text in sorted({(2**63 - 1 if i is None else i, t or "") for i, t in rows}):
        data = text.encode()
        for i in range(len(data) - 49):
            seen.setdefault(data[i : i + 50], doc_id)
        gone = {i + j for i in range(len(data) - 49) if seen[data[i : i + 50]] < doc_id for j in range(50)}
        out[doc_id, text] = (len(gone), bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def _compare_repeats(spark, rows):
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, start int, spans string")
    got = sorted((2**63 - 1 if r.doc_id is None else r.doc_id, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(table).collect())
    want = _without_repeats(rows)
    assert got == sorted((i, *want[i, t or ""]) for i, t in ((2**63 - 1 if i is None else i, t) for i, t in rows))


def test_repeats_equal_a_direct_search(spark):
    _compare_repeats(spark, ROWS)


def test_repeats_write_less_than_the_texts(spark):
    """Phrases overlap and together are far longer than the texts, so they must not be written."""
    rng = np.random.default_rng(3)
    lines = ["".join(rng.choice(list("abcdefghijklmnop"), 400)) for _ in range(200)]
    rows = [(i, lines[i % 200] + lines[i * 7 % 199]) for i in range(400)]
    folder = Path(work_dir(spark))
    before = set(folder.rglob("*.parquet"))
    assert repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).agg({"n_removed": "sum"}).first()[0] > 200 * 400
    written = sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - before if "repeated-spans" not in str(f))
    assert written < sum(len(text) for _, text in rows) / 2


def test_repeats_of_shifted_and_uniform_texts(spark, monkeypatch):
    # Made-up texts: passages at shifting places, long runs of one character, one id with two texts.
    rng = np.random.default_rng(8)
    passage = "".join(rng.choice(list("abcdefgh é"), 400))
    rows = [(i, "".join(rng.choice(list("xyz "), 30 + i)) + passage[i : i + 45 + 3 * i] + "q" * (i * 9)) for i in range(60)]
    rows += [(70, "q" * 3000), (71, "q" * 2999 + "r"), (5, passage), (72, passage), (73, passage[:49]), (74, passage[:50])]
    _compare_repeats(spark, rows)
    # The same with every trigger treated as a common one.
    monkeypatch.setattr(repeats, "COMMON_BYTES", 0)
    _compare_repeats(spark, rows)


def test_phrases_do_not_depend_on_blocks(monkeypatch):
    texts = [t.encode() for t in (LONG[:5000], "", "ab", "q" * 700, LONG[:49], LONG[7:57])]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def windows():
        found = [(t, p + i, h) for block in repeats.phrases(data, offsets) for t, p, c, h in zip(*block) for i in range(c)]
        assert len(found) == len(set(found)) == sum(max(0, len(t) - 49) for t in texts)
        return found

    whole = windows()
    monkeypatch.setattr(repeats, "BLOCK", 300)
    assert windows() == whole


def test_near_duplicates_form_one_class(docs):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found[2] == 1 and found[3] == 3 and found[4] == 4 and found[8] == 8
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id in (1, 2)").count() == 1


def test_independent_edits_join_their_original(spark):
    # Made-up copies: each about 0.83 like the original, but only about 0.70 like each other.
    rng = np.random.default_rng(4)
    original = [f"w{i}" for i in rng.integers(0, 10**6, 600)]
    texts = [original]
    for n in range(200):
        edited = list(original)
        for place in rng.choice(600, 11, replace=False):
            edited[place] = f"e{n}x{place}"
        texts.append(edited)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(rows).toPandas()
    assert (found["class_id"] != 0).sum() == 0 and found["n_links"].min() >= 1


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 1000])
def test_every_similar_text_is_a_link(spark, monkeypatch, block):
    # Made-up copies with one changed word each, so all are similar to each other.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(words[:n] + ["other"] + words[n + 1 :]) for n in range(10, 250, 30)]
    rows = spark.createDataFrame([*enumerate(texts), (8, texts[0]), (9, "alone")], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(rows).toPandas().set_index("doc_id")
    assert found["n_links"].to_dict() == {0: 8, 8: 8, 9: 0} | dict.fromkeys(range(1, 8), 7)
    assert found["class_id"].to_dict() == {9: 9} | dict.fromkeys(range(9), 0)


def test_benchmark_words_and_short_items(spark, docs):
    words = LONG.split()
    items = spark.createDataFrame([(1, " ".join(words[50:62])), (2, "mit license"), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_benchmark_words(docs, items).collect()}
    assert (found[7].n_hit, found[7].n_items) == (12, 1)
    assert found[9].n_hit == 2 and not found[3].contaminated


def test_secrets_and_licenses(docs):
    found = {r.doc_id: r for r in secrets.find_secrets(docs, secrets.fit_secret_field(docs)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[9].secrets] == [("assign", 0, 23)] and found[3].secrets == []
    text = {r.doc_id: r.text for r in secrets.redact_secrets(docs, None).collect()}
    assert text[9].startswith('[secret]"') and text[3] is None
    labels = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    place = re.findall(r"[a-z0-9]+", ROWS[-1][1].lower()).index("mit")
    assert labels[9].labels == "mit" and labels[9].first_word == place and labels[3].n_words == 0


def test_other_columns_may_have_any_name(spark):
    rows = spark.createDataFrame(
        [(1, "released under the MIT License", 7, 7, 7, 7, 7)],
        "doc_id long, text string, candidates int, spans int, kept_key int, kept_id int, text_key int",
    )
    items = spark.createDataFrame([(1, "mit license")], "item_id long, text string")
    checked = contamination.find_benchmark_words(rows, items).first()
    labelled = licenses.find_licenses(rows).first()
    kept = near_duplicates.keep_one_per_class(rows).first()
    assert checked.n_hit == 2 and labelled.labels == "mit"
    assert all((r.candidates, r.spans, r.kept_key, r.kept_id, r.text_key) == (7,) * 5 for r in (checked, labelled, kept))


def test_languages_are_told_apart(spark):
    made = [(i, " ".join(np.random.default_rng(i).choice(w, 40)), lang) for i in range(60) for w, lang in [(WORDS[:20], "a"), (["éta", "über", "çol"], "b")]]
    rows = spark.createDataFrame([*made, (99, None, "a"), (98, "12 34", None)], "doc_id long, text string, lang string")
    found = language.predict_language(rows, language.fit_language_network(rows)).toPandas()
    known = found[found["doc_id"] < 90]
    assert (known["lang"] == known["lang_pred"]).mean() > 0.95
    assert set(found[found["doc_id"] >= 90]["lang_pred"]) == {"und"}


def test_filtered_results_are_computed_once(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(i, _text(i, 12)) for i in range(3)], "doc_id long, text string")
    network = language.ByteNetwork.fresh(["a", "b"], np.random.default_rng(3))
    found = language.predict_language(rows, network).filter("lang_pred != 'und'")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1

    calls = tmp_path / "calls"

    def counted(text):
        with calls.open("a") as file:
            file.write(".")
        return []

    monkeypatch.setattr(secrets, "excerpts", counted)
    assert secrets.fit_secret_field(rows) is None and calls.read_text() == "..."


def test_a_rare_language_is_learned(spark):
    # Made-up words stand for two languages, one with 3 of 3003 texts.
    made = [(_text(i, 12), "a") for i in range(3000)] + [(f"über çol éta {'éta çol ' * i}", "b") for i in range(3)]
    rows = spark.createDataFrame(made, "text string, lang string")
    network = language.fit_language_network(rows, 40)
    assert network.languages == ["a", "b"]
    found = language.predict_language(rows.filter("lang = 'b'"), network).collect()
    assert [r.lang_pred for r in found] == ["b"] * 3


def test_looked_up_responses_equal_multiplied_ones():
    network = language.ByteNetwork.fresh(["a", "b", "c"], np.random.default_rng(3))
    windows = language.byte_windows(LONG.encode())
    exact = network._softmax(network.pooled(windows)[0])
    assert np.abs(network.probabilities(windows, *network.tables()) - exact).max() < 0.01


def test_only_ascii_letters_are_lower_cased(spark):
    texts = ["Plain ABC", "Über ÉTÉ Ab", "naïve AB", "İI ǅ Ⅷ K", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(lower_ascii(F.col("text")))
    assert [r[0] for r in rows.collect()] == [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]


def test_marked_rows_hold_every_wanted_key(spark):
    rows, wanted = spark.range(100_000), spark.range(0, 100_000, 7)
    found = mark_possible(rows, wanted, "id", "held").groupBy((F.col("id") % 7 == 0).alias("wanted"), "held").count().collect()
    counts = {(r.wanted, r.held): r["count"] for r in found}
    assert counts[True, True] == 14286 and (True, False) not in counts and counts.get((False, True), 0) < 100


def test_monotone_sequence_and_scores(spark, docs):
    values = np.sort(np.random.default_rng(0).integers(0, 10**6, 500))
    assert (language_model.MonotoneSequence(values)[np.arange(500)] == values).all()
    rows = docs.selectExpr("doc_id", "text", "coalesce(doc_id = 8, false) as held_out")
    found = {r.doc_id: r for r in language_model.score_texts(rows).collect()}
    assert found[8].score > found[8].base_score and found[3].n_tokens == 1


def test_scores_of_many_parts_come_by_block(spark, monkeypatch):
    texts = [(i, _text(i % 250, 40), i % 5 == 1) for i in range(300)] + [(None, None, False)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, held_out boolean").coalesce(1)
    whole = language_model.score_texts(rows).toPandas().sort_values("doc_id", ignore_index=True)
    made = {}

    def counted(df, purpose, *options):
        made[purpose] = stored(df, purpose, *options)
        return made[purpose]

    monkeypatch.setattr(language_model, "stored", counted)
    monkeypatch.setattr(language_model, "PART_TOKENS", 1000)
    monkeypatch.setattr(language_model, "SLICE_PAIRS", 300)
    found = language_model.score_texts(rows).toPandas().sort_values("doc_id", ignore_index=True)
    exact = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"]
    assert found[exact].equals(whole[exact]) and len(found) == 301
    assert np.allclose(found["base_score"], whole["base_score"]) and np.allclose(found["score"], whole["score"], atol=0.01)
    # Nine parts each return one row for all texts, not one per text.
    assert 1 < made["block-scores"].count() <= 9


def test_empty_tables(docs):
    none = docs.limit(0)
    assert language.fit_language_network(none) is None and secrets.fit_secret_field(none) is None
    for result in (
        near_duplicates.near_duplicate_classes(none),
        repeats.remove_repeats(none),
        licenses.find_licenses(none),
        packing.pack_documents(none, _vocabulary("word_bpe_49k.json")),
        language_model.score_texts(none.selectExpr("doc_id", "text", "false as held_out")),
    ):
        assert result.count() == 0
