"""Near-duplicate classes by banded MinHash signatures with exact verification.

Each distinct set of word shingles gets one signature per tree.  Texts that
share a tree's signature prefix meet in a bucket; all have one prefix length,
the longest whose recall over all trees reaches the target.
In a bucket every text is compared with every other one by the exact Jaccard
similarity of their shingle sets, in the first tree where the two meet.  All
links are counted per text, but only those that join classes become rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labgaps.llm.text import TEXT_ROWS, alnum_words, let, possible_rows, shingle_hashes, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
TREE_DEPTH = 10
RECALL = 0.998
BLOCK_SHINGLES = 1 << 20


def prefix_depth(similarity: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix at which a pair of that similarity still meets in some tree often enough."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def tree_prefixes(sets: pd.Series, trees: int, depth: int) -> list[np.ndarray]:
    """Per shingle set, one hash per tree of the signature's first ``depth`` values."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, trees * depth, dtype=np.uint64) | np.uint64(1)
    mixers = rng.integers(1, 2**63, depth, dtype=np.uint64) | np.uint64(1)
    out = []
    for values in sets:
        if not len(values):
            out.append(np.zeros(0, np.int64))
            continue
        values = np.asarray(values, dtype=np.int64).view(np.uint64)
        lowest = np.array([(values * f >> np.uint64(16)).min() for f in factors], np.uint64)
        mixed = (lowest.reshape(trees, depth) * mixers).sum(axis=1, dtype=np.uint64)
        out.append(mixed.view(np.int64))
    return out


def shingle_set(text, k: int = SHINGLE_WORDS):
    """Distinct shingle hashes of a text; a text of fewer than ``k`` words is one shingle, without words it has none."""

    def cut(words):
        whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= k, F.array_distinct(shingle_hashes(words, k))).otherwise(whole)

    return let(alnum_words(text), cut)


def similar_texts(table: pa.Table, similarity: float) -> pa.Table:
    """All similar pairs of one block: ``node, n_links`` per text, and links ``node, leader`` that join their classes.

    Texts that ``ask`` are compared with those that ``answer``.  ``met`` has the
    text's bucket in each earlier tree, 0 for none; pairs that share one are left to it.
    """
    node, asks, answers = (table[c].to_numpy() for c in ("node", "asks", "answers"))
    lists, met = table["shingles"].combine_chunks(), table["met"].combine_chunks()
    met = met.flatten().to_numpy().reshape(len(node), -1)
    size = np.diff(lists.offsets.to_numpy()).astype(np.int64)
    starts = np.cumsum(size) - size
    shingle, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    label, marked, count = np.arange(len(node)), np.zeros(len(shingle), np.int32), np.zeros(len(node), np.int64)
    links = []
    for row in np.flatnonzero(asks):
        near = np.minimum(size, size[row]) >= similarity * np.maximum(size, size[row])
        compared = answers & near & ~((met == met[row]) & (met[row] != 0)).any(axis=1)
        if answers[row]:
            compared[: row + 1] = False
        partners = np.flatnonzero(compared)
        if not len(partners):
            continue
        own = code[starts[row] : starts[row] + size[row]]
        marked[own] = 1
        if len(partners) * 4 > len(node):
            shared = np.add.reduceat(marked[code], starts)[partners]
        else:
            shared = np.array([marked[code[starts[i] : starts[i] + size[i]]].sum() for i in partners])
        marked[own] = 0
        similar = partners[shared / (size[partners] + size[row] - shared) >= similarity]
        count[row] += len(similar)
        count[similar] += 1
        joined, first = np.unique(label[similar], return_index=True)
        links += [(node[row], node[i]) for i in similar[first] if label[i] != label[row]]
        label[np.isin(label, joined)] = label[row]
    linked = np.flatnonzero(count)
    found = np.array(links, np.int64).reshape(-1, 2)
    leader = pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(found[:, 1])])
    n_links = np.concatenate([count[linked], np.zeros(len(found), np.int64)])
    return pa.table({"node": np.concatenate([node[linked], found[:, 0]]), "leader": leader, "n_links": n_links})


def verified_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All links between similar texts that share a bucket, as rows ``node, leader, n_links``.

    ``members`` has ``bucket, node, tree``.  Rows without a leader add up to the
    links of each text; those with one connect the texts of a class.  Large buckets
    are dealt into blocks, so that each pair of blocks is a task of its own.
    """
    in_tree = [F.coalesce(F.max(F.when(F.col("tree") == t, F.col("bucket"))), F.lit(0)) for t in range(TREES)]
    texts = sets.join(members.groupBy("node").agg(F.array(*in_tree).alias("buckets")), "node")
    sized = members.join(sets.select("node", F.size("shingles").alias("size")), "node")
    parts = sized.groupBy("bucket").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    rows = members.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least("part", i).alias("row"), F.greatest("part", i).alias("column"))
    )
    dealt = rows.withColumn("cell", F.explode(pairs)).select(
        "bucket", "cell", "node", "tree", (F.col("cell.row") == F.col("part")).alias("asks"), (F.col("cell.column") == F.col("part")).alias("answers")
    )

    def compare(table: pa.Table) -> pa.Table:
        return similar_texts(table, similarity)

    met = F.transform("buckets", lambda b, t: F.when(t < F.col("tree"), b).otherwise(F.lit(0).cast("long")))
    whole = dealt.join(texts, "node").select("bucket", "cell", "node", "asks", "answers", "shingles", met.alias("met"))
    return whole.groupBy("bucket", "cell").applyInArrow(compare, "node long, leader long, n_links long")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: the smallest node it is connected to.

    Labels spread along the links and jump to their label's label, so the
    passes grow with the logarithm of a chain's length.
    """
    both = stored(links.unionByName(links.select(F.col("leader").alias("node"), F.col("node").alias("leader"))).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least(F.min("leader"), F.first("node")).alias("root")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("leader"), "root"), "leader").groupBy("node").agg(F.min("root").alias("near"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("far"))
        moved = labels.join(near, "node").join(jump, "root").select("node", "root", F.least("root", "near", "far").alias("next"))
        moved = stored(moved, "labels")
        if moved.filter("next <> root").isEmpty():
            return moved.select("node", "root")
        labels = moved.select("node", F.col("next").alias("root"))


def _with_sets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key``, ``shingles`` and ``node``, the hash that names a distinct shingle set."""
    found = docs.withColumns({"text_key": F.xxhash64("text"), "shingles": shingle_set(F.col("text"))})
    return found.withColumn("node", F.when(F.size("shingles") > 0, F.xxhash64(F.array_sort("shingles"))))


def classify(docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The rows as ``doc_id, text_key, node``, and per node its ``class_id, n_links`` and ``kept`` row."""
    depth = prefix_depth(similarity, TREES, TREE_DEPTH, RECALL)

    @F.pandas_udf("array<bigint>")
    def prefixes(sets: pd.Series) -> pd.Series:
        return pd.Series([t if len(t) else None for t in tree_prefixes(sets, TREES, depth)], dtype=object)

    base = docs.select("doc_id", "text")
    rows = stored(_with_sets(base).select("doc_id", "text_key", "node", prefixes("shingles").alias("trees")), "signatures", TEXT_ROWS)
    # Copies collapse to one node first, so a large group of them never meets in a bucket.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    nodes = rows.filter("node is not null").groupBy("node").agg(first, F.first("trees").alias("trees"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(nodes, "distinct-texts")
    in_trees = nodes.select("node", F.posexplode("trees").alias("tree", "prefix"))
    members = in_trees.select("node", "tree", F.xxhash64("tree", "prefix").alias("bucket"))
    # Trees often bring the same texts together again; one of such buckets is enough.
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("texts"))
    shared = buckets.filter("n > 1").groupBy("n", "texts").agg(F.min("bucket").alias("bucket")).select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")
    # Only texts that met another one need their shingles again, from one row each.
    wanted = stored(nodes.join(members, "node", "left_semi").select("first.doc_id", "first.text_key"), "candidates")
    keyed = possible_rows(base, wanted, "doc_id").withColumn("text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_key"] == wanted["text_key"])
    sets = _with_sets(keyed.join(wanted, same, "left_semi")).select("node", "shingles").dropDuplicates(["node"])
    found = stored(verified_links(members, stored(sets, "candidate-sets"), similarity), "verified-links")
    links = found.filter("leader is not null").select("node", "leader")
    degree = found.groupBy("node").agg(F.sum("n_links").alias("links"))
    placed = nodes.join(components(links), "node", "left").join(degree, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = placed.groupBy("root").agg(F.min("first").alias("kept"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    found = placed.join(classes, "root").select("node", F.col("kept.doc_id").alias("class_id"), n_links, "kept")
    return rows.drop("trees"), stored(found, "classes")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id, class_id, n_links``.

    ``class_id`` is the smallest ``doc_id`` of the class, and ``n_links`` the
    number of different texts similar to the document's own plus its exact copies.
    Texts without words, null ones included, are each their own class.
    Repeated rows are copies of each other; a null id is a class id only where
    the class has no other.
    """
    rows, classes = classify(docs, similarity)
    return rows.join(classes, "node", "left").select(
        "doc_id",
        F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the first document of each class, by ``doc_id``.

    Texts without words stay.  Rows that repeat both id and text are one
    document, of which one row stays.
    """
    rows, classes = classify(docs, similarity)
    alone = rows.filter("node is null").select("doc_id", "text_key")
    kept = alone.unionByName(classes.select("kept.doc_id", "kept.text_key")).distinct()
    kept = stored(kept.select(F.col("doc_id").alias("__kept_id"), F.col("text_key").alias("__kept_key")), "kept-documents")
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__text_key") == F.col("__kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__text_key"]).drop("__text_key")
