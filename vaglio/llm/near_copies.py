"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles; two documents are linked if their sets are similar
enough. One hash function orders all shingles, and a sketch keeps the smallest hashes of a set.

* Documents with equal sets form a class, and only one of each class takes part in what follows.
* Inverted lists of the retained hashes bring together documents that share some of their
  smallest ones. Linked documents miss each other there, split lists included, with odds of about
  five in a million at 80 percent of similarity and one in two million at 85.
* A list too long to compare all its documents is split by the next hashes they share. Where
  that does not help, many documents are alike. There, two documents either share a rare shingle
  and meet in its short list, or all their rare shingles set them apart, which rules out most pairs.
* In each list one central document is compared with the others first. Only documents that are
  still in different components are then compared with each other.
* The union of two sketches estimates the similarity and drops most other pairs; the rest are
  confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.llm.common import saved, small_batches, table
from vaglio.llm.components import connected_components
from vaglio.llm.word_hashes import shingles, words_of_texts

#: Hashes in a sketch; the first few of them are listed, and as many after each may split its list if that is long.
SKETCH, LISTED, NEXT = 64, 8, 8
#: Documents in a list that are all compared with each other, at most.
SHORT_LIST = 48
#: Standard errors by which an estimate may fall short before a pair is dropped.
MARGIN = 5


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text as ascending positive hashes."""
    return np.unique(shingles(words, size) >> np.uint64(1)).astype(np.int64)


def sketch_documents(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, total, parity, sketch`` of every row with a doc_id; total and parity identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, totals, parities, sketches = [], [], [], []
            for words in words_of_texts(batch.column(1)):
                found = shingle_set(words, size)
                counts.append(len(found))
                totals.append(int(found.sum()))
                parities.append(int(np.bitwise_xor.reduce(found * np.int64(0x5851F42D4C957F2D))) if len(found) else 0)
                sketches.append(found[:SKETCH])
            ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sketches, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (counts, totals, parities)), lists], names=["doc_id", "n_shingles", "total", "parity", "sketch"]
            )

    own = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return own.mapInArrow(run, "doc_id long, n_shingles long, total long, parity long, sketch array<long>")


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _may_link(apart: str, percent: int) -> Column:
    """Whether the documents ``x`` and ``y`` may be linked if they share none of the shingles that ``apart`` counts."""
    rest = F.least(*(F.col(f"{x}.n") - F.col(f"{x}.{apart}") for x in "xy"))
    enough = 100 * rest >= percent * (F.col("x.n") + F.col("y.n") - rest)
    return _similar_sizes(F.col("x.n"), F.col("y.n"), percent) & F.coalesce(enough, F.lit(True))


def _frequent(lists: DataFrame) -> DataFrame:
    """The entries of lists that hold more than one document, with the length of their list."""
    lengths = lists.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    return saved(lists.join(saved(lengths, "list_lengths"), "key"), "lists")


def _pairs(lists: DataFrame, condition: Column) -> DataFrame:
    """Pairs of documents that share a list and meet the condition on the structs ``x`` and ``y``."""
    entry = lambda name: lists.select("key", F.struct(*(c for c in lists.columns if c != "key")).alias(name))
    met = entry("x").join(entry("y"), "key").filter((F.col("x.id") < F.col("y.id")) & condition)
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _pairs_apart(lists: DataFrame, condition: Column, percent: int) -> DataFrame:
    """Pairs in different components that share a long list and may be linked without a rare shingle in common.

    One of the two is outside the largest component of the list. Its own rare shingles leave few
    sizes that a partner may have, and it meets only the documents of those sizes.
    """
    members = lists.groupBy("key", "component").agg(F.count("*").alias("members"))
    largest = members.groupBy("key").agg(F.max(F.struct("members", "component")).alias("largest"))
    outside = lists.join(largest, "key").filter(F.col("component") != F.col("largest.component"))
    entry = F.struct("id", "n", "rare", "component", "keys")
    rest, size = F.col("n") - F.col("rare"), F.col("size")
    fits = _similar_sizes(F.col("n"), size, percent) & (100 * rest >= percent * (F.col("n") + size - rest))
    sizes = lists.select("key", F.col("n").alias("size")).distinct()
    x = saved(outside.join(sizes, "key").filter(fits).select("key", "size", entry.alias("x")), "outside_documents")
    met = x.join(lists.select("key", F.col("n").alias("size"), entry.alias("y")), ["key", "size"])
    met = met.filter((F.col("x.component") != F.col("y.component")) & _may_link("rare", percent) & condition)
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def estimated(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose similarity, estimated from the union of their sketches, may reach ``percent``."""
    goal = percent / 100
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            (xs, ys), (nx, ny) = ([batch.column(k) for k in ks] for ks in ((2, 4), (3, 5)))
            whole = np.maximum(nx.to_numpy(), ny.to_numpy()) <= SKETCH
            for k in range(batch.num_rows):
                x, y = xs[k].values.to_numpy(), ys[k].values.to_numpy()
                union = np.union1d(x, y)
                union = union if whole[k] else union[:SKETCH]
                shared = np.isin(union, np.intersect1d(x, y, assume_unique=True), assume_unique=True).sum()
                slack = 0 if whole[k] else MARGIN * np.sqrt(goal * (1 - goal) / len(union))
                keep[k] = shared >= (goal - slack) * len(union) - 1e-9
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "n_a", "sketch_b", "n_b")
    return joined.mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach ``percent`` of similarity."""
    pairs = saved(pairs, "candidate_pairs")
    needed = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate_documents")
    texts = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(needed, "doc_id", "left_semi"), "candidate_texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, first = [], None, None
            for a, x, y in zip(batch.column(0).to_pylist(), words_of_texts(batch.column(2)), words_of_texts(batch.column(3))):
                first = first if a == last else shingle_set(x, size)
                last, other = a, shingle_set(y, size)
                shared = len(np.intersect1d(first, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(first) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
    return saved(joined.mapInArrow(run, "a long, b long"), "confirmed_pairs")


def _shingles_of(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id, shingle``: every distinct shingle of the documents ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, words in zip(batch.column(0).to_pylist(), words_of_texts(batch.column(1))):
                found = shingle_set(words, size)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), doc_id)), pa.array(found)], names=["id", "shingle"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids.select("id"), "id", "left_semi").dropDuplicates(["id"])
    return texts.mapInArrow(run, "id long, shingle long")


def _own_shingles(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id, own``: how many shingles of each of the documents ``ids`` no other of them has."""
    once = _shingles_of(documents, ids, size).groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    return once.filter("n = 1").groupBy("id").agg(F.count("*").alias("own"))


def _rare_shingles(documents: DataFrame, sizes: DataFrame, size: int) -> DataFrame:
    """``id, n, shingle, holders, place``: the shingles that at most ``SHORT_LIST`` of the documents ``sizes`` (id, n) have.

    ``place`` counts a document's shingles from 1, those with the fewest holders first.
    """
    found = saved(_shingles_of(documents, sizes, size), "shingles_of_similar")
    holders = found.groupBy("shingle").agg(F.count("*").alias("holders")).filter(F.col("holders") <= SHORT_LIST)
    rarest_first = Window.partitionBy("id").orderBy("holders", "shingle")
    placed = found.join(holders, "shingle").withColumn("place", F.row_number().over(rarest_first))
    return saved(placed.join(sizes.select("id", "n"), "id").select("id", "n", "shingle", "holders", "place"), "rare_shingles")


def _listed(heads: DataFrame) -> DataFrame:
    """``key, id, n, length``: each document in the lists of its smallest hashes, long lists split by the next ones.

    ``heads`` has ``id, n, low``, the size of each set and its smallest hashes. The hashes that
    split a list are fetched only for the documents in long lists.
    """
    entry = F.posexplode(F.slice("low", 1, LISTED)).alias("place", "key")
    lists = _frequent(heads.select("id", "n", entry))
    following = F.explode(F.slice("low", F.col("place") + 2, F.lit(NEXT))).alias("following")
    split = lists.filter(F.col("length") > SHORT_LIST).join(heads.select("id", "low"), "id").select("id", "n", "key", following)
    split = _frequent(split.select("id", "n", F.xxhash64("key", "following").alias("key")))
    whole = lists.filter(F.col("length") <= SHORT_LIST)
    return whole.select("key", "id", "n", "length").union(split.select("key", "id", "n", "length"))


def linked_pairs(documents: DataFrame, sketches: DataFrame, heads: DataFrame, size: int, percent: int) -> DataFrame:
    """Enough confirmed pairs among the documents of ``heads``, one per class of equal sets, to give its components."""
    lists = _listed(heads)
    dense = lists.filter(F.col("length") > SHORT_LIST)
    # in lists that stay long: the keys of each document, and the shingles that no other of them has
    keys = saved(dense.groupBy("id").agg(F.max("n").alias("n"), F.array_sort(F.collect_set("key")).alias("keys")), "dense_documents")
    known = keys.join(_own_shingles(documents, keys, size), "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    known = saved(known, "own_shingles")

    # a link needs this share of either document's shingles, so who has more of its own is linked with nobody there
    can_link = lambda apart: 100 * (F.col("n") - F.col(apart)) >= percent * F.col("n")
    rare = _rare_shingles(documents, known.filter(can_link("own")), size)
    counts = saved(rare.groupBy("id").agg(F.count("*").alias("rare")), "rare_counts")
    described = known.drop("n").join(counts, "id", "left").withColumn("rare", F.coalesce("rare", F.lit(0)))
    # linked documents that share a rare shingle share one among the first of both
    first = rare.filter((F.col("holders") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")))
    by_rare = first.select(F.xxhash64(F.lit("rare"), "shingle").alias("key"), "id", "n", F.col("holders").alias("length"))
    lists = lists.select("key", "id", "n", "length").union(by_rare).join(saved(described, "described_documents"), "id", "left")
    lists = saved(lists.filter((F.col("length") <= SHORT_LIST) | can_link("own")), "described_lists")

    # one central document links most of a list
    centre = lists.groupBy("key").agg(F.min(F.struct(F.coalesce("own", F.lit(0)).alias("rank"), "id", "n", "own")).alias("x"))
    star = lists.select("key", F.struct("id", "n", "own").alias("y")).join(saved(centre, "centres"), "key")
    star = star.filter((F.col("x.id") != F.col("y.id")) & _may_link("own", percent))
    star = star.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    links = confirmed(estimated(star, sketches, percent), documents, size, percent)

    # then only documents that are still apart are compared, in the first long list that both are in
    grouped = lists.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    grouped = saved(grouped.join(saved(mixed, "mixed_lists"), "key"), "grouped_lists")
    once = F.coalesce(F.col("key") == F.array_min(F.array_intersect("x.keys", "y.keys")), F.lit(True))
    others = _pairs_apart(grouped.filter((F.col("length") > SHORT_LIST) & can_link("rare")), once, percent)
    still = (F.col("x.component") != F.col("y.component")) & _may_link("own", percent)
    others = others.union(_pairs(grouped.filter(F.col("length") <= SHORT_LIST).drop("keys"), still)).distinct()
    return links.union(confirmed(estimated(others, sketches, percent), documents, size, percent))


def near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` with a doc_id.

    Documents are linked if the intersection of their sets of ``size``-word shingles holds at
    least ``percent`` of the union. A component is what links reach; its id is its smallest
    doc_id, and that document is kept. A text of fewer words is one shingle; a null text, or one
    without words, has none and stays on its own. Rows that repeat a doc_id count as one document.
    """
    small_batches(documents.sparkSession)
    sketches = saved(sketch_documents(documents, size), "sketches")
    same = ["n_shingles", "total", "parity"]
    repeated = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    classed = sketches.select("doc_id", *same).join(saved(repeated, "classes"), same, "left")
    classed = saved(classed.select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "class_members")
    copies = classed.filter("class_id <> doc_id").select("doc_id")
    heads = sketches.filter("n_shingles > 0").select("doc_id", F.col("n_shingles").alias("n"), F.slice("sketch", 1, LISTED + NEXT).alias("low"))
    heads = saved(heads.join(copies, "doc_id", "left_anti").withColumnRenamed("doc_id", "id"), "heads")
    groups = connected_components(linked_pairs(documents, sketches, heads, size, percent))
    found = classed.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-identical documents on three-word shingles, at 85 percent similarity."""
    return near_copies(table(spark, source_dir, "documents"), size=3, percent=85)
