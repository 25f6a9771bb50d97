"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, source_dir), works on all that the one before it kept, and
returns a DataFrame that is written before the next stage reads it. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.llm import byte_bpe, language_id, near_copies, quality_model, source_mix
from vaglio.llm.common import saved, table


def packed(docs: DataFrame) -> DataFrame:
    """``text, document``: all other columns in one struct, so that no name of theirs can clash with a stage's own."""
    return docs.select("text", F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("document"))


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return found.select(*(F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the quality model, fitted on the labelled ones, predicts to be good.

    Null and empty texts are scored like any other; equal texts get equal scores.
    """
    model = quality_model.train(docs, table(spark, source_dir, "labels"))
    return unpacked(quality_model.score_quality(packed(docs), model, ("text", "document")).filter("predicted = 1"), docs)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents in a language that the model has learned from the labelled ones; all others go.

    Null texts and texts without a letter are in none.
    """
    found = language_id.predict_language(packed(docs), language_id.train(docs), ("text", "document"))
    return unpacked(found.filter(F.col("fits") & (F.col("lang_pred") != language_id.UNKNOWN)), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest doc_id; ids may be missing or repeated.

    Texts without words are nobody's copy.
    """
    keyed = saved(packed(docs).withColumn("row", F.monotonically_increasing_id()), "keyed_documents")
    found = near_copies.near_copies(keyed.select(F.col("row").alias("doc_id"), "text"))
    ids = keyed.select("row", F.col("document.doc_id").alias("doc_id"))
    found = saved(found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row"), "near_copies")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    kept = found.groupBy("component_id").agg(first.alias("first")).select("first.row")
    copies = saved(found.select("row").join(kept, "row", "left_anti"), "copies")
    return unpacked(keyed.join(copies, "row", "left_anti"), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as often as the mix by source weights takes them, whole ones only.

    Documents without words are never taken. Rows that repeat a doc_id are taken equally often.
    """
    taken = source_mix.mix(source_mix.with_sizes(docs)).filter("taken > 0")
    copies = taken.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    copies = saved(copies.filter("copies > 0"), "mix_copies")
    # both sides grow with the documents, so neither is ever held in memory as a whole
    found = packed(docs).hint("merge").join(copies, F.col("document.doc_id").eqNullSafe(F.col("id")))
    return unpacked(found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text`` of every document: its token ids and the text that they decode to."""
    ranks = byte_bpe.read_ranks()
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return found.select("doc_id", "n_tokens", "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near copies", one_of_each),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a source folder; each stage's result is saved before the next."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), f"stage_{name.replace(' ', '_')}")
    return docs
