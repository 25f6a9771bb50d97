"""Document fingerprints as threshold-scaled sketches.

Of the hashes of a text's five-word shingles, a fingerprint keeps those below a fixed fraction
of the hash range. Two texts keep or leave a shared shingle alike, so fingerprints of texts of
very different lengths can be compared, and the fingerprint of a union is the union of the
fingerprints. The smallest hash always stays, so that no text with a word has an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.llm.common import let, saved, table, words

#: Words in a shingle; a shorter text is one shingle.
SHINGLE = 5
#: One hash in so many is kept.
SCALE = 2
_LARGEST = (1 << 63) // SCALE
#: Documents in a range of ids that is put in order by one task, about; quantiles that bound the ranges.
RANGE_ROWS, MOST_EDGES = 5_000, 1_000


def sketch(text: Column) -> Column:
    """The kept hashes of a text, ascending; empty for null and for texts without a word."""

    def kept(found: Column) -> Column:
        last = F.greatest(F.size(found) - SHINGLE, F.lit(0))
        # a missing word past the end of a short text leaves the hash as it is
        hashes = F.transform(F.sequence(F.lit(0), last), lambda k: F.shiftrightunsigned(F.xxhash64(*(F.get(found, k + j) for j in range(SHINGLE))), 1))
        return let(hashes, lambda h: F.array_sort(F.array_distinct(F.concat(F.filter(h, lambda x: x < _LARGEST), F.array(F.array_min(h))))))

    empty = F.array().cast("array<bigint>")
    return let(words(text), lambda found: F.when(F.size(found) == 0, empty).otherwise(kept(found)))


def as_text(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their sketches; 1 for two empty ones."""
    shared, both = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(let(shared, lambda n: n / (both - n)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first is empty.

    Only hashes below the fixed fraction count, which both texts keep alike; null if the first has none.
    """
    common = F.filter(a, lambda x: x < _LARGEST)
    share = let(common, lambda own: F.when(F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own)))
    return F.when(F.size(a) == 0, 1.0).otherwise(share)


def _ranged(ids: DataFrame) -> Column:
    """The number of the range of ids that a doc_id lies in; ranges hold about :data:`RANGE_ROWS` rows each.

    Quantiles of the ids bound up to :data:`MOST_EDGES` ranges; beyond that, each is cut evenly.
    """
    count = ids.count()
    ranges = max(1, -(-count // RANGE_ROWS))
    coarse = min(ranges, MOST_EDGES)
    shares = [k / coarse for k in range(coarse + 1)]
    edges = ids.agg(F.percentile_approx("doc_id", shares, 10 * MOST_EDGES).alias("edges")).first().edges or [0, 0]
    edges = sorted({int(x) for x in edges})
    if len(edges) < 2:
        return F.lit(0).cast("long")
    fine = -(-ranges // coarse)
    known = F.array(*(F.lit(x) for x in edges))
    place = lambda k: k * fine + F.when(
        k > 0, F.least(F.lit(fine - 1), F.floor((F.col("doc_id") - F.get(known, k - 1)) * fine / (F.get(known, k) - F.get(known, k - 1))))
    ).otherwise(0)
    below = F.size(F.filter(known, lambda x: x < F.col("doc_id")))
    return let(F.least(below, F.lit(len(edges) - 1)), place).cast("long")


def with_next(documents: DataFrame, ranged: Column) -> DataFrame:
    """Every row with the text of the next one in descending doc_id; the last gets the first.

    ``documents`` has doc_id and text. Ranges of ids are put in order side by side. The
    first row of each range also visits the range above, to follow its last row.
    """
    tops = documents.select(ranged.alias("range"), "doc_id").groupBy("range").agg(F.max("doc_id").alias("doc_id"))
    above = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    visits = saved(tops.select("doc_id", above.alias("_above")), "range_tops")
    placed = documents.join(visits, "doc_id", "left").withColumn("_range", ranged)
    own = F.struct(F.col("_range").alias("_at"), F.lit(False).alias("_visits"))
    visit = F.struct(F.col("_above").alias("_at"), F.lit(True).alias("_visits"))
    place = F.explode(F.when(F.col("_above").isNull(), F.array(own)).otherwise(F.array(own, visit)))
    placed = placed.select("doc_id", "text", place.alias("_place")).select("doc_id", "text", "_place.*")
    order = Window.partitionBy("_at").orderBy("_visits", F.desc("doc_id"), "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).filter("not _visits").select("doc_id", "text", "next_text")


def fingerprints(documents: DataFrame) -> DataFrame:
    """The fingerprint of every text and of a copy whose second half comes from the next document.

    Of the copy, the last half of the characters, rounded down, is replaced by as many from the
    start of the next document in descending doc_id, or by all of it if it is shorter. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Null texts count as empty; rows without a doc_id have no place in the order and are left
    out; rows that share one follow each other in the order of their texts.
    """
    own = documents.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = _ranged(own.select("doc_id"))
    # sketches are made after the shuffle, which would hardly compress them
    followed = with_next(own, ranged)
    for name in ("text", "next_text"):
        followed = followed.select("*", F.explode(F.array(sketch(F.col(name)))).alias(name.replace("text", "sketch")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    followed = followed.select("*", F.char_length("text").cast("long").alias("n_chars"), F.explode(F.array(edited)).alias("edited"))
    followed = followed.select("*", F.explode(F.array(sketch(F.col("edited")))).alias("edited_sketch"))
    return followed.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprints(table(spark, source_dir, "documents"))
