"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target of words. All its documents are wanted the same number of times, a
whole number plus a fraction. The fractions are settled in pairs: words move from one document
to the other at random, without changing their sum, until one of the two is taken or left as a
whole. Blocks of bounded size do this side by side; each passes its one unsettled document on
to the next level of a reduction tree, until a source has a single one left. That last one is
taken in part, so every source meets its target to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.llm.common import saved, table, words

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken at most this many times.
MOST_COPIES = 3
#: Documents that one block settles, about; the fan-in of the reduction tree.
BLOCK = 128


def with_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the number of words of each whole text, 0 for null."""
    return documents.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: what each source shall give of all words.

    Sources in code-point order, null last, take the weights in turn. A target stops at
    :data:`MOST_COPIES` times its source's size, and the others share the excess by weight until
    none is above. So some level of words per weight holds for all that are not stopped; with
    the sources in the order at which they stop, running sums give that level.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    limits = sources.withColumn("weight", weight.cast("double")).withColumn("limit", (MOST_COPIES * F.col("source_size")).cast("double"))
    limits = limits.withColumn("stop", F.col("limit") / F.col("weight"))
    before = Window.orderBy("stop", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    stopped = F.sum("limit").over(before) - F.col("limit")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(before) + F.col("weight")
    level = (F.sum("source_size").over(everything) - stopped) / open_weight
    levels = limits.withColumn("level", level)
    # the first source that does not stop below the level of itself and those after it sets the level of all;
    # of sources that stop together, that is the one with the highest level
    final = F.min(F.when(F.col("stop") >= F.col("level"), F.struct("stop", -F.col("level")))).over(everything)["col2"]
    target = F.least("limit", F.coalesce(-final * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _settle(members: Column, seed: int) -> Column:
    """Settle all but one document of a block.

    ``members`` are structs of key, size and share (the fraction still open). The result has the
    settled documents and the open one. Two documents with a and b open words out of sizes A and
    B keep a + b: either one gets all that fits (b' = min(B, a + b)) or as little as possible
    (b' = max(0, a + b - A)), with odds that keep every document's expected share.
    """
    kind = "struct<key:bigint,size:bigint,share:double>"
    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.get(members, 0).alias("open"))

    def step(state: Column, other: Column) -> Column:
        this = state["open"]
        own, more = this["size"] * this["share"], other["size"] * other["share"]
        high, low = F.least(other["size"].cast("double"), own + more), F.greatest(F.lit(0.0), own + more - this["size"])
        draw = F.pmod(F.xxhash64(F.lit(seed), this["key"], other["key"]), F.lit(1 << 40)) / float(1 << 40)
        got = F.when(draw * (high - low) < more - low, high).otherwise(low)
        rest = own + more - got
        entry = lambda x, share: F.struct(x["key"].alias("key"), x["size"].alias("size"), share.alias("share"))
        clean = lambda x: F.when(x < 1e-9, 0.0).when(x > 1 - 1e-9, 1.0).otherwise(x)
        new, old = entry(other, clean(got / other["size"])), entry(this, clean(rest / this["size"]))
        settled = (old["share"] == 0) | (old["share"] == 1)
        return F.struct(
            F.concat(state["done"], F.array(F.when(settled, old).otherwise(new))).alias("done"),
            F.when(settled, new).otherwise(old).alias("open"),
        )

    return F.aggregate(F.slice(members, 2, F.greatest(F.size(members) - 1, F.lit(0))), start, step)


def mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``sized``.

    ``taken`` counts the words the mix takes of the row, repeats included: a whole number of
    times its size, but for one row of each source. The draw depends on the seed and the ids
    alone, so reruns agree. Rows without words give none; repeated rows are separate documents.
    """
    row_key = F.xxhash64(F.lit(seed), "doc_id", "source")
    sized = saved(sized.withColumn("_key", row_key), "document_sizes")
    targets = saved(source_targets(sized, weights), "source_targets").withColumnRenamed("source", "_source")
    wanted = F.coalesce(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")), F.lit(0.0))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("_wanted", wanted)
    copies = F.floor(F.col("_wanted") + 1e-12)
    rows = rows.withColumn("_copies", copies).withColumn("_share", F.greatest(F.col("_wanted") - copies, F.lit(0.0)))

    count = sized.count()
    member = F.struct(F.col("_key").alias("key"), "size", F.col("_share").alias("share"))
    open_rows = rows.filter("size > 0 and _share > 0").select("source", member.alias("member"))
    blocks, settled, level = max(1, -(-count // BLOCK)), [], 0
    while True:
        block = F.pmod(F.xxhash64(F.lit(seed + level), F.col("member.key")), F.lit(blocks))
        grouped = open_rows.groupBy("source", block.alias("block")).agg(F.array_sort(F.collect_list("member")).alias("members"))
        result = saved(grouped.select("source", _settle(F.col("members"), seed + level).alias("result")), "mix_level")
        settled.append(result.select(F.explode("result.done").alias("member")))
        open_rows = result.select("source", F.col("result.open").alias("member"))
        if blocks == 1:
            break
        blocks, level = -(-blocks // BLOCK), level + 1
    done = open_rows.select("member")
    for part in settled:
        done = done.unionByName(part)
    # repeated rows have one key and may be settled differently; each gets the mean, and none exceeds its size
    shares = done.groupBy(F.col("member.key").alias("_key")).agg(F.avg("member.share").alias("_part"))
    taken = F.col("_copies") * F.col("size") + F.round(F.coalesce("_part", F.lit(0.0)) * F.col("size"))
    return rows.join(shares, "_key", "left").select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return mix(with_sizes(table(spark, source_dir, "documents"))).select("doc_id", "size", "source_size", "target", "taken")
