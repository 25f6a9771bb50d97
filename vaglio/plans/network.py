"""Links between tracks and artists: broken artist keys, and who records with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.operators.similar_text import similar_pairs
from vaglio.plans.catalogue import cleaned_artists, cleaned_tracks
from vaglio.plans.music import ROW_ID
from vaglio.session import cut_lineage

#: Share of an artist's influence that passes on to partners.
DAMPING = 0.85
#: Largest relative change of any influence in the last step; values are then within 0.6 percent.
TOLERANCE = 0.001


def stripped(text: Column) -> Column:
    """The text without Unicode white space at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def broken_links(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """``row_id, id_artist, status, id_author`` of every track whose key equals no artist key.

    A key that matches exactly one artist key once padding and case are
    ignored is ``repairable``; several matches make it ``ambiguous``.
    """
    keys = artists.select("id_author").where("id_author IS NOT NULL")
    loose = lambda name: F.upper(stripped(F.col(name))).alias("_loose")
    known = keys.groupBy(loose("id_author")).agg(F.min("id_author").alias("_low"), F.max("id_author").alias("_high"))
    # keys are not made distinct here: adaptive execution can then split a key with very many tracks
    broken = tracks.select(ROW_ID, "id_artist").join(keys, F.col("id_artist") == F.col("id_author"), "left_anti")
    found = broken.select("*", loose("id_artist")).join(known, "_loose", "left")
    one = F.col("_low") == F.col("_high")
    status = F.when(F.col("id_artist").isNull(), "missing").when(F.col("_low").isNull(), "unknown").when(one, "repairable").otherwise("ambiguous")
    return found.select(ROW_ID, "id_artist", status.alias("status"), F.when(one, F.col("_low")).alias("id_author"))


def artist_link_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracks whose artist key matches no artist, with the right key where only case or padding differs."""
    return broken_links(cleaned_tracks(spark, source_dir), cleaned_artists(spark, source_dir))


def credited_names() -> Column:
    """``names``: the artist and guests of a track, each once, without white space around them."""
    guests = F.split(F.coalesce("featured_artists", F.lit("")), ",")
    names = F.transform(F.concat(guests, F.array(F.coalesce("name_artist", F.lit("")))), stripped)
    return F.array_distinct(F.array_remove(names, "")).alias("names")


def misspelt(tracks: DataFrame) -> DataFrame:
    """``name, likely_name, distance, n_tracks, likely_n_tracks`` of every two credited names that differ by few letters.

    ``likely_name`` is credited on more tracks, or comes first in code-point order if both are
    credited equally often. Names may differ by one letter in five.
    """
    counts = cut_lineage(tracks.select(F.explode(credited_names()).alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("n")))
    pairs = similar_pairs(counts, "text")
    for side in "ab":
        pairs = pairs.join(counts.select(F.col("text").alias(side), F.struct((-F.col("n")).alias("less"), "text", "n").alias(f"_{side}")), side)
    rare, frequent = F.greatest("_a", "_b"), F.least("_a", "_b")
    return pairs.select(rare["text"].alias("name"), frequent["text"].alias("likely_name"), "distance", rare["n"].alias("n_tracks"), frequent["n"].alias("likely_n_tracks"))


def misspelt_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist and guest names that are probably another spelling of a name credited more often."""
    return misspelt(cleaned_tracks(spark, source_dir))


def partners(tracks: DataFrame) -> DataFrame:
    """``artist, n_partners, n_tracks, influence`` of every name credited together with another.

    Influence is what a walk along the links reaches in the long run: it
    follows a link in proportion to its weight, the number of shared tracks,
    and jumps to any artist with probability 0.15. The first guess is each
    artist's share of all link weights, which is already close.
    """
    credits = tracks.select(credited_names()).where("size(names) > 1")
    artists = credits.select(F.explode("names").alias("artist")).groupBy("artist").agg(F.count(F.lit(1)).alias("n_tracks"))
    one = credits.select("names", F.explode("names").alias("artist")).select("artist", F.explode("names").alias("partner"))
    links = cut_lineage(one.where("artist <> partner").groupBy("artist", "partner").agg(F.count(F.lit(1)).alias("weight")))
    totals = links.groupBy("artist").agg(F.count(F.lit(1)).alias("n_partners"), F.sum("weight").alias("total"))
    nodes = cut_lineage(totals.join(artists, "artist"))
    size, weight = nodes.agg(F.count(F.lit(1)), F.sum("total")).first()
    ranks = nodes.select("artist", "total", (F.col("total") / F.lit(weight or 1)).alias("influence"))
    while size:
        for _ in range(4):  # steps between two saved states
            sent = ranks.select(F.col("artist").alias("partner"), (F.col("influence") / F.col("total")).alias("_share"))
            gained = links.join(sent, "partner").groupBy("artist").agg(F.sum(F.col("_share") * F.col("weight")).alias("_gained"))
            previous, ranks = ranks, nodes.select("artist", "total").join(gained, "artist").select(
                "artist", "total", (F.lit((1 - DAMPING) / size) + DAMPING * F.col("_gained")).alias("influence")
            )
        last = previous.select("artist", F.col("influence").alias("_before"))
        ranks = cut_lineage(ranks.join(last, "artist"))
        change = ranks.agg(F.max(F.abs(F.col("influence") / F.col("_before") - 1))).first()[0]
        ranks = ranks.drop("_before")
        if change < TOLERANCE:
            break
    return nodes.join(ranks.drop("total"), "artist").select("artist", "n_partners", "n_tracks", "influence")


def collaboration_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partners, shared tracks and influence of every artist name in the catalogue's credits."""
    return partners(cleaned_tracks(spark, source_dir))
