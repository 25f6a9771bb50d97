"""The words that mark an artist's lyrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.plans.catalogue import cast_tracks_of
from vaglio.plans.music import ROW_ID
from vaglio.plans.reports import save_and_reload
from vaglio.session import run_dir

#: Words listed for each artist.
WORDS_PER_ARTIST = 10

# Tasks that the words of one artist are spread over.
WORD_PARTS = 8


def newest_records(tracks: DataFrame) -> DataFrame:
    """One record of each track id, the one with the largest ``row_id``.

    The replaced records are saved as a list of their row ids. It is short where few records were
    replaced, so that Spark can bring it to the tracks instead of moving every track's lyrics.
    """
    newest = tracks.groupBy("id").agg(F.max(ROW_ID).alias(ROW_ID)).select(ROW_ID)
    replaced = tracks.select(ROW_ID).where(F.col(ROW_ID).isNotNull()).join(newest, ROW_ID, "left_anti")
    replaced = save_and_reload(replaced, run_dir(tracks.sparkSession, "signature-words"), "replaced")
    return tracks.where(F.col(ROW_ID).isNotNull()).join(replaced, ROW_ID, "left_anti")


def words_by_artist(tracks: DataFrame) -> DataFrame:
    """``id_artist, word, n_tracks``: how many of the artist's tracks use each word in their ``lyrics``.

    A track's different words travel to their artist as a few texts, not as a row for each word. Each
    text holds the words of one part of the vocabulary, so that an artist with very many tracks is
    counted by several tasks. There are as many tasks as ``spark.sql.shuffle.partitions`` says: counting
    takes far more memory than the texts, so tasks merged by the size of the texts would spill.
    """
    tasks = int(tracks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("lyrics", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    own = tracks.where("id_artist IS NOT NULL AND lyrics IS NOT NULL").select("id_artist", words.alias("words"))
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(WORD_PARTS - 1)),
        lambda part: F.array_join(F.filter("words", lambda word: F.pmod(F.hash(word), F.lit(WORD_PARTS)) == part), " "),
    )
    texts = own.select("id_artist", F.posexplode(parts).alias("part", "text")).where("text <> ''").repartition(tasks, "id_artist", "part")
    used = texts.select("id_artist", "part", F.explode(F.split("text", " ")).alias("word"))
    return used.groupBy("id_artist", "part", "word").agg(F.count(F.lit(1)).alias("n_tracks")).drop("part")


def marking_words(tracks: DataFrame, count: int = WORDS_PER_ARTIST) -> DataFrame:
    """``id_artist, position, word, n_tracks, score``: the ``count`` words that mark each artist's lyrics most.

    A word is a run of letters and combining marks in lower case. Its score is the number of the
    artist's tracks that use it times the logarithm of the share of artists who do, turned over;
    a word that every artist uses marks nobody. Tracks without an artist key or lyrics don't count.
    """
    folder = run_dir(tracks.sparkSession, "signature-words")
    used = save_and_reload(words_by_artist(tracks), folder, "words")
    artists = used.select("id_artist").distinct().count()
    users = used.groupBy("word").agg(F.count(F.lit(1)).alias("_users")).where(F.col("_users") < artists)
    users = save_and_reload(users, folder, "users")
    score = F.round(F.col("n_tracks") * F.log(F.lit(float(artists)) / F.col("_users")), 6)
    scored = used.join(users, "word").withColumn("score", score).where("score > 0")
    best = Window.partitionBy("id_artist").orderBy(F.desc("score"), "word")
    found = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= count)
    return found.select("id_artist", "position", "word", "n_tracks", "score")


def signature_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten words that each artist uses in many tracks and few other artists use at all."""
    return marking_words(newest_records(cast_tracks_of(spark, source_dir).select(ROW_ID, "id", "id_artist", "lyrics")))
