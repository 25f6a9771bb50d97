"""What an artist had released before each track, for predictions that must not look ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaglio.operators.joins import salted_join
from vaglio.plans.catalogue import cast_tracks_of
from vaglio.plans.music import ROW_ID


def release_history(tracks: DataFrame) -> DataFrame:
    """``row_id, n_earlier, n_last_year, earlier_popularity, days_since_previous`` of every track row.

    Only tracks of the same artist key with an earlier release date count, so tracks of one day
    never see each other. Without a key or date all four are NULL. The running totals are taken
    over an artist's release days, whose number doesn't grow with the number of tracks.
    """
    valid = F.when(F.col("popularity").between(0, 100), F.col("popularity"))
    dated = tracks.select(ROW_ID, "id_artist", F.unix_date("album_release_date").alias("_day"), valid.alias("_popularity"))
    days = dated.where("id_artist IS NOT NULL AND _day IS NOT NULL").groupBy("id_artist", "_day")
    days = days.agg(F.count(F.lit(1)).alias("_n"), F.count("_popularity").alias("_known"), F.sum("_popularity").alias("_total"))
    by_day = Window.partitionBy("id_artist").orderBy("_day")
    before, last_year = by_day.rangeBetween(Window.unboundedPreceding, -1), by_day.rangeBetween(-365, -1)
    history = days.select(
        F.col("id_artist").alias("_artist"),
        F.col("_day").alias("_release"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("n_earlier"),
        F.coalesce(F.sum("_n").over(last_year), F.lit(0)).alias("n_last_year"),
        F.try_divide(F.sum("_total").over(before), F.sum("_known").over(before)).alias("earlier_popularity"),
        (F.col("_day") - F.max("_day").over(before)).alias("days_since_previous"),
    )
    found = salted_join(dated.select(ROW_ID, "id_artist", "_day"), history, [("id_artist", "_artist"), ("_day", "_release")], "left")
    return found.select(ROW_ID, "n_earlier", "n_last_year", "earlier_popularity", "days_since_previous")


def artist_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many tracks each track's artist had released before it, how popular they were, and how long ago the last one was."""
    return release_history(cast_tracks_of(spark, source_dir))
