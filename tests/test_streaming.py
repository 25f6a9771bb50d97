"""Cleaning deliveries as they land gives the same rows as cleaning the whole table at once."""

from __future__ import annotations

from collections import Counter

from vaglio.plans.catalogue import cleaned_artists, cleaned_tracks
from vaglio.sources.tables import read_table
from vaglio.streaming import clean_deliveries


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_deliveries_are_cleaned_once_each_and_resume(spark, tiny_dir, tmp_path):
    landing, output, checkpoint = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    tracks = read_table(spark, tiny_dir, "tracks")
    # Two deliveries made for the test: the table split into earlier and later records.
    middle = tracks.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_id) AS m").first()["m"]
    tracks.where(f"row_id <= {middle}").write.parquet(f"{landing}/delivery=1")
    clean_deliveries(spark, landing, "tracks", output, checkpoint).awaitTermination()
    first = spark.read.parquet(output).count()
    assert first == tracks.where(f"row_id <= {middle}").count()

    tracks.where(f"row_id > {middle}").write.parquet(f"{landing}/delivery=2")
    clean_deliveries(spark, landing, "tracks", output, checkpoint).awaitTermination()
    clean_deliveries(spark, landing, "tracks", output, checkpoint).awaitTermination()
    streamed = spark.read.parquet(output).select(*cleaned_tracks(spark, tiny_dir).columns)
    assert rows(streamed) == rows(cleaned_tracks(spark, tiny_dir))


def test_artist_deliveries(spark, tiny_dir, tmp_path):
    landing, output = str(tmp_path / "landing"), str(tmp_path / "out")
    read_table(spark, tiny_dir, "artists").write.parquet(f"{landing}/delivery=1")
    clean_deliveries(spark, landing, "artists", output, str(tmp_path / "ckpt")).awaitTermination()
    streamed = spark.read.parquet(output).select(*cleaned_artists(spark, tiny_dir).columns)
    assert rows(streamed) == rows(cleaned_artists(spark, tiny_dir))
