"""A second run takes the place of the first one's output; unfinished output never shows."""

from __future__ import annotations

import pytest

from vaglio.plans import cleaning, deliveries
from vaglio.sources import versions


@pytest.mark.parametrize("save", [cleaning.clean_tracks, cleaning.track_csv_round_trip])
def test_saved_tracks_are_replaced(spark, small_dir, tiny_dir, tmp_path, save):
    folder, counts = str(tmp_path / "out"), []
    for source in (small_dir, tiny_dir):
        save(spark, source, folder)
        counts.append(cleaning.read_cleaned_tracks(spark, folder).count())
    assert counts == [spark.read.parquet(f"{d}/tracks.parquet").count() for d in (small_dir, tiny_dir)]


def test_saved_artists_and_catalogues_are_replaced(spark, small_dir, tiny_dir, tmp_path):
    artists, merged = str(tmp_path / "artists"), str(tmp_path / "merged")
    for source in (small_dir, tiny_dir):
        saved = cleaning.clean_artists(spark, source, artists).count()
        catalogue = deliveries.merge_deliveries(spark, source, merged).count()
        assert cleaning.read_cleaned_artists(spark, artists).count() == saved
        assert spark.read.parquet(f"{versions.current_version(spark, merged)}/catalogue").count() == catalogue
    assert versions.finished_versions(spark, merged).count() == 2


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    folder = str(tmp_path / "out")
    first, second = versions.new_version(folder), versions.new_version(folder)
    spark.range(1).write.parquet(f"{first}/rows")
    versions.publish(spark, first)
    spark.range(2).write.parquet(f"{second}/rows")
    assert versions.current_version(spark, folder) == first
