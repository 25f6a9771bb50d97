"""Catalogue jobs without a reference statement, checked against the jobs they are composed of,
against brute force, or against their stated output."""

from __future__ import annotations

from collections import Counter

import pytest

from vaglio.plans import analysis, cleaning, features, profiling, quality
from vaglio.plans.catalogue import cleaned_artists, cleaned_tracks
from vaglio.sources.tables import read_table
from vaglio.sources.versions import current_version

TRACK_FEATURE_JOBS = {
    "swear_ratio": features.swear_ratio,
    "aggressiveness": features.aggressiveness,
    "relative_popularity": features.relative_popularity,
    "artist_age_at_release": features.artist_age_at_release,
    "release_season": features.release_season,
    "has_collaboration": features.has_collaboration,
    "song_age": features.song_age,
}


def multiset(df, columns):
    return Counter(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def featured(spark, small_dir):
    return features.track_features(spark, small_dir).cache()


def test_track_features_equal_the_feature_jobs(spark, small_dir, featured):
    for name, job in TRACK_FEATURE_JOBS.items():
        standalone = job(spark, small_dir)
        if name == "artist_age_at_release":
            assert multiset(featured, ["row_id", name]) == multiset(standalone, ["row_id", name]), name
        else:
            want = {r["row_id"]: r[name] for r in standalone.collect()}
            for r in featured.select("row_id", name).collect():
                assert r[name] == pytest.approx(want[r["row_id"]], abs=1e-9) if isinstance(r[name], float) else r[name] == want[r["row_id"]], name


def test_track_features_keep_the_cleaned_columns_and_multiply_by_artist_matches(spark, small_dir, featured):
    tracks = cleaned_tracks(spark, small_dir)
    assert featured.columns == tracks.columns + list(features.TRACK_FEATURES)
    artists = Counter(r["id_author"] for r in cleaned_artists(spark, small_dir).select("id_author").collect())
    expected = sum(max(1, artists.get(r["id_artist"], 0)) for r in tracks.select("id_artist").collect())
    assert featured.count() == expected
    assert featured.select("row_id").distinct().count() == tracks.count()


def test_artist_features_equal_the_feature_jobs(spark, small_dir):
    out = features.artist_features(spark, small_dir)
    artists = cleaned_artists(spark, small_dir)
    assert out.columns == artists.columns + ["starting_age", "artist_age", "birth_year", "artist_collab_rate"]
    assert out.count() == artists.count()
    got = {r["row_id"]: r for r in out.collect()}
    for name, job in [("starting_age", features.starting_age), ("artist_age", features.artist_age), ("birth_year", features.birth_year)]:
        for r in job(spark, small_dir).collect():
            assert got[r["row_id"]][name] == r[name], name
    for r in features.artist_collab_rate(spark, small_dir).collect():
        assert got[r["row_id"]]["artist_collab_rate"] == pytest.approx(r["artist_collab_rate"])


def test_added_features_profile_the_new_columns(spark, small_dir, featured):
    got = {r["column_name"]: (r["data_type"], r["non_null"]) for r in features.added_track_features(spark, small_dir).collect()}
    assert list(got) == list(features.TRACK_FEATURES)
    for name in features.TRACK_FEATURES:
        assert got[name][1] == featured.where(f"`{name}` IS NOT NULL").count()
    assert got["release_season"][0] == "string" and got["has_collaboration"][0] == "int"


def test_drop_columns_job(spark, small_dir):
    out = profiling.drop_unused_track_columns(spark, small_dir)
    assert "id" not in out.columns and "n_sentences" in out.columns and len(out.columns) == 39
    assert out.count() == read_table(spark, small_dir, "tracks").count()


def test_select_numeric_job(spark, small_dir):
    rows = profiling.numeric_track_columns(spark, small_dir).orderBy("position").collect()
    assert len(rows) == 24
    assert [r["position"] for r in rows] == list(range(1, 25))
    assert rows[0]["column_name"] == "year" and rows[0]["data_type"] == "bigint"
    assert {r["data_type"] for r in rows} == {"bigint", "double", "boolean"}


def test_rule_coverage_job(spark, small_dir):
    rows = [(r["column_name"], r["status"], r["position"]) for r in quality.track_rule_coverage(spark, small_dir).collect()]
    unvalidated = [c for c, s, _ in sorted(rows, key=lambda x: x[2]) if s == "not_validated"]
    assert unvalidated == ["id", "id_artist", "name_artist", "full_title", "title", "featured_artists", "primary_artist",
                           "album", "album_name", "id_album", "album_image", "modified_popularity", "lyrics",
                           "swear_IT_words", "swear_EN_words", "rolloff"]
    assert [(c, p) for c, s, p in rows if s == "unmatched"] == [("rollof", 0)]


def test_sample_rows_job(spark, small_dir):
    first = profiling.track_sample(spark, small_dir).collect()
    second = profiling.track_sample(spark, small_dir).collect()
    assert len(first) == 5 and len({r["row_id"] for r in first}) == 5
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    raw = {r["row_id"]: tuple(r) for r in read_table(spark, small_dir, "tracks").select("row_id", "id", "title", "name_artist").collect()}
    assert all(raw[r["row_id"]] == tuple(r) for r in first)


def test_approximate_distinct_counts_job(spark, small_dir):
    exact = {r["column_name"]: r["n_distinct"] for r in profiling.track_distinct_counts(spark, small_dir).collect()}
    approx = {r["column_name"]: r["n_distinct"] for r in profiling.track_approx_distinct_counts(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        if n < 100:
            assert approx[name] == n, name
        else:
            assert abs(approx[name] - n) <= 0.05 * n, name


def test_cleaning_job_writes_its_reports(spark, tiny_dir, tmp_path):
    folder = str(tmp_path / "clean")
    cleaned = cleaning.clean_tracks(spark, tiny_dir, folder)
    version = current_version(spark, folder)
    assert cleaned.count() == read_table(spark, tiny_dir, "tracks").count()
    for report in ["cast_tracks", "quality_summary", "rule_coverage", "sparse_rows", "sparse_track_count", "correlated_pairs"]:
        assert spark.read.parquet(f"{version}/{report}").schema.fields, report
    back = cleaning.read_cleaned_tracks(spark, folder)
    assert back.count() == cleaned.count()


def test_sparse_artist_impact_job(spark, small_dir, tmp_path):
    tracks = analysis.sparse_artist_impact(spark, small_dir, str(tmp_path / "impact"))
    counts = spark.read.parquet(str(tmp_path / "impact" / "counts")).first()
    assert counts["n_tracks"] == tracks.count()
