"""Inputs that must be taken exactly: long lists, tiny fractions, token text, missing keys. All rows are made up."""

import pytest
from pyspark.errors import PySparkException

from vaglio.functions import casts
from vaglio.operators import quality
from vaglio.plans import features, profiling


def parsed(spark, value):
    return spark.createDataFrame([(value,)], "c string").select(casts.parse_list("c")).first()[0]


def test_long_lists_and_control_characters_parse(spark):
    assert len(parsed(spark, "[" + ", ".join(["'word'"] * 20_000) + "]")) == 20_000
    assert parsed(spark, "['a\tb', \"c\",]") == ["a\tb", "c"]
    assert parsed(spark, "['a', 'b") == [] and parsed(spark, "['a' 'b']") == []


@pytest.mark.parametrize("text", ["1e-20", "1.0000000000000000001", "2.5"])
def test_any_fraction_stops_an_integer_cast(spark, text):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(text,)], "c string").select(casts.to_long("c")).collect()


def test_whole_numbers_in_any_notation_pass(spark):
    rows = spark.createDataFrame([("2019.0",), ("1e3",), ("0e-5",), ("10e-1",), ("x",)], "c string")
    assert [r[0] for r in rows.select(casts.to_long("c")).collect()] == [2019, 1000, 0, 1, None]


def test_duplicates_compare_token_text_exactly(spark, tmp_path):
    rows = [(1, "a", "NA"), (2, "a", None), (3, "a", "NA"), (4, "a", "")]
    spark.createDataFrame(rows, "row_id long, id string, language string").write.parquet(f"{tmp_path}/tracks.parquet")
    assert [tuple(r) for r in profiling.duplicate_tracks(spark, str(tmp_path)).collect()] == [(3, 1)]


def test_a_rule_for_an_absent_column_is_an_error(spark):
    with pytest.raises(ValueError, match="gone"):
        quality.violations(spark.range(1), [quality.InSet("gone", ("a",))], "id")


def test_a_track_without_a_key_matches_no_artist(spark):
    tracks = spark.createDataFrame([(1, None, 2000)], "row_id long, id_artist string, year long")
    artists = spark.createDataFrame([(None, None), (None, None)], "id_author string, birth_date date")
    assert features.with_artist_age_at_release(tracks, artists, null_safe=False).count() == 1
    assert features.with_artist_age_at_release(tracks, artists).count() == 2
