"""Derived features on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vaglio.functions import features as fx

AS_OF = dt.date(2025, 6, 30)


def values(df, column):
    return [r[0] for r in df.select(column).collect()]


def test_swear_ratio_is_missing_on_zero_tokens_and_missing_inputs(spark):
    df = spark.createDataFrame(
        [(1, 2, 1, 10), (2, 0, 0, 0), (3, 3, 0, 0), (4, None, 1, 5), (5, 1, 1, None)],
        "i int, it long, en long, n long",
    ).orderBy("i")
    got = values(df, fx.swear_ratio(F.col("it"), F.col("en"), F.col("n")))
    assert got == [0.3, None, None, None, None]


def test_starting_age_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, dt.date(1990, 1, 1), dt.date(1970, 1, 1)), (2, None, dt.date(1970, 1, 1)), (3, dt.date(1960, 1, 1), dt.date(1970, 1, 1))],
        "i int, start date, birth date",
    ).orderBy("i")
    got = values(df, fx.starting_age(F.col("start"), F.col("birth")))
    assert got[0] == round(7305 / 365.25, 1)
    assert got[1] is None
    assert got[2] == round(-3652 / 365.25, 1)


def test_ages_use_the_as_of_year_and_ignore_the_birthday(spark):
    df = spark.createDataFrame([(1, dt.date(2000, 12, 31), 2030), (2, None, None)], "i int, b date, y long").orderBy("i")
    assert values(df, fx.artist_age(F.col("b"), AS_OF)) == [25, None]
    assert values(df, fx.birth_year(F.col("b"))) == [2000, None]
    assert values(df, fx.song_age(F.col("y"), AS_OF)) == [-5, None]


def test_release_season_sends_everything_else_to_fall(spark):
    months = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 0, None]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(months)], "i int, m long").orderBy("i")
    got = values(df, fx.release_season(F.col("m")))
    assert got == ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer",
                   "Fall", "Fall", "Fall", "Winter", "Fall", "Fall", "Fall"]


def test_collaboration_flag_ignores_unicode_white_space(spark):
    texts = ["A, B", "", "   ", "\t\n", " ", " 　", "\x1c", None, " x "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert values(df, fx.has_collaboration(F.col("t"))) == [1, 0, 0, 0, 0, 0, 0, 0, 1]


def test_labels_and_fallback_mapping(spark):
    df = spark.createDataFrame([(1, "Roma", True), (2, "Nowhere", False), (3, None, None)], "i int, p string, b boolean")
    df = df.orderBy("i")
    assert values(df, fx.category_label(F.col("b"), is_boolean=True)) == ["True", "False", "nan"]
    assert values(df, fx.category_label(F.col("p"))) == ["Roma", "Nowhere", "nan"]
    assert values(df, fx.map_with_fallback(F.col("p"), {"Roma": "RM"})) == ["RM", "Nowhere", None]
    assert values(df, fx.fill_missing(F.col("p"), "?")) == ["Roma", "Nowhere", "?"]
