"""Tolerant casts from delivered text, on small hand-made rows with odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from vaglio.functions import casts
from vaglio.sources.tables import NA_TOKENS, null_na_tokens


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {name} string")


def cast_values(spark, values, column):
    df = one_column(spark, values)
    return [r["out"] for r in df.select("i", column.alias("out")).orderBy("i").collect()]


def test_na_tokens_become_null_only_on_exact_match(spark):
    values = ["NA", "nan", "", "None", "NULL", "<NA>", "N/A", " NA", "na", "NAN", "x"]
    df = null_na_tokens(one_column(spark, values))
    got = [r["v"] for r in df.orderBy("i").collect()]
    assert got == [None] * 7 + [" NA", "na", "NAN", "x"]
    assert "NA" in NA_TOKENS and "nan" in NA_TOKENS


def test_dates_need_an_exact_iso_day(spark):
    values = ["2019-05-01", "2019", "2019-05", "0000-00-00", "2019-02-30", " 2019-05-01", "01/05/2019", None,
              "https://example.org/x"]
    got = cast_values(spark, values, casts.to_date("v"))
    assert got == [dt.date(2019, 5, 1)] + [None] * 8


def test_dates_with_extra_formats_are_tried_in_order(spark):
    got = cast_values(spark, ["2019-05-01", "01/05/2019", "junk"], casts.to_date("v", ("yyyy-MM-dd", "dd/MM/yyyy")))
    assert got == [dt.date(2019, 5, 1), dt.date(2019, 5, 1), None]


def test_integers_accept_whole_decimals_and_make_junk_missing(spark):
    values = ["7", "2019.0", "-1", "1e3", "19xx", "x", None, "99999999999999999999", "+5", "9007199254740993"]
    got = cast_values(spark, values, casts.to_long("v"))
    assert got == [7, 2019, -1, 1000, None, None, None, None, 5, 9007199254740993]


def test_integer_with_a_real_fraction_stops_the_job(spark):
    with pytest.raises(PySparkException):
        cast_values(spark, ["57.5"], casts.to_long("v"))
    assert cast_values(spark, ["57.5", "3"], casts.to_long("v", fail_on_fraction=False)) == [None, 3]


def test_doubles_make_junk_and_nan_missing(spark):
    values = ["1.5", "-0.25", ".5", "3", "1e-3", "nan", "NaN", "inf", "Infinity", "1,5", "abc", None]
    got = cast_values(spark, values, casts.to_double("v"))
    assert got == [1.5, -0.25, 0.5, 3.0, 0.001] + [None] * 7


def test_booleans_keep_missing_and_reject_other_tokens(spark):
    got = cast_values(spark, ["True", "False", "true", "false", "1", "0", None], casts.to_boolean("v"))
    assert got == [True, False, True, False, True, False, None]
    with pytest.raises(PySparkException):
        cast_values(spark, ["yes"], casts.to_boolean("v"))
    assert cast_values(spark, ["yes", "True"], casts.to_boolean("v", fail_on_other=False)) == [None, True]


def test_list_literals_in_either_quote_style(spark):
    values = [
        "['a', 'b']",
        '["a", "b"]',
        "[]",
        "  [ 'x' ,'y',  ]",
        "['it''s']",
        "['don\\'t']",
        "[1, 2]",
        "['a', ['b']]",
        "['a'",
        "a, b",
        None,
        "['a', 'a']",
    ]
    got = cast_values(spark, values, casts.parse_list("v"))
    assert got[0] == ["a", "b"]
    assert got[1] == ["a", "b"]
    assert got[2] == []
    assert got[3] == ["x", "y"]
    assert got[5] == ["don't"]
    assert got[6:11] == [[], [], [], [], []]
    assert got[11] == ["a", "a"]
    assert all(isinstance(v, list) for v in got)


def test_category_keeps_values_and_tags_the_schema(spark):
    df = one_column(spark, ["it", "IT ", None]).select("i", casts.to_category("v"))
    assert [r["v"] for r in df.orderBy("i").collect()] == ["it", "IT ", None]
    assert df.schema["v"].metadata.get(casts.CATEGORICAL_KEY) is True


def test_text_keeps_missing(spark):
    assert cast_values(spark, ["a", None, " b "], casts.to_text("v")) == ["a", None, " b "]


def test_casts_are_plain_expressions(spark):
    df = one_column(spark, ["1"]).select(casts.to_long("v"), casts.to_double("v"), casts.parse_list("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_doubles_that_overflow_are_missing(spark):
    assert cast_values(spark, ["1e308", "1E310", "-1e400", "1e-400"], casts.to_double("v")) == [1e308, None, None, 0.0]


def test_integers_with_an_exponent_are_whole_or_not_to_the_last_digit(spark):
    whole = {"1e3": 1000, "1.50e1": 15, "100e-2": 1, "+2.5E+1": 25, "0.0e-5": 0, "10.0e-1": 1, "9007199254740993e0": 9007199254740993}
    broken = ["1.0000000000000000001e0", "1.55e1", "1e-30", "10e-2", "1000000000000000000001e-20", "2.5e0"]
    frame = spark.createDataFrame([(t,) for t in [*whole, *broken]], "t string")
    found = {r.t: r.n for r in frame.selectExpr("t", f"{casts.long_sql('t', fail_on_fraction=False)} AS n").collect()}
    assert found == whole | dict.fromkeys(broken)
