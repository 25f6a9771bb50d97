"""Differential tests: the Spark casts and checks against plain Python versions, on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaglio.functions import casts
from vaglio.functions import features as fx

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

number_like = st.text(alphabet="0123456789+-.eE x,", min_size=0, max_size=8)
date_like = st.builds(
    lambda y, m, d, sep, pad: f"{pad}{y:04d}{sep}{m:02d}{sep}{d:02d}",
    st.integers(0, 2999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "-", "/", ""]),
    st.sampled_from(["", "", " "]),
)
spaced = st.text(alphabet=" \t\n\r\x0b\x0c\xa0 　\x1c\x1dab,", min_size=0, max_size=6)


def run(spark, values, column):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    return [r["out"] for r in df.select("i", column.alias("out")).orderBy("i").collect()]


NUMBER = re.compile(casts.NUMBER_PATTERN)


def python_double(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def python_long(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    whole = int(value)
    return whole if -(2**63) <= whole < 2**63 else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.none(), number_like), min_size=1, max_size=40))
def test_double_cast_matches_python(spark, values):
    got = run(spark, values, casts.to_double("v"))
    for text, value in zip(values, got):
        want = python_double(text)
        assert (value is None and want is None) or value == want, (text, value, want)


@SETTINGS
@given(st.lists(st.one_of(st.none(), number_like), min_size=1, max_size=40))
def test_integer_cast_matches_python(spark, values):
    got = run(spark, values, casts.to_long("v", fail_on_fraction=False))
    for text, value in zip(values, got):
        want = python_long(text)
        assert value == want, (text, value, want)


@SETTINGS
@given(st.lists(st.one_of(st.none(), date_like), min_size=1, max_size=40))
def test_date_cast_matches_python(spark, values):
    got = run(spark, values, casts.to_date("v"))
    for text, value in zip(values, got):
        want = python_date(text)
        assert value == want, (text, value, want)


@SETTINGS
@given(st.lists(st.one_of(st.none(), spaced), min_size=1, max_size=40))
def test_collaboration_flag_matches_python_strip(spark, values):
    got = run(spark, values, fx.has_collaboration(F.col("v")))
    for text, value in zip(values, got):
        assert value == (1 if text and text.strip() else 0), (repr(text), value)
