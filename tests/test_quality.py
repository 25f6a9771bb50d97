"""Rules, violations and the quality report on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaglio.operators import quality
from vaglio.operators.quality import CustomRule, DateRange, InSet, NumericRange

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture()
def people(spark):
    rows = [
        (1, "M", 5.0, dt.date(1980, 1, 1), dt.date(2000, 1, 1), True),
        (2, "F", -200.0, dt.date(1900, 1, 1), dt.date(1950, 1, 1), False),
        (3, None, 200.0, dt.date(2030, 1, 1), None, None),
        (4, "m", float("nan"), None, dt.date(1970, 1, 1), True),
        (5, "M ", None, dt.date(1990, 1, 1), dt.date(1985, 1, 1), False),
        (5, "M ", None, dt.date(1990, 1, 1), dt.date(1985, 1, 1), False),
    ]
    schema = "row_id long, gender string, lon double, birth date, start date, flag boolean"
    return spark.createDataFrame(rows, schema)


def found(df):
    return sorted((r["row_id"], r["column_name"], r["reason"]) for r in df.collect())


def test_set_rule_fails_missing_values(spark, people):
    got = found(quality.violations(people, [InSet("gender", ("M", "F"))], "row_id"))
    assert got == [
        (3, "gender", "value 'nan' not in allowed set"),
        (4, "gender", "value 'm' not in allowed set"),
        (5, "gender", "value 'M ' not in allowed set"),
        (5, "gender", "value 'M ' not in allowed set"),
    ]


def test_set_rule_on_an_unknown_column_raises(spark, people):
    with pytest.raises(ValueError):
        InSet("Gender", ("M",)).sql(people)


def test_range_rule_lets_missing_and_nan_and_bounds_pass(spark, people):
    got = found(quality.violations(people, [NumericRange("lon", -180, 180)], "row_id"))
    assert got == [(2, "lon", "too small lon"), (3, "lon", "too large lon")]
    edges = spark.createDataFrame([(1, -180.0), (2, 180.0)], "row_id long, lon double")
    assert found(quality.violations(edges, [NumericRange("lon", -180, 180)], "row_id")) == []


def test_date_rule_uses_the_as_of_date(spark, people):
    rule = DateRange("birth", dt.date(1920, 1, 1), AS_OF)
    assert found(quality.violations(people, [rule], "row_id")) == [(2, "birth", "too_old"), (3, "birth", "too_young")]


def test_flag_values_print_as_python_would(spark, people):
    got = found(quality.violations(people, [InSet("flag", (True,))], "row_id"))
    assert [g[2] for g in got] == [
        "value 'False' not in allowed set", "value 'nan' not in allowed set",
        "value 'False' not in allowed set", "value 'False' not in allowed set",
    ]


def test_custom_rule_compares_columns_of_a_row(spark, people):
    rule = CustomRule("start", lambda df: F.when(F.col("start") < F.col("birth"), F.lit("starts before birth")))
    assert found(quality.violations(people, [rule], "row_id")) == [
        (5, "start", "starts before birth"), (5, "start", "starts before birth")
    ]


def test_many_rules_in_one_pass_and_the_counts(spark, people):
    rules = [InSet("gender", ("M", "F")), NumericRange("lon", -180, 180), DateRange("birth", dt.date(1920, 1, 1), AS_OF)]
    found_ = quality.violations(people, rules, "row_id")
    plan = found_._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") == 1
    counts = {r["column_name"]: (r["n_violations"], r["n_too_small"], r["n_too_large"])
              for r in quality.violation_counts(found_).collect()}
    assert counts == {"gender": (4, 0, 0), "lon": (2, 1, 1), "birth": (2, 0, 0)}
    assert sorted(r[0] for r in quality.invalid_columns(found_).collect()) == ["birth", "gender", "lon"]


def test_applicable_rules_leave_absent_columns_out_and_coverage_lists_them(spark, people):
    rules = [InSet("gender", ("M", "F")), NumericRange("lonn", 0, 1)]
    assert {r["column_name"] for r in quality.violations(people, quality.applicable(people, rules), "row_id").collect()} == {"gender"}
    coverage = {(r["column_name"], r["status"], r["position"])
                for r in quality.rule_coverage(spark, people.columns, rules, exclude=["row_id"]).collect()}
    assert coverage == {("lon", "not_validated", 1), ("birth", "not_validated", 2), ("start", "not_validated", 3),
                        ("flag", "not_validated", 4), ("lonn", "unmatched", 0)}


def test_report_bundles_missing_duplicates_and_violations(spark, people):
    report = quality.quality_report(people, [InSet("gender", ("M", "F")), NumericRange("lonn", 0, 1)], "row_id")
    summary = {(r["section"], r["item"]): r["n"] for r in report.summary().collect()}
    assert summary[("missing_values", "gender")] == 1
    assert summary[("missing_values", "lon")] == 3
    assert summary[("duplicate_rows", "all")] == 1
    assert summary[("invalid", "gender")] == 4
    assert summary[("not_validated", "lon")] == 0
    assert ("invalid", "lonn") not in summary
    assert report["not_validated"] == ["lon", "birth", "start", "flag"]
    assert report["something_else"] is None


def test_no_rules_validate_nothing(spark, people):
    report = quality.quality_report(people, None, "row_id")
    assert report.invalid.count() == 0
    assert report.not_validated == ["gender", "lon", "birth", "start", "flag"]
