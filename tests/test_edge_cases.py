"""Edge cases on small made-up inputs: thresholds, bounds, constants, ties and gaps."""

from __future__ import annotations

import datetime as dt

import pytest

from vaglio.operators import groups, missingness, quality, stats

AS_OF = dt.date(2025, 6, 30)


def test_pairwise_correlation_example(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, 2.0), (2, 2.0, None, 2.0), (3, None, 9.0, 2.0), (4, 4.0, 3.0, 2.0), (5, 5.0, 9.0, 2.0)],
                               "row_id long, x double, y double, k double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert round(got[("x", "y")], 6) == 0.846154
    assert got[("x", "k")] is None and got[("k", "k")] is None and got[("x", "x")] == 1.0


def test_standard_scores_example(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 2.0), (3, None, 2.0)], "row_id long, v double, k double")
    got = {r["row_id"]: (r["z_v"], r["z_k"]) for r in stats.standardize(df, ["v", "k"]).collect()}
    assert got == {1: (-1.0, 0.0), 2: (1.0, 0.0), 3: (None, 0.0)}


def test_constant_columns_stay_undefined_across_partitions(spark):
    names = [f"c{n}" for n in range(1, 201)]
    rows = [(i, float(i)) + tuple(0.37 * n for n in range(1, 201)) for i in range(40)]
    df = spark.createDataFrame(rows, "row_id long, x double, " + ", ".join(f"{c} double" for c in names)).repartition(7)
    pairs = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(df, ["x", *names[:60]]).collect()}
    assert all(pairs[("x", c)] is None for c in names[:60])
    scored = stats.standardize(df, names).collect()
    assert {r[f"z_{c}"] for r in scored for c in names} == {0.0}


def test_dense_rank_example(spark):
    df = spark.createDataFrame([(1, "g", 5), (2, "g", 5), (3, "g", 3), (4, "g", None), (5, None, 9)],
                               "row_id long, g string, v long")
    got = {r["row_id"]: r["rk"] for r in groups.dense_rank_within(df, "g", "v", "rk").collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: None, 5: None}


def test_sparse_thresholds_are_strict_after_rounding(spark):
    def table(width, gaps):
        names = [f"c{k}" for k in range(width)]
        rows = [(g, *([None] * g + ["x"] * (width - g))) for g in gaps]
        return spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{n} string" for n in names))

    assert sorted(r["row_id"] for r in missingness.sparse_rows(table(14, [7, 8]), "row_id", 0.5).collect()) == [8]
    assert sorted(r["row_id"] for r in missingness.sparse_rows(table(45, [13, 14]), "row_id", 0.3).collect()) == [14]


def test_date_rule_bounds(spark):
    days = [dt.date(1919, 12, 31), dt.date(1920, 1, 1), AS_OF, dt.date(2025, 7, 1), None]
    df = spark.createDataFrame(list(enumerate(days)), "row_id long, d date")
    got = {r["row_id"]: r["reason"] for r in quality.violations(df, [quality.DateRange("d", dt.date(1920, 1, 1), AS_OF)], "row_id").collect()}
    assert got == {0: "too_old", 3: "too_young"}


@pytest.mark.parametrize("value,reason", [(0, "too small month"), (1, None), (12, None), (13, "too large month"), (None, None)])
def test_month_rule(spark, value, reason):
    df = spark.createDataFrame([(1, value)], "row_id long, month long")
    got = [r["reason"] for r in quality.violations(df, [quality.NumericRange("month", 1, 12)], "row_id").collect()]
    assert got == ([reason] if reason else [])
