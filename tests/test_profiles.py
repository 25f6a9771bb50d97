"""Profiles, duplicates, missingness, top values, heads and samples on hand-made rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vaglio.operators import duplicates, missingness, profile
from vaglio.operators.columns import drop_columns, drop_columns_if_exists, null_mask, select_numeric


@pytest.fixture()
def rows(spark):
    data = [
        (10, "a", None, 1.0, True),
        (3, "a", None, 1.0, True),
        (7, "b", "x", None, None),
        (1, "a", None, 1.0, True),
        (5, None, None, None, None),
        (6, "b", "x", None, None),
        (8, "c", "y", 2.0, False),
    ]
    return spark.createDataFrame(data, "row_id long, k string, s string, d double, b boolean")


def test_duplicates_keep_the_first_and_treat_missing_as_equal(spark, rows):
    got = sorted(tuple(r) for r in duplicates.duplicate_rows(rows, "row_id").collect())
    assert got == [(3, 1), (7, 6), (10, 1)]
    assert duplicates.duplicate_count(rows, "row_id").first()["n_duplicates"] == 3


def test_duplicates_ignoring_columns(spark, rows):
    got = sorted(tuple(r) for r in duplicates.duplicate_rows(rows, "row_id", ["s", "d", "b"]).collect())
    assert got == [(3, 1), (7, 6), (10, 1)]
    got = sorted(tuple(r) for r in duplicates.duplicate_rows(rows, "row_id", ["k", "s", "d", "b"]).collect())
    assert [g[0] for g in got] == [3, 5, 6, 7, 8, 10]


def test_duplicates_match_a_brute_force_on_a_hot_group(spark):
    data = [(i, "same" if i % 3 else f"v{i % 7}", None) for i in range(300)]
    df = spark.createDataFrame(data, "row_id long, a string, b string").repartition(7)
    got = sorted(tuple(r) for r in duplicates.duplicate_rows(df, "row_id").collect())
    first = {}
    want = []
    for rid, a, b in sorted(data):
        key = (a, b)
        if key in first:
            want.append((rid, first[key]))
        else:
            first[key] = rid
    assert got == sorted(want)


def test_row_missingness_and_sparse_rows(spark, rows):
    got = {r["row_id"]: (r["missing_count"], r["missing_pct"]) for r in missingness.row_missingness(rows, "row_id").collect()}
    assert got == {10: (1, 0.25), 3: (1, 0.25), 1: (1, 0.25), 7: (2, 0.5), 6: (2, 0.5), 5: (4, 1.0)}
    sparse = sorted(r["row_id"] for r in missingness.sparse_rows(rows, "row_id", 0.5).collect())
    assert sparse == [5]
    top = [(r["position"], r["row_id"]) for r in missingness.most_incomplete_rows(rows, "row_id", 3).collect()]
    assert top == [(1, 5), (2, 6), (3, 7)]


def test_missing_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1,) + (None,) * 1 + ("x",) * 7], "row_id long, " + ", ".join(f"c{i} string" for i in range(8)))
    assert missingness.row_missingness(df, "row_id").first()["missing_pct"] == 0.125
    df = spark.createDataFrame([(1,) + (None,) + ("x",) * 15], "row_id long, " + ", ".join(f"c{i} string" for i in range(16)))
    assert missingness.row_missingness(df, "row_id").first()["missing_pct"] == 0.062


def test_table_profile_and_missing_counts(spark, rows):
    prof = [tuple(r) for r in profile.table_profile(rows, exclude=["row_id"]).collect()]
    assert prof == [(1, "k", "string", 6, 7), (2, "s", "string", 3, 7), (3, "d", "double", 4, 7), (4, "b", "boolean", 4, 7)]
    missing = {r["column_name"]: r["n_missing"] for r in profile.missing_counts(rows, exclude=["row_id"]).collect()}
    assert missing == {"k": 1, "s": 4, "d": 3, "b": 3}


def test_distinct_counts_exact_and_estimated(spark, rows):
    exact = [(r["column_name"], r["n_distinct"], r["position"]) for r in profile.distinct_counts(rows, exclude=["row_id"]).orderBy("position").collect()]
    assert exact == [("k", 3, 1), ("b", 2, 2), ("d", 2, 3), ("s", 2, 4)]
    approx = {r["column_name"]: r["n_distinct"] for r in profile.approx_distinct_counts(rows, exclude=["row_id"]).collect()}
    assert approx == {"k": 3, "s": 2, "d": 2, "b": 2}


def test_approximate_counts_stay_within_the_error_on_many_values(spark):
    df = spark.range(20000).selectExpr("id AS row_id", "CAST(id % 5000 AS STRING) AS many", "CAST(id % 3 AS STRING) AS few")
    approx = {r["column_name"]: r["n_distinct"] for r in profile.approx_distinct_counts(df, exclude=["row_id"]).collect()}
    assert approx["few"] == 3
    assert abs(approx["many"] - 5000) <= 0.05 * 5000


def test_value_counts_and_top_values_with_ties(spark, rows):
    counts = {r["value"]: r["count"] for r in profile.value_counts(rows, "k").collect()}
    assert counts == {"a": 3, "b": 2, "c": 1, None: 1}
    top = [tuple(r) for r in profile.top_values(rows, F.coalesce(F.col("k"), F.lit("nan")), 3).collect()]
    assert top == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]


def test_head_and_sample(spark, rows):
    assert [r["row_id"] for r in profile.head_rows(rows, "row_id", 2).collect()] == [1, 3]
    first = sorted(r["row_id"] for r in profile.sample_rows(rows, "row_id", 5, seed=3).collect())
    again = sorted(r["row_id"] for r in profile.sample_rows(rows.repartition(3), "row_id", 5, seed=3).collect())
    assert len(first) == 5 and len(set(first)) == 5 and first == again


def test_sample_draws_every_row_about_equally(spark):
    df = spark.range(40).withColumnRenamed("id", "row_id")
    hits = Counter()
    for seed in range(200):
        hits.update(r["row_id"] for r in profile.sample_rows(df, "row_id", 4, seed=seed).collect())
    assert sum(hits.values()) == 800
    assert min(hits.values()) >= 5 and max(hits.values()) <= 40


def test_column_operators(spark, rows):
    with pytest.raises(ValueError):
        drop_columns(rows, ["k", "K"])
    assert drop_columns(rows, ["k"]).columns == ["row_id", "s", "d", "b"]
    assert drop_columns_if_exists(rows, ["k", "K", "nope"]).columns == ["row_id", "s", "d", "b"]
    assert select_numeric(rows, exclude=["row_id"]).columns == ["d", "b"]
    mask = null_mask(rows, "row_id")
    assert mask.count() == 28
    assert mask.where("is_missing").count() == 11


def test_distinct_values_drop_missing_and_repeats(spark, rows):
    from vaglio.operators.groups import distinct_values

    assert sorted(r["k"] for r in distinct_values(rows, "k").collect()) == ["a", "b", "c"]


def test_ranked_report_and_renames(spark, rows):
    from vaglio.operators.columns import rename_columns

    counts = rename_columns(profile.value_counts(rows, "k"), {"value": "key", "count": "n", "absent": "x"})
    assert counts.columns == ["key", "n"]
    ranked = profile.ranked_report(counts, [F.desc("n"), F.asc_nulls_last("key")])
    assert [(r["rank"], r["key"]) for r in ranked.orderBy("rank").collect()] == [(1, "a"), (2, "b"), (3, "c"), (4, None)]


def test_duplicates_across_types_and_missing_fields(spark):
    import datetime as dt

    data = [
        (1, None, "x", 0.0, [], dt.date(2020, 1, 1)),
        (2, None, "x", -0.0, [], dt.date(2020, 1, 1)),
        (3, "x", None, 0.0, [], dt.date(2020, 1, 1)),
        (4, None, "x", 0.0, [None], dt.date(2020, 1, 1)),
        (5, None, "x", float("nan"), ["a"], None),
        (6, None, "x", float("nan"), ["a"], None),
        (7, 'x","b', None, 0.0, [], dt.date(2020, 1, 1)),
        (8, "x", '","b', 0.0, [], dt.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(data, "row_id long, a string, b string, d double, l array<string>, t date")
    got = sorted(tuple(r) for r in duplicates.duplicate_rows(df, "row_id").collect())
    assert got == [(2, 1), (6, 5)]


def test_top_values_per_field_ranks_within_each_field(spark, rows):
    cells = profile.field_labels(rows, {"k": F.coalesce(F.col("k"), F.lit("nan")), "s": F.coalesce(F.col("s"), F.lit("nan"))})
    assert cells.count() == 14
    got = [tuple(r) for r in profile.top_values_per_field(cells, {"k": 2, "s": 5}).orderBy("field", "position").collect()]
    assert got == [("k", 1, "a", 3), ("k", 2, "b", 2), ("s", 1, "nan", 4), ("s", 2, "x", 2), ("s", 3, "y", 1)]


def test_duplicates_with_hot_groups_spread_over_tasks(spark):
    data = [(i, "same" if i % 3 else f"v{i % 7}", None) for i in range(300)]
    df = spark.createDataFrame(data, "row_id long, a string, b string")
    first, expected = {}, []
    for row in sorted(map(tuple, df.collect())):
        if first.setdefault(row[1:], row[0]) != row[0]:
            expected.append((row[0], first[row[1:]]))
    found = sorted(tuple(r) for r in duplicates.duplicate_rows(df, "row_id").collect())
    assert found == expected and len(found) == 300 - 1 - 7
