"""Correlation and standard scores against NumPy; joins, group rates and ranks on hand-made rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from vaglio.operators import groups, joins, stats


@pytest.fixture(scope="module")
def gappy(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        a = rnd.gauss(0, 1)
        b = None if i % 7 == 0 else 2 * a + rnd.gauss(0, 0.1)
        c = None if i % 5 == 0 else rnd.gauss(3, 2)
        rows.append((i, a, b, c, 4.0, i % 3 == 0, float("nan") if i == 11 else a))
    return spark.createDataFrame(rows, "row_id long, a double, b double, c double, k double, f boolean, n double")


def pearson(x, y):
    pairs = [(p, q) for p, q in zip(x, y) if p is not None and q is not None and not math.isnan(p) and not math.isnan(q)]
    if len(pairs) < 2:
        return None
    xs, ys = np.array([p for p, _ in pairs]), np.array([q for _, q in pairs])
    if xs.min() == xs.max() or ys.min() == ys.max():
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_correlation_matrix_matches_pairwise_complete_numpy(spark, gappy):
    names = ["a", "b", "c", "k", "f", "n"]
    local = {n: [r[n] for r in gappy.collect()] for n in names}
    local["f"] = [float(v) for v in local["f"]]
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(gappy, names).collect()}
    assert len(got) == 36
    for x in names:
        for y in names:
            want = pearson(local[x], local[y])
            if want is None:
                assert got[(x, y)] is None, (x, y)
            else:
                assert got[(x, y)] == pytest.approx(want, abs=1e-9), (x, y)


def test_correlated_pairs_keep_the_sign_and_list_each_pair_once(spark):
    rows = [(i, float(i), -2.0 * i, float(i % 2)) for i in range(50)]
    df = spark.createDataFrame(rows, "row_id long, x double, y double, z double")
    got = [(r["col_a"], r["col_b"], round(r["corr"], 9)) for r in stats.correlated_pairs(df, ["x", "y", "z"], 0.8).collect()]
    assert got == [("x", "y", -1.0)]


def test_standardize_uses_the_population_deviation(spark, gappy):
    out = stats.standardize(gappy, ["a", "c", "k"]).orderBy("row_id").collect()
    for name in ["a", "c"]:
        vals = np.array([r[name] for r in out if r[name] is not None])
        mean, sd = vals.mean(), vals.std(ddof=0)
        for r in out:
            if r[name] is None:
                assert r[f"z_{name}"] is None
            else:
                assert r[f"z_{name}"] == pytest.approx((r[name] - mean) / sd, abs=1e-9)
    assert {r["z_k"] for r in out} == {0.0}


def test_lookup_join_keeps_unmatched_rows_and_matches_missing_keys(spark):
    fact = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "Z")], "row_id long, key string")
    dim = spark.createDataFrame([("A", 1990), ("A", 1991), ("B", 1980), (None, 1970)], "key2 string, year int")
    got = sorted((r["row_id"], r["year"]) for r in joins.lookup_join(fact, dim, "key", "key2", ["year"]).collect())
    assert got == [(1, 1990), (1, 1991), (2, 1980), (3, 1970), (4, None)]
    strict = joins.lookup_join(fact, dim, "key", "key2", ["year"], null_safe=False)
    assert sorted((r["row_id"], r["year"]) for r in strict.collect())[3] == (3, None)


def test_group_rate_drops_missing_keys_and_aggregate_join_keeps_every_row(spark):
    tracks = spark.createDataFrame([("A", 1), ("A", 0), ("A", 1), ("B", 0), (None, 1)], "k string, g int")
    rates = {r["k"]: (r["n"], r["t"], r["r"]) for r in groups.group_rate(tracks, "k", "g", "n", "t", "r").collect()}
    assert rates == {"A": (2, 3, pytest.approx(2 / 3)), "B": (0, 1, 0.0)}
    dims = spark.createDataFrame([(1, "A"), (2, "C"), (3, "A")], "row_id long, id string")
    stats_ = groups.group_rate(tracks, "k", "g", "n", "t", "r")
    got = sorted((r["row_id"], r["n"]) for r in joins.aggregate_join(dims, stats_, "id", "k").collect())
    assert got == [(1, 2), (2, None), (3, 2)]


def test_semi_join_counts_each_fact_row_once(spark):
    fact = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None)], "row_id long, k string")
    keys = spark.createDataFrame([("A",), ("A",), (None,)], "k2 string")
    assert sorted(r["row_id"] for r in joins.rows_with_key_in(fact, keys, "k", "k2").collect()) == [1, 2]


def test_recode_keeps_unmapped_values(spark):
    df = spark.createDataFrame([("Roma",), ("Atlantis",), (None,)], "p string")
    codes = spark.createDataFrame([("Roma", "RM"), ("Napoli", "NA")], "province string, code string")
    got = sorted(((r["p"], r["c"]) for r in joins.recode(df, "p", codes, "province", "code", "c").collect()), key=str)
    assert got == [("Atlantis", "Atlantis"), ("Roma", "RM"), (None, None)]


def test_dense_rank_within_a_hot_group_matches_a_brute_force(spark):
    rnd = random.Random(2)
    rows = [(i, "hot" if i % 2 else rnd.choice(["x", "y", None]), rnd.choice([None, 1, 5, 5, 9, 20])) for i in range(500)]
    df = spark.createDataFrame(rows, "row_id long, g string, v long").repartition(5)
    got = {r["row_id"]: r["rk"] for r in groups.dense_rank_within(df, "g", "v", "rk").collect()}
    for rid, g, v in rows:
        if g is None or v is None:
            assert got[rid] is None
        else:
            distinct_above = {w for _, h, w in rows if h == g and w is not None and w > v}
            assert got[rid] == len(distinct_above) + 1
    assert len(got) == 500


def test_top_keys_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "b", "a", "c", None, None, None]], "k string")
    got = [(r["position"], r["k"], r["n_rows"], r["share"]) for r in groups.top_keys(df, "k", 2).orderBy("position").collect()]
    assert got == [(1, "a", 2, 0.25), (2, "b", 2, 0.25)]


def test_correlation_survives_large_offsets_and_pairwise_constants(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(300):
        a = 1e9 + rnd.gauss(0, 1)
        b = 3 * (a - 1e9) + rnd.gauss(0, 0.5) + 5e8
        # c is constant on the rows where d is present, and varies elsewhere.
        d = rnd.gauss(0, 1) if i % 2 == 0 else None
        c = 7.0 if i % 2 == 0 else rnd.gauss(0, 1)
        rows.append((i, a, b, c, d))
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double, d double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    local = {n: [r[k] for r in rows] for k, n in enumerate(["row_id", "a", "b", "c", "d"])}
    assert got[("a", "b")] == pytest.approx(pearson(local["a"], local["b"]), abs=1e-7)
    assert got[("c", "d")] is None and got[("d", "c")] is None
    assert got[("a", "c")] == pytest.approx(pearson(local["a"], local["c"]), abs=1e-7)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_a_plain_join(spark, how):
    rnd = random.Random(3)
    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 else rnd.choice(["a", "b", "z", None])) for i in range(400)], "row_id long, k string"
    )
    dim = spark.createDataFrame([("hot", 1), ("a", 2), ("b", 3), ("c", 4)], "key string, v int")
    salted = joins.salted_join(fact, dim, [("k", "key")], how, "row_id", salts=5)
    plain = fact.join(dim, fact["k"] == dim["key"], how)
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_dense_rank_with_salted_join_back_matches_the_plain_rank(spark):
    rnd = random.Random(8)
    rows = [(i, "hot" if i % 2 else rnd.choice(["x", None]), rnd.choice([None, 1, 5, 9])) for i in range(300)]
    df = spark.createDataFrame(rows, "row_id long, g string, v long")
    plain = {r["row_id"]: r["rk"] for r in groups.dense_rank_within(df, "g", "v", "rk").collect()}
    salted = {r["row_id"]: r["rk"] for r in groups.dense_rank_within(df, "g", "v", "rk", spread_by="row_id").collect()}
    assert salted == plain and len(salted) == 300


def test_a_spread_hidden_by_rounding_is_found(spark):
    rows = [(None if i % 2 else float(i), 1e6 + i * 1e-3 if i % 2 == 0 else -1e6, 7.0 if i % 2 == 0 else 9.0) for i in range(100)]
    df = spark.createDataFrame(rows, "x double, far double, same double").repartition(3)
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in stats.correlation_matrix(df, ["x", "far", "same"]).collect()}
    assert got["x", "far"] == pytest.approx(1.0, abs=1e-6) and got["x", "same"] is None and got["far", "same"] == pytest.approx(-1.0)


def test_correlation_of_no_rows_is_undefined(spark):
    df = spark.createDataFrame([], "x double, y double")
    assert {r["corr"] for r in stats.correlation_matrix(df, ["x", "y"]).collect()} == {None}
