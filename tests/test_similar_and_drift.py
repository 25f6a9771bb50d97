"""Similar names against comparing all pairs, and drift against exact distributions. Names and values are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from vaglio.operators.drift import category_drift, number_drift
from vaglio.plans import deliveries, network


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module")
def names():
    pick = random.Random(6)
    known = ["Marco Bianchi", "MARCO BIANCHI", "Élodie", "elodie", "Dj X", "dj x", "Ano", "The Very Long Orchestra of Rome", "è", "É", "漢字 😀 band"]
    for _ in range(60):
        name = list(pick.choice(known[:8]))
        for _ in range(pick.randint(1, 5)):
            at = pick.randrange(len(name))
            name[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "e", "o"])
        known.append("".join(name).strip() or "x")
    return [pick.choice(known) for _ in range(400)] + known


def test_similar_names_equal_comparing_all_pairs(spark, names):
    guests = ["Dj X , ,Ano", None, "", "Marco Bianchi"]
    rows = [(name, guests[k % 4]) for k, name in enumerate(names)]
    counts = Counter(x for name, more in rows for x in {y.strip() for y in [name, *(more or "").split(",")]} - {""})
    expected = set()
    for a in counts:
        for b in counts:
            if (-counts[a], a) < (-counts[b], b):
                distance = edits(a.lower(), b.lower())
                if 5 * distance <= max(len(a), len(b)):
                    expected.add((b, a, distance, counts[b], counts[a]))
    found = [tuple(r) for r in network.misspelt(spark.createDataFrame(rows, "name_artist string, featured_artists string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 50


def test_drift_equals_exact_distributions(spark):
    draw = np.random.default_rng(2)
    parts = {"same": draw.normal(size=800), "shifted": draw.normal(size=800) + 1, "atoms": draw.integers(0, 3, 500).astype(float), "apart": np.full(9, 50.0)}
    base = np.concatenate([draw.normal(size=4000), np.zeros(1000)])
    table = spark.createDataFrame([("ref", float(x), "a" if x > 0 else None) for x in base], "f string, x double, c string")
    rows = [(name, float(x), "a" if x > 0.5 else "b") for name, values in parts.items() for x in values] + [("empty", None, None)]
    df = spark.createDataFrame(rows, "f string, x double, c string").repartition(3)
    share = lambda values, x: np.searchsorted(np.sort(values), x, side="right") / len(values)
    found = {r.part: r for r in number_drift(df, table, "f", ["x"]).collect()}
    for name, values in parts.items():
        grid = np.concatenate([base, values])
        assert found[name].drift == pytest.approx(np.abs(share(values, grid) - share(base, grid)).max(), abs=0.01) and found[name].n_values == len(values)
    assert found["empty"].drift is None and found["empty"].n_values == 0 and found["apart"].drift == pytest.approx(1)
    found = {r.part: r for r in category_drift(df, table, "f", ["c"]).collect()}
    expected = Counter("a" if x > 0 else None for x in base)
    for name, values in {**parts, "empty": None}.items():
        own = Counter([None] if values is None else ["a" if x > 0.5 else "b" for x in values])
        total = sum(own.values())
        assert found[name].drift == pytest.approx(sum(abs(own[v] / total - expected[v] / len(base)) for v in {*own, *expected}) / 2)


def test_every_file_and_column_is_compared(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = deliveries.delivery_drift(spark, folder).collect()
        files = {r.file_name for r in spark.read.parquet(f"{folder}/deliveries.parquet").select("file_name").distinct().collect()}
        assert len(rows) == len({(r.file_name, r.column_name) for r in rows}) == 30 * len(files)
        assert all(r.drift is None or 0 <= r.drift <= 1 for r in rows)
