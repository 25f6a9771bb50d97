"""Filling gaps and finding unusual rows, on made-up rows and on the tracks."""

from __future__ import annotations

import numpy as np
import pytest

from vaglio.operators.imputation import fill_gaps
from vaglio.operators.outliers import unusual_rows
from vaglio.plans import measures


def correlated(count, width, seed=0):
    """Rows whose columns all depend on two hidden values, and a little on chance."""
    draw = np.random.default_rng(seed)
    weights = draw.uniform(2, 4, size=(2, width)) * draw.choice([-1, 1], size=(2, width))
    return draw.normal(size=(count, 2)) @ weights + draw.normal(size=(count, width)) + 5


def frame(spark, values):
    names = [f"c{k}" for k in range(values.shape[1])]
    rows = [(i, *(None if np.isnan(x) else float(x) for x in row)) for i, row in enumerate(values)]
    return names, spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{n} double" for n in names)).repartition(4)


def test_estimates_equal_what_the_fits_predict_and_beat_the_mean(spark):
    whole = correlated(600, 5)
    hidden = np.random.default_rng(1).random(whole.shape) < 0.15
    hidden[0] = True
    names, df = frame(spark, np.where(hidden, np.nan, whole))
    rows = sorted(fill_gaps(df, names, keep=["row_id"]).collect())
    found = np.array([r[1:-1] for r in rows])
    assert [r.n_filled for r in rows] == hidden.sum(axis=1).tolist()
    assert np.array_equal(found[~hidden], whole[~hidden])
    for k in range(5):
        others = np.column_stack([np.ones(600), np.delete(found, k, axis=1)])
        known = ~hidden[:, k]
        fit = np.linalg.lstsq(others[known], found[known, k], rcond=None)[0]
        assert np.allclose(others[~known] @ fit, found[~known, k], rtol=1e-3, atol=1e-3)
        error = lambda guess: np.mean((guess - whole[~known, k]) ** 2)
        assert error(found[~known, k]) < 0.8 * error(whole[known, k].mean())


def test_constant_and_empty_columns(spark):
    values = np.column_stack([correlated(30, 2), np.full(30, 0.1), np.full(30, np.nan)])
    values[3, 2] = values[4, 0] = np.nan
    names, df = frame(spark, values)
    rows = {r.row_id: r for r in fill_gaps(df, names, keep=["row_id"]).collect()}
    assert rows[3].c2 == 0.1 and rows[3].n_filled == 1 and rows[4].n_filled == 1 and {r.c3 for r in rows.values()} == {None}
    assert fill_gaps(df.limit(0), names).count() == 0


def test_planted_outliers_inside_every_range_are_found(spark):
    values = correlated(900, 4, seed=3)
    away = np.linalg.svd(np.cov(values.T))[0][:, -1]
    values[:40] = values[:40].mean(axis=0) + 12 * away
    values[50, 1] = np.nan
    names, df = frame(spark, values)
    rows = sorted(unusual_rows(df, names, ["row_id"], 3.357, 18.467).collect())
    assert all(r.unusual for r in rows[:40]) and rows[50].distance is None and rows[50].unusual is None
    assert sum(bool(r.unusual) for r in rows[40:]) < 20
    assert np.median([r.distance for r in rows if r.distance is not None]) == pytest.approx(3.357, rel=0.01)
    other_units = df.selectExpr("row_id", "c0 * 1000 + 7 AS c0", "c1", "-c2 AS c2", "c3")
    again = sorted(unusual_rows(other_units, names, ["row_id"], 3.357, 18.467).collect())
    assert all(a.distance == pytest.approx(b.distance, rel=0.1) for a, b in zip(rows, again) if a.distance)
    assert unusual_rows(df.limit(0), names, ["row_id"], 1.0, 2.0).count() == 0


@pytest.mark.parametrize("job", [measures.filled_measures, measures.unusual_tracks])
def test_every_track_row_is_kept(spark, small_dir, odd_dir, job):
    for folder in (small_dir, odd_dir):
        rows = job(spark, folder).collect()
        assert len(rows) == spark.read.parquet(f"{folder}/tracks.parquet").count()
        assert job is not measures.filled_measures or all(None not in r for r in rows)
