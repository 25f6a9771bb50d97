"""Rows whose combination of values is unusual, by robust covariance.

The ordinary rows are the share of all rows whose covariance matrix has the smallest determinant.
The search starts from many small random subsets of a bounded sample. Each is improved by turns
of fitting mean and covariance and keeping the rows closest to them, which never raises the
determinant. The best result is then improved the same way over all rows, so the sample only
decides where the search over all rows begins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaglio.functions.sql import ident
from vaglio.operators.moments import product_sums
from vaglio.operators.stats import column_moments
from vaglio.session import cut_lineage

#: Rows of the sample, at most, random starts, and the starts that are followed to their end.
SAMPLE, STARTS, FOLLOWED = 4000, 500, 10
#: Turns over all rows, at most.
TURNS = 50
#: Accuracy of the limits between close and far rows: their rank is off by one in so many rows.
ACCURACY = 1_000_000


def _closer(rows: np.ndarray, mean: np.ndarray, cov: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean, covariance and log determinant of the ``size`` rows closest to the given mean and covariance."""
    off = rows - mean
    near = rows[np.argpartition(np.einsum("nd,nd->n", off @ np.linalg.pinv(cov), off), size - 1)[:size]]
    cov = np.cov(near.T, bias=True).reshape(len(mean), -1)
    return near.mean(axis=0), cov, float(np.linalg.slogdet(cov)[1])


def ordinary_rows(rows: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the ordinary ``share`` of the rows, from many starts."""
    size, width = int(np.ceil(share * len(rows))), rows.shape[1]
    draw = np.random.default_rng(1)
    found = []
    for _ in range(STARTS):
        start = rows[draw.choice(len(rows), min(len(rows), width + 1), replace=False)]
        state = (start.mean(axis=0), np.cov(start.T, bias=True).reshape(width, -1), np.inf)
        for _ in range(2):
            state = _closer(rows, *state[:2], size)
        found.append(state)
    best = None
    for state in sorted(found, key=lambda s: s[2])[:FOLLOWED]:
        for _ in range(200):
            after = _closer(rows, *state[:2], size)
            if not after[2] < state[2] - 1e-12:
                break
            state = after
        best = state if best is None or state[2] < best[2] else best
    return best[0], best[1]


def _distance_sql(names: list[str], mean: np.ndarray, cov: np.ndarray) -> str:
    """SQL text: the squared Mahalanobis distance of a row."""
    values, vectors = np.linalg.eigh(cov)
    good = values > values.max(initial=0) * 1e-12
    axes = (vectors[:, good] / np.sqrt(values[good])).T
    terms = ["power(" + " + ".join(f"({n} - {float(m)!r}D) * {float(a)!r}D" for n, m, a in zip(names, mean, axis)) + ", 2)" for axis in axes]
    return " + ".join(terms) or "0D"


def unusual_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str], median: float, limit: float, share: float = 0.75) -> DataFrame:
    """``keep``, ``distance`` and ``unusual`` for every row.

    ``distance`` is the squared Mahalanobis distance from the ordinary ``share`` of the rows, scaled
    so that its median is ``median``; ``unusual`` tells whether it is above ``limit``. Both are
    NULL where one of the columns is. Changing a column's unit changes nothing.
    """
    columns, names = list(columns), [f"z{k}" for k in range(len(columns))]
    complete = df.where(" AND ".join(f"{ident(c)} IS NOT NULL AND NOT isnan({ident(c)})" for c in columns))
    shape = column_moments(complete, columns).first()
    scores = [f"(CAST({ident(c)} AS DOUBLE) - {(shape[f'_mean{k}'] or 0.0)!r}D) / {(shape[f'_sd{k}'] or 1.0)!r}D AS {names[k]}" for k, c in enumerate(columns)]
    rows = cut_lineage(complete.selectExpr(*scores))
    count = rows.count()
    if not count:
        return df.select(*keep, F.lit(None).cast("double").alias("distance"), F.lit(None).cast("boolean").alias("unusual"))
    sample = rows.orderBy(F.xxhash64(*names), *names).limit(SAMPLE).toArrow()
    mean, cov = ordinary_rows(np.column_stack([sample[n].to_numpy() for n in names]), share)

    size, before = int(np.ceil(share * count)), np.inf
    for _ in range(TURNS):
        distance = F.expr(_distance_sql(names, mean, cov))
        far = rows.select(F.percentile_approx(distance, size / count, ACCURACY)).first()[0]
        near = rows.where(distance <= far)
        sums = product_sums(near, ["1D", *names])
        new_mean = sums[0, 1:] / sums[0, 0]
        new_cov = sums[1:, 1:] / sums[0, 0] - np.outer(new_mean, new_mean)
        after = float(np.linalg.slogdet(new_cov)[1])
        if not after < before - 1e-9:
            break
        mean, cov, before = new_mean, new_cov, after
    middle = rows.select(F.percentile_approx(F.expr(_distance_sql(names, mean, cov)), 0.5, ACCURACY)).first()[0]
    scaled = f"({_distance_sql(names, mean, cov)}) * {median / (middle or 1.0)!r}D"
    scored = df.selectExpr(*(ident(c) for c in keep), *scores).withColumn("distance", F.expr(f"CASE WHEN NOT isnan({scaled}) THEN {scaled} END"))
    return scored.select(*keep, "distance", (F.col("distance") > limit).alias("unusual"))
