"""Fill gaps in numeric columns from the columns that are known, with estimates that agree with one another.

Each column is fitted to the others by least squares over the rows where it is known, with the
gaps of the others holding their own estimates. Fits and estimates depend on each other, so both
are repeated until they stand still. That needs no further pass over the data: an estimate is a
linear function of a row's known values, so the sums of products of the known values, kept apart
for each pattern of gaps, give the fits at every step. One pass takes those sums, and one fills
the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaglio.functions.sql import ident
from vaglio.operators.stats import column_moments

#: Largest change of a coefficient in the last step, and steps at most.
SETTLED, STEPS = 1e-9, 20_000
#: Columns filled together, at most: there may be 2 to this power patterns of gaps.
MOST_COLUMNS = 16


def _scores(batch: pa.RecordBatch, centre: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of 1 and the standard scores for each row, 0 in gaps, and each row's gaps as bits."""
    own = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in range(len(centre))])
    gaps = np.isnan(own)
    scores = np.column_stack([np.ones(len(own)), np.where(gaps, 0, (own - centre) / spread)])
    return scores, gaps @ (1 << np.arange(len(centre)))


def _gap_sums(values: DataFrame, centre: np.ndarray, spread: np.ndarray) -> dict[int, np.ndarray]:
    """For each pattern of gaps, the sums of products of the scores of its rows."""
    width = len(centre) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            scores, gaps = _scores(batch, centre, spread)
            for pattern in np.unique(gaps):
                own = scores[gaps == pattern]
                sums[pattern] = sums.get(pattern, 0) + own.T @ own
        for pattern, total in sums.items():
            columns = [np.full(width**2, pattern), np.arange(width**2), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pattern", "place", "total"])

    added = values.mapInArrow(run, "pattern long, place long, total double").groupBy("pattern", "place").agg(F.sum("total").alias("total")).toArrow()
    found = {int(p): np.zeros(width**2) for p in added["pattern"].unique().to_pylist()}
    for pattern, place, total in zip(*(added[c].to_pylist() for c in ("pattern", "place", "total"))):
        found[pattern][place] = total
    return {p: x.reshape(width, width) for p, x in found.items()}


def _completion(fits: np.ndarray, pattern: int) -> np.ndarray:
    """The matrix that turns a row's scores, 0 in the gaps of ``pattern``, into known values and estimates."""
    size = len(fits)
    gaps = np.flatnonzero(pattern >> np.arange(size) & 1)
    known = np.setdiff1d(np.arange(size + 1), gaps + 1)
    out = np.diag(np.isin(np.arange(size + 1), known).astype(float))
    if len(gaps):
        inner = np.eye(len(gaps)) - fits[np.ix_(gaps, gaps + 1)]
        out[np.ix_(gaps + 1, known)] = np.linalg.lstsq(inner, fits[np.ix_(gaps, known)], rcond=1e-10)[0]
    return out


def agreeing_fits(sums: dict[int, np.ndarray], size: int) -> np.ndarray:
    """One row of coefficients for each column, on 1 and all columns, its own being 0."""
    fits = np.zeros((size, size + 1))
    for _ in range(STEPS):
        filled = {p: (done := _completion(fits, p)) @ total @ done.T for p, total in sums.items()}
        new = np.zeros_like(fits)
        for k in range(size):
            rows = sum((total for p, total in filled.items() if not p >> k & 1), np.zeros((size + 1, size + 1)))
            others = np.delete(np.arange(size + 1), k + 1)
            new[k, others] = np.linalg.lstsq(rows[np.ix_(others, others)], rows[others, k + 1], rcond=1e-10)[0]
        moved, fits = np.abs(new - fits).max(initial=0), new
        if moved < SETTLED:
            break
    return fits


def fill_gaps(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), filled: str = "n_filled") -> DataFrame:
    """``keep``, the double ``columns`` without their gaps, and how many of a row's values were filled.

    Known values stay as they are; NaN counts as a gap. A row with nothing known is filled as well. A
    constant column is filled with its constant; one without any value stays NULL and takes no
    part. At most :data:`MOST_COLUMNS` columns are filled together.
    """
    columns = list(columns)
    if len(columns) > MOST_COLUMNS:
        raise ValueError(f"at most {MOST_COLUMNS} columns can be filled together")
    shape = column_moments(df, columns).first()
    usable = [k for k in range(len(columns)) if shape[f"_min{k}"] is not None]
    constant = {k: shape[f"_min{k}"] == shape[f"_max{k}"] for k in usable}
    centre = np.array([shape[f"_min{k}"] if constant[k] else shape[f"_mean{k}"] for k in usable], dtype=float)
    spread = np.array([1.0 if constant[k] else shape[f"_sd{k}"] for k in usable], dtype=float)
    values = df.select(*(F.col(ident(columns[k])).cast("double").alias(f"v{k}") for k in usable))
    fits = agreeing_fits(_gap_sums(values, centre, spread), len(usable)) if usable else np.zeros((0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        completions: dict[int, np.ndarray] = {}
        for batch in batches:
            scores, gaps = _scores(batch, centre, spread)
            own = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(len(usable))])
            for pattern in np.unique(gaps[gaps > 0]).tolist():
                completions.setdefault(pattern, _completion(fits, pattern))
                rows = gaps == pattern
                estimates = (scores[rows] @ completions[pattern].T)[:, 1:] * spread + centre
                own[rows] = np.where(np.isnan(own[rows]), estimates, own[rows])
            count = sum((gaps >> k & 1 for k in range(len(usable))), np.zeros(len(gaps), np.int64))
            done = [*(pa.array(own[:, k]) for k in range(len(usable))), pa.array(count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*done, *batch.columns[len(usable) :]], names=names)

    kept = df.select(*(F.col(ident(columns[k])).cast("double").alias(f"v{k}") for k in usable), *(F.col(ident(c)).alias(f"k{j}") for j, c in enumerate(keep)))
    names = [f"v{k}" for k in usable] + ["filled"] + [f"k{j}" for j in range(len(keep))]
    types = dict(kept.dtypes) | {"filled": "int"}
    found = kept.mapInArrow(run, ", ".join(f"{n} {types[n]}" for n in names)) if usable else kept.withColumn("filled", F.lit(0))
    measures = [(F.col(f"v{k}") if k in usable else F.lit(None).cast("double")).alias(c) for k, c in enumerate(columns)]
    return found.select(*(F.col(f"k{j}").alias(c) for j, c in enumerate(keep)), *measures, F.col("filled").alias(filled))
