"""Statistics over numeric columns: pairwise correlation and standard scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from vaglio.functions.sql import ident
from vaglio.operators.moments import product_sums

#: Share of a column's squared scores below which its spread may be lost in rounding.
HIDDEN_SPREAD = 1e-6


def _as_double_sql(df: DataFrame, name: str) -> str:
    """SQL text: the column as a double, booleans as 0/1 and NaN as missing."""
    c = ident(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, BooleanType):
        return f"CAST(CAST({c} AS INT) AS DOUBLE)"
    if isinstance(dtype, (DoubleType, FloatType)):
        return f"(CASE WHEN NOT isnan({c}) THEN CAST({c} AS DOUBLE) END)"
    return f"CAST({c} AS DOUBLE)"


def _pair_moments(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Co-moments of each column pair over the rows where both values are present.

    Each row packs its values into one array and meets a broadcast table of
    the column-index pairs (its size is fixed by the schema: at most
    ``len(columns) ** 2`` rows), giving one ``(i, j, x, y)`` cell per pair.
    The cells are aggregated by pair with Spark's numerically stable
    co-moment aggregates; the pairing and the partial aggregate run in the
    same task, so only one small state per pair and task is shuffled,
    whatever the row count.
    """
    spark = df.sparkSession
    packed = df.selectExpr("array(" + ", ".join(_as_double_sql(df, c) for c in columns) + ") AS _v")
    index = spark.createDataFrame([(i + 1, j + 1) for i, j in pairs], "i int, j int")
    x, y = F.col("x"), F.col("y")
    return (
        packed.crossJoin(F.broadcast(index))
        .select(
            (F.col("i") - 1).alias("i"),
            (F.col("j") - 1).alias("j"),
            F.element_at("_v", F.col("i")).alias("x"),
            F.element_at("_v", F.col("j")).alias("y"),
        )
        .where(x.isNotNull() & y.isNotNull())
        .groupBy("i", "j")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_sxx(y, x).alias("sxx"),
            F.regr_syy(y, x).alias("syy"),
            F.regr_sxy(y, x).alias("sxy"),
            F.min(x).alias("min_x"),
            F.max(x).alias("max_x"),
            F.min(y).alias("min_y"),
            F.max(y).alias("max_y"),
        )
    )


def _pearson() -> Column:
    """Pearson r from the co-moments; NULL for fewer than two rows or a constant side.

    The constancy test uses the exact minimum and maximum, since rounding can
    leave a tiny non-zero spread for a constant column.
    """
    defined = (F.col("n") >= 2) & (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when(defined, F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(r))


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> dict[tuple[int, int], float | None]:
    """Pearson r of every two columns by position, each pair once and in order; None where it is undefined.

    A row becomes one vector of its standard scores, their squares and flags for the values that
    are present. The sums of products of that vector's entries hold all that the pairs need, so the
    work for a row is one small matrix update. Where the spread of a column over a pair's rows is
    so small that rounding may hide it, the pair is summed again with Spark's stable aggregates.
    """
    size = len(columns)
    if not size:
        return {}
    shape = column_moments(df, columns).first()
    scores, flags = [], []
    for i, c in enumerate(columns):
        v, centre, spread = _as_double_sql(df, c), shape[f"_mean{i}"] or 0.0, shape[f"_sd{i}"] or 1.0
        scores.append(f"coalesce(({v} - {centre!r}D) / {spread!r}D, 0D)")
        flags.append(f"CAST({v} IS NOT NULL AS DOUBLE)")
    names = [f"_z{i}" for i in range(size)]
    rows = df.selectExpr(*(f"{x} AS {n}" for x, n in zip(scores, names)), *(f"{x} AS _p{i}" for i, x in enumerate(flags)))
    sums = product_sums(rows, [*names, *(f"{n} * {n}" for n in names), *(f"_p{i}" for i in range(size))])
    z, squares, present = (slice(k * size, (k + 1) * size) for k in range(3))
    n, total, square = sums[present, present], sums[z, present], sums[squares, present]
    with np.errstate(all="ignore"):
        spread = square - total**2 / n
        r = (sums[z, z] - total * total.T / n) / np.sqrt(spread * spread.T)
    constant = [shape[f"_min{i}"] == shape[f"_max{i}"] for i in range(size)]
    found, unsure = {}, []
    for i in range(size):
        for j in range(i, size):
            known = n[i, j] >= 2 and not constant[i] and not constant[j]
            if known and min(spread[i, j] / max(square[i, j], 1e-300), spread[j, i] / max(square[j, i], 1e-300)) < HIDDEN_SPREAD:
                unsure.append((i, j))
            found[i, j] = (1.0 if i == j else float(np.clip(r[i, j], -1, 1))) if known else None
    if unsure:
        again = _pair_moments(df, columns, unsure).select("i", "j", _pearson().alias("corr")).collect()
        found |= dict.fromkeys(unsure) | {(x["i"], x["j"]): x["corr"] for x in again}
    return found


def _correlations(df: DataFrame, rows: list[tuple[str, str, float | None]]) -> DataFrame:
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, diagonal included.

    Columns: ``col_a, col_b, corr``; ``len(columns) ** 2`` rows. Each pair uses
    the rows where both values are present; booleans count as 0/1. The sums
    are taken when this is called.
    """
    columns = list(columns)
    found = pair_correlations(df, columns)
    places = range(len(columns))
    return _correlations(df, [(columns[i], columns[j], found[min(i, j), max(i, j)]) for i in places for j in places])


def correlated_pairs(df: DataFrame, columns: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Pairs ``(col_a, col_b)`` with ``col_a`` before ``col_b`` and ``|r| > threshold``.

    Columns: ``col_a, col_b, corr``; the sign is kept and undefined
    correlations are never reported.
    """
    columns = list(columns)
    found = pair_correlations(df, columns)
    return _correlations(df, [(columns[i], columns[j], r) for (i, j), r in found.items() if i < j and r is not None and abs(r) > threshold])


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with mean, population deviation, minimum and maximum of each column.

    Each column is summarised over its own non-missing values.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = _as_double_sql(df, c)
        aggs += [f"avg({v}) AS _mean{i}", f"stddev_pop({v}) AS _sd{i}", f"min({v}) AS _min{i}", f"max({v}) AS _max{i}"]
    return df.selectExpr(*aggs)


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    prefix: str = "z_",
    output_names: Sequence[str] | None = None,
) -> DataFrame:
    """Add a z-score column per input column, with the population deviation.

    Mean and deviation are fitted over each column's own non-missing values;
    missing stays missing, and a constant column scores 0. The fitted moments
    are a single row, broadcast to every task, so scoring needs no shuffle.
    """
    columns = list(columns)
    names = list(output_names) if output_names is not None else [f"{prefix}{c}" for c in columns]
    joined = df.crossJoin(F.broadcast(column_moments(df, columns)))
    scores = []
    for i, c in enumerate(columns):
        v = _as_double_sql(df, c)
        z = f"CASE WHEN {v} IS NULL THEN NULL WHEN _min{i} = _max{i} THEN 0.0D ELSE ({v} - _mean{i}) / _sd{i} END"
        scores.append(f"{z} AS {ident(names[i])}")
    return joined.selectExpr(*[ident(c) for c in df.columns], *scores)
