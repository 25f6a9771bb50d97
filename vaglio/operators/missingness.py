"""Per-row missingness: gap counts, sparse rows and the most incomplete rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaglio.functions.sql import string
from vaglio.operators.columns import col, is_missing_sql


def _counted(df: DataFrame, row_id: str, columns: Iterable[str] | None) -> list[str]:
    return [c for c in (list(columns) if columns is not None else df.columns) if c != row_id]


def gap_count_sql(df: DataFrame, names: Iterable[str]) -> str:
    """SQL text: the number of missing values (NULL, or NaN in a float column) among ``names`` in a row."""
    return "(" + " + ".join(f"CAST({is_missing_sql(df, n)} AS INT)" for n in names) + ")"


def gap_count(df: DataFrame, names: Iterable[str]) -> Column:
    """The number of missing values among the columns ``names`` of ``df`` in a row."""
    return F.expr(gap_count_sql(df, list(names)))


def gap_share(df: DataFrame, names: Iterable[str]) -> Column:
    """The share of missing values among ``names``, rounded half-to-even to 3 decimals."""
    names = list(names)
    return F.expr(f"bround({gap_count_sql(df, names)} / {float(len(names))}D, 3)")


def missing_share(df: DataFrame, row_id: str, columns: Iterable[str] | None = None) -> Column:
    """:func:`gap_share` over the counted columns of ``df`` (all but ``row_id`` by default)."""
    return gap_share(df, _counted(df, row_id, columns))


def row_missingness(df: DataFrame, row_id: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows with at least one gap: ``row_id, missing_count, missing_pct``.

    ``missing_pct`` is the gap count over the number of counted columns,
    rounded half-to-even to 3 decimals. A narrow projection and filter.
    """
    names = _counted(df, row_id, columns)
    counted = df.select(col(row_id).alias("_row"), gap_count(df, names).alias("_gaps"))
    # A filter on a generator's output stays above the generator, so the gap
    # count is computed once instead of being inlined into the scan's filter.
    shielded = counted.selectExpr(f"inline(array(named_struct({string(row_id)}, _row, 'missing_count', _gaps)))")
    return shielded.where(F.col("missing_count") > 0).withColumn(
        "missing_pct", F.bround(F.col("missing_count") / F.lit(float(len(names))), 3)
    )


def sparse_rows(
    df: DataFrame, row_id: str, threshold: float, columns: Iterable[str] | None = None
) -> DataFrame:
    """Rows whose rounded missing share is strictly above ``threshold``; reported, not removed."""
    return row_missingness(df, row_id, columns).where(F.col("missing_pct") > F.lit(threshold))


def most_incomplete_rows(
    df: DataFrame, row_id: str, n: int = 5, columns: Iterable[str] | None = None
) -> DataFrame:
    """The ``n`` rows with the highest missing share, ties by smaller ``row_id``.

    Columns: ``position, row_id, missing_count, missing_pct``. A top-k over
    all rows (each task keeps its own best ``n``), then rows without gaps are
    dropped from those ``n``; they can only be among them when fewer than
    ``n`` rows have gaps. Filtering after the limit keeps the gap test out of
    the scan, where Catalyst would otherwise inline the full cast expressions
    into it.
    """
    names = _counted(df, row_id, columns)
    scored = df.select(col(row_id).alias(row_id), gap_count(df, names).alias("missing_count")).withColumn(
        "missing_pct", F.bround(F.col("missing_count") / F.lit(float(len(names))), 3)
    )
    top = scored.orderBy(F.desc("missing_pct"), F.asc(row_id)).limit(n).where(F.col("missing_count") > 0)
    order = Window.orderBy(F.desc("missing_pct"), F.asc(row_id))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), row_id, "missing_count", "missing_pct"
    )
