"""Column-level operators: selection, strict and lenient drops, null masks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StructType

from vaglio.functions.sql import ident, string


def col(name: str):
    """A column reference that is safe for any name (dots, spaces, case)."""
    return F.col(ident(name))


def is_missing_sql(df: DataFrame, name: str) -> str:
    """SQL text: true where the value of column ``name`` is missing.

    Missing is NULL, and also NaN in a floating-point column, since a
    not-a-number reading is no value at all.
    """
    c = ident(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"(nanvl({c}, NULL) IS NULL)"
    return f"({c} IS NULL)"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Project ``df`` onto ``names`` in the given order (one call, however many names)."""
    return df.selectExpr(*[ident(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact, case-sensitive name; any unknown name raises ``ValueError``.

    Nothing is dropped when a name is unknown. Spark's own ``drop`` ignores
    unknown names and matches case-insensitively, which hides mistakes in a
    cleaning plan.
    """
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop columns that do not exist: {missing}")
    drop = set(names)
    return select_columns(df, [n for n in df.columns if n not in drop])


def drop_columns_if_exists(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist (exact, case-sensitive); skip the others."""
    drop = set(names)
    if not drop.intersection(df.columns):
        return df
    return select_columns(df, [n for n in df.columns if n not in drop])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not in ``df`` are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def numeric_fields(schema: StructType, exclude: Iterable[str] = ()) -> list[tuple[str, str]]:
    """``(name, Spark type name)`` of the numeric and boolean fields, in schema order."""
    skip = set(exclude)
    return [
        (f.name, f.dataType.simpleString())
        for f in schema.fields
        if f.name not in skip and isinstance(f.dataType, (NumericType, BooleanType))
    ]


def select_numeric(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Keep the numeric and boolean columns of ``df`` in table order."""
    return select_columns(df, [n for n, _ in numeric_fields(df.schema, exclude)])


def null_mask(df: DataFrame, row_id: str, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per input row and column: ``(row_id, column_name, is_missing)``.

    The long form of a missingness heat map. It is a narrow transformation
    (one generator per row), so it needs no shuffle.
    """
    names = [c for c in (columns if columns is not None else df.columns) if c != row_id]
    cells = ", ".join(f"named_struct('column_name', {string(n)}, 'is_missing', {is_missing_sql(df, n)})" for n in names)
    return df.selectExpr(ident(row_id), f"inline(array({cells}))")
