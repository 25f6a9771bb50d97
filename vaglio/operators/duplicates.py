"""Repeated records: rows equal to an earlier row in every compared column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from vaglio.functions.sql import ident, string
from vaglio.operators.joins import salted_join
from vaglio.session import cut_lineage


def _compared(df: DataFrame, row_id: str, ignore: Iterable[str]) -> list[str]:
    skip = set(ignore) | {row_id}
    return [c for c in df.columns if c not in skip]


def _canonical_sql(df: DataFrame, name: str) -> str:
    """The column as it enters the row digest; -0.0 becomes 0.0 so equal numbers digest alike."""
    c = ident(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"({c} + 0.0D)"
    return c


def row_digest_sql(df: DataFrame, names: list[str]) -> str:
    """SQL text: a 16-byte MD5 digest of the named columns of a row.

    The row is written as JSON with its field names, so a NULL field (left
    out) can never be confused with another value, and NULL equals NULL.
    Two different rows share a digest with odds of about n^2 / 2^129 for n
    rows: below 1e-17 for fifty billion rows.
    """
    if not names:
        return "X''"
    fields = ", ".join(f"{string(n)}, {_canonical_sql(df, n)}" for n in names)
    return f"unhex(md5(to_json(named_struct({fields}))))"


def _groups(df: DataFrame, row_id: str, ignore: Iterable[str], saved: bool = False) -> tuple[DataFrame, DataFrame]:
    """Row digests and the groups of equal rows that have more than one member.

    With ``saved``, the ``(row id, digest)`` pairs are computed once and
    checkpointed, for callers that read them several times; the digest of a
    whole row is the expensive part.

    Only the row id and the 16-byte digest leave the scan, so the shuffle
    carries a few dozen bytes per row however wide the rows are (long lyrics
    included). Equal digests are grouped with a hash aggregate: copies inside
    one task are merged before the shuffle, so even a group holding a large
    share of the table costs one partial row per task.
    """
    keyed = df.selectExpr(f"{ident(row_id)} AS _rid", f"{row_digest_sql(df, _compared(df, row_id, ignore))} AS _fp")
    if saved:
        keyed = cut_lineage(keyed)
    groups = (
        keyed.groupBy("_fp")
        .agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return keyed, groups


def duplicate_rows(df: DataFrame, row_id: str, ignore: Iterable[str] = ()) -> DataFrame:
    """Rows that repeat an earlier row: ``row_id, first_row_id``.

    Two rows are equal when every column except ``row_id`` and ``ignore`` is
    equal, NULL equal to NULL (compared through :func:`row_digest_sql`). In
    each group the smallest ``row_id`` is the original and is not reported.
    The ``(row id, digest)`` pairs are computed once and checkpointed (a few
    dozen bytes per row), so the group aggregate and the join back both read
    them instead of digesting every row again. This runs one Spark job when
    called. The rows of a group are joined back over several tasks (see
    :func:`~vaglio.operators.joins.salted_join`), however many copies it has.
    """
    keyed, groups = _groups(df, row_id, ignore, saved=True)
    firsts = groups.select(F.col("_fp").alias("_gfp"), "_first")
    return (
        salted_join(keyed, firsts, [("_fp", "_gfp")], "inner", "_rid")
        .where(F.col("_rid") != F.col("_first"))
        .select(F.col("_rid").alias(row_id), F.col("_first").alias("first_row_id"))
    )


def duplicate_count(df: DataFrame, row_id: str, ignore: Iterable[str] = ()) -> DataFrame:
    """One row, ``n_duplicates``: the number of rows equal to an earlier row."""
    _, groups = _groups(df, row_id, ignore)
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates"))
