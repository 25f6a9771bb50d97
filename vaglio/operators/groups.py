"""Per-group rates, rankings and key frequencies that stay balanced under skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaglio.operators.columns import col
from vaglio.operators.joins import salted_join


def group_rate(df: DataFrame, key: str, flag: str, count_name: str, total_name: str, rate_name: str) -> DataFrame:
    """Per non-missing key: rows with the 0/1 ``flag`` set, all rows, and their ratio.

    A hash aggregate with partial aggregation, so a key holding a large share
    of the rows is pre-counted inside each task.
    """
    return (
        df.where(col(key).isNotNull())
        .groupBy(col(key).alias(key))
        .agg(
            F.sum(col(flag)).cast("long").alias(count_name),
            F.count(F.lit(1)).alias(total_name),
        )
        .withColumn(rate_name, F.col(count_name) / F.col(total_name))
    )


def dense_rank_within(
    df: DataFrame, group: str, value: str, output: str, descending: bool = True, spread_by: str | None = None
) -> DataFrame:
    """Add the dense rank of ``value`` within ``group``; NULL for a missing group or value.

    The rank is computed over the distinct ``(group, value)`` pairs rather
    than over all rows, so a group holding a large share of the table only
    brings its distinct values into one task. The ranks are then joined back
    over several tasks for each pair, spread by a hash of ``spread_by`` such
    as a row id (see :func:`~vaglio.operators.joins.salted_join`).
    """
    pairs = df.where(col(group).isNotNull() & col(value).isNotNull()).select(col(group).alias("_g"), col(value).alias("_v")).distinct()
    order = F.desc("_v") if descending else F.asc("_v")
    ranks = pairs.withColumn(output, F.dense_rank().over(Window.partitionBy("_g").orderBy(order)).cast("long"))
    return salted_join(df, ranks, [(group, "_g"), (value, "_v")], "left", spread_by).drop("_g", "_v")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-missing values of ``column``, one row each.

    A hash aggregate with partial de-duplication in every task, so a value
    held by a large share of the rows costs one row per task in the shuffle.
    """
    return df.select(col(column).alias(column)).where(F.col(column).isNotNull()).distinct()


def top_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` non-missing keys with the most rows, ties by smaller key.

    Columns: ``position, <key>, n_rows, share``, where ``share`` divides by all
    rows, missing keys included. The per-key counts are computed once: the
    top ``n + 1`` keys (one spare for a missing key) are taken per task and
    merged, and the total is a one-row sum of the same counts, broadcast to
    the kept rows.
    """
    counts = df.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    order = [F.desc("n_rows"), F.asc(key)]
    top = counts.orderBy(*order).limit(n + 1).where(F.col(key).isNotNull())
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("position") <= n).crossJoin(F.broadcast(total)).select(
        "position", key, "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )
