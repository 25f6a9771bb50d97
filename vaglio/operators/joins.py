"""Joins of a fact table to a dimension or to per-key statistics.

No join here forces a broadcast: Spark broadcasts a side when its estimated
size is below ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution
re-plans with the measured size, so a dimension that grows with the data falls
back to a shuffled join on its own. Adaptive skew handling splits a key that
holds a large share of the fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaglio.operators.columns import col

# Tasks that the rows of every key are spread over in a salted join.
SALTS = 16


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str],
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Bring dimension ``columns`` onto every fact row (a left join).

    Unmatched fact rows stay, with NULLs; a key on several dimension rows
    gives one row per match. With ``null_safe`` a NULL key matches a NULL key.
    The dimension key is not added to the result.
    """
    d = dim.select(col(dim_key).alias("_dim_key"), *[col(c) for c in columns])
    cond = fact[fact_key].eqNullSafe(d["_dim_key"]) if null_safe else fact[fact_key] == d["_dim_key"]
    return fact.join(d, cond, "left").drop("_dim_key")


def aggregate_join(dim: DataFrame, stats: DataFrame, dim_key: str, stats_key: str) -> DataFrame:
    """Attach per-key statistics to every dimension row (a left join on equal keys).

    Rows without statistics stay, with NULLs; missing keys never match.
    """
    s = stats.withColumnRenamed(stats_key, "_stats_key")
    return dim.join(s, dim[dim_key] == s["_stats_key"], "left").drop("_stats_key")


def rows_with_key_in(fact: DataFrame, keys: DataFrame, fact_key: str, key: str) -> DataFrame:
    """Fact rows whose key is one of ``keys`` (a left semi join).

    Each fact row appears once however often its key occurs in ``keys``.
    """
    k = keys.select(col(key).alias("_key")).where(F.col("_key").isNotNull())
    return fact.join(k, fact[fact_key] == k["_key"], "left_semi")


def recode(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    from_column: str,
    to_column: str,
    output: str,
) -> DataFrame:
    """Recode ``column`` through a mapping table; unmapped values stay as written.

    Keys match exactly; NULL stays NULL. The mapping's keys must be unique,
    otherwise rows multiply.
    """
    m = mapping.select(col(from_column).alias("_from"), col(to_column).alias("_to"))
    joined = df.join(m, df[column] == m["_from"], "left")
    value: Column = F.coalesce(F.col("_to"), col(column))
    return joined.select(*[col(c) for c in df.columns], value.alias(output))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]], how: str, spread_by: str | None = None, salts: int = SALTS
) -> DataFrame:
    """Join ``left`` to ``right``, narrow rows that are unique on their keys, when a key may hold very many left rows.

    ``keys`` pairs left and right key columns (plain equality, so NULL keys
    never match); ``how`` is ``inner`` or ``left``. The left rows of every
    key, missing keys included, are spread over ``salts`` tasks by a hash of
    ``spread_by`` (of all columns by default), and each right row is copied
    once for each of them. Adaptive execution can't do this where the right
    side is an aggregate.
    """
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*map(col, [spread_by] if spread_by else left.columns)), F.lit(salts)))
    copied = right.withColumn("_right_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    pairs = [salted[lk] == copied[rk] for lk, rk in keys] + [salted["_salt"] == copied["_right_salt"]]
    return salted.join(copied, reduce(lambda a, b: a & b, pairs), how).drop("_salt", "_right_salt")
