"""Table profiles: counts, types, distinct values, frequencies, heads and samples.

Profiles over every column are single aggregates written as SQL text, then
unpacked into one row per column with a generator over the one-row result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaglio.functions.sql import ident, string
from vaglio.operators.columns import col, is_missing_sql


def _names(df: DataFrame, columns: Iterable[str] | None, exclude: Iterable[str]) -> list[str]:
    skip = set(exclude)
    return [c for c in (list(columns) if columns is not None else df.columns) if c not in skip]


def _name_array(names: Sequence[str]) -> str:
    return "array(" + ", ".join(string(n) for n in names) + ")"


def table_profile(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Row count, type and non-missing count of every column, from one aggregate.

    Columns: ``position, column_name, data_type, non_null, n_rows``; the
    position counts from 1 in table order among the profiled columns.
    """
    skip = set(exclude)
    fields = [f for f in df.schema.fields if f.name not in skip]
    counts = df.selectExpr(
        "count(1) AS _n_rows", *[f"count_if(NOT {is_missing_sql(df, f.name)}) AS _c{i}" for i, f in enumerate(fields)]
    )
    rows = ", ".join(
        f"named_struct('position', {i + 1}, 'column_name', {string(f.name)}, "
        f"'data_type', {string(f.dataType.simpleString())}, 'non_null', _c{i}, 'n_rows', _n_rows)"
        for i, f in enumerate(fields)
    )
    return counts.selectExpr(f"inline(array({rows}))")


def missing_counts(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Missing values (NULL, or NaN in a float column) per column, listing only columns that have any.

    Columns: ``column_name, n_missing``. An empty array is a value, not a gap.
    """
    names = _names(df, None, exclude)
    counts = df.selectExpr(*[f"count_if({is_missing_sql(df, n)}) AS _m{i}" for i, n in enumerate(names)])
    rows = ", ".join(f"named_struct('column_name', {string(n)}, 'n_missing', _m{i})" for i, n in enumerate(names))
    return counts.selectExpr(f"inline(array({rows}))").where("n_missing > 0")


def _value_pairs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One ``(_i, _v)`` row per non-missing cell: column index and value as text."""
    cells = ", ".join(f"named_struct('_i', {i}, '_v', CAST({ident(n)} AS STRING))" for i, n in enumerate(names))
    return df.selectExpr(f"inline(array({cells}))").where("_v IS NOT NULL")


def _digest_pairs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """:func:`_value_pairs` with each value replaced by its 16-byte MD5 digest.

    Two different values share a digest with odds of about n^2 / 2^129 for n
    values (below 1e-14 for a trillion values), so counts stay exact in
    practice, while long texts such as lyrics do not travel through the
    shuffle.
    """
    return _value_pairs(df, names).selectExpr("_i", "unhex(md5(_v)) AS _b")


def distinct_counts(df: DataFrame, columns: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Exact number of distinct non-missing values per column, largest first.

    Columns: ``column_name, n_distinct, position``; ties are broken by column
    name. The cells are unpivoted, values are shortened to a digest (see
    :func:`_digest_pairs`), and they are de-duplicated per column with
    a partial aggregate before the shuffle, so a very frequent value costs one row per
    task, and the per-column counts are merged map-side as well. The final
    ranking runs over one row per column.
    """
    names = _names(df, columns, exclude)
    spark = df.sparkSession
    counted = _digest_pairs(df, names).distinct().groupBy("_i").agg(F.count(F.lit(1)).alias("_n"))
    all_columns = spark.range(len(names)).selectExpr("CAST(id AS INT) AS _i")
    result = all_columns.join(counted, "_i", "left").selectExpr(
        f"element_at({_name_array(names)}, _i + 1) AS column_name", "CAST(coalesce(_n, 0) AS BIGINT) AS n_distinct"
    )
    order = Window.orderBy(F.desc("n_distinct"), F.asc("column_name"))
    return result.withColumn("position", F.row_number().over(order).cast("int"))


def approx_distinct_counts(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    exclude: Iterable[str] = (),
    lg_size: int = 14,
    exact_below: int = 100,
) -> DataFrame:
    """Estimated distinct non-missing values per column, exact for small counts.

    One aggregate keeps a HyperLogLog sketch of 2 to the power ``lg_size``
    slots per column (14 gives a relative standard deviation below 0.01); no
    values are shuffled, only one sketch per column and task. The estimates (one number
    per column) come back to the driver, and columns estimated below twice
    ``exact_below`` are then counted exactly, which is cheap because they have
    few values. Columns: ``column_name, n_distinct``.
    """
    names = _names(df, columns, exclude)
    spark = df.sparkSession
    sketches = [f"hll_sketch_estimate(hll_sketch_agg(CAST({ident(n)} AS STRING), {lg_size})) AS _e{i}" for i, n in enumerate(names)]
    estimates = df.selectExpr(*sketches).first() if names else ()
    counts = {n: int(e or 0) for n, e in zip(names, estimates)}
    small = [n for n in names if counts[n] < 2 * exact_below]
    estimated = spark.createDataFrame(
        [(n, counts[n]) for n in names if n not in small], "column_name string, n_distinct bigint"
    )
    if not small:
        return estimated
    exact = distinct_counts(df, small).select("column_name", "n_distinct")
    return estimated.unionByName(exact)


def value_counts(df: DataFrame, column: str, value_name: str = "value") -> DataFrame:
    """Rows per value of ``column``, NULL as its own group. Columns: ``value, count``."""
    return df.groupBy(col(column).alias(value_name)).agg(F.count(F.lit(1)).alias("count"))


def top_values(df: DataFrame, label: Column, n: int) -> DataFrame:
    """The ``n`` most frequent labels with their rank, ties broken by the smaller label.

    Columns: ``position, label, count``. The ranking is a ``row_number``
    filtered to ``n``, which Spark plans as a per-partition group limit
    before the single final sort, so only ``n`` rows per task move.
    """
    counts = df.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("count"))
    order = Window.orderBy(F.desc("count"), F.asc("label"))
    ranked = counts.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= n).select("position", "label", "count")


def field_labels(df: DataFrame, labels: dict[str, Column]) -> DataFrame:
    """One ``(field, label)`` cell per row and named label expression: several fields unpivoted in one scan."""
    cells = F.array(*[F.struct(F.lit(name).alias("field"), label.alias("label")) for name, label in labels.items()])
    return df.select(F.inline(cells))


def top_values_per_field(cells: DataFrame, limits: dict[str, int]) -> DataFrame:
    """The most frequent labels of each field of ``(field, label)`` cells, ties by the smaller label.

    Columns: ``field, position, label, count``; field ``f`` keeps its first
    ``limits[f]`` labels. One aggregate counts every field at once; each
    field's labels are then ranked within that field (a per-task group limit
    keeps at most the largest limit per field before the final ranking).
    """
    counts = cells.groupBy("field", "label").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("field").orderBy(F.desc("count"), F.asc("label"))
    ranked = counts.withColumn("position", F.row_number().over(order).cast("int"))
    kept = ranked.where(F.col("position") <= max(limits.values()))
    per_field = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])
    return kept.where(F.col("position") <= F.element_at(per_field, F.col("field"))).select(
        "field", "position", "label", "count"
    )


def ranked_report(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """A small report with its display order made explicit as a 1-based ``rank_name`` column.

    Meant for reports with one row per column or per rule (their size is
    fixed by a schema), where a single ordered task is cheap; ``order`` must
    break every tie so the ranks are repeatable.
    """
    return df.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def head_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(col(order_by)).limit(n)


def sample_rows(df: DataFrame, row_id: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Exactly ``n`` distinct rows drawn without replacement, repeatable with ``seed``.

    Each row gets a pseudo-random key, a hash of the seed and its unique
    ``row_id``, and the ``n`` smallest keys win; every row has the same chance
    and the same seed and data give the same rows. ``DataFrame.sample`` cannot
    promise an exact count.
    """
    key = F.xxhash64(F.lit(seed), col(row_id))
    return df.withColumn("_draw", key).orderBy("_draw", row_id).limit(n).drop("_draw")
