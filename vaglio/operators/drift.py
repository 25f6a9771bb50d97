"""How far the values of each part of a table have moved from those of a reference table.

Number columns are compared by their distributions: the largest difference between the shares of
values up to any number. The reference is summed up by about :data:`CUTS` quantiles for each
column, so that between two of them lies no more than a small share of its values; every value
of the parts is then counted between or at these cuts. Categories are compared by half the sum
of the differences between their shares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaglio.functions.sql import ident, string

#: Quantiles for each column, and the accuracy of their ranks; a difference is off by less than 1 / CUTS + 2 / ACCURACY.
CUTS, ACCURACY = 400, 10_000


def _value_sql(column: str) -> str:
    value = f"CAST({ident(column)} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def _slots(df: DataFrame, group: str | None, columns: Sequence[str], cuts: list[np.ndarray]) -> DataFrame:
    """``part, place, slot, n``: values at (odd slots) and between (even slots) the cuts; slot -1 counts gaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, code = np.unique(np.array(batch.column(0).to_pylist(), dtype=object).astype(str), return_inverse=True)
            for k, edges in enumerate(cuts):
                values = batch.column(k + 1).to_numpy(zero_copy_only=False).astype(float)
                slots = np.where(np.isnan(values), -1, np.searchsorted(edges, values) + np.searchsorted(edges, values, side="right"))
                keys, n = np.unique(code * (2 * len(edges) + 2) + slots + 1, return_counts=True)
                part, slot = np.divmod(keys, 2 * len(edges) + 2)
                columns = [pa.array(parts[part], pa.string()), pa.array(np.full(len(n), k)), pa.array(slot - 1), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "place", "slot", "n"])

    values = df.select(F.col(ident(group)).alias("part") if group else F.lit("").alias("part"), *(F.expr(_value_sql(c)).alias(f"v{k}") for k, c in enumerate(columns)))
    return values.mapInArrow(run, "part string, place long, slot long, n long").groupBy("part", "place", "slot").agg(F.sum("n").alias("n"))


def number_drift(df: DataFrame, reference: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """``part, column_name, n_values, drift`` for each value of ``group`` (never NULL) and number column.

    ``drift`` is 0 for equal distributions and 1 for values that don't overlap; NULL if either side has none.
    """
    shares = ", ".join(str(k / CUTS) for k in range(CUTS + 1))
    found = reference.selectExpr(*(f"percentile_approx({_value_sql(c)}, array({shares}), {ACCURACY}) AS q{k}" for k, c in enumerate(columns))).first()
    cuts = [np.unique(np.array(q or [], dtype=float)) for q in found]
    totals = [np.zeros(2 * len(edges) + 1) for edges in cuts]
    for r in _slots(reference, None, columns, cuts).where("slot >= 0").collect():
        totals[r["place"]][r["slot"]] = r["n"]
    expected = [np.cumsum(t) / max(t.sum(), 1) for t in totals]

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        place, slot, n = rows["place"][0].as_py(), rows["slot"].to_numpy(), rows["n"].to_numpy()
        own = np.zeros(len(expected[place]))
        own[slot[slot >= 0]] = n[slot >= 0]
        known = own.sum() and totals[place].sum()
        drift = float(np.abs(np.cumsum(own) / own.sum() - expected[place]).max()) if known else None
        return pa.table({"part": pa.array([key[0].as_py()]), "place": pa.array([place]), "n_values": pa.array([int(own.sum())]), "drift": pa.array([drift], pa.float64())})

    names = F.array(*map(F.lit, columns))
    scored = _slots(df, group, columns, cuts).groupBy("part", "place").applyInArrow(compare, "part string, place long, n_values long, drift double")
    return scored.select("part", F.get(names, F.col("place").cast("int")).alias("column_name"), "n_values", "drift")


def category_drift(df: DataFrame, reference: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """As :func:`number_drift` for columns of categories; a missing value is one of its own."""

    def shares(table: DataFrame, part: list) -> DataFrame:
        cells = ", ".join(f"named_struct('column_name', {string(c)}, 'value', CAST({ident(c)} AS STRING))" for c in columns)
        counted = table.select(*part, F.expr(f"inline(array({cells}))")).groupBy(*(["part"] if part else []), "column_name", "value").agg(F.count("*").alias("n"))
        return counted

    own, known = shares(df, [F.col(ident(group)).alias("part")]), shares(reference, [])
    size = reference.agg(F.count("*").alias("size"))
    known = known.crossJoin(F.broadcast(size)).select(F.col("column_name").alias("c"), F.col("value").alias("v"), (F.col("n") / F.col("size")).alias("expected"))
    total = own.groupBy("part", "column_name").agg(F.sum("n").alias("total"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_values"))
    met = own.join(total, ["part", "column_name"]).join(known, (F.col("column_name") == F.col("c")) & F.col("value").eqNullSafe(F.col("v")), "left")
    expected = F.coalesce("expected", F.lit(0.0))
    # values that the part lacks make up what is left of the reference's shares
    half = (F.sum(F.abs(F.col("n") / F.col("total") - expected)) + 1 - F.sum(expected)) / 2
    found = met.groupBy("part", "column_name", "n_values").agg(half.alias("drift"))
    drift = F.when(F.col("size") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("drift"))))
    return found.crossJoin(F.broadcast(size)).select("part", "column_name", "n_values", drift.alias("drift"))
