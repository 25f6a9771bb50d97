"""Rule-based data quality: per-column rules, violations and the quality report.

A rule names the column it reports on and turns a table into a nullable
reason :class:`~pyspark.sql.Column`: NULL where the row passes. All rules of a
rule set are evaluated in one projection over one scan, and the violations
are unpacked with a generator that emits only the failures, so checking
thirty columns costs one pass.

Two kinds of rule treat missing values differently on purpose: a set rule
fails a missing value, a range or date rule lets it pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from vaglio.functions.sql import ident, in_list, literal, string
from vaglio.operators.columns import col, is_missing_sql
from vaglio.operators.duplicates import duplicate_count, duplicate_rows
from vaglio.operators.profile import missing_counts

NOT_VALIDATED = "not_validated"
UNMATCHED = "unmatched"


def _value_text_sql(df: DataFrame, column: str) -> str:
    """The value as the reason text shows it: ``True``/``False`` for flags, ``nan`` for missing."""
    c = ident(column)
    if isinstance(df.schema[column].dataType, BooleanType):
        return f"coalesce(CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END, 'nan')"
    return f"coalesce(CAST({c} AS STRING), 'nan')"


def _comparable_sql(df: DataFrame, column: str) -> str:
    """The column with NaN treated as missing, so NaN never counts as too large."""
    c = ident(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"
    return c


@dataclass(frozen=True)
class InSet:
    """The value must be one of ``allowed``, matched exactly; missing fails."""

    column: str
    allowed: tuple

    def sql(self, df: DataFrame) -> str:
        if self.column not in df.columns:
            raise ValueError(f"a rule checks {self.column!r}, which is not among the columns {df.columns}")
        c = ident(self.column)
        shown = _value_text_sql(df, self.column)
        opening, closing = string("value '"), string("' not in allowed set")
        message = f"concat({opening}, {shown}, {closing})"
        return f"CASE WHEN NOT coalesce({c} IN {in_list(self.allowed)}, false) THEN {message} END"

    def reason(self, df: DataFrame) -> Column:
        return F.expr(self.sql(df))


@dataclass(frozen=True)
class NumericRange:
    """``low <= value <= high``; reasons ``too small <column>`` and ``too large <column>``; missing passes."""

    column: str
    low: float | None = None
    high: float | None = None

    def sql(self, df: DataFrame) -> str:
        v = _comparable_sql(df, self.column)
        branches = []
        if self.low is not None:
            branches.append(f"WHEN {v} < {literal(self.low)} THEN {string('too small ' + self.column)}")
        if self.high is not None:
            branches.append(f"WHEN {v} > {literal(self.high)} THEN {string('too large ' + self.column)}")
        if not branches:
            return "CAST(NULL AS STRING)"
        return f"CASE {' '.join(branches)} END"

    def reason(self, df: DataFrame) -> Column:
        return F.expr(self.sql(df))


@dataclass(frozen=True)
class DateRange:
    """``earliest <= date <= as_of`` (today when None); reasons ``too_old``/``too_young``; missing passes."""

    column: str
    earliest: dt.date
    as_of: dt.date | None = None

    def sql(self, df: DataFrame) -> str:
        c = ident(self.column)
        latest = literal(self.as_of) if self.as_of is not None else "current_date()"
        return f"CASE WHEN {c} < {literal(self.earliest)} THEN 'too_old' WHEN {c} > {latest} THEN 'too_young' END"

    def reason(self, df: DataFrame) -> Column:
        return F.expr(self.sql(df))


@dataclass(frozen=True)
class CustomRule:
    """A user rule: ``check(df)`` gives the nullable reason for each row.

    The check sees the whole row, so it can compare columns. A NULL result
    means the row passes or the rule has nothing to say about it.
    """

    column: str
    check: Callable[[DataFrame], Column]

    def sql(self, df: DataFrame) -> str | None:
        return None

    def reason(self, df: DataFrame) -> Column:
        return self.check(df).cast("string")


Rule = InSet | NumericRange | DateRange | CustomRule


def applicable(df: DataFrame, rules: Iterable[Rule]) -> list[Rule]:
    """Rules whose column exists in ``df`` (exact, case-sensitive), in rule order."""
    present = set(df.columns)
    return [r for r in rules if r.column in present]


def violations(df: DataFrame, rules: Iterable[Rule], row_id: str) -> DataFrame:
    """Every failing row and column: ``row_id, column_name, reason``.

    A rule that names an absent column is an error; a report leaves such
    rules out beforehand (see :func:`applicable` and :func:`rule_coverage`).
    """
    active = list(rules)
    for rule in active:
        if rule.column not in df.columns:
            raise ValueError(f"a rule checks {rule.column!r}, which is not among the columns {df.columns}")
    if not active:
        spark = df.sparkSession
        row_type = df.schema[row_id].dataType.simpleString()
        return spark.createDataFrame([], f"{ident(row_id)} {row_type}, column_name string, reason string")
    texts = [r.sql(df) for r in active]
    if all(t is not None for t in texts):
        cells = ", ".join(
            f"named_struct('column_name', {string(r.column)}, 'reason', {t})" for r, t in zip(active, texts)
        )
        failed = f"filter(array({cells}), c -> c.reason IS NOT NULL)"
        return df.selectExpr(ident(row_id), f"inline({failed})")
    cells_c = F.array(
        *[F.struct(F.lit(r.column).alias("column_name"), r.reason(df).alias("reason")) for r in active]
    )
    failed = F.filter(cells_c, lambda c: c["reason"].isNotNull())
    return df.select(col(row_id).alias(row_id), F.inline(failed))


def violation_counts(found: DataFrame) -> DataFrame:
    """Per column with violations: ``n_violations, n_too_small, n_too_large``."""
    reason = F.col("reason")
    return found.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_violations"),
        F.count_if(reason.startswith("too small")).alias("n_too_small"),
        F.count_if(reason.startswith("too large")).alias("n_too_large"),
    )


def invalid_columns(found: DataFrame) -> DataFrame:
    """Names of the columns that have at least one violation."""
    return found.select("column_name").distinct()


def rule_coverage(
    spark: SparkSession, columns: Sequence[str], rules: Iterable[Rule], exclude: Iterable[str] = ()
) -> DataFrame:
    """Columns with no rule and rules that name no column.

    Columns: ``column_name, status, position``. Columns without a rule have
    status ``not_validated`` and their position among those rows, from 1, in
    table order; a rule whose column does not exist has status ``unmatched``
    and position 0. Names match case-sensitively. Built from the schema alone.
    """
    skip = set(exclude)
    names = [c for c in columns if c not in skip]
    ruled = {r.column for r in rules}
    rows = [(c, NOT_VALIDATED) for c in names if c not in ruled]
    out = [(c, s, i + 1) for i, (c, s) in enumerate(rows)]
    seen = set()
    for r in rules:
        if r.column not in names and r.column not in seen:
            seen.add(r.column)
            out.append((r.column, UNMATCHED, 0))
    return spark.createDataFrame(out, "column_name string, status string, position int")


@dataclass(frozen=True)
class QualityReport:
    """A data quality report over ``table``; its parts are DataFrames and schema-level lists.

    Reading ``duplicate_rows`` runs a Spark job; the other parts are lazy.

    ``row_id`` identifies rows and is left out of every count. Only the rules
    whose column exists are kept; ``ignore_for_duplicates`` only changes which
    columns decide whether two rows are equal.
    """

    table: DataFrame
    row_id: str
    rules: tuple
    ignore_for_duplicates: tuple = ()

    @property
    def columns(self) -> list[str]:
        return [c for c in self.table.columns if c != self.row_id]

    @property
    def missing_values(self) -> DataFrame:
        """``column_name, n_missing`` for the columns with gaps."""
        return missing_counts(self.table, exclude=[self.row_id])

    @property
    def duplicate_rows(self) -> DataFrame:
        """``row_id, first_row_id`` of the rows equal to an earlier row."""
        return duplicate_rows(self.table, self.row_id, self.ignore_for_duplicates)

    @property
    def n_duplicates(self) -> DataFrame:
        """One row, ``n_duplicates``."""
        return duplicate_count(self.table, self.row_id, self.ignore_for_duplicates)

    @property
    def not_validated(self) -> list[str]:
        """Columns without a rule, in table order."""
        ruled = {r.column for r in self.rules}
        return [c for c in self.columns if c not in ruled]

    @property
    def invalid(self) -> DataFrame:
        """The violations, ``row_id, column_name, reason``."""
        return violations(self.table, self.rules, self.row_id)

    def __getitem__(self, key: str):
        if key in ("missing_values", "duplicate_rows", "not_validated", "invalid"):
            return getattr(self, key)
        return None

    def summary(self) -> DataFrame:
        """One row per finding: ``section, item, n``.

        Sections: ``missing_values`` per column with gaps; ``duplicate_rows``
        with item ``all``; ``not_validated`` per column without a rule
        (n = 0); ``invalid`` per ruled column, zero violations included.
        Missing and violation counts come from one aggregate over the table.
        """
        df = self.table
        names = self.columns
        aggs = [f"count_if({is_missing_sql(df, n)}) AS _m{i}" for i, n in enumerate(names)]
        entries = [
            f"named_struct('section', 'missing_values', 'item', {string(n)}, 'n', _m{i})" for i, n in enumerate(names)
        ]
        texts = [r.sql(df) for r in self.rules]
        if all(t is not None for t in texts):
            aggs += [f"count_if(({t}) IS NOT NULL) AS _v{i}" for i, t in enumerate(texts)]
            counts = df.selectExpr(*aggs)
        else:
            counts = df.agg(
                *[F.expr(a) for a in aggs],
                *[F.count_if(r.reason(df).isNotNull()).alias(f"_v{i}") for i, r in enumerate(self.rules)],
            )
        entries += [
            f"named_struct('section', 'invalid', 'item', {string(r.column)}, 'n', _v{i})"
            for i, r in enumerate(self.rules)
        ]
        found = counts.selectExpr(f"inline(array({', '.join(entries)}))").where(
            "section <> 'missing_values' OR n > 0"
        )
        dups = self.n_duplicates.select(
            F.lit("duplicate_rows").alias("section"), F.lit("all").alias("item"), F.col("n_duplicates").alias("n")
        )
        unchecked = df.sparkSession.createDataFrame(
            [(NOT_VALIDATED, c, 0) for c in self.not_validated], "section string, item string, n bigint"
        )
        return found.unionByName(dups).unionByName(unchecked)


def quality_report(
    df: DataFrame,
    rules: Iterable[Rule] | None,
    row_id: str,
    ignore_for_duplicates: Iterable[str] = (),
) -> QualityReport:
    """A :class:`QualityReport` of ``df`` under ``rules``; no rule set means nothing is validated."""
    return QualityReport(df, row_id, tuple(applicable(df, rules or [])), tuple(ignore_for_duplicates))
