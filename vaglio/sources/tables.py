"""Reading delivered tables and normalising missing-value tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaglio.functions.sql import ident, in_list

# Text that an export uses for a missing value. These are the tokens that
# pandas' CSV reader treats as missing by default; they are matched exactly
# and case-sensitively.
NA_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def na_to_null_sql(name: str, tokens: Iterable[str] = NA_TOKENS) -> str:
    """SQL text: column ``name`` with every exact missing-value token turned into NULL."""
    c = ident(name)
    return f"CASE WHEN {c} IN {in_list(tokens)} THEN NULL ELSE {c} END"


def na_to_null(name: str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Column ``name`` with every exact missing-value token turned into NULL."""
    return F.expr(na_to_null_sql(name, tokens))


def null_na_tokens(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Iterable[str] = NA_TOKENS
) -> DataFrame:
    """Replace exact missing-value tokens by NULL in the given string columns.

    With no column list, every string column is normalised. Column order and
    names are kept; this is a single projection, so it fuses with the scan.
    """
    tokens = tuple(tokens)
    if columns is None:
        targets = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    else:
        targets = set(columns)
    return df.selectExpr(
        *[f"{na_to_null_sql(n, tokens)} AS {ident(n)}" if n in targets else ident(n) for n in df.columns]
    )
