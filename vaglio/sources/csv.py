"""CSV exports: a reader that keeps text byte for byte and a matching writer.

Spark's CSV defaults differ from what exports of this kind need: quotes inside
quoted fields are doubled rather than backslash-escaped, padding must survive a
write, and quoted fields may span lines. The reader and writer here set those
options once, so a table written with :func:`write_csv` reads back unchanged
with :func:`read_csv`.

A multi-line CSV file cannot be split between tasks, so large deliveries should
arrive as many files; read them once and keep working from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, StringType, StructField, StructType

from vaglio.functions.sql import ident
from vaglio.sources.tables import NA_TOKENS, null_na_tokens


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    sep: str = ",",
    multiline: bool = True,
    na_tokens: tuple[str, ...] | None = NA_TOKENS,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read a CSV export with a header under an explicit schema.

    Doubled quotes inside quoted fields are unescaped, quoted fields may span
    lines, and no field is trimmed. Fields read as text that equal a
    missing-value token become NULL (pass ``na_tokens=None`` to keep them).
    Array columns of the schema are read as JSON text and parsed.
    """
    read_fields = [
        StructField(f.name, StringType(), True) if isinstance(f.dataType, ArrayType) else f
        for f in schema.fields
    ]
    df = (
        spark.read.options(
            header=True,
            sep=sep,
            quote='"',
            escape='"',
            multiLine=multiline,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            mode=mode,
            dateFormat="yyyy-MM-dd",
            encoding="UTF-8",
        )
        .schema(StructType(read_fields))
        .csv(path)
    )
    text_columns = [f.name for f in read_fields if isinstance(f.dataType, StringType)]
    if na_tokens is not None:
        df = null_na_tokens(df, text_columns, na_tokens)
    arrays = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, ArrayType)}
    if arrays:
        df = df.select(
            *[
                F.coalesce(F.from_json(F.col(f"`{n}`"), arrays[n]), F.array().cast(arrays[n])).alias(n)
                if n in arrays
                else F.col(f"`{n}`")
                for n in df.columns
            ]
        )
    return df


# What the non-missing text of a column must look like for each type, narrowest type first.
_TYPE_TESTS = {
    "boolean": "{c} IN ('True', 'true', 'TRUE', 'False', 'false', 'FALSE')",
    "bigint": "({c} RLIKE '^ *[+-]?[0-9]+ *$' AND try_cast({c} AS BIGINT) IS NOT NULL)",
    "double": "{c} RLIKE '^ *[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)? *$'",
}


def infer_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type that every non-missing value of each text column fits, from one pass over all rows.

    A column without any value is double; text that fits no narrower type is string.
    """
    tests = [
        F.struct(*[F.expr(f"coalesce(bool_and({test.format(c=ident(n))}) FILTER (WHERE {ident(n)} IS NOT NULL), {kind == 'double'})").alias(kind) for kind, test in _TYPE_TESTS.items()]).alias(f"c{i}")
        for i, n in enumerate(df.columns)
    ]
    fits = df.agg(*tests).first()
    return {n: next((kind for kind in _TYPE_TESTS if fits[i][kind]), "string") for i, n in enumerate(df.columns)}


def read_csv_inferred(spark: SparkSession, path: str, *, sep: str = ",") -> DataFrame:
    """Read a CSV export of which only the header is known, with the types that all its values fit.

    Missing-value tokens become NULL and do not affect a type; no other value is lost.
    """
    header = spark.read.options(header=True, sep=sep, quote='"', escape='"', multiLine=True).csv(path).columns
    text = read_csv(spark, path, StructType([StructField(n, StringType(), True) for n in header]), sep=sep)
    types = infer_types(text)
    return text.select(*[F.expr(f"CAST({ident(n)} AS {types[n]})").alias(n) for n in header])


def column_types(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, non_null`` of every column, positions from 1."""
    cells = [
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("column_name"), F.lit(kind).alias("data_type"), F.count(F.col(ident(n))).alias("non_null"))
        for i, (n, kind) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(*cells).alias("found")).select(F.inline("found"))


def csv_ready(df: DataFrame) -> DataFrame:
    """Turn the columns of ``df`` into text the CSV writer can store and read back.

    Arrays become JSON arrays, dates ``yyyy-MM-dd`` and booleans ``true`` or
    ``false``; other columns are left to the writer.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, ArrayType):
            c = F.to_json(c)
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    quote_all: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as CSV files with a header below ``path``.

    By default an existing ``path`` is an error; ``mode`` takes Spark's save
    modes for callers that mean to append or replace.

    NULL becomes an empty field and the empty string a quoted empty field
    (both read back as missing, as pandas reads them);
    fields holding the separator, a quote or a line break are quoted with inner
    quotes doubled; padding is kept. Arrays, dates and booleans are written as
    :func:`csv_ready` describes. Spark writes one file per task.
    """
    (
        csv_ready(df)
        .write.mode(mode)
        .options(
            header=True,
            sep=sep,
            quote='"',
            escape='"',
            quoteAll=quote_all,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            nullValue="",
            encoding="UTF-8",
            lineSep="\n",
        )
        .csv(path)
    )
