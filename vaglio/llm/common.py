"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaglio.session import run_dir

#: What separates words: the space and the controls from tab to carriage return.
BLANK_RUN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a re-read, and a join on the result
    starts from a plain scan, whose skewed partitions adaptive execution can split.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order, as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand rows at a time in this session, so that long ones fit in an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def sampled(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of their key: the same rows on every run."""
    return df.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), key).limit(size)


def with_results(
    documents: DataFrame, inputs: list[Column], keep: tuple[str, ...], compute: Callable[..., list[pa.Array]], results: str
) -> DataFrame:
    """The columns ``keep`` of every row of ``documents`` and the ``results`` computed from its text.

    ``compute`` gets Arrow arrays of the text and of ``inputs``, a batch at a time. The columns
    travel under names of their own, so any name may be kept.
    """
    small_batches(documents.sparkSession)
    others = [c for c in keep if c != "text"]
    own = documents.select(F.col("text").alias("text"), *(x.alias(f"in{k}") for k, x in enumerate(inputs)), *(F.col(c).alias(f"own{k}") for k, c in enumerate(others)))
    passed = 1 + len(inputs)
    schema = ", ".join(["text string"] * ("text" in keep) + [f"{n} {kind}" for n, kind in own.dtypes[passed:]] + [results])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compute(*batch.columns[:passed])
            columns = [*batch.columns[: "text" in keep], *batch.columns[passed:], *found]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])

    found = own.mapInArrow(run, schema)
    named = {c: f"own{k}" for k, c in enumerate(others)} | {"text": "text"}
    return found.select(*(F.col(named[c]).alias(c) for c in keep), *(x.split()[0] for x in results.split(", ")))
