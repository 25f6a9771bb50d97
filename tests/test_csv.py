"""CSV exports: text survives a write and a read unchanged, quotes, line breaks and padding included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import ArrayType, BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from vaglio.sources.csv import read_csv, write_csv

SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("text", StringType()),
        StructField("words", ArrayType(StringType())),
        StructField("day", DateType()),
        StructField("flag", BooleanType()),
        StructField("x", DoubleType()),
    ]
)

# Made-up rows with the awkward text an export can hold.
ROWS = [
    (1, 'first line\nsecond "quoted" line', ["a", "b"], dt.date(2020, 1, 2), True, 1.5),
    (2, "  padded, with comma; and semicolon  ", [], None, False, None),
    (3, None, ["it's"], dt.date(1999, 12, 31), None, -0.0),
    (4, "", ["x"], None, True, 2.0),
    (5, "ends with backslash \\", [], None, False, 3.0),
    (6, "tab\tand no-break space, àèìòù", ["è"], None, None, None),
]


def test_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for sep in [",", ";"]:
        path = str(tmp_path / f"out{ord(sep)}")
        write_csv(df, path, sep=sep)
        back = read_csv(spark, path, SCHEMA, sep=sep, na_tokens=None)
        got = sorted(tuple(r) for r in back.collect())
        want = sorted(ROWS)
        assert [g[0] for g in got] == [w[0] for w in want]
        for g, w in zip(got, want):
            # Empty text reads back as missing, as pandas reads it.
            assert g[1] == (w[1] or None), (g, w)
            assert g[2:] == w[2:]


def test_na_tokens_are_read_as_missing(spark, tmp_path):
    path = tmp_path / "na.csv"
    path.write_text('row_id,text\n1,NA\n2,nan\n3,"multi\nline"\n4,\n5,"N/A "\n')
    schema = StructType([StructField("row_id", LongType()), StructField("text", StringType())])
    got = sorted(tuple(r) for r in read_csv(spark, str(path), schema).collect())
    assert got == [(1, None), (2, None), (3, "multi\nline"), (4, None), (5, "N/A ")]
