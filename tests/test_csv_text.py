"""CSV text held as lines, against Python's own reader."""

from __future__ import annotations

import csv

import pytest
from wardflow.sources import csv_text

SCHEMA = "file_name string, line_no long, line string"
ODD = ['a,"b, c",d', '"""The"" Inn",,x', '"",""', ",", " a ,\tb", '"cut off, in the middle', 'mid"quote,"a"b,c', "x" * 50_000 + ',"' + 'y""' * 20_000 + '"', "é,ü"]


def test_fields(spark):
    rows = spark.createDataFrame([(line,) for line in ODD], "line string").select("line", csv_text.fields(rows_line()).alias("f")).collect()
    assert {r.line: r.f for r in rows} == {line: next(csv.reader([line])) for line in ODD}


def rows_line():
    from pyspark.sql import functions as F

    return F.col("line")


def test_intake_check(spark):
    files = {
        "good": ["b,a,more", "1,2,3", "", '"1,5",2,3'],
        "lacks": ["a,B", "1,2", "1"],
        "long": ["a,b", "1,2,3", "1", "1,2", "x,y,z,"],
        "bare": ["a,b"],
    }
    lines = [(f, i, x) for f, xs in files.items() for i, x in reversed(list(enumerate(xs, 1)))]
    found = csv_text.intake_check(spark.createDataFrame(lines, SCHEMA), ["a", "b"]).collect()
    assert {tuple(r[:2]) + (tuple(r[2]),) + tuple(r[3:]) for r in found} == {
        ("good", 2, (), 0, 0, True),
        ("lacks", 2, ("b",), 1, 0, False),
        ("long", 4, (), 1, 2, False),
        ("bare", 0, (), 0, 0, True),
    }


def delivered(spark, name: str, rows: list[dict], columns: list[str], extra: str = ""):
    text = [",".join(columns), *("" if r is None else ",".join(r.get(c, "") for c in columns) + extra for r in rows)]
    return spark.createDataFrame([(name, i, x) for i, x in enumerate(text, 1)], SCHEMA)
