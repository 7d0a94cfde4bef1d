"""Delivered CSV files kept as lines of text: ``file_name, line_no, line``.

One line is one record. Fields are separated by commas and may stand in double
quotes, where a doubled quote means one; white space is kept. A quote that is
never closed reaches to the end of its line. Each file's first line names its
columns, so their order and further columns don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.text import empty_to_null
from wardflow.sources.csv_feeds import MissingColumns

QUOTED = r'"([^"]*+(?:""[^"]*+)*+)(?:"([^,]*+)|\z)'
FIELD = rf",({QUOTED}|[^,]*+)"
# Lines numbered by one task at a time.
BLOCK = 100_000


class LongRecords(ValueError):
    """Records hold more fields than their file has columns."""


def fields(line: Column) -> Column:
    """The fields of a CSV line, in order."""

    def plain(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, QUOTED, 2))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)), plain)


def intake_check(lines: DataFrame, required: list[str]) -> DataFrame:
    """One row per file: its number of records, the ``required`` columns it lacks,
    how many records have fewer or more fields than the header, and whether it can
    be read: no column missing and no record too long."""
    split = lines.select("file_name", "line_no", fields(F.col("line")).alias("fields"), (F.col("line") != "").alias("filled"))
    # Lines are counted by their number of fields, so a large file is reduced before the shuffle.
    sizes = split.groupBy("file_name", F.size("fields").alias("size")).agg(
        F.count_if("filled").alias("n"), F.min(F.struct("line_no", "fields", "filled")).alias("first")
    )
    header = F.first("first").over(Window.partitionBy("file_name").orderBy("first.line_no"))
    told = sizes.withColumn("header", header)
    width = F.size("header.fields")
    files = told.groupBy("file_name").agg(
        F.sum("n").alias("n"),
        F.first("header").alias("header"),
        F.sum(F.when(F.col("size") < width, F.col("n")).otherwise(0)).alias("n_short"),
        F.sum(F.when(F.col("size") > width, F.col("n")).otherwise(0)).alias("n_long"),
    )
    missing = F.array_except(F.array(*[F.lit(c) for c in required]), "header.fields")
    found = files.select("file_name", (F.col("n") - F.col("header.filled").cast("int")).alias("n_records"), missing.alias("missing"), "n_short", "n_long")
    return found.withColumn("readable", (F.size("missing") == 0) & (F.col("n_long") == 0))


def read_file(lines: DataFrame, file_name: str, columns: list[str]) -> DataFrame:
    """One file's records as ``source_file, source_row`` and ``columns``, all text.

    Empty lines are skipped and the others numbered from 1; empty and absent
    fields are null. A file without one of the columns, or with a record longer
    than its header, is refused.
    """
    own = lines.where(F.col("file_name") == file_name)
    first = own.orderBy("line_no").limit(1).select("line_no", fields(F.col("line")).alias("names")).first()
    if first is None:
        raise FileNotFoundError(file_name)
    if missing := [c for c in columns if c not in first["names"]]:
        raise MissingColumns(f"{file_name}: missing columns {missing}")
    records = own.where((F.col("line_no") > first["line_no"]) & (F.col("line") != ""))
    records = records.select("line_no", F.floor(F.col("line_no") / BLOCK).alias("block"), fields(F.col("line")).alias("fields"))
    if long := records.where(F.size("fields") > len(first["names"])).count():
        raise LongRecords(f"{file_name}: {long} records with more fields than columns")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = records.groupBy("block").agg(F.count("*").alias("n")).select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    row = F.row_number().over(Window.partitionBy("block").orderBy("line_no")) + F.col("before")
    numbered = records.join(blocks, "block").withColumn("source_row", row.cast("long"))
    values = [empty_to_null(F.get("fields", F.lit(first["names"].index(c)))).alias(c) for c in columns]
    return numbered.select(F.lit(file_name).alias("source_file"), "source_row", *values)
