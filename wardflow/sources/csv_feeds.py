"""Reading feed files as delivered: CSV with a header, every column as text.

Columns are bound by header name, never by position, and a missing named
column refuses the file. Each data line gets ``source_file`` and a 1-based
``source_row`` in file order, which drive "first line wins" rules and the
line numbers in reject messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.schemas import HHS_FEED_COLUMNS, QUALITY_CSV_HEADER


class MissingColumns(ValueError):
    pass


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    # No inference: ids keep leading zeros and 'NA' stays text. The quote
    # character doubles as escape, as in standard CSV.
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add source_file and source_row (1-based, in file order).

    A file is read as byte-range splits, each by one task, and the row id
    assigned on the scan increases in read order within a task. A line's
    number is its position within its split plus the number of lines in the
    file's earlier splits. Only the per-split counts (one row per split) are
    ranked per file, so a large file is numbered by as many tasks as it has
    splits.
    """
    tagged = (
        df.withColumn("source_file", F.col("_metadata.file_name"))
        .withColumn("_split", F.col("_metadata.file_block_start"))
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    splits = tagged.groupBy("source_file", "_split").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(splits, ["source_file", "_split"], "inner").withColumn(
        "source_row", (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).cast("long")
    )
    return numbered.drop("_split", "_rid", "_first", "_n", "_offset")


def _require(df: DataFrame, columns: list[str], path: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumns(f"{path}: missing columns {missing}")


def read_hhs_csv(spark: SparkSession, path: str) -> DataFrame:
    """A weekly capacity CSV as capacity-feed lines (all text)."""
    raw = _read_text_csv(spark, path)
    _require(raw, HHS_FEED_COLUMNS, path)
    lines = number_lines(raw.select(*HHS_FEED_COLUMNS, "_metadata"))
    return lines.select("source_file", "source_row", *HHS_FEED_COLUMNS)


def read_quality_csv(spark: SparkSession, path: str) -> DataFrame:
    """A quality release CSV as quality-feed lines (all text, snake-case names)."""
    raw = _read_text_csv(spark, path)
    _require(raw, list(QUALITY_CSV_HEADER), path)
    renamed = raw.select(
        *[F.col(f"`{src}`").alias(dst) for src, dst in QUALITY_CSV_HEADER.items()], "_metadata"
    )
    lines = number_lines(renamed)
    return lines.select("source_file", "source_row", *QUALITY_CSV_HEADER.values())
