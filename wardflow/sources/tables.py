"""Reading the stored tables and the raw feeds.

A table directory holds one Parquet dataset per table, named
``{table}.parquet`` (a file or a folder of part files). ``TableSet`` opens
them lazily, so every query reads only the columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ["capacity_feed", "quality_feed", "feed_files"]
STORED_TABLE_NAMES = ["locations", "hospital", "weekly_logs", "hospital_quality"]


@dataclass
class TableSet:
    """Named DataFrames for the four stored tables and the three feed tables."""

    spark: SparkSession
    directory: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> "TableSet":
        return cls(spark, directory.rstrip("/"))

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.directory is None:
            raise KeyError(f"no table {name!r} in this table set")
        return self.spark.read.parquet(f"{self.directory}/{name}.parquet")

    def with_tables(self, **tables: DataFrame) -> "TableSet":
        merged = dict(self.overrides)
        merged.update(tables)
        return TableSet(self.spark, self.directory, merged)

    @property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @property
    def hospital(self) -> DataFrame:
        return self.table("hospital")

    @property
    def weekly_logs(self) -> DataFrame:
        return self.table("weekly_logs")

    @property
    def hospital_quality(self) -> DataFrame:
        return self.table("hospital_quality")

    @property
    def capacity_feed(self) -> DataFrame:
        return self.table("capacity_feed")

    @property
    def quality_feed(self) -> DataFrame:
        return self.table("quality_feed")

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")
