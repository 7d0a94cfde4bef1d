"""Helpers shared by the named jobs."""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import configure
from wardflow.sources.tables import TableSet


def open_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    configure(spark)
    return TableSet.at(spark, tables_dir)


def resolve_week(weekly: DataFrame, week: dt.date | str | None) -> dt.date | None:
    """The given week, or the newest loaded week when none is given.

    Resolving the default is one tiny aggregate (a single column of the
    fact table); the week is then a literal, so later filters reach the scan
    as pushed filters and partition filters.
    """
    if week is not None:
        return dt.date.fromisoformat(week) if isinstance(week, str) else week
    return weekly.agg(F.max("collection_week")).first()[0]


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, used by tests."""
    return resources.files("wardflow.plans").joinpath("sql", f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files("wardflow.plans").joinpath("sql", f"{name}.sql").is_file()
