"""Jobs over CSV files as delivered, held as lines of text in
``capacity_csv`` and ``quality_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import clean as C
from wardflow.operators.rules import with_rule_verdict
from wardflow.plans.common import open_tables
from wardflow.plans.loads import appended_rows, load_file, seeded_store
from wardflow.schemas import HHS_FEED_COLUMNS, QUALITY_CSV_HEADER, WEEKLY_OUTPUT_COLUMNS
from wardflow.sources.csv_text import intake_check, read_file
from wardflow.sources.store import TableStore
from wardflow.sources.tables import TableSet


def csv_intake_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered files of both feeds: which cannot be read, and why."""
    t = open_tables(spark, tables_dir)
    checks = {"hhs": ("capacity_csv", HHS_FEED_COLUMNS), "quality": ("quality_csv", list(QUALITY_CSV_HEADER))}
    weekly, quality = (intake_check(t.table(name), columns).withColumn("feed", F.lit(feed)) for feed, (name, columns) in checks.items())
    return weekly.unionByName(quality).select("file_name", "feed", "n_records", "missing", "n_short", "n_long", "readable")


def load_delivered_file(store: TableStore, lines: DataFrame, file_name: str) -> DataFrame:
    """Load one weekly file from its lines; returns the appended facts with their ``source_row``.

    A file that can't be read or that breaks a constraint raises an error and
    changes no table.
    """
    feed = read_file(lines, file_name, HHS_FEED_COLUMNS)
    result = load_file(store, TableSet(store.spark).with_tables(capacity_feed=feed), file_name, "hhs")
    # A load's accepted lines have different keys, by which a fact finds its line.
    accepted = with_rule_verdict(C.clean_hhs(feed)).where("reason is null").select("hospital_pk", "collection_week", "source_row")
    return appended_rows(store, result).join(accepted, ["hospital_pk", "collection_week"]).select("source_row", *WEEKLY_OUTPUT_COLUMNS)


def load_hhs_csv(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Load one delivered weekly file (default: the first by name)."""
    store, feeds = seeded_store(spark, tables_dir)
    lines = feeds.table("capacity_csv")
    return load_delivered_file(store, lines, file or lines.agg(F.min("file_name")).first()[0])
