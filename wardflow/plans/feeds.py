"""Jobs over the raw feeds: cleaning, quarantine, merges and feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import clean as C
from wardflow.operators import feed_audit as A
from wardflow.operators import facilities, figures
from wardflow.operators import history as H
from wardflow.operators import merge as M
from wardflow.operators import rules as RU
from wardflow.plans.common import open_tables
from wardflow.schemas import HHS_OWNED, HOSPITAL_COLUMNS
from wardflow.sources.tables import TableSet

# Feed order for "first line wins": file arrival, then file name, then line.
FEED_ORDER = ["arrived_at", "source_file", "source_row"]
# "Latest file wins, first line within it", as a maximum.
LATEST_FILE_FIRST_LINE = ["arrived_at", "source_file", "neg_row"]


def clean_hhs_lines(t: TableSet) -> DataFrame:
    return C.clean_hhs(t.capacity_feed)


def ordered_hhs_lines(t: TableSet) -> DataFrame:
    """Cleaned capacity lines with their file's arrival time."""
    arrivals = t.feed_files.select(F.col("file_name").alias("source_file"), "arrived_at")
    return (
        clean_hhs_lines(t)
        .join(arrivals, "source_file", "left")
        .withColumn("neg_row", -F.col("source_row"))
    )


def deduped_hospitals(t: TableSet) -> DataFrame:
    return M.dedupe_hospitals(ordered_hhs_lines(t), LATEST_FILE_FIRST_LINE, HHS_OWNED)


# ------------------------------------------------------------ cleaning


def clean_hhs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_hhs_lines(open_tables(spark, tables_dir))


def clean_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return C.clean_quality(t.quality_feed, t.feed_files)


def quality_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.quality_release_dates(open_tables(spark, tables_dir).feed_files)


# ------------------------------------------------------------ capacity rules


def weekly_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.weekly_rule_rejects(clean_hhs_lines(open_tables(spark, tables_dir)))


def accepted_weekly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.accepted_weekly_rows(clean_hhs_lines(open_tables(spark, tables_dir)))


def reject_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RU.reject_counts_by_file(clean_hhs_lines(open_tables(spark, tables_dir)))


# ------------------------------------------------------------ dimensions


def new_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return M.new_locations(clean_hhs_lines(t), t.locations)


def incomplete_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return M.incomplete_locations(clean_hhs_lines(t), t.locations)


def quality_incomplete_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return M.incomplete_locations(C.clean_quality_lines(t.quality_feed), t.locations)


def dedupe_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped_hospitals(open_tables(spark, tables_dir)).select(*HOSPITAL_COLUMNS)


def new_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return deduped_hospitals(t).join(t.hospital.select("hospital_pk"), "hospital_pk", "left_anti").select(
        *HOSPITAL_COLUMNS
    )


def changed_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return M.changed_hospitals(deduped_hospitals(t), t.hospital, HHS_OWNED)


def hospital_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hospital_history(ordered_hhs_lines(open_tables(spark, tables_dir)), LATEST_FILE_FIRST_LINE)


# ------------------------------------------------------------ feed audits


def duplicate_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    columns = ["hospital_pk", "hospital_name", "address", "zipcode"]
    sources = [t.hospital, clean_hhs_lines(t), C.clean_quality_lines(t.quality_feed)]
    stored, weekly, quality = (s.select(*columns) for s in sources)
    return facilities.duplicate_facilities(stored.unionByName(weekly).unionByName(quality))


def implausible_figures(spark: SparkSession, tables_dir: str, k: float = 10) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return figures.implausible_figures(clean_hhs_lines(t), t.weekly_logs, k)


def duplicate_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_feed_lines(open_tables(spark, tables_dir).capacity_feed)


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return A.late_feed_rows(clean_hhs_lines(t), t.weekly_logs)


def feed_file_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return A.feed_file_lateness(clean_hhs_lines(t), t.feed_files)


def zip_city_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return A.zip_city_conflicts(clean_hhs_lines(t), t.locations)


def hospital_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return A.hospital_name_changes(clean_hhs_lines(t), t.feed_files)


def feed_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return A.feed_key_conflicts(clean_hhs_lines(t), t.weekly_logs)


def quality_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return A.quality_key_conflicts(C.clean_quality(t.quality_feed, t.feed_files), t.hospital_quality)


def unmatched_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return A.unmatched_facilities(t.capacity_feed, t.quality_feed, t.hospital_quality, t.weekly_logs)


def approx_hospitals_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_hospitals_per_state(open_tables(spark, tables_dir).capacity_feed)
