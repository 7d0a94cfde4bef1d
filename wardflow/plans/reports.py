"""Dashboard jobs: each takes (spark, tables_dir[, week, ...])."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.measures import occupancy_columns, rating_number, total_available, total_occupied
from wardflow.operators import reports as R
from wardflow.plans.common import open_tables, resolve_week
from wardflow.schemas import WEEKLY_OUTPUT_COLUMNS
from wardflow.sources.tables import TableSet

Week = dt.date | str | None


def _latest(t: TableSet) -> DataFrame:
    return R.latest_quality(t.hospital_quality)


def hospital_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.hospital_directory(t.hospital, t.locations)


def weekly_with_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.weekly_with_state(t.weekly_logs, t.hospital, t.locations)


def latest_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return _latest(t)


def weekly_with_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.weekly_with_quality(t.weekly_logs, _latest(t))


def get_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.get_weeks(open_tables(spark, tables_dir).weekly_logs)


def get_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.get_states(open_tables(spark, tables_dir).locations)


def default_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.default_week(open_tables(spark, tables_dir).weekly_logs)


def last_n_weeks(spark: SparkSession, tables_dir: str, week: Week = None, n: int = 5) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.last_n_weeks(t.weekly_logs, resolve_week(t.weekly_logs, week), n)


def weekly_in_last_weeks(spark: SparkSession, tables_dir: str, week: Week = None, n: int = 5) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.weekly_in_last_weeks(t.weekly_logs, resolve_week(t.weekly_logs, week), n).select(
        *WEEKLY_OUTPUT_COLUMNS
    )


def weekly_records_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekly_records_summary(open_tables(spark, tables_dir).weekly_logs)


def bed_summary_5_weeks(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.bed_summary_5_weeks(t.weekly_logs, t.hospital, t.locations, resolve_week(t.weekly_logs, week))


def beds_fraction_by_quality(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.beds_fraction_by_quality(
        t.weekly_logs, t.hospital, t.locations, _latest(t), resolve_week(t.weekly_logs, week)
    )


def beds_used_over_time(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.beds_used_over_time(t.weekly_logs, t.hospital, t.locations, resolve_week(t.weekly_logs, week))


def avg_quality_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.avg_quality_by_state(t.hospital, t.locations, _latest(t))


def covid_by_ownership(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.covid_by_ownership(t.weekly_logs, _latest(t), resolve_week(t.weekly_logs, week))


def beds_by_emergency_services(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return R.beds_by_emergency_services(
        t.weekly_logs, t.hospital, t.locations, _latest(t), resolve_week(t.weekly_logs, week)
    )


def emergency_labels(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    return R.emergency_labels(beds_by_emergency_services(spark, tables_dir, week))


def national_emergency_totals(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    return R.national_emergency_totals(beds_by_emergency_services(spark, tables_dir, week))


def fraction_by_quality_long(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    return R.fraction_by_quality_long(beds_fraction_by_quality(spark, tables_dir, week))


def beds_over_time_long(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    return R.beds_over_time_long(beds_used_over_time(spark, tables_dir, week))


def emergency_totals_long(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    return R.emergency_totals_long(national_emergency_totals(spark, tables_dir, week))


# ------------------------------------------------------------ per-row measures


def occupancy_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = open_tables(spark, tables_dir).weekly_logs
    return w.select("hospital_pk", "collection_week", *[c.alias(n) for n, c in occupancy_columns().items()])


def total_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = open_tables(spark, tables_dir).weekly_logs
    return w.select(
        "hospital_pk",
        "collection_week",
        total_available().alias("total_available"),
        total_occupied().alias("total_occupied"),
    )


def rating_to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = open_tables(spark, tables_dir).hospital_quality
    return q.select("hospital_pk", "date_updated", rating_number().alias("rating_number"))


# ------------------------------------------------------------ the whole page


def weekly_report_datasets(t: TableSet, week: dt.date | None, cache_lookup: bool = True) -> dict[str, DataFrame]:
    """Every dashboard dataset for one week, sharing one latest-quality lookup.

    The lookup is one row per hospital. With ``cache_lookup`` it is cached,
    so datasets evaluated one after another compute it once (the caller
    unpersists it when done); within a single plan (see ``weekly_report``)
    Spark reuses its exchange instead.
    """
    w, h, loc = t.weekly_logs, t.hospital, t.locations
    latest = R.latest_quality(t.hospital_quality)
    if cache_lookup:
        latest = latest.cache()
    by_quality = R.beds_fraction_by_quality(w, h, loc, latest, week)
    over_time = R.beds_used_over_time(w, h, loc, week)
    by_emergency = R.beds_by_emergency_services(w, h, loc, latest, week)
    totals = R.national_emergency_totals(by_emergency)
    return {
        "get_weeks": R.get_weeks(w),
        "weekly_records_summary": R.weekly_records_summary(w),
        "bed_summary_5_weeks": R.bed_summary_5_weeks(w, h, loc, week),
        "beds_fraction_by_quality": by_quality,
        "beds_used_over_time": over_time,
        "avg_quality_by_state": R.avg_quality_by_state(h, loc, latest),
        "covid_by_ownership": R.covid_by_ownership(w, latest, week),
        "beds_by_emergency_services": by_emergency,
        "emergency_labels": R.emergency_labels(by_emergency),
        "fraction_by_quality_long": R.fraction_by_quality_long(by_quality),
        "beds_over_time_long": R.beds_over_time_long(over_time),
        "emergency_totals_long": R.emergency_totals_long(totals),
    }


def weekly_report(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    """One row per dashboard dataset with its number of rows."""
    t = open_tables(spark, tables_dir)
    datasets = weekly_report_datasets(t, resolve_week(t.weekly_logs, week), cache_lookup=False)
    counts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        for name, df in datasets.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
