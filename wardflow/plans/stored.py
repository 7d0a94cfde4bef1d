"""Jobs over the stored tables: constraint audits and capacity analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import constraints as K
from wardflow.operators import figures, forecast, nearby
from wardflow.operators import reports as R
from wardflow.operators import trends as T
from wardflow.plans.common import open_tables, resolve_week
from wardflow.plans.loads import seeded_store
from wardflow.sources.tables import STORED_TABLE_NAMES, TableSet

Week = dt.date | str | None


def _stored(t: TableSet) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in STORED_TABLE_NAMES}


def _with_state(t: TableSet) -> DataFrame:
    return R.weekly_with_state(t.weekly_logs, t.hospital, t.locations)


# ------------------------------------------------------------ audits


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_not_null(_stored(open_tables(spark, tables_dir)))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_primary_key(_stored(open_tables(spark, tables_dir)))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_foreign_key(_stored(open_tables(spark, tables_dir)))


def check_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_values(_stored(open_tables(spark, tables_dir)))


# ------------------------------------------------------------ analytics


def state_occupancy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.state_occupancy_trend(_with_state(open_tables(spark, tables_dir)))


def state_capacity_rank(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return T.state_capacity_rank(_with_state(t), resolve_week(t.weekly_logs, week))


def covid_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.covid_week_over_week(_with_state(open_tables(spark, tables_dir)))


def icu_strain_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.icu_strain_streaks(open_tables(spark, tables_dir).weekly_logs)


def top_covid_hospitals(spark: SparkSession, tables_dir: str, week: Week = None, k: int = 10) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return T.top_covid_hospitals(t.weekly_logs, t.hospital, resolve_week(t.weekly_logs, week), k)


def county_bed_totals(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return T.county_bed_totals(t.weekly_logs, t.hospital, resolve_week(t.weekly_logs, week))


def new_hospitals_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.new_hospitals_by_week(open_tables(spark, tables_dir).weekly_logs)


def approx_occupancy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.approx_occupancy_quantiles(_with_state(open_tables(spark, tables_dir)))


def hospital_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.hospital_reporting_gaps(open_tables(spark, tables_dir).weekly_logs)


def hospitals_without_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return T.hospitals_without_quality(t.hospital, t.locations, t.hospital_quality)


def quality_rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.quality_rating_changes(open_tables(spark, tables_dir).hospital_quality)


def nearest_free_icu(spark: SparkSession, tables_dir: str, week: Week = None) -> DataFrame:
    t = open_tables(spark, tables_dir)
    week = resolve_week(t.weekly_logs, week)
    return nearby.nearest_free_icu(t.weekly_logs.where(F.col("collection_week") == F.lit(week)), t.hospital)


def fill_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return figures.fill_reporting_gaps(open_tables(spark, tables_dir).weekly_logs)


def covid_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return forecast.covid_forecast(_with_state(t), resolve_week(t.weekly_logs, None))


# Hospitals with at least so many free ICU beds in one week.
FREE_ICU_BEDS = """
select w.hospital_pk, h.hospital_name, l.city, l.state, w.icu_beds_available_avg - w.icu_beds_occupied_avg as icu_free
from weekly_logs w join hospital h using (hospital_pk) join locations l using (zipcode)
where w.collection_week = :week and w.icu_beds_available_avg - w.icu_beds_occupied_avg >= :beds
"""


def table_query(spark: SparkSession, tables_dir: str, statement: str | None = None, **values: object) -> DataFrame:
    """A caller's SQL over the committed tables by name, with bound values.

    Without a statement: hospitals with at least five free ICU beds in the newest
    loaded week.
    """
    store, t = seeded_store(spark, tables_dir)
    if statement is None:
        statement, values = FREE_ICU_BEDS, {"week": resolve_week(t.weekly_logs, None), "beds": 5} | values
    return store.query(statement, **values)
