"""The weekly dashboard: lookups, joins, per-week aggregations and long forms.

Every report is a lazy DataFrame. Week filters are applied to the fact table
before any join, so on a table partitioned by ``collection_week`` they prune
partitions and on a plain Parquet file they skip row groups. Dimension joins
are plain equi-joins: Catalyst broadcasts the dimension while its estimated
size is under the broadcast threshold and falls back to a sort-merge join
beyond it. The only explicit broadcast is the list of at most ``n`` weeks.

Sort order follows the dashboard's SQL conventions: nulls sort last when
ascending and first when descending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import (
    emergency_group,
    is_rated,
    occupancy_columns,
    rating_number,
    total_occupied,
)
from wardflow.schemas import MEASURES, QUALITY_OUTPUT_COLUMNS

Week = dt.date | str


def _week(week: Week) -> Column:
    return F.lit(week).cast("date")


# ---------------------------------------------------------------- lookups


def hospital_directory(hospital: DataFrame, locations: DataFrame) -> DataFrame:
    """Each stored hospital with the city, state and ZIP of its stored location."""
    return hospital.join(locations, "zipcode", "inner").select(
        "hospital_pk", "hospital_name", "address", "city", "state", "zipcode"
    )


def weekly_with_state(weekly: DataFrame, hospital: DataFrame, locations: DataFrame) -> DataFrame:
    """Weekly facts with the state of the hospital's current location."""
    states = hospital_directory(hospital, locations).select("hospital_pk", "state")
    return weekly.join(states, "hospital_pk", "inner").select(
        "hospital_pk", "collection_week", "state", *MEASURES
    )


def latest_quality(hospital_quality: DataFrame) -> DataFrame:
    """The newest quality row of each hospital.

    A per-key maximum of (date_updated, row): a partial aggregation on each
    task keeps one row per hospital before the shuffle, so a hospital with
    many releases never concentrates in one task.
    """
    rest = [c for c in QUALITY_OUTPUT_COLUMNS if c not in ("hospital_pk", "date_updated")]
    newest = hospital_quality.groupBy("hospital_pk").agg(
        F.max(F.struct("date_updated", *rest)).alias("q")
    )
    return newest.select("hospital_pk", *[F.col(f"q.{c}").alias(c) for c in ["date_updated", *rest]])


def weekly_with_quality(weekly: DataFrame, latest: DataFrame) -> DataFrame:
    """Weekly facts with the latest rating, ownership and emergency flag."""
    return weekly.join(
        latest.select("hospital_pk", "quality_rating", "type_of_ownership", "emergency_services"),
        "hospital_pk",
        "inner",
    ).select(
        "hospital_pk",
        "collection_week",
        "quality_rating",
        "type_of_ownership",
        "emergency_services",
        *MEASURES,
    )


# ---------------------------------------------------------------- weeks


def get_weeks(weekly: DataFrame) -> DataFrame:
    """Loaded weeks, newest first."""
    return weekly.select(F.col("collection_week").alias("week")).distinct().orderBy(F.desc("week"))


def get_states(locations: DataFrame) -> DataFrame:
    """States present in locations, ascending."""
    return locations.select("state").distinct().orderBy(F.asc_nulls_last("state"))


def default_week(weekly: DataFrame) -> DataFrame:
    """One row: the newest loaded week (null for an empty table)."""
    return weekly.agg(F.max("collection_week").alias("week"))


def last_n_weeks(weekly: DataFrame, week: Week, n: int = 5) -> DataFrame:
    """The n newest loaded weeks at or before week (loaded weeks, not a date range)."""
    return (
        weekly.filter(F.col("collection_week") <= _week(week))
        .select(F.col("collection_week").alias("week"))
        .distinct()
        .orderBy(F.desc("week"))
        .limit(n)
    )


def weekly_in_last_weeks(weekly: DataFrame, week: Week, n: int = 5) -> DataFrame:
    """Weekly facts of the n newest loaded weeks at or before week.

    The week list has at most n rows, so broadcasting it is always safe;
    the semi join then filters the fact scan with no shuffle.
    """
    weeks = F.broadcast(last_n_weeks(weekly, week, n))
    return weekly.join(weeks, F.col("collection_week") == weeks["week"], "left_semi")


def weekly_records_summary(weekly: DataFrame) -> DataFrame:
    """Rows loaded per week, oldest first."""
    return (
        weekly.groupBy("collection_week")
        .agg(F.count(F.lit(1)).alias("records_loaded"))
        .orderBy("collection_week")
    )


# ---------------------------------------------------------------- reports


def bed_summary_5_weeks(
    weekly: DataFrame, hospital: DataFrame, locations: DataFrame, week: Week, n: int = 5
) -> DataFrame:
    """Bed totals per state for the n newest loaded weeks up to week."""
    rows = weekly_with_state(weekly_in_last_weeks(weekly, week, n), hospital, locations)
    return (
        rows.groupBy("state", F.col("collection_week").alias("week"))
        .agg(
            F.sum("adult_beds_available_avg").alias("adult_beds_available"),
            F.sum("adult_beds_occupied_avg").alias("adult_beds_used"),
            F.sum("pediatric_beds_available_avg").alias("pediatric_beds_available"),
            F.sum("pediatric_beds_occupied_avg").alias("pediatric_beds_used"),
            F.sum("confirmed_covid_hospitalized_avg").alias("covid_beds_used"),
        )
        .orderBy(F.asc_nulls_last("state"), F.desc_nulls_first("week"))
    )


def beds_fraction_by_quality(
    weekly: DataFrame, hospital: DataFrame, locations: DataFrame, latest: DataFrame, week: Week
) -> DataFrame:
    """Mean per-hospital share of beds in use in one week, by latest rating."""
    facts = weekly.filter(F.col("collection_week") == _week(week))
    rows = weekly_with_state(facts, hospital, locations).join(
        latest.select("hospital_pk", "quality_rating"), "hospital_pk", "inner"
    )
    fractions = occupancy_columns()
    return (
        rows.select("quality_rating", *[c.alias(n) for n, c in fractions.items()])
        .groupBy("quality_rating")
        .agg(*[F.avg(n).alias(n) for n in fractions], F.count(F.lit(1)).alias("num_hospitals"))
        .orderBy(F.asc_nulls_last("quality_rating"))
    )


def beds_used_over_time(
    weekly: DataFrame, hospital: DataFrame, locations: DataFrame, week: Week
) -> DataFrame:
    """All beds and COVID beds in use per week, every loaded week up to week."""
    facts = weekly.filter(F.col("collection_week") <= _week(week))
    rows = weekly_with_state(facts, hospital, locations)
    return (
        rows.groupBy("collection_week")
        .agg(
            F.sum(total_occupied()).alias("all"),
            F.sum("confirmed_covid_hospitalized_avg").alias("covid"),
        )
        .orderBy("collection_week")
    )


def avg_quality_by_state(hospital: DataFrame, locations: DataFrame, latest: DataFrame) -> DataFrame:
    """Mean latest rating per state, with how many hospitals are rated."""
    rows = hospital_directory(hospital, locations).join(
        latest.select("hospital_pk", "quality_rating"), "hospital_pk", "inner"
    )
    return (
        rows.groupBy("state")
        .agg(
            F.avg(rating_number()).alias("avg_quality_rating"),
            F.count_if(is_rated()).alias("num_hospitals_rated"),
            F.count(F.lit(1)).alias("total_hospitals"),
        )
        .orderBy(F.desc_nulls_last("avg_quality_rating"), F.asc_nulls_last("state"))
    )


def covid_by_ownership(weekly: DataFrame, latest: DataFrame, week: Week) -> DataFrame:
    """Total COVID inpatients per week and latest ownership, up to week."""
    facts = weekly.filter(F.col("collection_week") <= _week(week))
    rows = facts.join(latest.select("hospital_pk", "type_of_ownership"), "hospital_pk", "inner")
    return (
        rows.groupBy("collection_week", "type_of_ownership")
        .agg(F.sum("confirmed_covid_hospitalized_avg").alias("covid_cases"))
        .orderBy("collection_week", F.asc_nulls_last("type_of_ownership"))
    )


def beds_by_emergency_services(
    weekly: DataFrame, hospital: DataFrame, locations: DataFrame, latest: DataFrame, week: Week
) -> DataFrame:
    """Beds in use per state and latest emergency flag, for one week."""
    facts = weekly.filter(F.col("collection_week") == _week(week))
    rated = facts.join(latest.select("hospital_pk", "emergency_services"), "hospital_pk", "inner")
    states = hospital_directory(hospital, locations).select("hospital_pk", "state")
    return (
        rated.join(states, "hospital_pk", "inner")
        .groupBy("state", "emergency_services")
        .agg(
            F.sum("adult_beds_occupied_avg").alias("adult_beds_in_use"),
            F.sum("pediatric_beds_occupied_avg").alias("pediatric_beds_in_use"),
            F.sum("icu_beds_occupied_avg").alias("icu_beds_in_use"),
            F.sum("confirmed_covid_hospitalized_avg").alias("covid_beds_in_use"),
        )
        .orderBy(F.asc_nulls_last("state"), F.desc_nulls_first("emergency_services"))
    )


def emergency_labels(by_emergency: DataFrame) -> DataFrame:
    """The per-state emergency table with the flag shown as Yes, No or null."""
    return by_emergency.select(
        "state",
        emergency_group().alias("emergency_group"),
        "adult_beds_in_use",
        "pediatric_beds_in_use",
        "icu_beds_in_use",
        "covid_beds_in_use",
    )


def national_emergency_totals(by_emergency: DataFrame) -> DataFrame:
    """National beds in use for hospitals with and without emergency services.

    Rows with an unknown flag are dropped; an all-null total is 0.
    """
    cols = ["adult_beds_in_use", "pediatric_beds_in_use", "icu_beds_in_use"]
    return (
        by_emergency.filter(F.col("emergency_services").isNotNull())
        .groupBy(emergency_group().alias("emergency_group"))
        .agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in cols])
        .orderBy("emergency_group")
    )


# ---------------------------------------------------------------- long forms


def fraction_by_quality_long(by_quality: DataFrame) -> DataFrame:
    """The bed-use-by-rating table, one row per rating and bed type (nulls kept)."""
    return by_quality.unpivot(
        ["quality_rating"], ["adult", "pediatric", "icu", "total"], "bed_type", "avg_fraction_used"
    )


def beds_over_time_long(over_time: DataFrame) -> DataFrame:
    """All and COVID beds in use per week, one row per week and kind."""
    return over_time.unpivot(["collection_week"], ["all", "covid"], "bed_type", "beds_used")


BED_TYPE_LABELS = {
    "adult_beds_in_use": "Adult",
    "pediatric_beds_in_use": "Pediatric",
    "icu_beds_in_use": "ICU",
}


def emergency_totals_long(totals: DataFrame) -> DataFrame:
    """National totals by emergency group, one row per readable bed type."""
    long = totals.unpivot(["emergency_group"], list(BED_TYPE_LABELS), "bed_type", "beds_in_use")
    label = F.col("bed_type")
    for src, dst in BED_TYPE_LABELS.items():
        label = F.when(F.col("bed_type") == src, F.lit(dst)).otherwise(label)
    return long.select("emergency_group", label.alias("bed_type"), "beds_in_use")
