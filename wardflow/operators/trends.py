"""Analytics over the stored tables beyond the dashboard.

Windows are partitioned by hospital or by state only after the data has
been reduced to one row per (key, week), so a partition holds at most one
row per loaded week. Rankings over states run on the per-state result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.measures import fraction

Week = dt.date | str


def _week(week: Week):
    return F.lit(week).cast("date")


def _ratio_of_sums(num: str, den: str):
    both = F.col(num).isNotNull() & F.col(den).isNotNull()
    return fraction(F.sum(F.when(both, F.col(num))), F.sum(F.when(both, F.col(den))))


def state_occupancy_trend(with_state: DataFrame) -> DataFrame:
    """Adult and ICU occupancy per state and week, as a ratio of sums."""
    return with_state.groupBy("state", "collection_week").agg(
        _ratio_of_sums("adult_beds_occupied_avg", "adult_beds_available_avg").alias("adult_occupancy"),
        _ratio_of_sums("icu_beds_occupied_avg", "icu_beds_available_avg").alias("icu_occupancy"),
        F.count(F.lit(1)).alias("n_hospitals"),
    )


def state_capacity_rank(with_state: DataFrame, week: Week) -> DataFrame:
    """States ranked by adult occupancy in one week; ties share a rank.

    The week filter is applied before the aggregation; the ranking window
    then runs over one row per state.
    """
    trend = state_occupancy_trend(with_state.filter(F.col("collection_week") == _week(week)))
    ranked = trend.filter(F.col("adult_occupancy").isNotNull()).withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("adult_occupancy"))).cast("int")
    )
    return ranked.select("state", "adult_occupancy", "rank")


def covid_week_over_week(with_state: DataFrame) -> DataFrame:
    """COVID inpatients per state and week, with the change from the previous loaded week."""
    per_week = with_state.groupBy("state", "collection_week").agg(
        F.sum("confirmed_covid_hospitalized_avg").alias("covid")
    )
    w = Window.partitionBy("state").orderBy("collection_week")
    seq = per_week.withColumns(
        {"previous_week": F.lag("collection_week").over(w), "previous_covid": F.lag("covid").over(w)}
    )
    change = F.col("covid") - F.col("previous_covid")
    return seq.select(
        "state",
        "collection_week",
        "covid",
        "previous_week",
        "previous_covid",
        change.alias("change"),
        fraction(change, F.col("previous_covid")).alias("pct_change"),
    )


def icu_strain_streaks(weekly: DataFrame, threshold: float = 0.9, min_weeks: int = 3) -> DataFrame:
    """Maximal runs of >= min_weeks consecutive weeks with ICU use >= threshold.

    Gaps and islands: a strained week starts a new run unless the previous
    strained week of the hospital is exactly 7 days earlier; a running sum of
    run starts numbers the runs.
    """
    share = fraction(F.col("icu_beds_occupied_avg"), F.col("icu_beds_available_avg"))
    strained = (
        weekly.filter((F.col("icu_beds_available_avg") > 0) & (share >= threshold))
        .select("hospital_pk", "collection_week")
        .distinct()
    )
    w = Window.partitionBy("hospital_pk").orderBy("collection_week")
    starts = strained.withColumn(
        "starts_run",
        F.coalesce(F.datediff("collection_week", F.lag("collection_week").over(w)) != 7, F.lit(True)).cast(
            "int"
        ),
    )
    runs = starts.withColumn("run", F.sum("starts_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy("hospital_pk", "run")
        .agg(
            F.min("collection_week").alias("start_week"),
            F.max("collection_week").alias("end_week"),
            F.count(F.lit(1)).cast("int").alias("n_weeks"),
        )
        .filter(F.col("n_weeks") >= min_weeks)
        .select("hospital_pk", "start_week", "end_week", "n_weeks")
    )


def top_covid_hospitals(weekly: DataFrame, hospital: DataFrame, week: Week, k: int = 10) -> DataFrame:
    """The k hospitals with the most COVID inpatients in one week.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    its k best rows); the rank and the name lookup run on those k rows.
    """
    top = (
        weekly.filter(
            (F.col("collection_week") == _week(week)) & F.col("confirmed_covid_hospitalized_avg").isNotNull()
        )
        .select("hospital_pk", F.col("confirmed_covid_hospitalized_avg").alias("covid"))
        .orderBy(F.desc("covid"), F.asc("hospital_pk"))
        .limit(k)
    )
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("covid"), F.asc("hospital_pk"))).cast("int")
    )
    names = hospital.select("hospital_pk", "hospital_name")
    return ranked.join(names, "hospital_pk", "left").select("rank", "hospital_pk", "hospital_name", "covid")


def county_bed_totals(weekly: DataFrame, hospital: DataFrame, week: Week) -> DataFrame:
    """Adult beds available and occupied per stored county code, for one week."""
    facts = weekly.filter(F.col("collection_week") == _week(week))
    return (
        facts.join(hospital.select("hospital_pk", "fips_code"), "hospital_pk", "inner")
        .groupBy("fips_code")
        .agg(
            F.sum("adult_beds_available_avg").alias("adult_available"),
            F.sum("adult_beds_occupied_avg").alias("adult_occupied"),
            F.count(F.lit(1)).alias("n_hospitals"),
        )
    )


def new_hospitals_by_week(weekly: DataFrame) -> DataFrame:
    """Hospitals reporting for the first time, per week."""
    first = weekly.groupBy("hospital_pk").agg(F.min("collection_week").alias("collection_week"))
    return first.groupBy("collection_week").agg(F.count(F.lit(1)).alias("n_new"))


def approx_occupancy_quantiles(with_state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of adult occupancy per state.

    ``percentile_approx`` keeps a mergeable quantile summary per state, so the
    aggregation is partial on every task; with ``accuracy`` 10,000 the rank
    error is at most N / 10,000.
    """
    share = fraction(F.col("adult_beds_occupied_avg"), F.col("adult_beds_available_avg"))
    values = with_state.select("state", share.alias("v")).filter(F.col("v").isNotNull())
    q = values.groupBy("state").agg(F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        "state", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def hospital_reporting_gaps(weekly: DataFrame) -> DataFrame:
    """Per hospital: span of stored weeks, rows reported and 7-day steps missing.

    The distinct weeks of a hospital are bits of a number for each 64 weeks, so
    rows shrink to a few per hospital and weekday before they are shuffled.
    """
    day = F.unix_date("collection_week")
    week = F.floor(day / 7)
    spans = weekly.where("hospital_pk is not null").groupBy(
        "hospital_pk", F.pmod(day, F.lit(7)).alias("weekday"), F.floor(week / 64).alias("block")
    )
    blocks = spans.agg(
        F.min("collection_week").alias("first"),
        F.max("collection_week").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(week, F.lit(64)).cast("int"))).alias("weeks"),
    )
    weekdays = blocks.groupBy("hospital_pk", "weekday").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum(F.bit_count("weeks")).alias("weeks")
    )
    span = weekdays.groupBy("hospital_pk").agg(
        F.min("first").alias("first_week"),
        F.max("last").alias("last_week"),
        F.sum("n").alias("n_reported"),
        # Those on the weekday of the first week.
        F.min_by("weeks", "first").alias("n_on_grid"),
    )
    steps = F.floor(F.datediff("last_week", "first_week") / 7) + 1
    return span.where("first_week is not null").select(
        "hospital_pk",
        "first_week",
        "last_week",
        "n_reported",
        (steps - F.col("n_on_grid")).cast("long").alias("n_missing"),
    )


def hospitals_without_quality(hospital: DataFrame, locations: DataFrame, hospital_quality: DataFrame) -> DataFrame:
    """Stored hospitals with no quality row, with their stored state."""
    missing = hospital.join(hospital_quality.select("hospital_pk"), "hospital_pk", "left_anti")
    return missing.join(locations.select("zipcode", "state"), "zipcode", "left").select("hospital_pk", "state")


def quality_rating_changes(hospital_quality: DataFrame) -> DataFrame:
    """Stored ratings that differ from the hospital's previous release."""
    w = Window.partitionBy("hospital_pk").orderBy("date_updated")
    seq = hospital_quality.select("hospital_pk", "date_updated", "quality_rating").withColumns(
        {"previous_date": F.lag("date_updated").over(w), "previous_rating": F.lag("quality_rating").over(w)}
    )
    return seq.filter(
        F.col("previous_date").isNotNull() & ~F.col("quality_rating").eqNullSafe(F.col("previous_rating"))
    ).select("hospital_pk", "date_updated", "quality_rating", "previous_date", "previous_rating")
