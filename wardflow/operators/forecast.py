"""Forecasts of weekly totals per state, with a backtest of the same method."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 4


def _methods(step: Column) -> list[Column]:
    """Ways to carry a series on by ``step`` weeks: as it is, as the recent mean,
    half way between the two, and along half or all of the recent slope."""
    last, mean, slope = F.col("covid"), F.col("mean"), F.col("slope")
    return [last, mean, (last + mean) / 2, last + slope * step / 2, last + slope * step]


def covid_forecast(with_state: DataFrame, newest: dt.date) -> DataFrame:
    """COVID inpatients per state for the four weeks after ``newest``, and the same
    forecast made four weeks earlier beside what happened.

    The method is chosen for each origin and number of weeks ahead: the one that
    would have missed least over all states and earlier weeks. Only weeks up to
    the origin count, so later ones leave a forecast as it is. A state is carried
    on from its latest known total; forecasts are never negative.
    """
    known = with_state.groupBy("state", "collection_week").agg(F.sum("confirmed_covid_hospitalized_avg").alias("covid")).where("covid is not null")
    # One row per state and week: windows are as long as the calendar.
    by_week = Window.partitionBy("state").orderBy("collection_week")
    recent = by_week.rowsBetween(1 - STEPS, 0)
    days = F.datediff("collection_week", F.first("collection_week").over(recent))
    slope = F.coalesce(F.try_divide(7 * (F.col("covid") - F.first("covid").over(recent)), days), F.lit(0.0))
    traits = known.withColumns({"mean": F.avg("covid").over(recent), "slope": slope})
    ahead = traits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS))))
    carried = ahead.select(
        "state",
        "collection_week",
        "step",
        F.date_add("collection_week", (7 * F.col("step")).cast("int")).alias("week"),
        F.transform(F.array(*_methods(F.col("step"))), lambda v: F.greatest(v, F.lit(0.0))).alias("values"),
    )
    actual = known.select("state", F.col("collection_week").alias("week"), F.col("covid").alias("actual"))
    origins = F.explode(F.array(*[F.lit(newest - dt.timedelta(days=7 * STEPS * i)) for i in (0, 1)]))

    tested = carried.join(actual, ["state", "week"]).withColumn("origin", origins).where("week <= origin")
    misses = F.array(*[F.sum(F.abs(F.col("values")[i] - F.col("actual"))) for i in range(len(_methods(F.lit(1))))])
    chosen = tested.groupBy("origin", "step").agg(misses.alias("misses"))
    chosen = chosen.select("origin", "step", (F.array_position("misses", F.array_min("misses")) - 1).cast("int").alias("method"))

    latest = carried.withColumn("origin", origins).where("collection_week <= origin")
    latest = latest.groupBy("state", "origin", "step").agg(F.max_by("values", "collection_week").alias("values"))
    week = F.date_add("origin", (7 * F.col("step")).cast("int"))
    value = F.get("values", F.coalesce("method", F.lit(0)))
    made = latest.join(chosen, ["origin", "step"], "left").select("state", "origin", week.alias("week"), value.alias("forecast"))
    return made.join(actual, ["state", "week"], "left").select("state", "origin", "week", "forecast", "actual")
