"""Hospital details over time, as versions with a span of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.schemas import HHS_OWNED


def hospital_history(ordered_lines: DataFrame, order: list[str]) -> DataFrame:
    """One row per hospital and run of reported weeks with equal details.

    A week's details come from its greatest line by ``order``. Details compare
    exactly, two nulls being equal. ``valid_to`` is the first week of the next
    version, null for the last; details that return form a new version.
    """
    details = F.struct(*HHS_OWNED)
    # One row per hospital and week, so a hospital's window is no longer than the calendar.
    weeks = ordered_lines.groupBy("hospital_pk", "collection_week").agg(F.max(F.struct(*order, details.alias("details"))).alias("line"))
    by_week = Window.partitionBy("hospital_pk").orderBy("collection_week")
    numbered = weeks.select("hospital_pk", "collection_week", F.col("line.details").alias("details")).withColumns(
        {
            "before": F.lag("details").over(by_week),
            "at": F.row_number().over(by_week),
            "weeks": F.count("*").over(Window.partitionBy("hospital_pk")),
        }
    )
    starts = numbered.where(~F.col("details").eqNullSafe(F.col("before")))
    next_at = F.coalesce(F.lead("at").over(by_week), F.col("weeks") + 1)
    return starts.select(
        "hospital_pk",
        F.col("collection_week").alias("valid_from"),
        F.lead("collection_week").over(by_week).alias("valid_to"),
        "details.*",
        (next_at - F.col("at")).cast("long").alias("n_weeks"),
    )
