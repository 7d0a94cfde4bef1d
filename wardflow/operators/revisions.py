"""Correcting stored weekly facts from delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.rules import with_rule_verdict
from wardflow.schemas import MEASURES

KEY = ["hospital_pk", "collection_week"]


def judge_lines(lines: DataFrame, hospital: DataFrame) -> DataFrame:
    """Lines with ``reason``: why a line can't correct a fact, null if it can.

    A line is unusable when it breaks a capacity rule, holds a negative measure
    (``observed``, against the bound 0), lacks its week, or is of a hospital that
    is not stored; the first of these is the reason.
    """
    known = hospital.select("hospital_pk").distinct().withColumn("is_stored", F.lit(True))
    judged = with_rule_verdict(lines).join(known, "hospital_pk", "left")
    least = F.least(*MEASURES)
    other = (
        F.when(least < 0, "negative measure")
        .when(F.col("collection_week").isNull(), "no collection week")
        .when(F.col("is_stored").isNull(), "hospital not stored")
    )
    broken, negative = F.col("reason").isNotNull(), least < 0
    return judged.withColumns(
        {
            "observed": F.when(broken, F.col("observed")).when(negative, least),
            "bound": F.when(broken, F.col("bound")).when(negative, F.lit(0.0)),
            "reason": F.coalesce("reason", other),
        }
    ).drop("is_stored")


def newest_figures(lines: DataFrame, order: list[str]) -> DataFrame:
    """One row per hospital and week: its greatest line by ``order``."""
    best = lines.groupBy(*KEY).agg(F.max(F.struct(*order, *MEASURES)).alias("line"))
    return best.select(*KEY, *[F.col(f"line.{m}").alias(m) for m in MEASURES])


def revised_weeks(figures: DataFrame, weekly: DataFrame) -> DataFrame:
    """``weekly`` with ``figures`` in place of the rows of the same key, and an ``action``.

    A null figure replaces a stored value. ``action`` is ``insert``, ``update``
    when a measure changed, or ``unchanged``.
    """
    new = figures.select(*KEY, F.struct(*MEASURES).alias("new"))
    old = weekly.select(*KEY, F.struct(*MEASURES).alias("old"))
    both = new.join(old, KEY, "full_outer")
    kept = F.col("new").isNull() | F.coalesce(F.col("new") == F.col("old"), F.lit(False))
    action = F.when(F.col("old").isNull(), "insert").when(kept, "unchanged").otherwise("update")
    return both.select(*KEY, F.coalesce("new", "old").alias("row"), action.alias("action")).select(*KEY, "row.*", "action")
