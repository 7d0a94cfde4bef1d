"""Missing and implausible weekly figures, judged by what a hospital has reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.schemas import MEASURES


def fill_reporting_gaps(weekly: DataFrame) -> DataFrame:
    """Every hospital's loaded weeks from its first to its last, without gaps.

    A missing figure lies on the straight line, by days, between the hospital's
    nearest earlier and later figures of that measure, and stays null where one
    of them is lacking. ``estimated`` names the measures filled in.
    """
    # The calendar bounds the weeks, and so the length of a hospital's window.
    weeks = sorted(r[0] for r in weekly.select("collection_week").distinct().collect() if r[0] is not None)
    span = weekly.groupBy("hospital_pk").agg(F.min("collection_week").alias("first"), F.max("collection_week").alias("last"))
    loaded = F.array(*[F.lit(w) for w in weeks]).cast("array<date>")
    grid = span.select("hospital_pk", F.explode(F.filter(loaded, lambda w: w.between(F.col("first"), F.col("last")))).alias("collection_week"))
    rows = grid.join(weekly.select("hospital_pk", "collection_week", *MEASURES), ["hospital_pk", "collection_week"], "left")
    by_week = Window.partitionBy("hospital_pk").orderBy("collection_week")
    before, after = by_week.rowsBetween(Window.unboundedPreceding, 0), by_week.rowsBetween(0, Window.unboundedFollowing)

    def known(m: str) -> Column:
        return F.when(F.col(m).isNotNull(), F.struct(F.col("collection_week").alias("day"), F.col(m).alias("value")))

    ends = {f"{m}_{side}": pick(known(m), ignorenulls=True).over(w) for m in MEASURES for side, pick, w in (("a", F.last, before), ("b", F.first, after))}
    reached = rows.withColumns(ends)

    def between(m: str) -> Column:
        a, b = F.col(f"{m}_a"), F.col(f"{m}_b")
        share = F.try_divide(F.datediff("collection_week", a["day"]), F.datediff(b["day"], a["day"]))
        return F.coalesce(F.col(m), a["value"] + (b["value"] - a["value"]) * share)

    filled = F.array_compact(F.array(*[F.when(F.col(m).isNull() & between(m).isNotNull(), F.lit(m)) for m in MEASURES]))
    return reached.select("hospital_pk", "collection_week", *[between(m).alias(m) for m in MEASURES], filled.alias("estimated"))


def _median(ordered: Column) -> Column:
    n = F.size(ordered)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def implausible_figures(lines: DataFrame, weekly: DataFrame, k: float = 10, least: int = 8) -> DataFrame:
    """Delivered figures more than ``k`` spreads from what the hospital usually reports.

    ``usual`` is the median of its stored figures of that measure, of which there
    must be ``least``; ``spread`` the median distance from it, but at least 1.
    """
    # A hospital's lists are as long as the calendar.
    stored = weekly.groupBy("hospital_pk").agg(*[F.sort_array(F.collect_list(m)).alias(m) for m in MEASURES])
    usual = stored.select("hospital_pk", *[F.struct(F.col(m).alias("all"), _median(F.col(m)).alias("usual")).alias(m) for m in MEASURES])

    def judged(m: str) -> Column:
        far = F.sort_array(F.transform(F.col(f"{m}.all"), lambda v: F.abs(v - F.col(f"{m}.usual"))))
        spread = F.greatest(_median(far), F.lit(1.0))
        return F.when(F.size(f"{m}.all") >= least, F.struct(F.col(f"{m}.usual").alias("usual"), spread.alias("spread"))).alias(f"{m}_norm")

    norms = usual.select("hospital_pk", *[judged(m) for m in MEASURES])
    found = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_norm.usual").alias("usual"), F.col(f"{m}_norm.spread").alias("spread"))
            for m in MEASURES
        ]
    )
    odd = F.filter(found, lambda x: F.abs(x["value"] - x["usual"]) > k * x["spread"])
    return lines.join(norms, "hospital_pk").select("source_file", "source_row", "hospital_pk", F.inline(odd))
