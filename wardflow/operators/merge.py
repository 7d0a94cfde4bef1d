"""Dimension maintenance: insert-if-absent locations, type-1 upsert of hospitals.

"First" and "latest" are decided by an explicit feed order, never by the
order rows happen to reach a task. Picking one row per key is a per-key
maximum or minimum of a struct whose leading fields are the order, which
Spark aggregates partially on every task before the shuffle; a key holding
a large share of the rows is reduced map-side instead of landing whole on
one task.

Operators take an optional ``by`` list of batch columns (for example
``["source_file"]``) so the same logic can treat every file as its own load
in one distributed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.schemas import HHS_OWNED, HOSPITAL_COLUMNS

LOCATION_COLUMNS = ["zipcode", "state", "city"]


def _complete(c: list[str]) -> Column:
    cond = F.lit(True)
    for name in c:
        cond = cond & F.col(name).isNotNull()
    return cond


def new_locations(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct (zipcode, state, city) whose ZIP is null or not stored, with line counts."""
    combos = lines.groupBy(*LOCATION_COLUMNS).agg(F.count(F.lit(1)).alias("n_lines"))
    return combos.join(locations.select("zipcode"), "zipcode", "left_anti").select(
        *LOCATION_COLUMNS, "n_lines"
    )


def incomplete_locations(lines: DataFrame, locations: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per batch, new combinations lacking a value, with their first line number."""
    by = by if by is not None else ["source_file"]
    combos = lines.groupBy(*by, *LOCATION_COLUMNS).agg(F.min("source_row").alias("source_row"))
    fresh = combos.join(locations.select("zipcode"), "zipcode", "left_anti")
    return fresh.filter(~_complete(LOCATION_COLUMNS)).select(*by, "source_row", *LOCATION_COLUMNS)


def added_locations(ordered_lines: DataFrame, locations: DataFrame, order: list[str], by: list[str] | None = None) -> DataFrame:
    """New ZIPs with the state and city of their first complete line in ``order``."""
    by = by or []
    complete = ordered_lines.filter(_complete(LOCATION_COLUMNS))
    fresh = complete.join(locations.select("zipcode"), "zipcode", "left_anti")
    first = fresh.groupBy(*by, "zipcode").agg(F.min(F.struct(*order, "state", "city")).alias("f"))
    return first.select(*by, "zipcode", F.col("f.state").alias("state"), F.col("f.city").alias("city"))


def batch_locations(lines: DataFrame, locations: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Per batch, the ZIPs a load adds and the new combinations it skips.

    Gives what ``added_locations`` (ordered by ``source_row``) and
    ``incomplete_locations`` give, from one aggregation of the lines to
    distinct (batch, ZIP, state, city) with their first line. Completeness is
    an output of that aggregation, so both results read the same shuffle
    rather than each scanning the lines.
    """
    combos = lines.groupBy(*by, *LOCATION_COLUMNS).agg(
        F.min("source_row").alias("source_row"), F.max(_complete(LOCATION_COLUMNS)).alias("_complete")
    )
    fresh = combos.join(locations.select("zipcode"), "zipcode", "left_anti")
    rejects = fresh.filter(~F.col("_complete")).select(*by, "source_row", *LOCATION_COLUMNS)
    first = (
        fresh.filter(F.col("_complete"))
        .groupBy(*by, "zipcode")
        .agg(F.min(F.struct("source_row", "state", "city")).alias("f"))
    )
    added = first.select(*by, "zipcode", F.col("f.state").alias("state"), F.col("f.city").alias("city"))
    return added, rejects


def merge_locations(ordered_lines: DataFrame, locations: DataFrame, order: list[str]) -> DataFrame:
    """Stored locations unchanged plus the added ZIPs; ``added`` marks new rows."""
    added = added_locations(ordered_lines, locations, order)
    return locations.select(*LOCATION_COLUMNS, F.lit(False).alias("added")).unionByName(
        added.select(*LOCATION_COLUMNS, F.lit(True).alias("added"))
    )


def dedupe_hospitals(
    ordered_lines: DataFrame, order: list[str], owned: list[str] = HHS_OWNED, by: list[str] | None = None
) -> DataFrame:
    """One row per hospital_pk: the greatest line by ``order`` (a list of columns).

    Put negated columns in ``order`` to prefer smaller values (for example
    ``-source_row`` for "first line within the latest file").
    """
    by = by or []
    picked = ordered_lines.groupBy(*by, "hospital_pk").agg(F.max(F.struct(*order, *owned)).alias("h"))
    return picked.select(*by, "hospital_pk", *[F.col(f"h.{c}").alias(c) for c in owned])


def _differs(new: str, old: str) -> Column:
    return ~F.col(new).eqNullSafe(F.col(old))


def changed_hospitals(deduped: DataFrame, hospital: DataFrame, owned: list[str] = HHS_OWNED) -> DataFrame:
    """Stored hospitals whose feed values differ, naming the changed columns."""
    old = hospital.select("hospital_pk", *[F.col(c).alias(f"old_{c}") for c in owned])
    joined = deduped.select("hospital_pk", *owned).join(old, "hospital_pk", "inner")
    changed = F.array_compact(F.array(*[F.when(_differs(c, f"old_{c}"), F.lit(c)) for c in owned]))
    return joined.select("hospital_pk", changed.alias("changed")).filter(F.size("changed") > 0)


def merge_hospitals(deduped: DataFrame, hospital: DataFrame, owned: list[str] = HHS_OWNED) -> DataFrame:
    """The hospital table after a type-1 upsert, with an ``action`` per row.

    One full outer join on the key. Matched ids take every owned column from
    the feed (a null replaces a stored value) and keep the others; new ids
    get the feed's owned columns and null elsewhere; stored ids absent from
    the feed are unchanged.
    """
    new = deduped.select("hospital_pk", *[F.col(c).alias(f"new_{c}") for c in owned]).withColumn(
        "_in_feed", F.lit(True)
    )
    old = hospital.select(
        "hospital_pk", *[F.col(c).alias(f"old_{c}") for c in HOSPITAL_COLUMNS if c != "hospital_pk"]
    ).withColumn("_stored", F.lit(True))
    j = new.join(old, "hospital_pk", "full_outer")
    in_feed = F.col("_in_feed").isNotNull()
    stored = F.col("_stored").isNotNull()
    any_diff = F.lit(False)
    for c in owned:
        any_diff = any_diff | _differs(f"new_{c}", f"old_{c}")
    values = []
    for c in HOSPITAL_COLUMNS:
        if c == "hospital_pk":
            continue
        if c in owned:
            values.append(F.when(in_feed, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c))
        else:
            values.append(F.col(f"old_{c}").alias(c))
    action = (
        F.when(~stored, F.lit("insert"))
        .when(in_feed & any_diff, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("hospital_pk", *values, action.alias("action"))
