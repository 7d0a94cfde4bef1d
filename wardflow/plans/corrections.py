"""Jobs that merge the whole capacity feed into a store's committed tables.

Each writes its result into a fresh folder and then commits it, so the tables it
reads stay whole until the new ones are; a job that stops leaves them as they were.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import merge as M
from wardflow.operators import revisions as RV
from wardflow.operators.stored_dates import on_dates_of
from wardflow.plans.feeds import FEED_ORDER, LATEST_FILE_FIRST_LINE, deduped_hospitals, ordered_hhs_lines
from wardflow.plans.loads import seeded_store
from wardflow.schemas import HHS_OWNED, HOSPITAL_COLUMNS, REJECTS_SCHEMA, WEEKLY_OUTPUT_COLUMNS
from wardflow.sources.store import TableStore, new_load_id
from wardflow.sources.tables import TableSet


def revise_weekly_logs(store: TableStore, feeds: TableSet) -> DataFrame:
    """Correct the stored weekly facts from every usable line of the capacity feed.

    Only weeks in which something changes are written again. Unusable lines go to
    the store's ``rejects`` with their reason, under the stage ``revision``.
    Returns the whole committed table with an ``action`` for each row.
    """
    state = store.state()
    t = store.tables(state, feeds)
    judged = RV.judge_lines(ordered_hhs_lines(t), t.hospital).persist(StorageLevel.MEMORY_AND_DISK)
    figures = RV.newest_figures(judged.where("reason is null"), LATEST_FILE_FIRST_LINE)
    revised = RV.revised_weeks(figures, on_dates_of(t.weekly_logs, judged, "collection_week")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The calendar bounds the number of weeks.
        weeks = sorted(r[0] for r in revised.where("action != 'unchanged'").select("collection_week").distinct().collect())
        load_id = new_load_id()
        message = F.format_string("Row %s of %s: %s", "source_row", "source_file", "reason")
        named = {"load_id": F.lit(load_id), "feed": F.lit("hhs"), "stage": F.lit("revision"), "message": message}
        unusable = judged.where("reason is not null").withColumns(named).select(*REJECTS_SCHEMA.fieldNames())
        new = {"rejects": store.write("rejects", unusable, load_id)}
        superseded = state.superseded
        if weeks:
            # Together by week, so that a week is not scattered over many small files.
            whole = revised.where(F.col("collection_week").isin(weeks)).hint("rebalance", "collection_week")
            new["weekly_logs"] = store.write("weekly_logs", whole, load_id, also=("action",))
            days = {w.isoformat() for w in weeks}
            superseded = superseded | {p: sorted(days | {*superseded.get(p, [])}) for p in state.tables["weekly_logs"]}
        committed = store.commit(replace(state, tables=store.with_paths(state, new), superseded=superseded))
    finally:
        revised.unpersist()
        judged.unpersist()
    if not weeks:
        return store.read(committed, "weekly_logs").select(*WEEKLY_OUTPUT_COLUMNS, F.lit("unchanged").alias("action"))
    others = store.read(committed, "weekly_logs").where(~F.col("collection_week").isin(weeks))
    corrected = store.written("weekly_logs", new["weekly_logs"], "action string")
    return others.withColumn("action", F.lit("unchanged")).unionByName(corrected).select(*WEEKLY_OUTPUT_COLUMNS, "action")


def merge_feed_locations(store: TableStore, feeds: TableSet) -> DataFrame:
    """Add the feed's new ZIPs to the stored locations; returns the committed table.

    ``added`` marks the ZIPs that this call wrote.
    """
    state = store.state()
    t = store.tables(state, feeds)
    load_id = new_load_id()
    path = store.write("locations", M.added_locations(ordered_hhs_lines(t), t.locations, FEED_ORDER), load_id)
    added = store.written("locations", path)
    if not added.isEmpty():
        store.commit(replace(state, tables=store.with_paths(state, {"locations": path})))
    before = store.read(state, "locations").withColumn("added", F.lit(False))
    return before.unionByName(added.withColumn("added", F.lit(True))).select(*M.LOCATION_COLUMNS, "added")


def merge_feed_hospitals(store: TableStore, feeds: TableSet) -> DataFrame:
    """Upsert the feed's hospitals into the stored table; returns it as committed,
    with the ``action`` taken on each row."""
    state = store.state()
    t = store.tables(state, feeds)
    merged = M.merge_hospitals(deduped_hospitals(t), t.hospital, HHS_OWNED)
    path = store.write("hospital", merged, new_load_id(), also=("action",))
    written = store.written("hospital", path, "action string")
    if not written.where("action != 'unchanged'").isEmpty():
        store.commit(replace(state, tables=store.with_paths(state, {"hospital": path})))
    return written.select(*HOSPITAL_COLUMNS, "action")


def apply_weekly_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revise_weekly_logs(*seeded_store(spark, tables_dir))


def merge_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_feed_locations(*seeded_store(spark, tables_dir))


def merge_hospitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_feed_hospitals(*seeded_store(spark, tables_dir))
