"""Loading feed files into a table store, each file all or nothing.

A load (1) cleans the file's lines and caches them, (2) evaluates the gate
and the counters, (3) writes the rejects, and, when the gate passes, the new
locations, the rewritten hospital table and the new facts into fresh folders,
and (4) commits them together with a ledger entry for the file. Several files
go through these steps together, each judged by what those before it leave. A refused load commits only its rejects and its ledger entry,
so the stored tables stay unchanged.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import clean as C
from wardflow.operators import in_turn as T
from wardflow.operators import load as L
from wardflow.schemas import QUALITY_OUTPUT_COLUMNS, REJECTS_SCHEMA, WEEKLY_OUTPUT_COLUMNS
from wardflow.session import configure, fresh_folder
from wardflow.sources.store import COLUMNS, StoreState, TableStore, new_load_id
from wardflow.sources.tables import TableSet


FACT_TABLES = {"hhs": "weekly_logs", "quality": "hospital_quality"}


class LoadRefused(RuntimeError):
    def __init__(self, file_name: str, violations: list[dict]):
        self.file_name = file_name
        self.violations = violations
        text = ", ".join(f"{v['check_name']}: {v['n_rows']} rows" for v in violations)
        super().__init__(f"load of {file_name} refused: {text}")


@dataclass
class LoadResult:
    file_name: str
    feed: str
    status: str
    load_id: str
    counters: dict[str, int]
    violations: list[dict] = field(default_factory=list)
    written: dict[str, str] = field(default_factory=dict)
    state: StoreState | None = None


def _dealt_out(lines: DataFrame) -> DataFrame:
    """Lines as read, in a part for every core at least, as cleaning them takes longer than reading."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines


def capacity_lines(feeds: TableSet, *file_names: str) -> DataFrame:
    """Cleaned lines of weekly files (the filter reaches the Parquet scan)."""
    return C.clean_hhs(_dealt_out(feeds.capacity_feed.filter(F.col("source_file").isin(*file_names))))


def release_dates(feeds: TableSet, file_names: list[str]) -> dict[str, dt.date | None]:
    rows = C.quality_release_dates(feeds.feed_files).filter(F.col("file_name").isin(file_names)).collect()
    return {r["file_name"]: r["date_updated"] for r in rows}


def quality_lines(feeds: TableSet, *file_names: str, date_updated: dt.date | None = None) -> DataFrame:
    """Cleaned lines of quality releases, each with its release date (``date_updated`` if given)."""
    dates = dict.fromkeys(file_names, date_updated) if date_updated else release_dates(feeds, list(file_names))
    for name in file_names:
        if dates.get(name) is None:
            raise ValueError(f"no release date for {name}")
    lines = C.clean_quality_lines(_dealt_out(feeds.quality_feed.filter(F.col("source_file").isin(*file_names))))
    by_file = F.create_map(*[F.lit(x) for name in file_names for x in (name, dates[name])])
    return C.with_release_date(lines, by_file[F.col("source_file")])


def plan_file(
    store_tables: TableSet, lines: DataFrame, feed: str, on_conflict: str = "refuse", by: list[str] | None = None
) -> L.LoadPlan:
    t = store_tables
    if feed == "hhs":
        return L.plan_hhs_load(lines, t.locations, t.hospital, t.weekly_logs, by, on_conflict)
    return L.plan_quality_load(lines, t.locations, t.hospital, t.hospital_quality, by)


def _rejects_rows(plan: L.LoadPlan, locations: DataFrame, load_id: str) -> DataFrame:
    log = L.reject_log(plan, locations)
    return log.select(
        F.lit(load_id).alias("load_id"),
        F.lit(plan.feed).alias("feed"),
        *[c for c in REJECTS_SCHEMA.fieldNames() if c not in ("load_id", "feed")],
    )


def _turn(file_names: list[str]) -> Column:
    """A line's file as its position in ``file_names``."""
    return (F.array_position(F.array(*[F.lit(n) for n in file_names]), F.col("source_file")) - 1).cast("int")


def _loaded_turns(n_files: int, refused: set[int], clashes: dict[int, dict[int, int]]) -> list[int]:
    """The files that load, by turn: neither refused nor repeating a key of a loaded one."""
    loaded: list[int] = []
    for turn in range(n_files):
        if turn not in refused and not any(earlier in clashes.get(turn, {}) for earlier in loaded):
            loaded.append(turn)
    return loaded


def load_files(
    store: TableStore,
    feeds: TableSet,
    files: list[tuple[str, str]],
    on_conflict: str = "refuse",
    date_updated: dt.date | None = None,
    state: StoreState | None = None,
) -> list[LoadResult]:
    """Load files, given as (file_name, feed), with the outcome of loading them one after another.

    All are planned and written together. Each gets a version of the store of
    its own, so after a stop every file is either wholly there or not at all.
    ``on_conflict="skip"`` and ``date_updated`` are meant for a single file.
    """
    state = state or store.state()
    t = store.tables(state, feeds)
    names, feed_of = [name for name, _ in files], dict(files)
    cached: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        cached.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def planned(feed: str) -> L.LoadPlan:
        own = [name for name in names if feed_of[name] == feed]
        lines = capacity_lines(feeds, *own) if feed == "hhs" else quality_lines(feeds, *own, date_updated=date_updated)
        plan = plan_file(t, keep(lines.withColumn("turn", _turn(names))), feed, on_conflict, T.BY)
        # These feed several checks, counters and writes: one row per hospital,
        # new ZIP or fact key of a file.
        parts = {c: keep(getattr(plan, c)) for c in ("hospitals", "added_locations", "location_rejects", "keys")}
        return replace(plan, **parts)

    def key_counts(plan: L.LoadPlan) -> tuple[list[Row], list[Row]]:
        sums = [F.sum(c).alias(c) for c in L.KEY_COUNTS[plan.feed]]
        return plan.keys.groupBy("turn").agg(*sums).collect(), T.keys_in_common(plan).collect() if len(files) > 1 else []

    try:
        # The feeds share no lines or facts, so they are planned and counted side by side.
        with ThreadPoolExecutor(len(FACT_TABLES)) as pool:
            plans = list(pool.map(planned, dict.fromkeys(feed_of.values())))
            counted = list(pool.map(key_counts, plans))
        counts: list[dict[str, int]] = [{} for _ in files]
        clashes: dict[int, dict[int, int]] = {}
        for sums, in_common in counted:
            for r in sums:
                counts[r["turn"]].update(r.asDict())
            for r in in_common:
                clashes.setdefault(r["turn"], {})[r["earlier"]] = r["n_rows"]
        checks = {name: list(plan.checks) for plan in plans for name in names if feed_of[name] == plan.feed}
        key_checks = {turn for turn, c in enumerate(counts) if any(c.get(k) for k in checks[names[turn]])}
        # Whether a file's hospitals are in order depends on the files before it
        # only, so each pass settles at least one more file; mostly the first settles all.
        loaded = _loaded_turns(len(files), key_checks, clashes)
        while True:
            is_loaded = F.col("turn").isin(loaded)
            dimensions = T.dimensions(plans, t.locations, is_loaded)
            found = {r["turn"]: r.asDict() for r in dimensions.counts.collect()}
            refused = {turn for turn, r in found.items() if any(r[c] for c in L.HOSPITAL_CHECKS)}
            now = _loaded_turns(len(files), key_checks | refused, clashes)
            if now == loaded:
                break
            loaded = now
        for turn, c in enumerate(counts):
            c.update(found.get(turn, {}))
            again = sum(n for earlier, n in clashes.get(turn, {}).items() if earlier in loaded)
            key_check = checks[names[turn]][0]
            c[key_check] = (c.get(key_check) or 0) + again

        load_id = new_load_id()
        new: dict[str, DataFrame] = {}

        def add(table: str, rows: DataFrame) -> None:
            new[table] = new[table].unionByName(rows) if table in new else rows

        def total(turns: list[int] | range, *columns: str) -> int:
            return sum(counts[turn].get(c) or 0 for turn in turns for c in columns)

        since = F.col("turn").alias("since")
        if total(range(len(files)), "locations_skipped", "facts_skipped"):
            for plan in dimensions.plans:
                add("rejects", _rejects_rows(plan, t.locations, load_id).withColumn("since", _turn(names)))
        if total(loaded, "locations_inserted"):
            add("locations", dimensions.added.where(is_loaded).select("*", since))
        if total(loaded, "hospitals_inserted", "hospitals_updated"):
            add("hospital", T.hospital_versions(dimensions.hospitals, t.hospital, is_loaded))
        for plan in plans:
            if total([turn for turn in loaded if feed_of[names[turn]] == plan.feed], "facts_inserted"):
                add(FACT_TABLES[plan.feed], plan.facts.where(is_loaded).select("*", since))
        also = {table: ("since", "until") if table == "hospital" else ("since",) for table in new}
        # The tables are independent of each other, so their jobs run side by side.
        with ThreadPoolExecutor(len(COLUMNS)) as pool:
            written = dict(zip(new, pool.map(lambda table: store.write(table, new[table], load_id, also[table]), new)))
    finally:
        for df in cached:
            df.unpersist()

    tables, states, results = TableStore.with_paths(state, written), [], []
    for turn, (name, feed) in enumerate(files):
        counters = {c: int(counts[turn].get(c) or 0) for c in L.COUNTER_COLUMNS}
        check_names = L.HHS_CHECKS if feed == "hhs" else L.QUALITY_CHECKS
        violations = [{"check_name": check_names[c], "n_rows": int(counts[turn][c])} for c in checks[name] if counts[turn].get(c)]
        entry = {
            "file_name": name,
            "feed": feed,
            "status": "loaded" if turn in loaded else "refused",
            "facts_inserted": counters["facts_inserted"] if turn in loaded else 0,
            "load_id": load_id,
            "counters": counters,
            "violations": violations,
        }
        # Appended rows all count once the last file is there.
        reached = {path: turn for table, path in written.items() if table == "hospital" or turn < len(files) - 1}
        ledger = [*(states[-1] if states else state).ledger, entry]
        states.append(replace(state, tables=tables, ledger=ledger, reached=state.reached | reached))
        results.append(LoadResult(name, feed, entry["status"], load_id, counters, violations, written))
    newest = store.commit(*states)
    for result in results:
        result.state = newest
    return results


def load_file(
    store: TableStore,
    feeds: TableSet,
    file_name: str,
    feed: str,
    on_conflict: str = "refuse",
    date_updated: dt.date | None = None,
    raise_on_refusal: bool = True,
) -> LoadResult:
    """Load one feed file into the store, all or nothing."""
    result = load_files(store, feeds, [(file_name, feed)], on_conflict, date_updated)[0]
    if result.violations and raise_on_refusal:
        raise LoadRefused(file_name, result.violations)
    return result


def appended_rows(store: TableStore, result: LoadResult) -> DataFrame:
    """The fact rows a load appended, read back from the store."""
    table = "weekly_logs" if result.feed == "hhs" else "hospital_quality"
    state = StoreState(0, {table: [result.written[table]]} if table in result.written else {})
    cols = WEEKLY_OUTPUT_COLUMNS if table == "weekly_logs" else QUALITY_OUTPUT_COLUMNS
    return store.read(state, table).select(*cols)


def rejects_of(store: TableStore, result: LoadResult) -> DataFrame:
    """The reject log a load wrote, location rejects first."""
    state = StoreState(0, {"rejects": [result.written["rejects"]]} if "rejects" in result.written else {})
    rejects = store.read(state, "rejects")
    stage_order = F.when(F.col("stage") == "location", 0).otherwise(1)
    return rejects.orderBy(stage_order, "source_row").select(
        "stage", "source_row", "hospital_pk", "reason", "observed", "bound", "message"
    )


# ------------------------------------------------------------ named jobs


def waiting_files(feeds: TableSet) -> list[tuple[str, str]]:
    """(file_name, feed) of every waiting file, in arrival order."""
    rows = feeds.feed_files.orderBy("arrived_at", "file_name").select("file_name", "feed").collect()
    return [(r["file_name"], r["feed"]) for r in rows]


def first_loadable_file(feeds: TableSet, feed: str) -> str:
    """The earliest-arriving file of a feed that the gate accepts on the given tables.

    Evaluated as one job over every file of the feed (see file_gate_violations).
    When every file would be refused, the first waiting file of the feed is
    returned, so loading it reports its violations.
    """
    if feed == "hhs":
        lines = C.clean_hhs(feeds.capacity_feed)
        plan = L.plan_hhs_load(lines, feeds.locations, feeds.hospital, feeds.weekly_logs)
    else:
        lines = C.clean_quality(feeds.quality_feed, feeds.feed_files)
        plan = L.plan_quality_load(lines, feeds.locations, feeds.hospital, feeds.hospital_quality)
    refused = plan.violations.select("source_file").distinct()
    files = feeds.feed_files.filter(F.col("feed") == feed).select(
        F.col("file_name").alias("source_file"), "arrived_at"
    )
    candidates = files.join(lines.select("source_file").distinct(), "source_file", "left_semi")
    ok = candidates.join(refused, "source_file", "left_anti").orderBy("arrived_at", "source_file").limit(1).collect()
    if ok:
        return ok[0]["source_file"]
    return first_waiting_file(feeds, feed)


def first_waiting_file(feeds: TableSet, feed: str) -> str:
    return next(name for name, f in waiting_files(feeds) if f == feed)


def seeded_store(spark: SparkSession, tables_dir: str) -> tuple[TableStore, TableSet]:
    """A fresh store under the checkpoint folder, holding a copy of the stored tables."""
    configure(spark)
    feeds = TableSet.at(spark, tables_dir)
    store = TableStore.create(spark, fresh_folder(spark, "wardflow-store"), seed=feeds)
    return store, feeds


def load_hhs_file(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Load one weekly file (default: the first that would load) and return the appended rows."""
    store, feeds = seeded_store(spark, tables_dir)
    file = file or first_loadable_file(feeds, "hhs")
    return appended_rows(store, load_file(store, feeds, file, "hhs"))


def retry_hhs_file(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Reload a weekly file, skipping facts already stored (default: first waiting file)."""
    store, feeds = seeded_store(spark, tables_dir)
    file = file or first_waiting_file(feeds, "hhs")
    return appended_rows(store, load_file(store, feeds, file, "hhs", on_conflict="skip"))


def load_quality_file(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Load one quality release (default: the first that would load) and return the appended rows."""
    store, feeds = seeded_store(spark, tables_dir)
    file = file or first_loadable_file(feeds, "quality")
    return appended_rows(store, load_file(store, feeds, file, "quality"))


def hhs_file_rejects(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """The reject log of one weekly load, kept even when the load is refused."""
    store, feeds = seeded_store(spark, tables_dir)
    file = file or first_waiting_file(feeds, "hhs")
    return rejects_of(store, load_file(store, feeds, file, "hhs", raise_on_refusal=False))


def load_summary(spark: SparkSession, tables_dir: str, file: str | None = None) -> DataFrame:
    """Counters of one file load as it would run on the given tables (no writes)."""
    configure(spark)
    feeds = TableSet.at(spark, tables_dir)
    files = dict(waiting_files(feeds))
    file = file or next(iter(files))
    feed = files[file]
    lines = capacity_lines(feeds, file) if feed == "hhs" else quality_lines(feeds, file)
    return plan_file(feeds, lines, feed).counters.select(*L.COUNTER_COLUMNS)


def file_gate_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly file, loaded alone on the given tables, the violations refusing it."""
    configure(spark)
    t = TableSet.at(spark, tables_dir)
    plan = L.plan_hhs_load(C.clean_hhs(t.capacity_feed), t.locations, t.hospital, t.weekly_logs)
    return plan.violations.select("source_file", "check_name", "n_rows")


LEDGER_SCHEMA = "file_name string, feed string, status string, facts_inserted bigint"


# Files planned and written together at most.
GROUP_FILES = 64


def load_in_order(store: TableStore, feeds: TableSet, files: list[tuple[str, str]] | None = None) -> list[LoadResult]:
    """Load the files not yet in the ledger, in the given order.

    ``files`` holds (file_name, feed) pairs; without it, every waiting file is
    loaded in arrival order. Files are planned and written together, with the
    outcome of loading them one by one. A run that stops can be started again:
    files already in the ledger are skipped and none is applied twice.
    """
    state = store.state()
    pending: dict[str, str] = {}
    for name, feed in waiting_files(feeds) if files is None else files:
        if not state.recorded(name):
            pending.setdefault(name, feed)
    files = list(pending.items())
    quality = [name for name, feed in files if feed == "quality"]
    dates = release_dates(feeds, quality) if quality else {}
    results: list[LoadResult] = []
    while len(results) < len(files):
        group = files[len(results) : len(results) + GROUP_FILES]
        # A release without a date ends the run; the files before it are loaded first.
        undated = [i for i, (name, feed) in enumerate(group) if i and feed == "quality" and dates.get(name) is None]
        results += load_files(store, feeds, group[: min(undated, default=len(group))], state=state)
        state = results[-1].state
    return results


def rejects(store: TableStore) -> DataFrame:
    """Every file's rejects, as its newest load left them."""
    state = store.state()
    newest = list({e["file_name"]: e["load_id"] for e in state.ledger}.items())
    loads = store.spark.createDataFrame(newest, "source_file string, load_id string")
    return store.read(state, "rejects").join(loads, ["source_file", "load_id"], "left_semi")


def reject_log_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rejects that a backfill of every waiting file leaves in the store."""
    store, feeds = seeded_store(spark, tables_dir)
    load_in_order(store, feeds)
    return rejects(store).select("feed", "source_file", "stage", "source_row", "hospital_pk", "reason", "observed", "bound", "message")


def ledger(store: TableStore) -> DataFrame:
    rows = [(e["file_name"], e["feed"], e["status"], int(e["facts_inserted"])) for e in store.state().ledger]
    return store.spark.createDataFrame(rows, LEDGER_SCHEMA)


def load_feeds_in_order(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Backfill every waiting file in arrival order; returns the ledger.

    With ``store_root`` an existing store is resumed (or created there);
    without it a fresh store seeded from the given tables is used.
    """
    configure(spark)
    feeds = TableSet.at(spark, tables_dir)
    if store_root is None:
        store, feeds = seeded_store(spark, tables_dir)
    else:
        store = TableStore(spark, store_root)
        try:
            store.state()
        except FileNotFoundError:
            store = TableStore.create(spark, store_root, seed=feeds)
    load_in_order(store, feeds)
    return ledger(store)


def load_csv(
    store: TableStore,
    path: str,
    feed: str,
    date_updated: dt.date | None = None,
    arrived_at: dt.datetime | None = None,
    on_conflict: str = "refuse",
    raise_on_refusal: bool = True,
) -> LoadResult:
    """Load one feed file as delivered (CSV with a header) into the store.

    ``feed`` is ``"hhs"`` or ``"quality"``. A quality release is dated
    ``date_updated``, else by its file name (``Name-YYYY-MM...csv`` gives
    the 15th of that month).
    """
    from wardflow.sources.csv_feeds import read_hhs_csv, read_quality_csv

    spark = store.spark
    file_name = path.rstrip("/").rsplit("/", 1)[-1]
    arrived_at = arrived_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    feed_files = spark.createDataFrame(
        [(file_name, feed, arrived_at, date_updated)],
        "file_name string, feed string, arrived_at timestamp, date_arg date",
    )
    if feed == "hhs":
        feeds = TableSet(spark).with_tables(capacity_feed=read_hhs_csv(spark, path), feed_files=feed_files)
    else:
        feeds = TableSet(spark).with_tables(quality_feed=read_quality_csv(spark, path), feed_files=feed_files)
    return load_file(
        store, feeds, file_name, feed, on_conflict=on_conflict, raise_on_refusal=raise_on_refusal
    )
