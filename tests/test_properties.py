"""Laws, error bounds and plan shape checks for jobs without reference SQL."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict

from pyspark.sql import functions as F

from wardflow.functions.measures import fraction
from wardflow.operators import merge as M
from wardflow.operators import reports as R
from wardflow.operators.clean import clean_hhs
from wardflow.plans import feeds, loads, reports, stored
from wardflow.schemas import HHS_FEED_COLUMNS, HHS_OWNED
from wardflow.sources.tables import TableSet


def test_quarantine_covers_every_line_once(spark, odd_dir):
    rejected = feeds.weekly_rule_rejects(spark, odd_dir).select("source_file", "source_row")
    accepted = feeds.accepted_weekly_rows(spark, odd_dir).select("source_file", "source_row")
    lines = TableSet.at(spark, odd_dir).capacity_feed.select("source_file", "source_row")
    both = rejected.unionByName(accepted)
    assert both.count() == lines.count()
    assert both.exceptAll(lines).count() == 0 and lines.exceptAll(both).count() == 0


def test_reject_counts_add_up(spark, odd_dir):
    for r in feeds.reject_counts_by_file(spark, odd_dir).collect():
        assert r.n_lines == r.n_accepted + r.n_icu + r.n_adult + r.n_pediatric + r.n_covid_icu


def test_merging_again_changes_nothing(spark, sf_small):
    t = TableSet.at(spark, sf_small)
    deduped = feeds.deduped_hospitals(t)
    merged = M.merge_hospitals(deduped, t.hospital, HHS_OWNED).drop("action")
    again = M.merge_hospitals(deduped, merged, HHS_OWNED)
    assert again.filter(F.col("action") != "unchanged").count() == 0
    locations = M.merge_locations(feeds.ordered_hhs_lines(t), t.locations, feeds.FEED_ORDER).drop("added")
    assert M.merge_locations(feeds.ordered_hhs_lines(t), locations, feeds.FEED_ORDER).filter("added").count() == 0


def test_approx_distinct_within_five_percent(spark, sf_mid):
    approx = {r.state: r.n_hospitals for r in feeds.approx_hospitals_per_state(spark, sf_mid).collect()}
    exact = {
        r.state: r.n
        for r in TableSet.at(spark, sf_mid)
        .capacity_feed.groupBy("state")
        .agg(F.count_distinct("hospital_pk").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n, state


def test_approx_quantiles_rank_bound(spark, sf_mid):
    t = TableSet.at(spark, sf_mid)
    rows = R.weekly_with_state(t.weekly_logs, t.hospital, t.locations)
    values = defaultdict(list)
    share = fraction(F.col("adult_beds_occupied_avg"), F.col("adult_beds_available_avg"))
    for r in rows.select("state", share.alias("v")).filter("v IS NOT NULL").collect():
        values[r.state].append(r.v)
    got = stored.approx_occupancy_quantiles(spark, sf_mid).collect()
    assert {r.state for r in got} == set(values)
    for r in got:
        v = sorted(values[r.state])
        n = len(v)
        for q, est in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            at_most = bisect.bisect_right(v, est)
            at_least = n - bisect.bisect_left(v, est)
            assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n, (r.state, q)


def test_reports_do_not_depend_on_partitioning(spark, sf_small):
    t = TableSet.at(spark, sf_small)
    week = reports.resolve_week(t.weekly_logs, None)
    a = R.bed_summary_5_weeks(t.weekly_logs, t.hospital, t.locations, week).collect()
    b = R.bed_summary_5_weeks(t.weekly_logs.repartition(7), t.hospital.repartition(3), t.locations, week).collect()
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def merged_hospitals(spark, tables_dir):
    t = TableSet.at(spark, tables_dir)
    return M.merge_hospitals(feeds.deduped_hospitals(t), t.hospital, HHS_OWNED)


def test_plans_have_no_python_or_cartesian_steps(spark, sf_small):
    for job in (reports.weekly_report, merged_hospitals, stored.check_values, loads.file_gate_violations):
        plan = _plan(job(spark, sf_small))
        for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert step not in plan, (job.__name__, step)


def test_cleaning_runs_in_methods_that_the_jvm_compiles(spark, capsys):
    text = [F.col("id").cast("string").alias(c) for c in HHS_FEED_COLUMNS]
    lines = clean_hhs(spark.range(1).select(F.lit("a.csv").alias("source_file"), F.col("id").alias("source_row"), *text))
    lines.explain("codegen")
    longest = max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    in_one_method = "WholeStageCodegen" in lines._jdf.queryExecution().executedPlan().execute().scope().get().name()
    assert longest <= 8000 or not in_one_method


def test_week_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(reports.beds_by_emergency_services(spark, sf_small))
    assert "PushedFilters: [IsNotNull(collection_week), EqualTo(collection_week" in plan


def test_gate_matches_loading_each_file_alone(spark, sf_small):
    gate = defaultdict(set)
    for r in loads.file_gate_violations(spark, sf_small).collect():
        gate[r.source_file].add((r.check_name, r.n_rows))
    t = TableSet.at(spark, sf_small)
    files = [f for f, feed in loads.waiting_files(t) if feed == "hhs"][:3]
    refused = sorted(gate)[:1]
    for file_name in dict.fromkeys(files + refused):
        store, feeds_ = loads.seeded_store(spark, sf_small)
        result = loads.load_file(store, feeds_, file_name, "hhs", raise_on_refusal=False)
        assert {(v["check_name"], v["n_rows"]) for v in result.violations} == gate.get(file_name, set())
        assert (result.status == "refused") == bool(gate.get(file_name))


def test_batch_locations_equal_the_separate_location_jobs(spark, odd_dir):
    # The odd tables have new ZIPs and incomplete locations in several files.
    from wardflow.operators import clean as C

    t = TableSet.at(spark, odd_dir)
    lines = C.clean_hhs(t.capacity_feed)
    by = ["source_file"]
    added, rejects = M.batch_locations(lines, t.locations, by)
    want_added = M.added_locations(lines, t.locations, ["source_row"], by)
    want_rejects = M.incomplete_locations(lines, t.locations, by)
    assert want_added.count() > 0 and want_rejects.count() > 0
    for got, want in ((added, want_added), (rejects, want_rejects)):
        got = got.select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
