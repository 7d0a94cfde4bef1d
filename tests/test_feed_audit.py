"""Audits of stored weeks and feeds on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardflow.operators import feed_audit, trends
from wardflow.schemas import HHS_FEED_COLUMNS, MEASURES


def test_reporting_gaps_count_weeks_without_a_join(spark):
    first = dt.date(1969, 12, 19)
    days = {"a": [0, 7, 7, 21, 7 * 200], "b": [0], "c": [0, 3, 14, 17], None: [0, 14]}
    rows = [(pk, first + dt.timedelta(d)) for pk, ds in days.items() for d in ds] + [("b", None), ("d", None)]
    weekly = spark.createDataFrame(rows, "hospital_pk string, collection_week date")
    gaps = trends.hospital_reporting_gaps(weekly)
    found = {r.hospital_pk: ((r.last_week - r.first_week).days, r.n_reported, r.n_missing) for r in gaps.collect()}
    assert found == {"a": (1400, 5, 197), "b": (0, 2, 0), "c": (17, 4, 1)}
    assert "Join" not in gaps._jdf.queryExecution().optimizedPlan().toString()


def test_key_conflicts_compare_only_keys_that_repeat(spark):
    week = dt.date(2022, 7, 1)
    keys = [("a", "f1", 1.0), ("a", "f1", 1.0), ("a", "f2", None), ("b", "f1", 1.0), ("c", "f1", 1.0), (None, "f1", 1.0), (None, "f1", 2.0)]
    lines = spark.createDataFrame([(pk, week, f, m) for pk, f, m in keys], "hospital_pk string, collection_week date, source_file string, m double")
    lines = lines.select("hospital_pk", "collection_week", "source_file", *[F.col("m").alias(m) for m in MEASURES])
    stored = spark.createDataFrame([("b", week), ("z", week), ("z", week), (None, week)], "hospital_pk string, collection_week date")
    found = {(r.hospital_pk, r.n_lines, r.n_files, r.n_versions, r.stored) for r in feed_audit.feed_key_conflicts(lines, stored).collect()}
    assert found == {("a", 3, 2, 2, False), ("b", 1, 1, 1, True), (None, 2, 1, 2, False)}
    kept = feed_audit.maybe_repeated(lines, ["hospital_pk", "collection_week"])
    assert sorted(str(r.hospital_pk) for r in kept.collect()) == ["None", "None", "a", "a", "a"]


def test_duplicate_lines_group_only_lines_that_repeat(spark):
    texts = [("f1", 3, "12"), ("f1", 2, "12"), ("f1", 4, "12.0"), ("f2", 2, "12"), ("f1", 5, None), ("f1", 6, None)]
    feed = spark.createDataFrame(texts, "source_file string, source_row long, x string")
    feed = feed.select("source_file", "source_row", *[F.col("x").alias(c) for c in HHS_FEED_COLUMNS])
    groups = feed_audit.duplicate_feed_lines(feed)
    assert {(r.source_file, r.first_row, r.hospital_pk, r.n_copies) for r in groups.collect()} == {("f1", 2, "12", 2), ("f1", 5, None, 2)}
    # Whole lines are grouped only after those that occur once have gone.
    assert "LeftSemi" in groups._jdf.queryExecution().optimizedPlan().toString()
