"""A backfill gives what loading its files one by one gives."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardflow.plans import loads
from wardflow.schemas import STORED_TABLES
from wardflow.sources.tables import TableSet


def test_grouped_loads_equal_single_loads(spark, sf_small):
    grouped, feeds = loads.seeded_store(spark, sf_small)
    single, _ = loads.seeded_store(spark, sf_small)
    files = loads.waiting_files(feeds)[2:5]
    together = loads.load_in_order(grouped, feeds, files)
    one_by_one = [loads.load_file(single, feeds, name, feed, raise_on_refusal=False) for name, feed in files]

    assert len({r.load_id for r in together}) < len(files)
    for a, b in zip(together, one_by_one, strict=True):
        assert (a.file_name, a.status, a.counters, a.violations) == (b.file_name, b.status, b.counters, b.violations)
    for name in STORED_TABLES:
        a, b = grouped.tables().table(name), single.tables().table(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    a, b = loads.rejects(grouped).drop("load_id"), loads.rejects(single).drop("load_id")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert loads.load_in_order(grouped, feeds, files) == []


def test_retry_does_not_repeat_rejects(spark, sf_small):
    store, feeds = loads.seeded_store(spark, sf_small)
    file = loads.first_waiting_file(feeds, "hhs")
    loads.load_file(store, feeds, file, "hhs", on_conflict="skip")
    before = loads.rejects(store).drop("load_id").collect()
    loads.load_file(store, feeds, file, "hhs", on_conflict="skip")
    after = loads.rejects(store).drop("load_id").collect()
    assert before and sorted(map(str, before)) == sorted(map(str, after))


def test_reject_log_is_that_of_single_loads_across_both_feeds(spark, sf_small):
    """A refused file's rejects are kept, and all files' rejects come from one write."""
    store, feeds = loads.seeded_store(spark, sf_small)
    # Made-up quality lines: a new ZIP without a city, in a release of its own.
    quality = feeds.quality_feed.withColumn("city", F.lit("")).withColumn("zip_code", F.lit("00001"))
    feeds = feeds.with_tables(quality_feed=quality)
    files = loads.waiting_files(feeds)[:2]
    loads.load_in_order(store, feeds, files)
    assert len(store.state().tables["rejects"]) == 1
    single, _ = loads.seeded_store(spark, sf_small)
    for name, feed in files:
        loads.load_file(single, feeds, name, feed, raise_on_refusal=False)
    a, b = loads.rejects(store).drop("load_id"), loads.rejects(single).drop("load_id")
    assert {r.feed for r in a.select("feed").distinct().collect()} == {"hhs", "quality"}
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_cleaning_is_shared_out_even_if_a_feed_is_one_file(spark, sf_small):
    feeds = TableSet.at(spark, sf_small)
    one_part = feeds.with_tables(capacity_feed=feeds.capacity_feed.coalesce(1), quality_feed=feeds.quality_feed.coalesce(1))
    names = {feed: name for name, feed in loads.waiting_files(feeds)}
    for lines in (loads.capacity_lines(one_part, names["hhs"]), loads.quality_lines(one_part, names["quality"])):
        assert lines.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
