"""Joins, week choices, labels and long forms on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from wardflow.operators import reports
from wardflow.plans.reports import weekly_report_datasets
from wardflow.schemas import HOSPITAL_SCHEMA, LOCATIONS_SCHEMA, QUALITY_SCHEMA, WEEKLY_SCHEMA
from wardflow.sources.tables import TableSet

WEEKS = [dt.date(2022, 1, 7), dt.date(2022, 1, 14), dt.date(2022, 3, 4)]


@pytest.fixture(scope="module")
def tables(spark):
    facts = [
        (WEEKS[2], 10.0, 4.0, 5.0, 1.0, 4.0, 2.0, 3.0, 1.0, "a"),
        (WEEKS[2], 20.0, None, 8.0, None, 2.0, 1.0, 5.0, 2.0, "b"),
        (WEEKS[2], 30.0, 0.0, 9.0, 0.0, 6.0, 3.0, None, None, "c"),
        (WEEKS[1], 10.0, 4.0, 6.0, 1.0, 4.0, 3.0, 2.0, 1.0, "a"),
        (WEEKS[0], 10.0, 4.0, 7.0, 1.0, 4.0, 4.0, 1.0, 1.0, "a"),
    ]
    quality = [
        ("5", dt.date(2021, 1, 1), "Acute", "Private", True, "a"),
        ("3", dt.date(2022, 9, 1), "Acute", "Public", True, "a"),
        ("3", dt.date(2021, 1, 1), "Acute", "Public", False, "b"),
    ]
    return TableSet(spark).with_tables(
        locations=spark.createDataFrame([("1", "PA", "X"), ("2", "OH", "Y")], LOCATIONS_SCHEMA),
        hospital=spark.createDataFrame([(pk, pk.upper(), None, None, None, None, z) for pk, z in ("a1", "b2", "c2")], HOSPITAL_SCHEMA),
        weekly_logs=spark.createDataFrame(facts, WEEKLY_SCHEMA),
        hospital_quality=spark.createDataFrame(quality, QUALITY_SCHEMA),
    )


@pytest.fixture(scope="module")
def datasets(tables):
    return {name: df.collect() for name, df in weekly_report_datasets(tables, WEEKS[2]).items()}


def test_weeks_are_loaded_ones(tables):
    w = tables.weekly_logs
    assert [r.week for r in reports.last_n_weeks(w, WEEKS[2], 2).collect()] == [WEEKS[2], WEEKS[1]]
    assert [r.week for r in reports.last_n_weeks(w, dt.date(2022, 2, 1), 5).collect()] == [WEEKS[1], WEEKS[0]]
    assert sorted(r.adult_beds_occupied_avg for r in reports.weekly_in_last_weeks(w, WEEKS[2], 2).collect()) == [5, 6, 8, 9]


def test_facts_take_current_state_and_latest_rating(tables):
    states = reports.weekly_with_state(tables.weekly_logs, tables.hospital, tables.locations).where("collection_week = '2022-03-04'")
    assert {(r.hospital_pk, r.state) for r in states.collect()} == {("a", "PA"), ("b", "OH"), ("c", "OH")}
    rated = reports.weekly_with_quality(tables.weekly_logs, reports.latest_quality(tables.hospital_quality)).collect()
    # An old week too is reported under the newest rating; c has none and drops out.
    assert {(r.hospital_pk, r.quality_rating, r.type_of_ownership) for r in rated} == {("a", "3", "Public"), ("b", "3", "Public")}
    assert len(rated) == 4


def test_emergency_tables(datasets):
    assert {tuple(r) for r in datasets["emergency_labels"]} == {("PA", "Yes", 5.0, 1.0, 2.0, 3.0), ("OH", "No", 8.0, None, 1.0, 5.0)}
    assert {tuple(r) for r in datasets["emergency_totals_long"]} == {
        ("Yes", "Adult", 5.0), ("Yes", "Pediatric", 1.0), ("Yes", "ICU", 2.0), ("No", "Adult", 8.0), ("No", "Pediatric", 0.0), ("No", "ICU", 1.0),
    }


def test_long_forms(datasets):
    by_rating = {r.bed_type: r.avg_fraction_used for r in datasets["fraction_by_quality_long"] if r.quality_rating == "3"}
    assert by_rating == pytest.approx({"adult": 0.45, "pediatric": 0.25, "icu": 0.5, "total": 8 / 18})
    over_time = {(r.collection_week, r.bed_type): r.beds_used for r in datasets["beds_over_time_long"]}
    assert over_time == {
        (WEEKS[0], "all"): 12.0, (WEEKS[1], "all"): 10.0, (WEEKS[2], "all"): 20.0,
        (WEEKS[0], "covid"): 1.0, (WEEKS[1], "covid"): 2.0, (WEEKS[2], "covid"): 8.0,
    }


def test_other_pages(datasets):
    assert [tuple(r) for r in datasets["weekly_records_summary"]] == [(WEEKS[0], 1), (WEEKS[1], 1), (WEEKS[2], 3)]
    assert [tuple(r) for r in datasets["covid_by_ownership"]] == [(WEEKS[0], "Public", 1.0), (WEEKS[1], "Public", 2.0), (WEEKS[2], "Public", 8.0)]
    assert [tuple(r)[:3] for r in datasets["bed_summary_5_weeks"]] == [("OH", WEEKS[2], 50.0), ("PA", WEEKS[2], 10.0), ("PA", WEEKS[1], 10.0), ("PA", WEEKS[0], 10.0)]
