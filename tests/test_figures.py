"""Filled gaps and implausible figures, worked out by hand."""

from __future__ import annotations

import datetime as dt

from wardflow.operators.figures import fill_reporting_gaps, implausible_figures
from wardflow.schemas import MEASURES, WEEKLY_SCHEMA

START = dt.date(2022, 1, 7)
ADULT, COVID = "adult_beds_available_avg", "confirmed_covid_hospitalized_avg"


def facts(spark, rows):
    """Rows of (week, adult beds, COVID patients, hospital)."""
    return spark.createDataFrame(
        [(START + dt.timedelta(days=7 * w), a, *[None] * 5, c, None, pk) for w, a, c, pk in rows], WEEKLY_SCHEMA
    )


def test_gaps_lie_on_a_line(spark):
    # No hospital reports in week 3, so it is not a loaded week.
    rows = [(0, 10.0, None, "a"), (2, None, 4.0, "a"), (5, 20.0, 7.0, "a"), (6, None, None, "a"), (1, 1.0, 1.0, "b"), (4, 1.0, None, "b")]
    filled = fill_reporting_gaps(facts(spark, rows))
    got = {(r.hospital_pk, (r.collection_week - START).days // 7): (r[ADULT], r[COVID], r.estimated) for r in filled.collect()}
    assert got == {
        ("a", 0): (10.0, None, []),
        ("a", 1): (12.0, None, [ADULT]),
        ("a", 2): (14.0, 4.0, [ADULT]),
        ("a", 4): (18.0, 6.0, [ADULT, COVID]),
        ("a", 5): (20.0, 7.0, []),
        ("a", 6): (None, None, []),
        ("b", 1): (1.0, 1.0, []),
        ("b", 2): (1.0, None, [ADULT]),
        ("b", 4): (1.0, None, []),
    }
    assert not fill_reporting_gaps(filled).where("size(estimated) > 0").count()


def test_weekly_sums_stand_out(spark):
    # Medians: 13.5 for a, with a spread of 2; b has too few figures.
    weekly = facts(spark, [(i, 10.0 + i, 3.0 if i < 7 else None, "a") for i in range(8)] + [(i, 10.0, 1.0, "b") for i in range(7)])
    lines = [("f", 1, "a", 33.5, 900.0), ("f", 2, "a", 33.6, None), ("f", 3, "a", -7.0, 3.0), ("f", 3, "a", -7.0, 3.0), ("f", 4, "b", 999.0, 9.0), ("f", 5, "a", None, None)]
    kind = f"source_file string, source_row long, hospital_pk string, {ADULT} double, {COVID} double"
    given = spark.createDataFrame(lines, kind).selectExpr("*", *[f"cast(null as double) as {m}" for m in MEASURES if m not in (ADULT, COVID)])
    rows = [tuple(r) for r in implausible_figures(given, weekly).collect()]
    assert sorted(rows) == [("f", 2, "a", ADULT, 33.6, 13.5, 2.0), ("f", 3, "a", ADULT, -7.0, 13.5, 2.0), ("f", 3, "a", ADULT, -7.0, 13.5, 2.0)]
