"""Dashboard reports on a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wardflow.functions.text import number_text, parse_measure
from wardflow.operators import reports

W1, W2 = dt.date(2022, 1, 7), dt.date(2022, 1, 14)


@pytest.fixture(scope="module")
def tables(spark):
    weekly = spark.createDataFrame(
        [
            (W1, 10.0, 2.0, 5.0, 1.0, 4.0, 2.0, 3.0, 1.0, "a"),
            (W2, 10.0, None, 6.0, None, 4.0, 3.0, None, None, "a"),
            (W2, 20.0, 1.0, 10.0, 1.0, 5.0, 5.0, 7.0, 2.0, "b"),
        ],
        "collection_week date, adult_beds_available_avg double, pediatric_beds_available_avg double, "
        "adult_beds_occupied_avg double, pediatric_beds_occupied_avg double, icu_beds_available_avg double, "
        "icu_beds_occupied_avg double, confirmed_covid_hospitalized_avg double, confirmed_covid_icu_avg double, hospital_pk string",
    )
    hospital = spark.createDataFrame(
        [("a", "A", None, None, None, None, "00001"), ("b", "B", None, None, None, None, "00002")],
        "hospital_pk string, hospital_name string, address string, longitude double, latitude double, fips_code string, zipcode string",
    )
    locations = spark.createDataFrame([("00001", "PA", "X"), ("00002", "PA", "Y")], "zipcode string, state string, city string")
    return weekly, hospital, locations


def test_covid_beds_over_time(tables):
    rows = {r["collection_week"]: r["covid"] for r in reports.beds_used_over_time(*tables, W2).collect()}
    assert rows == {W1: 3.0, W2: 7.0}
    assert [r["collection_week"] for r in reports.beds_used_over_time(*tables, W1).collect()] == [W1]


def test_mean_rating_leaves_out_unrated(spark, tables):
    latest = spark.createDataFrame([("a", "4"), ("b", "Not Available")], "hospital_pk string, quality_rating string")
    row = reports.avg_quality_by_state(tables[1], tables[2], latest).first()
    assert (row["state"], row["avg_quality_rating"], row["num_hospitals_rated"]) == ("PA", 4.0, 1)


@pytest.mark.parametrize("junk", ["12d", "12F", "Infinity", "NAN", "twelve"])
def test_junk_measures_fail(spark, junk):
    with pytest.raises(PySparkException):
        spark.createDataFrame([(junk,)], "m string").select(parse_measure("m")).collect()


def test_numbers_print_without_exponent(spark):
    df = spark.createDataFrame([(1e7,), (0.0005,), (6.0,), (13.5,), (0.0,), (None,)], "v double")
    assert [r[0] for r in df.select(number_text(F.col("v"))).collect()] == ["10000000.0", "0.0005", "6.0", "13.5", "0.0", "None"]
