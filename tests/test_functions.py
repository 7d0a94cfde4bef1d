"""Edge values of the parsing functions and the capacity rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.functions import text as T
from wardflow.operators.rules import with_rule_verdict


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_measures_not_reported_are_null(spark):
    got = _one(spark, [None, "", "NA", "nan", "NaN", "N/A", "-999999", "-999999.0", "0", "-1", "12.5"], T.parse_measure)
    assert got == [None, None, None, None, None, None, None, None, 0.0, -1.0, 12.5]


def test_measure_junk_fails(spark):
    with pytest.raises(Exception):
        _one(spark, ["abc"], T.parse_measure)


def test_week_padded_or_not(spark):
    assert _one(spark, ["2022-09-23", "2022-9-23", "2022-7-1"], T.parse_week) == [
        dt.date(2022, 9, 23),
        dt.date(2022, 9, 23),
        dt.date(2022, 7, 1),
    ]


@pytest.mark.parametrize("bad", ["2022/09/23", "2022-02-30"])
def test_week_junk_fails(spark, bad):
    with pytest.raises(Exception):
        _one(spark, [bad], T.parse_week)


def test_fips(spark):
    assert _one(spark, ["1069", "1069.0", "72013", "", None], T.normalize_fips) == ["01069", "01069", "72013", None, None]


def test_zip_padding_never_truncates(spark):
    assert _one(spark, ["613", "36301", "123456", "", None, "12345-6789"], T.pad_code) == [
        "00613",
        "36301",
        "123456",
        None,
        None,
        "12345-6789",
    ]


def test_point_longitude_first(spark):
    lon = _one(spark, ["POINT (-85.5 31.25)", None], lambda c: T.point_coordinate(c, 1))
    lat = _one(spark, ["POINT (-85.5 31.25)", None], lambda c: T.point_coordinate(c, 2))
    assert lon == [-85.5, None] and lat == [31.25, None]


def test_point_junk_fails(spark):
    with pytest.raises(Exception):
        _one(spark, ["junk"], lambda c: T.point_coordinate(c, 1))


def test_release_date_from_name(spark):
    got = _one(spark, ["Hospital_General_Information-2021-07.csv", "Hospital_General_Information-2022-10-b00.csv"], T.release_date_from_name)
    assert got == [dt.date(2021, 7, 15), dt.date(2022, 10, 15)]


def test_rating_domain(spark):
    got = _one(spark, ["3", "\t3", " 2 ", "0", "6", "3.0", "", None, "N/A", "Not Available"], T.normalize_rating)
    assert got == ["3", "3", "2"] + ["Not Available"] * 7


def test_emergency_three_valued(spark):
    got = _one(spark, ["Yes", " YES ", "yes", "no", "No", "Y", "true", "1", "", None, "unknown"], T.parse_emergency)
    assert got == [True, True, True, False, False, None, None, None, None, None, None]


def test_rules_strict_and_null_passing(spark):
    rows = [(15.0, 14.9), (1.0, 0.0), (10.0, 10.0), (0.0, 0.0), (None, 1.0), (1.0, None)]
    df = spark.createDataFrame(rows, "icu_beds_occupied_avg double, icu_beds_available_avg double")
    for c in [
        "adult_beds_occupied_avg",
        "adult_beds_available_avg",
        "pediatric_beds_occupied_avg",
        "pediatric_beds_available_avg",
        "confirmed_covid_icu_avg",
        "confirmed_covid_hospitalized_avg",
    ]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    got = [r["reason"] for r in with_rule_verdict(df).collect()]
    assert got == ["ICU occupied > available"] * 2 + [None] * 4


def test_first_broken_rule_wins(spark):
    # ICU and adult both broken: only the ICU rule is reported.
    df = spark.createDataFrame(
        [(6.0, 4.0, 12.0, 10.0, 1.0, 5.0, 1.0, 3.0)],
        "icu_beds_occupied_avg double, icu_beds_available_avg double, adult_beds_occupied_avg double, "
        "adult_beds_available_avg double, pediatric_beds_occupied_avg double, pediatric_beds_available_avg double, "
        "confirmed_covid_icu_avg double, confirmed_covid_hospitalized_avg double",
    )
    r = with_rule_verdict(df).first()
    assert (r["reason"], r["observed"], r["bound"]) == ("ICU occupied > available", 6.0, 4.0)
