"""Derived per-row measures used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.schemas import NOT_AVAILABLE


def fraction(num: Column, den: Column) -> Column:
    """num / den; null when either side is null or den is 0, never an error."""
    return F.try_divide(num, den)


def total_available() -> Column:
    """Adult + pediatric + ICU available; null if any term is null."""
    return (
        F.col("adult_beds_available_avg")
        + F.col("pediatric_beds_available_avg")
        + F.col("icu_beds_available_avg")
    )


def total_occupied() -> Column:
    """Adult + pediatric + ICU occupied; null if any term is null."""
    return (
        F.col("adult_beds_occupied_avg")
        + F.col("pediatric_beds_occupied_avg")
        + F.col("icu_beds_occupied_avg")
    )


def occupancy_columns() -> dict[str, Column]:
    """Share of beds in use: adult, pediatric, icu and total."""
    return {
        "adult": fraction(F.col("adult_beds_occupied_avg"), F.col("adult_beds_available_avg")),
        "pediatric": fraction(
            F.col("pediatric_beds_occupied_avg"), F.col("pediatric_beds_available_avg")
        ),
        "icu": fraction(F.col("icu_beds_occupied_avg"), F.col("icu_beds_available_avg")),
        "total": fraction(total_occupied(), total_available()),
    }


def rating_number(c: str | Column = "quality_rating") -> Column:
    """'1'..'5' as an integer; Not Available (or anything else) is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin("1", "2", "3", "4", "5"), c.cast("int")).cast("int")


def is_rated(c: str | Column = "quality_rating") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c != F.lit(NOT_AVAILABLE)


def emergency_group(c: str | Column = "emergency_services") -> Column:
    """Flag shown as 'Yes', 'No' or null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c, F.lit("Yes")).when(~c, F.lit("No"))
