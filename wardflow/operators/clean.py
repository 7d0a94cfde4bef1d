"""Cleaning: raw feed text to typed hospital, location and measure values.

Both stages are one narrow projection each (no shuffle); the quality stage
adds one join to the small per-file table for the release date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.text import (
    empty_to_null,
    normalize_fips,
    normalize_rating,
    pad_code,
    parse_emergency,
    parse_measure,
    parse_week,
    point_parts,
    release_date_from_name,
)
from wardflow.schemas import MEASURE_MAP

CLEAN_HHS_COLUMNS = [
    "source_file",
    "source_row",
    "hospital_pk",
    "state",
    "hospital_name",
    "address",
    "city",
    "zipcode",
    "fips_code",
    "longitude",
    "latitude",
    "collection_week",
    *MEASURE_MAP.values(),
]


def clean_hhs(feed: DataFrame) -> DataFrame:
    """Capacity feed lines to typed values, one row per line.

    Names, addresses, cities and states are kept exactly as delivered;
    ZIP and FIPS are padded codes; the point gives longitude then latitude;
    the eight measures are doubles with not-reported markers as null.
    """
    # The point is matched once into a two-element array, then split into
    # the two coordinates.
    staged = feed.withColumn("_xy", point_parts("geocoded_hospital_address"))
    return staged.select(
        "source_file",
        "source_row",
        "hospital_pk",
        "state",
        "hospital_name",
        "address",
        "city",
        pad_code("zip").alias("zipcode"),
        normalize_fips("fips_code").alias("fips_code"),
        F.get("_xy", 0).cast("double").alias("longitude"),
        F.get("_xy", 1).cast("double").alias("latitude"),
        parse_week("collection_week").alias("collection_week"),
        *[parse_measure(src).alias(dst) for src, dst in MEASURE_MAP.items()],
    )


def quality_release_dates(feed_files: DataFrame) -> DataFrame:
    """Release date of each quality file: the given date, else one from its name."""
    return feed_files.filter(F.col("feed") == "quality").select(
        "file_name",
        F.coalesce(F.col("date_arg"), release_date_from_name("file_name")).alias("date_updated"),
        F.col("date_arg").isNull().alias("from_name"),
    )


CLEAN_QUALITY_COLUMNS = [
    "source_file",
    "source_row",
    "hospital_pk",
    "hospital_name",
    "address",
    "city",
    "state",
    "zipcode",
    "type_of_hospital",
    "type_of_ownership",
    "emergency_services",
    "quality_rating",
    "date_updated",
]


def clean_quality_lines(feed: DataFrame) -> DataFrame:
    """Quality lines to stored names and types, without the release date."""
    return feed.select(
        "source_file",
        "source_row",
        empty_to_null("facility_id").alias("hospital_pk"),
        empty_to_null("facility_name").alias("hospital_name"),
        empty_to_null("address").alias("address"),
        empty_to_null("city").alias("city"),
        empty_to_null("state").alias("state"),
        pad_code("zip_code").alias("zipcode"),
        empty_to_null("hospital_type").alias("type_of_hospital"),
        empty_to_null("hospital_ownership").alias("type_of_ownership"),
        parse_emergency("emergency_services").alias("emergency_services"),
        normalize_rating("hospital_overall_rating").alias("quality_rating"),
    )


def clean_quality(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Quality lines with the release date of their file.

    The per-file table has one row per file; Catalyst broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    dates = quality_release_dates(feed_files).select(
        F.col("file_name").alias("source_file"), "date_updated"
    )
    return clean_quality_lines(feed).join(dates, "source_file", "left").select(*CLEAN_QUALITY_COLUMNS)


def with_release_date(lines: DataFrame, date_updated) -> DataFrame:
    """Put a caller-given release date (a date or a column) on every cleaned quality line."""
    return lines.withColumn("date_updated", F.lit(date_updated).cast("date")).select(
        *CLEAN_QUALITY_COLUMNS
    )
