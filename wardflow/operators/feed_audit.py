"""Audits of the raw feeds before they are loaded.

Per-file figures (a file's newest week, its arrival) are computed with a
grouped aggregation and joined back, never with a window over a whole file,
so a file holding a large share of the feed is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.stored_dates import on_dates_of
from wardflow.functions.text import strip_ws
from wardflow.schemas import HHS_FEED_COLUMNS, MEASURES


def stored_keys(table: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key values of a stored table, flagged ``stored``."""
    return table.select(*keys).distinct().withColumn("stored", F.lit(True))


def flag_stored(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Add a boolean ``stored``: whether the key exists in ``table``.

    The key's date part (its last column) is first used to keep only the
    stored rows of dates the rows mention, which prunes partitions.
    """
    relevant = on_dates_of(table, rows, keys[-1])
    return rows.join(stored_keys(relevant, keys), keys, "left").withColumn(
        "stored", F.coalesce(F.col("stored"), F.lit(False))
    )


def maybe_repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose ``columns`` may occur more than once; rows equal in them all stay.

    Only a hash of each row is counted, so a task holds little however wide the
    rows are. Different rows of one hash stay too: callers compare the values.
    """
    hashed = F.xxhash64(*columns)
    often = rows.groupBy(hashed.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return rows.withColumn("hash", hashed).join(often, "hash", "left_semi").drop("hash")


def duplicate_feed_lines(feed: DataFrame) -> DataFrame:
    """Groups of lines of one file with identical raw text (source_row aside)."""
    line = ["source_file", *HHS_FEED_COLUMNS]
    groups = maybe_repeated(feed.select("source_row", *line), line).groupBy(*line).agg(
        F.min("source_row").alias("first_row"), F.count(F.lit(1)).alias("n_copies")
    )
    return groups.filter(F.col("n_copies") > 1).select(
        "source_file", "first_row", "hospital_pk", "collection_week", "n_copies"
    )


def file_weeks(clean_lines: DataFrame) -> DataFrame:
    """Newest cleaned week of each file."""
    return clean_lines.groupBy("source_file").agg(F.max("collection_week").alias("file_week"))


def late_feed_rows(clean_lines: DataFrame, weekly: DataFrame) -> DataFrame:
    """Lines restating a week older than their file's newest week."""
    with_week = clean_lines.join(file_weeks(clean_lines), "source_file", "inner")
    late = with_week.filter(F.col("collection_week") < F.col("file_week")).select(
        "source_file",
        "source_row",
        "hospital_pk",
        "collection_week",
        "file_week",
        F.floor(F.datediff("file_week", "collection_week") / 7).cast("int").alias("weeks_late"),
    )
    return flag_stored(late, weekly, ["hospital_pk", "collection_week"]).select(
        "source_file", "source_row", "hospital_pk", "collection_week", "file_week", "weeks_late", "stored"
    )


def feed_file_lateness(clean_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """How long after its week each weekly file arrived, and whether out of order.

    ``out_of_order`` compares each file with the earliest arrival among files
    of strictly later weeks. That suffix minimum runs over one row per
    distinct week (a calendar-bounded list), not over files or lines.
    """
    files = (
        feed_files.filter(F.col("feed") == "hhs")
        .select(F.col("file_name").alias("source_file"), "arrived_at")
        .join(file_weeks(clean_lines), "source_file", "inner")
    )
    per_week = files.groupBy("file_week").agg(F.min("arrived_at").alias("first_arrival"))
    later = Window.orderBy(F.desc("file_week")).rowsBetween(Window.unboundedPreceding, -1)
    per_week = per_week.withColumn("later_first_arrival", F.min("first_arrival").over(later))
    hours = (
        F.unix_micros("arrived_at") - F.unix_date("file_week").cast("long") * 86_400_000_000
    ) / F.lit(3_600_000_000.0)
    return files.join(per_week.select("file_week", "later_first_arrival"), "file_week", "inner").select(
        F.col("source_file").alias("file_name"),
        "file_week",
        "arrived_at",
        hours.alias("hours_after_week"),
        F.coalesce(F.col("later_first_arrival") < F.col("arrived_at"), F.lit(False)).alias("out_of_order"),
    )


def zip_city_conflicts(clean_lines: DataFrame, locations: DataFrame) -> DataFrame:
    """ZIPs spelled with more than one city across the feed and stored locations."""
    pairs = (
        clean_lines.select("zipcode", "city")
        .unionByName(locations.select("zipcode", "city"))
        .filter(F.col("zipcode").isNotNull() & F.col("city").isNotNull())
        .distinct()
    )
    per_zip = pairs.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.count_distinct(F.lower(strip_ws("city"))).alias("n_names"),
    )
    stored = locations.select("zipcode", F.col("city").alias("stored_city"))
    return (
        per_zip.filter(F.col("n_spellings") > 1)
        .join(stored, "zipcode", "left")
        .select("zipcode", "n_spellings", "n_names", "stored_city")
    )


def hospital_name_changes(clean_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each change of a hospital's name from one weekly file to the next."""
    first_name = clean_lines.groupBy("hospital_pk", "source_file").agg(
        F.min(F.struct("source_row", "hospital_name")).alias("f")
    )
    arrivals = feed_files.select(F.col("file_name").alias("source_file"), "arrived_at")
    per_file = first_name.join(arrivals, "source_file", "left").select(
        "hospital_pk", "source_file", "arrived_at", F.col("f.hospital_name").alias("new_name")
    )
    w = Window.partitionBy("hospital_pk").orderBy(F.asc_nulls_first("arrived_at"), "source_file")
    seq = per_file.withColumns(
        {
            "previous_file": F.lag("source_file").over(w),
            "previous_name": F.lag("new_name").over(w),
        }
    )
    return seq.filter(
        F.col("previous_file").isNotNull() & ~F.col("new_name").eqNullSafe(F.col("previous_name"))
    ).select("hospital_pk", "source_file", "previous_name", "new_name")


def feed_key_conflicts(clean_lines: DataFrame, weekly: DataFrame) -> DataFrame:
    """Hospital-weeks delivered more than once, or already stored.

    Stored keys are counted along with the lines, so a key that is delivered
    once and not stored is left out before lines are compared.
    """
    keys = ["hospital_pk", "collection_week"]
    lines = clean_lines.select(*keys, "source_file", F.struct(*MEASURES).alias("version"), F.lit(False).alias("stored"))
    stored = on_dates_of(weekly, clean_lines, keys[-1]).select(*keys, F.lit(True).alias("stored")).dropna()
    rows = lines.unionByName(stored, allowMissingColumns=True)
    groups = maybe_repeated(rows, keys).groupBy(*keys).agg(
        F.count_if(~F.col("stored")).alias("n_lines"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("version").alias("n_versions"),
        F.max("stored").alias("stored"),
    )
    return groups.filter((F.col("n_lines") > 1) | (F.col("stored") & (F.col("n_lines") > 0)))


def quality_key_conflicts(clean_quality_lines: DataFrame, hospital_quality: DataFrame) -> DataFrame:
    """Facilities listed twice in a release, or whose release date is stored."""
    groups = clean_quality_lines.groupBy("source_file", "hospital_pk").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("date_updated").alias("date_updated")
    )
    flagged = flag_stored(groups, hospital_quality, ["hospital_pk", "date_updated"])
    return flagged.filter((F.col("n_lines") > 1) | F.col("stored")).select(
        "source_file", "hospital_pk", "date_updated", "n_lines", "stored"
    )


def unmatched_facilities(
    capacity_feed: DataFrame, quality_feed: DataFrame, hospital_quality: DataFrame, weekly: DataFrame
) -> DataFrame:
    """Ids present in only one feed (and not stored on the other side)."""
    cap = capacity_feed.groupBy("hospital_pk").agg(F.count(F.lit(1)).alias("n_lines"))
    qual = quality_feed.groupBy(F.col("facility_id").alias("hospital_pk")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    quality_ids = quality_feed.select(F.col("facility_id").alias("hospital_pk")).unionByName(
        hospital_quality.select("hospital_pk")
    )
    capacity_ids = capacity_feed.select("hospital_pk").unionByName(weekly.select("hospital_pk"))
    cap_only = cap.join(quality_ids, "hospital_pk", "left_anti").withColumn("side", F.lit("capacity_only"))
    qual_only = qual.join(capacity_ids, "hospital_pk", "left_anti").withColumn("side", F.lit("quality_only"))
    return cap_only.unionByName(qual_only).select("hospital_pk", "side", "n_lines")


def approx_hospitals_per_state(capacity_feed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct hospitals per state text (HyperLogLog++ sketches)."""
    return capacity_feed.groupBy("state").agg(
        F.approx_count_distinct("hospital_pk", rsd=relative_error).cast("long").alias("n_hospitals")
    )
