"""Ids under which one facility probably appears more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def letters_and_digits(text: Column) -> Column:
    """Text as compared: letters and digits of any script, in lower case; null if none."""
    return F.nullif(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")), F.lit(""))


def duplicate_facilities(records: DataFrame) -> DataFrame:
    """``hospital_pk, facility, n_ids`` for ids that share a ZIP and a name, or a ZIP and an address.

    ``records`` holds any number of ``hospital_pk, hospital_name, address, zipcode``.
    Matches carry over; ``facility`` is the smallest id of a group of ``n_ids``.
    """
    known = records.select("hospital_pk", "hospital_name", "address", "zipcode").distinct()
    keys = F.array(*[F.struct(F.lit(c).alias("kind"), "zipcode", letters_and_digits(F.col(c)).alias("text")) for c in ("hospital_name", "address")])
    traits = known.select("hospital_pk", F.explode(keys).alias("key")).dropna(subset=["hospital_pk", "key.zipcode", "key.text"]).distinct()
    shared = traits.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    links = traits.join(shared, "key").checkpoint()
    groups = links.select("hospital_pk", F.col("hospital_pk").alias("facility")).distinct()
    # Each round hands the smallest id on by one match; facilities form short chains.
    while True:
        least = links.join(groups, "hospital_pk").groupBy("key").agg(F.min("facility").alias("least"))
        handed = links.join(least, "key").groupBy("hospital_pk").agg(F.min("least").alias("least"))
        moved = groups.join(handed, "hospital_pk").checkpoint()
        groups = moved.select("hospital_pk", F.col("least").alias("facility"))
        if moved.where("least != facility").isEmpty():
            break
    sizes = groups.groupBy("facility").agg(F.count("*").alias("n_ids"))
    return groups.join(sizes, "facility").select("hospital_pk", "facility", "n_ids")
