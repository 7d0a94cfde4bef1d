"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component`` for every id that has a link to another one.

    ``component`` is the smallest id that can be reached. Alternating large
    and small stars: each step hangs a node's larger neighbours, then its
    smaller ones, on the smallest neighbour, until every component is one star.
    Each step is two aggregations and two joins on narrow rows, settled in the
    shared folder; no neighbour list is ever gathered. Links to oneself and
    null ids are ignored; a table without links gives no rows.
    """
    stars = settle(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = settle(small.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    centres = stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(centres)


def _state(stars: DataFrame) -> tuple:
    """Count and checksum of the links, to see when they stop changing."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
