"""Searches by distance between hospitals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.measures import fraction

RADIUS_KM = 6371.0


def located(hospital: DataFrame) -> DataFrame:
    """``hospital_pk, longitude, latitude`` of hospitals with a usable place.

    A latitude outside -20 to 75 means that the two were stored swapped. Null,
    infinite and impossible coordinates leave a hospital out.
    """
    swapped = ~F.col("latitude").between(-20, 75)
    lat, lon = F.when(swapped, F.col("longitude")).otherwise(F.col("latitude")), F.when(swapped, F.col("latitude")).otherwise(F.col("longitude"))
    right = hospital.select("hospital_pk", lon.alias("longitude"), lat.alias("latitude"))
    return right.where("abs(latitude) <= 90 and abs(longitude) <= 180")


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _cells(side: float) -> list[Column]:
    """The cell of a place in a grid of cubes laid through the globe.

    Cubes have no seams: neighbours across the date line or a pole are
    neighbouring cells.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(RADIUS_KM * p / side) for p in point]


def nearest(seekers: DataFrame, places: DataFrame) -> DataFrame:
    """``hospital_pk, nearest_pk, distance_km``: each seeker's nearest other place.

    Both hold ``hospital_pk, longitude, latitude``. Seekers look into the cells
    around their own; who finds nothing within a cell's length looks again in
    cells twice as long, until the cells hold the globe. Ties go to the smallest
    ``hospital_pk``; both results are null where there is no other place.
    """
    places = places.select(F.col("hospital_pk").alias("other"), "longitude", "latitude").checkpoint()
    # Cells start near the places' average distance, were they spread over a continent.
    side = max(0.1, 4000 / max(1, places.count()) ** 0.5)
    left, found = seekers.select("hospital_pk", "longitude", "latitude").distinct(), []
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        x, y, z = _cells(side)
        asked = left.select("*", x.alias("x0"), y.alias("y0"), z.alias("z0"))
        for axis in "xyz":
            asked = asked.withColumn("d", F.explode(around)).withColumn(axis, F.col(f"{axis}0") + F.col("d")).drop("d", f"{axis}0")
        held = places.select("other", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), x.alias("x"), y.alias("y"), z.alias("z"))
        km = great_circle_km(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
        met = asked.join(held, ["x", "y", "z"]).where("hospital_pk != other").withColumn("km", km)
        best = met.groupBy("hospital_pk").agg(F.min(F.struct(F.round("km", 9).alias("order"), "other", "km")).alias("best"))
        # All places within one cell's length, in a straight line, are in reach.
        chord = 2 * RADIUS_KM * F.sin(F.col("best.km") / (2 * RADIUS_KM))
        last = side > 2 * RADIUS_KM
        seen = left.join(best, "hospital_pk", "left").withColumn("sure", F.lit(last) | F.coalesce(chord <= side, F.lit(False)))
        seen = seen.checkpoint()
        found.append(seen.where("sure").select("hospital_pk", F.col("best.other").alias("nearest_pk"), F.col("best.km").alias("distance_km")))
        left = seen.where("not sure").select("hospital_pk", "longitude", "latitude")
        if last or left.isEmpty():
            break
        side *= 2
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def nearest_free_icu(weekly: DataFrame, hospital: DataFrame, full: float = 0.9, free: float = 1.0) -> DataFrame:
    """For one week's facts, the nearest hospital with a free ICU bed for each whose
    ICU is at least ``full`` in use."""
    used, beds = F.col("icu_beds_occupied_avg"), F.col("icu_beds_available_avg")
    strained = F.coalesce((beds > 0) & (fraction(used, beds) >= full), F.lit(False))
    rows = weekly.select("hospital_pk", strained.alias("strained"), F.coalesce(beds - used >= free, F.lit(False)).alias("room"))
    placed = rows.where("strained or room").join(located(hospital), "hospital_pk")
    return nearest(placed.where("strained"), placed.where("room"))
