"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Every vector is projected on several random directions. For each direction the
vectors are sorted by their projection within a cell (the signs of a few other
projections), and each one looks at a window centred on its own place. Two
vectors that meet in the windows of enough directions are compared exactly. How
many meetings are enough is worked out from the chance that a pair just at the
threshold meets in one direction, so that ``recall`` of such pairs pass; closer
pairs pass more often. More vectors get finer cells, which keeps the work per
vector nearly level.

Links are cosines of at least ``threshold`` in double precision. Vectors that
are null, empty, zero, or hold a null or non-finite component link with nothing.
Vectors of different lengths, as different models make them, are searched apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle
from wardflow.llm.components import connected_components


@dataclass(frozen=True)
class Projections:
    """Random directions, and how often a pair must meet in them."""

    dimensions: int
    threshold: float
    bits: int
    tables: int
    needed: int
    half_width: float

    @classmethod
    def calibrated(cls, dimensions: int, threshold: float, rows: int, recall: float, per_cell: int = 400) -> "Projections":
        bits = max(1, round(math.log2(max(2, rows / per_cell))))
        # Projections of unit vectors at this distance differ by about ``spread``.
        spread = math.sqrt(2 - 2 * threshold) / math.sqrt(dimensions)
        meet = 0.9 * (1 - math.acos(threshold) / math.pi) ** bits
        tables = 2
        while cls.tail(tables, meet, 2) < recall:
            tables += 1
        return cls(dimensions, threshold, bits, tables, 2, 1.645 * spread)

    @staticmethod
    def tail(n: int, p: float, least: int) -> float:
        """Chance of at least ``least`` meetings in ``n`` directions."""
        return 1 - sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(least))

    def directions(self) -> tuple[np.ndarray, np.ndarray]:
        random = np.random.default_rng(7)
        lines = random.standard_normal((self.dimensions, self.tables))
        signs = random.standard_normal((self.dimensions, self.tables * self.bits))
        return lines / np.linalg.norm(lines, axis=0), signs

    def place(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and projection of each vector in each direction."""
        lines, signs = self.directions()
        on = (unit @ signs > 0).reshape(len(unit), self.tables, self.bits)
        return on @ (1 << np.arange(self.bits)), (unit @ lines).astype(np.float32)


def _meetings(p: Projections, table: int, group: pd.DataFrame, block: int = 512) -> pd.DataFrame:
    """Links first met in direction ``table``, within one cell.

    Returns per vector its number of links and the smallest id it reaches.
    Each link is reported by the first direction in which the pair meets, so
    links are never counted twice.
    """
    group = group.sort_values("at", kind="stable")
    ids = group["id"].to_numpy()
    unit = np.stack(group["unit"].to_numpy())
    cells = np.stack(group["cells"].to_numpy())
    places = np.stack(group["places"].to_numpy())
    at, left = places[:, table], group["left"].to_numpy()
    right = group["right"].to_numpy()
    ends = np.searchsorted(at, at + np.float32(p.half_width), "right")
    pairs = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(ids), block):
        stop = min(start + block, len(ids))
        i, j = np.nonzero(np.arange(start, ends[stop - 1])[None, :] < ends[start:stop, None])
        i, j = i + start, j + start
        ahead = (i < j) & ((left[i] & right[j]) | (left[j] & right[i]))
        i, j = i[ahead], j[ahead]
        for k in range(0, len(i), 1 << 18):
            a, b = i[k : k + (1 << 18)], j[k : k + (1 << 18)]
            met = (cells[a] == cells[b]) & (np.abs(places[a] - places[b]) <= np.float32(p.half_width))
            passed = (met.sum(axis=1) >= p.needed) & (met.argmax(axis=1) == table)
            a, b = a[passed], b[passed]
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= p.threshold
            pairs.append(np.stack([a[close], b[close]]))
    a, b = np.concatenate(pairs, axis=1)
    links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
    root = ids.copy()
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "root": root[linked]})


def vector_links(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.95,
    cell_rows: int = 20_000,
) -> DataFrame:
    """One row per id: ``id, n_links, component_id, kept``.

    An id that comes several times stands for its smallest vector. A cell of
    more than ``cell_rows`` vectors is compared in blocks of that size, block by
    block, so no task holds more than two blocks and no pair is left out.
    """
    x = F.col("vector")
    one = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    one = settle(one.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = one.where(F.col("id").isNotNull() & (F.size(x) > 0) & finite & F.exists(x, lambda v: v != 0))
    # One row per length of vector, of which a table holds few.
    sizes = usable.groupBy(F.size(x).alias("size")).count().collect()
    if not sizes:
        return _answer(one, None, None, id)
    plans = {r["size"]: Projections.calibrated(r["size"], threshold, r["count"], recall) for r in sizes}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                unit = np.stack(part["vector"].to_numpy())
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
                cells, places = plans[size].place(unit)
                yield pd.DataFrame({"id": part["id"], "size": size, "unit": list(unit), "cells": list(cells.astype("int32")), "places": list(places)})

    spots = settle(usable.mapInPandas(placed, "id long, size int, unit array<double>, cells array<int>, places array<float>"), "projections")
    rows = spots.select("*", F.posexplode("cells").alias("table", "cell"))
    crowded = spots.select("size", F.posexplode("cells").alias("table", "cell")).groupBy("size", "table", "cell").count()
    crowded = crowded.where(F.col("count") > cell_rows).select("size", "table", "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("blocks"))
    # Blocks i <= j of a crowded cell meet in group (i, j); others have one block.
    rows = rows.join(crowded, ["size", "table", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    rows = rows.select(
        "id", "size", "unit", "cells", "places", "table", "cell", low.alias("low"), high.alias("high"),
        (F.col("own") == low).alias("left"), (F.col("own") == high).alias("right"),
        F.element_at("places", F.col("table") + 1).alias("at"),
    )

    def meet(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _meetings(plans[key[0]], int(key[1]), group)

    met = settle(rows.groupBy("size", "table", "cell", "low", "high").applyInPandas(meet, "id long, links long, root long"), "met")
    return _answer(one, met.groupBy("id").agg(F.sum("links").alias("n")), connected_components(met, "id", "root"), id)


def _answer(one: DataFrame, counts: DataFrame | None, groups: DataFrame | None, id: str) -> DataFrame:
    out = one.select("id")
    if counts is None:
        out = out.withColumns({"n": F.lit(0), "component": F.col("id")})
    else:
        out = out.join(counts, "id", "left").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
