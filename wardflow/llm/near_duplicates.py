"""Near-duplicate texts by SuperMinHash signatures, banding and verification.

A text's set holds its distinct runs of ``words`` words; a text with fewer
words has its whole sequence as the only element, and one without words an
empty set, which is linked with nothing. Words are separated by ASCII white
space, and A-Z count as a-z.

1. Texts with equal sets become one class, with a number of its own.
2. Every class gets a SuperMinHash signature: each element deals its ranks to
   the slots by a permutation of its own, so the slots' errors are negatively
   correlated and the signature varies less than independent minima; an element
   stops as soon as no slot can improve.
3. Classes that agree in a whole band of slots are candidates. Each is first
   compared with one class of its buckets; what stays apart after that is
   compared inside the buckets, where only links that join groups come out.
4. Candidates are confirmed on their full sets, and links are joined into
   components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle
from wardflow.llm.components import connected_components

BANDS, ROWS = 30, 5
SLOTS = BANDS * ROWS

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes runs of words straight from UTF-8 bytes."""

    def __init__(self, words: int):
        self.words = words
        letters = np.arange(256, dtype=np.uint64)
        letters[ord("A") : ord("Z") + 1] += np.uint64(32)
        self.letters = _mix(letters + np.uint64(1))
        self.space = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
        self.powers, self.inverses = self._powers(1 << 14)

    @staticmethod
    def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
        steps = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            run = np.full(n + 1, base, np.uint64)
            run[0] = 1
            steps.append(np.multiply.accumulate(run))
        return steps[0], steps[1]

    def word_hashes(self, data: np.ndarray) -> np.ndarray:
        """One hash per word of a text, in order; long texts go by segments."""
        out, start = [], 0
        while start < len(data):
            end = min(len(data), start + _SEGMENT)
            while end < len(data) and not self.space[data[end]]:
                ahead = np.flatnonzero(self.space[data[end : end + _SEGMENT]])
                end = end + int(ahead[0]) if len(ahead) else min(len(data), end + _SEGMENT)
            out.append(self._segment(data[start:end]))
            start = end
        return np.concatenate(out) if out else np.zeros(0, np.uint64)

    def _segment(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.powers):
            self.powers, self.inverses = self._powers(2 * len(data))
        inside = np.concatenate([[False], ~self.space[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.letters[data] * self.powers[: len(data)], dtype=np.uint64)])
        return _mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def shingles(self, text: bytes) -> np.ndarray:
        """The text's set, as sorted distinct 64-bit hashes."""
        hashes = self.word_hashes(np.frombuffer(text, np.uint8))
        if not len(hashes):
            return hashes
        n = min(self.words, len(hashes))
        runs = np.full(len(hashes) - n + 1, n, np.uint64)
        for i in range(n):
            runs = _mix(runs * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i])
        return np.unique(runs)


def super_minhash(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures (``sets`` x ``slots``) of many sets at once.

    ``owner[i]`` is the set that ``elements[i]`` belongs to. In step ``j`` every
    element offers the value ``j`` plus a fraction to the ``j``-th slot of its
    own permutation. A set is done once all its slots hold values below the
    next step's.
    """
    best = np.full(sets * slots, _MASK, np.uint64)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int32), (len(elements), 1))
    rows = np.arange(len(elements))
    for j in range(slots):
        draw = _mix(elements + np.uint64((j + 1) * _BASE & _MASK))
        pick = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        slot = order[rows, pick]
        order[rows, pick] = order[rows, j]
        np.minimum.at(best, owner * slots + slot, np.uint64(j << 32) | (draw >> np.uint64(32)))
        done = best.reshape(sets, slots).max(axis=1) < np.uint64((j + 1) << 32)
        open_ = ~done[owner]
        if not open_.all():
            elements, owner, rows = elements[open_], owner[open_], rows[open_]
        if not len(elements):
            break
    return best.reshape(sets, slots)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    bands = signatures.reshape(len(signatures), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for i in range(ROWS):
        keys = _mix(keys * np.uint64(_BASE) + bands[:, :, i])
    return keys


def sketch(words: int, group: int = 20_000):
    """An Arrow function from text to its set's size, fingerprint and band keys."""

    @F.arrow_udf("struct<n:long,low:long,high:long,bands:array<long>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(t or b"") for t in pc.cast(batch, pa.binary()).to_pylist()]
            sizes = np.array([len(s) for s in sets], np.int64)
            low = np.array([int(s.sum(dtype=np.uint64)) for s in sets], np.uint64)
            high = np.array([int(_mix(s ^ np.uint64(_BASE)).sum(dtype=np.uint64)) for s in sets], np.uint64)
            keys, start = [], 0
            while start < len(sets):
                end, held = start, 0
                while end < len(sets) and (end == start or held + sizes[end] <= group):
                    held += sizes[end]
                    end += 1
                owner = np.repeat(np.arange(end - start), sizes[start:end])
                keys.append(_band_keys(super_minhash(np.concatenate(sets[start:end]), owner, end - start)))
                start = end
            flat = np.concatenate(keys).ravel() if keys else np.zeros(0, np.uint64)
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(flat.view(np.int64))
            )
            yield pa.StructArray.from_arrays(
                [pa.array(sizes), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), bands],
                ["n", "low", "high", "bands"],
            )

    return run


def alike(words: int, percent: int):
    """An Arrow function: whether two texts' full sets reach the similarity."""

    @F.arrow_udf("boolean")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for left, right in batches:
            out, last, known = [], None, None
            for a, b in zip(pc.cast(left, pa.binary()).to_pylist(), pc.cast(right, pa.binary()).to_pylist()):
                if b != last:
                    last, known = b, shingler.shingles(b)
                mine = shingler.shingles(a)
                shared = len(np.intersect1d(mine, known, assume_unique=True))
                out.append(100 * shared >= percent * (len(mine) + len(known) - shared) > 0)
            yield pa.array(out, pa.bool_())

    return run


def mark(text: Column) -> Column:
    """Tells apart the texts of rows that repeat an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: ``id, n_shingles, component_id, kept``.

    Two texts are linked when their sets share at least ``percent`` per cent of
    their union. ``component_id`` is the smallest id reachable by links; equal
    texts are linked by definition. Rows that repeat an id are compared each on
    their own; those that repeat id and text are kept or not together. A null id
    stands for a group only when all its ids are null.
    """
    return marked_groups(docs, id, text, words, percent).drop("mark")


def marked_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``near_duplicate_groups`` with the ``mark`` of each row's text."""
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shingled = sketch(words)(F.coalesce("text", F.lit(""))).alias("s")
    sketched = settle(rows.select("id", mark(F.col("text")).alias("mark"), shingled).select("id", "mark", "s.*"), "sketch")
    same = ["n", "low", "high"]
    # Nulls would come first.
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "mark")
    classes = sketched.where("n > 0").groupBy(*same, "bands").agg(F.min(row).alias("first"), F.count("*").alias("copies"))
    classes = settle(classes.withColumn("rep", F.monotonically_increasing_id()), "classes")
    places = classes.select("rep", "first.id", "first.mark")
    in_bucket = classes.select("rep", F.explode("bands").alias("key"))
    # The first class of each bucket, where there is another one.
    first = in_bucket.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("size")).where("size > 1")
    shared = settle(in_bucket.join(first.select("key", "hub"), "key"), "buckets")
    star = shared.groupBy("rep").agg(F.min("hub").alias("hub")).where("hub < rep")
    links = settle(_confirm(star, rows, places, words, percent), "confirmed")
    merged = settle(connected_components(links, "rep", "hub"), "components")
    # Bucket mates that are still apart are compared with each other.
    placed = shared.join(merged.withColumnRenamed("id", "rep"), "rep", "left").select(
        "key", "rep", F.coalesce("component", "rep").alias("component")
    )
    split = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count("*").alias("size"))
    apart = placed.join(split.where("a != b").select("key", "size"), "key")
    more = _join_buckets(settle(apart, "apart"), rows, places, words, percent)
    groups = settle(connected_components(links.unionByName(more), "rep", "hub"), "components")
    joined = classes.join(groups.withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    # Only classes with company need looking up; every other row is alone.
    heads = joined.groupBy("component").agg(F.min("first").alias("head"), F.sum("copies").alias("copies")).where("copies > 1")
    company = joined.select(*same, "component").join(heads.select("component", "head"), "component").drop("component")
    out = sketched.drop("bands").join(company, same, "left")
    alone = F.col("head").isNull()
    return out.select(
        F.col("id").alias(id),
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
        (alone | (F.col("id").eqNullSafe(F.col("head.id")) & (F.col("mark") == F.col("head.mark")))).alias("kept"),
        "mark",
    )


def _texts(wanted: DataFrame, rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rep, text``: one text of each class in ``wanted``."""
    held = places.join(wanted.distinct(), "rep", "left_semi").select("rep", F.col("id").alias("at"), F.col("mark").alias("of"))
    found = rows.join(held, F.col("id").eqNullSafe(F.col("at")) & (mark(F.col("text")) == F.col("of")))
    return found.groupBy("rep").agg(F.min("text").alias("text"))


def _join_buckets(apart: DataFrame, rows: DataFrame, places: DataFrame, words: int, percent: int, block: int = 2_000) -> DataFrame:
    """Links ``rep, hub`` between different components within each bucket.

    A bucket of more than ``block`` members is compared block by block, so no
    task holds more than two blocks. Only links that join components come out:
    a bucket's output is no longer than the bucket.
    """
    texts = _texts(apart.select("rep"), rows, places)
    parts = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("rep"), parts).cast("int")
    seats = apart.select("key", "rep", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    seats = seats.select("key", "rep", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_join_members(group, Shingler(words), percent), columns=["rep", "hub"])

    return settle(seats.join(texts, "rep").groupBy("key", "low", "high").applyInPandas(compare, "rep long, hub long"), "joined")


def _join_members(group: pd.DataFrame, shingler: Shingler, percent: int) -> list[tuple[int, int]]:
    """Links that join components among the members of one bucket.

    Signatures rule out pairs that are certainly too far apart (by more than
    four standard errors); all others are compared on their full sets, unless
    links found before have joined them. A pair that shares several buckets is
    compared in the first.
    """
    ids, key = group["rep"].to_numpy(), group["key"].iloc[0]
    sets = [shingler.shingles(t.encode()) for t in group["text"]]
    sizes = np.array([len(s) for s in sets])
    signatures = np.concatenate(
        [
            super_minhash(np.concatenate(sets[i : i + 64]), np.repeat(np.arange(len(sets[i : i + 64])), sizes[i : i + 64]), len(sets[i : i + 64]))
            for i in range(0, len(sets), 64)
        ]
    )
    keys = _band_keys(signatures).view(np.int64)
    signatures = signatures.astype(np.uint16)
    band = int(np.flatnonzero(keys[0] == key)[0])
    share = percent / 100
    least = SLOTS * (share - 4 * np.sqrt(share * (1 - share) / SLOTS))
    _, start = np.unique(group["component"].to_numpy(), return_inverse=True)
    above = list(range(start.max() + 1))

    def root(x: int) -> int:
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    out = []
    for i in range(len(ids) - 1):
        agree = (signatures[i + 1 :] == signatures[i]).sum(axis=1) >= least
        near = np.flatnonzero(agree & (start[i + 1 :] != start[i])) + i + 1
        near = near[~(keys[near, :band] == keys[i, :band]).any(axis=1)]
        for j in near:
            a, b = root(start[i]), root(start[j])
            if a == b:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                above[a] = b
                out.append((int(ids[i]), int(ids[j])))
    return out


def _confirm(pairs: DataFrame, rows: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``rep, hub`` whose full sets are alike enough."""
    pairs = settle(pairs, "pairs")
    texts = _texts(pairs.select("rep").unionByName(pairs.select(F.col("hub").alias("rep"))), rows, places)
    both = (
        pairs.join(texts.select(F.col("rep").alias("hub"), F.col("text").alias("theirs")), "hub")
        .join(texts.select("rep", F.col("text").alias("mine")), "rep")
        .where(alike(words, percent)("mine", "theirs"))
    )
    return both.select("rep", "hub").distinct()
