"""How quality filters interact: what each removes, alone and after the others.

Every document is reduced to the set of filters it fails, and documents are
counted per part of the corpus and set. From those few counts the number that
any coalition of filters removes follows for all ``2**n`` coalitions, and
everything else is a difference of two coalitions: what a filter removes as the
third of an order is what its first three remove together less what the first
two do.

A filter's Shapley value is its fair share of all removals. It is the exact
least-squares fit of one number per filter to the removals of all coalitions,
weighted by the Shapley kernel and constrained to add up to what all filters
remove together. The normal equations are solved in rationals, once, as the
weight that each coalition has in each filter's value; the values of every part
are then sums of whole numbers.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle

SPACE = r"[\x20\x09-\x0D]+"


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The exact solution of ``matrix @ x = right``, for several right-hand sides."""
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[len(rows) :] for row in rows]


def shapley_weights(n: int) -> list[list[Fraction]]:
    """Per filter, the weight of each coalition's removals in its Shapley value.

    Coalitions are bit masks. Minimises the kernel-weighted squared error over
    all coalitions but the empty and the full one, with a Lagrange multiplier
    for the constraint that the values add up to the full coalition's removals.
    """
    full = (1 << n) - 1
    inside = [[(s >> i) & 1 for i in range(n)] for s in range(full + 1)]
    kernel = [Fraction(0)] * (full + 1)
    for s in range(1, full):
        size = sum(inside[s])
        kernel[s] = Fraction(n - 1, comb(n, size) * size * (n - size))
    if n == 1:
        return [[Fraction(0), Fraction(1)]]
    normal = [[sum((kernel[s] * inside[s][i] * inside[s][j] for s in range(full)), Fraction(0)) for j in range(n)] for i in range(n)]
    matrix = [[*normal[i], Fraction(1)] for i in range(n)] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [[kernel[s] * inside[s][i] for s in range(full + 1)] for i in range(n)]
    right.append([Fraction(int(s == full)) for s in range(full + 1)])
    return solve(matrix, right)[:n]


def interactions(counts: DataFrame, filters: str, part: str = "part", failed: str = "failed", marks: tuple[str, ...] = ()) -> DataFrame:
    """One row per part, order of filters and step.

    ``counts`` holds any number of rows ``part, failed, n`` (and one 0/1 column
    for each of ``marks``): ``n`` documents that fail the filters whose bits are
    set in ``failed``; the first letter of ``filters`` is bit 0. The columns
    ``lost_<mark>`` count the marked documents among the removed.
    """
    n, full = len(filters), (1 << len(filters)) - 1
    hits = [F.col(failed).bitwiseAND(s) != 0 for s in range(full + 1)]

    def removed(rows: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(hit, rows)), F.lit(0)).cast("long") for hit in hits])

    sizes = {"all": F.col("n")} | {m: F.when(F.col(m) == 1, F.col("n")) for m in marks}
    tables = counts.groupBy(part).agg(F.sum("n").cast("long").alias("total"), *[removed(c).alias(f"by_{k}") for k, c in sizes.items()])
    shares = [[int(w * factorial(n)) for w in row] for row in shapley_weights(n)]
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            name = "".join(filters[k] for k in order)
            steps.append({"o": name, "s": step, "f": filters[i], "i": i, "own": 1 << i, "rest": full ^ 1 << i, "before": before, "after": after})
            before = after
    kind = "array<struct<o:string,s:int,f:string,i:int,own:int,rest:int,before:int,after:int>>"
    fair = F.array(*[sum((F.lit(w) * F.col("by_all")[s] for s, w in enumerate(row) if w), F.lit(0)).cast("long") for row in shares])
    at = tables.withColumn("fair", fair).withColumn("at", F.explode(F.from_json(F.lit(json.dumps(steps)), kind)))

    def by(name: str, coalition: str) -> Column:
        return F.get(f"by_{name}", F.col(f"at.{coalition}"))

    gone = by("all", "after") - by("all", "before")
    return at.select(
        part,
        F.col("at.o").alias("filter_order"),
        F.col("at.s").alias("step"),
        (F.col("total") - by("all", "after")).alias("kept"),
        gone.alias("removed"),
        (by("all", "own") - gone).alias("redundant"),
        (F.col("by_all")[full] - by("all", "rest")).alias("unique_fails"),
        *[(by(m, "after") - by(m, "before")).alias(f"lost_{m}") for m in marks],
        F.get("fair", F.col("at.i")).alias("shapley"),
        F.col("at.f").alias("filter"),
    )


def failed_filters(text: Column) -> Column:
    """The filters that a text fails by itself, as bits: A too short (under 50
    words), B repetitive (under 65 per cent distinct words), C shouting (over 5
    per cent capitals), D markup (holds any of ``#$%&*|``)."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast("long"),
        100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, F.lit(1 << i)).otherwise(F.lit(0)) for i, fail in enumerate(fails)), F.lit(0))


COPY = 1 << 4


def failure_counts(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``part, failed, good, toxic, n`` for ``interactions`` with filters ``ABCDE``.

    E fails all copies of a text but the one with the smallest id, wherever in
    the table they are. Of rows that share that id too, one counts as the first;
    rows without an id come after those with one. A null text counts as empty, a
    null part as the empty string. A document labelled more than once has each
    mark that any of its labels gives it.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = settle(
        docs.select(
            F.col(id).alias("id"),
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(whole, 256)).alias("digest"),
            failed_filters(whole).alias("failed"),
        ),
        "failures",
    )
    marks = [F.max(F.when(c, 1).otherwise(0)).alias(name) for name, c in (("good", F.col("quality") == 1), ("toxic", F.col("toxic") == 1))]
    known = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("id")).agg(*marks)
    marked = rows.join(known, "id", "left").fillna(0, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    # Copies share their digest: the first of each passes, and all others fail.
    groups = marked.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id")).alias("first"))
    heads = groups.groupBy("digest").agg(F.min(F.struct("first", *kind)).alias("head")).select("head.*").drop("first")
    copy = F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed")
    parts = [
        groups.select("part", copy, "good", "toxic", "n"),
        heads.select("part", copy, "good", "toxic", F.lit(-1).cast("long").alias("n")),
        heads.select(*kind, F.lit(1).cast("long").alias("n")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*kind).agg(F.sum("n").cast("long").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """The five filters' interactions in every part of ``docs``."""
    return interactions(failure_counts(docs, labels, **columns), "ABCDE", marks=("good", "toxic"))
