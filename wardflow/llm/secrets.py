"""Secrets in texts, told apart by how widely each one is spread.

Patterns find candidate spans. The same candidate is then looked up across the
whole corpus: what many owners share is a copied example, what belongs to one
owner looks like a live credential. Long runs of mixed letters and digits, with
no tell-tale word beside them, are only reported when their owners say so.

Everything is built from Spark's own functions. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import settle

# Kind, pattern, group that holds the value, and the least length of that value.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = [
    ("assign", ASSIGNED, 1, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
]
# Further kinds: values that only count once their owners are known.
WEAK_KINDS = [("mixed", r"\b(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24)]

def matches(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """The leftmost non-overlapping matches, in order: how many code points lie
    between each and the one before, its length, and its hashed value.

    Values shorter than ``least`` are null: such matches are none, but use up
    their text.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def one(m: Column, i: Column) -> Column:
        hashed = F.when(F.length(m["value"]) >= least, F.xxhash64(m["value"]))
        return F.struct(
            F.lit(rank).alias("rank"), i.alias("i"), F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"), hashed.alias("value")
        )

    # The text after the last match comes without one.
    found = F.filter(F.transform(pieces, one), lambda m: m["size"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.expr("cast(array() as array<struct<rank:int,i:int,gap:int,size:int,value:long>>)"))


def _placed(each: DataFrame) -> DataFrame:
    """``row, rank, start, end, value`` of all matches that count, in code points
    from 0. Further kinds within a span of ``KINDS`` say nothing new and go.

    Running sums and maxima take each text's matches once, however many it has.
    """
    along = Window.partitionBy("row", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(along).cast("int")
    spans = each.repartition("row").withColumn("end", end).where("value is not null")
    spans = spans.select("row", "rank", (F.col("end") - F.col("size")).alias("start"), "end", "value")
    plain = F.col("rank") < len(KINDS)
    so_far = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    covered = F.coalesce(F.max(F.when(plain, F.col("end"))).over(so_far) >= F.col("end"), F.lit(False))
    return spans.withColumn("covered", covered).where(plain | ~F.col("covered")).drop("covered")


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str | None = None,
    owners: int = 2,
    repositories: int = 10,
) -> DataFrame:
    """One row per row of ``docs``: ``id, base, extra, n_live, n_copied``.

    ``base`` holds the spans of ``KINDS``, ``extra`` those of ``WEAK_KINDS``
    whose value looks live, both sorted by place. A value looks live while fewer
    than ``owners`` owners have it, in at most ``repositories`` repositories.
    Without a column for these, every different text is one, so a sample that
    one owner copies from text to text is told from a credential as well. Null
    owners count as one. Rows that repeat an id, or have none, are told apart.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    found = F.concat(*[matches(whole, pattern, group, least, i) for i, (_, pattern, group, least) in enumerate([*KINDS, *WEAK_KINDS])])
    place = F.xxhash64("text") if repository is None else F.xxhash64("repository")
    rows = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(owner).alias("owner"), F.col(repository or owner).alias("repository")
    )
    found = settle(rows.select(F.monotonically_increasing_id().alias("row"), "id", "owner", place.alias("place"), found.alias("found")), "secrets")
    # Counted by value, owner and place first, so a value that stands in very
    # many texts is a handful of rows by the end.
    held = found.select(F.coalesce("owner", F.lit("")).alias("owner"), "place", F.inline("found")).where("value is not null")
    by_owner = held.select("value", "owner", "place").distinct().groupBy("value", "owner").agg(F.count("*").alias("places"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("places").alias("places"))
    spread = spread.select("value", ((F.col("owners") < owners) & (F.col("places") <= repositories)).alias("live"))
    judged = _placed(found.select("row", F.inline("found"))).join(spread, "value").where(F.col("live") | (F.col("rank") < len(KINDS)))
    kind = F.get(F.array(*[F.lit(k[0]) for k in [*KINDS, *WEAK_KINDS]]), F.col("rank")).alias("kind")
    by_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", kind, "end", "live"))).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,live:boolean>>)")
    out = found.select("row", "id").join(by_row, "row", "left").withColumn("spans", F.coalesce("spans", none))
    base = F.filter("spans", lambda s: s["rank"] < len(KINDS))
    out = out.select("id", base.alias("base"), F.filter("spans", lambda s: s["rank"] >= len(KINDS)).alias("extra"))
    return out.select(
        F.col("id").alias(id), "base", "extra",
        F.size(F.filter("base", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("base", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )
