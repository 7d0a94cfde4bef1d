"""Spelling variants: words one edit apart, grouped under their common form.

The letters of every word are hashed to a few symbols. Two words one edit apart
have reduced words that are equal or one edit apart, and reduced words have few
neighbours, so all of them can be generated: each reduced word is joined with
the reduced words it becomes by dropping a symbol or by raising one, which meets
every pair of neighbours exactly once (the other edits are these, seen from the
other word). Pairs that meet are verified on their original letters.

A word's form is its most frequent neighbour, if that one is much more frequent;
following forms to the end gives the root of a group of variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle

SYMBOLS = 6
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))


def lower_ascii(word: Column) -> Column:
    """The word with only A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def reduced(word: Column, symbols: int = SYMBOLS) -> Column:
    """The word with each letter hashed to one of a few symbols."""
    return F.translate(word, LETTERS, "".join(str(ord(c) % symbols) for c in LETTERS))


def neighbours(short: Column, symbols: int = SYMBOLS) -> Column:
    """A reduced word, the words it becomes by dropping a symbol, and those by raising one."""

    def swapped(i: Column, by: Column) -> Column:
        return F.concat(F.substring(short, F.lit(1), i - 1), by, F.substring(short, i + 1, F.length(short)))

    places = F.sequence(F.lit(1), F.length(short))
    dropped = F.transform(places, lambda i: swapped(i, F.lit("")))
    above = F.array(*[F.array(*[F.lit(str(s)) for s in range(low + 1, symbols)]).cast("array<string>") for low in range(symbols)])
    raised = F.flatten(
        F.transform(places, lambda i: F.transform(F.get(above, F.substring(short, i, F.lit(1)).cast("int")), lambda s: swapped(i, s)))
    )
    return F.array_distinct(F.concat(F.array(short), dropped, raised))


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of distinct words that differ by exactly one inserted, deleted or
    replaced code point, in both directions: ``word, n, other, other_n``.

    ``words`` holds each word once, with its count ``n``; a word holds only
    letters of ``LETTERS``.
    """
    short = reduced(F.col("word"), symbols)
    places = words.select(F.xxhash64(short).alias("key"), F.col("word").alias("other"), F.col("n").alias("other_n"), F.length("word").alias("size"))
    moved = words.select("word", "n", F.explode(neighbours(short, symbols)).alias("to"))
    met = moved.select("word", "n", F.xxhash64("to").alias("key"), F.length("to").alias("size"), (F.col("to") == reduced(F.col("word"), symbols)).alias("same"))
    pairs = met.join(places, ["key", "size"]).where(
        (~F.col("same") | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    )
    both = F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return pairs.select(F.inline(both))


def group_spellings(words: DataFrame, times: int = 10, symbols: int = SYMBOLS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``words`` with counts ``n``.

    ``form`` is the near word of largest ``n`` (of equal ones the smallest in code
    point order) if it occurs at least ``times`` as often as the word, else null;
    ``root`` follows forms to the last, and is the word itself without a form.
    """
    words = settle(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best")
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    formed = F.when(-F.col("best.order") >= times * F.col("n"), F.col("best.other"))
    joined = words.join(near, "word", "left").withColumn("form", formed)
    found = settle(
        joined.select("word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("form").isNotNull(), -F.col("best.order")).alias("form_n")),
        "forms",
    )
    # Each round doubles the steps that a link spans. Counts grow with every
    # step, so chains are short.
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settle(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_of(docs: DataFrame, id: str = "doc_id", text: str = "text", letters: int = 7) -> DataFrame:
    """``id, word``: every run of at least ``letters`` letters in every text, A-Z
    lower-cased. A null text has none."""
    run = f"[A-Za-z\\u00C0-\\u00FF]{{{letters},}}"
    found = docs.select(F.col(id).alias("id"), F.explode(F.regexp_extract_all(F.col(text), F.lit(run), F.lit(0))).alias("word"))
    return found.select("id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: the distinct words of at least ``letters`` letters that occur ``least`` times or more."""
    long = words.where(F.length("word") >= letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
