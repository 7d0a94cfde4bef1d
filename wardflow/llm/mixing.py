"""Mixing documents so that each domain gets its share of the tokens.

A classifier learned from a labelled table gives every document its degree of
membership in each domain. Nonnegative sampling rates are then fitted so that
the expected tokens of each domain, summed over memberships, match the target
shares: of all such rates, those nearest to 1 by least squares. They follow from
one number per domain, found by Newton steps that each take one aggregation over
the corpus, and from a document's own memberships.

A null text counts as empty and gets equal memberships. Rows keep their order
of columns; nothing is joined by id, so repeated and null ids are harmless.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle
from wardflow.llm.near_duplicates import Shingler

BUCKETS = 1 << 15
FEATURE = 0.1


def features(text: bytes, shingler: Shingler) -> tuple[int, np.ndarray]:
    """Number of words, and the distinct buckets of words, of their last bytes
    and of how often a word repeats the one before."""
    data = np.frombuffer(text, np.uint8)
    words = shingler.word_hashes(data)
    if not len(words):
        return 0, np.zeros(0, np.int32)
    space = shingler.space[data]
    ends = np.bincount(data[:-1][space[1:] & ~space[:-1]], minlength=256)
    ends[data[-1]] += not space[-1]
    repeats = int(8 * (words[1:] == words[:-1]).mean()) if len(words) > 1 else 0
    known = np.unique((words % np.uint64(BUCKETS - 512)).astype(np.int32))
    shape = np.append(np.flatnonzero(ends) + BUCKETS - 512, BUCKETS - 256 + repeats)
    return len(words), np.concatenate([known, shape.astype(np.int32)])


@dataclass
class DomainModel:
    """Multinomial logistic regression over hashed features."""

    domains: list[str]
    weights: np.ndarray

    def memberships(self, buckets: np.ndarray) -> np.ndarray:
        scores = self.weights[-1] + FEATURE * self.weights[buckets].sum(axis=0)
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()


def _buckets(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(1)
        for batch in batches:
            yield pa.array([features(t or b"", shingler)[1] for t in pc.cast(batch, pa.binary()).to_pylist()], pa.list_(pa.int32()))

    return run(text)


def choose_labels(labels: DataFrame, id: str = "doc_id", domain: str = "domain", rows: int = 5_000) -> DataFrame:
    """About ``rows`` labels at most, chosen by hash before any text is read."""
    known = labels.select(id, domain).dropna().dropDuplicates()
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64(id, domain), F.lit(1_000_003)) < share * 1_000_003)


def learn_domains(labelled: DataFrame, text: str = "text", domain: str = "domain", steps: int = 100) -> DomainModel:
    """Fit the classifier on all rows of ``labelled``, whose number the caller bounds."""
    usable = labelled.select(F.col(text).alias("text"), F.col(domain).cast("string").alias("domain")).dropna()
    found = usable.select("domain", _buckets(F.col("text")).alias("b")).toArrow()
    # Kept as bytes, high ones first, the buckets are small and in order.
    sample = sorted((d.as_py(), b.values.to_numpy().astype(">i4").tobytes()) for d, b in zip(found["domain"], found["b"]))
    domains = sorted({d for d, _ in sample})
    weights = np.zeros((BUCKETS + 1, max(1, len(domains))))
    if len(domains) < 2:
        return DomainModel(domains, weights)
    truth = np.eye(len(domains))[[domains.index(d) for d, _ in sample]]
    sizes = np.array([len(b) // 4 for _, b in sample])
    column = np.frombuffer(b"".join(b for _, b in sample), ">i4").astype(np.int64)
    row = np.repeat(np.arange(len(sample)), sizes)
    speed = np.full_like(weights, 1e-3)
    for _ in range(steps):
        scores = np.stack([np.bincount(row, FEATURE * weights[column, k], len(sample)) for k in range(len(domains))], axis=1) + weights[-1]
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = odds / odds.sum(axis=1, keepdims=True) - truth
        slope = np.stack([np.bincount(column, FEATURE * error[row, k], BUCKETS + 1) for k in range(len(domains))], axis=1)
        slope[-1] = error.sum(axis=0)
        slope = slope / len(sample) + 1e-6 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return DomainModel(domains, weights.astype(np.float32))


def memberships(model: DomainModel, text: Column) -> Column:
    """Struct of the text's ``words`` and its membership in each domain, ``parts``."""

    @F.arrow_udf("struct<words:long,parts:array<double>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(1)
        for batch in batches:
            found = [features(t or b"", shingler) for t in pc.cast(batch, pa.binary()).to_pylist()]
            parts = [model.memberships(b) for _, b in found]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.array(parts, pa.list_(pa.float64()))], ["words", "parts"]
            )

    return judge(F.coalesce(text, F.lit("")))


class MissedTargets(ValueError):
    """No nonnegative rates were found that meet the targets."""


def fit_rates(judged: DataFrame, model: DomainModel, shares: dict[str, float], steps: int = 50, close: float = 1e-3) -> Column:
    """The sampling rate of a row with columns ``tokens`` and ``parts``.

    ``shares`` are the targets; domains without one get none. The rate is 1 plus
    the memberships weighted by a pull for each domain, or 0 where that is
    negative. The pulls are those at which no domain misses its target by more
    than ``close`` of all tokens. Targets that are still missed after ``steps``
    aggregations, or that no labelled text stands for, are an error. Without any
    labelled text, or without tokens, all rates are 1.
    """
    n = range(len(model.domains))
    part = [F.col("parts")[i] for i in n]
    wanted = np.array([shares.get(d, 0.0) for d in model.domains])

    def rate(pulls: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) + sum((F.lit(float(x)) * p for x, p in zip(pulls, part)), F.lit(0.0)))

    def sums(pulls: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Half the squared rates, the domains' tokens, and how these follow the pulls."""
        rated = judged.withColumn("rate", rate(pulls))
        used = F.when(F.col("rate") > 0, F.col("tokens"))
        columns = [F.col("tokens") * F.col("rate") * c for c in [F.col("rate") / 2, *part]] + [used * part[i] * part[j] for i in n for j in n]
        found = np.array([x or 0.0 for x in rated.agg(*[F.sum(c) for c in columns]).first()])
        return found[0], found[1 : len(n) + 1], found[len(n) + 1 :].reshape(len(n), len(n))

    if not model.domains:
        return F.lit(1.0)
    pulls = np.zeros(len(n))
    found = sums(pulls)
    total = found[1].sum()
    if not total:
        return F.lit(1.0)
    if unknown := [d for d, share in shares.items() if share and d not in model.domains]:
        raise MissedTargets(f"no labelled text for {unknown}")
    wanted = total * wanted / wanted.sum()
    # The rates sought are where this cost, which curves upwards, is least.
    best, least = pulls, np.inf
    miss = step = np.zeros(len(n))
    for _ in range(steps):
        squares, reached, overlap = found
        cost = squares - pulls @ wanted
        if cost <= least + 1e-4 * (pulls - best) @ miss:
            best, least, miss = pulls, cost, reached - wanted
            if np.abs(miss).max() <= close * total:
                return rate(best)
            step = -np.linalg.solve(overlap + 1e-6 * total * np.eye(len(n)), miss)
        else:
            step = step / 2
        pulls = best + step
        found = sums(pulls)
    raise MissedTargets(f"targets {shares} are out of reach: shares are {dict(zip(model.domains, (miss + wanted) / total))}")


def with_rates(
    docs: DataFrame, model: DomainModel, shares: dict[str, float], text: str = "text", result: str = "mix", tokens: Column | None = None, **options
) -> DataFrame:
    """``docs`` with a struct column ``result``: ``words, tokens, parts, rate, copies``.

    ``tokens`` counts a row's tokens, by which the shares are met; without it
    each word counts as one.

    ``copies`` is the rate rounded up or down by a hash of the text, so that it
    meets the rate on average and a repeated run makes the same choice.
    """
    counted = F.lit(None).cast("long") if tokens is None else tokens.cast("long")
    judged = settle(docs.select(F.struct("*").alias("doc"), memberships(model, F.col(text)).alias("m"), counted.alias("tokens")), "memberships")
    rows = judged.select("doc", "m.*", F.coalesce("tokens", "m.words").alias("tokens"))
    rate = fit_rates(rows.drop("doc"), model, shares, **options)
    hashed = F.xxhash64(F.coalesce(F.col(f"doc.{text}"), F.lit("")), F.lit("copies"))
    chance = F.pmod(hashed, F.lit(1_000_003)) / 1_000_003
    rated = rows.withColumn("rate", rate)
    mix = F.struct("words", "tokens", "parts", "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
    return rated.select("doc.*", mix.alias(result))
