"""A hierarchical Pitman-Yor language model, fitted and applied as Spark jobs.

Each context is a restaurant whose customers are the words that follow it. A
customer joins a table in proportion to its size less a discount, or opens a new
one, which sends a customer to the parent restaurant. All contexts share that
parent, which backs off to an even chance for every word, one unknown word
included. The context of a word is the last byte of the word before it (its
ending tells apart languages and parts of speech), or the start of the text, so
there are 257 of them in a corpus of any size.

All customers who eat one dish, a word, are seated by one task: a row holds a
word's counts in all contexts. A Gibbs round seats the customers of every word
anew, one after another, given the totals of all tables from the round before;
only those totals pass between rounds. Customers of very frequent words are
seated in groups of an eighth of those already seated. After each round the
discount and the strength of both levels are drawn anew, given all seats. The
predictive probabilities of the last rounds are averaged.

Words are told apart by 64-bit hashes; A-Z count as a-z. A text's tokens are its
words, split at ASCII white space, and one end. A null text counts as empty.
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
from wardflow.llm.near_duplicates import Shingler, _mix

START = 256
CONTEXTS = START + 1
END = np.uint64(0x2545F4914F6CDD1D)
# Tokens that a task counts before it passes the counts on.
CHUNK = 4 << 20


def tokens(text: bytes | None, shingler: Shingler) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's tokens, and their contexts."""
    data = np.frombuffer(text or b"", np.uint8)
    inside = ~shingler.space[data]
    endings = data[inside & np.append(~inside[1:], True)] if len(data) else data
    return np.append(shingler.word_hashes(data), END), np.concatenate([[START], endings]).astype(np.int16)


def _texts(column: pa.Array) -> list[bytes | None]:
    return pc.cast(column, pa.binary()).to_pylist()


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, total, places``: each word's count, and its counts by context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, held, size = Shingler(1), [], 0

        def counted() -> pa.RecordBatch:
            words, contexts = (np.concatenate(x) for x in zip(*held))
            pair = _mix(words + contexts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, first, n = np.unique(pair, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words[first].view(np.int64)), pa.array(contexts[first]), pa.array(n)], ["word", "context", "n"])

        for batch in batches:
            for t in _texts(batch.column(0)):
                held.append(tokens(t, shingler))
                size += len(held[-1][0])
                if size >= CHUNK:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    pairs = docs.select(text).mapInArrow(run, "word long, context short, n long").groupBy("word", "context").agg(F.sum("n").alias("n"))
    return pairs.groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("context", "n")).alias("places"))


@dataclass
class Level:
    """The discount and the strength that the restaurants of one level share."""

    discount: float
    strength: float = 1.0

    def redrawn(self, customers: np.ndarray, tables: np.ndarray, apart: float, chance: np.random.Generator) -> Level:
        """Both numbers drawn anew, given the restaurants' seats (see ``seat`` for ``apart``).

        The chance of a table after the first is strength + discount * tables, so
        each is put down to one of the two; that split is itself a restaurant
        without discount. Priors are even for the discount, exponential for the strength.
        """
        tables, customers = tables[tables > 0].astype(np.int64), customers[customers > 1]
        by_strength = (seat(tables, np.full(len(tables), self.strength / self.discount), 0.0, chance) - 1).sum()
        by_discount = (tables - 1).sum() - by_strength
        spread = -np.log(chance.beta(self.strength + 1, customers - 1)).sum()
        discount = chance.beta(1 + by_discount, 1 + apart)
        return Level(float(np.clip(discount, 1e-6, 1 - 1e-6)), float(chance.gamma(1 + by_strength, 1 / (1 + spread))))


@dataclass
class Totals:
    """Tables by context, and at the parent, after one round, and what was drawn given them."""

    tables: np.ndarray
    parent: float
    level: Level
    parent_level: Level


@dataclass
class Restaurants:
    """What all restaurants have in common."""

    customers: np.ndarray
    words: int

    @property
    def tokens(self) -> int:
        return int(self.customers.sum())

    def opening(self, totals: Totals) -> np.ndarray:
        """By context, how much a new table weighs, before the parent's probability."""
        return totals.level.strength + totals.level.discount * totals.tables

    def by_chance(self, totals: Totals) -> float:
        """The weight of a new table at the parent, for any one word."""
        return (totals.parent_level.strength + totals.parent_level.discount * totals.parent) / (self.words + 1)

    def parent_probability(self, served: np.ndarray, opened: np.ndarray, totals: Totals) -> np.ndarray:
        return (served - totals.parent_level.discount * opened + self.by_chance(totals)) / (totals.parent_level.strength + totals.tables.sum())


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, chance: np.random.Generator, apart: np.ndarray | None = None) -> np.ndarray:
    """Tables taken by each group of customers who want one dish.

    ``weight`` is that of a new table against one seated customer. Someone who
    joins a table does so with weight seated - discount * taken, which is
    (seated - taken) + taken * (1 - discount); to ``apart`` are added, by group,
    those put down to the second part, which tell about the discount.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    at = np.flatnonzero(customers > 1)
    n, w, taken, seated = customers[at], weight[at], np.ones(len(at), np.int64), np.ones(len(at), np.int64)
    while len(at):
        group = np.minimum(n - seated, np.maximum(1, seated // 8))
        # Those seated when half of the group is.
        among = seated + (group - 1) / 2
        opened = chance.binomial(group, w / (w + among - discount * taken))
        if apart is not None:
            apart[at] += chance.binomial(group - opened, 1 - (among - taken) / (among - discount * taken))
        taken += opened
        seated += group
        tables[at] = taken
        left = seated < n
        at, n, w, taken, seated = at[left], n[left], w[left], taken[left], seated[left]
    return tables


@dataclass
class Dishes:
    """The words of one batch: a flat list of their counts by context."""

    owner: np.ndarray
    context: np.ndarray
    n: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Dishes:
        places = batch.column("places")
        flat = places.flatten()
        owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
        return cls(owner, flat.field("context").to_numpy().astype(np.int64), flat.field("n").to_numpy(), batch.column("word").to_numpy())

    def seatings(self, house: Restaurants, totals: Totals, round_: int, sweeps: int = 2) -> tuple[np.ndarray, np.ndarray, int, int]:
        """Tables by word and context, and by word at the parent, after one round,
        and for both levels how many joined ``apart``.

        The same words give the same tables, however often a round is repeated.
        """
        chance = np.random.default_rng([round_, int(self.words[0]) & 0xFFFFFFFF if len(self.words) else 0])
        tables, opened = np.ones(len(self.n), np.int64), np.ones(len(self.words), np.int64)
        for _ in range(sweeps):
            apart, parent_apart = np.zeros(len(self.n), np.int64), np.zeros(len(self.words), np.int64)
            served = np.bincount(self.owner, tables, len(self.words))
            parent = house.parent_probability(served, opened, totals)
            tables = seat(self.n, house.opening(totals)[self.context] * parent[self.owner], totals.level.discount, chance, apart)
            served = np.bincount(self.owner, tables, len(self.words)).astype(np.int64)
            opened = seat(served, np.full(len(served), house.by_chance(totals)), totals.parent_level.discount, chance, parent_apart)
        return tables, opened, int(apart.sum()), int(parent_apart.sum())


@dataclass
class Model:
    """A fitted model: ``words`` holds ``word, total, contexts, own, parent``.

    A word's probability in a context is its ``own`` there, if any, plus its
    probabilities ``parent``, one per sample, weighted by ``shares``. ``states``
    are the samples.
    """

    house: Restaurants
    words: DataFrame
    shares: np.ndarray
    unknown: np.ndarray
    states: list[Totals]


def fit(docs: DataFrame, text: str = "text", rounds: int = 4, samples: int = 3) -> Model:
    """Learn from all texts of ``docs``; the last ``samples`` of ``rounds`` count."""
    counts = settle(count_tokens(docs, text), "dishes")
    place = counts.select(F.explode("places").alias("p")).groupBy("p.context")
    seen = place.agg(F.sum("p.n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("p.n") == 1).alias("once"), F.count_if(F.col("p.n") == 2).alias("twice")).collect()
    spread = counts.agg(F.count("*").alias("words"), F.count_if(F.size("places") == 1).alias("once"), F.count_if(F.size("places") == 2).alias("twice")).first()
    customers, tables = np.zeros(CONTEXTS), np.zeros(CONTEXTS)
    for r in seen:
        customers[r["context"]], tables[r["context"]] = r["n"], r["words"]

    def discount(once: int, twice: int) -> float:
        return min(0.95, max(0.05, once / max(1, once + 2 * twice)))

    house = Restaurants(customers, spread["words"])
    level = Level(discount(sum(r["once"] for r in seen), sum(r["twice"] for r in seen)))
    states = [Totals(tables, float(spread["words"]), level, Level(discount(spread["once"], spread["twice"])))]
    for round_ in range(rounds):
        states.append(_round(counts, house, states[-1], round_))
    kept = list(range(rounds - samples, rounds))
    shares = np.stack([house.opening(states[r + 1]) / (states[r + 1].level.strength + customers) for r in kept]) / samples
    unknown = np.array([house.by_chance(states[r + 1]) / (states[r + 1].parent_level.strength + states[r + 1].tables.sum()) for r in kept])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dishes = Dishes.of(batch)
            own, parents = np.zeros(len(dishes.n)), []
            for r in kept:
                found, opened, *_ = dishes.seatings(house, states[r], r)
                level = states[r + 1].level
                own += (dishes.n - level.discount * found) / (level.strength + customers[dishes.context]) / samples
                served = np.bincount(dishes.owner, found, len(dishes.words))
                parents.append(house.parent_probability(served, opened, states[r + 1]))
            ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(dishes.owner, minlength=len(dishes.words)))]), pa.int32())
            steps = pa.array(np.arange(len(dishes.words) + 1) * samples, pa.int32())
            columns = [
                batch.column("word"),
                batch.column("total"),
                pa.ListArray.from_arrays(ends, pa.array(dishes.context.astype(np.int16))),
                pa.ListArray.from_arrays(ends, pa.array(own.astype(np.float32))),
                pa.ListArray.from_arrays(steps, pa.array(np.stack(parents, axis=1).ravel().astype(np.float32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["word", "total", "contexts", "own", "parent"])

    kind = "word long, total long, contexts array<short>, own array<float>, parent array<float>"
    return Model(house, settle(counts.mapInArrow(predict, kind), "predictions"), shares, unknown, [states[r + 1] for r in kept])


def _round(counts: DataFrame, house: Restaurants, totals: Totals, round_: int) -> Totals:
    """Seat all customers anew, add up the tables, and draw discounts and strengths given them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CONTEXTS + 3)
        for batch in batches:
            dishes = Dishes.of(batch)
            found, opened, *apart = dishes.seatings(house, totals, round_)
            sums += [*np.bincount(dishes.context, found, CONTEXTS), opened.sum(), *apart]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "n"])

    by = np.zeros(CONTEXTS + 3)
    for r in counts.mapInArrow(run, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).collect():
        by[r["place"]] = r["n"]
    tables, (parent, apart, parent_apart) = by[:CONTEXTS], by[CONTEXTS:]
    chance = np.random.default_rng(round_)
    return Totals(
        tables,
        float(parent),
        totals.level.redrawn(house.customers, tables, apart, chance),
        totals.parent_level.redrawn(tables.sum(keepdims=True), np.array([parent]), parent_apart, chance),
    )


def score(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text", frequent: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: ``id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the text's tokens; ``base_score`` that
    under their plain frequencies, one added to each; ``n_known`` tokens occur in
    the training texts. Every task holds the probabilities of the ``frequent``
    most frequent words (at most 257 numbers each); all other tokens are joined
    with the model by word.
    """
    house, shares, unknown = model.house, model.shares, model.unknown
    total = house.tokens + house.words + 1
    top = model.words.orderBy(F.desc("total"), "word").limit(frequent).toArrow()
    top = top.take(pc.sort_indices(top, [("word", "ascending")])).combine_chunks()
    known = top.column("word").to_numpy()
    parent = np.array(top.column("parent").to_pylist(), np.float64).reshape(len(known), len(unknown))
    chances = parent.astype(np.float32) @ shares.astype(np.float32)
    lengths = pc.list_value_length(top.column("contexts")).to_numpy()
    chances[np.repeat(np.arange(len(known)), lengths), pc.list_flatten(top.column("contexts")).to_numpy()] += pc.list_flatten(top.column("own")).to_numpy()
    chances = np.log10(chances, out=chances)
    base = np.log10((top.column("total").to_numpy() + 1) / total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(1)
        for batch in batches:
            sums, rest = [], []
            for row, t in zip(batch.column("row").to_pylist(), _texts(batch.column("text"))):
                words, contexts = tokens(t, shingler)
                words = words.view(np.int64)
                at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                found = known[at] == words if len(known) else np.zeros(len(words), bool)
                sums.append((len(words), int(found.sum()), base[at[found]].sum(), chances[at[found], contexts[found]].sum(dtype=np.float64)))
                rest.append((np.full(len(words) - sums[-1][1], row), words[~found], contexts[~found]))
            n, more = len(sums), sum(len(x[0]) for x in rest)
            if not n:
                continue
            rows, words, contexts = (np.concatenate(x) for x in zip(*rest))
            own = batch.column("row").to_numpy()
            # A text's own row goes to a place of its own in the join.
            info = pa.StructArray.from_arrays([batch.column("id"), *[pa.array(x) for x in zip(*sums)]], ["id", "n_tokens", "n_known", "base_score", "score"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([own, rows])),
                    pa.array(np.concatenate([_mix(own.view(np.uint64)).view(np.int64), words])),
                    pa.array(np.concatenate([np.full(n, -1, np.int16), contexts])),
                    pa.concat_arrays([info, pa.nulls(more, info.type)]),
                ],
                ["row", "word", "context", "info"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
    info = f"struct<id:{rows.schema['id'].dataType.simpleString()},n_tokens:long,n_known:long,base_score:double,score:double>"
    asked = rows.mapInArrow(run, f"row long, word long, context short, info {info}")
    met = asked.join(model.words, "word", "left")
    is_token, seen = F.col("context") >= 0, F.col("total").isNotNull()
    own = F.coalesce(F.get("own", F.array_position("contexts", F.col("context")).cast("int") - 1).cast("double"), F.lit(0.0))
    chance = own
    for s, (share, none) in enumerate(zip(shares, unknown)):
        chance = chance + F.get(_numbers(share), F.col("context")) * F.coalesce(F.get("parent", F.lit(s)).cast("double"), F.lit(float(none)))
    parts = {
        "n_known": F.when(is_token & seen, 1),
        "base_score": F.when(is_token, F.log10((F.coalesce("total", F.lit(0)) + 1) / F.lit(total))),
        "score": F.when(is_token, F.log10(chance)),
    }
    summed = met.groupBy("row").agg(
        F.first("info", ignorenulls=True).alias("info"), *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in parts.items()]
    )
    return summed.select(F.col("info.id").alias(id), "info.n_tokens", *[(F.col(f"info.{c}") + F.col(c)).alias(c) for c in parts])


def _numbers(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str([float(x) for x in values])), "array<double>")


def perplexity() -> Column:
    """The perplexity of a scored text."""
    return F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
