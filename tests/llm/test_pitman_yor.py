"""The language model: exact counts, probabilities that add up, better than frequencies."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wardflow.llm import pitman_yor
from wardflow.llm.near_duplicates import Shingler


def made_up_texts(n: int, seed: int) -> list[str]:
    """Invented sentences of two languages with word endings of their own."""
    draw = random.Random(seed)
    stems = ["".join(draw.choice("bdgklmnrst") + draw.choice("aeiou") for _ in range(2)) for _ in range(300)]
    return [" ".join(draw.choice(stems[: draw.choice([5, 50, 300])]) + ending for _ in range(40)) for ending in draw.choices("nsx", k=n)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["<end>"]


@pytest.fixture(scope="module")
def fitted(spark):
    texts = made_up_texts(300, 1)
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return texts, pitman_yor.fit(train)


def test_counts_and_base_score(spark, fitted):
    texts, model = fitted
    odd = [None, "", " \t\n", "UNSEEN words\x0bhere", texts[0].upper(), (texts[1] + " ") * 2_000, texts[2], texts[2]]
    docs = spark.createDataFrame([(i if i != 6 else None, t, 0, 1) for i, t in enumerate(odd)], "doc_id long, text string, row int, word int")
    counts = Counter(w for t in texts for w in words_of(t))
    total = sum(counts.values()) + len(counts) + 1
    want = sorted((len(ws), sum(w in counts for w in ws), round(sum(math.log10((counts[w] + 1) / total) for w in ws), 3)) for ws in map(words_of, odd))
    for frequent in (0, 7, 20_000):
        rows = pitman_yor.score(docs, model, frequent=frequent).collect()
        assert sorted((r.n_tokens, r.n_known, round(r.base_score, 3)) for r in rows) == want
        scores = {r.doc_id: r.score for r in rows}
        # Words that are looked up and words that are joined count alike.
        assert scores == pytest.approx({r.doc_id: r.score for r in pitman_yor.score(docs, model).collect()}, rel=1e-5)


def test_probabilities_add_up(fitted):
    _, model = fitted
    rows = model.words.collect()
    for context in (ord("n"), ord("s"), pitman_yor.START, ord("q")):
        share = model.shares[:, context]
        known = sum(dict(zip(r.contexts, r.own)).get(context, 0.0) + np.dot(share, r.parent) for r in rows)
        assert known + np.dot(share, model.unknown) == pytest.approx(1, abs=1e-4)


def test_held_out_texts_are_more_likely_than_by_frequency(spark, fitted):
    _, model = fitted
    fresh = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts(60, 1)[-30:])], "doc_id long, text string")
    held_out = pitman_yor.score(fresh, model).selectExpr("sum(score) s", "sum(base_score) b").first()
    assert held_out.s > held_out.b + 30 * 40 * 0.1


def test_seats_follow_the_restaurant_rule():
    chance = np.random.default_rng(5)
    for customers, weight in ((2, 1.0), (6, 0.5), (200, 3.0)):
        direct = []
        for _ in range(2_000):
            tables = 1
            for seated in range(1, customers):
                tables += chance.random() < weight / (weight + seated - 0.5 * tables)
            direct.append(tables)
        found = pitman_yor.seat(np.full(2_000, customers), np.full(2_000, weight), 0.5, chance)
        assert found.mean() == pytest.approx(np.mean(direct), rel=0.05)
    assert list(pitman_yor.seat(np.array([0, 1]), np.ones(2), 0.5, chance)) == [0, 1]


def test_discount_and_strength_are_found_from_seats():
    chance = np.random.default_rng(3)
    customers = []
    for _ in range(40):
        tables = [1]
        for seated in range(1, 1_000):
            if chance.random() < (8 + 0.6 * len(tables)) / (8 + seated):
                tables.append(1)
            else:
                sizes = np.array(tables) - 0.6
                tables[chance.choice(len(tables), p=sizes / sizes.sum())] += 1
        customers.append(np.array(tables))
    dishes, level, drawn = np.concatenate(customers), pitman_yor.Level(0.2), []
    for _ in range(300):
        apart = np.zeros(len(dishes), np.int64)
        pitman_yor.seat(dishes, np.zeros(len(dishes)), level.discount, chance, apart)
        level = level.redrawn(np.full(40, 1_000), np.array([len(c) for c in customers]), apart.sum(), chance)
        drawn.append((level.discount, level.strength))
    discount, strength = np.mean(drawn[100:], axis=0)
    assert discount == pytest.approx(0.6, abs=0.04) and strength == pytest.approx(8, rel=0.25)


def test_a_fit_draws_its_discounts_and_strengths(fitted):
    _, model = fitted
    levels = [x for state in model.states for x in (state.level, state.parent_level)]
    assert len({x.discount for x in levels}) == len({x.strength for x in levels}) == len(levels) == 6


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    model = pitman_yor.fit(none)
    assert pitman_yor.score(none, model).count() == 0
    row = pitman_yor.score(spark.createDataFrame([("a", "b c")], "doc_id string, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)


def test_contexts_are_endings():
    words, contexts = pitman_yor.tokens("Ab é\tx".encode(), Shingler(1))
    assert list(contexts) == [pitman_yor.START, ord("b"), 0xA9, ord("x")]
    assert words[-1] == pitman_yor.END and len(set(words)) == 4
