"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

from wardflow.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], times: int = 10) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= times * n else None for (w, n), b in zip(counts.items(), best.values())}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


# Made-up words: chains of forms, ties, repeated letters, accents, letters that share a symbol.
COUNTS = {
    "testing": 5000, "testin": 40, "testig": 500, "tesig": 3, "tesing": 7, "ttesting": 2, "testiing": 50, "rrrrrr": 4, "lrrrrr": 40,
    "rrrrrrr": 90, "Éclair": 2, "éclair": 30, "eclair": 30, "oclair": 3, "a": 2, "b": 20, "ab": 300, "testxng": 2, "tusting": 2, "÷×÷": 9,
}


def test_groups_equal_all_pairs(spark):
    words = spark.createDataFrame(list(COUNTS.items()), "word string, n long").selectExpr("*", "'x' as form", "1 as key")
    rows = [tuple(r) for r in spellings.group_spellings(words).collect()]
    assert len(rows) == len(COUNTS)
    assert set(rows) == expected(COUNTS)
    for symbols in (2, 3):
        assert {tuple(r) for r in spellings.group_spellings(words, symbols=symbols).collect()} == expected(COUNTS)


def test_words_are_counted_whole(spark):
    # Made-up texts: capitals, accents, digits inside words, a very long text and repeated rows.
    docs = [(i, f"Houses ÉCOLIERS écoliers housesx{i}garden Gardening, gardening; a") for i in range(40)]
    docs += [(50, "wandering " * 20_000), (50, "Wandering"), (None, "wandering"), (60, None), (61, "")]
    want = Counter()
    for _, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    words = spellings.words_of(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.word: r.n for r in spellings.count_words(words).collect()} == {w: n for w, n in want.items() if n >= 2 and len(w) >= 7}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spellings.group_spellings(spellings.count_words(spellings.words_of(docs))).count() == 0
