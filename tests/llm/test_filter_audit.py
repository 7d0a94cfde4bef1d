"""The filter audit against filters applied one after another in Python."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

from wardflow.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(60))
# Made-up documents: (doc_id, text, source).
DOCS = [
    (5, LONG, "a"),
    (3, LONG, "b"),
    (9, LONG, "a"),
    (1, "short", "a"),
    (2, None, "a"),
    (4, "", None),
    (6, "SHOUT " * 70, ""),
    (7, LONG + " #tag", "b"),
    (8, "ONE & TWO", "b"),
    (10, " ".join(["glued"] * 80), "b"),
    (11, "\t\n" + LONG.replace(" ", "\x0b"), "a"),
    (12, (LONG + " ") * 400, "a"),
]
LABELS = [(5, 1, 0), (3, 1, 0), (1, 0, 1), (7, 1, 1), (9, None, 1), (7, 0, 0)]


def tables(spark, docs=DOCS):
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as n", "'x' as part", "'y' as failed")
    return frame, spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")


def fails(text: str, first: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": not first,
    }
    return "".join(k for k, v in found.items() if v)


def test_audit_equals_filters_in_turn(spark):
    first: dict[str, int] = {}
    for i, text, _ in DOCS:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = {i: fails(text or "", first[text or ""] == i) for i, text, _ in DOCS}
    good, toxic = {5, 3, 7}, {1, 7, 9}
    want, fair = {}, Counter()
    parts = {p: [i for i, _, s in DOCS if (s or "") == p] for p in ("a", "b", "")}
    for p, ids in parts.items():
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                redundant = sum(f in failed[i] and i not in left for i in ids)
                left = [i for i in left if i not in gone]
                fair[p, f] += len(gone)
                only = sum(failed[i] == f for i in ids)
                want[p, "".join(order), step] = (len(left), len(gone), redundant, only, len(good & {*gone}), len(toxic & {*gone}))
    rows = filter_audit.audit_filters(*tables(spark)).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.lost_good, r.lost_toxic) for r in rows}
    assert len(rows) == len(got) == 3 * 120 * 5
    assert got == want
    assert {(r.part, r.filter, r.shapley) for r in rows} == {(p, f, fair[p, f]) for p in parts for f in "ABCDE"}


def test_least_squares_gives_shapley_weights():
    for n in range(1, 6):
        for i, row in enumerate(filter_audit.shapley_weights(n)):
            for s, weight in enumerate(row):
                size = bin(s).count("1")
                if s >> i & 1:
                    assert weight == Fraction(factorial(size - 1) * factorial(n - size), factorial(n))
                elif s:  # the empty coalition removes nothing
                    assert weight == -Fraction(factorial(size) * factorial(n - size - 1), factorial(n))


def test_odd_tables(spark):
    assert filter_audit.audit_filters(*tables(spark, [])).count() == 0
    # Rows repeated whole, and rows without an id: one copy of each text stays.
    docs, labels = tables(spark, [(1, LONG, "a"), (1, LONG, "a"), (None, LONG, "a"), (None, "x", "a"), (None, "x", "a")])
    row = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed) == (2, 3)
