"""Document fingerprints that are sensitive to edit distance.

Order MinHash: a text's k-mers of words are numbered by occurrence, so repeats
count; in each slot the smallest hashes are selected, put back in the order in
which they stand in the text, and hashed together. Two texts agree in a slot
only if they share those k-mers and their order, so moved passages lower the
likeness as edits do. Runs too long to be one word, as in scripts that do without
spaces, count as words of one character each.

Everything is built from Spark's own functions. A null text counts as empty and
has the empty fingerprint. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_BITS = 6
_PLACE = (1 << 24) - 1
# Bytes: 40 Latin letters, 20 Cyrillic ones, 13 Japanese characters.
LONGEST_WORD = 40


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _packed(hashed: Column, place: Column) -> Column:
    """The upper 40 bits of a hash over the lower 24 of a place in the text."""
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.bitwiseAND(F.lit(_PLACE)))


def _units(words: Column) -> Column:
    """The words, with over-long ones cut into their characters."""

    def long(word: Column) -> Column:
        return F.octet_length(word) > LONGEST_WORD

    cut = F.transform(words, lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w)))
    return F.when(F.exists(words, long), F.flatten(cut)).otherwise(words)


def _kmers(words: Column) -> Column:
    """Pairs of neighbouring words, equal ones next to each other."""
    return F.sort_array(F.transform(words, lambda w, i: _packed(F.xxhash64(w, F.get(words, i + 1)), i.cast("long"))))


def _numbered(kmers: Column) -> Column:
    """The k-mers hashed anew together with their occurrence number."""

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.shiftright(F.get(kmers, i), 24) == F.shiftright(x, 24), F.lit(False))

    def occurrence(x: Column, n: Column) -> Column:
        return _packed(F.xxhash64(F.shiftright(x, 24), n.cast("int")), x)

    first = F.transform(kmers, lambda x, i: F.when(~same(x, i - 1), occurrence(x, F.lit(0))))
    # First and last place of every run of two or more, in turn.
    ends = F.array_compact(F.transform(kmers, lambda x, i: F.when(same(x, i - 1) != same(x, i + 1), i)))

    def later(at: Column) -> Column:
        def run(x: Column, q: Column) -> Column:
            places = F.sequence(x + 1, F.get(at, q + 1))
            return F.when(q % 2 == 0, F.transform(places, lambda j: occurrence(F.get(kmers, j), j - x)))

        return F.flatten(F.array_compact(F.transform(at, run)))

    return F.sort_array(F.concat(F.array_compact(first), _let(ends, later)))


def _slot_hashes(kmers: Column) -> Column:
    """Slot and hash of the slot's two smallest k-mers, in text order."""

    def slot(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - SLOT_BITS)

    def one(x: Column, i: Column) -> Column:
        before, after = F.get(kmers, i - 1), F.get(kmers, i + 1)
        mine, theirs = F.shiftright(x, 24), F.when(slot(after) == slot(x), F.shiftright(after, 24))
        swapped = after.bitwiseAND(F.lit(_PLACE)) < x.bitwiseAND(F.lit(_PLACE))
        digest = F.when(theirs.isNotNull() & swapped, F.xxhash64(theirs, mine)).otherwise(F.xxhash64(mine, theirs))
        text = F.concat(F.lpad(F.hex(slot(x)), 2, "0"), F.right(F.lpad(F.hex(digest), 16, "0"), F.lit(10)))
        return F.when(before.isNull() | (slot(before) != slot(x)), text)

    return F.array_compact(F.transform(kmers, one))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``: filled slots and their hashes, as a string.

    K-mers are pairs of neighbouring words (the last word stands alone), two
    are selected per slot, and each k-mer falls in one slot by its hash, so the
    text is hashed once however many slots there are.
    """
    words = F.split(F.translate(text, "\t\n\r", "   "), " ")
    slots = _let(_let(words, _units), lambda w: _let(_kmers(w), lambda k: _let(_numbered(k), _slot_hashes)))
    return F.when(F.length(text) > 0, F.array_join(slots, ",")).otherwise("")


def likeness(a: Column, b: Column) -> Column:
    """Share of the filled slots in which two fingerprints agree (0 to 1)."""
    left, right = F.split(a, ","), F.split(b, ",")
    filled = F.size(F.array_union(F.transform(left, lambda x: F.left(x, F.lit(2))), F.transform(right, lambda x: F.left(x, F.lit(2)))))
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(left, right)) / filled)
