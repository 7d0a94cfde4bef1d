"""Personal data replaced by keyed surrogates of the same kind and form.

E-mail and IP addresses, bank account, card, social security and phone numbers
and names after a title are found by patterns and replaced. The key and the entity alone decide
the surrogate, so an entity gets the same one wherever it stands in the corpus
(coreference), and nobody without the key can work backwards.

* Card and phone numbers keep their length, separators and leading ``+`` and
  country digit; the other digits go through a keyed permutation of all numbers
  of that length, so two numbers never get the same surrogate.
* Of account numbers (IBAN) the country, letters and spaces stay, up to 18 digits
  are permuted likewise, and the check digits are worked out anew.
* IPv4 addresses are permuted among all addresses, IPv6 addresses become private
  ones; how an address is written makes no difference.
* E-mail addresses get a made-up user and a domain under ``example``.
* Names keep gender (by their title), script and number of words. A name found
  by its title is replaced wherever else its text mentions it, whole or by one
  of its words. A further word of a name that the text also writes in lower
  case ("Mr Smith Goes") is only replaced as part of the whole name.

E-mail addresses and the words of names are no permutations, but draw from some
2^60 surrogates each, so even among hundreds of millions of them two hardly ever
meet. The whole corpus is checked for it all the same, and done with the next
variant of the key should it happen.

Plain numbers stay as they are. Digits in groups count as a phone number only
with a country code, brackets, a leading zero, the grouping 3-3-4 with hyphens or
dots, or a word such as "phone" before them. Account numbers, and card numbers
other than 16 digits in one, must have valid check digits.

Everything is built from Spark's own functions. Null texts stay null, and text
outside the entities is untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import settle

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])"
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
# Not after a sign, nor the decimals of a number.
_ALONE = r"(?<![\w+])(?<!\d[.,])"
CARD = rf"{_ALONE}(?:\d{{13,19}}|\d{{4}}(?: \d{{4}}){{3}}|\d{{4}}(?:-\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})(?!\w)"
PHONES = [
    r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])|\(\d{2,4}\)[ .-]?|0\d{1,4}[ -])\d{3,4}[ .-]\d{3,4}",
    r"(?:1[ .-])?[2-9]\d\d(?:-\d{3}-|\.\d{3}\.)\d{4}",
    r"(?<=(?i:phone|tel|call|fax|mobile|cell|dial|number)[^\d\n]{1,12})\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}",
    # Social security numbers.
    r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    # With a country code, in any grouping: +14155550123, +33 (0)1 42 68 53 00.
    r"\+(?=(?:[ .()-]{0,2}\d){8,15}(?![\w]))\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,5}",
    # Area code in brackets, the rest in one: (415)5550123.
    r"\(\d{2,5}\)[ .-]?\d{6,8}",
    # In pairs: 01 42 68 53 00.
    r"0[1-9](?:[ .-]\d\d){4}",
    # Ten digits or so in one, as North America and trunk prefixes have them.
    r"1?[2-9]\d\d[2-9]\d{6}|0[1-9]\d{8,10}",
]
PHONE = rf"{_ALONE}(?:{'|'.join(PHONES)})(?!\w)"

# Titles by script and the gender they tell; "d" is any.
TITLES = {
    ("latin", "m"): ["Mr", "Herr", "Monsieur", "Señor", "Sir"],
    ("latin", "f"): ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora"],
    ("latin", "d"): ["Dr", "Doctor", "Prof", "Professor"],
    ("cyrillic", "m"): ["Господин"],
    ("cyrillic", "f"): ["Госпожа"],
}
SYLLABLES = ["ba", "de", "fi", "go", "ha", "je", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "va", "we"]
# First, middle and last letters of the syllables of names: 1,024 syllables.
LETTERS = {
    "latin": ("bdfghjklmnprstvw", "aeio", "bcdfgklmnprstvxz"),
    "cyrillic": ("бвгджзклмнпрстфх", "аеио", "бвгдзклмнпрстфцш"),
}
ENDINGS = {("latin", "m"): "n", ("latin", "f"): "a", ("latin", "d"): "o", ("cyrillic", "m"): "н", ("cyrillic", "f"): "а"}
# An apostrophe belongs to a name (O'Brien), the "'s" after one does not.
WORD = {"latin": r"\p{Lu}(?:[\p{IsLatin}-]|['’](?!s?(?!\p{IsLatin})))+", "cyrillic": r"\p{Lu}[\p{IsCyrillic}-]+"}


def _name_pattern(script: str, gender: str) -> str:
    return rf"(?<!\w)(?:{'|'.join(TITLES[script, gender])})\.? {WORD[script]}(?: {WORD[script]}){{0,2}}"


INITIALS = "".join(sorted({t[0] for titles in TITLES.values() for t in titles}))
NAMES = "|".join(_name_pattern(*k) for k in TITLES)
ALL_TITLES = "|".join(t for titles in TITLES.values() for t in titles)
PATTERN = rf"(?=[\d+(])(?:{IPV4}|{CARD}|{PHONE})|(?={_HEX}:){IPV6}|{EMAIL}|(?=[A-Z]{{2}}\d\d){IBAN}|(?=[{INITIALS}])(?:{NAMES})"
# What every text with an entity holds; far cheaper to look for.
HINT = rf"@|\d[ .)-]{{0,2}}\d|{_HEX}::|(?=[{INITIALS}])(?:{ALL_TITLES})\b"


def _draw(key: str, *parts: Column) -> Column:
    """A keyed number from 0 to 2^60."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), *parts).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permuted(number: Column, low: Column, high: Column, key: str, label: Column) -> Column:
    """A keyed permutation of the numbers below ``low * high``.

    Four rounds of an unbalanced Feistel network: each adds a keyed function of
    one half to the other, which can be undone, so no two numbers meet.
    """
    pair = F.struct(F.floor(number / high).cast("long").alias("a"), F.pmod(number, high).cast("long").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + F.pmod(_draw(key, label, i.cast("string"), s["b"].cast("string")), low), low)
        b = F.pmod(s["b"] + F.pmod(_draw(key, label, i.cast("string"), F.lit("b"), a.cast("string")), high), high)
        return F.struct(a.alias("a"), b.alias("b"))

    rounds = F.array(*[F.lit(i) for i in range(4)])
    return F.aggregate(rounds, pair, turn, lambda s: s["a"] * high + s["b"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which stands in the expression only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _number(entity: Column, key: str, kind: Column) -> Column:
    """Digits permuted in place, among numbers of one ``kind``. The first one
    stays, as do those before the last 18, and all that is no digit."""

    def moved(d: Column) -> Column:
        # Up to 18 digits fit a long: split in two halves of 10^k numbers.
        digits, stay, k = d["digits"], d["stay"], d["k"]
        half = F.floor(k / 2).cast("int")
        ten = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
        parts = F.struct(ten(k - half).alias("low"), ten(half).alias("high"), F.concat(F.left(digits, stay), k.cast("string"), kind).alias("label"))
        tail = F.substring(digits, stay + 1, k).cast("long")
        number = _let(parts, lambda p: _permuted(tail, p["low"], p["high"], key, p["label"]))
        return F.concat(F.left(digits, stay), F.lpad(number.cast("string"), k, "0"))

    def measured(digits: Column) -> Column:
        stay = F.greatest(F.lit(1), F.length(digits) - 18)
        return F.struct(digits.alias("digits"), stay.alias("stay"), (F.length(digits) - stay).alias("k"))

    def placed(fresh: Column) -> Column:
        start = F.struct(F.lit(0).alias("i"), F.lit("").alias("text"))

        def put(s: Column, c: Column) -> Column:
            digit = c.between("0", "9")
            text = F.concat(s["text"], F.when(digit, F.substring(fresh, s["i"] + 1, F.lit(1))).otherwise(c))
            return F.struct((s["i"] + digit.cast("int")).alias("i"), text.alias("text"))

        return F.aggregate(F.split(entity, ""), start, put, lambda s: s["text"])

    return _let(_let(_let(F.regexp_replace(entity, r"\D", ""), measured), moved), placed)


def _mod97(text: Column) -> Column:
    """The remainder that an account number's check digits rest on: letters count
    as 10 to 35."""

    def step(n: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), n * 10 + c.cast("int")).otherwise(n * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), step)


def _figures(entity: Column, key: str) -> Column:
    """Surrogates of account numbers and of all that is only digits."""
    account = entity.rlike(r"^[A-Z]{2}\d")
    compact = F.replace(entity, F.lit(" "), F.lit(""))
    valid = _mod97(F.concat(F.substring(compact, 5, 34), F.left(compact, F.lit(4)))) == 1
    inner = F.when(account, F.substring(entity, 5, 50)).otherwise(entity)
    kind = F.when(account, F.translate(compact, "123456789", "000000000")).otherwise("")
    fresh = _let(F.struct(inner.alias("inner"), kind.alias("kind")), lambda x: _number(x["inner"], key, x["kind"]))

    def checked(rest: Column) -> Column:
        country = F.left(entity, F.lit(2))
        check = 98 - _mod97(F.concat(F.replace(rest, F.lit(" "), F.lit("")), country, F.lit("00")))
        return F.when(account, F.concat(country, F.lpad(check.cast("string"), 2, "0"), rest)).otherwise(rest)

    return F.when(_plain(entity) | (account & ~valid), entity).otherwise(_let(fresh, checked))


def _plain(entity: Column) -> Column:
    """Whether digits that look like a card number are none, by their check digit."""
    digits = F.regexp_replace(entity, r"[ -]", "")
    return entity.rlike(rf"^{CARD}$") & ~entity.rlike(r"^\d{16}$") & ~F.call_function("luhn_check", digits)


def _address6(entity: Column, key: str) -> Column:
    halves = F.split(F.lower(entity), "::")
    left, right = F.split(F.get(halves, F.lit(0)), ":"), F.split(F.get(halves, F.lit(1)), ":")
    right = F.coalesce(right, F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(left) - F.size(right))
    whole = F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.lpad(g, 4, "0")), ":")
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit("ipv6"), whole).cast("binary"), 256)
    return F.concat(F.lit("fd"), F.left(digest, F.lit(2)), *[F.concat(F.lit(":"), F.substring(digest, 3 + 4 * i, 4)) for i in range(7)])


def _address(entity: Column, key: str) -> Column:
    parts = F.split(entity, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    moved = _permuted(number, F.lit(65536).cast("long"), F.lit(65536).cast("long"), key, F.lit("ip"))
    return F.concat_ws(".", *[F.pmod(F.shiftright(moved, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])


def _word(draw: Column, syllables: int) -> Column:
    table = F.array(*[F.lit(x) for x in SYLLABLES])
    return F.concat(*[F.get(table, F.pmod(F.shiftright(draw, 4 * i), F.lit(16)).cast("int")) for i in range(syllables)])


def _name_word(draw: Column, script: str) -> Column:
    """Six syllables of ten bits each: all of a draw's 60 bits, so two words
    meet only where their draws do."""
    letters, at = [], 0
    for _ in range(6):
        for table in LETTERS[script]:
            place = F.pmod(F.shiftright(draw, at), F.lit(len(table))).cast("int") + 1
            letters.append(F.substring(F.lit(table), place, F.lit(1)))
            at += len(table).bit_length() - 1
    return F.concat(*letters)


def _email(entity: Column, key: str) -> Column:
    draw = _draw(key, F.lit("email"), F.lower(entity))
    more = _draw(key, F.lit("domain"), F.lower(entity))
    number = F.pmod(F.shiftright(draw, 32), F.lit(100_000)).cast("string")
    made = F.concat(_word(draw, 7), F.lit("."), number, F.lit("@"), _word(more, 4), F.lit(".example"))
    return F.when(entity == F.upper(entity), F.upper(made)).otherwise(made)


def _name(entity: Column, key: str, script: str, gender: str) -> Column:
    words = F.split(entity, " ")
    fresh = F.transform(
        F.slice(words, 2, F.size(words)),
        lambda w: F.concat(F.initcap(_name_word(_draw(key, F.lit(gender), F.lower(w)), script)), F.lit(ENDINGS[script, gender])),
    )
    return F.concat_ws(" ", F.get(words, F.lit(0)), F.array_join(fresh, " "))


def _named(entity: Column, key: str) -> Column:
    """The replacement of a name with its title; null for anything else."""
    chosen = F.when(F.lit(False), entity)
    for script, gender in TITLES:
        chosen = chosen.when(entity.rlike(rf"^{_name_pattern(script, gender)}$"), _name(entity, key, script, gender))
    return chosen


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one found entity."""
    chosen = F.when(entity.contains("@"), _email(entity, key)).when(entity.rlike(rf"^{IPV4}$"), _address(entity, key))
    chosen = chosen.when(entity.contains(":"), _address6(entity, key)).when(_is_name(entity), _named(entity, key))
    return chosen.otherwise(_figures(entity, key))


def _is_name(entity: Column) -> Column:
    return ~entity.contains("@") & entity.rlike(rf"^(?:{ALL_TITLES})\.? ")


def entities(text: Column) -> Column:
    """All entities of a text, in order."""
    return F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))


def _mentions(text: Column, key: str) -> Column:
    """Names found by their titles, without these, and what replaces each:
    whole names first, then their single words."""
    titled = F.array_distinct(F.filter(entities(text), _is_name))
    common = F.regexp_extract_all(text, F.lit(r"(?<![\p{L}\p{N}])\p{Ll}[\p{L}'’-]*"), F.lit(0))

    def without_title(name: Column) -> Column:
        words = F.split(name, " ")
        return F.slice(words, 2, F.size(words))

    pairs = F.transform(titled, lambda e: F.struct(without_title(e).alias("old"), without_title(_named(e, key)).alias("new")))
    whole = F.transform(pairs, lambda p: F.struct(F.array_join(p["old"], " ").alias("old"), F.array_join(p["new"], " ").alias("new")))
    single = F.flatten(F.transform(pairs, lambda p: F.transform(F.arrays_zip(p["old"].alias("old"), p["new"].alias("new")), lambda w, i: F.struct(w["old"].alias("old"), w["new"].alias("new"), i.alias("i")))))
    rare = F.array_except(F.transform(single, lambda w: F.lower(w["old"])), common)
    sure = F.filter(single, lambda w: (w["i"] == 0) | F.array_contains(rare, F.lower(w["old"])))
    return F.concat(
        F.filter(whole, lambda p: p["old"].contains(" ")),
        F.transform(sure, lambda w: F.struct(w["old"].alias("old"), w["new"].alias("new"))),
    )


def _replace_mentions(text: Column, known: Column) -> Column:
    """``text`` with every name of ``known`` replaced where it stands by itself."""
    names = F.array_join(F.array_distinct(F.transform(known, lambda k: k["old"])), "|")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?=\p{Lu})(?:"), names, F.lit(r")(?![\p{L}\p{N}_])"))
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.get(F.filter(known, lambda k: k["old"] == m), F.lit(0))["new"])
    pieces = F.zip_with(F.split(text, pattern, -1), F.concat(found, F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    return F.array_join(pieces, "")


def replace_entities(text: Column, key: str) -> Column:
    """``text`` with every entity replaced, and further mentions of its names."""
    found = F.concat(F.transform(entities(text), lambda e: surrogate(e, key)), F.array(F.lit("")))
    replaced = F.array_join(F.zip_with(F.split(text, PATTERN, -1), found, lambda a, b: F.concat(a, b)), "")
    # Bound once by a transform, so that neither is worked out at each use.
    bound = F.transform(F.array(F.struct(replaced.alias("text"), _mentions(text, key).alias("known"))), lambda b: _replace_mentions(b["text"], b["known"]))
    whole = F.when(text.rlike(NAMES), F.get(bound, F.lit(0))).otherwise(replaced)
    return F.when(text.rlike(HINT), F.when(text.rlike(PATTERN), whole).otherwise(text)).otherwise(text)


def distinct_key(docs: DataFrame, key: str, text: str = "text") -> str:
    """``key``, or its first variant under which no two entities of the corpus
    get the same surrogate.

    Only e-mail addresses and single words of names can meet; words are taken
    with their title. Letter case makes no difference.
    """
    rows = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(HINT))
    drawn = F.filter(entities(F.col("text")), lambda e: e.contains("@") | _is_name(e))
    found = rows.select(F.explode(drawn).alias("entity")).distinct()
    words = F.split("entity", " ")
    titled = F.transform(F.slice(words, 2, F.size(words)), lambda w: F.concat_ws(" ", F.get(words, F.lit(0)), w))
    single = F.when(F.col("entity").contains("@"), F.array("entity")).otherwise(titled)
    found = settle(found.select(F.explode(single).alias("entity")).distinct(), "entities")
    variant = 0
    while True:
        trial = f"{key}/{variant}"
        made = found.select(F.lower("entity").alias("entity"), F.lower(surrogate(F.col("entity"), trial)).alias("new")).distinct()
        if made.groupBy("new").count().where("count > 1").isEmpty():
            return trial
        variant += 1


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the entities in column ``text`` replaced."""
    return docs.withColumn(text, replace_entities(F.col(text), distinct_key(docs, key, text)))
