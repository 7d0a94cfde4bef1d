"""Column expressions that parse the raw text of the feeds.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.schemas import NA_TOKENS, NOT_AVAILABLE, NOT_REPORTED

def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col_(c), F.lit(""))


def pad_code(c: str | Column) -> Column:
    """Zero-pad a ZIP or FIPS code of one to four characters to five.

    Longer values are kept as they are (a length check refuses them later),
    and empty text becomes null.
    """
    c = col_(c)
    return (
        F.when(c == "", F.lit(None).cast("string"))
        .when(F.length(c) < 5, F.lpad(c, 5, "0"))
        .otherwise(c)
    )


def normalize_fips(c: str | Column) -> Column:
    """Drop a float suffix ('1069.0') and pad as a code; null stays null."""
    return pad_code(F.regexp_replace(col_(c), r"\.0$", ""))


def parse_measure(c: str | Column) -> Column:
    """Decimal text to double; not-reported markers become null.

    Null, empty text, the not-available tokens and any value equal to
    -999999 are null. Other text that is not a number fails the query, and so
    do infinity, NaN and numbers with a type suffix (``12d``), which a plain
    cast would let pass.
    """
    c = col_(c)
    junk = F.raise_error(F.concat(F.lit("not a number: "), c)).cast("double")
    value = (
        F.when(c.isNull() | c.isin(*NA_TOKENS), F.lit(None).cast("double"))
        # Letters come after digits, the point and white space.
        .when(F.substring(F.rtrim(c, F.lit(" \t\r\n")), -1, 1) >= "A", junk)
        .otherwise(c.cast("double"))
    )
    return F.when(value == F.lit(NOT_REPORTED), F.lit(None).cast("double")).otherwise(value)


def point_parts(c: str | Column) -> Column:
    """The two numbers of 'POINT (x y)' as an array of text.

    Plain string slicing rather than a regular expression, since this runs
    on every feed line. Null text gives null; text that is not a point with
    exactly two parts fails the query, and so does a part that is not a
    number (when cast).
    """
    c = col_(c)
    s = F.trim(c)
    parts = F.split(F.trim(s.substr(F.lit(8), F.length(s) - F.lit(8))), " ")
    is_point = s.startswith("POINT (") & s.endswith(")") & (F.size(parts) == 2)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(is_point, parts)
        .otherwise(F.raise_error(F.concat(F.lit("not a POINT: "), c)).cast("array<string>"))
    )


def point_coordinate(c: str | Column, index: int) -> Column:
    """The first (index 1) or second (index 2) number of 'POINT (x y)'."""
    return F.get(point_parts(c), index - 1).cast("double")


def parse_week(c: str | Column) -> Column:
    """'Y-M-D' text, zero-padded or not, to a date; anything else fails."""
    return F.to_date(col_(c), "yyyy-M-d")


def normalize_rating(c: str | Column) -> Column:
    """Stripped '1'..'5' are kept; anything else, null included, is Not Available."""
    s = strip_ws(c)
    return F.when(s.isin("1", "2", "3", "4", "5"), s).otherwise(F.lit(NOT_AVAILABLE))


def parse_emergency(c: str | Column) -> Column:
    """Three-valued flag: trimmed, case-folded 'yes' / 'no', else null."""
    s = F.lower(strip_ws(c))
    return F.when(s == "yes", F.lit(True)).when(s == "no", F.lit(False))


def release_date_from_name(file_name: str | Column) -> Column:
    """Release date of a quality file named like 'Name-YYYY-MM...csv'.

    The second and third hyphen-separated parts hold the year and, in their
    first two characters, the month; the release is dated on the 15th.
    """
    parts = F.split(col_(file_name), "-")
    year = F.get(parts, 1).cast("int")
    month = F.substring(F.get(parts, 2), 1, 2).cast("int")
    return F.make_date(year, month, F.lit(15))


def number_text(c: str | Column) -> Column:
    """A double as text with at least one decimal (6.0, 13.5); null is None.

    Very large and very small values are written out, without an exponent.
    """
    c = col_(c)
    long_form = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    exponent = (F.abs(c) >= 1e7) | ((F.abs(c) < 1e-3) & (c != 0))
    return F.coalesce(F.when(exponent, long_form).otherwise(c.cast("string")), F.lit("None"))


def text_or_none(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit("None"))
