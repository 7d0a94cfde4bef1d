"""Language identification by compression.

For each language a raw-content zstandard dictionary is put together from
labelled texts. A text is compressed once per language with that language's
dictionary as prior context; the language whose dictionary leaves the fewest
bytes wins. Texts are reduced to lower-case letters first, so digits, markup
and shouting do not count.

Defined results: a null text, an empty one and one without letters get
``und`` with score 0 and are rejected. Ties go to the language that sorts
first. A text is also rejected when the winner's margin over the runner-up is
too narrow although the text is long enough to show one; short texts keep
their best guess.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
RESULT = "lang_pred string, score double, margin double, rejected boolean"


def letters_only(text: Column) -> Column:
    """Lower-case words of letters, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dictionary_bytes: int = 1_000_000,
    excerpt_chars: int = 300,
) -> dict[str, bytes]:
    """One raw-content dictionary per language, from a bounded sample.

    Each language gives about ``dictionary_bytes`` of text: one excerpt of
    ``excerpt_chars`` from each of as many texts as that takes, chosen by a
    hash of the text, at a place the same hash chooses. Repeated texts count
    once. Rows without text or language are ignored.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    wanted = 1.2 * dictionary_bytes / excerpt_chars
    hashed = F.xxhash64(F.col(text))
    # Copies of a text give one excerpt, so they count as one here too.
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(lang).alias("l")).agg(F.approx_count_distinct(hashed)).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, wanted / n))])
    start = F.pmod(F.shiftright(hashed, 20), F.greatest(F.length(text) - excerpt_chars, F.lit(0)) + 1)
    excerpt = F.substring(F.col(text), (start + 1).cast("int"), F.lit(excerpt_chars))
    excerpts = (
        rows.select(F.col(lang).alias("l"), hashed.alias("h"), excerpt.alias("x"))
        .where(F.pmod("h", F.lit(1_000_003)) < share[F.col("l")] * 1_000_003)
        .select("l", "h", letters_only(F.col("x")).alias("x"))
        .where(F.length("x") > 0)
        .distinct()
        .collect()
    )
    parts: dict[str, list[bytes]] = {k: [] for k in sorted(counts)}
    for r in sorted(excerpts, key=lambda r: (r["h"], r["l"], r["x"])):
        parts[r["l"]].append(r["x"].encode())
    return {k: b" ".join(v)[:dictionary_bytes] for k, v in parts.items() if v}


def language_of(
    dictionaries: dict[str, bytes],
    level: int = 3,
    block_bytes: int = 4096,
    min_margin: float = 0.002,
    min_evidence: int = 400,
):
    """An Arrow function from letters-only text to the struct ``RESULT``.

    The whole text is compressed, in blocks of ``block_bytes``: within a short
    block the dictionary decides, not the text's own repetitions. ``score`` is
    the winner's share when every saved byte in a hundred doubles the odds.
    """
    names = sorted(dictionaries)

    def compressors() -> list[zstandard.ZstdCompressor]:
        out = []
        for name in names:
            d = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=level)
            out.append(
                zstandard.ZstdCompressor(
                    level=level, dict_data=d, write_content_size=False, write_dict_id=False, write_checksum=False
                )
            )
        return out

    def judge(data: bytes, tools: list[zstandard.ZstdCompressor]) -> tuple[str, float, float, bool]:
        blocks = [data[i : i + block_bytes] for i in range(0, len(data), block_bytes)]
        sizes = [sum(len(t.compress(b)) for b in blocks) for t in tools]
        best = min(sizes)
        rest = sorted(sizes)[1] if len(sizes) > 1 else 2 * best
        margin = (rest - best) / best
        score = 1 / sum(2.0 ** (-100 * (s - best) / best) for s in sizes)
        return names[sizes.index(best)], score, margin, margin < min_margin and best >= min_evidence

    @F.arrow_udf(RESULT)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tools = compressors()
        for batch in batches:
            found = [
                judge(data, tools) if data and tools else (UNDETERMINED, 0.0, 0.0, True)
                for data in pc.cast(batch, pa.binary()).to_pylist()
            ]
            columns = list(zip(*found)) or [(), (), (), ()]
            types = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["lang_pred", "score", "margin", "rejected"]
            )

    return identify


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", result: str = "language", **options) -> DataFrame:
    """``docs`` with a struct column ``result`` (fields of ``RESULT``) added."""
    return docs.withColumn(result, language_of(dictionaries, **options)(letters_only(F.col(text))))
