"""Token counts of whole texts under a public tokenizer file.

Counting runs in Arrow functions that return lengths only. Spark deals the
texts out in batches bounded by bytes; long texts are split where no token can
reach across, so memory stays bounded however long a text is.

Byte-level BPE files (``.json``) are run by tiktoken's merge loop, which gives
the same tokens several times faster than the file's own library; other
``.json`` files use ``tokenizers`` and ``.model`` files ``sentencepiece``.
Special strings inside texts count as their library treats them by default.
A null text counts as empty: 0 bytes, 0 tokens.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How byte-level BPE vocabularies split text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SAFE_BOUNDARY = regex.compile(r"(?<=\S)(?=\s)")


def safe_pieces(text: str, size: int) -> Iterator[str]:
    """Cut ``text`` into pieces of about ``size`` characters.

    Cuts fall between a non-space and a white-space character: no token of a
    byte-level vocabulary holds white space after its first character, and its
    look-ahead never looks back over such a place.
    """
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in such files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_level_counter(spec: dict, piece_chars: int) -> Callable[[list[str]], list[int]]:
    import tiktoken

    symbols = byte_symbols()
    ranks = {bytes([b]): b for b in range(256)}
    for i, merge in enumerate(spec["model"]["merges"]):
        pair = merge.split(" ") if isinstance(merge, str) else merge
        ranks.setdefault(bytes(symbols[c] for c in "".join(pair)), 256 + i)
    top = max(ranks.values()) + 1
    special = {t["content"]: top + i for i, t in enumerate(spec["added_tokens"])}
    encoding = tiktoken.Encoding("counts", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def count(texts: list[str]) -> list[int]:
        return [
            sum(
                len(encoding.encode_to_numpy(p, allowed_special="all", disallowed_special=()))
                for p in safe_pieces(t, piece_chars)
            )
            for t in texts
        ]

    return count


def _is_plain_byte_level(spec: dict) -> bool:
    """Whether nothing but the byte-level split and the merges shapes tokens."""
    pre = spec.get("pre_tokenizer") or {}
    flags = ("lstrip", "rstrip", "single_word")
    return (
        spec["model"].get("type") == "BPE"
        and pre.get("type") == "ByteLevel"
        and not pre.get("add_prefix_space")
        and pre.get("use_regex", True)
        and not spec.get("normalizer")
        and not spec["model"].get("ignore_merges")
        and not any(t.get(f) for t in spec["added_tokens"] for f in flags)
    )


def counter(path: str, piece_chars: int = 65_536) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, for one tokenizer file."""
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if _is_plain_byte_level(spec):
        return _byte_level_counter(spec, piece_chars)
    import os

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def token_count(spark: SparkSession, path: str, text: Column) -> Column:
    """Number of tokens of ``text`` (long); ``path`` is the tokenizer file.

    The file is handed to the executors with the job, so they need no copy.
    """
    spark.sparkContext.addFile(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run = counter(SparkFiles.get(name))
        for batch in batches:
            yield pa.array(run(batch.to_pylist()), pa.int64())

    return count(F.coalesce(text, F.lit("")))
