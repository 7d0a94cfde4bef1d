"""Byte-level BPE encoding to token ids, and decoding back to bytes.

Long texts are encoded by overlapping chunks. Each chunk is split into
pre-tokens on its own, starting at an arbitrary place; where the boundaries of
two neighbours meet again inside their overlap, everything after is the same
for both, and the text is cut there. The pieces between cuts are then encoded
independently. Where neighbours never agree (one endless word), the earlier
chunk is carried on, so ids always equal those of the text encoded at once.

Decoding concatenates the bytes of the ids, without passing through text.
A null text encodes to no ids and decodes to no bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class ByteBpe:
    """Encoder and decoder over one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, chunk: int = 65_536, overlap: int = 1_024):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(pattern)
        self.chunk, self.overlap = chunk, overlap
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())

    def boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Starts of the pre-tokens of ``text[start:end]``.

        Without the last two when text follows: the end cut them short.
        """
        found = [m.start() for m in self.split.finditer(text, start, end)]
        return found if end >= len(text) else found[:-2]

    def cuts(self, text: str) -> list[int]:
        """Places where a long text may be cut without changing its ids."""
        out, anchor, start = [0], 0, self.chunk
        while start < len(text):
            # What the chunk before says about the overlap, from a sure boundary
            # on, and what the chunk that begins here says about it.
            before = self.boundaries(text, anchor, min(len(text), start + self.overlap))
            after = set(self.boundaries(text, start, min(len(text), start + self.overlap)))
            meet = next((b for b in before if b >= start and b in after), None)
            if meet is not None and meet > start:
                out.append(meet)
                anchor = meet
            elif before and before[-1] > anchor:
                anchor = before[-1]
            start += self.chunk
        return out

    def encode(self, text: str) -> list:
        """Arrays of ids, to be read one after another."""
        if len(text) <= self.chunk:
            return [self._ids(text)]
        cuts = [*self.cuts(text), len(text)]
        return [self._ids(text[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _ids(self, text: str):
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids."""
        taken = self.tokens.take(ids.flatten())
        if not len(taken):
            return pa.array([b""] * len(ids), pa.large_binary())
        ends = np.frombuffer(taken.buffers()[1], dtype=np.int64)
        at = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        offsets = pa.py_buffer(ends[at].tobytes())
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, offsets, taken.buffers()[2]])


def _shipped(spark: SparkSession, path: str) -> str:
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode(spark: SparkSession, ranks_path: str, text: Column, **options) -> Column:
    """Token ids of ``text`` as an array of integers."""
    name = _shipped(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(SparkFiles.get(name)), **options)
        for batch in batches:
            texts = [bpe.encode(t) for t in batch.to_pylist()]
            offsets = np.cumsum([0, *(sum(map(len, parts)) for parts in texts)])
            flat = [part for parts in texts for part in parts]
            values = np.concatenate(flat) if flat else np.zeros(0)
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype("int32")))

    return ids(F.coalesce(text, F.lit("")))


def encoded_length(spark: SparkSession, ranks_path: str, text: Column, **options) -> Column:
    """Number of token ids of ``text`` (long)."""
    name = _shipped(spark, ranks_path)

    @F.arrow_udf("long")
    def length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(SparkFiles.get(name)), **options)
        for batch in batches:
            yield pa.array([sum(map(len, bpe.encode(t))) for t in batch.to_pylist()], pa.int64())

    return length(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ranks_path: str, ids: Column) -> Column:
    """The bytes that an array of token ids stands for."""
    name = _shipped(spark, ranks_path)

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(SparkFiles.get(name)))
        for batch in batches:
            yield bpe.decode(batch).cast(pa.binary())

    return raw(ids)
