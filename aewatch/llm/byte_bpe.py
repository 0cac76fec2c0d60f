"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is encoded as the leaves of a binary tree over its characters. Two
neighbouring results are joined by encoding again a window around their border.
The window grows until both of its ends lie where a non-space character meets a
space or line break. No match of the split pattern can cover such a place, and
matching to the right of it never looks back, so all tokens outside the window
are final. Joining is associative with the empty text as its unit, and any
leaf size gives the tokens of one pass over the whole text. Decoding
concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.arrow import struct_udf

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern the public rank files are meant for: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
BORDER = re.compile(r"[^\s\x1c-\x1f][ \n]")
FIRST_WINDOW = 64
BLANK_CHARS = 5_000
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{%d,}" % BLANK_CHARS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}


class TreeCodec:
    """Encoder and decoder for one rank table; ``leaf_chars`` changes speed, never tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 leaf_chars: int = LEAF_CHARS):
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                      special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.leaf_chars = max(1, leaf_chars)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self._plain(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle),
                          self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int,
              left: list[int], right: list[int]) -> list[int]:
        first = self._border_before(text, start, middle)
        last = self._border_after(text, middle, end)
        keep = len(left) - self._tokens_in(reversed(left), text[first:middle])
        skip = self._tokens_in(right, text[middle:last])
        return left[:keep] + self._plain(text[first:last]) + right[skip:]

    def _plain(self, text: str) -> list[int]:
        """Encode in one pass. The pattern matcher runs out of stack on huge runs of
        white space, so those are cut out as the single match they are: the whole run,
        or all but its last character where other text follows."""
        run = LONG_BLANK.search(text) if len(text) > BLANK_CHARS else None
        if run is None:
            return self.leaf.encode_ordinary(text)
        cut = run.end() if run.end() == len(text) else run.end() - 1
        return (self.leaf.encode_ordinary(text[:run.start()])
                + self.leaf._encode_single_piece(text[run.start():cut]) + self._plain(text[cut:]))

    @staticmethod
    def _border_before(text: str, start: int, middle: int) -> int:
        width = FIRST_WINDOW
        while True:
            at = max(start, middle - width)
            found = [m.end() - 1 for m in BORDER.finditer(text, at, middle)]
            if found or at == start:
                return found[-1] if found else start
            width *= 2

    @staticmethod
    def _border_after(text: str, middle: int, end: int) -> int:
        found = BORDER.search(text, middle, end)
        return found.end() - 1 if found else end

    def _tokens_in(self, tokens, text: str) -> int:
        """How many of ``tokens``, from the first on, make up the bytes of ``text``."""
        left, n = len(text.encode()), 0
        for token in tokens:
            if left <= 0:
                break
            left -= len(self.token_bytes[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join([self.token_bytes[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 into: str = "bpe", leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add ``into``: struct<ids array<int>, decoded binary> for every row of ``docs``.

    A null text counts as empty and gives no ids. ``decoded`` comes from the ids,
    not from the text. An existing column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def start():
        codec = TreeCodec(shared.value, leaf_chars=leaf_chars)

        def work(value):
            ids = codec.encode(value or "")
            return ids, codec.decode(ids)
        return work

    return docs.withColumn(into, struct_udf("ids array<int>, decoded binary", start)(F.col(text)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and SHA-256 of ids and of decoded bytes for each document.

    The rank file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = F.col("bpe.ids")
    return encode_texts(docs, ranks).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("bpe.decoded"), 256).alias("decoded_sha256"))
