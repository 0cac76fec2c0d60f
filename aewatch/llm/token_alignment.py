"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes. Where two of their tokens end at the same byte, a group of
tokens ends; between the cuts of both, each stretch of bytes links one token of each. How often
two token ids are linked in the whole corpus tells which tokens stand for each other.

The work on tokens is done on Arrow columns. Texts are taken in blocks: their token lists are
flattened, token lengths are summed up within each text, and a hash join on (text, end of token)
gives the cuts. Each block counts its own linked id pairs. Spark adds the counts up and hands
each block the sums of its pairs, so the traffic follows the different pairs of a block, not its
tokens, and frequent pairs weigh no more than rare ones.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from aewatch.llm.byte_bpe import TreeCodec
from aewatch.plans.outputs import write_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Texts are gathered up to this many characters; a longer text is a block of its own.
BLOCK_CHARS = 1 << 19
# The end of a token is one number: its text's place in the block, then the byte within the text.
END_BITS = 40

TEXT_COLUMNS = "id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>"
BLOCK_SCHEMA = f"{TEXT_COLUMNS}, a array<int>, b array<int>, n array<long>, pair binary"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def read_byte_level_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> id of a byte-level BPE vocabulary, without its special tokens.

    Such a file writes each byte as one visible character: printable ones stand for
    themselves, the others are numbered from 256 on. Ids follow the order of merges.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): rank for token, rank in content["model"]["vocab"].items()
            if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a vocabulary stands for."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


def _by_text(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Lists of the given lengths over ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


class Side:
    """One tokenizer's tokens of a block of texts."""

    def __init__(self, tokens: pa.ListArray, token_bytes: pa.Array, sizes: pa.Array):
        self.ids, self.text = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
        self.counts = pc.list_value_length(tokens).to_numpy().astype(np.int64)
        # Sums over the block, less what the earlier texts add to them.
        ends = np.concatenate([[0], pc.cumulative_sum(sizes.take(self.ids)).to_numpy()])
        self.starts = ends[np.concatenate([[0], np.cumsum(self.counts)])]
        within = pc.subtract(pa.array(ends[1:]), pa.array(self.starts[:-1]).take(self.text))
        self.ends = pc.add(pc.shift_left(self.text.cast(pa.int64()), END_BITS), within)
        self.token_bytes, self.sizes = token_bytes, sizes

    def spells(self, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text add up to its very bytes."""
        joined = self.token_bytes.take(self.ids).buffers()[2]
        # Arrow shows its bytes as signed numbers, which never equal those above 127 of a text.
        data = b"" if joined is None else memoryview(joined).cast("B")
        return np.array([data[a:b] == text for a, b, text in zip(self.starts[:-1], self.starts[1:], texts)], bool)

    def only(self, kept: np.ndarray) -> Side:
        """The same side with no tokens for the other texts."""
        ids = self.ids.filter(pa.array(kept).take(self.text))
        return Side(_by_text(ids, self.counts * kept), self.token_bytes, self.sizes)


class Aligner:
    """Aligns blocks of texts. ``ranks`` belong to the first tokenizer, ``model`` to the second."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.codec = TreeCodec(ranks)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        by_rank = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_rank[rank] = token
        self.bytes_a = pa.array(by_rank, pa.binary())
        self.bytes_b = pa.array(piece_bytes(self.pieces), pa.binary())
        self.sizes_a, self.sizes_b = (pc.binary_length(b).cast(pa.int64()) for b in (self.bytes_a, self.bytes_b))

    def sides(self, texts: list[str | None]) -> tuple[Side, Side]:
        """Tokens of all texts; none for texts that are empty or that a tokenizer alters."""
        spoken = [" " + t if t else "" for t in texts]
        lists = lambda encode, texts: pa.array([encode(t) if t else [] for t in texts], pa.list_(pa.int32()))
        a = Side(lists(self.codec.encode, spoken), self.bytes_a, self.sizes_a)
        b = Side(lists(self.pieces.encode, texts), self.bytes_b, self.sizes_b)
        whole = [t.encode() for t in spoken]
        kept = a.spells(whole) & b.spells(whole)
        return (a, b) if kept.all() else (a.only(kept), b.only(kept))

    def align(self, ids: list, texts: list[str | None]) -> tuple:
        """One row of ``BLOCK_SCHEMA``: values per text, linked id pairs with counts, and the pair of each link."""
        a, b = self.sides(texts)
        table = lambda side, name: pa.table({"end": side.ends, f"{name}_at": np.arange(len(side.ids), dtype=np.int32)})
        cuts = table(a, "a").join(table(b, "b"), "end", join_type="full outer", use_threads=False)
        cuts = cuts.take(pc.sort_indices(cuts["end"])).combine_chunks()
        both = cuts.filter(pc.and_(cuts["a_at"].is_valid(), cuts["b_at"].is_valid()))
        groups, links = (np.bincount(t["end"].to_numpy() >> END_BITS, minlength=len(texts)) for t in (both, cuts))

        spelled = [pc.binary_join(pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], both[f"{name}_at"].to_numpy() + 1]), pa.int32()),
            side.ids.cast(pa.string())), ",") for name, side in (("a", a), ("b", b))]
        lines = pc.binary_join(_by_text(pc.binary_join_element_wise(*spelled, "|"), groups), ";").to_pylist()
        digests = [hashlib.sha256(line.encode()).hexdigest() if line else "" for line in lines]

        # Up to the next cut of its own side, a stretch belongs to the token that ends there.
        linked = [side.ids.take(pc.fill_null_backward(cuts[f"{name}_at"])).cast(pa.int64())
                  for name, side in (("a", a), ("b", b))]
        code = pc.add(pc.shift_left(linked[0], 32), linked[1]).combine_chunks()
        pairs = pc.dictionary_encode(code) if len(code) else pa.DictionaryArray.from_arrays(
            pa.array([], pa.int32()), pa.array([], pa.int64()))
        counted = pa.table({"pair": pairs.indices}).group_by("pair", use_threads=False).aggregate(
            [("pair", "count")]).sort_by("pair")
        known = pairs.dictionary.to_numpy()
        return (ids, a.counts, b.counts, groups, links, digests, known >> 32, known & 0xFFFFFFFF,
                counted["pair_count"].to_numpy(), pairs.indices.to_numpy().astype(_number_type(len(known))).tobytes())


def _number_type(different: int) -> str:
    """The narrowest type for pair numbers: they are most of what a block sends on."""
    return "<u2" if different <= 1 << 16 else "<u4"


_kept: dict[str, Aligner] = {}


def _aligner(digest: str, shared) -> Aligner:
    """The aligner for broadcast vocabularies; a worker process keeps it for its next tasks."""
    if digest not in _kept:
        _kept.clear()
        _kept[digest] = Aligner(*shared.value)
    return _kept[digest]


def _blocks(batches, block_chars: int):
    """(ids, texts) of consecutive rows with up to ``block_chars`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for at in range(batch.num_rows):
            text = batch.column(1)[at].as_py()
            if texts and size + len(text or "") > block_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(batch.column(0)[at].as_py())
            texts.append(text)
            size += len(text or "") + 1
    if texts:
        yield ids, texts


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], model: bytes, text: str = "text", key: str = "doc_id",
                 block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, DataFrame]:
    """(texts, pairs): the alignment of every text, and how often token ids are linked in all texts.

    ``texts`` has the key (an integer), the numbers of tokens, groups and links, the SHA-256 of
    the groups (``a1,a2|b1;a3|b2``), ``n_best`` (links whose pair is the most frequent of its id of the second
    tokenizer, ties included) and ``count_sum`` (the pairs' counts over all links). ``pairs`` has
    a, b, count and best.

    The first tokenizer reads a space and the text, the second adds that space itself. Texts
    that are null or empty, or that a tokenizer does not give back byte by byte, have zeros and an empty
    digest. Rows that repeat a key or a text stay and count each time. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    digest = hashlib.sha256(repr(sorted(ranks.items())).encode() + model).hexdigest()
    kinds = to_arrow_type(StructType.fromDDL(BLOCK_SCHEMA))

    def align(batches):
        aligner = _aligner(digest, shared)
        for ids, texts in _blocks(batches, block_chars):
            columns = [pa.array([value], field.type) for value, field in zip(aligner.align(ids, texts), kinds)]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(kinds)))

    blocks = write_table(docs.select(F.col(key).cast("long").alias("id"), text).mapInArrow(align, BLOCK_SCHEMA)
                         .withColumn("block", F.monotonically_increasing_id()), "aligned_blocks")
    parts = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "n")).alias("at", "p")).select("block", "at", "p.*")
    sums = parts.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # One row per id of the second vocabulary at most.
    highest = sums.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = write_table(sums.join(F.broadcast(highest), "b").select(
        "a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "token_pairs")
    told = parts.select("block", "at", "a", "b").join(pairs, ["a", "b"]).groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("at", "count", "best"))).alias("told"))
    ready = blocks.drop("a", "b", "n").join(told, "block", "left").select(
        *[c.split()[0] for c in TEXT_COLUMNS.split(", ")], "pair",
        F.col("told.count").alias("count"), F.col("told.best").alias("best"))

    def add_up(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row].values
                links = value("n_links").to_numpy()
                ends = np.concatenate([[0], np.cumsum(links)])
                columns = [value(c) for c in ("id", *COUNTS, "groups_sha256")]
                known = value("count") if ends[-1] else []
                pair = np.frombuffer(batch.column("pair")[row].as_py(), _number_type(len(known)))
                for name in ("best", "count"):
                    each = value(name).cast(pa.int64()).take(pa.array(pair)).to_numpy() if ends[-1] else np.zeros(0, np.int64)
                    columns.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(each)])[ends])))
                yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS, "groups_sha256", "n_best", "count_sum"])

    texts = ready.mapInArrow(add_up, f"id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, "
                                     "n_best long, count_sum long")
    return texts.withColumnRenamed("id", key), pairs


def alignment_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of the two vocabularies in the folder ``TOKENIZER_DIR`` over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_FILE), "rb") as file:
        model = file.read()
    texts, _ = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            read_byte_level_ranks(os.path.join(folder, BYTE_LEVEL_FILE)), model)
    return texts.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
