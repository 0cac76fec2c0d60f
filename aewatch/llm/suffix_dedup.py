"""Removal of repeated byte strings with a logarithmic family of suffix arrays.

Every string of 100 bytes that also starts earlier in the corpus is removed. Documents
come in batches by ascending id. Each batch gets a suffix array of its sampled suffixes
(see :mod:`aewatch.llm.anchors`), in order of their first bytes and then of all bytes that a
string of 100 around them can hold. The new array is merged with those of the
existing levels in one scan:

* a suffix whose surroundings all occur earlier is covered as a whole;
* a suffix that shares only its first bytes with others is open: the text at the border of
  a match is fetched and its strings of 100 bytes are compared one by one.

Two levels of the same size are merged into one, so there are never more than
logarithmically many. All arrays are divided into buckets by the hash of the first bytes.
Repeats within one task's text are settled there, and only the earliest goes to its bucket, so
that a passage found in a large share of all texts does not fill one. First bytes that occur
in many different surroundings are crowded: a task hands on a few of their suffixes and opens
the rest itself, and their strings of 100 bytes are dealt one by one by their own hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aewatch.llm.anchors import CHUNK_BYTES, LENGTH, PREFIX, REACH, Hashes, anchor_positions
from aewatch.session import ensure_checkpoint_dir

BATCH_BYTES = 16 << 30
# Text behind one bucket of the suffix arrays, and behind one task of the text passes.
PART_BYTES = 16 << 20
# Suffixes that a task holds before it hands them on.
HELD = 1 << 20
# Different surroundings from which on the first bytes of a suffix are crowded.
CROWD = 64
# Marks open suffixes of crowded first bytes in the ``end`` of their spans.
CROWDED = 1 << 16

SUFFIX = np.dtype([("prefix", "<u4"), ("around", "<u8"), ("doc", "<i8"), ("at", "<i4"),
                   ("first", "u1"), ("last", "u1")])
SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])
STRING = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("at", "<i4")])
PACKED = "part int, kind int, packed binary"


def _pack(rows: np.ndarray) -> bytes:
    """Field by field, which compresses better than row by row."""
    return b"".join(rows[f].tobytes() for f in rows.dtype.names)


def _unpack(data: bytes, dtype: np.dtype) -> np.ndarray:
    rows, at = np.empty(len(data) // dtype.itemsize, dtype), 0
    for f in dtype.names:
        rows[f] = np.frombuffer(data, dtype[f], len(rows), at)
        at += rows.dtype[f].itemsize * len(rows)
    return rows


def _dealt(rows: np.ndarray, part: np.ndarray, kind: int) -> pa.RecordBatch:
    """One packed row per part."""
    order = np.argsort(part, kind="stable")
    parts, first = np.unique(part[order], return_index=True)
    pieces = np.split(rows[order], first[1:]) if len(parts) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int32()), pa.array(np.full(len(parts), kind), pa.int32()),
         pa.array([_pack(p) for p in pieces], pa.binary())], names=["part", "kind", "packed"])


def _doc_part(doc: np.ndarray, parts: int) -> np.ndarray:
    mixed = doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def _parts(rows: DataFrame, parts: int) -> DataFrame:
    """Each part in a partition of its own, ordered by kind."""
    return rows.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "kind")


def _grouped(batches) -> Iterator[tuple[int, list[tuple[int, bytes]]]]:
    """(part, [(kind, packed)]) of rows that arrive ordered by part."""
    part, held = None, []
    for batch in batches:
        for p, kind, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if p != part and held:
                yield part, held
                held = []
            part = p
            held.append((kind, packed))
    if held:
        yield part, held


def _pieces(doc: int, data: bytes) -> Iterator[tuple[int, int, int, bytes]]:
    """(doc, offset, skipped, bytes): stretches of a text with what lies around them."""
    for at in range(0, len(data), CHUNK_BYTES):
        start = max(0, at - 2 * LENGTH)
        yield doc, at, at - start, data[start:at + CHUNK_BYTES + 2 * LENGTH]


def sampled_suffixes(pieces: list[tuple[int, int, int, bytes]]) -> np.ndarray:
    """The sampled suffixes of several stretches of text, as :data:`SUFFIX` rows."""
    data = np.frombuffer(b"".join(p[3] for p in pieces), np.uint8)
    ends = np.cumsum([len(p[3]) for p in pieces])
    hashes = Hashes(data)
    at, first, last = anchor_positions(hashes, ends)
    piece = np.searchsorted(ends, at, side="right")
    start, end = np.append(0, ends)[piece], ends[piece]
    low, high = np.maximum(start, at - REACH), np.minimum(end, at + LENGTH)
    prefix = hashes.of(at, at + PREFIX)
    rows = np.empty(len(at), SUFFIX)
    rows["prefix"] = prefix >> np.uint64(32)
    rows["around"] = (hashes.of(low, high) ^ (at - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                      ^ (high - at).astype(np.uint64) << np.uint64(56))
    offset, skipped = (np.array([p[k] for p in pieces], np.int64)[piece] for k in (1, 2))
    inside = at - start - skipped
    rows["doc"] = np.array([p[0] for p in pieces], np.int64)[piece]
    rows["at"], rows["first"], rows["last"] = offset + inside, at - first, at - last
    own = (inside >= 0) & (inside < CHUNK_BYTES)
    return rows[own], (prefix & np.uint64(0xFFFFFFFF))[own].astype(np.int64)


def suffix_array(docs: DataFrame, parts: int) -> DataFrame:
    """Packed suffixes of ``docs`` (id, text), dealt to buckets by their first bytes (kind 1).

    Of equal surroundings among the suffixes held at a time only the earliest is handed on;
    the bytes that the others cover come as spans by part of the document (kind 2). Of crowded
    first bytes ``CROWD`` suffixes are handed on, which is enough for their bucket to know
    them as crowded; the others come as open suffixes by part of the document (kind 3).
    """
    def sample(batches):
        held, bucket, pieces, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                data = (text.as_py() or "").encode()
                for piece in _pieces(doc.as_py(), data) if len(data) >= LENGTH else ():
                    if pieces and size + len(piece[3]) > CHUNK_BYTES:
                        found(pieces, held, bucket)
                        pieces, size = [], 0
                    pieces.append(piece)
                    size += len(piece[3])
            if sum(map(len, held)) > HELD:
                yield from hand_on(held, bucket)
                held, bucket = [], []
        if pieces:
            found(pieces, held, bucket)
        if held:
            yield from hand_on(held, bucket)

    def hand_on(held, bucket):
        rows, bucket = np.concatenate(held), np.concatenate(bucket)
        order = _order(rows)
        rows, bucket = rows[order], bucket[order]
        first = _earliest(rows)[1]
        spans = _covered(rows[~first])
        yield _dealt(spans, _doc_part(spans["doc"], parts), 2)
        rows, bucket = rows[first], bucket[first]
        order = np.lexsort((bucket, rows["prefix"]))
        rows, bucket = rows[order], bucket[order]
        new = np.append(True, (rows["prefix"][1:] != rows["prefix"][:-1]) | (bucket[1:] != bucket[:-1]))[:len(rows)]
        start = np.flatnonzero(new)
        few = np.arange(len(rows)) - start[np.cumsum(new) - 1] < CROWD
        yield _dealt(rows[few], bucket[few], 1)
        spans = _opened(rows[~few], np.ones(np.count_nonzero(~few), bool))
        yield _dealt(spans, _doc_part(spans["doc"], parts), 3)

    def found(pieces, held, bucket):
        rows, low = sampled_suffixes(pieces)
        held.append(rows)
        bucket.append(low % parts)

    return docs.mapInArrow(sample, PACKED)


def _order(rows: np.ndarray) -> np.ndarray:
    """By first bytes, then surroundings, then place in the corpus."""
    order = np.lexsort((rows["at"], rows["doc"]))
    order = order[np.argsort(rows["around"][order], kind="stable")]
    return order[np.argsort(rows["prefix"][order], kind="stable")]


def _covered(rows: np.ndarray) -> np.ndarray:
    """The bytes around suffixes whose surroundings occur earlier."""
    spans = np.empty(len(rows), SPAN)
    spans["doc"], spans["end"] = rows["doc"], rows["at"] + LENGTH
    spans["start"] = np.maximum(rows["at"] - REACH, 0)
    return spans


def _opened(rows: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """Open suffixes: ``start`` is their place, ``end`` holds first, last and the mark."""
    spans = np.empty(len(rows), SPAN)
    spans["doc"], spans["start"] = rows["doc"], rows["at"]
    spans["end"] = rows["first"].astype(np.int32) * 256 + rows["last"] + crowded * CROWDED
    return spans


def _passed_on(part: int, runs: list[tuple[int, bytes]], kinds: dict[int, int]) -> pa.RecordBatch:
    """The runs of some kinds as they are, under new kinds."""
    rows = [(part, kinds[kind], p) for kind, p in runs if kind in kinds]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, (pa.int32(), pa.int32(), pa.binary()))],
        names=["part", "kind", "packed"])


def _suffixes(runs: list[tuple[int, bytes]]) -> np.ndarray:
    """All suffixes of a bucket in order."""
    rows = np.concatenate([np.empty(0, SUFFIX), *(_unpack(p, SUFFIX) for kind, p in runs if kind < 2)])
    return rows[_order(rows)]


def _earliest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sorted rows start a new prefix, and which are the first with their surroundings."""
    prefix, around = (np.append(True, rows[f][1:] != rows[f][:-1])[:len(rows)] for f in ("prefix", "around"))
    return prefix, prefix | around


def merge_scan(levels: list[DataFrame], new: DataFrame, parts: int) -> DataFrame:
    """Compare a new suffix array with itself and all levels.

    Gives packed spans by part of the document: kind 0 for bytes that are covered, kind 1
    for open suffixes (see :func:`_opened`).
    """
    def scan(batches):
        for part, runs in _grouped(batches):
            yield _passed_on(part, runs, {2: 0, 3: 1})
            rows = _suffixes(runs)
            prefix, first = _earliest(rows)
            group = np.cumsum(prefix) - 1
            spans = _covered(rows[~first])
            yield _dealt(spans, _doc_part(spans["doc"], parts), 0)
            different = np.bincount(group, first)[group]
            several = first & (different > 1)
            spans = _opened(rows[several], different[several] >= CROWD)
            yield _dealt(spans, _doc_part(spans["doc"], parts), 1)

    runs = new
    for level in levels:
        runs = runs.unionByName(level)
    return _parts(runs, parts).mapInArrow(scan, PACKED)


def merge_levels(levels: list[DataFrame], parts: int) -> DataFrame:
    """One sorted array per bucket; of equal surroundings only the earliest is needed."""
    def merge(batches):
        for part, runs in _grouped(batches):
            rows = _suffixes(runs)
            rows = rows[_earliest(rows)[1]]
            yield _dealt(rows, np.full(len(rows), part), 0)

    runs = levels[0]
    for level in levels[1:]:
        runs = runs.unionByName(level)
    return _parts(runs, parts).mapInArrow(merge, PACKED).checkpoint()


def _packed_texts(docs: DataFrame, parts: int) -> DataFrame:
    """Compressed texts, dealt like the spans and after them (kind 2)."""
    def pack(batches):
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            texts = [i.tobytes() + press.compress((t.as_py() or "").encode())
                     for i, t in zip(ids.astype("<i8"), batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_doc_part(ids, parts), pa.int32()), pa.array(np.full(len(ids), 2), pa.int32()),
                 pa.array(texts, pa.binary())], names=["part", "kind", "packed"])

    return docs.mapInArrow(pack, PACKED)


def _texts_with_spans(batches) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(id, text, its spans) for each text of a part; spans come first and are held."""
    part, spans, order = None, [], None
    unpress = zstandard.ZstdDecompressor()
    for batch in batches:
        for p, kind, packed in zip(*batch.columns):
            p, packed = p.as_py(), packed.as_py()
            if p != part:
                part, spans, order = p, [np.empty(0, SPAN)], None
            if kind.as_py() < 2:
                spans.append(_unpack(packed, SPAN))
                continue
            if order is None:
                order = np.concatenate(spans)
                order = order[np.lexsort((order["end"], order["start"], order["doc"]))]
                docs = np.ascontiguousarray(order["doc"])
            doc = int.from_bytes(packed[:8], "little", signed=True)
            a, b = np.searchsorted(docs, doc), np.searchsorted(docs, doc, side="right")
            yield doc, unpress.decompress(packed[8:]), order[a:b]


def _strings(found: list[tuple[int, int, bytes]]) -> np.ndarray:
    """All strings of 100 bytes in stretches (doc, start, bytes) of text."""
    sizes = np.array([len(f[2]) for f in found], np.int64)
    counts = sizes - LENGTH + 1
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(np.cumsum(sizes) - sizes, counts) + nth
    rows = np.empty(len(nth), STRING)
    rows["hash"] = Hashes(np.frombuffer(b"".join(f[2] for f in found), np.uint8)).of(place, place + LENGTH)
    rows["doc"] = np.repeat(np.array([f[0] for f in found], np.int64), counts)
    rows["at"] = np.repeat(np.array([f[1] for f in found], np.int64), counts) + nth
    return rows


def _settled(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of equal strings, and the spans of all others; neighbours share one."""
    rows = rows[np.lexsort((rows["at"], rows["doc"]))]
    order = np.argsort(rows["hash"], kind="stable")
    again = np.zeros(len(rows), bool)
    again[order[1:]] = rows["hash"][order[1:]] == rows["hash"][order[:-1]]
    gone = rows[again]
    new = (gone["doc"][1:] != gone["doc"][:-1]) | (gone["at"][1:] != gone["at"][:-1] + 1)
    first, last = (gone[np.append(*edge).astype(bool)[:len(gone)]] for edge in ((True, new), (new, True)))
    spans = np.empty(len(first), SPAN)
    spans["doc"], spans["start"], spans["end"] = first["doc"], first["at"], last["at"] + LENGTH
    return rows[~again], spans


def open_strings(texts: DataFrame, opened: DataFrame, parts: int) -> DataFrame:
    """The text around open suffixes, dealt so that equal strings of 100 bytes meet.

    Stretches of text go by the first bytes of their suffix (kind 0). At crowded first bytes
    each string goes by its own hash (kind 1), after repeats within the task have been
    settled; these come as spans by part of the document (kind 2).
    """
    def fetch(batches):
        held, bucket, size, crowd, crowd_size = [], [], 0, [], 0
        for doc, text, spans in _texts_with_spans(batches):
            if not len(spans):
                continue
            # Several batches may have found the same suffix open; the last one knows if it is crowded.
            spans = spans[np.append(spans["start"][1:] != spans["start"][:-1], True)]
            start = spans["start"] - spans["end"] // 256 % 256
            end = spans["start"] - spans["end"] % 256 + LENGTH
            for place, a, b, many in zip(spans["start"].tolist(), start.tolist(), end.tolist(),
                                         (spans["end"] >= CROWDED).tolist()):
                if many:
                    crowd.append((doc, a, text[a:b]))
                    crowd_size += b - a
                    continue
                # Strings that can be equal have the same bytes at the suffix, hence the same bucket.
                bucket.append(crc32(text[place:place + PREFIX]) % parts)
                held.append(np.array([doc, a, b - a], "<i8").tobytes() + text[a:b])
                size += b - a
            if size > PART_BYTES:
                yield rows(held, bucket)
                held, bucket, size = [], [], 0
            if crowd_size > CHUNK_BYTES:
                yield from one_by_one(crowd)
                crowd, crowd_size = [], 0
        if held:
            yield rows(held, bucket)
        if crowd:
            yield from one_by_one(crowd)

    def one_by_one(crowd):
        strings, spans = _settled(_strings(crowd))
        yield _dealt(strings, (strings["hash"] % np.uint64(parts)).astype(np.int64), 1)
        yield _dealt(spans, _doc_part(spans["doc"], parts), 2)

    def rows(held, bucket):
        order = np.argsort(bucket, kind="stable")
        values, first = np.unique(np.array(bucket)[order], return_index=True)
        pieces = [b"".join(held[i] for i in part) for part in np.split(order, first[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(values, pa.int32()), pa.array(np.zeros(len(values)), pa.int32()),
             pa.array(pieces, pa.binary())], names=["part", "kind", "packed"])

    return _parts(texts.unionByName(opened), parts).mapInArrow(fetch, PACKED)


def compare_open(texts: DataFrame, opened: DataFrame, parts: int) -> DataFrame:
    """Spans of the strings of 100 bytes at open suffixes that also start earlier."""
    def compare(batches):
        for part, runs in _grouped(batches):
            yield _passed_on(part, runs, {2: 0})
            found = []
            for run in (p for kind, p in runs if kind == 0):
                at = 0
                while at < len(run):
                    doc, start, size = np.frombuffer(run, "<i8", 3, at).tolist()
                    found.append((doc, start, run[at + 24:at + 24 + size]))
                    at += 24 + size
            strings = [_strings(found), *(_unpack(p, STRING) for kind, p in runs if kind == 1)]
            spans = _settled(np.concatenate(strings))[1]
            yield _dealt(spans, _doc_part(spans["doc"], parts), 0)

    return _parts(open_strings(texts, opened, parts), parts).mapInArrow(compare, PACKED)


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   batch_bytes: int = BATCH_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """(``key``, n_bytes, kept binary, spans) with repeated strings of 100 bytes removed.

    A byte goes if any string of 100 bytes that covers it also starts earlier: in a text
    with a smaller key, or further ahead in the same text. Strings never cross texts and
    are judged on the input. ``spans`` are the removed (start, end) byte ranges. Null
    texts count as empty. ``key`` is a unique integer without nulls.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts, batches = max(1, math.ceil(total / part_bytes)), max(1, math.ceil(total / batch_bytes))
    edges = sorted(set(docs.approxQuantile("id", [n / batches for n in range(1, batches)], 0.01))) if batches > 1 else []
    levels: list[tuple[int, DataFrame]] = []
    flags = None
    for low, high in zip([None, *edges], [*edges, None]):
        batch = docs if low is None else docs.where(F.col("id") >= low)
        array = suffix_array(batch if high is None else batch.where(F.col("id") < high), parts)
        found = merge_scan([level for _, level in levels], array, parts).checkpoint()
        flags = found if flags is None else flags.unionByName(found)
        if high is not None:
            size, merging = 1, [array.where("kind = 1")]
            while levels and levels[-1][0] == size:
                merging.append(levels.pop()[1])
                size *= 2
            levels.append((size, merge_levels(merging, parts)))
    texts = _packed_texts(docs, parts)
    border = compare_open(texts, flags.where("kind = 1"), parts)

    def cut(batches):
        rows = []
        for doc, data, spans in _texts_with_spans(batches):
            merged: list[dict] = []
            for start, end in zip(spans["start"].tolist(), np.minimum(spans["end"], len(data)).tolist()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc, len(data), kept, merged))
            if len(rows) == 500:
                yield packed(rows)
                rows = []
        if rows:
            yield packed(rows)

    def packed(rows):
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=[key, "n_bytes", "kept", "spans"])

    everything = texts.unionByName(flags.where("kind = 0")).unionByName(border)
    return _parts(everything, parts).mapInArrow(
        cut, f"`{key}` long, n_bytes long, kept binary, spans array<struct<start int, end int>>")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat earlier text, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
