"""Removed bytes against a plain scan of all strings of 100 bytes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aewatch.llm import suffix_dedup


def plain_scan(texts):
    seen, out = set(), {}
    for key in sorted(texts):
        data, gone = (texts[key] or "").encode(), set()
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone.update(range(at, at + 100))
            seen.add(part)
        out[key] = len(data), bytes(b for i, b in enumerate(data) if i not in gone)
    return out


def corpus(seed):
    """Made-up texts that share passages, edges and runs of one character."""
    draw, texts = random.Random(seed), {}
    prose = lambda n: "".join(draw.choices("abcdé \n", k=n))
    shared = [prose(n) for n in (60, 95, 99, 100, 101, 130, 400)]
    for key in draw.sample(range(-500, 500), 150):
        texts[key] = "".join(draw.choice(shared) if draw.random() < 0.4 else prose(draw.randint(0, 150))
                             for _ in range(draw.randint(0, 5)))
    keys = list(texts)
    texts[keys[0]], texts[keys[1]], texts[keys[2]] = None, "", "x" * 350
    texts[keys[3]], texts[keys[4]] = "ab" * 200, "x" * 99
    for a, b in zip(keys[5:25], keys[30:]):
        at = draw.randint(0, len(texts[a]))
        texts[b] = texts[a][:at] + draw.choice(["", "!"]) + texts[a][at:]
    return texts


@pytest.mark.parametrize("batch_bytes", [1 << 30, 6_000])
def test_against_plain_scan(spark, batch_bytes):
    texts = corpus(batch_bytes % 97)
    rows = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, id int")
    got = suffix_dedup.remove_repeats(rows, batch_bytes=batch_bytes, part_bytes=8_000).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in got} == plain_scan(texts)
    for r in got:
        assert sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept)


def test_long_texts_are_sampled_alike_in_pieces(monkeypatch):
    data = "".join(random.Random(1).choices("abcde ", k=20_000)).encode() + b"x" * 900
    whole, _ = suffix_dedup.sampled_suffixes([(7, 0, 0, data)])
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 700)
    parts, _ = suffix_dedup.sampled_suffixes(list(suffix_dedup._pieces(7, data)))
    assert (np.sort(whole, order="at") == np.sort(parts, order="at")).all()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeats(rows).count() == 0


def test_repeats_within_a_task_are_settled_there(spark):
    footer = "".join(random.Random(3).choices("abcde ", k=900))
    rows = spark.range(4_000, numPartitions=2).selectExpr("id", f"concat(id, '{footer}') AS text")
    shuffled = suffix_dedup.suffix_array(rows, 4).where("kind = 1").selectExpr("sum(length(packed))").first()[0]
    once = suffix_dedup.suffix_array(rows.limit(1), 4).where("kind = 1").selectExpr("sum(length(packed))").first()[0]
    # Only the suffixes near the number in front differ between the texts.
    assert shuffled < 4_000 * once / 4
    got = suffix_dedup.remove_repeats(rows, key="id")
    assert got.where("octet_length(kept) > 8").count() == 1


@pytest.mark.parametrize("batch_bytes", [1 << 30, 60_000])
def test_passage_in_many_surroundings_spreads_over_the_buckets(spark, batch_bytes):
    """A passage that every text holds between bytes of its own; all made up."""
    draw = random.Random(6)
    prose = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage, edge = prose(130), prose(70)
    texts = {n: prose(90) + passage + prose(90) + edge + prose(40) for n in range(600)}
    texts |= {n: texts[n - 600][40:] for n in range(600, 620)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = suffix_dedup.remove_repeats(rows, batch_bytes=batch_bytes, part_bytes=16_000).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in got} == plain_scan(texts)

    docs, parts = rows.select(F.col("doc_id").alias("id"), "text"), 16
    array = suffix_dedup.suffix_array(docs, parts)
    opened = suffix_dedup.merge_scan([], array, parts).where("kind = 1")
    dealt = suffix_dedup.open_strings(suffix_dedup._packed_texts(docs, parts), opened, parts)
    for table in (array.where("kind = 1"), dealt.where("kind < 2")):
        sizes = [r[1] for r in table.groupBy("part").agg(F.sum(F.length("packed"))).collect()]
        assert len(sizes) == parts and max(sizes) < 2 * sum(sizes) / parts
