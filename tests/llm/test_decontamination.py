"""Indexed window search against a scan of every document for every window."""

import random
import re

from aewatch.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    words, hit, found = lowered(text), set(), set()
    for item, passage in items:
        own = lowered(passage)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at:at + window]
            for start in range(len(words) - len(part) + 1):
                if words[start:start + len(part)] == part:
                    hit.update(range(start, start + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_against_brute_force(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices(["a", "B", "c-d", "É", "7"], k=n))
    items = [(f"i{n}", text(draw.randint(1, 9))) for n in range(12)]
    items += [("i0", items[0][1]), ("empty", ""), ("none", None), ("dots", "..."), ("twin", items[1][1])]
    docs = [(n, text(draw.randint(0, 60))) for n in range(60)] + [(98, None), (99, "")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, overlap int")
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = {d: brute_force(t, items, 5) for d, t in docs}
    for block_words in (1_000_000, 12):
        rows = dec.match_benchmark(frame, bench, window=5, block_words=block_words).collect()
        got = {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in rows}
        assert got == want


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    row = dec.match_benchmark(docs, none).first()
    assert tuple(row.overlap) == (2, 0, [])


def test_missing_and_repeated_ids_in_several_blocks(spark):
    docs = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "x y z"), (7, "x y z"), (None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(f"i{n}", t) for n, t in enumerate(["a b c", "d e f", "p q r", "s t u"])],
                                  "item_id string, text string")
    for block_words in (1_000_000, 1):
        rows = dec.match_benchmark(frame, bench, window=3, block_words=block_words).collect()
        got = sorted(((r.doc_id, r.text, r.overlap.n_hit, r.overlap["items"]) for r in rows), key=str)
        assert got == sorted(((d, t, 6 if t and "a" in t else 0, ["i0", "i1"] if t and "a" in t else [])
                              for d, t in docs), key=str)
