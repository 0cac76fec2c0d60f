"""Fingerprints, partition plans and groups against brute force."""

import random

import numpy as np
import xxhash

from aewatch.llm import simhash
from aewatch.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint():
    for text in ("", None, "One", "one TWO", "a b c a b c a b c", "É é\tx\ny z " * 9):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_plan_covers_every_close_pair():
    draw = random.Random(5)
    for n, bias in ((10, 0.5), (10**6, 0.5), (10**10, 0.9)):
        bits = (np.random.default_rng(1).random((2000, 64)) < bias).astype(float)
        parts = simhash.plan_parts(n, bits.T @ bits * (n / 2000), 3)
        for _ in range(500):
            flipped = sum(1 << b for b in draw.sample(range(64), 3))
            assert any((flipped & p.mask).bit_count() <= p.threshold for p in parts)


def near_copies(n, seed):
    """Made-up fingerprints: some random, some a few flips from one another."""
    draw, prints = random.Random(seed), [random.Random(seed).getrandbits(64)]
    while len(prints) < n:
        base = draw.choice(prints) if draw.random() < 0.7 else draw.getrandbits(64)
        prints.append(base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    return dict(enumerate(dict.fromkeys(prints)))


def test_links_connect_all_close_nodes(spark):
    prints = near_copies(400, 2)
    nodes = spark.createDataFrame([(simhash._signed(p), k) for k, p in prints.items()], "fp long, node long")
    want = brute_components(prints, 3)
    for group_rows in (4096, 8):
        got = {r.node: r.component for r in connected_components(simhash.find_links(nodes, 3, group_rows)).collect()}
        assert {k: got.get(k, k) for k in prints} == want


def test_groups_of_texts(spark):
    rows = [(5, "same text here now"), (3, "same text here now"), (7, None), (9, ""), (8, "quite another line"),
            (9, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fp int")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (7, 7), (8, 8), (9, 7), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
