"""Repairs against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

from aewatch.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string"
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def searched(rows):
    """(blank, duplicate, truncated, illegal, cost, audit, lines) by uniform-cost search."""
    rows = sorted(((r[1], r[2] or " ", r[3] or " ") for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append("b" if not text.strip(" \t\n\v\f\r") else "d" if (role, text) in seen
                      else "" if re.search(r"[.!?][ \t\n\v\f\r]*\Z", text) else "t")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, speaker, lines = heappop(heap)
        if at == len(rows) and speaker in (0, 3):
            return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, "\n".join(lines)
        if (at, speaker) in done:
            continue
        done.add((at, speaker))
        options = [("I", 2, r, "", at) for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            heappush(heap, (cost + 3, audit + "D", at + 1, speaker, lines))
            if faults[at] in ("", "t"):
                late = faults[at] == "t"
                options += [("K", late, role, text, at + 1)]
                options += [("R", 2 + late, r, text, at + 1) for r in ("user", "assistant")]
        for letter, extra, role, text, after in options:
            if (speaker, role[:1]) in FOLLOWS:
                heappush(heap, (cost + extra, audit + letter, after, FOLLOWS[speaker, role[:1]], (*lines, f"{role}:{text}")))


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(7)
    texts = ["Good day.", "And then", "Is it so?", " \t", "", None, "Yes!\n"]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "tool", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.", "extra")
            for conv in range(40) for i in range(rng.randrange(1, 14))]
    # One speaker only, so that no two paths ever meet again.
    rows += [(99, i, "user", f"Line {i}.", "extra") for i in range(30)]
    plans, repaired = repair_conversations(spark.createDataFrame(rows + [(None, 1, "user", "Lost.", "x")], SCHEMA), stretch=4)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    got = {r["conv_id"]: r for r in plans.collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        *counts, lines = searched([x for x in rows if x[0] == conv])
        assert [r[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")] == counts
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()


def test_gaps_and_copies(spark):
    rows = [(1, 2, "user", "Hi.", ""), (1, 5, "assistant", "Hello.", ""), (2, None, "user", "Hi.", "")]
    rows += [(3, 0, "user", "Again.", "")] * 500 + [(3, 1, "assistant", "A" * 100_000 + ".", "")]
    plans = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA))[0].collect()}
    assert [plans[c]["gaps"] for c in (1, 2, 3)] == [2, 0, 0]
    assert plans[3]["duplicate"] == 499 and plans[3]["audit"] == "K" + "D" * 499 + "K"


def test_no_conversations(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert plans.count() == 0 and repaired.count() == 0 and conversation_digests(repaired).count() == 0
