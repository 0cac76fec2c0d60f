"""Fixed patterns on odd texts, and held-out accuracy of the randomness model.

All credentials here are made up for the tests.
"""

import random

from aewatch.llm import secret_scan as scan

WORDS = ["request", "handler", "customer", "index", "temporary", "buffer", "connection", "update"]


def made_up(seed):
    draw = random.Random(seed)
    names = ["_".join(draw.choices(WORDS, k=3)) for _ in range(1500)]
    keys = ["".join(draw.choices(draw.choice(scan.ALPHABETS), k=32)) for _ in range(1500)]
    return [(t, False) for t in names] + [(t, True) for t in keys]


def test_model_separates_unseen_tokens():
    model = scan.train_model(made_up(1))
    unseen = made_up(2)
    right = sum(model.is_random(t) == label for t, label in unseen)
    assert right / len(unseen) > 0.99


def test_unlabelled_keys_do_not_hide_each_other():
    draw = random.Random(5)
    keys = ["".join(draw.choices(scan.ALPHABETS[0], k=40)) for _ in range(400)]
    model = scan.train_model(made_up(1) + [(k, False) for k in keys[:200]])
    assert sum(map(model.is_random, keys)) > 0.99 * len(keys)
    assert not any(model.is_random(t) for t, label in made_up(2) if not label)


def test_patterns():
    text = "PASSWORD: token=abcdef x api_key = 'abc' AKIA" + "A1" * 8 + " " + "0f" * 12 + " passwd:ſecret99"
    found = [(scan.KINDS[k], text[s:e]) for s, k, e in sorted(scan.base_spans(text))]
    assert found == [("assign", "PASSWORD: token=abcdef"), ("access", "AKIA" + "A1" * 8),
                     ("hex", "0f" * 12)]
    # A match that is dropped still uses up its characters.
    assert scan.base_spans("secret: token: abcdef") == []
    assert scan.base_spans("ſecret: abcdefgh") == []


def test_spans_and_redaction(spark):
    model = scan.train_model(made_up(1))
    key = "q7Rk2LmX9vTb4WzN8pYc3HdJ6sFg"
    docs = spark.createDataFrame(
        [(1, "é🎉 " + key + " end", 0), (2, None, 0), (3, "", 0), (4, "token=abcdef0123456789abcdef012345", 0),
         (5, "nothing here", 0)], "doc_id long, text string, secrets int")
    rows = {r.doc_id: r.secrets for r in scan.find_secrets(docs, model).collect()}
    assert [tuple(s) for s in rows[1]] == [("markov", 3, 3 + len(key))]
    assert rows[2] == rows[3] == rows[5] == []
    assert [s.kind for s in rows[4]] == ["assign", "hex"]
    clean = {r.doc_id: r.text for r in scan.redact(scan.find_secrets(docs, model)).collect()}
    assert clean == {1: "é🎉 [REDACTED] end", 2: None, 3: "", 4: "[REDACTED]", 5: "nothing here"}
