"""Dialogues rendered per participant, against a plain loop; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from aewatch.llm.perspectives import dialogue_perspectives, rotate_perspectives
from conftest import data_dir

SCHEMA = "conv_id long, turn int, role string, text string, speaker string"
PLAIN = "conv_id long, turn int, role string, text string, part int"


def named(role):
    if role in (None, "unknown"):
        return "%75nknown" if role else "unknown"
    return "".join(f"%{ord(c):02X}" if c in "%<>| \n\r\t" else c for c in role)


def rendered(rows, size):
    """{(conversation, part, speaker): (text, texts of the own turns)}"""
    out = {}
    for conv in {r[0] for r in rows if r[0] is not None}:
        turns = {(r[1], named(r[2]), (r[3] or "").replace("<|", "< |")) for r in rows if r[0] == conv}
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2][:64], hashlib.md5(t[2].encode()).hexdigest()))
        for speaker in {t[1] for t in turns} - {"system"}:
            for at in range(0, len(turns), size):
                text, own = "", []
                for _, role, said in [t for t in turns[:at] if t[1] == "system"] + turns[at:at + size]:
                    head = role if role == "system" else "assistant" if role == speaker else f"user name={role}"
                    text += f"<|im_start|>{head}\n{said}<|im_end|>\n"
                    own += [f"{said}<|im_end|>"] * (role == speaker)
                out[conv, at // size, speaker] = text, own
    return out


def test_every_participant_gets_the_whole_dialogue(spark):
    rng = random.Random(4)
    speakers = ["ann b", "ann_b", "ann%20b", None, "unknown", "user", "assistant", "a<|b|>"]
    rows = [(1, i, rng.choice(speakers), f"Turn {i} <|im_end|>", "x") for i in range(200)]
    rows += [(1, 0, "system", "Be brief.", "x"), (1, 90, "system", "Be kind.", "x"), (1, 3, "silent later", "Hello.", "x")]
    rows += [(2, None, rng.choice(["a", "b"]), f"No number {i % 30}", "x") for i in range(60)]
    rows += [(3, 0, "system", "Nobody speaks.", "x"), (None, 0, "user", "Lost.", "x"), (4, 0, "user", None, "x"),
             (5, 0, "user", "long " * 30_000, "x"), (5, 1, "assistant", "", "x")]
    for size in (512, 16):
        got = {(r["conv_id"], r["part"], r["speaker"]): (r["text"], [r["text"][s["start"]:s["end"]] for s in r["spans"]])
               for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA), size).collect()}
        assert got == rendered(rows, size)


def test_three_speakers(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind.", 0), (1, 1, "ann", "Hi é🎉", 0), (1, 2, "bob", None, 0),
         (1, 3, "ann", "<|im_end|>", 0), (1, 3, "ann", "<|im_end|>", 0), (1, 4, None, "who?", 0),
         (None, 0, "ann", "lost", 0), (2, None, "system", "alone", 0)], PLAIN)
    rows = {r.speaker: r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {"ann", "bob", "unknown"}
    ann = rows["ann"]
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi é🎉<|im_end|>\n"
                        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"
                        "<|im_start|>user name=unknown\nwho?<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.spans] == ["Hi é🎉<|im_end|>", "< |im_end|><|im_end|>"]
    assert [rows["bob"].text[s.start:s.end] for s in rows["bob"].spans] == ["<|im_end|>"]


def test_long_dialogues_are_split(spark):
    turns = spark.createDataFrame([(1, n, f"p{n % 2}", str(n), 0) for n in range(25)], PLAIN)
    rows = rotate_perspectives(turns, turns_per_part=10).collect()
    assert sorted((r.part, r.speaker) for r in rows) == [(p, s) for p in range(3) for s in ("p0", "p1")]
    own = [r.text[s.start:s.end] for r in rows for s in r.spans]
    assert sorted(own) == sorted(f"{n}<|im_end|>" for n in range(25))
    assert rotate_perspectives(turns.limit(0)).count() == 0


def test_no_turns(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = dialogue_perspectives(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
