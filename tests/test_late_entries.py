"""Effects of late entries against rows rebuilt from what was entered by then; all rows are made up."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random
from collections import Counter

from aewatch.config import DEFAULT_CONFIG
from aewatch.operators.late_entries import WAITS, changes_after_scoring, late_entry_effect
from aewatch.sources import loaders

START = dt.datetime(2024, 1, 1)
NOTES = "note_id string, patient_id string, timestamp timestamp, entered_at timestamp"
MENTIONS = "patient_id string, timestamp timestamp, entered_at timestamp, entity_type string, severity_grade int"
DAY = dt.timedelta(days=1)


def made_up(rng):
    notes, mentions, events = [], [], []
    for i in range(160):
        patient, at = rng.choice("aaab"), START + dt.timedelta(hours=12 * rng.randrange(500))
        entered = at + dt.timedelta(hours=1) + rng.choice([0, 0, 0, 1, 6, 40, 120]) * DAY
        for _ in range(2 if rng.random() < 0.1 else 1):
            notes.append((f"n{i % 150:03}", patient, at, entered))
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                mentions.append((patient, at, entered, rng.choice(["AE", "AE", "DRUG"]), rng.choice([None, 1, 3, 4])))
            entered += 3 * DAY
    for _ in range(25):
        at = START + dt.timedelta(hours=6 * rng.randrange(1000))
        events.append((rng.choice("ab"), at, rng.choice([2, 3, 5]), at + rng.choice([0, 1, 35, 50]) * DAY))
    return notes, mentions, events


def inputs(note, notes, mentions):
    """The feature values of a note that depend on other rows."""
    note_id, patient, at, entered = note
    own = [(m[1], m[4] or 0) for m in mentions if m[0] == patient and m[3] == "AE" and m[1] < at]
    window = sorted(m for m in own if m[0] >= at - 90 * DAY)
    before = [n[2] for n in notes if n[1] == patient and (n[2], n[0], n[3]) < (at, note_id, entered)]
    since = lambda times: (at - max(times)).days if times else -1
    return window, since([m[0] for m in own]), since([m[0] for m in own if m[1] >= 3]), since(before)


def label(note, events):
    return any(e[0] == note[1] and e[2] >= 3 and note[2] < e[1] <= note[2] + 30 * DAY for e in events)


def test_counts_equal_rows_rebuilt_at_each_moment(spark):
    notes, mentions, events = made_up(random.Random(5))
    want = Counter()
    for note in notes:
        for wait in WAITS:
            by, due = note[3] + wait * DAY, max(note[3], note[2] + 30 * DAY) + wait * DAY
            changed = inputs(note, notes, mentions) != inputs(
                note, [n for n in notes if n[3] <= by], [m for m in mentions if m[2] <= by])
            late = label(note, events) and not label(note, [e for e in events if e[3] <= due])
            for name, hit in (("rows", True), ("inputs", changed), ("target", late), ("both", changed or late)):
                want[note[3].date().replace(day=1), wait, name] += hit
    tables = (spark.createDataFrame(notes, NOTES), spark.createDataFrame(mentions, MENTIONS),
              spark.createDataFrame(events, loaders.EVENTS_SCHEMA))
    for target_rows in (2_000_000, 20):
        cfg = dataclasses.replace(DEFAULT_CONFIG, slice_target_rows=target_rows)
        got = Counter()
        for r in late_entry_effect(changes_after_scoring(*tables, cfg)).collect():
            for name, value in zip(("rows", "inputs", "target", "both"), tuple(r)[2:]):
                got[r["month"], r["wait_days"], name] += value
        assert got == want
