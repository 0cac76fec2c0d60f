"""Event-free time against a case worked out by hand and the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from aewatch.operators import survival
from aewatch.plans import jobs
from aewatch.sources import loaders
from compare import assert_same_rows
from conftest import data_dir

AT = lambda day, hour=0: dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)


def test_short_follow_up_is_censored(spark):
    patients = spark.createDataFrame(
        [(p, 60.0, None, ["Cisplatin"] if p != "e" else ["Letrozole", "Cisplatin"], None) for p in "abcdef"], loaders.PATIENTS_SCHEMA)
    notes = spark.createDataFrame([(p, AT(0, 6)) for p in "abcde"] + [("a", AT(9)), ("b", AT(3))],
                                  "patient_id string, timestamp timestamp")
    events = spark.createDataFrame([
        ("a", AT(0, 6), 4, None), ("a", AT(5, 6), 3, None), ("a", AT(5, 6), 3, None), ("a", AT(8), 5, None),
        ("b", AT(4, 7), 2, None), ("c", AT(5, 5), 3, None), ("d", AT(7, 6), 3, None), ("f", AT(1), 5, None)], loaders.EVENTS_SCHEMA)
    got = sorted(map(tuple, survival.event_free_time(patients, notes, events).collect()))
    # Days: a 5 failed, b 4 censored, c 4 failed, d 7 failed, e 0 censored; f has no notes.
    assert [r[:4] for r in got] == [("Cisplatin", 4, 4, 1), ("Cisplatin", 5, 2, 1), ("Cisplatin", 7, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([0.75, 0.375, 0.0])


def test_event_free_time_equals_sql(spark):
    assert_same_rows(jobs.run_event_free_time(spark, data_dir("sf0.01")), survival.EVENT_FREE_TIME_SQL, data_dir("sf0.01"))
