"""Drug details against a plain parser; the notes are made up for the test."""

from __future__ import annotations

import re

from aewatch.operators.dosing import drug_dosing

CASES = {
    "Cisplatin 75 mg/m2 IV every 3 weeks x 6 weeks.": (75.0, "mg/m2", 21.0, 42),
    "cisplatin 2.5MG twice \t daily for 1 day": (2.5, "mg", 0.5, 1),
    "Cisplatin weekly, 1,000 mg": (None, None, 7.0, None),
    "Cisplatin. 50 mg daily": (None, None, None, None),
    "Cisplatin\n50 mg": (None, None, None, None),
    "Cisplatin for 10 min, 3 mg/kg q2w for 10 days; 5 mg": (3.0, "mg/kg", 14.0, 10),
    "Cisplatin 5 mgs then 250mcg every 1 day": (250.0, "mcg", 1.0, None),
    "Cisplatin q10d BID x 99999999999 weeks": (None, None, 10.0, None),
    "Cisplatin 1 g forbid daily": (1.0, "g", 1.0, None),
    "Cisplatin": (None, None, None, None),
    "Cisplatin " + "infused slowly " * 5_000 + "4 mg": (4.0, "mg", None, None),
}
SCHEMA = "note_id string, patient_id string, timestamp timestamp, note_text string"


def test_details_are_read_up_to_the_end_of_the_item(spark):
    notes = spark.createDataFrame([(str(i), "p", None, t) for i, t in enumerate(CASES)], SCHEMA)
    got = {int(r["note_id"]): tuple(r)[5:] for r in drug_dosing(notes).collect()}
    assert got == dict(enumerate(CASES.values()))


def test_each_drug_has_its_own_details(spark):
    notes = spark.createDataFrame([("a", "p", None, "On Paclitaxel 80 mg weekly, Letrozole daily and cisplatin 20 mg.")], SCHEMA)
    got = [tuple(r)[3:8] for r in drug_dosing(notes).orderBy("start").collect()]
    assert got == [(1, "paclitaxel", 80.0, "mg", 7.0), (6, "letrozole", None, None, 1.0), (9, "cisplatin", 20.0, "mg", None)]
    assert not re.search("mg", str(got[1]))
