"""Extraction against a direct, loop-based statement of the same rules on random notes.

The notes are made up for the test: random sequences of vocabulary phrases,
negation words, punctuation and filler words in random case.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from aewatch.config import DEFAULT_CONFIG as CFG
from aewatch.functions.text import tokenize
from aewatch.operators import text

WORDS = (list(CFG.ae_synonyms) + [d for d in CFG.drugs] + list(CFG.severity_terms)
         + list(CFG.pre_negations) + list(CFG.post_negations) + list(CFG.pseudo_negations)
         + [".", "!", "?", "but", "however", ",", "and", "in", "the", "patient", "x", "mildly",
            "grade3", "rash-like", "N/V", "n/vx", "life-threatening", "—", " "])


def _phrases():
    out = []
    for s, c in CFG.ae_synonyms.items():
        out.append(("AE", tuple(tokenize(s)), s, c, None))
    for d in CFG.drug_phrases:
        out.append(("DRUG", tuple(tokenize(d)), d, d, None))
    for s, g in CFG.severity_terms.items():
        out.append(("SEV", tuple(tokenize(s)), s, None, g))
    for cls, words in (("PRE", CFG.pre_negations), ("POST", CFG.post_negations),
                       ("PSEUDO", CFG.pseudo_negations), ("TERM", CFG.scope_terminators)):
        out += [(cls, tuple(tokenize(w)), w, None, None) for w in words]
    return out


PHRASES = _phrases()


def expected_mentions(note: str):
    """The extraction rules written as plain loops over one note."""
    toks = tokenize(note)
    occ = [(i, i + len(p[1]), p) for i in range(len(toks)) for p in PHRASES
           if tuple(toks[i:i + len(p[1])]) == p[1]]
    ents = [o for o in occ if o[2][0] in ("AE", "DRUG")]

    def dominated(c):
        return any(d[0] < c[1] and c[0] < d[1] and ((d[1] - d[0]) > (c[1] - c[0]) or (
            (d[1] - d[0]) == (c[1] - c[0]) and d[0] < c[0])) for d in ents)

    ents = [c for c in ents if not dominated(c)]
    sevs = [o for o in occ if o[2][0] == "SEV"]
    pseudo = [o for o in occ if o[2][0] == "PSEUDO"]
    bounds = [o[0] for o in occ if o[2][0] == "TERM"]

    def live(cls):
        return [o for o in occ if o[2][0] == cls
                and not any(p[0] <= o[0] and o[1] <= p[1] for p in pseudo)]

    pre, post = live("PRE"), live("POST")
    out = []
    for s, e, p in ents:
        if p[0] == "AE":
            neg = any(t[1] <= s and not any(t[1] <= b < s for b in bounds) for t in pre) or \
                any(t[0] >= e and not any(e <= b < t[0] for b in bounds) for t in post)
            if neg:
                continue
            after = sorted(v for v in sevs if 0 <= v[0] - e <= 4)
            before = sorted(v for v in sevs if 0 <= s - v[1] <= 2)
            link = after[0] if after else (before[0] if before else None)
            grade = link[2][4] if link else None
            term = link[2][2] if link else None
        else:
            grade = term = None
        out.append((p[0], s, e, grade, term))
    return out


def _random_note(rng):
    parts = []
    for _ in range(rng.randint(0, 25)):
        w = rng.choice(WORDS)
        w = w.upper() if rng.random() < 0.2 else (w.capitalize() if rng.random() < 0.2 else w)
        parts.append(w)
        parts.append(rng.choice([" ", " ", "  ", "\t", "\n", ""]) if w not in (".", ",") else " ")
    return "".join(parts)


def test_random_notes_match_loop_rules(spark):
    rng = random.Random(11)
    notes = [_random_note(rng) for _ in range(400)]
    df = spark.createDataFrame([(f"n{i}", "p", dt.datetime(2024, 1, 1), t)
                                for i, t in enumerate(notes)],
                               "note_id string, patient_id string, timestamp timestamp, "
                               "note_text string")
    annotated = text.annotate(df)
    spans = {(r["note_id"], r["start"], r["end"]): r for r in
             text.entity_spans(annotated).collect()}
    links = {(r["note_id"], r["start"], r["end"]): r for r in
             text.severity_links(annotated).collect()}
    negs = {(r["note_id"], r["start"], r["end"]): r["negated"] for r in
            text.negation_flags(annotated).collect()}
    got, want = Counter(), Counter()
    for key, r in spans.items():
        if r["label"] == "AE" and negs[key]:
            continue
        link = links.get(key)
        got[(key[0], r["label"], key[1], key[2], link["severity_grade"] if link else None,
             link["severity_term"] if link else None)] += 1
    for i, t in enumerate(notes):
        for cls, s, e, g, term in expected_mentions(t):
            want[(f"n{i}", cls, s, e, g, term)] += 1
    assert sum(want.values()) > 200
    assert got == want
    n_mentions = text.extract_mentions(df).count()
    assert n_mentions == sum(want.values())
