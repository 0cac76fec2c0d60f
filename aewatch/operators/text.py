"""Text extraction: notes -> adverse-event and drug mentions.

Everything runs per note row inside one narrow stage with built-in array
expressions (``regexp_extract_all``, ``transform``, ``filter``, ``exists``), so
extraction scales with the number of notes, shuffles nothing and never leaves
the JVM. The steps:

1. ``tokens``: lower-cased tokens; ``pieces``: the same tokens of the original
   text with their leading white space (to give back the covered text).
2. ``cands``: every run of tokens equal to a vocabulary phrase, found by a
   hash-set test on the first token and map lookups of 1..k token keys.
3. ``entities``: adverse-event and drug candidates not dominated by an
   overlapping longer (or equally long and earlier) candidate.
4. Severity linking by token distance, NegEx-style negation within sentence
   scopes, and normalisation of the covered text to a concept.

Vocabularies come from :class:`aewatch.config.AEConfig`, so users extend the
extractor by configuration. Spans from a user's own entity model can replace
step 3 (:func:`mentions_from_spans`).
"""

from __future__ import annotations

import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aewatch.config import DEFAULT_CONFIG, AEConfig
from aewatch.functions.text import (
    AE, DOTTED_I, DOTTED_I_STAND_IN, DRUG, ENTITY_CLASSES, LEADING_SPACE, PIECE_PATTERN, POST_NEG, PRE_NEG,
    PSEUDO_NEG, SEVERITY, TERMINATOR, TOKEN_PATTERN, compile_vocabulary,
)

MENTION_COLUMNS = ("note_id", "patient_id", "timestamp", "entity_type", "entity_text",
                   "entity_text_original", "severity_grade", "severity_term")
MENTIONS_SCHEMA = ("note_id string, patient_id string, timestamp timestamp, entity_type string, "
                   "entity_text string, entity_text_original string, severity_grade int, "
                   "severity_term string")

_PAYLOAD_TYPE = "struct<cls:string,phrase:string,concept:string,grade:int>"


def _lookup_maps(cfg: AEConfig):
    """Per phrase length k: the space-joined token keys, and a map from them to phrases."""
    by_len: dict[int, dict[str, list]] = defaultdict(lambda: defaultdict(list))
    for p in compile_vocabulary(cfg):
        by_len[len(p.tokens)][p.key].append(p)
    firsts = sorted({key.split(" ")[0] for m in by_len.values() for key in m})
    maps = {}
    for k, entries in sorted(by_len.items()):
        table = {key: [{"cls": p.cls, "phrase": p.phrase, "concept": p.concept, "grade": p.grade}
                       for p in phrases] for key, phrases in sorted(entries.items())}
        # One literal for the whole table: thousands of phrases stay one expression.
        maps[k] = list(table), F.from_json(F.lit(json.dumps(table)),
                                           f"map<string,array<{_PAYLOAD_TYPE}>>")
    return firsts, maps


def _candidates(tokens: Column, cfg: AEConfig) -> Column:
    """Array of every phrase occurrence: struct(start, end, cls, phrase, concept, grade)."""
    firsts, maps = _lookup_maps(cfg)
    n = F.size(tokens)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    starts = F.filter(positions, lambda i: F.element_at(tokens, i + 1).isin(firsts))
    empty = F.array().cast(f"array<{_PAYLOAD_TYPE}>")

    def at(i):
        parts = []
        for k, (keys, m) in maps.items():
            key = (F.element_at(tokens, i + 1) if k == 1 else
                   F.array_join(F.slice(tokens, i + 1, k), " "))
            # A map is searched entry by entry, a literal set by hash.
            hits = F.when(key.isin(keys), F.try_element_at(m, key)).otherwise(empty)
            if k > 1:
                hits = F.when(i + k <= n, hits).otherwise(empty)
            parts.append(F.transform(hits, _placed(i, k)))
        return reduce(F.concat, parts) if len(parts) > 1 else parts[0]

    return F.flatten(F.transform(starts, at))


def _placed(i: Column, k: int):
    """Unary lambda turning a phrase payload into an occurrence at [i, i + k)."""
    def place(p: Column) -> Column:
        return F.struct(i.alias("start"), (i + F.lit(k)).alias("end"), p["cls"].alias("cls"),
                        p["phrase"].alias("phrase"), p["concept"].alias("concept"),
                        p["grade"].alias("grade"))
    return place


def _of_class(cands: Column, *classes: str) -> Column:
    return F.filter(cands, lambda c: c["cls"].isin(list(classes)))


def _length(c) -> Column:
    return c["end"] - c["start"]


def _entities(cands: Column) -> Column:
    """AE and drug candidates that no overlapping candidate dominates."""
    pool = _of_class(cands, *ENTITY_CLASSES)
    return F.filter(pool, lambda c: ~F.exists(pool, lambda d: (
        (d["start"] < c["end"]) & (c["start"] < d["end"]) & (
            (_length(d) > _length(c)) | ((_length(d) == _length(c)) & (d["start"] < c["start"]))))))


def _covered(pieces: Column, start: Column, end: Column) -> Column:
    """The note's own characters of tokens [start, end)."""
    joined = F.replace(F.array_join(F.slice(pieces, start + 1, end - start), ""),
                       F.lit(DOTTED_I_STAND_IN), F.lit(DOTTED_I))
    return F.regexp_replace(joined, LEADING_SPACE, "")


def spread(notes: DataFrame) -> DataFrame:
    """Notes over at least as many partitions as the cluster has cores.

    Extraction is the most CPU-heavy step per row. An export stored as one
    large row group is read by a single task, so such input is shuffled out
    first; input that is already split (the normal case for large tables) is
    left alone, so no shuffle is added at scale.
    """
    if notes.isStreaming:
        return notes
    target = notes.sparkSession.sparkContext.defaultParallelism
    if notes.rdd.getNumPartitions() < target:
        return notes.repartition(target)
    return notes


def annotate(notes: DataFrame, cfg: AEConfig = DEFAULT_CONFIG,
             user_spans: str | None = None) -> DataFrame:
    """Notes plus the per-note arrays every text operator reads.

    Adds ``tokens``, ``pieces``, ``entities`` (array of span structs with
    label, phrase, covered text, surface, concept, negation and linked
    severity) and ``severities`` (array of severity phrase occurrences).
    With ``user_spans`` naming an array<struct<start, end, cls>> column, the
    entity spans are taken from it instead of the dictionary matcher.
    """
    text = F.col("note_text")
    base_cols = [c for c in notes.columns if c != user_spans]
    with_tokens = spread(notes).select(
        "*",
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0).alias("tokens"),
        F.regexp_extract_all(F.replace(text, F.lit(DOTTED_I), F.lit(DOTTED_I_STAND_IN)),
                             F.lit(PIECE_PATTERN), 0).alias("pieces"),
    )
    keep = [*base_cols, "tokens", "pieces"]
    with_cands = with_tokens.withColumn("_cands", _candidates(F.col("tokens"), cfg))
    cands, tokens = F.col("_cands"), F.col("tokens")
    if user_spans is None:
        ents = _entities(cands)
    else:
        ents = F.transform(
            F.filter(user_spans, lambda s: (s["start"] >= 0) & (s["start"] < s["end"])
                     & (s["end"] <= F.size(tokens))),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                               s["cls"].alias("cls"), F.array_join(
                                   F.slice(tokens, s["start"] + 1, s["end"] - s["start"]),
                                   " ").alias("phrase")))

    def unless_pseudo(cls):
        return F.filter(_of_class(cands, cls), lambda t: ~F.exists(
            _of_class(cands, PSEUDO_NEG),
            lambda p: (p["start"] <= t["start"]) & (t["end"] <= p["end"])))

    staged = with_cands.select(
        *keep,
        ents.alias("_ents"),
        F.transform(_of_class(cands, SEVERITY), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"),
            s["phrase"].alias("term"), s["grade"].alias("grade"))).alias("severities"),
        unless_pseudo(PRE_NEG).alias("_pre"),
        unless_pseudo(POST_NEG).alias("_post"),
        F.transform(_of_class(cands, TERMINATOR), lambda b: b["start"]).alias("_bounds"),
    )
    sev, pre, post, bounds = (F.col("severities"), F.col("_pre"), F.col("_post"),
                              F.col("_bounds"))
    syn = F.from_json(F.lit(json.dumps(dict(sorted(cfg.ae_synonyms.items())))), "map<string,string>")

    def no_bound(lo, hi):
        return ~F.exists(bounds, lambda b: (b >= lo) & (b < hi))

    def span(e):
        negated = (
            F.exists(pre, lambda t: (t["end"] <= e["start"]) & no_bound(t["end"], e["start"]))
            | F.exists(post, lambda t: (t["start"] >= e["end"]) & no_bound(e["end"], t["start"]))
        )
        after = F.array_min(F.filter(sev, lambda v: (v["start"] - e["end"] >= 0)
                                     & (v["start"] - e["end"] <= cfg.link_after_max)))
        before = F.array_min(F.filter(sev, lambda v: (e["start"] - v["end"] >= 0)
                                      & (e["start"] - v["end"] <= cfg.link_before_max)))
        link = F.coalesce(after, before)
        is_ae = e["cls"] == F.lit(AE)
        return F.struct(
            e["start"].alias("start"), e["end"].alias("end"), e["cls"].alias("label"),
            e["phrase"].alias("phrase"),
            _covered(F.col("pieces"), e["start"], e["end"]).alias("covered"),
            (is_ae & negated).alias("negated"),
            F.when(is_ae, link["grade"]).alias("severity_grade"),
            F.when(is_ae, link["term"]).alias("severity_term"),
        )

    def normalise(s):
        surface = F.trim(F.lower(s["covered"]))
        concept = F.when(s["label"] == F.lit(AE),
                         F.coalesce(F.try_element_at(syn, surface), surface)).otherwise(surface)
        return s.withField("surface", surface).withField("concept", concept)

    spans = staged.select(*keep, "severities", F.transform(F.col("_ents"), span).alias("_spans"))
    return spans.select(*keep, "severities",
                        F.transform(F.col("_spans"), normalise).alias("entities"))


def _unnest(annotated: DataFrame, array_col: str, *keep: str) -> DataFrame:
    """One row per element of a per-note span array, with the ``keep`` columns.

    An outer generator plus a filter on its output: an inner generator makes
    Catalyst infer a ``size(array) > 0`` filter and push it below the
    projections, where the whole extraction expression would be inlined and
    evaluated again inside the array lambdas.
    """
    return (annotated.select(*keep, F.inline_outer(array_col))
            .where(F.col("start").isNotNull()))


def note_tokens(notes: DataFrame) -> DataFrame:
    """One row per note row and token: (note_id, pos, token)."""
    toks = F.regexp_extract_all(F.lower(F.col("note_text")), F.lit(TOKEN_PATTERN), 0)
    return (notes.select("note_id", F.posexplode_outer(toks).alias("pos", "token"))
            .where(F.col("pos").isNotNull())
            .select("note_id", F.col("pos").cast("int"), "token"))


def entity_spans(annotated: DataFrame) -> DataFrame:
    """Non-overlapping AE and drug spans: (note_id, start, end, label, phrase)."""
    return _unnest(annotated, "entities", "note_id").select(
        "note_id", "start", "end", "label", "phrase")


def severity_spans(annotated: DataFrame) -> DataFrame:
    """Every severity phrase occurrence: (note_id, start, end, term, grade)."""
    return _unnest(annotated, "severities", "note_id")


def severity_links(annotated: DataFrame) -> DataFrame:
    """Linked severity per AE span: (note_id, start, end, severity_grade, severity_term)."""
    return (_unnest(annotated, "entities", "note_id").where(F.col("label") == AE)
            .select("note_id", "start", "end", "severity_grade", "severity_term"))


def negation_flags(annotated: DataFrame) -> DataFrame:
    """Negation per AE span: (note_id, start, end, negated)."""
    return (_unnest(annotated, "entities", "note_id").where(F.col("label") == AE)
            .select("note_id", "start", "end", "negated"))


def normalize_terms(annotated: DataFrame) -> DataFrame:
    """Distinct (label, surface) -> concept over all entity spans."""
    return (_unnest(annotated, "entities")
            .select("label", "surface", "concept").distinct())


def _mentions(annotated: DataFrame, keep_negated: bool, *keep: str) -> DataFrame:
    spans = _unnest(annotated, "entities", "note_id", "patient_id", "timestamp", *keep)
    if not keep_negated:
        spans = spans.where(~F.col("negated"))
    return spans.select(
        "note_id", "patient_id", "timestamp",
        F.col("label").alias("entity_type"),
        F.col("concept").alias("entity_text"),
        F.col("covered").alias("entity_text_original"),
        F.col("severity_grade").cast("int").alias("severity_grade"),
        F.col("severity_term").alias("severity_term"), *keep,
    )


def extract_mentions(notes: DataFrame, cfg: AEConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()) -> DataFrame:
    """Affirmed AE and drug mentions of every note row (the mentions table).

    Further columns of the notes named in ``keep`` follow.
    """
    return _mentions(annotate(notes, cfg), False, *keep)


def extraction_counts(annotated: DataFrame) -> DataFrame:
    """One row: notes processed, affirmed / negated AE spans, drug spans."""
    per_note = annotated.select(
        F.size(F.filter("entities", lambda s: (s["label"] == AE) & ~s["negated"])).alias("a"),
        F.size(F.filter("entities", lambda s: (s["label"] == AE) & s["negated"])).alias("n"),
        F.size(F.filter("entities", lambda s: s["label"] == DRUG)).alias("d"),
    )
    return per_note.agg(
        F.count(F.lit(1)).cast("long").alias("notes_processed"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("affirmed_ae"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("negated_ae"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("drug_mentions"),
    )


def annotation_audit(annotated: DataFrame) -> DataFrame:
    """Every entity and severity span per note row, negated ones included."""
    ents = _unnest(annotated, "entities", "note_id").select(
        "note_id", F.col("label").alias("kind"), "start", "end", "covered",
        F.when(F.col("label") == AE, F.col("negated")).otherwise(F.lit(False)).alias("negated"),
        F.col("severity_grade").cast("int").alias("severity_grade"),
        F.col("concept").alias("concept"))
    sevs = _unnest(annotated, "severities", "note_id", "pieces").select(
        "note_id", F.lit(SEVERITY).alias("kind"), "start", "end",
        _covered(F.col("pieces"), F.col("start"), F.col("end")).alias("covered"),
        F.lit(None).cast("boolean").alias("negated"),
        F.col("grade").cast("int").alias("severity_grade"),
        F.lit(None).cast("string").alias("concept"))
    return ents.unionByName(sevs)


def mention_flags(mentions: DataFrame, cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mentions plus ``is_ae`` and ``is_severe`` (AE with grade >= severe grade) flags."""
    is_ae = F.col("entity_type") == AE
    return mentions.select(
        "*", is_ae.cast("int").alias("is_ae"),
        F.coalesce(is_ae & (F.col("severity_grade") >= cfg.severe_grade), F.lit(False))
        .cast("int").alias("is_severe"))


def graded_mentions(mentions: DataFrame) -> DataFrame:
    """AE mentions that carry a linked severity grade."""
    return mentions.where((F.col("entity_type") == AE) & F.col("severity_grade").isNotNull())


def renamed_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions whose normal form differs from the text as written (case-sensitive)."""
    return mentions.where(F.col("entity_text") != F.col("entity_text_original"))


def mentions_from_spans(notes: DataFrame, spans: DataFrame,
                        cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mentions from a user's own entity spans instead of the dictionary matcher.

    ``spans`` holds ``note_id, start, end, label`` with token positions as in
    :func:`note_tokens`. Labels in ``cfg.ae_labels`` count as adverse events and those in
    ``cfg.drug_labels`` as drugs; other labels are kept as they are. Severity linking,
    negation and normalisation are those of :func:`extract_mentions`. The
    spans of a note are gathered with one aggregation on ``note_id`` (a note
    holds few spans) and attached with an equi-join; notes without spans give
    no mentions.
    """
    joined = notes.join(_spans_by_note(spans, cfg, "_user_spans"), on="note_id", how="inner")
    return _mentions(annotate(joined, cfg, user_spans="_user_spans"), keep_negated=False)


def _spans_by_note(spans: DataFrame, cfg: AEConfig, name: str) -> DataFrame:
    """One row per note with its spans as an array, labels mapped to entity classes."""
    label = F.col("label").cast("string")
    return spans.select("note_id", F.struct(
        F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"),
        F.when(label.isin(*cfg.ae_labels), AE).when(label.isin(*cfg.drug_labels), DRUG).otherwise(label)
        .alias("cls")).alias("s")).groupBy("note_id").agg(F.collect_list("s").alias(name))


def model_agreement(notes: DataFrame, reviewed: DataFrame, model: DataFrame,
                    cfg: AEConfig = DEFAULT_CONFIG) -> DataFrame:
    """How well a user's entity model agrees with reviewed spans, per class and concept.

    Both span tables are as in :func:`mentions_from_spans`; labels outside the configured
    sets are ignored. Negated adverse events are dropped from both. A model span matches
    a reviewed one of the same note row, class, start and end.
    """
    known = F.col("label").isin(*cfg.ae_labels, *cfg.drug_labels)
    none = F.array().cast("array<struct<start:int,end:int,cls:string>>")
    rows = notes.select("note_id", "note_text")
    for spans, name in ((reviewed, "_reviewed"), (model, "_model")):
        rows = rows.join(_spans_by_note(spans.where(known), cfg, name), "note_id", "left").withColumn(
            name, F.coalesce(name, none))
    for name in ("_reviewed", "_model"):
        kept = [c for c in rows.columns if c != name]
        found = F.transform(F.filter("entities", lambda e: ~e["negated"]), lambda e: F.struct(
            e["start"].alias("start"), e["end"].alias("end"), e["label"].alias("label"), e["concept"].alias("concept")))
        rows = annotate(rows, cfg, user_spans=name).select(*kept, found.alias(f"{name}_found"))
    same = lambda a, b: (a["start"] == b["start"]) & (a["end"] == b["end"]) & (a["label"] == b["label"])
    counted = lambda e, *n: F.struct(e["label"].alias("entity_class"), e["concept"].alias("concept"), *[
        v.cast("long").alias(c) for c, v in zip(("n_reviewed", "n_model", "n_matched"), n)])
    one, zero = F.lit(1), F.lit(0)
    each = rows.select(F.explode(F.concat(
        F.transform("_reviewed_found", lambda e: counted(e, one, zero, zero)),
        F.transform("_model_found", lambda e: counted(
            e, zero, one, F.exists("_reviewed_found", lambda r: same(r, e)))))).alias("e")).select("e.*")
    sums = each.groupBy("entity_class", "concept").agg(
        *[F.sum(c).alias(c) for c in ("n_reviewed", "n_model", "n_matched")])
    share = lambda of: F.coalesce(F.try_divide(F.col("n_matched"), F.col(of)), F.lit(0.0))
    return sums.select("*", share("n_model").alias("precision"), share("n_reviewed").alias("recall"))
