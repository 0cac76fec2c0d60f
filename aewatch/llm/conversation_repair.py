"""Repair the structure of conversations with the fewest and smallest edits.

A well-formed conversation may start with an instruction and then alternates between
user and assistant, ending with the assistant. Turns can be kept, given another role,
deleted, or inserted with an empty text. Blank and repeated turns must go.

The cheapest edits are a shortest path. Its nodes are places in the conversation together
with the speaker before them; its edges are edits. Each path has one integer as its weight:
the high digits add up the costs, the low digits spell the edits from the left and
end in zeros. The smallest integer is thus the cheapest repair and, among equally cheap
ones, the first in alphabetical order. Two equally cheap paths over the same turns never differ by an
added end only, so stretches of a conversation are solved on their own, from every
speaker to every speaker, and then joined in pairs.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aewatch.llm.arrow import struct_udf
from aewatch.operators.ranks import global_index

# Turns whose paths are solved together.
STRETCH = 256
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Speakers before a place: none, an instruction, a user, an assistant.
NOBODY, INSTRUCTION, USER, ASSISTANT = range(4)
FOLLOWS = {(NOBODY, "s"): INSTRUCTION, (NOBODY, "u"): USER, (INSTRUCTION, "u"): USER,
           (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (NOBODY, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

# A turn's mark: the initial of its role and its fault.
INITIALS, FAULTS = "sua?", ("none", "truncated", "blank", "duplicate")
MARKS = "abcdefghijklmnop"

LETTERS = "DIKR"
_DIGITS = str.maketrans(LETTERS, "1234")
_SPELLED = str.maketrans("1234", LETTERS)

Paths = dict[tuple[int, int], int]


class Plan(NamedTuple):
    """What a conversation needs; ``repaired`` holds (row, role) for each turn that it then has."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired: list[tuple[int | None, str | None]]


PLAN_SCHEMA = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
               "repaired array<struct<row:int,role:string>>")


def _free_bits(value: int, width: int) -> int:
    """Bits after the last letter of a weight with ``width`` digits for letters."""
    return ((value & -value).bit_length() - 1) // 3 * 3 if value else 3 * width


def _edit(value: int, width: int, letter: str, cost: int) -> int:
    return value + (cost << 3 * width) + (LETTERS.index(letter) + 1 << _free_bits(value, width) - 3)


def _keep_least(best: dict[int, int], speaker: int, value: int) -> None:
    if speaker not in best or value < best[speaker]:
        best[speaker] = value


def _with_inserts(best: dict[int, int], width: int) -> dict[int, int]:
    out = dict(best)
    for _ in ROLES:
        for speaker, value in list(out.items()):
            for initial in ROLES:
                if (speaker, initial) in FOLLOWS:
                    _keep_least(out, FOLLOWS[speaker, initial], _edit(value, width, "I", INSERT_COST))
    return out


@lru_cache(maxsize=4096)
def stretch_paths(marks: str) -> tuple[int, Paths]:
    """(width, least weight by speakers before and after) of a stretch of turns."""
    width, paths = 3 * len(marks) + 2, {}
    for start in range(4):
        best = {start: 0}
        for mark in marks:
            initial, fault = INITIALS[MARKS.index(mark) // 4], FAULTS[MARKS.index(mark) % 4]
            extra = TRUNCATED_COST if fault == "truncated" else 0
            before, best = _with_inserts(best, width), {}
            for speaker, value in before.items():
                _keep_least(best, speaker, _edit(value, width, "D", DELETE_COST))
                if fault in ("blank", "duplicate"):
                    continue
                if (speaker, initial) in FOLLOWS:
                    _keep_least(best, FOLLOWS[speaker, initial], _edit(value, width, "K", extra))
                for other in ROLES:
                    if (speaker, other) in FOLLOWS:
                        _keep_least(best, FOLLOWS[speaker, other], _edit(value, width, "R", REROLE_COST + extra))
        paths.update({(start, end): value for end, value in best.items()})
    return width, paths


def join_paths(left: tuple[int, Paths], right: tuple[int, Paths]) -> tuple[int, Paths]:
    """Least weights of two neighbouring stretches taken as one."""
    (wide, first), (more, second) = left, right
    width, out = wide + more, {}
    letters = (1 << 3 * more) - 1
    for (start, middle), a in first.items():
        free = _free_bits(a, wide)
        for (speaker, end), b in second.items():
            if speaker == middle:
                value = (a << 3 * more) + (b >> 3 * more << 3 * width) + ((b & letters) << free)
                if (start, end) not in out or value < out[start, end]:
                    out[start, end] = value
    return width, out


def _spell(value: int, width: int) -> tuple[int, str]:
    """(cost, letters) of a weight."""
    letters = value & (1 << 3 * width) - 1
    return value >> 3 * width, f"{letters:0{width}o}".rstrip("0").translate(_SPELLED) if letters else ""


def _weigh(cost: int, audit: str, width: int) -> int:
    return (cost << 3 * width) + (int(audit.translate(_DIGITS) or "0", 8) << 3 * (width - len(audit)))


def _solved_stretch(marks: str) -> tuple[list[tuple[int, int, int, str]]]:
    width, paths = stretch_paths(marks)
    return ([(*ends, *_spell(value, width)) for ends, value in paths.items()],)


def _roles_after(marks: str, audit: str) -> list[tuple[int | None, str | None]]:
    out, row, speaker = [], 0, NOBODY
    for letter in audit:
        kept = INITIALS[MARKS.index(marks[row]) // 4] if letter == "K" else None
        if letter != "D":
            initial = kept or ("a" if speaker == USER else "u")
            speaker = FOLLOWS[speaker, initial]
            out.append((None if letter == "I" else row, None if kept else ROLES[initial]))
        row += letter != "I"
    return out


def join_stretches(stretches: list[dict]) -> Plan:
    """The plan of a conversation from its solved stretches in order."""
    marks = "".join([s["marks"] for s in stretches])
    level = []
    for s in stretches:
        width = max(len(p["audit"]) for p in s["paths"])
        level.append((width, {(p["start"], p["end"]): _weigh(p["cost"], p["audit"], width) for p in s["paths"]}))
    while len(level) > 1:
        pairs = [join_paths(*level[i:i + 2]) for i in range(0, len(level) - 1, 2)]
        level = pairs + level[len(level) - len(level) % 2:]
    ending = {(start, end): v for start in range(4) for end, v in _with_inserts({start: 0}, 2).items()}
    width, paths = join_paths(level[0], (2, ending))
    cost, audit = _spell(min(paths[NOBODY, end] for end in COMPLETE), width)
    faults = [FAULTS[MARKS.index(m) % 4] for m in marks]
    said = "".join([INITIALS[MARKS.index(m) // 4] for m in marks])
    illegal = sum(said[i:i + 2] not in ("su", "ua", "au") for i in range(len(said) - 1))
    return Plan(faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal,
                cost, audit, _roles_after(marks, audit))


def _mark(first: Column) -> Column:
    role = F.left("role", F.lit(1))
    initial = F.when(role == "s", 0).when(role == "u", 1).when(role == "a", 2).otherwise(3)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), 2).when(first.isNull(), 3)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 1).otherwise(0))
    return F.substring(F.lit(MARKS), 4 * initial + fault + 1, F.lit(1))


def repair_conversations(turns: DataFrame, stretch: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """(plans, repaired turns) of the conversations in ``turns`` (conv_id, turn, role, text).

    ``plans`` has a row per conversation: ``gaps`` (turn numbers missing between the first and
    the last), the turns that are ``blank``, ``duplicate`` (role and text said before) or
    ``truncated`` (no end mark), each turn counting under the first of these that fits, the
    ``illegal`` neighbours, the ``cost`` and the ``audit``: a letter per edit, Keep, Rerole,
    Delete or Insert. ``repaired`` has conv_id, place, role and text.

    Turns are taken by turn number, nulls first, then by role and by text (its first 64
    characters, then its digest). A null role or text counts as one space, and rows without
    conv_id take no part. Roles other than system, user and assistant (by their initials) are never kept.
    An empty table gives empty results. Other columns are ignored.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("copy"))
    # The last key lets equal rows lie in several ranges.
    rows = global_index(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"),
                               F.left("text", F.lit(64)), F.md5("text"), F.col("copy")])
    first = rows.groupBy("conv_id", "role", F.md5("text").alias("said")).agg(F.min("idx").alias("idx"))
    marked = rows.join(first.select("idx", F.lit(True).alias("first")), "idx", "left").select(
        "conv_id", F.struct("idx", _mark(F.col("first")).alias("mark")).alias("m"))
    stretches = marked.groupBy("conv_id", F.floor(F.col("m.idx") / stretch).alias("part")).agg(
        F.min("m.idx").alias("first"),
        F.array_join(F.transform(F.array_sort(F.collect_list("m")), lambda m: m["mark"]), "").alias("marks"))
    solve = struct_udf("paths array<struct<start:int,end:int,cost:long,audit:string>>", lambda: _solved_stretch)
    solved = stretches.withColumn("paths", solve("marks")["paths"])
    joined = solved.groupBy("conv_id").agg(
        F.min("first").alias("first"), F.array_sort(F.collect_list(F.struct("part", "marks", "paths"))).alias("all"))
    gaps = rows.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    plan = struct_udf(PLAN_SCHEMA, lambda: join_stretches)
    plans = joined.select("conv_id", "first", plan("all").alias("plan")).join(gaps, "conv_id").select(
        "conv_id", "first", "gaps", "plan.*").checkpoint()

    places = plans.select("conv_id", "first", F.posexplode("repaired").alias("place", "t"))
    # Inserted turns have no row; numbers of their own keep them apart.
    row = F.coalesce(F.col("first") + F.col("t.row"), -F.col("first") - F.col("place") - 1)
    repaired = places.select("conv_id", "place", row.alias("idx"), F.col("t.role").alias("new_role")).join(
        rows.select("idx", "role", "text"), "idx", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("first", "repaired"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines by ``place``.

    Lines are hashed as they stream past in order, so no conversation is held in memory.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches):
        current, sha = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sha is None or conv != current:
                    if sha is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = conv, hashlib.sha256(line.encode())
                else:
                    sha.update(b"\n" + line.encode())
            if done:
                yield packed(done, batch)
        if sha is not None:
            yield packed([(current, sha.hexdigest())], batch)

    def packed(done, batch):
        convs, shas = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(convs, batch.column(0).type), pa.array(shas)], ["conv_id", "sha256"])

    lines = turns.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"), "place")
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        digest, f"conv_id {kind}, sha256 string")
