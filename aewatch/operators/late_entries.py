"""What was known when: features and labels before late entries arrive.

Clinical rows have two times: when something happened and when it was entered. A feature row is
first scored when its own note is entered. Rows about earlier days that are entered later
can still change it. The operators here tell whether they did.

Everything comes down to one question: of a patient's earlier rows, which is the latest that was known
by a given moment? Timelines are cut into slices of bounded size. A question is answered in its own
slice or, if nothing there was known yet, in the latest earlier slice that has an answer.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aewatch.config import DAY_US, DEFAULT_CONFIG, AEConfig
from aewatch.functions.columns import floored_days, micros
from aewatch.operators.asof import plan_slice_width
from aewatch.plans.outputs import write_table
from aewatch.session import ensure_checkpoint_dir

WAITS = (0, 1, 7, 30)
# A moment after all entries.
ALWAYS = 1 << 60


def _answers(batches):
    """Answer the questions of sorted slices as their rows stream past.

    Of earlier rows only those matter that were known before all later ones, so the rows kept
    are ordered by both times.
    """
    current, times, knowns = None, [], []
    for batch in batches:
        questions, found = [], []
        *keys, all_us, all_known, all_questions = (c.to_pylist() for c in batch.columns)
        for us, known, question, *place in zip(all_us, all_known, all_questions, *keys):
            if place != current:
                current, times, knowns = place, [], []
            if question is None:
                while knowns and knowns[-1] >= known:
                    knowns.pop()
                    times.pop()
                knowns.append(known)
                times.append(us)
            elif at := bisect_right(knowns, known):
                questions.append(question)
                found.append(times[at - 1])
        yield pa.RecordBatch.from_arrays([pa.array(questions, pa.int64()), pa.array(found, pa.int64())], ["question", "found"])


def latest_known(history: DataFrame, questions: DataFrame, keys: list[str], slice_us: int, target_rows: int) -> DataFrame:
    """(question, found): the latest ``us`` of the history that is before the question's ``us`` and
    ``known`` at or before the question's. Questions without an answer are left out.

    ``history`` has the keys, us and known (integers); ``questions`` also has a unique ``question``.
    """
    ensure_checkpoint_dir(history.sparkSession)
    width = plan_slice_width([history, questions], keys, slice_us, target_rows)
    cut = F.floor(F.col("us") / width).cast("long").alias("slice")
    history, questions = history.select(*keys, "us", "known", cut), questions.select(*keys, "us", "known", cut, "question")

    def ask(some: DataFrame) -> DataFrame:
        rows = history.withColumn("question", F.lit(None).cast("long")).unionByName(some).select(
            *keys, "slice", "us", "known", "question")
        # At one instant questions come first: they ask for what was before.
        return rows.repartition(*keys, "slice").sortWithinPartitions(
            *keys, "slice", "us", F.col("question").isNull()).mapInArrow(_answers, "question long, found long")

    own = ask(questions).checkpoint()
    slices = history.groupBy(*keys, "slice").agg(F.min("known").alias("known")).groupBy(*keys).agg(
        F.collect_list(F.struct("slice", "known")).alias("slices"))
    earlier = F.array_max(F.transform(F.filter(
        "slices", lambda s: (s["slice"] < F.col("slice")) & (s["known"] <= F.col("known"))), lambda s: s["slice"]))
    open_ = questions.join(own, "question", "left_anti").join(slices, keys).withColumn("slice", earlier).where(
        F.col("slice").isNotNull()).drop("slices").withColumn("us", (F.col("slice") + 1) * width)
    return own.unionByName(ask(open_))


def changes_after_scoring(notes: DataFrame, mentions: DataFrame, events: DataFrame, cfg: AEConfig = DEFAULT_CONFIG,
                          waits: tuple[int, ...] = WAITS) -> DataFrame:
    """Per note row and wait, whether its feature row or its label changed after that many days.

    ``notes`` are valid note rows with entered_at, ``mentions`` those in them with the entered_at of
    their note row, ``events`` the recorded events. Columns: entered_at, wait_days, inputs_changed,
    target_changed. Inputs change when a mention in the look-back window was still missing, or
    when the days since the last note, event or severe event differ. A label is due once the note is
    entered and its outcome window is over. Of notes at one instant, that with the smaller id comes
    first, and of those with one id, that entered first. Rows without entered_at are left out.
    """
    look_back, outcome = cfg.lookback_days * DAY_US, cfg.outcome_days * DAY_US
    us, entered = F.col("us"), F.col("entered")
    before = Window.partitionBy("patient_id", "us").orderBy("note_id", "entered").rowsBetween(Window.unboundedPreceding, -1)
    rows = write_table(notes.where(F.col("entered_at").isNotNull()).select(
        "patient_id", "note_id", "entered_at", micros(F.col("timestamp")).alias("us"),
        micros(F.col("entered_at")).alias("entered")).select(
        "*", F.min("entered").over(before).alias("tied"), F.monotonically_increasing_id().alias("row")), "entered_notes")
    said = write_table(mentions.where(F.col("entity_type") == "AE").select(
        "patient_id", micros(F.col("timestamp")).alias("us"), micros(F.col("entered_at")).alias("entered"),
        (F.coalesce("severity_grade", F.lit(0)) >= cfg.severe_grade).alias("severe")).distinct(), "entered_mentions")
    outcomes = events.where(F.col("ae_grade") >= cfg.severe_grade).select(
        "patient_id", micros(F.col("ae_timestamp")).alias("us"), micros(F.col("recorded_at")).alias("entered"))

    # Missing mentions are those with a late time of entry, so that time is negated; to look ahead
    # for outcomes, their own time is.
    kinds = [("note", rows, us, entered), ("event", said, us, entered), ("missing", said, us, -entered),
             ("severe", said.where("severe"), us, entered), ("outcome", outcomes, -us, entered)]
    history = reduce(DataFrame.unionByName, [table.select(
        F.lit(kind).alias("kind"), "patient_id", at.alias("us"), known.alias("known")).distinct()
        for kind, table, at, known in kinds])
    due = F.greatest(entered, us + outcome)
    asked = {(kind, wait): (us, F.lit(ALWAYS) if wait is None else entered + wait * DAY_US)
             for kind in ("note", "event", "severe") for wait in (*waits, None)}
    asked |= {("missing", wait): (us, -entered - wait * DAY_US - 1) for wait in waits}
    asked |= {("outcome", wait): (-us, F.lit(ALWAYS) if wait is None else due + wait * DAY_US) for wait in (*waits, None)}
    questions = rows.select("patient_id", "row", F.posexplode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), at.alias("us"), known.alias("known"))
        for (kind, _), (at, known) in asked.items()])).alias("no", "q")).select(
        "patient_id", "q.*", (F.col("row") * len(asked) + F.col("no")).alias("question"))
    found = latest_known(history, questions, ["kind", "patient_id"], cfg.slice_days * DAY_US, cfg.slice_target_rows)
    number = F.pmod("question", F.lit(len(asked)))
    answers = found.groupBy(F.expr(f"question div {len(asked)}").alias("row")).agg(*[
        F.max(F.when(number == no, F.col("found"))).alias(f"{kind}_{wait}") for no, (kind, wait) in enumerate(asked)])

    def days(kind: str, wait: int | None) -> Column:
        return F.coalesce(floored_days(us, F.col(f"{kind}_{wait}")), F.lit(-1))

    def gap(wait: int | None) -> Column:
        tied = F.col("tied").isNotNull() if wait is None else F.col("tied") <= entered + wait * DAY_US
        return F.when(tied, 0).otherwise(days("note", wait))

    def positive(wait: int | None) -> Column:
        return F.coalesce(-F.col(f"outcome_{wait}") <= us + outcome, F.lit(False))

    def changes(wait: int) -> Column:
        missing = F.coalesce(F.col(f"missing_{wait}") >= us - look_back, F.lit(False))
        other = [days(kind, wait) != days(kind, None) for kind in ("event", "severe")]
        return F.struct(F.lit(wait).alias("wait_days"), (missing | other[0] | other[1] | (gap(wait) != gap(None))).alias(
            "inputs_changed"), (positive(None) & ~positive(wait)).alias("target_changed"))

    return rows.join(answers, "row", "left").select("entered_at", F.inline(F.array(*map(changes, waits))))


def late_entry_effect(changes: DataFrame) -> DataFrame:
    """:func:`changes_after_scoring` counted per month of entry and wait."""
    count = lambda c: F.count_if(c).cast("long")
    inputs, target = F.col("inputs_changed"), F.col("target_changed")
    return changes.groupBy(F.trunc(F.col("entered_at").cast("date"), "month").alias("month"), "wait_days").agg(
        F.count("*").alias("n_rows"), count(inputs).alias("n_inputs_changed"), count(target).alias("n_target_changed"),
        count(inputs | target).alias("n_changed"))
