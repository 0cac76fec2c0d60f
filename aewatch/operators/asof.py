"""As-of totals over a keyed timeline, split into time slices.

Point-in-time features ask, for an instant ``t`` of a patient, "how many / what
highest value among the patient's history rows at or before ``x``", for a few
``x`` derived from ``t`` (``t - 90 d``, ``t - 14 d``, ``t + 30 d`` ...). A sum
over a half-open window is then a difference of two such totals, and a maximum
over a small value set (grades) is recovered from per-value counts.

Why not a plain sliding window partitioned by patient?

* One patient may hold a large share of all rows; a window partitioned by
  patient puts that history in one task.
* A sliding range frame is re-aggregated per row, so its cost grows with the
  number of rows inside the frame.

Here the timeline is partitioned by ``(key, slice)`` with ``slice = us div
slice_us``, so a hot patient spreads over many tasks; the width shrinks with
the density of the hottest key (:func:`plan_slice_width`). Inside a slice only
growing frames (``UNBOUNDED PRECEDING .. CURRENT ROW``) are used, which Spark
evaluates incrementally. Totals of earlier slices come from a small per
``(key, slice)`` table (rows = keys x slices) through a running window over
slices and an equi-join on ``(key, slice)``, which is already the partitioning
of the big side.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"
_PROBE = "_probe"


def _agg(kind: str, col):
    if kind == "sum":
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    raise ValueError(f"unknown measure kind {kind!r}")


# Slices never get narrower than this, whatever the density of a key.
MIN_SLICE_US = 3_600 * 1_000_000


def plan_slice_width(frames: Sequence[DataFrame], keys: Sequence[str], max_slice_us: int,
                     target_rows: int, time_col: str = "us") -> int:
    """Slice width so that no slice of any key holds more than about ``target_rows``.

    The fullest (key, slice) is counted at ``max_slice_us`` first. While it holds too many
    rows, the width shrinks in proportion and the slices are counted again, so that a
    key whose rows lie in one busy week is cut as finely as that week needs. Widths
    stay above an hour. Most tables need one count.
    """
    keyed = [f.select(*keys, F.col(time_col).cast("long").alias(time_col)) for f in frames]
    union = keyed[0]
    for f in keyed[1:]:
        union = union.unionByName(f)
    width = max_slice_us
    while True:
        cell = F.floor(F.col(time_col) / F.lit(width)).cast("long")
        most = union.groupBy(*keys, cell.alias(_SLICE)).count().agg(F.max("count")).first()[0] or 0
        if most <= target_rows or width <= MIN_SLICE_US:
            return width
        width = int(max(MIN_SLICE_US, min(width // 2, width * target_rows // most)))


def asof_totals(history: DataFrame, probes: DataFrame, keys: Sequence[str],
                measures: Mapping[str, str], slice_us: int, time_col: str = "us",
                target_rows: int | None = None) -> DataFrame:
    """Totals of history measures up to each probe instant (inclusive).

    ``history`` holds ``keys``, ``time_col`` (long microseconds) and one column
    per measure. ``probes`` holds ``keys``, ``time_col`` and payload columns.
    Returns every probe row with its payload and, per measure, the ``sum``
    (0 when nothing precedes) or ``max`` (NULL when nothing precedes) over
    history rows of the same key with ``time <= probe time``. With
    ``target_rows``, ``slice_us`` is an upper bound and the width comes from
    :func:`plan_slice_width`.
    """
    keys = list(keys)
    if target_rows:
        slice_us = plan_slice_width([history, probes], keys, slice_us, target_rows, time_col)
    names = list(measures)
    payload = [c for c in probes.columns if c not in keys and c != time_col]
    slice_col = F.floor(F.col(time_col) / F.lit(slice_us)).cast("long")

    hist = history.select(
        *keys, F.col(time_col).cast("long").alias(time_col),
        *[F.col(m) for m in names],
        F.lit(None).cast(probes.select(F.struct(*payload)).schema[0].dataType).alias(_PROBE),
    )
    prob = probes.select(
        *keys, F.col(time_col).cast("long").alias(time_col),
        *[F.lit(None).cast(history.schema[m].dataType).alias(m) for m in names],
        F.struct(*payload).alias(_PROBE),
    )
    timeline = hist.unionByName(prob).withColumn(_SLICE, slice_col)

    # Running totals inside each (key, slice): growing frames only.
    w = (Window.partitionBy(*keys, _SLICE).orderBy(time_col)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = timeline.select(
        *keys, _SLICE, _PROBE,
        *[_agg(measures[m], F.col(m)).over(w).alias(m) for m in names],
    ).where(F.col(_PROBE).isNotNull())

    # Totals of all earlier slices of the same key (one row per key and slice;
    # probe rows carry NULL measures, so slices holding only probes appear too).
    slices = (timeline.groupBy(*keys, _SLICE)
              .agg(*[_agg(measures[m], F.col(m)).alias(m) for m in names]))
    ws = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        *keys, _SLICE,
        *[_agg(measures[m], F.col(m)).over(ws).alias(f"_off_{m}") for m in names])

    joined = local.join(offsets, on=[*keys, _SLICE], how="left")
    out = []
    for m in names:
        if measures[m] == "sum":
            out.append((F.coalesce(F.col(m), F.lit(0)) + F.coalesce(F.col(f"_off_{m}"), F.lit(0)))
                       .alias(m))
        else:
            out.append(F.greatest(F.col(m), F.col(f"_off_{m}")).alias(m))
    return joined.select(*keys, *[F.col(f"{_PROBE}.{p}").alias(p) for p in payload], *out)
