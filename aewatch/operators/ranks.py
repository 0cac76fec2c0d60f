"""Global order statistics without a single-task window.

A window with no PARTITION BY runs in one task. :func:`global_index` instead
range-partitions the rows on the sort key, sorts inside each range, and tags
every row with ``monotonically_increasing_id`` (range number in the high bits,
position inside the range in the low bits). That tagged table is checkpointed
once, so the range boundaries, which Spark samples per evaluation, cannot
differ between the two uses below. The position of a row is then the row count
of all earlier ranges (a table with one row per range) plus its position in
its own range: an exact 0-based index in the total order of ``order_cols``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aewatch.session import ensure_checkpoint_dir

_RANGE = "_range"
_TAG = "_tag"
_LOW_BITS = 33


def global_index(df: DataFrame, order_cols: Sequence[Column], num_ranges: int | None = None,
                 name: str = "idx") -> DataFrame:
    """``df`` plus ``name``: the row's 0-based position in ``order_cols`` order.

    Rows that tie on every order column get distinct, adjacent positions in an
    unspecified order.
    """
    spark = df.sparkSession
    if num_ranges is None:
        num_ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ensure_checkpoint_dir(spark)
    tagged = (df.repartitionByRange(num_ranges, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn(_TAG, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    low = F.lit((1 << _LOW_BITS) - 1)
    with_range = tagged.withColumn(_RANGE, F.shiftright(F.col(_TAG), _LOW_BITS))
    counts = with_range.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _RANGE, F.coalesce(F.sum("_n").over(
            Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (with_range.join(F.broadcast(offsets), on=_RANGE)
            .withColumn(name, (F.col("_offset") + F.col(_TAG).bitwiseAND(low)).cast("long"))
            .drop(_RANGE, _TAG, "_offset"))
