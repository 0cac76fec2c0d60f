"""Per-text work in Python: one struct column out of one text column.

The functions built here see only the text column. Spark keeps the other
columns of the row on its own side, so callers never join results back and
clashing column names cannot occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Texts turned into Python strings at a time; bounds a task's memory.
SLICE = 256


def struct_udf(schema: str, start: Callable[[], Callable[..., tuple]]):
    """A column function that gives one struct of type ``schema`` per row.

    ``start`` runs once per task and returns the function that maps the value
    (None for null) to a tuple of the struct's fields. The column counts as
    non-deterministic, so the optimizer never evaluates it twice.
    """
    kind = to_arrow_type(StructType.fromDDL(schema))

    @F.arrow_udf(returnType=StructType.fromDDL(schema))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for values in batches:
            parts = []
            for at in range(0, len(values), SLICE):
                rows = [work(v) for v in values.slice(at, SLICE).to_pylist()]
                columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), kind)]
                parts.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
            yield pa.concat_arrays(parts) if parts else pa.array([], type=kind)

    return run.asNondeterministic()
