"""Combining results: one-row results side by side without a join.

Headline panels, coverage figures and report sections are each a global aggregation of at most one
row. `side_by_side` stacks such frames with a union (each frame brings its own columns, null in
the others' rows) and a single global aggregation keeps each column's one non-null value. No join
runs, so nothing can multiply rows, and an empty frame only leaves its own columns null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def side_by_side(frames: Sequence[DataFrame]) -> DataFrame:
    """One row holding the columns of every frame; each frame must hold at most one row.

    Column names must differ between the frames. A column is null when its frame is empty.
    """
    if not frames:
        raise ValueError("side_by_side needs at least one frame")
    names = [c for f in frames for c in f.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names repeat across frames: {names}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.any_value(c, ignoreNulls=True).alias(c) for c in names])
