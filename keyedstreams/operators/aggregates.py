"""Folds of a key's records in arrival order with a structured accumulator.

A fold is given as Column functions: ``initial()`` builds the empty
accumulator, ``step(acc, row)`` adds one row, and ``merge(a, b)`` joins the
accumulators of two consecutive runs of rows.  The rows of a key are cut
into runs by time block; each run is folded with ``aggregate`` over its
rows in order, and the runs are merged in block order, in a tree: those of
``WIDTH`` blocks at a time, then as many of their results, and so on.  No key's
rows or runs are ever gathered in one place, however long it lives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedstreams.operators import ordered


#: Consecutive runs merged at once, and how often before the rest of a key is merged.
WIDTH, LEVELS = 256, 2


def fold_by_key(df: DataFrame, key: str, order: str, time_col: str, fields: Sequence[str],
                initial: Callable[[], Column], step: Callable[[Column, Column], Column],
                merge: Callable[[Column, Column], Column],
                block_ms: int = ordered.TIME_BLOCK_MS) -> DataFrame:
    """One row per key with the folded accumulator in column ``acc``.

    ``order`` is a sortable column giving arrival order; ``time_col`` a
    timestamp that never decreases along it and picks the runs.
    """
    row = F.struct(F.col(order).alias("_order"), *[F.col(f) for f in fields])
    runs = (df.withColumn("_run", ordered.time_block(time_col, block_ms))
            .groupBy(key, "_run").agg(F.array_sort(F.collect_list(row)).alias("_rows")))
    folded = runs.select(key, "_run", F.aggregate("_rows", initial(), step).alias("_acc"))
    for _ in range(LEVELS):
        folded = _merged(folded, [F.col(key), F.floor(F.col("_run") / WIDTH).alias("_next")],
                         initial, merge).withColumnRenamed("_next", "_run")
    return _merged(folded, [F.col(key)], initial, merge).withColumnRenamed("_acc", "acc")


def _merged(runs: DataFrame, group: Sequence[Column], initial: Callable[[], Column],
            merge: Callable[[Column, Column], Column]) -> DataFrame:
    """The group columns and ``_acc``, the group's accumulators merged in the order of its runs."""
    gathered = runs.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("_run", "_acc"))).alias("_runs"))
    return gathered.withColumn("_acc", F.aggregate(
        F.transform("_runs", lambda r: r["_acc"]), initial(), merge)).drop("_runs")
