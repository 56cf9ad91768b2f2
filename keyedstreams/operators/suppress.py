"""Rate-limited emission of updates: a hold per key, driven by stream time.

Records are taken by stream time, then partition, then offset.  A key's first
update starts its one timer at the update's own time, in its own partition.
Later updates, from any partition, replace the held value without restarting
the timer.  The held value is emitted when the stream time of the timer's
partition reaches ``timer + hold``, checked after each record is applied; the
next update then starts a new timer.  Values still held when the input ends
are not emitted.

In batch this is computed without a sequential pass over a whole key:

1. For each update, the record that would end its timer: the first of the
   partition whose stream time reaches ``time + hold`` (an as-of lookup, done
   as a running minimum over stream times in descending order, in blocks), or
   the update itself when that is already the case.
2. Each key's timers are followed in order, many updates at a time.  One timer and one
   value are all that is held.
3. The updates of a key with too many of them for one task are first cut into independent
   segments.  An update that no earlier timer of its key could still be holding certainly
   starts one, and so a segment; a running maximum and a running count in time blocks
   find them.
4. A key that never pauses is one long segment.  It is cut into parts, and for each
   update the first update after its part that a chain of timers from it leads to is
   noted.  Doubling these leaps finds where the real chain enters each part in a number
   of rounds that grows with the logarithm of the parts, and the parts are then
   followed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from keyedstreams.operators import ordered

#: Updates that one task follows in a row.
LONGEST = 1 << 16
_NEVER = 2 ** 63 - 1
_MS_BLOCK = ordered.TIME_BLOCK_MS
_PLACE = ["st_ms", "partition", "offset"]
_ENDS = [f"_end_{c}" for c in _PLACE]


def first_reaching(clock: DataFrame, queries: DataFrame, threshold: str,
                   block_ms: int = _MS_BLOCK) -> DataFrame:
    """Query rows with the first record of their partition with stream time >= threshold.

    ``clock`` has partition, offset and ``st_ms`` (stream time including the
    record); ``queries`` has partition and the ``threshold`` column.  Adds
    ``hit``: struct(offset, st_ms) of that record, null if none.
    """
    mark = F.struct(F.col("offset").alias("offset"), F.col("st_ms").alias("st_ms"))
    asked = queries.select("partition", F.col(threshold).alias("_v"), F.lit(1).alias("_k"),
                           F.lit(None).cast("struct<offset:bigint,st_ms:bigint>").alias("_m"),
                           F.struct(*queries.columns).alias("_row"))
    points = clock.select("partition", F.col("st_ms").alias("_v"), F.lit(0).alias("_k"),
                          mark.alias("_m"),
                          F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"))
    merged = points.unionByName(asked).withColumn("_neg", -F.col("_v")).withColumn(
        "_b", F.floor(F.col("_neg") / F.lit(block_ms)).cast("long"))
    found = ordered.running_aggregate(merged, ["partition"], "_b", ["_neg", "_k"], "_m", "min",
                                      "hit")
    return found.filter(F.col("_k") == 1).select("_row.*", "hit")


def _followed(updates: DataFrame, group: list[str], value: str) -> DataFrame:
    """The held values that the timers of each group let go."""
    schema = StructType([*updates.select(*group, value).schema,
                         StructField("emitted_at_ms", LongType())])
    arrow = to_arrow_schema(schema)
    placed = updates.select(*group, value, *_PLACE, *[
        F.col(f"_end.{c}").alias(end) for c, end in zip(_PLACE, _ENDS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emissions(batches, group, value, arrow)

    return placed.repartition(*group).sortWithinPartitions(*group, *_PLACE).mapInArrow(run, schema)


def _emissions(batches: Iterator[pa.RecordBatch], group: list[str], value: str,
               schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Emissions of updates sorted by group and place."""
    def let_go(rows: pa.Table, starts: np.ndarray, lasts: np.ndarray) -> list[pa.RecordBatch]:
        ends = rows[_ENDS[0]].to_numpy()[starts]
        done = ends != _NEVER
        found = rows.select([*group, value]).take(pa.array(lasts[done]))
        return pa.Table.from_arrays([*found.columns, pa.array(ends[done])],
                                    schema=schema).to_batches()

    held = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            starts = _starts(rows, group)
            lasts = np.append(starts[1:], rows.num_rows) - 1
            yield from let_go(rows, starts[:-1], lasts[:-1])
            # The last timer may hold updates of the next batch too.
            held = pa.Table.from_arrays(
                [rows[c].slice(starts[-1] if c in _ENDS else lasts[-1], 1)
                 for c in rows.column_names], schema=rows.schema).to_batches()
    if held:
        yield from let_go(pa.Table.from_batches(held), np.array([0]), np.array([0]))


def _starts(rows: pa.Table, group: list[str]) -> np.ndarray:
    """Numbers of the updates that start a timer; the first one does."""
    same = np.ones(rows.num_rows - 1, bool)
    for c in group:
        one, next_one = rows[c].slice(0, len(same)), rows[c].slice(1)
        both_null = pc.and_(pc.is_null(one), pc.is_null(next_one))
        same &= pc.coalesce(pc.equal(one, next_one), both_null).to_numpy()
    places, ends = ([rows[c].to_numpy() for c in names] for names in (_PLACE, _ENDS))
    within = np.ones(len(same), bool)
    for place, end in zip(reversed(places), reversed(ends)):
        within = (place[1:] < end[:-1]) | ((place[1:] == end[:-1]) & within)
    starting = np.ones(rows.num_rows, bool)
    holding = np.flatnonzero(same & within).tolist()
    if holding:
        same = [*same.tolist(), False]
        places, ends = (list(zip(*(c.tolist() for c in columns))) for columns in (places, ends))
    free = 0
    for i in holding:
        if i >= free:
            free = i + 1
            while same[free - 1] and places[free] <= ends[i]:
                starting[free] = False
                free += 1
    return np.flatnonzero(starting)


def suppress(updates: DataFrame, clock: DataFrame, group: Sequence[str], hold_ms: int,
             value: str = "count", block_ms: int = _MS_BLOCK, longest: int = LONGEST
             ) -> DataFrame:
    """Emissions of held values: ``group`` columns, ``value`` and ``emitted_at_ms``.

    ``updates`` has partition, offset, ``ms`` (the update's time), ``st_ms``
    (stream time at the update) and ``value``.  ``clock`` has partition, offset
    and ``st_ms`` for every record that moves the partition's stream time.
    """
    group = list(group)
    asks = updates.select(*_PLACE, *group, value, (F.col("ms") + F.lit(hold_ms)).alias("_due"))
    due = first_reaching(clock, asks, "_due", block_ms)
    place = F.struct(*[F.col(c).alias(c) for c in _PLACE])
    later = F.struct(F.col("hit.st_ms").alias("st_ms"), F.col("partition").alias("partition"),
                     F.col("hit.offset").alias("offset"))
    never = F.struct(F.lit(_NEVER).alias("st_ms"), F.lit(0).alias("partition"),
                     F.lit(0).cast("long").alias("offset"))
    ending = ordered.materialize(due.withColumn(
        "_end", F.when(F.col("st_ms") >= F.col("_due"), place)
        .when(F.col("hit").isNotNull(), later).otherwise(never)).drop("hit", "_due"))
    short, long = _by_length(ending, group, longest)
    emitted = _followed(short, group, value)
    if long is None:
        return emitted
    blocked = long.withColumn("_b", F.floor(F.col("st_ms") / F.lit(block_ms)).cast("long"))
    covered = ordered.running_aggregate(blocked, group, "_b", _PLACE, "_end", "max", "_before",
                                        include_current=False)
    starts = F.coalesce(F.col("_before") < place, F.lit(True)).cast("int")
    segmented = ordered.running_aggregate(covered.withColumn("_starts", starts).drop("_before"),
                                          group, "_b", _PLACE, "_starts", "sum", "_segment")
    segment = [*group, "_segment"]
    short, long = _by_length(ordered.materialize(
        segmented.select(*segment, *_PLACE, "_end", value)), segment, longest)
    emitted = emitted.union(_followed(short, segment, value).drop("_segment"))
    if long is None:
        return emitted
    return emitted.union(_followed_in_parts(long, segment, value, longest, block_ms).select(
        *group, value, "emitted_at_ms"))


def _by_length(updates: DataFrame, group: list[str], longest: int
               ) -> tuple[DataFrame, DataFrame | None]:
    """Updates of groups with at most ``longest`` of them, and the others, if any."""
    long = ordered.materialize(updates.groupBy(*group).agg(F.count("*").alias("_n")).filter(
        F.col("_n") > longest).select(*group))
    if long.isEmpty():
        return updates, None
    # There is at most one long group for every ``longest`` updates.
    return (updates.join(F.broadcast(long), group, "left_anti"),
            updates.join(F.broadcast(long), group, "left_semi"))


def _followed_in_parts(updates: DataFrame, segment: list[str], value: str, longest: int,
                       block_ms: int) -> DataFrame:
    """Emissions of long segments, with at most ``longest`` updates to follow in a task."""
    place = F.struct(*[F.col(c).alias(c) for c in _PLACE])
    placed = updates.select(*segment, place.alias("_at"), "_end", value)
    # Each update stands at its own place and asks at its timer's end how many came before.
    points = placed.select("*", F.col("_at").alias("_x"), F.lit(0).alias("_asks")).union(
        placed.select("*", F.col("_end").alias("_x"), F.lit(1).alias("_asks"))).withColumn(
        "_b", F.floor(F.col("_x.st_ms") / F.lit(block_ms)).cast("long"))
    counted = ordered.running_aggregate(points, segment, "_b", ["_x", "_asks", "_at"],
                                        1 - F.col("_asks"), "sum", "_c")
    numbered = ordered.materialize(counted.groupBy(*segment, "_at").agg(
        F.min(F.when(F.col("_asks") == 0, F.col("_c"))).cast("long").alias("n"),
        (F.max(F.when(F.col("_asks") == 1, F.col("_c"))) + 1).cast("long").alias("next"),
        F.first("_end.st_ms").alias("due"), F.first(value).alias(value)).drop("_at").withColumn(
        "part", F.floor((F.col("n") - 1) / longest).cast("long")))
    names = [*segment, "n"]
    leaps = ordered.materialize(numbered.select(*names, "next", "part").groupBy(
        *segment, "part").applyInArrow(lambda part: _leaps(part, names), StructType(
            [*numbered.select(*names).schema, StructField("to", LongType())])))
    entered = ordered.materialize(_entered(leaps, segment)).withColumn("timer", F.lit(True))
    timers = numbered.drop(value).join(entered, names, "left").groupBy(*segment, "part").applyInArrow(
        lambda part: _timers(part, names), StructType(
            [*numbered.select(*names).schema, StructField("emitted_at_ms", LongType())]))
    return timers.join(numbered.select(*names, value), names)


def _entered(leaps: DataFrame, segment: list[str]) -> DataFrame:
    """Where the chain of timers from a segment's first update enters each part."""
    names = [*segment, "n"]
    targets = leaps.select(*segment, F.col("to").alias("n")).distinct()
    entered = leaps.filter(F.col("n") == 1).select(*names)
    step = ordered.materialize(leaps.join(targets.union(entered), names, "left_semi"))
    doubled = []
    while not step.isEmpty():
        doubled.append(step)
        again = step.select(*names, F.col("to").alias("over")).join(
            step.select(*[F.col(c).alias(f"{c}_2") for c in (*names, "to")]),
            [*(F.col(c) == F.col(f"{c}_2") for c in segment), F.col("over") == F.col("n_2")])
        step = ordered.materialize(again.select(*names, F.col("to_2").alias("to")))
    for step in reversed(doubled):
        entered = ordered.materialize(entered.union(
            entered.join(step, names).select(*segment, F.col("to").alias("n"))).distinct())
    return entered


def _leaps(part: pa.Table, names: list[str]) -> pa.Table:
    """For each update, the first one after the part that the timers from it on lead to."""
    part = part.sort_by("n")
    to = part["next"].to_pylist()
    first, after = part["n"][0].as_py(), part["n"][-1].as_py() + 1
    for i in range(len(to) - 1, -1, -1):
        if to[i] < after:
            to[i] = to[to[i] - first]
    return part.select(names).append_column("to", pa.array(to, pa.int64()))


def _timers(part: pa.Table, names: list[str]) -> pa.Table:
    """For each timer of the part that ends, the number of the update it lets go, and when."""
    part = part.sort_by("n")
    following, due = part["next"].to_pylist(), part["due"].to_pylist()
    started = part["timer"].to_pylist()
    first, rows = part["n"][0].as_py(), []
    for i, after in enumerate(following):
        if started[i]:
            if after - first < len(started):
                started[after - first] = True
            if due[i] != _NEVER:
                rows.append(i)
    found = part.take(pa.array(rows, pa.int64()))
    last = pa.array([following[i] - 1 for i in rows], pa.int64())
    return found.select(names).set_column(len(names) - 1, "n", last).append_column(
        "emitted_at_ms", found["due"])
