"""Event-time windows: tumbling and hopping with grace, sessions, sliding.

Times are epoch milliseconds (``long``).  Windows are half-open
``[start, start + size)`` for tumbling and hopping, aligned to the epoch.

Lateness is judged per window: a record counts in a window only while
``window_end + grace > stream_time``, where stream time is the largest time
its partition had seen when the record arrived (see
``keyedstreams.operators.ordered.partition_clock``).  So a record may miss
one hopping window and still count in a later one.

Sessions and sliding windows take every record, whatever its order.
Both need the key's records in time order; they work in time blocks and
stitch the blocks over a small summary table, so no key is handled by a
single task however busy it is.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyedstreams.operators import ordered
from keyedstreams.operators.replay import replay


def align(ms: Column, step_ms: int) -> Column:
    """The multiple of ``step_ms`` at or below ``ms`` (also for negative times)."""
    return ms - F.pmod(ms, F.lit(step_ms))


def window_starts(ms: Column, size_ms: int, step_ms: int) -> Column:
    """Starts of every ``size_ms`` window, every ``step_ms``, that holds ``ms``."""
    last = align(ms, step_ms)
    first = align(ms - F.lit(size_ms), step_ms) + F.lit(step_ms)
    return F.sequence(first, last, F.lit(step_ms).cast("long"))


def assign_windows(df: DataFrame, ms: str, size_ms: int, step_ms: int | None = None,
                   out: str = "window_start_ms") -> DataFrame:
    """One row per record and window holding it."""
    step = step_ms or size_ms
    if step == size_ms:
        return df.withColumn(out, align(F.col(ms), size_ms))
    return df.withColumn(out, F.explode(window_starts(F.col(ms), size_ms, step)))


def on_time(window_start_ms: Column, size_ms: int, grace_ms: int,
            stream_time_ms: Column) -> Column:
    """Whether a window still takes a record that arrived at ``stream_time_ms``."""
    return window_start_ms + F.lit(size_ms + grace_ms) > stream_time_ms


def windowed_counts(df: DataFrame, key: str, ms: str, stream_ms: str, size_ms: int,
                    step_ms: int | None = None, grace_ms: int = 0,
                    count_col: str = "count") -> DataFrame:
    """Counts per key and window of the records on time for that window.

    Partial counts are taken before the shuffle on (key, window), so a busy
    key adds one row per window and task, not one per record.
    """
    assigned = assign_windows(df.select(key, ms, stream_ms), ms, size_ms, step_ms)
    counted = assigned.filter(on_time(F.col("window_start_ms"), size_ms, grace_ms,
                                      F.col(stream_ms)))
    return with_bounds(counted.groupBy(key, "window_start_ms").agg(
        F.count(F.lit(1)).alias(count_col)), size_ms)


def late_rows(df: DataFrame, ms: str, stream_ms: str, size_ms: int,
              grace_ms: int) -> DataFrame:
    """Rows left out of their tumbling window because its grace had run out."""
    assigned = assign_windows(df, ms, size_ms)
    return assigned.filter(~on_time(F.col("window_start_ms"), size_ms, grace_ms,
                                    F.col(stream_ms)))


def with_bounds(df: DataFrame, size_ms: int, start: str = "window_start_ms") -> DataFrame:
    """Replace a window start in ms by ``window_start`` and ``window_end`` timestamps."""
    return (df.withColumn("window_start", F.timestamp_millis(F.col(start)))
            .withColumn("window_end", F.timestamp_millis(F.col(start) + F.lit(size_ms)))
            .drop(start))


def session_counts(df: DataFrame, key: str, ms: str, gap_ms: int,
                   block_ms: int = ordered.TIME_BLOCK_MS) -> DataFrame:
    """Sessions per key: times at most ``gap_ms`` apart share a session.

    Returns key, session_start_ms, session_end_ms (first and last time) and
    count.  Sessions are found inside each (key, time block), then a session
    that reaches a block's edge is joined with the one across it, using a
    table of one row per (key, block).
    """
    rows = df.select(key, ms).withColumn("_b", F.floor(F.col(ms) / F.lit(block_ms)).cast("long"))
    in_block = Window.partitionBy(key, "_b").orderBy(ms)
    local = (rows
             .withColumn("_new", F.when(
                 F.lag(ms).over(in_block).isNull()
                 | (F.col(ms) - F.lag(ms).over(in_block) > F.lit(gap_ms)), 1).otherwise(0))
             .withColumn("_idx", F.sum("_new").over(
                 in_block.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(key, "_b", "_idx")
             .agg(F.min(ms).alias("_start"), F.max(ms).alias("_end"),
                  F.count(F.lit(1)).alias("_n")))
    blocks = local.groupBy(key, "_b").agg(
        F.min("_start").alias("_first"), F.max("_start").alias("_last_start"),
        F.max("_end").alias("_last_end"), F.count(F.lit(1)).alias("_sessions"))
    by_block = Window.partitionBy(key).orderBy("_b")
    prev_end = F.lag("_last_end").over(by_block)
    blocks = blocks.withColumn(
        "_cont", prev_end.isNotNull() & (F.col("_first") - prev_end <= F.lit(gap_ms)))
    # Start of the session still open at the block's end.
    own_open = (F.when(F.col("_sessions") > 1, F.col("_last_start"))
                .when(~F.col("_cont"), F.col("_first")))
    blocks = blocks.withColumn("_open", F.last(own_open, ignorenulls=True).over(
        by_block.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = blocks.withColumn(
        "_first_session_start",
        F.when(F.col("_cont"), F.lag("_open").over(by_block)).otherwise(F.col("_first")))
    joined = local.join(blocks.select(key, "_b", "_first_session_start"), [key, "_b"])
    start = F.when(F.col("_idx") == 1, F.col("_first_session_start")).otherwise(F.col("_start"))
    return (joined.withColumn("session_start_ms", start)
            .groupBy(key, "session_start_ms")
            .agg(F.max("_end").alias("session_end_ms"), F.sum("_n").alias("count")))


def session_updates(df: DataFrame, key: str, ms: str, order: Sequence[str],
                    gap_ms: int) -> DataFrame:
    """How sessions grow and merge as the rows of ``df`` come in ``order``.

    Each row gives the session that now holds it, with its count, and a row
    with a null count for each session whose bounds it changed.  Sessions
    that stay apart in the end never touch, so each final session is
    followed on its own.  ``df`` has partition and offset.
    """
    finals = session_counts(df, key, ms, gap_ms)
    columns = [key, ms, *order]
    marks = finals.select(key, F.col("session_start_ms").alias(ms),
                          F.col("session_start_ms").alias("_start"))
    points = df.select(*columns).unionByName(marks, allowMissingColumns=True).withColumn(
        "_b", F.floor(F.col(ms) / F.lit(ordered.TIME_BLOCK_MS)).cast("long"))
    # Marks come before the rows at their time.
    held = ordered.running_aggregate(points, [key], "_b", [ms, F.col("_start").isNull()],
                                     "_start", "max", "_session").filter(F.col("_start").isNull())

    def follow(rows: Iterator[dict]) -> Iterator[dict]:
        starts, ends, counts = [], [], []
        for row in rows:
            first = last = row[ms]
            to = bisect_right(starts, first)
            since = to - 1 if to and first - ends[to - 1] <= gap_ms else to
            to += to < len(starts) and starts[to] - last <= gap_ms
            if since < to:
                first, last = min(first, starts[since]), max(last, ends[to - 1])
            for old in zip(starts[since:to], ends[since:to]):
                if old != (first, last):
                    yield row | {"session_start_ms": old[0], "session_end_ms": old[1]}
            count = 1 + sum(counts[since:to])
            starts[since:to], ends[since:to], counts[since:to] = [first], [last], [count]
            yield row | {"session_start_ms": first, "session_end_ms": last, "count": count}

    schema = StructType([*df.select("partition", "offset", key).schema,
                         *[StructField(c, LongType())
                           for c in ("session_start_ms", "session_end_ms", "count")]])
    return replay(held.select(*columns, "_session"), [key, "_session"], order, follow, schema)


def sliding_counts(df: DataFrame, key: str, ms: str, diff_ms: int,
                   block_ms: int = ordered.TIME_BLOCK_MS) -> DataFrame:
    """Sliding windows placed by the records, with both ends inclusive.

    For each record time t there is the window ``[t - d, t]`` and, when it
    holds a record, ``[t + 1, t + 1 + d]``.  Equal windows appear once.
    Counts come from C(x), the key's number of records at or before x:
    C is a running sum over the key's distinct times plus the query points
    ``t - d - 1`` and ``t + 1 + d``, so no range join is needed.
    Returns key, window_start_ms, window_end_ms and count.
    """
    times = df.groupBy(key, ms).agg(F.count(F.lit(1)).alias("_w"))
    rec = times.select(key, F.col(ms).alias("_x"), F.lit(0).alias("_q"), "_w",
                       F.col(ms).alias("_t"), F.lit("t").alias("_role"))
    lo = times.select(key, (F.col(ms) - F.lit(diff_ms + 1)).alias("_x"), F.lit(1).alias("_q"),
                      F.lit(0).cast("long").alias("_w"), F.col(ms).alias("_t"),
                      F.lit("lo").alias("_role"))
    hi = times.select(key, (F.col(ms) + F.lit(diff_ms + 1)).alias("_x"), F.lit(1).alias("_q"),
                      F.lit(0).cast("long").alias("_w"), F.col(ms).alias("_t"),
                      F.lit("hi").alias("_role"))
    points = rec.unionByName(lo).unionByName(hi).withColumn(
        "_b", F.floor(F.col("_x") / F.lit(block_ms)).cast("long"))
    summed = ordered.running_aggregate(points, [key], "_b", ["_x", "_q", "_role", "_t"],
                                       "_w", "sum", "_c")
    per_time = summed.groupBy(key, "_t").agg(
        F.max(F.when(F.col("_role") == "t", F.col("_c"))).alias("_ct"),
        F.max(F.when(F.col("_role") == "lo", F.col("_c"))).alias("_clo"),
        F.max(F.when(F.col("_role") == "hi", F.col("_c"))).alias("_chi"))
    ending = per_time.select(key, (F.col("_t") - F.lit(diff_ms)).alias("window_start_ms"),
                             F.col("_t").alias("window_end_ms"),
                             (F.col("_ct") - F.col("_clo")).alias("count"))
    after = per_time.select(key, (F.col("_t") + F.lit(1)).alias("window_start_ms"),
                            (F.col("_t") + F.lit(diff_ms + 1)).alias("window_end_ms"),
                            (F.col("_chi") - F.col("_ct")).alias("count")).filter(
        F.col("count") > 0)
    return ending.unionByName(after).dropDuplicates([key, "window_end_ms"])


def unwindow(df: DataFrame) -> DataFrame:
    """Replace a windowed key by the plain key: drop the window bounds, keep every row."""
    return df.drop("window_start", "window_end", "window_start_ms", "window_end_ms")
