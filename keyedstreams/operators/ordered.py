"""Order-dependent aggregates that stay parallel at any size.

Stream time, arrival positions and running counts depend on the order of
records inside a topic partition or a key.  A window over the whole
partition or key would run in a single task, so these operators split the
order into blocks (offset ranges or time buckets):

1. aggregate each block (a table far smaller than the data);
2. combine the blocks before each block with a window over that small table;
3. put what came before a block in front of its rows, as one more row, and finish
   inside each block with a window over ``(group, block)``, which Spark spreads over
   many tasks and sorts once.

Only groups with more rows than one task should order are cut.  The others, such as the
many keys that are seldom used, are ordered whole, so that they add nothing to the table
of blocks.

The input is read several times (for the sizes, the blocks and the rows), so it is
first checkpointed to the session's checkpoint folder: a chain of these
operators then costs one pass per step instead of doubling the work of
everything upstream at every step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedstreams.session import work_dir

# Offsets per block for orders inside a topic partition.
OFFSET_BLOCK = 1 << 16
# Milliseconds per block for orders in event or record time.
TIME_BLOCK_MS = 60_000
# Rows that one task orders, about; groups with more of them are cut into blocks.
TASK_ROWS = 1 << 17

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def offset_block(offset: Column | str, size: int = OFFSET_BLOCK) -> Column:
    """The block of an offset."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(c / F.lit(size)).cast("long")


def time_block(ts: Column | str, size_ms: int = TIME_BLOCK_MS) -> Column:
    """The block of an instant, in buckets of ``size_ms`` from the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(c) / F.lit(size_ms)).cast("long")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a batch frame with a reliable checkpoint.

    The data goes to the session's checkpoint folder (see
    ``keyedstreams.session.work_dir``), which survives the loss of any
    executor.  Streaming frames are returned as they are.
    """
    if df.isStreaming:
        return df
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def running_aggregate(df: DataFrame, group: Sequence[str], block: str,
                      order: Sequence[Column | str], value: Column | str,
                      fn: str, out: str, include_current: bool = True,
                      listed: bool = False) -> DataFrame:
    """Add ``out``: ``fn`` of ``value`` over the earlier rows of each group.

    Rows are ordered by ``block`` and then ``order``, which must make the
    order total inside a block.  ``include_current`` decides whether a row
    counts itself.  ``fn`` is 'sum', 'max' or 'min'.  Nulls are ignored; a
    running max or min with no earlier value is null, a sum is 0.

    ``listed`` says that the rows may be far more than the input has, as those of a join
    are.  They are then counted and dealt out to as many tasks as they need, so that the
    memory of one task doesn't grow with them.
    """
    agg = _AGGS[fn]
    group = list(group)
    staged = materialize(df.withColumn("_ra_value", F.col(value) if isinstance(value, str)
                                       else value))
    long = staged.groupBy(*group).agg(F.count(F.lit(1)).alias("_ra_rows")).filter(
        F.col("_ra_rows") > TASK_ROWS)
    # There is at most one long group for every TASK_ROWS rows.
    cut = staged.join(F.broadcast(long), group, "left").withColumn(
        "_ra_block", F.when(F.col("_ra_rows").isNotNull(), F.col(block))).drop("_ra_rows")
    earlier_blocks = Window.partitionBy(*group).orderBy("_ra_block").rowsBetween(
        Window.unboundedPreceding, -1)
    before = cut.filter(F.col("_ra_block").isNotNull()).groupBy(*group, "_ra_block").agg(
        agg("_ra_value").alias("_ra_value")).withColumn(
        "_ra_value", agg("_ra_value").over(earlier_blocks)).filter(
        F.col("_ra_value").isNotNull())
    rows = cut.withColumn("_ra_row", F.lit(True)).unionByName(
        before.withColumn("_ra_row", F.lit(False)), allowMissingColumns=True)
    if listed:
        tasks = math.ceil(staged.count() / TASK_ROWS)
        if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            rows = rows.repartition(tasks, *group, "_ra_block")
    inside = Window.partitionBy(*group, "_ra_block").orderBy("_ra_row", block, *order).rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1)
    found = agg("_ra_value").over(inside)
    return (rows.withColumn(out, F.coalesce(found, F.lit(0)) if fn == "sum" else found)
            .filter("_ra_row").drop("_ra_value", "_ra_block", "_ra_row"))


def partition_clock(df: DataFrame, ts: str, out: str, include_current: bool = True,
                    partition: str = "partition", offset: str = "offset",
                    block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Stream time of a topic partition: the largest ``ts`` so far in offset order."""
    staged = df.withColumn("_clock_block", offset_block(offset, block_size))
    return running_aggregate(staged, [partition], "_clock_block", [offset], ts,
                             "max", out, include_current).drop("_clock_block")


def partition_position(df: DataFrame, out: str, partition: str = "partition",
                       offset: str = "offset",
                       block_size: int = OFFSET_BLOCK) -> DataFrame:
    """1-based position of each row among the rows of its partition, by offset."""
    staged = df.withColumn("_pos_block", offset_block(offset, block_size))
    return running_aggregate(staged, [partition], "_pos_block", [offset], F.lit(1),
                             "sum", out).drop("_pos_block")


def arrival_order(df: DataFrame, ts: str = "timestamp", partition: str = "partition",
                  offset: str = "offset", out: str = "arrival") -> DataFrame:
    """A total arrival order across partitions, as a sortable struct.

    Inside a partition arrival is offset order.  Across partitions records
    compare by time; the partition's clock (its largest time so far) stands
    for a record's time, because it never decreases with offset, so the
    struct ``(clock, partition, offset)`` keeps offset order within each
    partition and time order across them.
    """
    clocked = partition_clock(df, ts, "_arrival_clock", partition=partition,
                              offset=offset)
    return clocked.withColumn(
        out, F.struct(F.col("_arrival_clock").alias("clock"),
                      F.col(partition).alias("partition"),
                      F.col(offset).alias("offset"))).drop("_arrival_clock")


def running_count_by_key(df: DataFrame, key: str, arrival: str, time_col: str,
                         out: str, block_ms: int = TIME_BLOCK_MS,
                         listed: bool = False) -> DataFrame:
    """Number of rows of the same key up to and including each row.

    Rows are ordered by ``arrival`` (a sortable column); ``time_col`` is a
    timestamp that never decreases along that order and picks the block.
    ``listed`` is that of ``running_aggregate``.
    """
    staged = df.withColumn("_rc_block", time_block(time_col, block_ms))
    return running_aggregate(staged, [key], "_rc_block", [arrival], F.lit(1),
                             "sum", out, listed=listed).drop("_rc_block")
