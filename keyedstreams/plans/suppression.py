"""Throttled counts: per-key and per-window counts released at most once per hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import person as P
from keyedstreams.operators import ordered, suppress, windows
from keyedstreams.plans import event_time, windows as W

SECOND = 1000


def _with_arrival(clocked):
    """Arrival order from the partition clock already computed as ``st_ms``."""
    return (clocked.withColumn("arrival", F.struct(F.col("st_ms").alias("clock"),
                                                   F.col("partition").alias("partition"),
                                                   F.col("offset").alias("offset")))
            .withColumn("_clock_ts", F.timestamp_millis("st_ms")))


def suppressed_tumbling_count(spark: SparkSession, data_dir: str, size_s: int = 10,
                              grace_s: int = 5, hold_s: int = 15) -> DataFrame:
    """First-branch counts in 10 s windows with 5 s grace, released once per 15 s hold.

    Each counted record updates its key and window; the suppression clock is
    the largest time of the counted records so far in the partition.
    """
    size_ms = size_s * SECOND
    branch = W.first_branch(spark, data_dir)
    assigned = windows.assign_windows(branch, "ms", size_ms).filter(
        windows.on_time(F.col("window_start_ms"), size_ms, grace_s * SECOND,
                        F.col("stream_ms")))
    counted = assigned.select("partition", "offset", "key", "ms", "window_start_ms",
                              "event_time")
    clocked = ordered.partition_clock(counted, "ms", "st_ms")
    with_counts = ordered.running_count_by_key(
        _with_arrival(clocked).withColumn("_gk", F.struct("key", "window_start_ms")), "_gk",
        "arrival", "_clock_ts", "count").drop("_gk")
    emissions = suppress.suppress(with_counts, clocked.select("partition", "offset", "st_ms"),
                                  ["key", "window_start_ms"], hold_s * SECOND)
    return windows.with_bounds(emissions, size_ms).select(
        "key", "window_start", "window_end", "count",
        F.timestamp_millis("emitted_at_ms").alias("emitted_at"))


def suppressed_key_count(spark: SparkSession, data_dir: str, hold_ms: int = 5) -> DataFrame:
    """Per-key counts over all time, released at most once per 5 ms of event time."""
    timed = event_time.timed_rows(spark, data_dir).filter(
        (F.col("status") == P.STATUS_OK) & F.col("key").isNotNull()).withColumn(
        "ms", F.unix_millis("event_time"))
    clocked = ordered.partition_clock(timed, "ms", "st_ms")
    with_counts = ordered.running_count_by_key(_with_arrival(clocked), "key", "arrival",
                                               "_clock_ts", "count")
    emissions = suppress.suppress(with_counts, clocked.select("partition", "offset", "st_ms"),
                                  ["key"], hold_ms)
    return emissions.select("key", "count",
                            F.timestamp_millis("emitted_at_ms").alias("emitted_at"))
