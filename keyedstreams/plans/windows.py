"""Windowed counts of the first key branch, and the per-key window jobs.

The first key branch holds the keys 'random1' and 'random2', matched
exactly.  Its stream time at a record is the largest event time of the
branch's records so far in the record's partition, in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams import session
from keyedstreams.functions import person as P
from keyedstreams.operators import ordered, windows
from keyedstreams.plans import event_time, persons, records
from keyedstreams.sources import sinks, topics

SECOND = 1000
FIRST_KEY_BRANCH = persons.KEY_BRANCHES[0][1]


def first_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed persons of the first key branch, with ``ms`` and ``stream_ms``."""
    timed = event_time.timed_rows(spark, data_dir).filter(
        (F.col("status") == P.STATUS_OK) & F.col("key").isin(*FIRST_KEY_BRANCH)).select(
        "partition", "offset", "key", "event_time")
    clocked = ordered.partition_clock(timed, "event_time", "stream_time")
    return (clocked.withColumn("ms", F.unix_millis("event_time"))
            .withColumn("stream_ms", F.unix_millis("stream_time")))


def tumbling_count_hot_keys(spark: SparkSession, data_dir: str, size_s: int = 30,
                            grace_s: int = 10,
                            branch: DataFrame | None = None) -> DataFrame:
    """Counts per key in 30 s tumbling windows with 10 s of grace."""
    counts = windows.windowed_counts(branch or first_branch(spark, data_dir), "key", "ms",
                                     "stream_ms", size_s * SECOND, grace_ms=grace_s * SECOND)
    return counts.select("key", "window_start", "window_end", "count")


def hopping_count_hot_keys(spark: SparkSession, data_dir: str, size_s: int = 30,
                           step_s: int = 10, grace_s: int = 10,
                           branch: DataFrame | None = None) -> DataFrame:
    """Counts per key in 30 s windows every 10 s, with 10 s of grace per window."""
    counts = windows.windowed_counts(branch or first_branch(spark, data_dir), "key", "ms",
                                     "stream_ms", size_s * SECOND, step_s * SECOND, grace_s * SECOND)
    return counts.select("key", "window_start", "window_end", "count")


def late_record_report(spark: SparkSession, data_dir: str, size_s: int = 30,
                       grace_s: int = 10) -> DataFrame:
    """Records a 30 s tumbling window left out because its 10 s grace had run out."""
    late = windows.late_rows(first_branch(spark, data_dir), "ms", "stream_ms",
                             size_s * SECOND, grace_s * SECOND)
    return late.select("partition", "offset", "key", "event_time",
                       F.timestamp_millis("window_start_ms").alias("window_start"),
                       "stream_time")


def session_count_hot_keys(spark: SparkSession, data_dir: str, gap_s: int = 5,
                           branch: DataFrame | None = None) -> DataFrame:
    """Sessions per key: times at most 5 s apart share one."""
    sessions = windows.session_counts(branch or first_branch(spark, data_dir), "key", "ms",
                                      gap_s * SECOND)
    return sessions.select("key",
                           F.timestamp_millis("session_start_ms").alias("window_start"),
                           F.timestamp_millis("session_end_ms").alias("window_end"),
                           "count")


def sliding_count_hot_keys(spark: SparkSession, data_dir: str, diff_s: int = 10,
                           branch: DataFrame | None = None) -> DataFrame:
    """Counts in 10 s sliding windows placed by the records themselves."""
    slid = windows.sliding_counts(branch or first_branch(spark, data_dir), "key", "ms",
                                  diff_s * SECOND)
    return slid.select("key", F.timestamp_millis("window_start_ms").alias("window_start"),
                       F.timestamp_millis("window_end_ms").alias("window_end"), "count")


def tumbling_double_count(spark: SparkSession, data_dir: str, size_s: int = 30) -> DataFrame:
    """Per key, 30 s tumbling windows of record time with no grace, counted as a double.

    The count is the fold that starts at 0.0 and adds 1.0 per record.
    """
    rows = records.ok_persons(spark, data_dir, with_key=True).select(
        "partition", "offset", "key", "timestamp")
    clocked = ordered.partition_clock(rows, "timestamp", "stream_time")
    staged = (clocked.withColumn("ms", F.unix_millis("timestamp"))
              .withColumn("stream_ms", F.unix_millis("stream_time")))
    counts = windows.windowed_counts(staged, "key", "ms", "stream_ms", size_s * SECOND)
    return counts.select("key", "window_start", "window_end",
                         (F.lit(0.0) + F.col("count").cast("double")).alias("value"))


def tumbling_count_changelog(spark: SparkSession, data_dir: str, size_s: int = 30,
                             grace_s: int = 10, out_dir: str | None = None) -> DataFrame:
    """Every update of the 30 s tumbling counts: one per counted record.

    With ``out_dir`` the updates are written to ``out_dir/changelog``.
    """
    size_ms = size_s * SECOND
    assigned = windows.assign_windows(first_branch(spark, data_dir), "ms", size_ms)
    counted = assigned.filter(windows.on_time(F.col("window_start_ms"), size_ms,
                                              grace_s * SECOND, F.col("stream_ms")))
    numbered = ordered.running_aggregate(
        counted.withColumn("_b", ordered.time_block("stream_time")), ["key", "window_start_ms"],
        "_b", ["stream_ms", "partition", "offset"], F.lit(1), "sum", "count")
    updates = windows.with_bounds(numbered, size_ms).select(
        "partition", "offset", "key", "window_start", "window_end", F.col("count").cast("long"))
    return sinks.kept_changelog(updates, out_dir)


def session_changelog(spark: SparkSession, data_dir: str, gap_s: int = 5,
                      out_dir: str | None = None) -> DataFrame:
    """Every update of the session counts; a null count retracts a session.

    A record that extends a session or joins two retracts their old bounds.
    With ``out_dir`` the updates are written to ``out_dir/changelog``.
    """
    updates = windows.session_updates(first_branch(spark, data_dir), "key", "ms",
                                      ["stream_ms", "partition", "offset"], gap_s * SECOND)
    return sinks.kept_changelog(updates.select(
        "partition", "offset", "key", F.timestamp_millis("session_start_ms").alias("window_start"),
        F.timestamp_millis("session_end_ms").alias("window_end"), "count"), out_dir)


def window_count_lookup(spark: SparkSession, data_dir: str, lookback_s: int = 3600,
                        out_dir: str | None = None) -> DataFrame:
    """The windows that each requested key had in the hour before the request.

    Each kind of window count is first kept as a table named for it, under
    ``out_dir`` or else a new work folder; the requests are answered from those.
    The topic is decoded once for all kinds.
    """
    folder = out_dir or session.run_folder(spark, "window-counts")
    kinds = {"tumbling": tumbling_count_hot_keys, "hopping": hopping_count_hot_keys,
             "session": session_count_hot_keys, "sliding": sliding_count_hot_keys}
    branch = ordered.materialize(first_branch(spark, data_dir))
    kept = None
    for kind, job in kinds.items():
        job(spark, data_dir, branch=branch).write.parquet(f"{folder}/{kind}")
        rows = spark.read.parquet(f"{folder}/{kind}").withColumn("kind", F.lit(kind))
        kept = rows if kept is None else kept.unionByName(rows)
    span = lookback_s * 1_000_000

    def bucket(time: str):
        return F.floor(F.unix_micros(time) / F.lit(span)).cast("long")

    # A window that starts within the span before a request is in its bucket or the one before.
    near = kept.withColumn("_near", F.explode(F.array(bucket("window_start"),
                                                      bucket("window_start") + 1)))
    requests = topics.read_table(spark, data_dir, "lookup_requests").select(
        "request_id", "requested_key", F.unix_micros("requested_at").alias("_at"),
        bucket("requested_at").alias("_near"))
    age = F.col("_at") - F.unix_micros("window_start")
    return (requests.join(near.withColumnRenamed("key", "requested_key"),
                          ["requested_key", "_near"])
            .filter(age.between(0, span))
            .select("request_id", "requested_key", "kind", "window_start", "window_end", "count"))


# DuckDB SQL for the first-branch tumbling count with per-window grace.
TUMBLING_COUNT_HOT_KEYS_SQL = f"""
WITH b AS (
  SELECT * FROM ({event_time.EVENT_TIMES_SQL}) e
  WHERE status = 'ok' AND key IN ('random1', 'random2')
),
s AS (
  SELECT *, max(ems) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream
  FROM b
),
w AS (SELECT key, ems - ((ems % 30000) + 30000) % 30000 AS s, stream FROM s)
SELECT key, make_timestamp(s * 1000) AS window_start,
  make_timestamp((s + 30000) * 1000) AS window_end, count(*) AS count
FROM w WHERE s + 40000 > stream GROUP BY key, s
"""


# DuckDB SQL for first-branch sessions: times at most 5 s apart share one.
SESSION_COUNT_HOT_KEYS_SQL = f"""
WITH b AS (
  SELECT key, ems FROM ({event_time.EVENT_TIMES_SQL}) e
  WHERE status = 'ok' AND key IN ('random1', 'random2')
),
n AS (
  SELECT key, ems, CASE WHEN ems - lag(ems) OVER (PARTITION BY key ORDER BY ems) <= 5000
                        THEN 0 ELSE 1 END AS new FROM b
),
s AS (SELECT key, ems, sum(new) OVER (PARTITION BY key ORDER BY ems, new DESC
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM n)
SELECT key, make_timestamp(min(ems) * 1000) AS window_start,
  make_timestamp(max(ems) * 1000) AS window_end, count(*) AS count
FROM s GROUP BY key, sid
"""

# DuckDB SQL for first-branch sliding windows of 10 s, both ends inclusive.
SLIDING_COUNT_HOT_KEYS_SQL = f"""
WITH b AS (
  SELECT key, ems FROM ({event_time.EVENT_TIMES_SQL}) e
  WHERE status = 'ok' AND key IN ('random1', 'random2')
),
ends AS (
  SELECT DISTINCT key, ems AS e FROM b
  UNION
  SELECT DISTINCT key, ems + 10001 AS e FROM b
),
c AS (
  SELECT ends.key, ends.e, count(b.ems) AS n
  FROM ends LEFT JOIN b ON b.key = ends.key AND b.ems BETWEEN ends.e - 10000 AND ends.e
  GROUP BY ends.key, ends.e
)
SELECT key, make_timestamp((e - 10000) * 1000) AS window_start,
  make_timestamp(e * 1000) AS window_end, n AS count
FROM c WHERE n > 0
"""


_BRANCH_STREAM_SQL = f"""
SELECT *, max(ems) OVER (PARTITION BY "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream
FROM ({event_time.EVENT_TIMES_SQL}) e
WHERE status = 'ok' AND key IN ('random1', 'random2')
"""

# DuckDB SQL for first-branch hopping windows: 30 s every 10 s, 10 s grace per window.
HOPPING_COUNT_HOT_KEYS_SQL = f"""
WITH w AS (
  SELECT key, stream, ems - ((ems % 10000) + 10000) % 10000 - k * 10000 AS s
  FROM ({_BRANCH_STREAM_SQL}) b, (VALUES (0), (1), (2)) AS shifts(k)
)
SELECT key, make_timestamp(s * 1000) AS window_start,
  make_timestamp((s + 30000) * 1000) AS window_end, count(*) AS count
FROM w WHERE s + 40000 > stream GROUP BY key, s
"""

# DuckDB SQL for the records left out of their 30 s window after 10 s of grace.
LATE_RECORD_REPORT_SQL = f"""
WITH w AS (SELECT *, ems - ((ems % 30000) + 30000) % 30000 AS s FROM ({_BRANCH_STREAM_SQL}) b)
SELECT "partition", "offset", key, make_timestamp(ems * 1000) AS event_time,
  make_timestamp(s * 1000) AS window_start, make_timestamp(stream * 1000) AS stream_time
FROM w WHERE s + 40000 <= stream
"""
