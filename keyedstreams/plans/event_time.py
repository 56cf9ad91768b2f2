"""Event time from the payload, with the partition clock as the fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import person as P
from keyedstreams.functions import times
from keyedstreams.operators import ordered
from keyedstreams.plans import records

SOURCE_PAYLOAD, SOURCE_CLOCK = "payload", "clock"


def classify_event_time(rows: DataFrame) -> DataFrame:
    """Add ``payload_time`` and ``time_error`` from ``event_time_text``.

    A payload time is a full instant 'yyyy-MM-ddTHH:mm:ss[.fraction]Z',
    truncated to milliseconds.  Any other text is an error; a null record or
    a missing field has no payload time and no error.
    """
    text = F.col("event_time_text")
    valid = text.rlike(times.ISO_UTC_INSTANT)
    payload = F.when(valid, times.truncate_to_millis(F.try_to_timestamp(text)))
    return (rows.withColumn("payload_time", payload)
            .withColumn("time_error", text.isNotNull() & payload.isNull()))


def assign_event_time(rows: DataFrame) -> DataFrame:
    """Event time for rows in one topic: payload time, else the partition clock.

    ``rows`` has partition, offset and event_time_text.  Rows with an
    unreadable time are left out and do not move the clock; the clock is the
    largest event time of the earlier kept rows of the partition, and a row
    with neither time is dropped.  Adds ``event_time`` and ``source``.
    """
    kept = classify_event_time(rows).filter(~F.col("time_error"))
    clocked = ordered.partition_clock(kept, "payload_time", "_clock", include_current=False)
    return (clocked
            .withColumn("event_time", F.coalesce(F.col("payload_time"), F.col("_clock")))
            .withColumn("source", F.when(F.col("payload_time").isNotNull(),
                                         F.lit(SOURCE_PAYLOAD)).otherwise(F.lit(SOURCE_CLOCK)))
            .filter(F.col("event_time").isNotNull())
            .drop("_clock", "payload_time", "time_error"))


def timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and null records with their event time and status.

    Only the columns the event-time jobs use are kept, because the clock step
    checkpoints its input whole.
    """
    rows = records.person_rows(spark, data_dir).filter(
        F.col("status").isin(P.STATUS_OK, P.STATUS_NULL))
    return assign_event_time(rows.select("partition", "offset", "key", "status",
                                         "event_time_text")).drop("event_time_text")


def event_time_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept record's event time and where it came from."""
    return timed_rows(spark, data_dir).select("partition", "offset", "key", "event_time",
                                              "source")


def event_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose time text is not an instant, with the text."""
    rows = records.person_rows(spark, data_dir).filter(
        F.col("status").isin(P.STATUS_OK, P.STATUS_NULL))
    return classify_event_time(rows).filter(F.col("time_error")).select(
        "partition", "offset", "key", "event_time_text")


# DuckDB SQL for event times, from the definition: payload instants, else the
# largest payload time of earlier kept records of the partition.
EVENT_TIMES_SQL = f"""
WITH r AS (
  SELECT "partition", "offset", key, status, f_ts AS t
  FROM ({records.DECODED_PERSONS_SQL}) d WHERE status IN ('ok', 'null')
),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z')
         THEN epoch_us(CAST(t AS TIMESTAMPTZ)) // 1000 END AS pay,
    t IS NOT NULL AND NOT regexp_full_match(t,
      '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z') AS err
  FROM r
),
k AS (
  SELECT *, max(pay) OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM c WHERE NOT err
)
SELECT "partition", "offset", key, status, coalesce(pay, clock) AS ems,
  CASE WHEN pay IS NOT NULL THEN 'payload' ELSE 'clock' END AS source
FROM k WHERE coalesce(pay, clock) IS NOT NULL
"""

EVENT_TIME_ASSIGN_SQL = f"""
SELECT "partition", "offset", key, make_timestamp(ems * 1000) AS event_time, source
FROM ({EVENT_TIMES_SQL}) e
"""
