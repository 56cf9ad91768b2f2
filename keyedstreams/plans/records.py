"""Decoded person records, shared by the person jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import person as P
from keyedstreams.operators import ordered
from keyedstreams.sources import topics

PERSON_TOPIC = "person_topic"

PERSON_COLUMNS = ["partition", "offset", "key", "status", "name", "age",
                  "birth_date", "event_time_text"]


def decode_person_topic(raw: DataFrame, mode: str = "permissive") -> DataFrame:
    """Decode a landed person topic, one row per delivered row (copies kept).

    ``mode`` is 'permissive' (mark malformed rows), 'drop' (leave them out)
    or 'fail' (stop at the first malformed row).
    """
    decoded = P.with_person(raw.select(
        "partition", "offset", topics.utf8_text("key").alias("key"), "timestamp", "value"),
        "value", "p")
    status = F.col("p_status")
    if mode == "fail":
        status = F.when(
            status == P.STATUS_MALFORMED,
            F.raise_error(F.format_string(
                "malformed record at partition %d offset %d",
                F.col("partition"), F.col("offset")))).otherwise(status)
    out = decoded.select(
        "partition", "offset", "key", "timestamp", status.alias("status"),
        F.col("p_name").alias("name"),
        F.col("p_age").alias("age"),
        F.col("p_birth_date").alias("birth_date"),
        F.col("p_event_time_text").alias("event_time_text"))
    if mode == "drop":
        out = out.filter(F.col("status") != P.STATUS_MALFORMED)
    return out


def person_rows(spark: SparkSession, data_dir: str, mode: str = "permissive") -> DataFrame:
    """Decoded persons, one row per record: exact copies count once.

    Columns: partition, offset, key, timestamp, status, name, age,
    birth_date, event_time_text.
    """
    raw = topics.read_topic(spark, data_dir, PERSON_TOPIC)
    return topics.distinct_records(decode_person_topic(raw, mode),
                                   ["partition", "offset"])


def ok_persons(spark: SparkSession, data_dir: str, with_key: bool = False) -> DataFrame:
    """Persons whose record decoded; optionally only those with a key."""
    rows = person_rows(spark, data_dir).filter(F.col("status") == P.STATUS_OK)
    return rows.filter(F.col("key").isNotNull()) if with_key else rows


def persons_by_arrival(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Persons with a key, and ``arrival``, their order over all partitions.

    Every record of a partition moves its clock, also those without a person.
    Returns partition, offset, key, timestamp, ``columns`` and arrival.
    """
    rows = person_rows(spark, data_dir).select("partition", "offset", "key", "timestamp",
                                               "status", *columns)
    return ordered.arrival_order(rows).filter(
        (F.col("status") == P.STATUS_OK) & F.col("key").isNotNull()).drop("status")


def quarantined(rows: DataFrame, status: str) -> DataFrame:
    """Rows whose status is not ok or null, with their raw bytes and position."""
    return topics.distinct_records(
        rows.filter(~F.col(status).isin(P.STATUS_OK, P.STATUS_NULL))
        .select("partition", "offset", "key", "value", F.col(status).alias("status")),
        ["partition", "offset"])


def person_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed person records: partition, offset, key and value bytes."""
    raw = topics.read_topic(spark, data_dir, PERSON_TOPIC)
    return quarantined(P.with_person(raw, "value", "p"), "p_status")


# DuckDB SQL for the decoded person topic, one row per record: the same
# status, name, age, birth instant and event-time text rules, written
# independently with DuckDB's JSON functions.  Other checks build on it.
DECODED_PERSONS_SQL = r"""
WITH raw AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value, "timestamp"
  FROM person_topic
),
t AS (
  SELECT "partition", "offset", decode(key) AS key, value, "timestamp",
         try(decode(value)) AS txt
  FROM raw
),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS obj
  FROM t
),
f AS (
  SELECT *, obj->>'name' AS f_name, obj->>'age' AS f_age, obj->>'birthDate' AS f_birth,
         obj->>'timestamp' AS f_ts,
         CASE WHEN json_type(obj, '$.age') <> 'VARCHAR' OR regexp_full_match(obj->>'age', '-?[0-9]+')
              THEN try_cast(obj->>'age' AS DECIMAL(38, 15)) END AS age_num
  FROM j
),
c AS (
  SELECT *,
    CASE WHEN f_age IS NULL THEN 0
         WHEN age_num IS NOT NULL AND age_num = floor(age_num)
              AND age_num BETWEEN -2147483648 AND 2147483647 THEN CAST(age_num AS INTEGER)
    END AS c_age,
    CASE WHEN f_birth IS NULL THEN NULL
         WHEN regexp_full_match(f_birth,
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
              THEN try_cast(f_birth AS TIMESTAMPTZ)
         WHEN regexp_full_match(f_birth, '[A-Z][a-z]{2} \d{1,2}, \d{4} \d{1,2}:\d{2}:\d{2} [AP]M')
              THEN try_strptime(f_birth || ' +0000', '%b %d, %Y %I:%M:%S %p %z')
    END AS c_birth
  FROM f
)
SELECT "partition", "offset", key, "timestamp",
  CASE WHEN value IS NULL THEN 'null'
       WHEN txt IS NULL THEN 'malformed'
       WHEN regexp_full_match(txt, '\s*null\s*') THEN 'null'
       WHEN obj IS NULL THEN 'malformed'
       WHEN c_age IS NULL THEN 'malformed'
       WHEN f_birth IS NOT NULL AND c_birth IS NULL THEN 'malformed'
       ELSE 'ok' END AS status,
  f_name, c_age, c_birth, f_ts
FROM c
"""

PERSON_DECODE_SQL = f"""
SELECT "partition", "offset", key, status,
  CASE WHEN status = 'ok' THEN f_name END AS name,
  CASE WHEN status = 'ok' THEN c_age END AS age,
  CASE WHEN status = 'ok' THEN c_birth END AS birth_date,
  CASE WHEN status = 'ok' THEN f_ts END AS event_time_text
FROM ({DECODED_PERSONS_SQL}) d
"""
