"""Writing to an intermediate topic and continuing from it; consumer resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams import session
from keyedstreams.functions import person as P
from keyedstreams.operators import ordered, routing
from keyedstreams.plans import persons, records
from keyedstreams.sources import topics

CONSUMER_OFFSETS = "consumer_offsets"


def write_intermediate(spark: SparkSession, data_dir: str, path: str) -> None:
    """Encode decoded persons as JSON and write them as an intermediate topic.

    The original partition and offset travel with each record.  The folder
    must be new, so a restarted writer leaves one copy of each record.
    """
    encoded = persons.person_json_export(spark, data_dir)
    encoded.select(F.col("key").cast("binary").alias("key"), "value", "partition", "offset") \
        .write.parquet(path)


def read_intermediate(spark: SparkSession, path: str) -> DataFrame:
    """Read the intermediate topic back and decode it again."""
    raw = spark.read.parquet(path)
    decoded = P.with_person(raw.select("partition", "offset", topics.utf8_text("key").alias("key"),
                                       "value"), "value", "p")
    return decoded.select("partition", "offset", "key", F.col("p_name").alias("name"),
                          F.col("p_age").alias("age"))


def through_topic_roundtrip(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Persons written to an intermediate topic folder and read back as a second job."""
    folder = out_dir or session.run_folder(spark, "through_topic")
    write_intermediate(spark, data_dir, f"{folder}/topic")
    return read_intermediate(spark, f"{folder}/topic")


def resume_offsets(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Per partition, where ``group`` resumes ``topic``: its latest commit's offset.

    The latest commit is by commit time, ties to the greater offset; a commit
    lower than earlier ones still wins when it is the latest.
    """
    commits = offsets.filter((F.col("group_id") == group) & (F.col("topic") == topic))
    return commits.groupBy("partition").agg(F.max_by(
        F.col("committed_offset"), F.struct("commit_time", "committed_offset"))
        .alias("resume_offset"))


def resume_from_committed_offsets(spark: SparkSession, data_dir: str,
                                  group: str = "people-reader", topic: str = "people-json",
                                  topic_table: str = records.PERSON_TOPIC) -> DataFrame:
    """The records a consumer group must still process after a stop.

    A partition with no commit resumes at its earliest offset.  The resume
    table has one row per topic partition, a number fixed by the topic's
    configuration, so the join takes it as a broadcast.
    """
    offsets = topics.read_table(spark, data_dir, CONSUMER_OFFSETS)
    resume = resume_offsets(offsets, group, topic)
    return pending(topics.read_topic(spark, data_dir, topic_table), resume)


def pending(raw: DataFrame, resume: DataFrame) -> DataFrame:
    """Records from each partition's resume offset on, once each.

    Processed records are left out before copies are removed.
    """
    joined = raw.select("partition", "offset", "key", "value").join(
        F.broadcast(resume), "partition", "left")
    left = joined.filter(F.col("resume_offset").isNull()
                         | (F.col("offset") >= F.col("resume_offset")))
    return topics.distinct_records(left.select("partition", "offset", "key", "value"),
                                   ["partition", "offset"])


def next_commits(processed: DataFrame, group: str, topic: str) -> DataFrame:
    """Commit rows to append once the processed records' output is written."""
    return processed.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")) \
        .select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition",
                "committed_offset", F.current_timestamp().alias("commit_time"),
                F.lit(None).cast("string").alias("metadata"))


def commit_after_write(spark: SparkSession, data_dir: str, group: str = "people-reader",
                       topic: str = "people-json", topic_table: str = records.PERSON_TOPIC,
                       out_dir: str | None = None, offsets: DataFrame | None = None) -> DataFrame:
    """Write the records that a consumer group has still to process, then commit.

    Records go to ``out_dir/records`` and, once they are written, the new commits
    to ``out_dir/commits``, in the columns of the offsets table.  ``offsets``
    replaces the offsets table of ``data_dir``, for a run after earlier commits.
    Returns one row per partition with records: its resume offset (its first
    offset if the group never committed), records written and committed offset.
    """
    folder = out_dir or session.run_folder(spark, "commit_after_write")
    known = topics.read_table(spark, data_dir, CONSUMER_OFFSETS) if offsets is None else offsets
    resume = ordered.materialize(resume_offsets(known, group, topic))
    pending(topics.read_topic(spark, data_dir, topic_table), resume).write.parquet(
        f"{folder}/records")
    written = spark.read.parquet(f"{folder}/records")
    next_commits(written, group, topic).write.parquet(f"{folder}/commits")
    commits = spark.read.parquet(f"{folder}/commits")
    counts = written.groupBy("partition").agg(F.count("*").alias("records"),
                                              F.min("offset").alias("first"))
    return (commits.join(counts, "partition").join(resume, "partition", "left")
            .select("group_id", "topic", "partition",
                    F.coalesce("resume_offset", "first").alias("resume_offset"), "records",
                    "committed_offset"))


def landing_audit(records_: DataFrame) -> DataFrame:
    """Per topic and partition, what a replay of landed topic rows would stumble over.

    Counts repeated rows, offsets without a record, tombstones, records with a
    timestamp below an earlier one, and keys that other partitions have too.
    """
    part = ["topic", "partition"]
    once = records_.groupBy(*part, "offset").agg(
        F.count("*").alias("rows"), F.first("timestamp").alias("timestamp"),
        F.first(F.col("value").isNull()).alias("tombstone"))
    blocked = once.withColumn("_block", ordered.offset_block("offset"))
    clocked = ordered.running_aggregate(blocked, part, "_block", ["offset"], "timestamp", "max",
                                        "_before", include_current=False)
    counts = clocked.groupBy(*part).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count("*").alias("records"), (F.sum("rows") - F.count("*")).alias("copies"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count_if("tombstone").alias("tombstones"),
        F.count_if(F.col("timestamp") < F.col("_before")).alias("backward"))
    keys = records_.where("key is not null").select(*part, "key").distinct()
    spread = keys.groupBy("topic", "key").agg(F.collect_set("partition").alias("partitions"))
    shared = (spread.where(F.size("partitions") > 1)
              .select("topic", F.explode("partitions").alias("partition"))
              .groupBy(*part).agg(F.count("*").alias("shared_keys")))
    return counts.join(shared, part, "left").fillna(0, ["shared_keys"])


def topic_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing audit of all five topic tables."""
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    return landing_audit(routing.merge(*[
        topics.read_topic(spark, data_dir, name).select(*columns)
        for name in ("person_topic", "text_topic", "avro_topic", "pair_topic",
                     "store_changelog")]))


# DuckDB SQL check of the consumer resume.
RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH resume AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS r
  FROM consumer_offsets WHERE group_id = 'people-reader' AND topic = 'people-json'
  GROUP BY "partition"
)
SELECT t."partition", t."offset", t.key, t.value
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM person_topic) t
LEFT JOIN resume USING ("partition")
WHERE resume.r IS NULL OR t."offset" >= resume.r
"""
