"""Jobs over the text topic: log, process and print each record."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import render
from keyedstreams.operators import routing
from keyedstreams.sources import sinks, topics

TEXT_TOPIC = "text_topic"
TEXT_LABEL = "tweets-stream"


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text topic from its earliest offset, one row per record, as text."""
    raw = topics.read_topic(spark, data_dir, TEXT_TOPIC)
    return topics.distinct_records(raw.select(
        "partition", "offset", topics.utf8_text("key").alias("key"),
        topics.utf8_text("value").alias("value")), ["partition", "offset"])


def consumer_log_line(key: Column, value: Column) -> Column:
    """The simple consumer's log line for one record."""
    return F.concat(F.lit("Hello from simple stream consumer: Key: "), render.or_null(key),
                    F.lit(" value: "), render.or_null(value))


def text_log_each_record(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """One log line per record of the text topic."""
    out = text_records(spark, data_dir).withColumn(
        "line", consumer_log_line(F.col("key"), F.col("value")))
    if out_dir:
        sinks.write_lines(out, f"{out_dir}/log")
    return out


def topology_log_line(key: Column, value: Column) -> Column:
    """The example processor: a log line per record, nothing forwarded."""
    return F.concat(F.lit("Hello data from topology, key: "), render.or_null(key),
                    F.lit(" value: "), render.or_null(value))


def words_to_keys(key: Column, value: Column) -> Column:
    """A processor that forwards each word of a line as key, with the line's key as value."""
    words = F.filter(F.split(value, "[ \\t\\n\\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.struct(w.alias("key"), key.alias("value")))


def text_word_count(spark: SparkSession, data_dir: str,
                    processor: Callable[[Column, Column], Column] | routing.RecordFunction
                    = words_to_keys,
                    out_dir: str | None = None) -> DataFrame:
    """Records forwarded per key by a processor of the text topic; by default, words.

    ``processor`` takes a record's key and value and returns an array of (key,
    value) structs, one for each record to forward; a plain Python function goes in a
    ``RecordFunction``.  With ``out_dir`` the forwarded records are written to
    ``out_dir/forwarded`` and counted from there.
    """
    records = text_records(spark, data_dir)
    forwarded = routing.forward(records, processor)
    if out_dir:
        sinks.write_topic(forwarded, f"{out_dir}/forwarded")
        forwarded = spark.read.parquet(f"{out_dir}/forwarded")
    return forwarded.groupBy(F.col("key").alias("word")).count()


def run_processor(records: DataFrame, processor: Callable[[Column, Column], Column]
                  ) -> tuple[DataFrame, DataFrame]:
    """Run a per-record processor of key and value; return (log, forwarded).

    The processor returns the log line as a Column and holds no state, so
    the work is a projection in generated code.  It forwards nothing, so the
    forwarded stream is empty but keeps the record columns.
    """
    log = records.select("partition", "offset",
                         processor(F.col("key"), F.col("value")).alias("line"))
    forwarded = records.select("key", "value").limit(0)
    return log, forwarded


def text_custom_processor(spark: SparkSession, data_dir: str,
                          processor: Callable[[Column, Column], Column] | routing.RecordFunction
                          = topology_log_line) -> DataFrame:
    """The processor's log line per record of the text topic.

    A Python processor yields any number of lines for a record and returns ``line string``.
    """
    if isinstance(processor, routing.RecordFunction):
        return routing.process(text_records(spark, data_dir), processor, ["partition", "offset"])
    log, _ = run_processor(text_records(spark, data_dir), processor)
    return log


def text_print_labelled(spark: SparkSession, data_dir: str, label: str = TEXT_LABEL,
                        out_dir: str | None = None) -> DataFrame:
    """'[label]: key, value' per record of the text topic."""
    out = text_records(spark, data_dir).select(
        "partition", "offset",
        render.labelled_line(label, F.col("key"), F.col("value")).alias("line"))
    if out_dir:
        sinks.write_lines(out, f"{out_dir}/lines")
    return out


# DuckDB SQL checks of the text jobs.
TEXT_PRINT_LABELLED_SQL = """
SELECT "partition", "offset",
  '[tweets-stream]: ' || coalesce(decode(key), 'null') || ', ' || coalesce(decode(value), 'null')
    AS line
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM text_topic) t
"""

TEXT_LOG_EACH_RECORD_SQL = """
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value,
  'Hello from simple stream consumer: Key: ' || coalesce(decode(key), 'null') || ' value: '
    || coalesce(decode(value), 'null') AS line
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM text_topic) t
"""
