"""Order across topic partitions, offset commits, landing audits and forwarded records.

The people, lines and schemas are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from keyedstreams.plans import avro, persons, text, topics_io
from tests.helpers import at, person_json, write_topic


def pair(left: str, right: str) -> bytes:
    return json.dumps({"key1": {"name": left, "age": 40}, "key2": {"name": right, "age": 20}}).encode()


def test_commits_follow_the_written_records(spark, scratch):
    rows = [("k", b"x", 0, o, at(o)) for o in (3, 4, 6)] + [(None, None, 1, 0, at(0))]
    write_topic(spark, scratch, "person_topic", [*rows, rows[2]], topic="people-json")
    offsets = spark.createDataFrame(
        [("people-reader", "people-json", 0, 4, at(1), None),
         ("people-reader", "people-json", 0, 9, at(0), None),
         ("other", "people-json", 1, 1, at(5), None)],
        "group_id string, topic string, partition int, committed_offset long, "
        "commit_time timestamp, metadata string")
    done = topics_io.commit_after_write(spark, scratch, out_dir=f"{scratch}/run", offsets=offsets)
    assert sorted((r["partition"], r["resume_offset"], r["records"], r["committed_offset"])
                  for r in done.collect()) == [(0, 4, 2, 7), (1, 0, 1, 1)]
    later = offsets.unionByName(spark.read.parquet(f"{scratch}/run/commits"))
    assert topics_io.commit_after_write(spark, scratch, offsets=later).count() == 0


def test_landing_audit(spark, scratch):
    rows = [("a", b"1", 0, 2, at(5)), ("b", None, 0, 3, at(3)), ("a", b"1", 0, 6, at(5)),
            ("a", b"1", 1, 0, at(1)), (None, b"null", 1, 1, at(2))]
    write_topic(spark, scratch, "person_topic", [*rows, rows[0], rows[0]])
    audit = topics_io.landing_audit(spark.read.parquet(f"{scratch}/person_topic.parquet"))
    columns = ["partition", "first_offset", "last_offset", "records", "copies", "missing",
               "tombstones", "backward", "shared_keys"]
    assert sorted(tuple(r) for r in audit.select(columns).collect()) == [
        (0, 2, 6, 3, 2, 2, 1, 1, 1), (1, 0, 1, 2, 0, 0, 0, 0, 1)]


def test_words_forwarded_by_a_processor(spark, scratch):
    lines = ["a b  a\n", "", None, "\t", "A,b\rb"]
    rows = [("k" if i else None, None if v is None else v.encode(), 0, i, at(i))
            for i, v in enumerate(lines)]
    write_topic(spark, scratch, "text_topic", [*rows, rows[0]])
    counts = {r["word"]: r["count"] for r in
              text.text_word_count(spark, scratch, out_dir=f"{scratch}/out").collect()}
    assert counts == {"a": 2, "b": 2, "A,b": 1}

    def once(key, value):
        return F.array(F.struct(F.lit("line").alias("key"), value.alias("value")))

    assert text.text_word_count(spark, scratch, once).first()["count"] == len(lines)


def test_unsupported_schemas_only_concern_their_own_frames(spark, scratch):
    person = {"type": "record", "name": "P", "fields": [{"name": "name", "type": "string"},
                                                        {"name": "age", "type": "int"}]}
    other = {"type": "record", "name": "Q",
             "fields": [{"name": "name", "type": {"type": "array", "items": "string"}}]}
    spark.createDataFrame([(1, json.dumps(person)), (2, json.dumps(other)), (3, "not a schema")],
                          "schema_id int, schema_text string").write.parquet(
        f"{scratch}/schema_registry.parquet")
    write_topic(spark, scratch, "avro_topic", [
        ("a", b"\x00\x00\x00\x00\x01\x06Ann\x44", 0, 0, at(0)),
        ("b", b"\x00\x00\x00\x00\x02\x00", 0, 1, at(0))])
    found = {r["key"]: (r["status"], r["name"], r["age"])
             for r in avro.avro_topic_decode(spark, scratch).collect()}
    assert found == {"a": ("ok", "Ann", 34), "b": ("unknown_schema", None, None)}


@pytest.fixture()
def people(spark, scratch):
    rows = [("k1", person_json("ann", 40), 0, 0, at(0)), ("k2", person_json("bob", 20), 0, 1, at(1)),
            ("k1", person_json("cid", 30), 1, 0, at(2)), ("k3", b"{", 1, 1, at(3))]
    write_topic(spark, scratch, "person_topic", [*rows, rows[1]])
    return scratch


def names(df) -> list:
    return sorted((r["key"], r["name"], r["age"]) for r in df.collect())


def test_records_survive_a_round_trip_and_placement_by_key(spark, people):
    expected = [("k1", "ann", 40), ("k1", "cid", 30), ("k2", "bob", 20)]
    assert names(topics_io.through_topic_roundtrip(spark, people)) == expected
    placed = persons.repartition_by_key(spark, people)
    assert sorted((r["partition"], r["offset"]) for r in placed.collect()) == [
        (0, 0), (0, 1), (1, 0), (1, 1)]
    spread = placed.select("key", F.spark_partition_id().alias("at")).distinct()
    assert spread.count() == spread.select("key").distinct().count()


def test_landing_keeps_each_record_once(spark, people):
    landed = persons.topic_ingest_dedup(spark, people).select("partition", "offset").collect()
    assert sorted(map(tuple, landed)) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_metrics_observed_in_passing(spark, people):
    frame, seen = persons.peek_metrics_observed(spark, people)
    assert frame.count() == 3
    assert seen.get == {"rows": 3, "age_sum": 90}
