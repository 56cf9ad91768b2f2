"""Update logs of counts, sessions and joins, busy keys under a hold, and window lookups.

The people, lookups and updates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyedstreams.operators import ordered, suppress, windows as window_operators
from keyedstreams.plans import persons, windows
from tests import bruteforce as B
from tests.helpers import at, iso, person_json, write_topic


def busy_rows(count: int, partitions: int, step: int, late: int) -> list[dict]:
    """Records of two keys in every partition, some with times that go back."""
    chance = random.Random(3)
    return [{"partition": i % partitions, "offset": i // partitions, "key": "ab"[i % 7 == 0],
             "ms": i * step - chance.choice([0, 0, 0, late])} for i in range(count)]


@pytest.mark.parametrize("partitions,late", [(1, 0), (1, 9), (3, 40)])
def test_a_key_updated_more_often_than_the_hold(spark, partitions, late):
    """No pause ever separates the updates, over many blocks of time."""
    rows = busy_rows(1500, partitions, 4, late)
    clock = B.stream_times(rows)
    order = sorted(rows, key=lambda r: (clock[r["partition"], r["offset"]], r["partition"],
                                        r["offset"]))
    counts: dict = {}
    for row in order:
        counts[row["key"]] = counts.get(row["key"], 0) + 1
        row |= {"value": counts[row["key"]], "group": row["key"],
                "st_ms": clock[row["partition"], row["offset"]]}
    updates = spark.createDataFrame(
        [(r["partition"], r["offset"], r["key"], r["ms"], r["st_ms"], r["value"]) for r in rows],
        "partition int, offset long, key string, ms long, st_ms long, count long")
    want = sorted(B.suppressed(rows, 5, rows))
    for longest in (suppress.LONGEST, 70):   # in one task, and in many parts
        found = suppress.suppress(updates, updates.select("partition", "offset", "st_ms"), ["key"],
                                  5, block_ms=200, longest=longest)
        assert sorted(map(tuple, found.collect())) == want


def test_a_busy_key_in_many_blocks_and_batches(spark, monkeypatch):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    monkeypatch.setattr(ordered, "TASK_ROWS", 50)
    spark.conf.set(size, "7")
    try:
        test_a_key_updated_more_often_than_the_hold(spark, 3, 40)
    finally:
        spark.conf.set(size, before)


def test_keys_with_few_updates_are_not_cut_into_segments(spark, monkeypatch):
    """Only the clock is searched; each key's timers are then followed as they are."""
    steps, running_aggregate = [], ordered.running_aggregate
    monkeypatch.setattr(ordered, "running_aggregate", lambda df, group, *rest, **more: (
        steps.append(group), running_aggregate(df, group, *rest, **more))[1])
    updates = spark.createDataFrame(
        [(0, 0, "a", 10, 10, 1), (0, 1, "a", 12, 12, 2), (0, 2, "b", 15, 15, 1),
         (0, 3, "a", 16, 16, 3)],
        "partition int, offset long, key string, ms long, st_ms long, count long")
    found = suppress.suppress(updates, updates.select("partition", "offset", "st_ms"), ["key"], 5)
    assert [tuple(r) for r in found.collect()] == [("a", 2, 15)]
    assert steps == [["partition"]]


@pytest.mark.parametrize("fn,current", [("sum", True), ("max", False), ("min", True)])
def test_rows_of_long_groups_are_sorted_once_and_by_many_tasks(spark, monkeypatch, fn, current):
    monkeypatch.setattr(ordered, "TASK_ROWS", 20)
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = spark.range(300).selectExpr(
        "if(id % 9 = 0, concat('k', id), 'busy') AS key", "id DIV 7 AS block", "id AS place",
        "if(id < 9, null, id * 37 % 101) AS x")
    found = ordered.running_aggregate(rows, ["key"], "block", ["place"], "x", fn, "found", current)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as for large tables
    try:
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    earlier = Window.partitionBy("key").orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0 if current else -1)
    want = getattr(F, fn)("x").over(earlier)
    plain = rows.select("place", F.coalesce(want, F.lit(0)) if fn == "sum" else want)
    assert sorted(found.select("place", "found").collect()) == sorted(plain.collect())
    assert found.filter("key = 'busy'").select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("partitions,late", [(1, 0), (3, 60_000)])
def test_sessions_grow_and_merge(spark, partitions, late):
    rows = busy_rows(300, partitions, 3000, late)
    clock = B.stream_times(rows)
    frame = spark.createDataFrame(
        [(r["partition"], r["offset"], r["key"], r["ms"], clock[r["partition"], r["offset"]])
         for r in rows], "partition int, offset long, key string, ms long, stream_ms long")
    found = window_operators.session_updates(frame, "key", "ms",
                                             ["stream_ms", "partition", "offset"], 5000)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(B.session_updates(rows, 5000),
                                                                  key=str)


def test_every_record_moves_the_clock_of_its_partition(spark, scratch):
    """The null record at 90 puts partition 0 after partition 1."""
    write_topic(spark, scratch, "person_topic", [
        (None, None, 0, 0, at(90)), ("k", person_json("a", 1), 0, 1, at(10)),
        ("k", person_json("b", 1), 1, 0, at(50))])
    assert {r["partition"]: r["count"]
            for r in persons.changelog_running_count(spark, scratch).collect()} == {1: 1, 0: 2}


def test_windows_of_the_hour_before_a_lookup(spark, scratch):
    write_topic(spark, scratch, "person_topic", [
        ("random1", person_json("a", 1, event=iso(0)), 0, 0, at(0)),
        ("random1", person_json("b", 1, event=iso(30)), 0, 1, at(30)),
        ("other", person_json("c", 1, event=iso(30)), 0, 2, at(30))])
    asked = [(1, "s", "random1", at(3600)), (2, "s", "random1", at(3601)), (3, "s", None, at(60)),
             (4, "s", "other", at(60)), (5, "s", "random1", at(0) - dt.timedelta(seconds=21))]
    spark.createDataFrame(asked, "request_id long, store_name string, requested_key string, "
                                 "requested_at timestamp").write.parquet(
        f"{scratch}/lookup_requests.parquet")
    found = windows.window_count_lookup(spark, scratch, out_dir=f"{scratch}/tables").collect()
    tumbling = sorted((r["request_id"], r["window_start"].timestamp() - at(0).timestamp())
                      for r in found if r["kind"] == "tumbling")
    assert tumbling == [(1, 0), (1, 30), (2, 30)]
    assert {r["kind"] for r in found} == {"tumbling", "hopping", "session", "sliding"}


@pytest.mark.parametrize("history", [1, 3, 6])
def test_recent_ages_reach_over_blocks(spark, history):
    people = spark.createDataFrame([(0, 2 * n, "a", n, 20 + n) for n in range(1, 30)],
                                   "partition int, offset long, key string, n long, age int")
    found = persons._recent_ages(people, history, block=4).select("offset", "position", "age")
    want = [(2 * n, i + 1, 20 + m) for n in range(1, 30)
            for i, m in enumerate(range(max(1, n - history + 1), n + 1))]
    assert sorted(map(tuple, found.collect())) == want


def test_window_lookups_read_the_topic_once(spark, scratch, monkeypatch):
    write_topic(spark, scratch, "person_topic", [("random1", person_json(event=iso(0)), 0, 0, at(0))])
    spark.createDataFrame([(1, "s", "random1", at(60))], "request_id long, store_name string, "
                          "requested_key string, requested_at timestamp").write.parquet(
        f"{scratch}/lookup_requests.parquet")
    reads, first_branch = [], windows.first_branch
    monkeypatch.setattr(windows, "first_branch", lambda *a: reads.append(a) or first_branch(*a))
    assert windows.window_count_lookup(spark, scratch).count() >= 4
    assert len(reads) == 1
