"""Streaming jobs over two files with a restart between them.

The people and their times are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyedstreams.plans import persons
from keyedstreams.streaming import jobs
from tests.helpers import at, iso, person_json, write_topic


def replay(spark, scratch, run, batches) -> str:
    """Run a job once for each batch of records, which continues from its checkpoint."""
    for number, rows in enumerate(batches):
        write_topic(spark, f"{scratch}/made", f"b{number}", rows)
        (spark.read.parquet(f"{scratch}/made/b{number}.parquet").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/in"))
        run(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint")
    return f"{scratch}/out"


def test_malformed_records_are_only_in_quarantine(spark, scratch):
    first = [("a", person_json("ann", 40), 0, 0, at(0)), ("b", b"{", 0, 1, at(1))]
    second = [first[0], ("c", None, 0, 2, at(2))]
    out = replay(spark, scratch, jobs.run_person_decode, [first, second])
    found = sorted((r["key"], r["status"], r["name"])
                   for r in jobs.read_person_decode(spark, out).collect())
    assert found == [("a", "ok", "ann"), ("b", "malformed", None), ("c", "null", None)]
    decoded = spark.read.parquet(f"{out}/persons").where("output = 'decoded'")
    assert decoded.where("status = 'malformed'").count() == 0
    assert [tuple(r) for r in jobs.read_quarantine(spark, f"{out}/persons").collect()] == [
        (0, 1, b"b", b"{")]


def test_copies_in_one_partition_are_dropped_by_many_tasks(spark, scratch):
    rows = [("a", person_json(f"n{i}", 20), 0, i, at(i)) for i in range(40)]
    out = replay(spark, scratch, jobs.run_person_decode, [rows[:25], rows[20:], rows[39:]])
    found = jobs.read_person_decode(spark, out).select("offset", "name")
    assert sorted(map(tuple, found.collect())) == [(i, f"n{i}") for i in range(40)]
    held = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    assert held.count() == jobs.SLICES


def test_event_times_keep_their_clock_over_a_restart(spark, scratch):
    def row(offset, event):
        return ("a", person_json(event=event), 0, offset, at(offset))

    out = replay(spark, scratch, jobs.run_event_time_assign, [
        [row(0, None), row(1, iso(50)), row(2, iso(20)), row(3, "junk"), row(4, None)],
        [row(5, None), row(6, iso(60)), row(7, None)]])
    found = jobs.read_event_time_assign(spark, out).select(
        "offset", (F.unix_millis("event_time") / 1000 - at(0).timestamp()).cast("int"), "source")
    assert sorted(map(tuple, found.collect())) == [
        (1, 50, "payload"), (2, 20, "payload"), (4, 50, "clock"), (5, 50, "clock"),
        (6, 60, "payload"), (7, 60, "clock")]


@pytest.mark.parametrize("run, table", [(jobs.run_tumbling_count, "counts"),
                                        (jobs.run_session_count, "sessions")])
def test_unreadable_times_are_not_counted(spark, scratch, run, table):
    def row(offset, event):
        return ("random1", person_json(event=event), 0, offset, at(offset))

    out = replay(spark, scratch, run, [[row(0, iso(1)), row(1, "x"), row(2, iso(2))],
                                       [row(3, iso(500))], [row(4, iso(900))]])
    closed = spark.read.parquet(f"{out}/{table}").where(F.col("window_start") < at(100))
    assert [r["count"] for r in closed.collect()] == [2]


@pytest.mark.parametrize("run, folders", [(jobs.run_tumbling_count, ("landing", "counts")),
                                          (jobs.run_session_count, ("landing", "sessions")),
                                          (jobs.run_sliding_count, ("landing", "sliding"))])
def test_window_counts_keep_few_parts_of_state(spark, scratch, monkeypatch, run, folders):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(jobs, "SMALL_STATE", 2)
    replay(spark, scratch, run, [[("random1", person_json(event=iso(1)), 0, 0, at(0))]])
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual
    for folder in folders:
        parts = Path(f"{scratch}/checkpoint/{folder}/state/0").iterdir()
        assert len([p for p in parts if p.name.isdigit()]) == 2


def test_running_counts_follow_the_clocks_of_all_partitions(spark, scratch):
    def row(partition, offset, seconds, key="a", value=person_json()):
        return (key, value, partition, offset, at(seconds))

    # Partition 1 is read after partition 0 although its records are older.
    out = replay(spark, scratch, jobs.run_running_count, [
        [row(0, 0, 50), row(0, 1, 10), row(0, 2, 60, "b")],
        [row(0, 1, 10), row(0, 3, 90), row(1, 0, 20), row(1, 1, 30, value=b"{")],
        [row(1, 2, 70), row(0, 4, 95, "b")]])
    found = jobs.read_running_count(spark, out).select("partition", "offset", "key", "count")
    assert sorted(map(tuple, found.collect())) == [
        (0, 0, "a", 2), (0, 1, "a", 3), (0, 2, "b", 1), (0, 3, "a", 5), (0, 4, "b", 2),
        (1, 0, "a", 1), (1, 2, "a", 4)]
    assert jobs.read_quarantine(spark, f"{out}/counts").count() == 1


def test_running_counts_take_large_inputs_in_several_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COUNT_BYTES", 1)
    for number in range(3):
        write_topic(spark, f"{scratch}/in", f"f{number}", [
            ("a", person_json(), 0, i, at(i)) for i in range(5 * number, 5 * number + 5)])
    jobs.run_running_count(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/checkpoint",
                           max_files=1)
    found = jobs.read_running_count(spark, f"{scratch}/out").select("offset", "count")
    assert sorted(map(tuple, found.collect())) == [(i, i + 1) for i in range(15)]
    assert len(list(Path(f"{scratch}/checkpoint/counts/commits").glob("[0-9]*"))) >= 3


def test_join_grace_is_that_of_each_partition(spark, scratch):
    day = 24 * 3600

    def row(partition, offset, seconds, age, key="a"):
        return (key, person_json(age=age), partition, offset, at(seconds))

    # Partition 1 is three days behind and joins; a record late in partition 0 doesn't.
    out = replay(spark, scratch, jobs.run_join_pair_count, [
        [row(0, 0, 0, 40), row(0, 1, 3 * day, 40)],
        [row(0, 2, 5, 20), row(1, 0, 10, 20), row(0, 3, 3 * day + 30, 20)]])
    assert [tuple(r) for r in jobs.read_join_pair_count(spark, out).collect()] == [("a", 2)]


def test_ages_are_remembered_over_a_restart(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "AGE_ROWS", 3)
    rows = [(None if i % 5 == 0 else "ab"[i % 2], b"{" if i == 4 else person_json(f"n{i}", 20 + i),
             i % 2, i // 2, at(i)) for i in range(30)]
    out = replay(spark, scratch, jobs.run_age_history, [rows[:13], rows[9:10] + rows[13:]])
    write_topic(spark, scratch, "person_topic", rows)
    want = persons.person_age_history(spark, scratch)
    found = jobs.read_age_history(spark, out).select(want.columns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    log = jobs.read_age_log(spark, out).where("partition = 1 and offset = 1").orderBy(
        "position", "number")
    assert [r["line"] for r in log.collect()] == ["key: b", "v: 21", "key: b", "v: 23"]


@pytest.mark.parametrize("run", [jobs.run_join_pair_count, jobs.run_latest_pair_store,
                                 jobs.run_age_history, jobs.run_event_time_assign,
                                 jobs.run_session_count])
def test_no_filter_repeats_the_decoder(spark, scratch, monkeypatch, capsys, run):
    write_topic(spark, f"{scratch}/in", "t", [("random1", person_json(), 0, 0, at(0))])
    decoded = []

    def followed(plan, *_, **__):
        plan.explain()
        decoded.append(capsys.readouterr().out)
        raise InterruptedError

    monkeypatch.setattr(jobs, "_write", followed)
    monkeypatch.setattr(jobs, "in_order", followed)
    with pytest.raises(InterruptedError):
        run(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/checkpoint")
    assert "from_json" in decoded[0]
    assert not [line for line in decoded[0].splitlines() if "Filter" in line and "from_json" in line]


def test_windows_of_an_hour_share_their_held_counts(spark, scratch):
    def row(offset, seconds):
        return ("random1", person_json(event=iso(seconds)), 0, offset, at(seconds))

    hour = [row(i, 10 * (i // 2)) for i in range(40)]
    out = replay(spark, scratch, jobs.run_suppressed_count, [hour])
    held = spark.read.format("statestore").load(f"{scratch}/checkpoint/emissions")
    assert held.count() <= 2
    replay(spark, scratch, jobs.run_suppressed_count, [[row(40, 5000)], [row(41, 9000)]])
    found = spark.read.parquet(f"{out}/emissions").where(
        F.col("window_start_ms") < int(at(1000).timestamp() * 1000))
    assert [r["count"] for r in found.collect()] == [2] * 20
