"""The ordered jobs against record-at-a-time replays over the smallest tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyedstreams.plans import event_time, persons, records, suppression, windows
from tests import bruteforce as B
from tests.helpers import at, write_topic

UTC = dt.timezone.utc


def to_ms(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=UTC).timestamp() * 1000) if ts.tzinfo is None else \
        int(ts.timestamp() * 1000)


def instant_ms(text: str) -> int:
    import re
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z", text):
        raise ValueError(text)
    head, _, frac = text[:-1].partition(".")
    base = dt.datetime.strptime(head, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=UTC)
    return int(base.timestamp() * 1000) + int((frac + "000")[:3])


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    return [r.asDict() for r in records.person_rows(spark, sf001).collect()]


@pytest.fixture(scope="module")
def branch_rows(decoded):
    kept = [r for r in decoded if r["status"] in ("ok", "null")]
    et = B.event_times([{"partition": r["partition"], "offset": r["offset"],
                         "text": r["event_time_text"]} for r in kept], instant_ms)
    return [{"partition": r["partition"], "offset": r["offset"], "key": r["key"],
             "ms": et[(r["partition"], r["offset"])][0]}
            for r in kept if (r["partition"], r["offset"]) in et and r["status"] == "ok"
            and r["key"] in ("random1", "random2")]


def test_event_time(spark, sf001, decoded):
    kept = [r for r in decoded if r["status"] in ("ok", "null")]
    expected = B.event_times([{"partition": r["partition"], "offset": r["offset"],
                               "text": r["event_time_text"]} for r in kept], instant_ms)
    got = {(r.partition, r.offset): (to_ms(r.event_time), r.source)
           for r in event_time.event_time_assign(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("job,size,step", [
    (windows.tumbling_count_hot_keys, 30_000, 30_000),
    (windows.hopping_count_hot_keys, 30_000, 10_000)])
def test_fixed_windows(spark, sf001, branch_rows, job, size, step):
    expected = B.windowed(branch_rows, size, step, 10_000)
    got = {(r.key, to_ms(r.window_start)): r["count"] for r in job(spark, sf001).collect()}
    assert got == expected


def test_late_report_complements_counts(spark, sf001, branch_rows):
    counted = sum(B.windowed(branch_rows, 30_000, 30_000, 10_000).values())
    late = windows.late_record_report(spark, sf001).count()
    assert counted + late == len(branch_rows)


def test_sessions(spark, sf001, branch_rows):
    expected = B.sessions(branch_rows, 5_000)
    got = {(r.key, to_ms(r.window_start)): (to_ms(r.window_end), r["count"])
           for r in windows.session_count_hot_keys(spark, sf001).collect()}
    assert got == expected


def test_sessions_small_blocks(spark, sf001, branch_rows):
    from keyedstreams.operators import windows as OW
    df = spark.createDataFrame([(r["key"], r["ms"]) for r in branch_rows], "key string, ms long")
    got = {(r.key, r.session_start_ms): (r.session_end_ms, r["count"])
           for r in OW.session_counts(df, "key", "ms", 5_000, block_ms=3_000).collect()}
    assert got == B.sessions(branch_rows, 5_000)


def test_sliding(spark, sf001, branch_rows):
    expected = B.sliding(branch_rows, 10_000)
    got = {(r.key, to_ms(r.window_end)): (to_ms(r.window_start), r["count"])
           for r in windows.sliding_count_hot_keys(spark, sf001).collect()}
    assert got == expected


def join_input(decoded):
    return [{"partition": r["partition"], "offset": r["offset"], "key": r["key"],
             "ms": to_ms(r["timestamp"]), "side": "l" if r["age"] >= 34 else "r"}
            for r in decoded if r["status"] == "ok" and r["key"] is not None]


def test_suppressed_key_count(spark, sf001, decoded):
    kept = [r for r in decoded if r["status"] in ("ok", "null")]
    et = B.event_times([{"partition": r["partition"], "offset": r["offset"],
                         "text": r["event_time_text"]} for r in kept], instant_ms)
    timed = [dict(r, ms=et[(r["partition"], r["offset"])][0]) for r in kept
             if (r["partition"], r["offset"]) in et and r["status"] == "ok" and r["key"]]
    st = B.stream_times(timed)
    counts, updates = {}, []
    for r in sorted(timed, key=lambda r: (st[r["partition"], r["offset"]], r["partition"],
                                          r["offset"])):
        counts[r["key"]] = counts.get(r["key"], 0) + 1
        updates.append({"partition": r["partition"], "offset": r["offset"], "group": r["key"],
                        "ms": r["ms"], "value": counts[r["key"]]})
    got = sorted((r.key, r["count"], to_ms(r.emitted_at))
                 for r in suppression.suppressed_key_count(spark, sf001).collect())
    assert got == sorted(B.suppressed(updates, 5, timed))


def test_changelog_ends_at_counts(spark, sf001):
    last = (persons.changelog_running_count(spark, sf001).groupBy("key")
            .agg(F.max("count").alias("c")))
    counts = persons.count_by_key(spark, sf001)
    assert last.join(counts, "key").filter(F.col("c") != F.col("count")).count() == 0
    assert last.count() == counts.count()


def test_age_history(spark, sf001, decoded):
    persons_ = [r for r in decoded if r["status"] == "ok"]
    expected = set()
    for part in B.by_partition(persons_).values():
        for n, r in enumerate(part):
            window = part[max(0, n - 9):n + 1]
            for pos, x in enumerate(window, start=1):
                expected.add((r["partition"], r["offset"], pos, x["age"]))
    got = {(r.partition, r.offset, r.position, r.age)
           for r in persons.person_age_history(spark, sf001).collect()}
    assert got == expected


def test_running_count(spark, sf001, decoded):
    rows = [r for r in decoded if r["status"] == "ok" and r["key"] is not None]
    parts = {}
    for r in rows:
        parts.setdefault(r["key"], set()).add(r["partition"])
    expected, seen = {}, {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        seen[r["key"]] = seen.get(r["key"], 0) + 1
        if len(parts[r["key"]]) == 1:
            expected[(r["partition"], r["offset"])] = seen[r["key"]]
    got = {(r.partition, r.offset): r["count"]
           for r in persons.changelog_running_count(spark, sf001).collect()
           if (r.partition, r.offset) in expected}
    assert got == expected


def test_tumbling_double(spark, sf001, decoded):
    rows = [{"partition": r["partition"], "offset": r["offset"], "key": r["key"],
             "ms": to_ms(r["timestamp"])}
            for r in decoded if r["status"] == "ok" and r["key"] is not None]
    expected = {k: float(v) for k, v in B.windowed(rows, 30_000, 30_000, 0).items()}
    got = {(r.key, to_ms(r.window_start)): r.value
           for r in windows.tumbling_double_count(spark, sf001).collect()}
    assert got == expected
