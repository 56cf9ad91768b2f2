"""Boundary cases on small topics built by each test.

Times are seconds after 2024-01-01T00:00:00Z; rows are in arrival order in
one partition unless stated.  The people, names and ages are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from keyedstreams.plans import avro, event_time, persons, suppression, windows
from tests.helpers import at, iso, person_json, write_topic


def ms(seconds: float) -> int:
    return int(round((at(seconds) - at(0)).total_seconds() * 1000)) + int(at(0).timestamp() * 1000)


def event_rows(keys_times):
    """Person records whose payload time is the given second, in arrival order."""
    return [(k, person_json(name=f"n{i}", age=30, event=iso(t)), 0, i, at(t))
            for i, (k, t) in enumerate(keys_times)]


@pytest.fixture()
def topic(spark, scratch):
    def make(rows, name="person_topic"):
        write_topic(spark, scratch, name, rows)
        return scratch
    return make


def window_rows(df):
    return sorted((r.key, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000),
                   int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r["count"])
                  for r in df.collect())


F4_TIMES = [0, 5, 10.001, 29.999, 30]


def test_tumbling_bounds(spark, topic):
    d = topic(event_rows([("random1", t) for t in F4_TIMES]))
    got = window_rows(windows.tumbling_count_hot_keys(spark, d))
    assert got == [("random1", ms(0), ms(30), 4), ("random1", ms(30), ms(60), 1)]


def test_hopping_bounds(spark, topic):
    d = topic(event_rows([("random1", t) for t in F4_TIMES]))
    got = [(s, c) for _, s, _, c in window_rows(windows.hopping_count_hot_keys(spark, d))]
    assert got == [(ms(-20), 2), (ms(-10), 3), (ms(0), 4), (ms(10), 3), (ms(20), 2),
                   (ms(30), 1)]


def test_session_bounds(spark, topic):
    d = topic(event_rows([("random1", t) for t in F4_TIMES]))
    got = window_rows(windows.session_count_hot_keys(spark, d))
    assert got == [("random1", ms(0), ms(5), 2), ("random1", ms(10.001), ms(10.001), 1),
                   ("random1", ms(29.999), ms(30), 2)]


def test_session_spans_time_blocks(spark, topic):
    # A chain of records 4 s apart crosses many one-minute blocks and is one session.
    times = [i * 4 for i in range(40)]
    d = topic(event_rows([("random2", t) for t in times]))
    got = window_rows(windows.session_count_hot_keys(spark, d))
    assert got == [("random2", ms(0), ms(156), 40)]


def test_sliding_bounds(spark, topic):
    d = topic(event_rows([("random1", t) for t in F4_TIMES]))
    got = [(s, e, c) for _, s, e, c in window_rows(windows.sliding_count_hot_keys(spark, d))]
    assert got == [(ms(-10), ms(0), 1), (ms(-5), ms(5), 2), (ms(0.001), ms(10.001), 2),
                   (ms(5.001), ms(15.001), 1), (ms(19.999), ms(29.999), 1), (ms(20), ms(30), 2),
                   (ms(30), ms(40), 1)]


def test_late_records_per_window(spark, topic):
    seq = [("random1", 1), ("random1", 39), ("random2", 39), ("random1", 2), ("random2", 45),
           ("random1", 3), ("random1", 4)]
    d = topic(event_rows(seq))
    counts = {(k, s): c for k, s, _, c in window_rows(windows.tumbling_count_hot_keys(spark, d))}
    assert counts[("random1", ms(0))] == 2
    late = windows.late_record_report(spark, d).collect()
    assert sorted(r.offset for r in late) == [5, 6]
    total = sum(counts.values()) + len(late)
    assert total == len(seq)


def test_event_time_fallback(spark, topic):
    texts = [None, iso(10), iso(5), None, "2024-01-01T00:00:12.3459Z", "x", "2024-01-01"]
    rows = [("random1", person_json(event=t) if t else person_json(), 0, i, at(100))
            for i, t in enumerate(texts)]
    d = topic(rows)
    got = {r.offset: (r.event_time.replace(tzinfo=dt.timezone.utc), r.source)
           for r in event_time.event_time_assign(spark, d).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1] == (at(10), "payload")
    assert got[2] == (at(5), "payload")
    assert got[3] == (at(10), "clock")
    assert got[4] == (at(12.345), "payload")
    bad = sorted(r.offset for r in event_time.event_time_quarantine(spark, d).collect())
    assert bad == [5, 6]


def test_suppression_hold(spark, topic):
    seq = [("random1", 1), ("random1", 8), ("random2", 15), ("random2", 16), ("random1", 30)]
    d = topic(event_rows(seq))
    got = sorted((r.key, r["count"], r.emitted_at.replace(tzinfo=dt.timezone.utc))
                 for r in suppression.suppressed_tumbling_count(spark, d).collect())
    assert got == [("random1", 2, at(16)), ("random2", 2, at(30))]


F3 = [(0, "a", 0, 40), (1, "a", 30, 20), (2, "a", 30.001, 21), (3, "a", 31, 50),
      (4, "b", 31, 60), (5, "c", 31, 10)]


@pytest.fixture()
def join_topic(topic):
    return topic([(k, person_json(name=f"n{o}", age=a), 0, o, at(t)) for o, k, t, a in F3])


ROUTE = [("random1", 34), ("random1", 33), ("random3", 50), ("other", None)]


@pytest.fixture()
def route_topic(topic):
    rows = []
    for i, (k, a) in enumerate(ROUTE):
        value = person_json(name=f"n{i}") if a is None else person_json(name=f"n{i}", age=a)
        if a is None:
            value = b'{"name":"n3"}'
        rows.append((k, value, 0, i, at(i)))
    return topic(rows)


def test_routing(spark, route_topic):
    older = persons.person_filter_older(spark, route_topic).collect()
    assert sorted(r.age for r in older) == [34, 50]
    younger = persons.person_filter_not_older(spark, route_topic).collect()
    assert sorted(r.age for r in younger) == [0, 33]
    by_key = persons.person_branch_by_key(spark, route_topic).collect()
    assert sorted((r.key, r.branch) for r in by_key) == [
        ("random1", "branch-keys1-2"), ("random1", "branch-keys1-2"),
        ("random3", "branch-keys2-4")]
    reshaped = {r.offset: (r.key, r.age)
                for r in persons.person_branch_reshape(spark, route_topic).collect()}
    assert reshaped == {0: ("random1-34", 34), 1: ("random1", 34), 2: ("random3-50", 50),
                        3: ("other", 1)}
    assert persons.person_branch_merge(spark, route_topic).count() == 4


def test_age_history_unlimited(spark, route_topic):
    rows = persons.person_age_history(spark, route_topic, history=None).collect()
    lists = {}
    for r in sorted(rows, key=lambda r: (r.offset, r.position)):
        lists.setdefault(r.offset, []).append(r.age)
    assert lists == {0: [34], 1: [34, 33], 2: [34, 33, 50], 3: [34, 33, 50, 0]}


def test_age_history_limited(spark, route_topic):
    rows = persons.person_age_history(spark, route_topic, history=2).collect()
    got = sorted((r.offset, r.position, r.age) for r in rows)
    assert got == [(0, 1, 34), (1, 1, 34), (1, 2, 33), (2, 1, 33), (2, 2, 50), (3, 1, 50),
                   (3, 2, 0)]


def test_json_rules(spark, topic):
    # Made-up values covering null bytes, defaults, numeric text and broken input.
    values = [None, b'{"name":"a"}', b'{"Age":3}', b'{"age":"34"}', b'{"age":34.0}',
              b'{"age":34.5}', b'{bad', b'null', b'{"age":1,"birthDate":"Jan 5, 1988 1:00:00 AM"}',
              b'{"age":1,"birthDate":"yesterday"}', b'\xff\xfe', b'[1]', b'{"age":99999999999}']
    d = topic([("k", v, 0, i, at(i)) for i, v in enumerate(values)])
    got = {r.offset: (r.status, r.age, r.birth_date)
           for r in persons.person_decode(spark, d).collect()}
    assert got[0] == ("null", None, None)
    assert got[1][:2] == ("ok", 0) and got[2][:2] == ("ok", 0)
    assert got[3][:2] == ("ok", 34) and got[4][:2] == ("ok", 34)
    assert got[5][0] == got[6][0] == "malformed"
    assert got[7][0] == "null"
    assert got[8] == ("ok", 1, dt.datetime(1988, 1, 5, 1, 0))
    assert [got[i][0] for i in (9, 10, 11, 12)] == ["malformed"] * 4


def test_fail_mode_stops(spark, topic):
    d = topic([("k", b'{bad', 0, 0, at(0))])
    with pytest.raises(Exception):
        persons.person_decode(spark, d, mode="fail").collect()


def test_json_round_trip(spark, topic):
    values = [person_json(name="Zoë \"q\"", age=34, birth="1988-01-05T01:00:00Z",
                          event=iso(3)), None, b'{"age":"7"}']
    d = topic([("k", v, 0, i, at(i)) for i, v in enumerate(values)])
    exported = persons.person_json_export(spark, d).orderBy("offset").collect()
    assert exported[0].value == (b'{"name":"Zo\xc3\xab \\"q\\"","age":34,'
                                 b'"birthDate":"1988-01-05T01:00:00.000Z",'
                                 b'"timestamp":"2024-01-01T00:00:03.000Z"}')
    assert exported[1].value is None
    assert exported[2].value == b'{"age":7}'


def test_avro_dates_and_rejects(spark, topic, scratch):
    values = [person_json(name="a", age=3, birth="1988-01-05T01:00:00Z"),
              person_json(name="b", age=4), b'{"name":null,"age":5}']
    d = topic([("k", v, 0, i, at(i)) for i, v in enumerate(values)])
    utc = {r.offset: r.birth_date for r in avro.person_avro_export(spark, d).collect()}
    assert utc == {0: dt.date(1988, 1, 5), 1: None}
    ny = {r.offset: r.birth_date
          for r in avro.person_avro_export(spark, d, zone="America/New_York").collect()}
    assert ny[0] == dt.date(1988, 1, 4)
    back = avro.avro_file_import(spark, d, out_dir=scratch + "/out").collect()
    assert sorted((r.name, r.age, r.birth_date) for r in back) == [
        ("a", 3, dt.date(1988, 1, 5)), ("b", 4, None)]
    rejected = spark.read.parquet(scratch + "/out/rejected").collect()
    assert [r.offset for r in rejected] == [2]


def test_for_each_and_unwindow(spark, topic, scratch):
    from keyedstreams.operators import windows as OW
    from keyedstreams.sources import sinks
    d = topic(event_rows([("random1", t) for t in F4_TIMES]))
    counts = windows.tumbling_count_hot_keys(spark, d)
    plain = OW.unwindow(counts)
    assert plain.columns == ["key", "count"] and plain.count() == 2
    seen = spark.sparkContext.accumulator(0)
    sinks.for_each(counts, lambda row: seen.add(row["count"]))
    assert seen.value == len(F4_TIMES)
