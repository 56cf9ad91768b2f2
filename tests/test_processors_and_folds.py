"""Processors given as plain Python functions, and folds whose result depends on the order.

The lines and names are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from keyedstreams.operators import aggregates
from keyedstreams.operators.routing import RecordFunction
from keyedstreams.plans import persons, records, text
from tests.helpers import at, write_topic


def test_python_processors_of_text(spark, scratch):
    def each_word(key, value):
        for word in (value or "").split():
            yield word, key

    lines = [("a", b"x y x"), (None, b"y"), ("b", None), ("c", b""), ("a", b"x")]
    write_topic(spark, scratch, "text_topic",
                [(k, v, i % 2, i, at(i)) for i, (k, v) in enumerate(lines)])
    words = Counter(w for _, v in lines for w in (v or b"").decode().split())
    counts = text.text_word_count(spark, scratch, RecordFunction(each_word))
    assert {r["word"]: r["count"] for r in counts.collect()} == words
    assert {r["word"]: r["count"] for r in text.text_word_count(spark, scratch).collect()} == words

    shout = RecordFunction(lambda key, value: [(f"{key}: {value}!",)] if value else None,
                           "line string")
    found = text.text_custom_processor(spark, scratch, shout)
    assert found.columns == ["partition", "offset", "line"]
    assert sorted(map(tuple, found.collect())) == sorted(
        (i % 2, i, f"{k}: {v.decode()}!") for i, (k, v) in enumerate(lines) if v)
    log = {r["offset"]: r["line"] for r in text.text_custom_processor(spark, scratch).collect()}
    assert log == {i: f"Hello data from topology, key: {k or 'null'} value: "
                   + ("null" if v is None else v.decode()) for i, (k, v) in enumerate(lines)}


def test_fold_keeps_the_order_over_a_long_life(spark):
    """Names joined in arrival order over two years, so that runs are merged on every level."""
    rng = random.Random(2)
    times = sorted(rng.randrange(63_000_000) for _ in range(600)) + [63_000_000] * 5
    rows = [(rng.choice("ab"), i, at(t), f"{i},") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "key string, seq long, time timestamp, name string")
    folded = aggregates.fold_by_key(df.orderBy(F.rand(1)), "key", "seq", "time", ["name"],
                                    lambda: F.lit(""), lambda acc, row: F.concat(acc, row["name"]),
                                    lambda a, b: F.concat(a, b))
    assert {r["key"]: r["acc"] for r in folded.collect()} == {
        key: "".join(r[3] for r in rows if r[0] == key) for key in "ab"}


def test_person_fold_equals_a_plain_loop(spark, sf001):
    expected: dict = {}
    arrived = records.persons_by_arrival(spark, sf001, "name", "age").orderBy("arrival").collect()
    for row in arrived:
        count, total, _, most = expected.get(row["key"], (0, 0, None, row["age"]))
        expected[row["key"]] = (count + 1, total + row["age"], row["name"], max(most, row["age"]))
    found = {r[0]: tuple(r[1:]) for r in persons.custom_fold(spark, sf001).collect()}
    assert found == expected
