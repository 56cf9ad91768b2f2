"""Streaming jobs over a folder of landed topic files.

Results go to Spark's file sink, whose log names the files of every finished
batch: a batch that is repeated after a failure is written once for readers of
the whole folder.  Jobs with several outputs tell them apart by the folder
column ``output``.

Records arrive in offset order within their partition, so the highest offset seen
is all that a job keeps to drop copies (see ``in_order``).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from keyedstreams import session
from keyedstreams.functions import pair as PR
from keyedstreams.functions import person as P
from keyedstreams.functions import times
from keyedstreams.operators import joins, ordered
from keyedstreams.plans import avro, persons, tables
from keyedstreams.plans import joins as pairs
from keyedstreams.plans.joins import JOIN_GRACE_MS
from keyedstreams.sources import sinks, topics
from keyedstreams.streaming import tables as batches

SECOND = 1000
DAY_MS = 24 * 3600 * SECOND
#: Persons whose lists of ages are made at once.
AGE_ROWS = 10_000
#: Parts of a topic partition whose copies are dropped side by side.
SLICES = 16
#: Size of the landed files that the running count takes at once, about.
COUNT_BYTES = 64 << 20
#: Parts, at most, of a state that holds little: the clocks of topic partitions, or open windows.
SMALL_STATE = 24
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(stream: DataFrame, writer, checkpoint: str, parts: int | None = None):
    """Run a query over all that is there.

    Every part of a state writes files in every batch, also when it is empty.  So
    queries whose state is small set the most ``parts`` that it may have.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    conf = stream.sparkSession.conf
    usual = conf.get(_SHUFFLE_PARTITIONS)
    # A query keeps the settings that it starts with.
    conf.set(_SHUFFLE_PARTITIONS, str(min(int(usual), parts or int(usual))))
    try:
        query = writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, usual)
    query.awaitTermination()
    return query


def _write(stream: DataFrame, path: str, checkpoint: str, *folders: str,
           parts: int | None = None) -> None:
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    _start(stream, writer.partitionBy(*folders) if folders else writer, checkpoint, parts)


def _landed(stream: DataFrame, path: str, checkpoint: str, batch_bytes: int | None = None,
            parts: int | None = None) -> DataFrame:
    """The stream written to a table, and that table read as a stream.

    A query can follow the order of topic partitions or that of keys, not both, so
    jobs that need both are two queries with a table in between.  ``batch_bytes`` limits
    the files of a batch.  Without it all are one batch, so that no partition moves the
    watermark before the others are read.
    """
    _write(stream, path, f"{checkpoint}/landing", parts=parts)
    reader = stream.sparkSession.readStream.schema(stream.schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", str(batch_bytes))
    return reader.parquet(path)


def _new_records(batches: Iterator[pd.DataFrame], last: int) -> pd.DataFrame | None:
    """A partition's records after offset ``last``, once each, by offset."""
    frames = list(batches)
    if not frames:
        return None
    rows = pd.concat(frames).drop_duplicates("offset").sort_values("offset")
    rows = rows[rows["offset"] > last]
    return None if rows.empty else rows


def _largest_so_far(values: pd.Series, before: int | None) -> pd.Series:
    seen = values.astype("Float64").cummax().ffill()
    return seen if before is None else seen.fillna(before).clip(lower=before)


def _follow(key, batches: Iterator[pd.DataFrame], state: GroupState):
    last, clock = state.get if state.exists else (-1, None)
    rows = _new_records(batches, last)
    if rows is None:
        return
    clocks = _largest_so_far(rows["clock"], clock)
    before = clocks.shift(1)
    before.iloc[0] = pd.NA if clock is None else clock
    end = clocks.iloc[-1]
    state.update((int(rows["offset"].iloc[-1]), None if pd.isna(end) else int(end)))
    yield rows.assign(clock=clocks.astype("Int64"), before=before.astype("Int64"))


def _as_sent(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with instants as text of microseconds, as pandas would round or reject some."""
    moments = [f.name for f in rows.schema if isinstance(f.dataType, TimestampType)]
    return rows.select(*[F.unix_micros(c).cast("string").alias(c) if c in moments else c
                         for c in rows.columns]), moments


def _as_received(rows: DataFrame, moments: list[str]) -> DataFrame:
    return rows.withColumns({c: F.timestamp_micros(F.col(c).cast("long")) for c in moments})


def _unseen(key, batches: Iterator[pd.DataFrame], state: GroupState):
    rows = _new_records(batches, state.get[0] if state.exists else -1)
    if rows is not None:
        state.update((int(rows["offset"].iloc[-1]),))
        yield rows.drop(columns="slice")


def once(rows: DataFrame) -> DataFrame:
    """Each record of a topic stream once, for jobs that need no times of its partition.

    Every sixteenth record of a partition also arrives in offset order.  So each such
    slice drops its copies by its own highest offset, and a busy partition is shared
    by many tasks.  Filter decoded records after this step, as with ``in_order``.
    """
    sent, moments = _as_sent(rows)
    sliced = sent.withColumn("slice", F.pmod("offset", F.lit(SLICES)))
    unseen = sliced.groupBy("partition", "slice").applyInPandasWithState(
        _unseen, sent.schema, "last long", "append", GroupStateTimeout.NoTimeout)
    return _as_received(unseen, moments)


def in_order(rows: DataFrame, moves: Column | None = None) -> DataFrame:
    """Each record of a topic stream once, with the times its partition had reached.

    ``clock`` is the largest ``timestamp`` of the partition up to the record and
    ``before`` the largest one earlier than it, in microseconds.  Only records for which
    ``moves`` holds count for these, or all without it.  State is one
    offset and one time for each partition.

    Filter decoded records after this step.  A filter before it is evaluated together
    with the decoder and parses every record many times over.
    """
    reached = F.unix_micros("timestamp")
    sent, moments = _as_sent(rows.withColumn(
        "clock", reached if moves is None else F.when(moves, reached)))
    schema = StructType([*sent.schema, StructField("before", LongType())])
    followed = sent.groupBy("partition").applyInPandasWithState(
        _follow, schema, "last long, clock long", "append", GroupStateTimeout.NoTimeout)
    return _as_received(followed, moments)


def decoded_stream(spark: SparkSession, source_dir: str, max_files: int | None = None
                   ) -> DataFrame:
    """Decoded persons, copies kept; malformed records have their raw key and value."""
    raw = topics.read_topic_stream(spark, source_dir, max_files)
    staged = P.with_person(raw.select(
        "partition", "offset", "timestamp", F.col("key").alias("raw_key"),
        F.col("value").alias("raw_value"), topics.utf8_text("key").alias("key"), "value"),
        "value", "p")
    bad = F.col("p_status") == P.STATUS_MALFORMED
    return staged.select(
        "partition", "offset", "timestamp", "key", F.col("p_status").alias("status"),
        F.col("p_name").alias("name"), F.col("p_age").alias("age"),
        F.col("p_birth_date").alias("birth_date"),
        F.col("p_event_time_text").alias("event_time_text"),
        F.when(bad, F.col("raw_key")).alias("raw_key"),
        F.when(bad, F.col("raw_value")).alias("raw_value"))


def person_stream(spark: SparkSession, source_dir: str, max_files: int | None = None
                  ) -> DataFrame:
    """Decoded persons from a stream of landed person-topic files, copies dropped."""
    return in_order(decoded_stream(spark, source_dir, max_files))


def _output(kept: Column, name: str) -> Column:
    return F.when(kept, F.lit(name)).otherwise(F.lit("quarantine")).alias("output")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Malformed records set aside by a job: partition, offset and the raw key and value."""
    return spark.read.parquet(path).where("output = 'quarantine'").select(
        "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"))


def run_person_decode(spark: SparkSession, source_dir: str, out_dir: str,
                      checkpoint: str, max_files: int | None = None) -> None:
    """Decode persons continuously; malformed records are only in the quarantine output."""
    rows = once(decoded_stream(spark, source_dir, max_files))
    _write(rows.select("partition", "offset", "key", "status", "name", "age", "birth_date",
                       "event_time_text", "raw_key", "raw_value",
                       _output(F.col("status") != P.STATUS_MALFORMED, "decoded")),
           f"{out_dir}/persons", checkpoint, "output")


def read_person_decode(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every record with its status, from both outputs."""
    return spark.read.parquet(f"{out_dir}/persons").drop("raw_key", "raw_value", "output")


_NUMBERED = ("partition int, offset long, key string, clock long, status string, "
             "raw_key binary, raw_value binary, own long")


def _number(key, batches: Iterator[pd.DataFrame], state: GroupState):
    frames = list(batches)
    if not frames:
        return
    count = state.get[0] if state.exists else 0
    rows = pd.concat(frames).sort_values("offset")
    own = (rows["status"] == P.STATUS_OK).cumsum() + count
    state.update((int(own.iloc[-1]),))
    yield rows.assign(own=own)


def run_running_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Number every key's persons continuously within each partition.

    These numbers never change, whatever other partitions bring later, so each
    is written once; ``read_running_count`` brings partitions together.
    """
    rows = person_stream(spark, source_dir, max_files).where(
        (F.col("status") == P.STATUS_MALFORMED)
        | (F.col("status") == P.STATUS_OK) & F.col("key").isNotNull()).select(
        "partition", "offset", "key", "clock", "status", "raw_key", "raw_value")
    counted = (_landed(rows, f"{out_dir}/records", checkpoint, COUNT_BYTES)
               .groupBy("key", "partition").applyInPandasWithState(
                   _number, _NUMBERED, "n long", "append", GroupStateTimeout.NoTimeout))
    _write(counted.withColumn("output", _output(F.col("status") == P.STATUS_OK, "counted")),
           f"{out_dir}/counts", f"{checkpoint}/counts", "output")


def read_running_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each person with its key's count so far.

    A key in one partition has the numbers it was given there.  Where a key is in
    several, its persons are counted in the order of the partitions' clocks, so
    their counts are final once all partitions are read.
    """
    rows = (spark.read.parquet(f"{out_dir}/counts").where("output = 'counted'")
            .select("partition", "offset", "key", F.timestamp_micros("clock").alias("clock"), "own"))
    spread = (rows.groupBy("key").agg(F.min("partition").alias("a"), F.max("partition").alias("b"))
              .where("a < b").select("key"))
    shared = rows.join(spread, "key", "left_semi").withColumn(
        "arrival", F.struct("clock", "partition", "offset"))
    columns = ["partition", "offset", "key", "count"]
    return (rows.join(spread, "key", "left_anti").withColumnRenamed("own", "count").select(*columns)
            .union(ordered.running_count_by_key(shared, "key", "arrival", "clock", "count")
                   .select(*columns)))


def _remember(history: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
        last, ages = state.get if state.exists else (-1, [])
        rows = _new_records(batches, last)
        if rows is None:
            return
        ages = [int(a) for a in ages]
        people = rows[rows["status"] == P.STATUS_OK]
        for start in range(0, len(people), AGE_ROWS):
            part = people.iloc[start:start + AGE_ROWS]
            ages += part["age"].astype(int).tolist()
            seen = len(ages) - len(part)
            lists = [ages[max(0, end - history):end] for end in range(seen + 1, len(ages) + 1)]
            ages = ages[-history:]
            yield part[["partition", "offset", "key"]].assign(ages=lists)
        state.update((int(rows["offset"].iloc[-1]), ages))
    return fn


def run_age_history(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                    history: int = 10, max_files: int | None = None) -> None:
    """For each person, the ages of the last ``history`` persons of its partition.

    Each partition's last ages are kept over batches and restarts.  Rows carry the lines
    that log them, so a row and its lines are written together, once.  A partition is
    followed by one task, which makes a list for each person; all tasks share the rest.
    """
    decoded = decoded_stream(spark, source_dir, max_files).select(
        "partition", "offset", "key", "age", "status")
    remembered = decoded.groupBy("partition").applyInPandasWithState(
        _remember(history), "partition int, offset long, key string, ages array<int>",
        "last long, ages array<int>", "append", GroupStateTimeout.NoTimeout)
    listed = remembered.repartition("partition", "offset").select(
        "partition", "offset", "key", F.posexplode("ages").alias("position", "age")).withColumn(
        "position", F.col("position") + 1)
    lines = F.array(F.concat(F.lit("key: "), F.coalesce("key", F.lit("null"))),
                    F.concat(F.lit("v: "), F.col("age").cast("string")))
    _write(listed.withColumn("lines", lines), f"{out_dir}/ages", checkpoint)


def read_age_history(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/ages").drop("lines")


def read_age_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The logged lines; a partition's are in order of offset, position and ``number``."""
    return spark.read.parquet(f"{out_dir}/ages").select(
        "partition", "offset", "position", F.posexplode("lines").alias("number", "line"))


def run_avro_export(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                    zone: str = "UTC", max_files: int | None = None) -> None:
    """Convert JSON persons to Avro files continuously; null names are rejected."""
    szone = session.session_zone(spark)
    rows = once(decoded_stream(spark, source_dir, max_files)).filter(
        (F.col("status") == P.STATUS_OK) & F.col("name").isNotNull())
    out = rows.select(F.col("name"), F.col("age"),
                      times.local_date(F.col("birth_date"), szone, zone).alias("birthDate"),
                      F.col("key"), F.col("partition"), F.col("offset"))
    writer = (out.writeStream.format(sinks.AVRO_FORMAT).option("path", f"{out_dir}/avro")
              .option("avroSchema", _avro_schema_with_position()))
    _start(out, writer, checkpoint)


def _avro_schema_with_position() -> str:
    import json
    schema = json.loads(avro.PERSON_FILE_SCHEMA)
    schema["fields"] += [{"name": "partition", "type": ["null", "int"], "default": None},
                         {"name": "offset", "type": ["null", "long"], "default": None}]
    return json.dumps(schema)


def read_avro_export(spark: SparkSession, out_dir: str) -> DataFrame:
    files = spark.read.format(sinks.AVRO_FORMAT).load(f"{out_dir}/avro")
    return files.select("partition", "offset", "key", "name", "age",
                        F.col("birthDate").alias("birth_date"))


# --- event time with the partition clock kept in state -------------------------------

_CLOCK_OUT = ("partition int, offset long, key string, event_ms long, source string, "
              "time_error boolean")


def _assign_clock(key, batches: Iterator[pd.DataFrame], state: GroupState):
    last, clock = state.get if state.exists else (-1, None)
    rows = _new_records(batches, last)
    if rows is None:
        return
    error = rows["time_error"].astype(bool)
    payload = rows["payload_ms"].astype("Float64").mask(error)
    seen = _largest_so_far(payload, clock)
    event_ms = payload.fillna(seen).mask(error)
    source = event_ms.notna().map({True: "clock", False: None}).mask(payload.notna(), "payload")
    end = seen.iloc[-1]
    state.update((int(rows["offset"].iloc[-1]), None if pd.isna(end) else int(end)))
    rows = rows.assign(event_ms=event_ms.astype("Int64"), source=source)
    yield rows.loc[rows["wanted"].astype(bool), ["partition", "offset", "key", "event_ms", "source",
                                                 "time_error"]]


def timed_stream(spark: SparkSession, source_dir: str, max_files: int | None = None,
                 wanted: Column | None = None) -> DataFrame:
    """Keys and event times of persons and null records; the clock survives restarts.

    All records move the clock, but only those for which ``wanted`` holds are returned,
    or all without it.

    The clock of each topic partition lives in the state store, so a record's
    fallback time is the same however the input is batched.  Records whose
    time text is not an instant come out with ``time_error`` set.
    """
    text = F.col("event_time_text")
    valid = text.rlike(times.ISO_UTC_INSTANT)
    # Malformed records have no time text, so they move no clock.
    known = F.col("status").isin(P.STATUS_OK, P.STATUS_NULL)
    returned = F.coalesce(known if wanted is None else known & wanted, F.lit(False))
    staged = (decoded_stream(spark, source_dir, max_files)
              .withColumn("payload_ms", F.when(valid, F.unix_millis(F.try_to_timestamp(text))))
              .withColumn("time_error", text.isNotNull() & ~valid)
              .withColumn("wanted", returned)
              .select("partition", "offset", F.when(F.col("wanted"), F.col("key")).alias("key"),
                      "payload_ms", "time_error", "wanted"))
    assigned = staged.groupBy("partition").applyInPandasWithState(
        _assign_clock, _CLOCK_OUT, "last long, clock long", "append", GroupStateTimeout.NoTimeout)
    return assigned.withColumn("event_time", F.timestamp_millis("event_ms"))


def run_event_time_assign(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          max_files: int | None = None) -> None:
    """Assign event times continuously; unreadable times go to the quarantine output."""
    stream = timed_stream(spark, source_dir, max_files).where("time_error or event_ms is not null")
    _write(stream.select("partition", "offset", "key", "event_time", "source",
                         _output(~F.col("time_error"), "timed")),
           f"{out_dir}/times", checkpoint, "output", parts=SMALL_STATE)


def read_event_time_assign(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/times").where("output = 'timed'").drop("output")


# --- windows on the watermark ---------------------------------------------------------

def _first_branch_events(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         grace_s: int, max_files: int | None) -> DataFrame:
    """First-branch persons with an event time, watermarked by the grace.

    A missing time is the clock of the partition.  Records with an unreadable time
    are left out; the event-time job quarantines them.
    """
    branch = (F.col("status") == P.STATUS_OK) & F.col("key").isin(*persons.KEY_BRANCHES[0][1])
    events = timed_stream(spark, source_dir, max_files, branch).filter(
        ~F.col("time_error") & F.col("event_time").isNotNull()).select(
        "partition", "offset", "key", "event_time")
    return _landed(events, f"{out_dir}/events", checkpoint, parts=SMALL_STATE).withWatermark(
        "event_time", f"{grace_s} seconds")


def run_tumbling_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       size_s: int = 30, grace_s: int = 10, max_files: int | None = None) -> None:
    """Count the first key branch in tumbling windows, each emitted once it closes."""
    events = _first_branch_events(spark, source_dir, out_dir, checkpoint, grace_s,
                                  max_files)
    counts = events.groupBy("key", F.window("event_time", f"{size_s} seconds")).count()
    out = counts.select("key", F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "count")
    _write(out, f"{out_dir}/counts", f"{checkpoint}/counts", parts=SMALL_STATE)


def run_session_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      gap_s: int = 5, grace_s: int = 10, max_files: int | None = None) -> None:
    """Count sessions of the first key branch, each emitted once it closes."""
    events = _first_branch_events(spark, source_dir, out_dir, checkpoint, grace_s,
                                  max_files)
    sessions = events.groupBy("key", F.session_window("event_time", f"{gap_s} seconds")).agg(
        F.count(F.lit(1)).alias("count"), F.max("event_time").alias("window_end"))
    out = sessions.select("key", F.col("session_window.start").alias("window_start"),
                          "window_end", "count")
    _write(out, f"{out_dir}/sessions", f"{checkpoint}/sessions", parts=SMALL_STATE)


_SLIDE_OUT = "key string, window_start_ms long, window_end_ms long, count long"
_SLIDE_STATE = "times array<long>, emitted_ms long"


def _slide_fn(diff_ms: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
        times_ = list(state.get[0]) if state.exists else []
        emitted = state.get[1] if state.exists else None
        for b in batches:
            times_.extend(int(t) for t in b["ms"])
        wm = state.getCurrentWatermarkMs()
        times_.sort()
        ends = sorted({t for t in times_} | {t + 1 + diff_ms for t in times_})
        out = []
        for e in ends:
            if e > wm or (emitted is not None and e <= emitted):
                continue
            n = bisect_right(times_, e) - bisect_left(times_, e - diff_ms)
            if n:
                out.append((key[0], e - diff_ms, e, n))
                emitted = e if emitted is None else max(emitted, e)
        keep = [t for t in times_ if t >= wm - diff_ms - 1]
        pending = [e for e in ends if e > wm and (emitted is None or e > emitted)]
        if keep or pending:
            state.update((keep, emitted))
            if pending:
                state.setTimeoutTimestamp(min(pending))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["key", "window_start_ms", "window_end_ms", "count"])
    return fn


def run_sliding_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      diff_s: int = 10, grace_s: int = 5, max_files: int | None = None) -> None:
    """Count sliding windows of the first key branch, emitted once the watermark passes.

    Each key keeps the times that a window still open could hold; a window is
    emitted when the watermark reaches its end, and older times are evicted.
    """
    events = _first_branch_events(spark, source_dir, out_dir, checkpoint, grace_s,
                                  max_files).withColumn(
        "ms", F.unix_millis("event_time"))
    out = events.select("key", "ms", "event_time").groupBy("key").applyInPandasWithState(
        _slide_fn(diff_s * SECOND), _SLIDE_OUT, _SLIDE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    _write(out, f"{out_dir}/sliding", f"{checkpoint}/sliding", parts=SMALL_STATE)


_HOLD_OUT = "key string, window_start_ms long, count long, emitted_at_ms long"
_HOLD_STATE = "starts array<long>, counts array<long>, timers array<long>, dues array<long>"
#: Windows whose starts lie in the same span share a state.
HOLD_SPAN_MS = 3600 * SECOND


def _hold_fn(size_ms: int, grace_ms: int, hold_ms: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
        # Each window's count, the time that started its timer, and when that is due.
        held = {w: kept for w, *kept in zip(*state.get)} if state.exists else {}
        wm = state.getCurrentWatermarkMs()
        came = {}
        for b in batches:
            for start, ms in zip(b["window_start_ms"].tolist(), b["ms"].tolist()):
                n, first = came.get(start, (0, ms))
                came[start] = n + 1, min(first, ms)
        out = []
        for start in held.keys() | came.keys():
            count, timer, due = held.get(start, (0, None, None))
            is_open = start + size_ms + grace_ms > wm
            if start in came:
                if is_open:
                    count, timer = count + came[start][0], came[start][1] if timer is None else timer
                due = None if timer is None else max(timer + hold_ms, wm + 1)
            elif timer is not None and due < wm:
                out.append((key[0], start, count, wm))
                timer = due = None
            held[start] = count, timer, due
            if timer is None and not is_open:
                del held[start]
        if held:
            state.update(tuple(map(list, zip(*[(w, *kept) for w, kept in held.items()]))))
            state.setTimeoutTimestamp(min(start + size_ms + grace_ms if due is None else due
                                          for start, (_, _, due) in held.items()))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["key", "window_start_ms", "count", "emitted_at_ms"])
    return fn


def run_suppressed_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         size_s: int = 10, grace_s: int = 5, hold_s: int = 15,
                         max_files: int | None = None) -> None:
    """Count the first key branch per window and release updates once per hold.

    One stateful step both counts and holds: the first update of a key and
    window starts a timer at its time, and the count is emitted when the
    watermark passes the timer plus the hold.  Timers follow the watermark,
    so emissions come no earlier than in a replay of the partition clock.
    The windows of an hour share one state, as most windows hold few records.
    """
    size_ms = size_s * SECOND
    events = _first_branch_events(spark, source_dir, out_dir, checkpoint, grace_s,
                                  max_files).withColumn(
        "ms", F.unix_millis("event_time"))
    keyed = events.withColumn("window_start_ms", F.col("ms") - F.pmod(F.col("ms"), F.lit(size_ms)))
    out = keyed.select("key", "window_start_ms", "ms", "event_time", F.floor(
        F.col("window_start_ms") / HOLD_SPAN_MS).alias("span")).groupBy(
        "key", "span").applyInPandasWithState(
        _hold_fn(size_ms, grace_s * SECOND, hold_s * SECOND), _HOLD_OUT, _HOLD_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    _write(out, f"{out_dir}/emissions", f"{checkpoint}/emissions", parts=SMALL_STATE)


# --- joins over everything read so far ---------------------------------------------------

_PERSON = ["key", "partition", "offset", "name", "age", "timestamp"]
_PERSON_TABLE = ("key string, partition int, offset long, name string, age int, "
                 "timestamp timestamp, day int, batch long")


def _join_each_batch(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                     window_s: int, max_files: int | None,
                     update: Callable[[DataFrame, int], None]) -> None:
    """Call ``update`` with each batch's persons and all earlier ones that can be near them.

    These have ``ms``, ``late`` (always false) and ``is_new``.  Persons are kept in a table
    by day, however far one partition is behind the others, so a partner is found whenever
    it comes.  A record too far behind its own partition is left out.
    """
    decoded = decoded_stream(spark, source_dir, max_files).select(*_PERSON, "status")
    keyed = (F.col("status") == P.STATUS_OK) & F.col("key").isNotNull()
    behind = F.floor(F.col("before") / 1000) - F.unix_millis("timestamp")
    on_time = in_order(decoded, keyed).filter(
        keyed & F.coalesce(behind <= window_s * SECOND + JOIN_GRACE_MS, F.lit(True)))
    path, reach = f"{out_dir}/persons", F.make_dt_interval(secs=F.lit(window_s))
    batches.create(spark, path, _PERSON_TABLE)

    def process(new: DataFrame, batch: int) -> None:
        day = F.floor(F.unix_millis("timestamp") / DAY_MS).cast("int")
        new.select(*_PERSON, day.alias("day"), F.lit(batch).cast("long").alias("batch")
                   ).write.mode("append").partitionBy("day", "batch").parquet(path)
        kept = spark.read.schema(_PERSON_TABLE).parquet(path).where(F.col("batch") <= batch)
        spans = kept.where(F.col("batch") == batch).groupBy("day").agg(
            F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).collect()
        if not spans:
            return
        days = {r["day"] + step for r in spans for step in (-1, 0, 1)}
        near = kept.where(F.col("day").isin(sorted(days)) & F.col("timestamp").between(
            F.lit(min(r["first"] for r in spans)) - reach,
            F.lit(max(r["last"] for r in spans)) + reach))
        update(ordered.materialize(topics.distinct_records(near, ["partition", "offset"]).select(
            "*", F.unix_millis("timestamp").alias("ms"), F.lit(False).alias("late"),
            (F.col("batch") == batch).alias("is_new"))), batch)

    _start(on_time, on_time.writeStream.foreachBatch(process), checkpoint, SMALL_STATE)


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (rows.filter(F.col("age") >= persons.AGE_SPLIT),
            rows.filter(F.col("age") < persons.AGE_SPLIT))


def _pair_totals(spark: SparkSession, out_dir: str) -> batches.BatchTable:
    return batches.BatchTable(spark, f"{out_dir}/counts", ("key",),
                              "key string, pairs long")


def run_join_pair_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        window_s: int = 30, max_files: int | None = None) -> None:
    """Join older and younger persons continuously and keep an all-time count per key.

    Each batch counts the pairs that its persons make with each other and with earlier
    ones, and writes the new total of every key that has any.
    """
    totals, width = _pair_totals(spark, out_dir), window_s * SECOND
    totals.create()

    def update(rows: DataFrame, batch: int) -> None:
        left, right = _sides(rows)
        added = joins.pair_counts(left.where("is_new"), right, width).union(
            joins.pair_counts(left.where("not is_new"), right.where("is_new"), width))
        held = totals.read(before=batch)
        totals.write(added.groupBy("key").agg(F.sum("pairs").alias("added")).join(
            held, "key", "left").select(
            "key", (F.col("added") + F.coalesce("pairs", F.lit(0))).alias("pairs")), batch)

    _join_each_batch(spark, source_dir, out_dir, checkpoint, window_s, max_files, update)


def read_join_pair_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """Pairs per key in all batches so far."""
    return _pair_totals(spark, out_dir).read()


def _pair_store(spark: SparkSession, out_dir: str) -> batches.BatchTable:
    """Each key's last pair of every partition; ``latest`` marks the last of all."""
    return batches.BatchTable(spark, f"{out_dir}/store", ("key", "place"), (
        "key string, place int, _rank struct<partition: int, offset: long, ms: long, "
        "other_ms: long, other_offset: long>, left_partition int, left_offset long, "
        "right_partition int, right_offset long, left_name string, left_age int, "
        "right_name string, right_age int, latest boolean"))


def run_latest_pair_store(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint: str, window_s: int = 60,
                          max_files: int | None = None) -> None:
    """Maintain the latest pair per key; every batch writes the keys that have new persons."""
    store = _pair_store(spark, out_dir)
    store.create()

    def update(rows: DataFrame, batch: int) -> None:
        keys = rows.where("is_new").select("key").distinct()
        left, right = _sides(rows.join(keys, "key", "left_semi"))
        found = pairs.ranked_pairs(
            joins.last_pairs(left, right, window_s * SECOND, pairs.PAIR_SIDE))
        held = store.read(before=batch).join(keys, "key", "left_semi").select(found.columns)
        across = F.struct(*pairs.ACROSS_PARTITIONS)
        ends = pairs.last_by_partition(found.union(held)).withColumn(
            "latest", across == F.max(across).over(Window.partitionBy("key")))
        store.write(ends.withColumn("place", F.col("_rank.partition")), batch)

    _join_each_batch(spark, source_dir, out_dir, checkpoint, window_s, max_files, update)


def read_latest_pair_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """The store as of the last batch."""
    return _pair_store(spark, out_dir).read().where("latest").select(pairs.PAIR_COLUMNS)


def write_latest_pair_changelog(spark: SparkSession, out_dir: str, topic_dir: str,
                                partitions: int = 8) -> None:
    """The store's updates as a changelog topic, from which the restore job rebuilds it.

    A key's updates lie in one partition in the order they were made.
    """
    pair = F.struct(*[F.struct(F.col(f"{side}_name").alias("name"),
                               F.col(f"{side}_age").alias("age")).alias(name)
                      for side, name in (("left", "key1"), ("right", "key2"))])
    place = F.xxhash64("key")
    updates = _pair_store(spark, out_dir).updates().where("latest").select(
        "key", F.col("batch").alias("update_no"), PR.store_value_json(F.col("key"), pair).cast("binary").alias("value"),
        F.timestamp_millis("_rank.ms").alias("timestamp"),
        F.pmod(place, F.lit(partitions)).cast("int").alias("partition"),
        F.pmod(F.shiftright(place, 16), F.lit(4096)).alias("_b"))
    placed = ordered.running_aggregate(updates, ["partition"], "_b", ["key", "update_no"],
                                       F.lit(1), "sum", "offset")
    placed.select(F.col("key").cast("binary").alias("key"), "value",
                  F.lit(f"{tables.STORE_NAME}-changelog").alias("topic"), "partition",
                  (F.col("offset") - 1).cast("long").alias("offset"), "timestamp").write.parquet(
        topics.table_path(topic_dir, tables.STORE_CHANGELOG))


def lookup_latest_pair(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The latest pair of one key, as of the batches written so far."""
    return read_latest_pair_store(spark, out_dir).filter(F.col("key") == key)


def compact_latest_pair_store(spark: SparkSession, out_dir: str, path: str) -> DataFrame:
    """Write the store's current content once, keyed by key, and return it.

    Readers of a compacted store read one row per key instead of merging
    every batch's updates.
    """
    tables.write_store(read_latest_pair_store(spark, out_dir), path)
    return spark.read.parquet(path)
