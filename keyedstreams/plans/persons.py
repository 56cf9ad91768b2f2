"""Jobs over the JSON person topic: decode, print, export, route, reshape.

Persons are split at age 34: 'greaterThan34' takes ages of 34 and over,
'lessThan34' the rest; a missing age counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedstreams import session
from keyedstreams.functions import person as P
from keyedstreams.functions import render
from keyedstreams.operators import ordered, routing
from keyedstreams.plans import records
from keyedstreams.sources import sinks, topics

AGE_SPLIT = 34
BRANCH_PREFIX = "branch-"
OLDER, YOUNGER = "greaterThan34", "lessThan34"
PERSON_LABEL = "SimplePojoObject-stream"

# The key branches: the first two busy keys, then the next two.
KEY_BRANCHES = [("keys1-2", ["random1", "random2"]), ("keys2-4", ["random3", "random4"])]

_INT_MAX, _INT_MIN = 2 ** 31 - 1, -(2 ** 31)

_PERSON_OUT = ["partition", "offset", "key", "name", "age"]


def age_branches() -> list[tuple[str, "F.Column"]]:
    """The two age branches, older first, as (name, predicate)."""
    return [(OLDER, F.col("age") >= AGE_SPLIT), (YOUNGER, F.col("age") < AGE_SPLIT)]


def person_decode(spark: SparkSession, data_dir: str, mode: str = "permissive",
                  out_dir: str | None = None) -> DataFrame:
    """Typed persons with a status per record: 'ok', 'null' or 'malformed'.

    With ``out_dir``, malformed records are also written, with their raw
    bytes, partition and offset, to ``out_dir/quarantine``.  ``mode='fail'``
    stops at the first malformed record.
    """
    rows = records.person_rows(spark, data_dir, mode).select(*records.PERSON_COLUMNS)
    if out_dir:
        sinks.write_topic(records.person_quarantine(spark, data_dir), f"{out_dir}/quarantine")
    return rows


def person_print_labelled(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Each decoded person as '[SimplePojoObject-stream]: key, { name=... }'."""
    zone = session.session_zone(spark)
    rows = records.person_rows(spark, data_dir).filter(F.col("status") != P.STATUS_MALFORMED)
    text = F.when(F.col("status") == P.STATUS_NULL, F.lit("null")).otherwise(
        render.person_text(F.col("name"), F.col("age"), F.col("birth_date"),
                           F.col("event_time_text"), zone))
    out = rows.select("partition", "offset",
                      render.labelled_line(PERSON_LABEL, F.col("key"), text).alias("line"))
    if out_dir:
        sinks.write_lines(out, f"{out_dir}/lines")
    return out


def encoded_person_value(zone: str) -> "F.Column":
    """The JSON bytes of a decoded person row; null for a null record."""
    return F.when(F.col("status") == P.STATUS_OK, P.encode_person_json(
        F.col("name"), F.col("age"), F.col("birth_date"), F.col("event_time_text"),
        zone).cast("binary"))


def person_json_export(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Decoded persons encoded back to UTF-8 JSON values under their keys."""
    zone = session.session_zone(spark)
    rows = records.person_rows(spark, data_dir).filter(F.col("status") != P.STATUS_MALFORMED)
    out = rows.select("partition", "offset", "key", encoded_person_value(zone).alias("value"))
    if out_dir:
        sinks.write_topic(out, f"{out_dir}/topic")
    return out


def person_filter_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons aged 34 or more."""
    persons = records.ok_persons(spark, data_dir)
    return routing.keep(persons, F.col("age") >= AGE_SPLIT).select(*_PERSON_OUT)


def person_filter_not_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record except persons aged 34 or more; null records stay."""
    rows = records.person_rows(spark, data_dir).filter(
        F.col("status").isin(P.STATUS_OK, P.STATUS_NULL))
    return routing.drop_matching(rows, F.col("age") >= AGE_SPLIT).select(*_PERSON_OUT)


def labelled_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons labelled with their age branch; null records match neither."""
    return routing.branch(records.ok_persons(spark, data_dir), age_branches(),
                          BRANCH_PREFIX)


def person_branch_by_age(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Persons routed to 'branch-greaterThan34' or 'branch-lessThan34'."""
    out = labelled_by_age(spark, data_dir).select(*_PERSON_OUT, "branch")
    if out_dir:
        sinks.write_branches(out, f"{out_dir}/branches")
    return out


def person_branch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both age branches merged back into one stream, duplicates kept."""
    branches = routing.split(labelled_by_age(spark, data_dir),
                             [BRANCH_PREFIX + OLDER, BRANCH_PREFIX + YOUNGER])
    return routing.merge(*[b.select(*_PERSON_OUT) for b in branches.values()])


def _increment_int(c: "F.Column") -> "F.Column":
    """c + 1 with Java int wrap-around instead of an overflow error."""
    return F.when(c == _INT_MAX, F.lit(_INT_MIN)).otherwise(c + 1)


def person_branch_reshape(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Older persons rekeyed to 'key-age'; younger persons one year older."""
    labelled = labelled_by_age(spark, data_dir)
    older = F.col("branch") == BRANCH_PREFIX + OLDER
    out = routing.map_records(
        labelled,
        key=F.when(older, F.concat(render.or_null(F.col("key")), F.lit("-"),
                                   F.col("age").cast("string"))).otherwise(F.col("key")),
        age=F.when(older, F.col("age")).otherwise(_increment_int(F.col("age"))),
    ).select(*_PERSON_OUT, "branch")
    if out_dir:
        sinks.write_branches(out, f"{out_dir}/branches")
    return out


def person_branch_by_key(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Records routed by exact key membership; other and null keys dropped."""
    rows = records.person_rows(spark, data_dir).filter(
        F.col("status").isin(P.STATUS_OK, P.STATUS_NULL))
    branches = [(name, F.col("key").isin(*keys)) for name, keys in KEY_BRANCHES]
    out = routing.branch(rows, branches, BRANCH_PREFIX).select(
        "partition", "offset", "key", "branch")
    if out_dir:
        sinks.write_branches(out, f"{out_dir}/branches")
    return out


def person_age_history(spark: SparkSession, data_dir: str,
                       history: int | None = 10) -> DataFrame:
    """For each person, the ages of the last ``history`` persons of its partition.

    Position 1 is the oldest of the list and the person itself is last.
    Each person gets its dense position in the partition.  Blocks of positions are
    then followed side by side, each with copies of the last persons before it, so
    a person is shuffled once and not once for each list that it is in.

    ``history=None`` keeps every earlier age.  These lists have no bound, so they are a
    join on ``(partition, position)``.
    """
    persons = ordered.partition_position(
        records.ok_persons(spark, data_dir).select("partition", "offset", "key", "age"),
        "n")
    if history is not None:
        return _recent_ages(persons, history)
    first = F.lit(1)
    wanted = persons.select(
        "partition", "offset", "key", first.alias("_first"),
        F.explode(F.sequence(first, F.col("n"))).alias("_j"))
    ages = persons.select("partition", F.col("n").alias("_j"), F.col("age").alias("_age"))
    return wanted.join(ages, ["partition", "_j"]).select(
        "partition", "offset", "key",
        (F.col("_j") - F.col("_first") + 1).cast("int").alias("position"),
        F.col("_age").alias("age"))


def _recent_ages(persons: DataFrame, history: int, block: int = ordered.OFFSET_BLOCK) -> DataFrame:
    """The last ``history`` ages up to each person; ``n`` is its position in the partition."""
    block = max(block, history)
    own = F.floor(F.col("n") / block)
    follows = F.floor((F.col("n") + (history - 1)) / block)
    placed = persons.withColumn("_own", own).withColumn("_b", F.explode(F.sequence(own, follows)))
    recent = Window.partitionBy("partition", "_b").orderBy("n").rowsBetween(1 - history, 0)
    listed = placed.withColumn("_ages", F.collect_list("age").over(recent)).filter(
        F.col("_b") == F.col("_own"))
    return listed.select("partition", "offset", "key",
                         F.posexplode("_ages").alias("position", "age")).withColumn(
        "position", F.col("position") + 1)


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of persons per key text over the whole topic."""
    return records.ok_persons(spark, data_dir, with_key=True).groupBy("key").count()


def changelog_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person with its key's count so far: the count table's update stream."""
    persons = records.persons_by_arrival(spark, data_dir)
    counted = ordered.running_count_by_key(persons, "key", "arrival", "arrival.clock",
                                           "count")
    return counted.select("partition", "offset", "key", F.col("count").cast("long"))


def person_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded persons with the columns partition, offset, key, name, age."""
    return records.ok_persons(spark, data_dir).select(*_PERSON_OUT)


def peek_metrics_observed(spark: SparkSession, data_dir: str):
    """Persons passed through unchanged, and an observation of rows and age_sum."""
    return routing.peek(person_persons(spark, data_dir), "persons",
                        rows=F.count(F.lit(1)),
                        age_sum=F.coalesce(F.sum(F.col("age").cast("long")), F.lit(0)))


def peek_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons passed through unchanged while rows and age_sum are observed."""
    return peek_metrics_observed(spark, data_dir)[0]


def repartition_by_key(spark: SparkSession, data_dir: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Records placed so that all records of one key share one partition.

    Keys are compared as bytes; null keys stay and share a partition.
    """
    raw = topics.distinct_records(topics.read_topic(spark, data_dir, records.PERSON_TOPIC))
    if num_partitions:
        return raw.repartition(num_partitions, "key")
    return raw.repartition("key")


def topic_ingest_dedup(spark: SparkSession, data_dir: str, topic_table: str = "person_topic",
                       out_dir: str | None = None) -> DataFrame:
    """A topic landed once per record, all six columns unchanged.

    With ``out_dir`` the records are landed there partitioned by topic and day;
    a rerun after a stop adds only what is missing.
    """
    raw = topics.read_topic(spark, data_dir, topic_table)
    out = topics.distinct_records(raw)
    if out_dir:
        land_topic(out, out_dir)
    return out


def land_topic(records_df: DataFrame, path: str) -> None:
    """Add the records that a folder lacks, partitioned by topic and record day."""
    rows = records_df.withColumn("day", F.to_date("timestamp"))

    def append(part: DataFrame) -> None:
        part.write.mode("append").partitionBy("topic", "day").parquet(path)

    append(rows.limit(0))  # so that there is a folder to read
    landed = records_df.sparkSession.read.schema(rows.schema).parquet(path)
    append(rows.join(landed.select(*topics.RECORD_ID), topics.RECORD_ID, "left_anti"))


def flat_map_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person re-keyed once per word of its name; no name gives no record.

    Words are the name's runs of non-space characters.  The new record keeps
    the person's fields and remembers the old key as ``source_key``.
    """
    persons = person_persons(spark, data_dir)
    words = F.filter(F.split(F.col("name"), r"\s+"), lambda w: w != "")
    entries = F.transform(words, lambda w: F.struct(
        w.alias("key"), F.col("key").alias("source_key"), F.col("partition").alias("partition"),
        F.col("offset").alias("offset"), F.col("name").alias("name"),
        F.col("age").alias("age")))
    return routing.flat_map(persons.filter(F.col("name").isNotNull()), entries).select(
        "partition", "offset", "key", "source_key", "name", "age")


def reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the ages reduced by addition, starting from the first age.

    Addition is associative, so the reduction runs as a partial sum on the
    map side and a final sum per key; ``records`` says how many values
    were reduced.
    """
    persons = records.ok_persons(spark, data_dir, with_key=True)
    return persons.groupBy("key").agg(
        F.sum(F.col("age").cast("long")).alias("age_total"),
        F.count(F.lit(1)).alias("records"))


PERSON_AVRO_TYPE = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("age", T.IntegerType(), False),
    T.StructField("birthDate", T.DateType(), True),
])


def person_fold_initial():
    """The empty accumulator: no records, no ages, no name yet."""
    return F.struct(F.lit(0).cast("long").alias("records"),
                    F.lit(0).cast("long").alias("age_total"),
                    F.lit(None).cast("string").alias("last_name"),
                    F.lit(None).cast("int").alias("max_age"))


def person_fold_step(acc, row):
    """Add one person: count it, add its age, keep its name as the latest."""
    return F.struct((acc["records"] + 1).alias("records"),
                    (acc["age_total"] + row["age"].cast("long")).alias("age_total"),
                    row["name"].alias("last_name"),
                    F.greatest(acc["max_age"], row["age"]).alias("max_age"))


def person_fold_merge(a, b):
    """Join two consecutive runs: sums add, the later run's latest name wins."""
    return F.struct((a["records"] + b["records"]).alias("records"),
                    (a["age_total"] + b["age_total"]).alias("age_total"),
                    F.when(b["records"] > 0, b["last_name"]).otherwise(a["last_name"])
                    .alias("last_name"),
                    F.greatest(a["max_age"], b["max_age"]).alias("max_age"))


def custom_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's persons folded in arrival order into a structured accumulator.

    The accumulator holds the number of records, the age total, the name of
    the latest person and the greatest age; the fold is given as an
    initializer, an aggregator and a merger of consecutive runs.
    """
    from keyedstreams.operators import aggregates
    persons = records.persons_by_arrival(spark, data_dir, "name", "age")
    folded = aggregates.fold_by_key(persons, "key", "arrival", "arrival.clock", ["name", "age"],
                                    person_fold_initial, person_fold_step, person_fold_merge)
    return folded.select("key", "acc.records", "acc.age_total", "acc.last_name", "acc.max_age")


# DuckDB SQL checks of the person jobs, over the decoded persons.
COUNT_BY_KEY_SQL = f"""
SELECT key, count(*) AS count FROM ({records.PERSON_DECODE_SQL}) p
WHERE status = 'ok' AND key IS NOT NULL GROUP BY key
"""

PERSON_FILTER_OLDER_SQL = f"""
SELECT "partition", "offset", key, name, age FROM ({records.PERSON_DECODE_SQL}) p
WHERE status = 'ok' AND age >= 34
"""

PERSON_FILTER_NOT_OLDER_SQL = f"""
SELECT "partition", "offset", key, name, age FROM ({records.PERSON_DECODE_SQL}) p
WHERE status = 'null' OR (status = 'ok' AND age < 34)
"""

PERSON_BRANCH_BY_AGE_SQL = f"""
SELECT "partition", "offset", key, name, age,
  CASE WHEN age >= 34 THEN 'branch-greaterThan34' ELSE 'branch-lessThan34' END AS branch
FROM ({records.PERSON_DECODE_SQL}) p WHERE status = 'ok'
"""

PERSON_BRANCH_BY_KEY_SQL = f"""
SELECT "partition", "offset", key,
  CASE WHEN key IN ('random1', 'random2') THEN 'branch-keys1-2' ELSE 'branch-keys2-4' END
    AS branch
FROM ({records.PERSON_DECODE_SQL}) p
WHERE status IN ('ok', 'null') AND key IN ('random1', 'random2', 'random3', 'random4')
"""


PERSON_AGE_HISTORY_SQL = f"""
WITH p AS (
  SELECT "partition", "offset", key, c_age AS age,
         row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS n
  FROM ({records.DECODED_PERSONS_SQL}) d WHERE status = 'ok'
)
SELECT a."partition", a."offset", a.key, b.n - greatest(1, a.n - 9) + 1 AS position, b.age
FROM p a JOIN p b ON a."partition" = b."partition" AND b.n BETWEEN greatest(1, a.n - 9) AND a.n
"""

PERSON_PRINT_LABELLED_SQL = f"""
SELECT "partition", "offset",
  '[SimplePojoObject-stream]: ' || coalesce(key, 'null') || ', ' ||
  CASE WHEN status = 'null' THEN 'null' ELSE
    '{{ name=''' || coalesce(f_name, 'null') || ''', age=''' || CAST(c_age AS VARCHAR) ||
    ''', birthDate=''' || coalesce(strftime(c_birth, '%a %b %d %H:%M:%S UTC %Y'), 'null') ||
    ''', timestamp=''' || coalesce(f_ts, 'null') || '''}}' END AS line
FROM ({records.DECODED_PERSONS_SQL}) d WHERE status <> 'malformed'
"""

PERSON_BRANCH_RESHAPE_SQL = f"""
SELECT "partition", "offset",
  CASE WHEN c_age >= 34 THEN coalesce(key, 'null') || '-' || CAST(c_age AS VARCHAR) ELSE key END
    AS key,
  f_name AS name, CASE WHEN c_age >= 34 THEN c_age ELSE c_age + 1 END AS age,
  CASE WHEN c_age >= 34 THEN 'branch-greaterThan34' ELSE 'branch-lessThan34' END AS branch
FROM ({records.DECODED_PERSONS_SQL}) d WHERE status = 'ok'
"""

REDUCE_BY_KEY_SQL = f"""
SELECT key, sum(c_age) AS age_total, count(*) AS records
FROM ({records.DECODED_PERSONS_SQL}) d WHERE status = 'ok' AND key IS NOT NULL GROUP BY key
"""
