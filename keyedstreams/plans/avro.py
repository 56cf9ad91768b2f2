"""Avro jobs: decode framed Avro records, export persons to Avro files, import them.

The Avro person is ``name string``, ``age int`` and a nullable
``birthDate`` date.  Files written here carry the record key as an extra
field.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedstreams import session
from keyedstreams.functions import avro as AV
from keyedstreams.functions import person as P
from keyedstreams.functions import times
from keyedstreams.plans import records
from keyedstreams.sources import sinks, topics

AVRO_TOPIC = "avro_topic"
SCHEMA_REGISTRY = "schema_registry"
PERSON_SUBJECT = "people-avro-value"
STATUS_UNKNOWN_SCHEMA = "unknown_schema"

# The Avro person record written to files, with the record key as an extra field.
PERSON_FILE_SCHEMA = json.dumps({
    "type": "record", "name": "SimplePojoObjectAvro", "namespace": "keyedstreams",
    "fields": [
        {"name": "name", "type": "string"},
        {"name": "age", "type": "int"},
        {"name": "birthDate", "type": ["null", {"type": "int", "logicalType": "date"}],
         "default": None},
        {"name": "key", "type": ["null", "string"], "default": None},
    ],
})

PERSON_FILE_TYPE = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("age", T.IntegerType(), False),
    T.StructField("birthDate", T.DateType(), True),
    T.StructField("key", T.StringType(), True),
])

_EXPORT_COLUMNS = ["partition", "offset", "key", "name", "age", "birth_date"]


def reading_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema id and how to read its records, for every row of the registry."""
    registry = topics.read_table(spark, data_dir, SCHEMA_REGISTRY)
    plan = F.udf(AV.reading_plan, AV.READING_TYPE)
    return registry.select(F.col("schema_id").cast("int"), plan("schema_text").alias("_plan"))


def decode_avro_topic(raw: DataFrame, plans: DataFrame) -> DataFrame:
    """Decoded Avro person frames: key, schema_id, status, name, age, birth_date.

    ``plans`` has one row per schema id.  Frames of a schema that it lacks, or
    can't read, have an unknown schema.
    """
    framed = raw.select("partition", "offset", "timestamp",
                        topics.utf8_text("key").alias("key"), "value",
                        AV.frame_schema_id(F.col("value")).alias("schema_id"))
    staged = framed.join(plans, "schema_id", "left").withColumn(
        "_state", AV.decode_loop("value", "_plan.steps"))
    out = AV.decoded_fields(F.col("_state"), F.col("value"), F.col("_plan.fields"),
                            {"name": ("name", "string"), "age": ("age", "int"),
                             "birth_date": ("birthDate", "date")})
    decoded = staged.select("*", *[c.alias(f"_{n}") for n, c in out.items()])
    status = (F.when(F.col("value").isNull(), F.lit(P.STATUS_NULL))
              .when(F.col("schema_id").isNull(), F.lit(P.STATUS_MALFORMED))
              .when(F.col("_ok").isNull(), F.lit(STATUS_UNKNOWN_SCHEMA))
              .when(F.col("_ok"), F.lit(P.STATUS_OK))
              .otherwise(F.lit(P.STATUS_MALFORMED)))
    ok = status == P.STATUS_OK
    return decoded.select(
        "partition", "offset", "timestamp", "key", "schema_id", status.alias("status"),
        F.when(ok, F.col("_name").cast("string")).alias("name"),
        F.when(ok, F.col("_age").cast("int")).alias("age"),
        F.when(ok, F.col("_birth_date").cast("date")).alias("birth_date"), "value")


def avro_topic_decode(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Framed Avro persons decoded by the writer schema each frame names.

    With ``out_dir``, records that are not ok are written with their raw
    bytes to ``out_dir/quarantine``.
    """
    raw = topics.read_topic(spark, data_dir, AVRO_TOPIC).select(
        "partition", "offset", "timestamp", "key", "value")
    # Copies are removed after decoding: the aggregate keeps filters on the
    # status from being pushed into the decoding loop and evaluating it again.
    decoded = topics.distinct_records(decode_avro_topic(raw, reading_plans(spark, data_dir)),
                                      ["partition", "offset"])
    if out_dir:
        sinks.write_topic(decoded.filter(~F.col("status").isin(P.STATUS_OK, P.STATUS_NULL))
                          .select("partition", "offset", "key", "value", "status"),
                          f"{out_dir}/quarantine")
    return decoded.select("partition", "offset", "key", "schema_id", "status", "name", "age",
                          "birth_date")


def export_rows(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Persons ready for Avro: birth instant as a calendar date in ``zone``."""
    szone = session.session_zone(spark)
    persons = records.ok_persons(spark, data_dir)
    return persons.select("partition", "offset", "key", "name", "age",
                          times.local_date(F.col("birth_date"), szone, zone).alias("birth_date"))


def _export(rows: DataFrame, out_dir: str | None) -> DataFrame:
    accepted = rows.filter(F.col("name").isNotNull())
    if out_dir:
        write_person_avro(accepted, f"{out_dir}/avro")
        sinks.write_topic(rows.filter(F.col("name").isNull()), f"{out_dir}/rejected")
    return accepted.select(*_EXPORT_COLUMNS)


def write_person_avro(rows: DataFrame, path: str) -> None:
    """Write persons as Avro person records with the key as an extra field."""
    sinks.write_avro(rows.select(
        F.col("name"), F.col("age"), F.col("birth_date").alias("birthDate"), F.col("key")),
        path, PERSON_FILE_SCHEMA)


def person_avro_export(spark: SparkSession, data_dir: str, zone: str = "UTC",
                       out_dir: str | None = None) -> DataFrame:
    """Persons as Avro records of name, age and birth date; null names rejected."""
    return _export(export_rows(spark, data_dir, zone), out_dir)


def person_rekey_avro_export(spark: SparkSession, data_dir: str, zone: str = "UTC",
                             out_dir: str | None = None) -> DataFrame:
    """Persons rekeyed to 'key-' plus age, then exported to Avro."""
    rows = export_rows(spark, data_dir, zone).withColumn(
        "key", F.concat(F.lit("key-"), F.col("age").cast("string")))
    return _export(rows, out_dir)


def person_schema(spark: SparkSession, data_dir: str) -> tuple[int, tuple[int, int]]:
    """Id of the newest person schema in the registry, and its places for the birth date."""
    branches = F.udf(AV.person_branches, "struct<missing:int,given:int>")
    newest = (topics.read_table(spark, data_dir, SCHEMA_REGISTRY)
              .where(F.col("subject") == PERSON_SUBJECT)
              .select("schema_id", "version", branches("schema_text").alias("branches"))
              .where("branches is not null").orderBy(F.desc("version"), F.desc("schema_id")).first())
    if newest is None:
        raise ValueError(f"no schema of {PERSON_SUBJECT} has the fields of a person")
    return newest["schema_id"], tuple(newest["branches"])


def person_avro_topic_export(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Persons as framed records of an Avro topic, by the registry's person schema.

    With ``out_dir`` the topic is written there, persons without a name go to
    ``rejected`` and malformed records to ``quarantine`` beside it.
    """
    schema_id, branches = person_schema(spark, data_dir)
    rows = export_rows(spark, data_dir)
    frame = AV.person_frame(schema_id, branches, F.col("name"), F.col("age"), F.col("birth_date"))
    out = rows.filter(F.col("name").isNotNull()).select("partition", "offset", "key",
                                                        frame.alias("value"))
    if out_dir:
        sinks.write_topic(out.withColumn("key", F.col("key").cast("binary")), f"{out_dir}/topic")
        sinks.write_topic(rows.filter(F.col("name").isNull()), f"{out_dir}/rejected")
        sinks.write_topic(records.person_quarantine(spark, data_dir), f"{out_dir}/quarantine")
    return out


def read_person_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro person files as key, name, age and birth_date."""
    files = sinks.read_avro(spark, path, PERSON_FILE_TYPE)
    return files.select("key", "name", "age", F.col("birthDate").alias("birth_date"))


def avro_file_import(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Write the person Avro export, then load the files back as a table."""
    folder = out_dir or session.run_folder(spark, "avro_file_import")
    person_avro_export(spark, data_dir, out_dir=folder)
    return read_person_avro(spark, f"{folder}/avro")


def merge_json_and_avro_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons from the JSON and the Avro topic in one stream, duplicates kept."""
    szone = session.session_zone(spark)
    json_rows = records.ok_persons(spark, data_dir).select(
        F.lit("json").alias("source"), "partition", "offset", "key", "name", "age",
        times.local_date(F.col("birth_date"), szone, "UTC").alias("birth_date"))
    avro_rows = avro_topic_decode(spark, data_dir).filter(F.col("status") == P.STATUS_OK).select(
        F.lit("avro").alias("source"), "partition", "offset", "key", "name", "age", "birth_date")
    return json_rows.unionByName(avro_rows)
