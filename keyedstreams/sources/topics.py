"""Topic tables: the fixed landing schema, reading, and exact-copy removal.

A landed topic has one row per delivered record.  Landing is
at-least-once, so a record can appear more than once as an exact copy;
``(topic, partition, offset)`` names a record.  Arrival order is ``offset``
within ``partition``; file order means nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lies in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed topic table with its fixed schema; nothing is inferred.

    Records are dealt out by their position, which no key skew reaches.  So
    decoding is spread evenly however few files there are, and removing
    copies afterwards needs no shuffle of its own.
    """
    return (spark.read.schema(TOPIC_SCHEMA).parquet(table_path(data_dir, name))
            .repartition("partition", "offset"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any other table of the folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_topic_stream(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed topic files as a stream, oldest file first.

    Each batch is dealt out by record position, as in ``read_topic``, to as many tasks as
    the session shuffles to now, however few parts the state of a query has.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).repartition(tasks, "partition", "offset")


def distinct_records(df: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Keep one row per record id.

    Copies are exact, so any survivor is right.  The shuffle is on the record
    id, which is unique per record, so no key skew reaches it; map-side
    partial deduplication drops copies that share an input split first.
    Project to the needed columns before calling this, so the shuffle carries
    only those.
    """
    ids = id_cols or [c for c in RECORD_ID if c in df.columns]
    return df.dropDuplicates(ids)


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text, unchanged; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def text_or_null(col: Column | str) -> Column:
    """Text as Java string concatenation renders it: a null becomes 'null'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("null"))
