"""Writing results: text lines, branch outputs, topic folders and Avro files.

Writes never replace what is there: a target folder that exists is an error, so a
rerun takes a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's Avro file source and sink, named by class because the short name is
# only registered when the external Avro package is deployed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_lines(df: DataFrame, path: str, line: str = "line") -> None:
    """Write one text line per row."""
    df.select(F.col(line)).write.text(path)


def write_branches(df: DataFrame, path: str, label: str = "branch") -> None:
    """Write every branch to its own folder ``label=<name>`` in one pass."""
    df.write.partitionBy(label).parquet(path)


def write_topic(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write records to a topic folder of Parquet files."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def kept_changelog(updates: DataFrame, out_dir: str | None) -> DataFrame:
    """The updates; with a folder, written to a new ``changelog`` in it and read back."""
    if not out_dir:
        return updates
    updates.write.parquet(f"{out_dir}/changelog")
    return updates.sparkSession.read.parquet(f"{out_dir}/changelog")


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None) -> None:
    """Write Avro container files, with an explicit writer schema if given."""
    writer = df.write.format(AVRO_FORMAT)
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read Avro container files; a record that does not fit ``schema`` fails."""
    reader = spark.read.format(AVRO_FORMAT).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def for_each(df: DataFrame, action) -> None:
    """Run a terminal action on every record, partition by partition.

    Tasks can be retried, so the action should be safe to repeat for a
    record (write keyed by the record id, for instance).  For a stream, use
    ``df.writeStream.foreach(action)``.
    """
    def run(rows):
        for row in rows:
            action(row)

    df.foreachPartition(run)
