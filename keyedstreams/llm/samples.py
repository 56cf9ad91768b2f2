"""Bounded samples of labelled rows to train a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; splits rows into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def labelled_sample(texts: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                    label_col: str, per_label: int) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) pairs of each label, always the same ones.

    ``labels`` has the ids to draw from with their labels, and both columns are
    read without the texts first.  Rows without text or label are never drawn.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .where("id is not null and label is not null")
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_label).drop("place"))
    rows = (texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where("text is not null").join(F.broadcast(chosen), "id")
            .select("id", "text", "label").collect())
    rows.sort(key=lambda r: (r["id"], str(r["label"]), r["text"]))
    return [(r["text"], r["label"]) for r in rows]
