"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyedstreams.llm.batches import append_columns
from keyedstreams.llm.components import saved

#: Sources whose rates are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def count_words(docs: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """Append ``size``, the number of words between ASCII white space; 0 for a null text."""
    outputs = StructType([StructField("size", LongType())])
    return append_columns(docs, text_col, outputs, lambda texts: [
        [len((t or "").encode("utf-8", "surrogatepass").split()) for t in texts]], keep)


def source_rates(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                 most: float = 3.0) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` of every source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes by them.  A target stops at ``most`` times its source's
    size, and the excess is shared again by weight until no target is above.
    """
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                   .orderBy(F.asc_nulls_last("source"))
                   .withColumn("row", F.monotonically_increasing_id()))
    # A row id holds the partition in its upper bits and counts from 0 in each.
    part = F.shiftright("row", 33)
    parts = (totals.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
             .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")))
    turn = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    shares = F.array(*[F.lit(float(w)) for w in weights])
    weighed = saved(totals.withColumn("part", part).join(parts, "part")
                    .select("source", "source_size",
                            F.get(shares, (turn % len(weights)).cast("int")).alias("weight")))
    level, limit = None, F.col("source_size") * F.lit(float(most))
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= limit
        sums = weighed.agg(F.sum("source_size"), F.sum(F.when(full, limit)),
                           F.sum(F.when(~full, F.col("weight")))).first()
        new = ((sums[0] or 0) - (sums[1] or 0)) / sums[2] if sums[2] else level or 0.0
        if level is not None and new <= level * (1 + 1e-12):
            break
        level = new
    target = F.least(F.col("weight") * level, limit)
    return weighed.select("source", "source_size", target.alias("target"),
                          F.coalesce(F.try_divide(target, "source_size"), F.lit(1.0)).alias("rate"))


def assign_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", weights: Sequence[float] = (1, 2, 3),
                  most: float = 3.0, seed: int = 0) -> DataFrame:
    """How many copies of each row the mix takes.

    Returns ``id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies``: the whole part of the source's rate, plus one with a probability
    equal to its fraction, drawn by a hash of the id.  Rows with the same id are
    drawn alike.  A source without words keeps each row once.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.col(text_col).alias("text"))
    sizes = saved(count_words(named, "text", ["id", "source"]))
    rates = saved(source_rates(sizes, weights, most))
    return _with_copies(sizes, rates, "source", "id", seed).select(
        "id", "source", "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (1, 2, 3),
                most: float = 3.0, seed: int = 0) -> DataFrame:
    """The mix itself: every row as often as ``assign_copies`` says, columns unchanged."""
    named = docs.select(F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    sizes = count_words(named, "text", ["source"])
    rates = saved(source_rates(sizes, weights, most))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (_with_copies(rows, rates, f"row.{source_col}", f"row.{id_col}", seed)
            .withColumn("copy", F.explode(F.expr("array_repeat(0, cast(copies as int))")))
            .select("row.*"))


def _with_copies(rows: DataFrame, rates: DataFrame, source: str, row_id: str,
                 seed: int) -> DataFrame:
    rates = rates.withColumnRenamed("source", "of_source")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = F.shiftrightunsigned(F.xxhash64(F.col(row_id), F.lit(seed)), 11) / float(1 << 53)
    whole = F.floor("rate")
    return (rows.join(rates, F.col(source).eqNullSafe(F.col("of_source")))
            .withColumn("copies", whole + (draw < F.col("rate") - whole).cast("long")))
