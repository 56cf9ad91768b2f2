"""Filters, branching, reshaping and merging of keyed records.

Predicates and mappers are Column expressions, so they stay inside
generated code and Catalyst can push filters toward the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def keep(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the rows that match; a null predicate does not match."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def drop_matching(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop the rows that match: the exact complement of ``keep``."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def branch_label(branches: Sequence[tuple[str, Column]], prefix: str = "") -> Column:
    """The name of the first branch whose predicate matches, else null.

    A null predicate counts as no match, so a record with a null value or
    key goes nowhere rather than failing.
    """
    label = None
    for name, predicate in branches:
        cond = F.coalesce(predicate, F.lit(False))
        label = (F.when(cond, F.lit(prefix + name)) if label is None
                 else label.when(cond, F.lit(prefix + name)))
    return label


def branch(df: DataFrame, branches: Sequence[tuple[str, Column]], prefix: str = "",
           out: str = "branch") -> DataFrame:
    """Label each row with its first matching branch; unmatched rows are dropped."""
    labelled = df.withColumn(out, branch_label(branches, prefix))
    return labelled.filter(F.col(out).isNotNull())


def split(labelled: DataFrame, names: Sequence[str], label: str = "branch"
          ) -> dict[str, DataFrame]:
    """One DataFrame per branch name, from a labelled DataFrame.

    Each is a filter over the same plan; to read the input once for all of
    them, write the labelled frame partitioned by ``label``
    (see ``keyedstreams.sources.sinks.write_branches``) or persist it.
    """
    return {n: labelled.filter(F.col(label) == n) for n in names}


def map_records(df: DataFrame, **columns: Column) -> DataFrame:
    """Rewrite several columns at once; every new value sees the old row."""
    return df.withColumns(columns)


def merge(*frames: DataFrame) -> DataFrame:
    """Union of streams by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flat_map(df: DataFrame, records: Column) -> DataFrame:
    """Replace each row by the rows of an array of structs (zero or more)."""
    return df.select(F.inline(records))


def flat_map_values(df: DataFrame, values: Column, out: str = "value") -> DataFrame:
    """Replace each row by one row per element of ``values``, other columns kept."""
    return df.withColumn(out, F.explode(values))


def peek(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Pass rows through unchanged while observing aggregate metrics.

    The metrics are computed in the same pass as whatever action runs the
    returned frame; read them from the observation afterwards.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(n) for n, c in metrics.items()]), obs


@dataclass(frozen=True)
class RecordFunction:
    """A plain Python processor of a record's key and value.

    ``function`` returns or yields a tuple of the columns ``returns`` for each record that
    it forwards; none, or no result at all, forwards nothing.
    """

    function: Callable[[object, object], Iterable[tuple] | None]
    returns: str = "key string, value string"


def process(df: DataFrame, processor: RecordFunction, keep: Sequence[str] = ()) -> DataFrame:
    """The records that a processor forwards, after the columns ``keep`` of the one it was given."""
    function = processor.function

    class Forward:
        def eval(self, key, value):
            yield from function(key, value) or ()

    given = df.select(F.struct(*keep).alias("_kept") if keep else F.lit(None).alias("_kept"),
                      F.col("key").alias("_key"), F.col("value").alias("_value"))
    forward = F.udtf(Forward, returnType=processor.returns)
    joined = given.lateralJoin(forward(F.col("_key").outer(), F.col("_value").outer()))
    return joined.select(*[F.col("_kept")[c].alias(c) for c in keep], *joined.columns[3:])


def forward(df: DataFrame, processor: RecordFunction | Callable[[Column, Column], Column]
            ) -> DataFrame:
    """The records that a processor forwards: a Python one, or one of Column functions.

    The latter returns an array of structs and runs in generated code.
    """
    if isinstance(processor, RecordFunction):
        return process(df, processor)
    return flat_map(df, processor(F.col("key"), F.col("value")))
