"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots) in order.  An
inverted list per pivot holds the vectors that have it among their nearest.  Pairs
that share enough pivots are candidates, and their cosine is checked exactly.
Equal vectors are one entry of the index, however many rows hold them.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StructField, StructType)

from keyedstreams.llm.components import connected_components, forest, saved

#: Rows of one list compared at once; longer lists are dealt out in blocks.
BLOCK = 2048
#: Pivots for one vector length at most.  Tables of over 67 million vectors get longer lists
#: instead of more pivots, so that pivots and their sample fit on one machine at any size.
MOST_PIVOTS = 1 << 15
#: Parts into which the rows that hold one vector are dealt out.
PARTS = 256
#: Steps in which the share of sampled rows is set.
_DRAWS = 1 << 30
#: Cosines that are computed at once, which bounds memory.
_AT_ONCE = 1 << 22


def choose_pivots(rows: DataFrame, lengths: dict[int, tuple[int, int]],
                  seed: int = 5) -> dict[int, np.ndarray]:
    """Unit vectors to index by, for each vector length.

    ``lengths`` gives the number of rows and of pivots of each.  The pivots come from a
    sample of about twice as many rows.  Sampled vectors close to an earlier pivot are
    passed over, so that a large group of near duplicates doesn't take up the pivots;
    random directions fill the gaps.
    """
    if not lengths:
        return {}
    drawn = F.map_from_arrays(F.array(*map(F.lit, lengths)), F.array(
        *[F.lit(min(1.0, 2 * count / n) * _DRAWS) for n, count in lengths.values()]))
    order = F.xxhash64("id", F.lit(seed))
    sample = (rows.where(F.pmod(order, F.lit(_DRAWS)) < drawn[F.size("unit")])
              .orderBy(order, "id").select("unit").toArrow()["unit"])
    sizes = pc.list_value_length(sample)
    return {length: _spread(_matrix(sample.filter(pc.equal(sizes, length)), length), count, seed)
            for length, (_, count) in lengths.items()}


def _spread(units: np.ndarray, count: int, seed: int) -> np.ndarray:
    """The first ``count`` vectors that aren't close to an earlier one taken, and random ones."""
    pivots = np.empty((count, units.shape[1]))
    taken, step = 0, max(1, _AT_ONCE // count)
    for start in range(0, len(units), step):
        part = units[start:start + step]
        part = part[~(part @ pivots[:taken].T > 0.8).any(axis=1)]
        part = part[~np.tril(part @ part.T > 0.8, -1).any(axis=1)][:count - taken]
        pivots[taken:taken + len(part)] = part
        taken += len(part)
        if taken == count:
            return pivots
    random = np.random.default_rng(seed).normal(size=(count - taken, units.shape[1]))
    pivots[taken:] = random / np.linalg.norm(random, axis=1, keepdims=True)
    return pivots


def _unit_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``unit``, its vector at length 1 in doubles; null without such a vector or id."""
    value = F.col(vector_col).cast("array<double>")
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists("v", lambda x: x != 0) & F.col("id").isNotNull()
    rows = df.select(F.col(id_col).cast("long").alias("id"), value.alias("v"))
    rows = rows.select("id", F.when(usable, F.col("v")).alias("v"))
    largest = F.array_max(F.transform("v", F.abs))
    rows = rows.select("id", _divided("v", largest).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return rows.select("id", _divided("v", norm).alias("unit"))


def _divided(vector: str, divisor: Column) -> Column:
    """The vector over ``divisor``, which the outer function computes once, not per component."""
    return F.transform(F.array(divisor), lambda d: F.transform(vector, lambda x: x / d))[0]


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    least: float = 0.9, nearest: int | None = None, shared: int = 2,
                    pivots: int | None = None) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors link if they share at least ``shared`` of their ``nearest`` pivots and
    their cosine in doubles is ``least`` or more; equal ones always do.  ``n_links``
    counts a row's links to other rows, ``component_id`` is the smallest id that links
    lead to, and ``kept`` marks the row that has it.  Vectors that are null, zero, or
    hold null or non-finite numbers link with nothing, nor do rows without an id or
    vectors of different lengths.  A repeated row links with its copy; different vectors
    with one id share their links.

    Each vector length has its own pivots, by default as many as four times the root of
    its number of vectors, up to ``MOST_PIVOTS``.  By default ``nearest`` grows with the
    logarithm of the pivots, which keeps the share of pairs found at a cosine of 0.9 at
    about 0.99 for any number of them.
    """
    key = F.when(F.col("unit").isNotNull(),
                 F.struct(F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b")))
    rows = saved(_unit_vectors(df, id_col, vector_col).select(
        "id", "unit", key.alias("key"), F.pmod(F.xxhash64("id"), F.lit(PARTS)).alias("part")))
    parts = rows.where("key is not null").groupBy("key", "part").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    parts = saved(parts)
    units = saved(parts.groupBy("key").agg(
        F.min("least").alias("id"), F.sum("copies").alias("copies"), F.first("unit").alias("unit")))
    counts = units.groupBy(F.size("unit").alias("length")).agg(F.count("*").alias("n"))
    lengths = {r["length"]: (r["n"], pivots or min(MOST_PIVOTS, max(16, ceil(4 * sqrt(r["n"])))))
               for r in counts.where("n > 1").orderBy("length").collect()}
    entries = saved(_entries(units, choose_pivots(units, lengths), nearest, shared))
    sizes = entries.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    dealt = (entries.join(F.broadcast(sizes), "pivot")  # one row for each pivot
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    found = saved(dealt.select("pivot", "i", "j", "own", "id", "copies", "near", "unit")
                  .groupBy("pivot", "i", "j").applyInArrow(_linker(least, shared), _FOUND))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    joined = connected_components(found.select("id", "root"))
    groups = (units.select("key", "id", "copies").join(links, "id", "left")
              .join(joined, F.col("id") == joined.node, "left")
              .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    # The rows of a frequent vector are looked up part by part.
    looked_up = parts.select("key", "part").join(groups, "key")
    return rows.select("id", "key", "part").join(looked_up, ["key", "part"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col) == F.col("component_id"))


_FOUND = StructType([StructField(c, LongType()) for c in ("id", "root", "n")])


def _entries(units: DataFrame, points: dict[int, np.ndarray], nearest: int | None,
             shared: int) -> DataFrame:
    """A row for each list that a vector is in.

    The pivots are numbered through over all lengths, so a list has vectors of one.
    Of a pair's shared pivots the smallest has at least ``shared`` - 1 others after
    it, so each vector's largest ``shared`` - 1 pivots need no entry.
    """
    schema = StructType([StructField("pivot", LongType()), StructField("id", LongType()),
                         StructField("copies", LongType()),
                         StructField("near", ArrayType(LongType())),
                         StructField("unit", ArrayType(DoubleType()))])
    first = dict(zip(points, np.cumsum([0, *map(len, points.values())]).tolist()))

    def run(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("unit"))
            for length, pivots in points.items():
                fits = batch.filter(pc.equal(sizes, length))
                step = max(1, _AT_ONCE // len(pivots))
                for start in range(0, fits.num_rows, step):
                    yield listed(fits.slice(start, step), length, pivots)

    def listed(batch: pa.RecordBatch, length: int, pivots: np.ndarray) -> pa.RecordBatch:
        matrix = _matrix(batch.column("unit"), length)
        count = min(nearest or max(8, len(pivots).bit_length() - 1), len(pivots))
        near = np.argpartition(-(matrix @ pivots.T), count - 1, axis=1)[:, :count]
        near = first[length] + np.sort(near)
        lists = near[:, :max(1, count - shared + 1)]
        row = np.repeat(np.arange(len(matrix)), lists.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(lists.ravel(), pa.int64()), batch.column("id").take(row),
             batch.column("copies").take(row), _lists(near[row], pa.int64()),
             _lists(matrix[row], pa.float64())],
            names=["pivot", "id", "copies", "near", "unit"])

    return units.select("id", "copies", "unit").mapInArrow(run, schema)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), kind))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width)


def _linker(least: float, shared: int):
    """For two blocks of a pivot's list, each vector's links and one link towards its component."""
    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pivot, i, j = (k.as_py() for k in key)
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        copies = table["copies"].to_numpy()
        near, unit = (_matrix(table[c], len(table[c][0])) for c in ("near", "unit"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        a, b = np.nonzero(unit[left] @ unit[right].T >= least)
        a, b = left[a], right[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        counted = np.zeros(len(a), dtype=bool)
        for start in range(0, len(a), 1 << 16):
            part = slice(start, start + (1 << 16))
            both = (near[a[part]][:, :, None] == near[b[part]][:, None, :]).any(axis=2)
            # The pair is in the list of each pivot it shares and counts in the first.
            first = near[a[part]][np.arange(len(both)), both.argmax(axis=1)]
            counted[part] = (both.sum(axis=1) >= shared) & (first == pivot)
        a, b = a[counted], b[counted]
        times = np.zeros(len(ids), dtype=np.int64)
        np.add.at(times, a, copies[b])
        np.add.at(times, b, copies[a])
        linked = np.flatnonzero(times)
        root = dict(zip(*(x.tolist() for x in forest(ids[a], ids[b])))) if len(a) else {}
        return pa.table({"id": pa.array(ids[linked], pa.int64()),
                         "root": pa.array([root.get(x, x) for x in ids[linked].tolist()],
                                          pa.int64()),
                         "n": pa.array(times[linked], pa.int64())})

    return link
