"""Hard negatives: vectors of another label that score almost as high as a positive.

Candidates are sorted along a Hilbert curve, on which neighbours are close in every
dimension, and written to Parquet in blocks.  Each block has a zone map: the least and the
largest value of every dimension.  Interval arithmetic on zone maps bounds the scores that
a block can have with an anchor, or with all anchors of one stretch of the curve, and an
anchor's windows read only the blocks that can reach them.

First the best vectors of the anchor's own label (its positives) are found, then, for each
of their scores, the best vectors of other labels in the window below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keyedstreams.llm.components import saved
from keyedstreams.session import run_folder

#: Vectors in a block, and blocks that a task compares with a stretch of anchors.
BLOCK_ROWS, LANE_BLOCKS = 512, 128
#: Anchors in a stretch of the curve.  Above ``MOST_STRETCHES`` stretches, whose zone maps
#: go to all tasks, stretches get longer instead.
STRETCH, MOST_STRETCHES = 4096, 1024
#: Bits of each dimension that place a vector on the curve.
CURVE_BITS = 3
#: Scores that are worked on at once.
SCORES = 4_000_000
#: Share of a bound by which rounding could move it.
ROUNDING = 1e-9


def hard_negatives(vectors: DataFrame, anchor: Column | str, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", positives: int = 5,
                   negatives: int = 5, least_percent: int = 80, block_rows: int = BLOCK_ROWS,
                   stretch: int = STRETCH) -> DataFrame:
    """The best negatives of every anchor and positive.

    ``anchor`` tells which rows are anchors.  A score is an inner product in doubles,
    exact for whole numbers; higher scores come first, then smaller ids.  An anchor's
    positives are its first ``positives`` other rows of the same label.  For each, the
    first ``negatives`` rows of other labels are returned whose score is at most the
    positive's and at least ``least_percent`` percent of it.

    Rows with a null id, label or vector, or with a null or non-finite number take no
    part.  Of rows that share an id the one with the smallest label and vector counts.
    Shorter vectors count as filled up with zeros.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.
    """
    chosen = F.expr(anchor) if isinstance(anchor, str) else anchor
    rows = saved(_usable(vectors, chosen, id_col, vector_col, label_col))
    spans = (rows.select(F.posexplode("v").alias("i", "x")).groupBy("i")
             .agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("i").collect())
    placed = saved(_placed(rows, spans))
    blocks = _blocks(placed, block_rows)
    anchors = saved(_anchors(placed, positives, stretch))
    same = _search(anchors, blocks, positives, None)
    best = saved(_first(same.drop("window"), ["anchor_id"], positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("window")))
    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set("window").alias("windows"))
    other = _search(saved(anchors.drop("windows").join(windows, "id")), blocks, negatives,
                    least_percent)
    ranked = _first(other, ["anchor_id", "window"], negatives)
    return best.join(ranked, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("window").alias("positive_score"), F.col("score").alias("negative_score"))


def _usable(vectors: DataFrame, anchor: Column, id_col: str, vector_col: str,
            label_col: str) -> DataFrame:
    """``id``, ``label``, ``v`` and ``anchor`` of the rows that take part, one for each id."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        value.alias("v"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    return rows.where("id is not null and label is not null").where(finite).groupBy("id").agg(
        F.min(F.struct("label", "v", "anchor")).alias("row")).select("id", "row.*")


def _placed(rows: DataFrame, spans: list[Row]) -> DataFrame:
    """Rows with ``vector``, as bytes of doubles, and ``place``, their key on the curve."""
    low = np.array([s["low"] for s in spans])
    step = (np.array([s["high"] for s in spans]) / 2 - low / 2) / (1 << CURVE_BITS - 1)
    step[step == 0] = 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("v")
            sizes = np.diff(column.offsets.to_numpy())
            matrix = np.zeros((batch.num_rows, len(low)))
            matrix[np.arange(len(low)) < sizes[:, None]] = column.flatten().to_numpy()
            cells = np.clip((matrix - low) // step, 0, (1 << CURVE_BITS) - 1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "label": batch["label"], "anchor": batch["anchor"],
                "vector": _binary(matrix), "place": _binary(_curve(cells, CURVE_BITS))})

    return rows.mapInArrow(run, "id long, label long, anchor boolean, vector binary, place binary")


def _curve(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of grid cells (a row each) on the Hilbert curve, as bytes that sort like it.

    Follows Skilling's transform (2004): from the highest bit down, turn and mirror the
    axes as the curve does in that cell, then undo the Gray code.
    """
    axes = cells.T.copy()
    for low in ((1 << b) - 1 for b in range(bits - 1, 0, -1)):
        for axis in axes:
            high = (axis & (low + 1)) > 0
            swap = np.where(high, 0, (axes[0] ^ axis) & low).astype(np.uint8)
            axes[0] ^= np.where(high, low, swap).astype(np.uint8)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros(axes.shape[1], dtype=np.uint8)
    for low in ((1 << b) - 1 for b in range(bits - 1, 0, -1)):
        flip ^= np.where(axes[-1] & (low + 1), low, 0).astype(np.uint8)
    axes ^= flip
    return np.packbits(np.concatenate([axes >> b & 1 for b in range(bits - 1, -1, -1)]).T, axis=1)


def _binary(matrix: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    raw = np.ascontiguousarray(matrix)
    width = raw.shape[1] * raw.itemsize
    return pa.Array.from_buffers(pa.binary(), len(raw), [
        None, pa.py_buffer(np.arange(len(raw) + 1, dtype=np.int32) * width), pa.py_buffer(raw)])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The doubles of a column of bytes, a row each."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _blocks(placed: DataFrame, block_rows: int) -> DataFrame:
    """Candidates in Parquet, a row for each block with its vectors and its zone map."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= block_rows:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, block_rows))
                held = table.slice(block_rows).to_batches()
        if any(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("id")
        matrix = _matrix(table["vector"])
        return pa.RecordBatch.from_pydict({
            "ids": pa.array([table["id"].to_numpy()]), "labels": pa.array([table["label"].to_numpy()]),
            "vectors": _binary(matrix.reshape(1, -1)),
            "low": _binary(matrix.min(axis=0, keepdims=True)),
            "high": _binary(matrix.max(axis=0, keepdims=True))})

    path = run_folder(placed.sparkSession, "candidate-blocks")
    (placed.select("id", "label", "vector", "place").repartitionByRange("place", "id")
     .sortWithinPartitions("place", "id").drop("place")
     .mapInArrow(run, "ids array<long>, labels array<long>, vectors binary, low binary, high binary")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(path))
    return placed.sparkSession.read.parquet(path)


def _anchors(placed: DataFrame, positives: int, stretch: int) -> DataFrame:
    """Anchors by stretch of the curve, with ``windows``: what a positive scores at least.

    That is known from the other anchors of the stretch, which are candidates as well.
    """
    anchors = placed.where("anchor").select("id", "label", "vector", "place")
    count = anchors.count()
    size = max(stretch, ceil(count / MOST_STRETCHES))

    def bounded(table: pa.Table) -> pa.Table:
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        matrix = _matrix(table["vector"])
        least = np.full(len(ids), -np.inf)
        rows, _, scores = _best(matrix, ids, labels, matrix, ids, labels, positives)
        full = np.bincount(rows, minlength=len(ids)) == positives
        np.minimum.at(worst := np.full(len(ids), np.inf), rows, scores)
        least[full] = worst[full]
        return table.append_column("windows", pa.array(least[:, None].tolist(),
                                                       pa.list_(pa.float64())))

    return anchors.repartitionByRange(1 + count // size, "place", "id").select(
        F.spark_partition_id().cast("long").alias("stretch"), "id", "label", "vector").groupBy(
        "stretch").applyInArrow(
        bounded, "stretch long, id long, label long, vector binary, windows array<double>")


def _search(anchors: DataFrame, blocks: DataFrame, count: int, least_percent: int | None
            ) -> DataFrame:
    """The best ``count`` rows of each anchor and window in each lane of blocks.

    Without ``least_percent`` these are rows of the anchor's label with any score from
    the anchor's one window on, otherwise rows of other labels in each of its windows.
    """
    def reach(windows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that an anchor's windows admit."""
        held = windows.to_pylist()
        if least_percent is None:
            return np.array([w[0] for w in held]), np.full(len(held), np.inf)
        return (np.array([min(least_percent / 100 * x for x in w) for w in held]),
                np.array([max(w) for w in held]))

    def zone(table: pa.Table) -> pa.Table:
        matrix, (least, most) = _matrix(table["vector"]), reach(table["windows"])
        return pa.table({"stretch": table["stretch"][:1], "low": _binary(matrix.min(0)[None]),
                         "high": _binary(matrix.max(0)[None]), "least": [least.min()],
                         "most": [most.max()]})

    zones = anchors.groupBy("stretch").applyInArrow(
        zone, "stretch long, low binary, high binary, least double, most double").collect()
    lanes = ceil(blocks.count() / LANE_BLOCKS)
    lane = F.pmod(F.xxhash64("block"), F.lit(max(lanes, 1)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches whose windows a block can reach."""
        for batch in batches:
            low, high = _matrix(batch["low"]), _matrix(batch["high"])
            for z in zones:
                ends = [np.frombuffer(z[c]) * x for c in ("low", "high") for x in (low, high)]
                needed = _reached(np.minimum.reduce(ends).sum(axis=1),
                                  np.maximum.reduce(ends).sum(axis=1), z["least"], z["most"])
                yield pa.RecordBatch.from_pydict({
                    "block": batch["block"].filter(pa.array(needed)),
                    "stretch": np.full(int(needed.sum()), z["stretch"])})

    needed = saved(blocks.select("block", "low", "high").mapInArrow(
        choose, "block long, stretch long").withColumn("lane", lane))

    def compare(key: tuple, asked: pa.Table, read: pa.Table) -> pa.Table:
        parts = _compared(asked, read, count, least_percent, *reach(asked["windows"]))
        names = ["anchor_id", "window", "id", "score"]
        return pa.table(dict(zip(names, map(np.concatenate, zip(*parts)))))

    pairs = needed.select(F.col("stretch").alias("of"), F.col("lane").alias("against")).distinct()
    asked = anchors.join(pairs, F.col("stretch") == F.col("of"))
    return asked.groupBy("of", "against").cogroup(
        blocks.join(needed, "block").groupBy("stretch", "lane")).applyInArrow(
        compare, "anchor_id long, window double, id long, score double")


def _reached(lowest: np.ndarray, highest: np.ndarray, least, most) -> np.ndarray:
    """Whether scores between ``lowest`` and ``highest`` can be from ``least`` to ``most``."""
    return ((highest + ROUNDING * np.abs(highest) >= least)
            & (lowest - ROUNDING * np.abs(lowest) <= most))


def _compared(asked: pa.Table, read: pa.Table, count: int, least_percent: int | None,
              least: np.ndarray, most: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, window, id, score) of the best rows of the blocks, some anchors at a time."""
    yield tuple(np.zeros(0, dtype=kind) for kind in (np.int64, np.float64, np.int64, np.float64))
    if not asked.num_rows or not read.num_rows:
        return
    anchors, anchor_ids, own = (_matrix(asked["vector"]), asked["id"].to_numpy(),
                                asked["label"].to_numpy())
    windows = asked["windows"].to_pylist()
    sizes = np.array([len(x) for x in read["ids"].to_pylist()])
    ids, labels = (np.concatenate([x.values.to_numpy() for x in read[c]]) for c in ("ids", "labels"))
    vectors = np.frombuffer(b"".join(read["vectors"].to_pylist())).reshape(len(ids), -1)
    low, high = _matrix(read["low"]), _matrix(read["high"])
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    needed = _reached(up @ low.T + down @ high.T, up @ high.T + down @ low.T,
                      least[:, None], most[:, None])
    order = np.argsort(ids, kind="stable")
    block = np.repeat(np.arange(len(sizes)), sizes)[order]
    step = max(1, SCORES // len(ids))
    for at in (slice(i, i + step) for i in range(0, len(anchors), step)):
        near = order[needed[at].any(axis=0)[block]]
        for n in range(max(map(len, windows[at])) if least_percent is not None else 1):
            window = np.array([w[n] if n < len(w) else np.nan for w in windows[at]])
            rows, found, scores = _best(anchors[at], anchor_ids[at], own[at], vectors[near],
                                        ids[near], labels[near], count, least_percent, window)
            yield anchor_ids[at][rows], window[rows], ids[near][found], scores


def _best(anchors, anchor_ids, own, vectors, ids, labels, count: int,
          least_percent: int | None = None, window: np.ndarray | None = None
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of each anchor's first ``count`` rows; equal scores go by row order."""
    empty = np.zeros(0, dtype=np.int64)
    rows, found, scores = [empty], [empty], [np.zeros(0)]
    step = max(1, SCORES // max(1, len(ids)))
    for start in range(0, len(anchors) if len(ids) else 0, step):
        at = slice(start, start + step)
        with np.errstate(all="ignore"):
            score = anchors[at] @ vectors.T + 0.0
        fits = ~np.isnan(score) & ((own[at, None] == labels) == (least_percent is None))
        if least_percent is None:
            fits &= anchor_ids[at, None] != ids
        else:
            fits &= ((least_percent * window[at, None] <= 100 * score)
                     & (score <= window[at, None]))
        score[~fits] = -np.inf
        if len(ids) > count:
            last = np.partition(score, len(ids) - count, axis=1)[:, len(ids) - count, None]
            fits &= score >= last
        row, column = np.nonzero(fits)
        value = score[row, column]
        order = np.lexsort((column, -value, row))
        row, column, value = row[order], column[order], value[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < count
        rows.append(row[first] + start)
        found.append(column[first])
        scores.append(value[first])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each group, with ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
