"""The trie of conversation prefixes, from sorted conversations and their common prefixes.

Conversations that start with the same turns are neighbours once conversations are
sorted, and they share at least d turns exactly while the lengths of the common prefixes
between neighbours (LCPs) stay at d or more.  So a prefix's members are an interval, and
both of its ends are found by binary search over a sparse table of LCP minima, each
prefix on its own.  What is asked of a prefix then follows from running sums over the
interval.

Sorted conversations are cut into ranges that fit into a task.  An interval that crosses
a cut is counted in every range it touches, and the counts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from keyedstreams.llm.components import saved

#: Bytes that stand for a turn: a digest of role and text, then the text's length.
DIGEST, TURN = 16, 20
#: Bytes of sorted conversations in one range.
RANGE_BYTES = 1_000_000
#: Conversations whose ids are written out together, for the digests of equal conversations.
ID_BLOCK = 4096

_SEQUENCE = StructType([StructField("key", BinaryType()), StructField("n", LongType()),
                        StructField("least", LongType()), StructField("ends", StringType())])
_SUMS = ("convs", "leaves", "spent", "made", "splits")
_EDGE = StructType([StructField("prefix", BinaryType()),
                    *[StructField(c, LongType()) for c in
                      ("part", "side", "depth", "open_left", "open_right", "least", *_SUMS)]])
_NODE = StructType([*[StructField(c, LongType()) for c in
                      ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                       "saved_tokens")], StructField("ends_sha256", StringType())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are
    taken by ``turn`` (null first), those with one number in a fixed order.  A null role
    or text counts as empty, repeated rows are repeated turns, and turns without a
    conv_id belong to no conversation.  ``conversations`` may name, in a column conv_id,
    conversations that have no turns.  Without any conversation there are no rows.

    Returns, for each prefix: ``conv_id``, the smallest conversation that starts with it,
    ``depth``, its number of turns, ``parent_conv_id``, the conv_id of the prefix without
    its last turn, ``n_convs``, how many conversations start with it, ``n_children``,
    ``n_leaves``, the prefixes below it (itself included) that nothing continues,
    ``saved_tokens``, the bytes of text that storing each prefix once saves in and below
    it, and ``ends_sha256``, a digest of the conversations that end with it.
    """
    ranges = saved(_ranges(_sequences(_conversations(turns, conversations)), range_bytes))
    parts = ranges.groupBy("part")
    partial = saved(parts.cogroup(_neighbours(ranges).groupBy("part"))
                    .applyInArrow(_edge_counts, _EDGE))
    whole = partial.groupBy("prefix").agg(F.min("least").alias("least"),
                                          *[F.sum(c).alias(c) for c in _SUMS])
    edges = partial.drop("least", *_SUMS).join(whole, "prefix").drop("prefix")
    return parts.cogroup(edges.groupBy("part")).applyInArrow(_nodes, _NODE)


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``key``, the turns of the conversation as ``TURN`` bytes each."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    sizes = F.octet_length(text)
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)
                           .cast("binary")))
    length = F.unhex(F.lpad(F.hex(sizes), 2 * (TURN - DIGEST), "0"))
    rows = turns.select("conv_id", F.struct("turn", F.concat(digest, length).alias("is"))
                        .alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.transform(F.sort_array(F.collect_list("said")), lambda t: F.hex(t["is"]))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(said, "")).alias("key"))


def _sequences(conversations: DataFrame) -> DataFrame:
    """Distinct conversations: how many there are, the smallest id, and a digest of the ids.

    Ids of equal conversations are gathered in blocks, and the blocks are hashed in order.
    """
    blocks = conversations.groupBy(
        "key", F.floor(F.col("conv_id") / ID_BLOCK).cast("long").alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")),
                                 lambda c: c.cast("string")), ",").alias("ids"))

    schema = to_arrow_schema(_SEQUENCE)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done: list[dict] = []
        for key, members in groupby(rows, key=lambda r: r["key"]):
            digest, n, least = hashlib.sha256(), 0, None
            for row in members:
                digest.update(("," if n else "").encode() + row["ids"].encode())
                n += row["n"]
                least = row["least"] if least is None else least
            done.append({"key": key, "n": n, "least": least, "ends": digest.hexdigest()})
            if len(done) == 4096:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    return (blocks.repartition("key").sortWithinPartitions("key", "block")
            .mapInArrow(digests, _SEQUENCE))


def _ranges(sequences: DataFrame, range_bytes: int) -> DataFrame:
    """The same rows with ``part``, the number of their range in sorted order."""
    kept = saved(sequences)
    held = kept.agg(F.sum(F.length("key") + TURN)).first()[0] or 0
    return kept.repartitionByRange(1 + held // range_bytes, "key").withColumn(
        "part", F.spark_partition_id().cast("long"))


def _neighbours(ranges: DataFrame) -> DataFrame:
    """The conversations just before and just after each range."""
    order = Window.orderBy("part")
    ends = ranges.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    return ends.select("part", F.lag("last").over(order).alias("before"),
                       F.lead("first").over(order).alias("after"))


class _Range:
    """One range of sorted conversations with what is needed to count over intervals."""

    def __init__(self, table: pa.Table, open_left: int, open_right: int):
        """``open_left`` and ``open_right`` are the LCPs across the range's two cuts, or -1."""
        self.n, self.open_left, self.open_right = table.num_rows, open_left, open_right
        self.keys = table["key"].to_pylist()
        self.lengths = np.array([len(k) // TURN for k in self.keys], dtype=np.int64)
        self.lcp = np.array([open_left, *map(_shared, self.keys, self.keys[1:])], dtype=np.int64)
        self.first_turn = np.concatenate([[0], np.cumsum(self.lengths)])
        turns = np.frombuffer(b"".join(self.keys), dtype=np.uint8).reshape(-1, TURN)
        sizes = turns[:, DIGEST:].copy().view(">u4").ravel().astype(np.int64)
        self.bytes = np.concatenate([[0], np.cumsum(sizes)])
        copies = table["n"].to_numpy()
        total = self.spent_to(np.arange(self.n), self.lengths)
        made = total - self.spent_to(np.arange(self.n), np.maximum(self.lcp, 0))
        leaf = np.append(self.lcp[1:], open_right) < self.lengths
        self.sums = {name: np.concatenate([[0], np.cumsum(values)]) for name, values in (
            ("convs", copies), ("leaves", leaf), ("spent", copies * total), ("made", made))}
        self.lows = _sparse(self.lcp)
        self.least = _sparse(table["least"].to_numpy())
        self.lcp_places = np.sort((self.lcp + 1) * (self.n + 1) + np.arange(self.n))

    def spent_to(self, rows: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Bytes of text in the first ``depth`` turns of each row."""
        start = self.first_turn[rows]
        return self.bytes[start + depth] - self.bytes[start]

    def extent(self, rows: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the range that share ``depth`` turns with each of ``rows``."""
        left, right = rows.copy(), rows.copy()
        for k in range(len(self.lows) - 1, -1, -1):
            step, low = 1 << k, self.lows[k]
            fits = left - step >= 0
            left -= step * (fits & (low[np.where(fits, left - step + 1, 0)] >= depth))
            fits = right + step < self.n
            right += step * (fits & (low[np.where(fits, right + 1, 0)] >= depth))
        return left, right

    def counts(self, rows: np.ndarray, depth: np.ndarray
               ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """What the prefixes of ``depth`` turns of ``rows`` have in this range.

        ``made`` and ``splits`` leave out the row that is the first to have the prefix.
        Also tells at which cut a prefix goes on: 0 is the left one, 1 the right one, -1 none.
        """
        left, right = self.extent(rows, depth)
        later = left + (self.lcp[left] < depth)
        found = {name: sums[right + 1] - sums[left] for name, sums in self.sums.items()}
        found["made"] = self.sums["made"][right + 1] - self.sums["made"][later]
        place = (depth + 1) * (self.n + 1)
        found["splits"] = (np.searchsorted(self.lcp_places, place + right, "right")
                           - np.searchsorted(self.lcp_places, place + later, "left"))
        found["least"] = np.empty(len(rows), dtype=np.int64)
        level = np.frexp(right - left + 1)[1] - 1
        for k in np.unique(level).tolist():
            at = level == k
            found["least"][at] = np.minimum(self.least[k][left[at]],
                                            self.least[k][right[at] + 1 - (1 << k)])
        side = np.where((left == 0) & (depth <= self.open_left), 0,
                        np.where((right == self.n - 1) & (depth <= self.open_right), 1, -1))
        return found, side


def _shared(a: bytes, b: bytes) -> int:
    """Number of first turns that two conversations have in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    low, high = 0, size // TURN
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle)
    return low


def _sparse(values: np.ndarray) -> list[np.ndarray]:
    """Minima of every run of 1, 2, 4 and so on values, by the run's start."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def _edge_counts(table: pa.Table, around: pa.Table) -> pa.Table:
    """This range's share of the prefixes that go on beyond one of its cuts."""
    table = table.sort_by("key")
    before, after = around["before"][0].as_py(), around["after"][0].as_py()
    first, last = table["key"][0].as_py(), table["key"][-1].as_py()
    held = _Range(table, -1 if before is None else _shared(before, first),
                  -1 if after is None else _shared(last, after))
    depth = np.concatenate([np.arange(held.open_left + 1), np.arange(held.open_right + 1)])
    rows = np.repeat([0, held.n - 1], [held.open_left + 1, held.open_right + 1])
    found, side = held.counts(rows, depth)
    # A prefix of all rows goes on at both cuts and counts once, at the left one.
    once = np.flatnonzero(side == (np.arange(len(rows)) > held.open_left))
    columns = found | {
        "side": side, "depth": depth, "part": np.full(len(rows), table["part"][0].as_py()),
        "open_left": np.full(len(rows), held.open_left),
        "open_right": np.full(len(rows), held.open_right)}
    prefix = [hashlib.sha256(held.keys[rows[i]][:depth[i] * TURN]).digest() for i in once]
    return pa.table({"prefix": pa.array(prefix, pa.binary())}
                    | {f.name: pa.array(columns[f.name][once], pa.int64()) for f in _EDGE[1:]})


def _nodes(table: pa.Table, edges: pa.Table) -> pa.Table:
    """The prefixes that the range's conversations are the first to have."""
    crossing = edges.num_rows > 0
    held = _Range(table.sort_by("key"), edges["open_left"][0].as_py() if crossing else -1,
                  edges["open_right"][0].as_py() if crossing else -1)
    places = edges["side"].to_numpy(), edges["depth"].to_numpy()

    def counts(rows: np.ndarray, depth: np.ndarray) -> dict[str, np.ndarray]:
        """What the prefixes have in all ranges."""
        found, side = held.counts(rows, depth)
        cut = side >= 0
        for name in found if crossing else ():
            whole = np.zeros((2, places[1].max() + 1), dtype=np.int64)
            whole[places] = edges[name].to_numpy()
            found[name][cut] = whole[side[cut], depth[cut]]
        return found

    new = held.lengths - held.lcp
    rows = np.repeat(np.arange(held.n), new)
    depth = np.arange(len(rows)) - np.repeat(np.cumsum(new) - new, new) + held.lcp[rows] + 1
    above = np.maximum(depth - 1, 0)
    found, parent = counts(rows, depth), counts(rows, above)["least"]
    length, over = held.lengths[rows], held.spent_to(rows, above)
    saved_bytes = (found["spent"] - found["convs"] * over - found["made"]
                   - (held.spent_to(rows, length) - over))
    ended = table.sort_by("key")["ends"].take(pa.array(rows))
    nothing = pa.scalar(hashlib.sha256().hexdigest())
    return pa.table({
        "conv_id": found["least"], "depth": depth,
        "parent_conv_id": pa.array(parent, mask=depth == 0), "n_convs": found["convs"],
        "n_children": found["splits"] + (length > depth), "n_leaves": found["leaves"],
        "saved_tokens": saved_bytes,
        "ends_sha256": pc.if_else(pa.array(length == depth), ended, nothing)})
