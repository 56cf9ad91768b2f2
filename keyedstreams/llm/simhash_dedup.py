"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most d bits have at least 8 - d of their eight
bytes in common, each at its own position.  An inverted index over positional bytes brings
such pairs together; for each pair of a list the positional bytes they share are tallied,
pairs with enough of them are kept, and their bits are compared.

Lists of single bytes would hold a 256th of all fingerprints each.  So a list is that of
several bytes at once, chosen so that a pair with enough shared bytes meets in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from keyedstreams.llm.batches import append_columns
from keyedstreams.llm.components import connected_components, forest, saved

#: Rows of one index list compared in one task; longer lists are dealt out in blocks.
BLOCK = 4096
#: Byte positions in groups.  Of any four positions, three are in one group, or two in one
#: group and one in the next, so 20 lists are enough for pairs that share four bytes.
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))


def list_positions(least: int) -> list[tuple[int, ...]]:
    """Positions of each kind of list; any ``least`` shared positions include those of one."""
    if least != 4:
        return list(combinations(range(8), least))
    following = zip(GROUPS, GROUPS[1:] + GROUPS[:1])
    return [g for g in GROUPS if len(g) == 3] + [
        (*two, one) for group, after in following for two in combinations(group, 2) for one in after]


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    Words end at ASCII white space and A-Z are lower-cased.  A bit is 1 if it is
    set in over half of the shingles' XXH64 hashes (seed 42).  Fewer words than a
    shingle are hashed whole; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(data)][shingle - 1:] or [len(data)]
    hashes = np.array([xxh64_intdigest(data[s:e], 42) for s, e in zip(starts, ends)],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row.

    Ids are integers.  ``fingerprint`` is 16 hexadecimal digits.  Rows link if their fingerprints
    differ in at most ``max_bits`` (0 to 7) bits, and ``component_id`` is the
    smallest id that links lead to, the row's own included.  A null text counts
    as empty; texts without words link with each other.  Other columns are ignored.
    """
    outputs = StructType([StructField("bits", LongType())])
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = saved(append_columns(named, "text", outputs,
                                lambda texts: [[fingerprint(t, shingle) for t in texts]], ["id"]))
    prints = saved(rows.groupBy("bits").agg(F.min("id").alias("least")))
    parts = connected_components(_links(prints.where("least is not null"), max_bits))
    named_prints = prints.join(parts, prints.least == parts.node, "left").select(
        "bits", F.coalesce("component", "least").alias("component_id"))
    return rows.join(named_prints, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The row with the smallest id of each group of near duplicates, columns unchanged.

    Of rows with that same id one stays, also where their texts differ.  A row without an
    id can't be told from others and goes.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(id_col)
    return docs.join(kept.distinct(), id_col, "left_semi").select(docs.columns).dropDuplicates(
        [id_col])


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between smallest ids, with the components of all fingerprints within ``max_bits`` bits."""
    lists = F.array(*[_entry(k, places) for k, places in enumerate(list_positions(8 - max_bits))])
    entries = prints.select("bits", "least", F.explode(lists).alias("list"))
    found = saved(_compare(entries.repartition("list"), ["list"], max_bits, BLOCK))
    links = found.where("list is null").select("a", "b")
    # What is left are lists longer than a block: every two of their blocks meet.
    long = found.where("list is not null").select(
        "list", F.col("a").alias("bits"), F.col("b").alias("least"))
    sizes = long.groupBy("list").agg(F.ceil(F.count("*") / (BLOCK // 4)).cast("int").alias("n"))
    dealt = (long.join(sizes, "list")
             .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("n")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .select("list", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "bits", "least"))
    met = _compare(dealt.repartition("list", "i", "j"), ["list", "i", "j"], max_bits, None)
    return links.union(met.select("a", "b"))


def _entry(number: int, places: tuple[int, ...]):
    """The index list of a fingerprint for the bytes at ``places``."""
    mask = sum(0xFF << 8 * p for p in places)
    mask -= (mask >> 63) << 64
    return F.xxhash64(F.col("bits").bitwiseAND(F.lit(mask)), F.lit(number))


def _compare(rows: DataFrame, keys: list[str], max_bits: int, limit: int | None) -> DataFrame:
    """Links within each key's rows; rows of keys with over ``limit`` rows come back as they are."""
    schema = StructType([StructField(c, LongType()) for c in ("list", "a", "b")])
    names = pa.schema([(c, pa.int64()) for c in ("list", "a", "b")])

    def batch(lists, a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, type=pa.int64()) for x in (lists, a, b)],
                                          schema=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(keys) + 2
        held = np.zeros((0, width), dtype=np.int64)
        passed = None
        for part in batches:
            if not part.num_rows:
                continue
            held = np.concatenate([held, np.stack(
                [part.column(i).to_numpy().astype(np.int64) for i in range(width)], axis=1)])
            if passed is not None:
                same = (held[:, :-2] == passed).all(axis=1)
                if same.any():
                    yield batch(held[same, 0], held[same, -2], held[same, -1])
                    held = held[~same]
                if not len(held):
                    continue
                passed = None
            last = (held[:, :-2] == held[-1, :-2]).all(axis=1)
            yield batch(*_within(held[~last], max_bits))
            held = held[last]
            if limit is not None and len(held) > limit:
                passed = held[-1, :-2].copy()
                yield batch(held[:, 0], held[:, -2], held[:, -1])
                held = held[:0]
        yield batch(*_within(held, max_bits))

    return rows.select(*keys, "bits", "least").sortWithinPartitions(*keys).mapInArrow(run, schema)


def _within(rows: np.ndarray, max_bits: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Links between rows of equal keys: each row with the next one, the one after it, and so on."""
    if not len(rows):
        return [], rows[:, -1], rows[:, -1]
    bits = np.ascontiguousarray(rows[:, -2]).view(np.uint64)
    group = np.cumsum((np.diff(rows[:, :-2], axis=0, prepend=rows[:1, :-2] - 1) != 0).any(axis=1))
    left, right = [], []
    at, apart = np.arange(len(rows)), 1
    while len(at):
        at = at[at + apart < len(rows)]
        at = at[group[at] == group[at + apart]]
        differing = bits[at] ^ bits[at + apart]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        enough = shared >= 8 - max_bits
        near = at[enough][np.bitwise_count(differing[enough]) <= max_bits]
        left.append(near)
        right.append(near + apart)
        apart += 1
    a, b = forest(rows[np.concatenate(left), -1], rows[np.concatenate(right), -1])
    return [None] * len(a), a, b
