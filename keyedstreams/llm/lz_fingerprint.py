"""Document fingerprints from the phrases of a Lempel-Ziv parse.

Texts that compress well together share dictionary phrases.  Each text is parsed
into the phrases that an LZ78 dictionary would hold, and the minimum hashes of the
phrase set form a fingerprint; the share of equal minima estimates how much two
phrase sets overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from xxhash import xxh64_intdigest

from keyedstreams.llm.components import saved

#: Minimum hashes in a fingerprint.
MINIMA = 64
_RNG = np.random.default_rng(64)
_FACTORS = _RNG.integers(1 << 62, size=(MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(1 << 62, size=(MINIMA, 1), dtype=np.uint64)


def parse(text: str, start: int = 0, known: list[str] | None = None) -> tuple[list[str], list[int]]:
    """Phrases from ``start`` on that are not in ``known``, and where each ends.

    A phrase is the shortest string at its place that came before nowhere as a phrase.
    """
    seen = set(known or ())
    phrases, ends = [], []
    add = seen.add
    for end in range(start + 1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in seen:
            add(phrase)
            phrases.append(phrase)
            ends.append(end)
            start = end
    return phrases, ends


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the hashes under each of the fixed permutations."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, dtype=np.uint64)
    for part in np.split(hashes, range(4096, len(hashes), 4096)):
        if len(part):
            np.minimum(least, (part * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def _hashes(phrases: list[str]) -> np.ndarray:
    return np.array([xxh64_intdigest(p.encode("utf-8", "surrogatepass")) for p in phrases],
                    dtype=np.uint64)


def _written(least: np.ndarray) -> str:
    """The upper 32 bits of each minimum in hexadecimal."""
    return (least >> np.uint64(32)).astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of equal minima of two fingerprints, from 0 to 1."""
    x, y = (np.frombuffer(bytes.fromhex(f), dtype=">u4") for f in (a, b))
    return float((x == y).mean())


def fingerprint(text: str | None) -> str:
    """The fingerprint of a text; a null text counts as empty."""
    return _written(minima(_hashes(parse(text or "")[0])))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Fingerprints of each text, of a version with an edited end, and their likeness.

    The edited text has its last quarter (rounded down) replaced by as much of the
    beginning of the next text by ascending id, or all of that if it is shorter; the
    first text follows the last.  Returns ``id_col``, ``text``, ``edited``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    A null text counts as empty, and texts without phrases are alike.  Rows with
    the same id follow each other by text; rows without an id are left out.

    Rows are dealt into ranges of ids, each with a copy of the row after its end.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
                       ).where("id is not null")
    ids, spark = rows.select("id"), docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # More ranges than tasks, so that tasks get about as many rows each.
    steps = [i / (3 * tasks) for i in range(1, 3 * tasks)]
    bounds = sorted(set(ids.approxQuantile("id", steps, 0.1 / tasks)))
    split = F.lit(0) if not bounds else F.expr(
        f"aggregate(array({','.join(f'{b!r}D' for b in bounds)}), 0, (n, b) -> n + int(id >= b))")
    ranged = ids.withColumn("range", split)
    first = saved(ranged.groupBy("range").agg(F.min("id").alias("least")))
    starts = sorted(tuple(r) for r in first.collect())
    follows = [(least, starts[k - 1][0], k == 0) for k, (_, least) in enumerate(starts)]
    heads = spark.createDataFrame(follows, "least long, before int, last boolean")
    texts = rows.withColumn("range", split)
    # Of rows with the smallest id of a range, the first one by text follows.
    extra = (texts.join(F.broadcast(heads), texts.id == heads.least)
             .groupBy("id", "before", "last").agg(F.min("text").alias("text"))
             .select("id", "text", F.col("before").alias("range"), F.lit(1).alias("halo")))
    dealt = (texts.select("id", "text", "range", F.lit(0).alias("halo")).union(extra)
             .repartition(tasks, "range")
             .sortWithinPartitions("range", "halo", "id", "text"))
    id_type = rows.schema["id"].dataType
    outputs = StructType(
        [StructField("id", id_type)]
        + [StructField(c, StringType()) for c in ("text", "edited", "fingerprint",
                                                  "edited_fingerprint")]
        + [StructField(c, DoubleType()) for c in ("near_edited", "near_next")])
    arrow = to_arrow_schema(outputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            made = []
            for row_id, text, halo in zip(*(batch.column(c).to_pylist()
                                            for c in ("id", "text", "halo"))):
                phrases, ends = parse(text)
                hashes = _hashes(phrases)
                own = _written(minima(hashes))
                if held is not None:
                    made.append(_edit(*held, text, own))
                held = None if halo else (row_id, text, phrases, ends, hashes, own)
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, m)) for m in made],
                                             schema=arrow)

    return dealt.mapInArrow(run, outputs).withColumnRenamed("id", id_col)


def _edit(row_id, text, phrases, ends, hashes, own, following, following_print) -> tuple:
    """One result row; the parse is taken up at the last phrase before the edit."""
    kept = len(text) - len(text) // 4
    edited = text[:kept] + following[:len(text) // 4]
    same = int(np.searchsorted(ends, kept, side="right"))
    rest, _ = parse(edited, ends[same - 1] if same else 0, phrases[:same])
    changed = _written(minima(np.concatenate([hashes[:same], _hashes(rest)])))
    return (row_id, text, edited, own, changed, likeness(own, changed),
            likeness(own, following_print))
