"""Whole texts in Arrow batches: appended columns, filters and code-point arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters that one vectorised step works on, which bounds its memory.
PIECE_CHARS = 600_000
#: Bytes of text whose results are made before they are sent back to Spark.
SLICE_BYTES = 12_000_000


def append_columns(df: DataFrame, text_col: str, outputs: StructType,
                   function: Callable[[list[str | None]], Sequence],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Append columns that ``function`` computes from a batch of whole texts.

    ``function`` takes the texts of a batch and returns one sequence per field
    of ``outputs``.  ``keep`` names the input columns to carry over (default:
    all).  An input column named like an output is replaced by it.
    """
    made = set(outputs.fieldNames())
    kept = [c for c in (df.columns if keep is None else keep) if c not in made]
    schema = StructType([*df.select(*[_quoted(c) for c in kept]).schema, *outputs])
    arrow = to_arrow_schema(outputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, text_col):
            columns = function(batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 *(pa.array(v, type=f.type) for v, f in zip(columns, arrow))],
                names=[*kept, *arrow.names])

    needed = list(dict.fromkeys([*kept, text_col]))
    return df.select(*[_quoted(c) for c in needed]).mapInArrow(run, schema)


def keep_rows(df: DataFrame, text_col: str,
              function: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """The rows whose text ``function`` marks, with their columns unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, text_col):
            mask = function(batch.column(text_col).to_pylist())
            yield batch.filter(pa.array(mask, type=pa.bool_()))

    return df.mapInArrow(run, df.schema)


def _slices(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(
            zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def pieces(texts: list[str | None], limit: int = PIECE_CHARS) -> Iterator[list[int]]:
    """Split a batch into lists of row numbers of at most ``limit`` characters.

    A text longer than that is a list of its own.  Longest texts come first,
    so that texts of like length are worked on together.
    """
    piece: list[int] = []
    chars = 0
    for row in sorted(range(len(texts)), key=lambda i: (-len(texts[i] or ""), i)):
        size = len(texts[row] or "") + 1
        if piece and chars + size > limit:
            yield piece
            piece, chars = [], 0
        piece.append(row)
        chars += size
    if piece:
        yield piece


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts with a 0 after each, and each text's start.

    The second array has one entry more than there are texts: the total length.
    """
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return points, starts


def mixed(*parts: np.ndarray, bits: int, salt: int = 0) -> np.ndarray:
    """Hash equally long arrays of integers, element by element, to ``bits`` bits."""
    state = np.full(len(parts[0]), salt + 0x9E3779B1 & 0xFFFFFFFF, dtype=np.uint32)
    for part in parts:
        state = (state ^ part.astype(np.uint32, copy=False)) * np.uint32(0x85EBCA6B)
        state ^= state >> np.uint32(15)
    state *= np.uint32(0xC2B2AE35)
    return state >> np.uint32(32 - bits)


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the code points of each span; spans ascend and don't overlap."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    inside = points[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    powers = _powers(int(lengths.max()))
    total = np.add.reduceat(inside * powers[place], first)
    return ((total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            >> np.uint64(32)).astype(np.uint32)


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, 0x9E3779B97F4A7C15, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
