"""Rules that follow records one at a time, group by group.

Some results depend on what happened to the record before: which timer is
running, which session is open.  Groups are dealt out over the cluster and
sorted there, and each is followed once from its first record to its last.
Only the rule's own state is held, never the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Result rows sent back to Spark at once.
RESULT_ROWS = 10_000


def replay(df: DataFrame, group: Sequence[str], order: Sequence[str],
           rule: Callable[[Iterator[dict]], Iterator[dict]], schema: StructType) -> DataFrame:
    """What ``rule`` yields for the rows of each group, which it gets in ``order``."""
    arrow = to_arrow_schema(schema)
    of = itemgetter(*group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (made for _, members in groupby(rows, key=of) for made in rule(members))
        while part := list(islice(results, RESULT_ROWS)):
            yield pa.RecordBatch.from_pylist(part, schema=arrow)

    return df.repartition(*group).sortWithinPartitions(*group, *order).mapInArrow(run, schema)
