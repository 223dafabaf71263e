"""Python work on many small groups of rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups, with the bounds of the groups in each.

    The batches come sorted by the key columns, which hold integers.  What may
    go on in the next batch is kept back, so a table is at most a batch and a
    group long.
    """
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            values = table.column(key).to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = [batch.column(k)[-1] for k in keys]
        if [held[0].column(k)[0] for k in keys] == last:
            continue  # one group so far
        table = pa.Table.from_batches(held).combine_chunks()
        found = bounds(table)
        cut = int(found[-2])
        yield table.slice(0, cut), found[:-1]
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, bounds(table)


def map_groups(df: DataFrame, keys: list[str], apply: Callable, schema: str) -> DataFrame:
    """Applies ``apply(table, bounds)``, which returns record batches, to all groups of the integer columns ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            yield from apply(table, bounds)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
