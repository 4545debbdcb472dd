"""Groups of rows in sorted partitions, several to a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows of a partition sorted by ``keys``, in tables that never cut a group.

    Yields each table with the first row of its groups and the number of rows
    at the end.  One call for many small groups is far cheaper than one each.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
            waiting = table.slice(starts[-1]).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting)
        yield table, np.append(_starts(table, keys), len(table))


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.ones(len(table), bool)
    changed[1:] = False
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)
