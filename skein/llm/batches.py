"""Read sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in the ``keys``."""
    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys]
        changed = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
        begins = np.flatnonzero(changed)
        for begin, end in zip([0, *begins], [*begins, batch.num_rows], strict=True):
            if begin == end:
                continue
            key = tuple(column[begin] for column in columns)
            if open_rows and key != last:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            open_rows.append(batch.slice(begin, end - begin))
            last = key
    if open_rows:
        yield pa.Table.from_batches(open_rows)
