"""Handing sorted rows to a task's Python code in tables that never cut a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Payload of a table, besides the rest of its last group.
GROUP_BYTES = 4 << 20


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, payload: str) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``key`` (an integer, not null) into tables of a few MB of the binary ``payload``."""
    held, size = [], 0
    for batch in batches:
        while len(batch):
            if size > GROUP_BYTES:
                others = batch.column(key).to_numpy() != held[-1].column(key)[-1].as_py()
                same = int(np.argmax(others)) if others.any() else len(batch)
                if same:
                    held.append(batch.slice(0, same))
                if same == len(batch):
                    break
                yield pa.Table.from_batches(held)
                held, size, batch = [], 0, batch.slice(same)
                continue
            ends = np.cumsum(pa.compute.binary_length(batch.column(payload)).to_numpy())
            take = min(int(np.searchsorted(ends, GROUP_BYTES - size, "right")) + 1, len(ends))
            held.append(batch.slice(0, take))
            size += int(ends[take - 1])
            batch = batch.slice(take)
    if held:
        yield pa.Table.from_batches(held)
