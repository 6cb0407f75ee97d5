"""Small helpers that run inside Python tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa

SLICE_BYTES = 1_000_000


def worker_state(key: str, make: Callable[[], object]) -> object:
    """State built once per Python worker process and kept for its later tasks (a loaded tokenizer).

    Functions reach the workers by value, so their module globals are new in every task; a module of
    our own in ``sys.modules`` lives as long as the process.
    """
    name = "marketfold_worker_state"
    kept = sys.modules.setdefault(name, types.ModuleType(name)).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows whose texts hold about ``size`` bytes, one row at least,
    so that the arrays derived from the texts stay small."""
    lengths = batch.column(column).cast(pa.binary()).to_numpy(zero_copy_only=False) if batch.num_rows == 0 else None
    if lengths is not None:
        return
    import numpy as np
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end
