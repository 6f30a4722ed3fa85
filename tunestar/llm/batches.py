"""Cut Arrow batches of texts into parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def parts_of_bytes(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` have about ``most`` bytes together.

    A single longer text is a slice of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for begin, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(int(begin), int(end - begin))
