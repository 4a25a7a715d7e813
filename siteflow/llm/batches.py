"""Arrow batches cut to a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer text is alone.
CHUNK = 1 << 23


def sliced(batches: Iterator[pa.RecordBatch], text_column: int, chunk: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about `chunk` bytes of text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // chunk)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
