"""Count tables of fixed size, filled by all tasks and summed up across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells of a table that travel together.
CHUNK = 1 << 12


def table_chunks(counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Numbers and contents of those chunks of one task's counts that aren't all zero."""
    parts = counts.astype(np.uint32).reshape(-1, CHUNK)
    used = np.flatnonzero(parts.any(1))
    return pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())


def summed_table(chunks: DataFrame, cells: int) -> np.ndarray:
    """Sum of all tasks' chunks (columns ``chunk``, ``counts``); the result has ``cells`` numbers whatever the input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(part.as_buffer(), np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["chunk", "counts"])

    table = np.zeros((cells // CHUNK, CHUNK), np.uint64)
    for row in chunks.repartition("chunk").mapInArrow(run, "chunk int, counts binary").toLocalIterator():
        table[row["chunk"]] = np.frombuffer(row["counts"], np.uint64)
    return table.ravel()
