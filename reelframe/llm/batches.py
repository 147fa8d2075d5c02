"""Rebatch Arrow data for NumPy: texts into size-bounded chunks, sorted rows into whole groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
GROUPED_BATCH_ROWS = 50_000

ChunkFunction = Callable[..., pa.Array]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that each cost at most ``budget`` or hold one item."""
    cumulative_costs = np.cumsum(costs, dtype=np.int64)
    start = 0
    while start < len(costs):
        cost_limit = cumulative_costs[start] - costs[start] + budget
        stop = max(
            start + 1, int(np.searchsorted(cumulative_costs, cost_limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def release_unused_memory() -> None:
    """Release unused pool memory, since long-lived Python workers would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_chunks(
    columns: Sequence[Column],
    result_type: str,
    make_chunk_fn: Callable[[], ChunkFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per row, in chunks of about ``chunk_bytes`` of the first column.

    ``make_chunk_fn`` runs once per task and returns the function to apply to each chunk's columns.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for batch in batches:
            for chunk in slice_by_budget(
                pc.binary_length(batch.field(0)).to_numpy(), chunk_bytes
            ):
                yield chunk_fn(*batch[chunk].flatten())
            release_unused_memory()

    # Mark the UDF nondeterministic so the optimizer cannot inline it into a downstream filter and
    # evaluate it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        F.struct(*columns)
    )


def map_text_chunks(
    text: Column, result_type: str, make_chunk_fn: Callable[[], ChunkFunction]
) -> Column:
    """Apply ``map_chunks`` to whole texts, treating null as an empty string."""
    return map_chunks(
        [F.make_valid_utf8(F.coalesce(text, F.lit("")))], result_type, make_chunk_fn
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into the fields of a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any key differs from the previous row."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch so that no group of consecutive rows is split, yielding ``(batch, group_starts)``."""
    buffer = []
    buffered_rows = 0
    flush_threshold = GROUPED_BATCH_ROWS
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= flush_threshold:
            merged = pa.concat_batches(buffer)
            group_starts = find_group_starts(merged)
            if len(group_starts) > 1:
                yield merged.slice(0, group_starts[-1]), group_starts[:-1]
            buffer = [merged.slice(group_starts[-1])]
            buffered_rows = len(buffer[0])
            flush_threshold = max(GROUPED_BATCH_ROWS, 2 * buffered_rows)
    if buffered_rows:
        merged = pa.concat_batches(buffer)
        yield merged, find_group_starts(merged)
