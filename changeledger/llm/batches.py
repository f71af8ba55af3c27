"""Helpers for bounding Arrow batch sizes and converting between Arrow and NumPy within tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MAX_BATCH_TEXT_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch byte limit, unless one is already configured.

    The default batch is 10,000 documents, and each task holds several copies in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * MAX_BATCH_TEXT_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_bytes(
    values: pa.Array, max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into slices of at most `max_bytes` bytes.

    A value that exceeds the limit gets its own slice.
    """
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int = MAX_BATCH_TEXT_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch to `max_bytes` bytes of `column`, independently of Spark's batch boundaries."""
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        *full_batches, remainder = (
            rows[part] for part in slice_by_bytes(rows[column], max_bytes)
        )
        yield from full_batches
    if remainder is not None:
        yield remainder


def groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows sorted by the integer `keys` so that no group spans multiple batches.

    Yields each batch with the slices of its groups. The caller must bound the group size. For many
    small groups this is far cheaper than a grouped map.
    """
    pending_group = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        starts = find_run_starts(*(rows[key].to_numpy() for key in keys)).tolist()
        if len(starts) > 1:
            yield rows[: starts[-1]], list(map(slice, starts, starts[1:]))
        pending_group = rows[starts[-1] :]
    if pending_group is not None:
        yield pending_group, [slice(0, len(pending_group))]


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize each run of `values` as one Arrow binary value."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of `matrix` as one Arrow binary value."""
    return to_binary(matrix, np.full(len(matrix), matrix.shape[1]))


def from_binary(values: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode non-null string or binary values into a flat array and the item count per value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, np.diff(offsets) // items.itemsize
