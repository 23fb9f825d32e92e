"""Rebatch a task's Arrow data so that its memory usage is independent of batch and partition sizes."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duskline.llm.arrays import lengths_to_offsets, chunk_by_weight, run_bounds

Batches = Iterable[pa.RecordBatch]

_SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 14 << 20
# Per-row overhead on top of the text size, so that large batches of empty texts are also split.
_ROW_OVERHEAD_BYTES = 64


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return (
        pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def iter_text_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield slices with about 1 MB of ``text`` each, so that their working arrays fit in the CPU cache."""
    for batch in batches:
        for row_range in chunk_by_weight(_estimate_row_bytes(batch), _SLICE_BYTES):
            yield batch[row_range]


def iter_text_blocks(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    """Group text slices into blocks large enough for partial aggregation before a shuffle."""
    block, block_bytes = [], 0
    for text_slice in iter_text_slices(batches):
        block.append(text_slice)
        block_bytes += _estimate_row_bytes(text_slice).sum()
        if block_bytes >= _BLOCK_BYTES:
            yield block
            block, block_bytes = [], 0
    if block:
        yield block


def iter_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for inputs where each row contains an entire block."""
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def rebatch_by_key(
    batches: Batches, key_columns: Sequence[str], size: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``size`` rows, never splitting a group. Input must be sorted by its integer keys."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch]) if pending else batch
        bounds = run_bounds(*(batch[name].to_numpy() for name in key_columns))
        chunks = [
            batch[bounds[groups.start] : bounds[groups.stop]]
            for groups in chunk_by_weight(np.diff(bounds), size)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list column with one row per input array."""
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array([len(array) for array in arrays], np.int64)), values
    )


def span_array(spans: Sequence[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """An Arrow column of ``array<struct<start: int, end: int>>`` from the starts and ends of each row."""
    starts, ends = (
        list_array([pair[index] for pair in spans], np.int32) for index in (0, 1)
    )
    structs = pa.StructArray.from_arrays([starts.values, ends.values], ["start", "end"])
    return pa.ListArray.from_arrays(starts.offsets, structs)


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into row offsets and one NumPy array per struct field."""
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    return offsets, [field.to_numpy() for field in lists.flatten().flatten()]
