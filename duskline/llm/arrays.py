"""NumPy helpers shared by the tasks of several operators: hashing, runs and ranges."""

from collections.abc import Iterator

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, which is a bijection."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * HASH_MULTIPLIER + second)


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items by repeated doubling from hashes of ``covered`` items each."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = pair_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64. Requires at least seven bytes."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers. Sorting wide digits with the position packed into the low bits is much faster."""
    position_bits = len(keys).bit_length()
    digit_bits = 63 - position_bits
    order = np.arange(len(keys))
    for shift in range(0, int(keys.max(initial=0)).bit_length(), digit_bits):
        digits = keys[order] >> shift & (1 << digit_bits) - 1
        order = order[
            np.sort(digits << position_bits | np.arange(len(keys)))
            & (1 << position_bits) - 1
        ]
    return order


def first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    order = np.argsort(values)
    bounds = run_bounds(values[order])
    first_indices = np.empty(len(values), np.int64)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, bounds[:-1]), np.diff(bounds)
    )
    return first_indices


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def chunk_by_weight(weights: np.ndarray, capacity: int) -> Iterator[slice]:
    """Split into consecutive slices, each exceeding ``capacity`` by at most the weight of its last item."""
    bounds = run_bounds(lengths_to_offsets(weights)[:-1] // capacity).tolist()
    return map(slice, bounds, bounds[1:])
