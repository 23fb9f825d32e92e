"""Compressed integer sequences that support vectorized lookups without decompression.

Both types are views over arrays of 64-bit words, which may be memory-mapped.
"""

from dataclasses import dataclass

import numpy as np

from duskline.llm.arrays import lengths_to_offsets, run_bounds

# For each byte value, the positions of its set bits in ascending order, followed by those of its unset bits.
_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).astype(np.uint8)


def _pack_bit_fields(
    num_bits: int, positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Pack values at ascending bit positions into enough words for ``num_bits`` bits, plus one padding word."""
    words = np.zeros(num_bits // 64 + 2, np.uint64)
    word_idx = positions >> 6
    shift = (positions & 63).astype(np.uint64)
    run_starts = run_bounds(word_idx)[:-1]
    words[word_idx[run_starts]] = np.bitwise_or.reduceat(values << shift, run_starts)
    words[word_idx[run_starts] + 1] |= np.bitwise_or.reduceat(
        values >> 1 >> 63 - shift, run_starts
    )
    return words


@dataclass(frozen=True)
class PackedInts:
    """Fixed-width bit-packed integers with a two-word header: the bit width and the frame-of-reference base."""

    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "PackedInts":
        """Pack values using the minimum bit width for their range."""
        base = int(values.min(initial=0))
        return cls.low_bits(
            values - base, (int(values.max(initial=0)) - base).bit_length(), base
        )

    @classmethod
    def low_bits(cls, values: np.ndarray, width: int, base: int = 0) -> "PackedInts":
        """Pack the low ``width`` bits of each value. ``base`` is added on read."""
        fields = values.astype(np.uint64) & (1 << width) - 1
        packed = _pack_bit_fields(
            len(values) * width, np.arange(len(values)) * width, fields
        )
        return cls(np.concatenate([np.array([width, base]).view(np.uint64), packed]))

    @property
    def width(self) -> int:
        """The number of bits per integer."""
        return int(self.words[0])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        positions = indices * self.width + 128
        word_idx = positions >> 6
        shift = (positions & 63).view(np.uint64)
        bits = (
            self.words[word_idx] >> shift | self.words[word_idx + 1] << 1 << 63 - shift
        )
        return ((bits & (1 << self.width) - 1) + self.words[1]).view(np.int64)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of *n* integers up to *u*, encoded in about 2 + log2(*u* / *n*) bits each.

    Low bits are bit-packed. The high part *h* of element *i* sets bit *h* + *i* of ``upper``. Cumulative counts of
    the ones and zeros before each word support select queries for the *k*-th one or zero.
    """

    lower: PackedInts
    upper: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode non-decreasing, non-negative integers."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bit_positions = (values >> width) + np.arange(count)
        upper = _pack_bit_fields(
            (max_value >> width) + count, bit_positions, np.ones(count, np.uint64)
        )
        return cls.view(PackedInts.low_bits(values, width).words, upper)

    @classmethod
    def view(cls, lower: np.ndarray, upper: np.ndarray) -> "EliasFano":
        """Reconstruct a sequence from its ``arrays`` without copying them."""
        ones_before = lengths_to_offsets(np.bitwise_count(upper))
        return cls(
            PackedInts(lower),
            upper,
            ones_before,
            64 * np.arange(len(ones_before)) - ones_before,
        )

    @property
    def arrays(self) -> list[np.ndarray]:
        """The backing arrays needed to serialize the sequence."""
        return [self.lower.words, self.upper]

    def __len__(self) -> int:
        return int(self.ones_before[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices << self.lower.width
            | self.lower[indices]
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self.lower.width, self.zeros_before[-1] - 1)
        low = targets & (1 << self.lower.width) - 1
        # Elements with the same high part lie between two consecutive zeros, sorted by their low bits.
        first = np.where(
            high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0
        )
        end = self._select(high, ones=False) - high
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(first < end)
        while len(active):
            start = first[active]
            stop = end[active]
            target_low = low[active]
            mid = start + stop >> 1
            mid_low = self.lower[mid]
            is_match[active[mid_low == target_low]] = True
            start = np.where(mid_low < target_low, mid + 1, start)
            stop = np.where(mid_low < target_low, stop, mid)
            first[active], end[active] = start, stop
            active = active[start < stop]
        return first, is_match

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the set bit (unset bit if ``ones`` is false) with each zero-based rank."""
        prefix_counts = self.ones_before if ones else self.zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self.upper[word_idx] if ones else ~self.upper[word_idx]
        remaining = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_dtype, half_width in ((np.uint32, 32), (np.uint16, 16), (np.uint8, 8)):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            remaining -= lower_popcount * in_upper_half
            bit_offset += half_width * in_upper_half
            bits = (bits >> half_width * in_upper_half).astype(half_dtype)
        return 64 * word_idx + bit_offset + _BIT_POSITIONS[bits, remaining]
