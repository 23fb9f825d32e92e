"""Vectorized word tokenization of UTF-8 texts that avoids creating a Python object per word."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from duskline.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    mix64,
    sliding_uint64_view,
    concat_ranges,
)

# Alphabets are lookup tables that map a byte to 1 if it can be part of a word. Non-ASCII bytes always map to 1.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges into ``data``, where text *i* starts at ``origins[i]``.

    Text *i* contains the words with indices from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: Sequence[bytes], alphabet: bytes = NON_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize texts into runs of bytes from ``alphabet``. ``lower`` lowercases ASCII letters only."""
        data = b" ".join([b"", *texts, b" " * 8])
        data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        text_offsets = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def beginnings(self, size: int) -> np.ndarray:
        """Return each word's prefix of up to ``size`` bytes (at most 8), packed into a uint64."""
        return (
            sliding_uint64_view(self.data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends - self.starts, size)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.beginnings(8)) + lengths.astype(np.uint64) * HASH_MULTIPLIER
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                sliding_uint64_view(self.data)[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words joined by single spaces, with a leading and trailing space, and each space's offset."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.starts - 1] = ord(" ")
        boundaries = np.concatenate(
            ([0], np.column_stack((self.starts - 1, self.ends)).ravel(), [len(buffer)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries)
        )
        return buffer[keep_mask].tobytes() + b" ", lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack((self.starts, self.ends)).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))
