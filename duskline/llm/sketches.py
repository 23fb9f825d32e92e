"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", WWW 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from duskline.llm.arrays import (
    lengths_to_offsets,
    mix64,
    pair_hashes,
    run_bounds,
    window_hashes,
)
from duskline.llm.batches import Batches, list_array, iter_text_slices
from duskline.llm.words import Words

_SKETCH_SCHEMA = "doc_id long, variant int, n_shingles long, digest binary, bands array<long>, signature array<long>"
# Margin in standard errors. A pair at the threshold is underestimated by this much about once in a million times.
_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching operations for near-duplicate detection.

    Two texts are near duplicates if their sets of shingles (n-grams of ``shingle_words`` words) have a Jaccard
    similarity of at least ``percent`` / 100. Candidate pairs match on an LSH band of ``band_size`` of the
    ``permutations`` MinHash values. With the defaults, the false negative rate for a pair exactly at the threshold is
    about four in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 384
    band_size: int = 7
    bits: int = 4

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of each minimum, and fill whole 64-bit words with them"
            )

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text below the shingle size forms one shingle."""
        words = Words.split(texts, lower=True)
        word_hashes = words.hashes()
        shingles = window_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start < self.shingle_words:
                sets.append(
                    mix64(
                        window_hashes(word_hashes[start:end], end - start)
                        + np.uint64(end - start)
                    )
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[run_bounds(sorted_shingles)[:-1]])
        return sets

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash value under each 32-bit permutation. Empty sets yield zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = mix64(np.arange(1, self.permutations + 1)).astype(np.uint32) | 1
        min_hashes = np.zeros((len(sets), self.permutations), np.uint32)
        min_hashes[sizes > 0] = np.column_stack(
            [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
        )
        return min_hashes

    def bands(self, min_hashes: np.ndarray) -> np.ndarray:
        """Hash each row of MinHash values into one LSH key per band, using a different seed for each band."""
        num_bands = self.permutations // self.band_size
        keys = mix64(np.arange(num_bands))
        for offset in range(self.band_size):
            keys = pair_hashes(
                keys,
                min_hashes[
                    :, offset : num_bands * self.band_size : self.band_size
                ].astype(np.uint64),
            )
        return keys

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's MinHash values into 64-bit words.

        Values are rehashed first so that the low bits of distinct values collide only by chance.
        """
        fields = (mix64(min_hashes) & (1 << self.bits) - 1).reshape(
            len(min_hashes), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate each signature pair's Jaccard similarity as the fraction of matching fields, corrected for chance."""
        diff_bits, shift = left ^ right, 1
        while shift < self.bits:
            diff_bits |= diff_bits >> shift
            shift *= 2
        diff_bits &= (2**64 - 1) // (2**self.bits - 1)
        match_rate = 1 - np.bitwise_count(diff_bits).sum(axis=-1) / self.permutations
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        threshold = self.percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - _TOLERANCE * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Compute the shingle count, 128-bit shingle set ``digest``, ``bands`` and ``signature`` of each keyed text."""

        def compute_sketches(batches: Batches) -> Batches:
            for batch in iter_text_slices(batches):
                sets = self.shingle_sets(batch["text"].to_pylist())
                min_hashes = self.minima(sets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "variant": batch["variant"],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles.tobytes())
                            for shingles in sets
                        ],
                        "bands": list_array(self.bands(min_hashes), np.int64),
                        "signature": list_array(self.signatures(min_hashes), np.int64),
                    }
                )

        return texts.mapInArrow(compute_sketches, _SKETCH_SCHEMA)
