"""An incremental index of sampled suffix arrays for finding candidate positions of long matches.

Every window of ``window`` bytes has an *anchor* (its minimizer), the position whose following bytes have the lowest
hash, so identical windows have anchors at the same offset (Grabowski and Raniszewski, "Sampled suffix array with
minimizers"). Only suffixes starting at anchors are indexed, sorted by prefix. There are no false negatives: the suffix
at a repeated window's anchor always shares its prefix with another one.

The index grows by the logarithmic method (Bentley and Saxe). Each batch gets its own suffix array, which is
merge-scanned against the existing levels. Levels with equal batch counts are then merged, like carries in a binary
counter, so *n* batches occupy log2(*n*) levels and each suffix is rewritten log2(*n*) times.
"""

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.folders import OwnedFolder
from duskline.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, sliding_uint64_view
from duskline.llm.batches import Batches, iter_text_slices
from duskline.operators.joins import join_lookup
from duskline.scratch import (
    materialize,
    materialized,
    create_scratch_folder,
    materialize_to_parquet,
)

_SUFFIX_SCHEMA = "prefix binary, doc_id long, variant int, offset int"
_WINDOW_BATCH_SIZE = 1 << 16
# Anchors per window length at which a region counts as dense. Typical text has two or three.
_CROWD = 8


@dataclass(frozen=True)
class Anchors:
    """Anchor positions for a batch of texts concatenated in ``data``, where text *i* starts at ``origins[i]``.

    Anchor *j* belongs to text ``text[j]`` and is shared by ``windows[j]`` windows starting at ``first_window[j]``.
    """

    data: bytes
    origins: np.ndarray
    text: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray


@dataclass(frozen=True)
class SuffixSampling:
    """Minimizer-based suffix sampling for matches of ``window`` bytes, with a ``depth``-byte prefix as the sort key."""

    window: int = 200
    depth: int = 32

    def __post_init__(self):
        if not 8 <= self.depth <= self.window:
            raise ValueError(
                "The depth must be at least 8 bytes and at most the window"
            )

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.window - self.depth + 1

    def anchors(self, texts: list[bytes]) -> Anchors:
        """Compute the anchors of all windows that fit entirely within a single text."""
        data = b"".join([*texts, bytes(self.window)])
        lengths = np.array([len(text) for text in texts], np.int64)
        windows_per_text = np.maximum(lengths - self.window + 1, 0)
        window_mask = np.repeat(
            np.tile([True, False], len(texts)),
            np.column_stack((windows_per_text, lengths - windows_per_text)).ravel(),
        )

        starts = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int64)]
        prev_minimizer = -1
        for start in range(0, len(window_mask), _WINDOW_BATCH_SIZE):
            batch_mask = window_mask[start : start + _WINDOW_BATCH_SIZE]
            minimizers = np.where(
                batch_mask,
                start
                + self._lowest(sliding_uint64_view(data)[start:], len(batch_mask)),
                -1,
            )
            change_indices = np.flatnonzero(
                np.diff(minimizers, prepend=prev_minimizer) != 0
            )
            starts.append(start + change_indices)
            positions.append(minimizers[change_indices])
            prev_minimizer = minimizers[-1]
        starts = np.concatenate(starts)
        positions = np.concatenate(positions)
        window_counts = np.diff(starts, append=len(window_mask))
        is_valid = positions >= 0
        text_offsets = lengths_to_offsets(lengths)
        text_indices = np.searchsorted(text_offsets, starts[is_valid], "right") - 1
        return Anchors(
            data,
            text_offsets,
            text_indices,
            positions[is_valid],
            starts[is_valid],
            window_counts[is_valid],
        )

    def needed(self, anchors: Anchors) -> np.ndarray:
        """Return a mask of the anchors to index, pruning redundant ones in dense regions.

        Periodic text, such as a row of dashes, has an anchor every few bytes. A phrase already seen twice in the same
        text adds no new match, and if it lies between two such phrases nearby, it covers no additional bytes either.
        """
        block_ids = anchors.first_window // self.window
        dense_indices = np.flatnonzero(np.bincount(block_ids)[block_ids] >= _CROWD)
        starts = anchors.first_window
        ends = anchors.first_window + anchors.windows + self.window - 1
        phrase_counts = Counter()
        is_redundant = np.zeros(len(block_ids), bool)
        keep_mask = np.ones(len(block_ids), bool)
        for anchor_index, text_index, start, end in zip(
            dense_indices,
            anchors.text[dense_indices],
            starts[dense_indices],
            ends[dense_indices],
        ):
            phrase_key = text_index, anchors.data[start:end]
            phrase_counts[phrase_key] += 1
            is_redundant[anchor_index] = phrase_counts[phrase_key] > 2
        keep_mask[1:-1] = ~(
            is_redundant[:-2]
            & is_redundant[1:-1]
            & is_redundant[2:]
            & (block_ids[:-2] == block_ids[2:])
        )
        return keep_mask

    def prefixes(self, data: bytes, positions: np.ndarray) -> pa.Array:
        """Return the first ``depth`` bytes of the suffix at each position."""
        prefix_bytes = sliding_window_view(np.frombuffer(data, np.uint8), self.depth)[
            positions
        ]
        fixed_size_array = pa.Array.from_buffers(
            pa.binary(self.depth),
            len(positions),
            [None, pa.py_buffer(prefix_bytes.tobytes())],
        )
        return fixed_size_array.cast(pa.binary())

    def _lowest(self, ngrams: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the leftmost position with the lowest hash in each of the first ``num_windows`` windows."""
        keys = ngrams[: num_windows + self.choices - 1] * HASH_MULTIPLIER
        keys.view(np.uint32)[::2] = np.arange(len(keys), dtype=np.uint32)
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        return keys.view(np.uint32)[::2].astype(np.int64)


@dataclass(frozen=True)
class Level:
    """The suffix array for one or more batches, stored as a table sorted by ``prefix`` within and across files."""

    batches: int
    suffixes: DataFrame
    folder: OwnedFolder


class SuffixIndex:
    """An incremental suffix index, with levels ordered largest first.

    Levels are stored in the shared checkpoint directory until ``close`` is called or the application exits.
    """

    def __init__(
        self, spark: SparkSession, sampling: SuffixSampling = SuffixSampling()
    ):
        self.spark, self.sampling = spark, sampling
        self.levels: list[Level] = []

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch of keyed texts and return each repeated ``prefix`` in it with its cumulative ``occurrences``."""
        with materialized(_sample_suffixes(texts, self.sampling)) as suffixes:
            new_level = self._sorted_level(suffixes, 1)
        repeated_prefixes = materialize(self._merge_scan(new_level))

        levels_to_merge = [new_level]
        while self.levels and self.levels[-1].batches == sum(
            level.batches for level in levels_to_merge
        ):
            levels_to_merge.append(self.levels.pop())
        if len(levels_to_merge) > 1:
            new_level = self._sorted_level(
                _union_levels(levels_to_merge),
                sum(level.batches for level in levels_to_merge),
            )
            for level in levels_to_merge:
                level.folder.remove()
        self.levels.append(new_level)
        return repeated_prefixes

    def locate(self, prefixes: DataFrame) -> DataFrame:
        """Join the indexed suffixes to the distinct ``prefixes``, keeping any extra columns from ``prefixes``."""
        return join_lookup(_union_levels(self.levels), prefixes, ["prefix"])

    def close(self) -> None:
        """Remove all levels."""
        while self.levels:
            self.levels.pop().folder.remove()

    def _merge_scan(self, new_level: Level) -> DataFrame:
        counts = new_level.suffixes.groupBy("prefix").agg(
            F.count("*").alias("occurrences")
        )
        if not self.levels:
            return counts.filter("occurrences > 1")
        # Equal prefixes are adjacent within a level, so partial aggregation collapses even hot keys during the scan.
        existing_counts = (
            _union_levels(self.levels)
            .groupBy("prefix")
            .agg(F.count("*").alias("earlier"))
        )
        joined_counts = counts.join(existing_counts.hint("merge"), "prefix", "left")
        total = F.col("occurrences") + F.coalesce("earlier", F.lit(0))
        return joined_counts.select("prefix", total.alias("occurrences")).filter(
            "occurrences > 1"
        )

    def _sorted_level(self, suffixes: DataFrame, num_batches: int) -> Level:
        folder = create_scratch_folder(self.spark)
        return Level(
            num_batches,
            materialize_to_parquet(
                suffixes.orderBy(*suffixes.columns), folder.child("suffixes")
            ),
            folder,
        )


def _union_levels(levels: list[Level]) -> DataFrame:
    return reduce(DataFrame.union, (level.suffixes for level in levels))


def _sample_suffixes(texts: DataFrame, sampling: SuffixSampling) -> DataFrame:
    def extract_suffixes(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            anchors = sampling.anchors(batch["text"].to_pylist())
            keep_mask = sampling.needed(anchors)
            text_indices = anchors.text[keep_mask]
            positions = anchors.position[keep_mask]
            yield pa.record_batch(
                {
                    "prefix": sampling.prefixes(anchors.data, positions),
                    "doc_id": batch["doc_id"].take(text_indices),
                    "variant": batch["variant"].take(text_indices),
                    "offset": (positions - anchors.origins[text_indices]).astype(
                        np.int32
                    ),
                }
            )

    return texts.mapInArrow(extract_suffixes, _SUFFIX_SCHEMA)
