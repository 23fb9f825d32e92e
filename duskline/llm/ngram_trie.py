"""One shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from duskline.llm.arrays import lengths_to_offsets, radix_argsort, run_bounds
from duskline.llm.elias_fano import EliasFano, PackedInts

# Batch the searches so that their temporary arrays fit in the CPU cache.
_SEARCH_BATCH_SIZE = 16_384


def distinct_children(
    parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (parent, word) pairs in trie order, and the inverse index of each input pair."""
    order = radix_argsort(parents * (int(words.max(initial=0)) + 1) + words)
    parents = parents[order]
    words = words[order].astype(np.int64)
    bounds = run_bounds(parents, words)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return parents[bounds[:-1]], words[bounds[:-1]], inverse


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth. The children of node *p* are in the range ``[pointers[p], pointers[p + 1])``.

    Node *i* has the label ``labels[i + 1]``: its word id plus one, offset by the label preceding its first sibling.
    Labels therefore increase across the whole level, and a child is found with one successor search.
    """

    pointers: EliasFano
    labels: EliasFano
    values: PackedInts

    @classmethod
    def of(
        cls,
        parent_count: int,
        parents: np.ndarray,
        words: np.ndarray,
        values: np.ndarray,
    ) -> "Level":
        """Encode distinct nodes that are sorted by parent and word, each with an unsigned value."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        deltas = np.where(
            np.diff(parents, prepend=-1) > 0, words + 1, np.diff(words, prepend=0)
        )
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(lengths_to_offsets(deltas)),
            PackedInts.of(values),
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word) pair, or -1 if not found."""
        start = self.pointers[parents]
        end = self.pointers[parents + 1]
        index, is_match = self.labels.successor(self.labels[start] + words + 1)
        return np.where(is_match & (index <= end), index - 1, -1)


@dataclass(frozen=True)
class Trie:
    """A trie stored as a sequence of levels below a single root."""

    levels: Sequence[Level]

    def deepest(self, paths: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the depth and value of each path's longest matching prefix, given one array of word ids per level."""
        depths, values, nodes = (np.zeros(len(paths[0]), np.int64) for _ in range(3))
        active_indices = np.arange(len(nodes))
        for level, words in zip(self.levels, paths):
            parents, labels, inverse = distinct_children(nodes, words[active_indices])
            chunks = (
                np.array_split(column, len(parents) // _SEARCH_BATCH_SIZE + 1)
                for column in (parents, labels)
            )
            nodes = np.concatenate(list(map(level.find, *chunks)))[inverse]
            active_indices = active_indices[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depths[active_indices] += 1
            values[active_indices] = level.values[nodes]
        return depths, values

    def save(self, uri: str) -> None:
        """Write the trie to a temporary Arrow file and rename it once complete, so tasks are safe to retry."""
        arrays = [
            array
            for level in self.levels
            for array in (
                *level.pointers.arrays,
                *level.labels.arrays,
                level.values.words,
            )
        ]
        table = pa.table({"words": pa.array(arrays, pa.large_list(pa.uint64()))})
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}.{uuid4().hex}.tmp"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)
        fs.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map a saved trie, or read it into memory if the filesystem is not local."""
        fs, path = FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        ) as source:
            arrays = [
                array.values.to_numpy()
                for array in pa.ipc.open_file(source).get_batch(0)["words"]
            ]
        return cls(
            [
                Level(
                    EliasFano.view(*level_arrays[:2]),
                    EliasFano.view(*level_arrays[2:4]),
                    PackedInts(level_arrays[4]),
                )
                for level_arrays in batched(arrays, 5)
            ]
        )
