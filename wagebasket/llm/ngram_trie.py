"""One shard of an n-gram model: a trie of Elias-Fano levels in a memory-mapped file.

Each level sorts its nodes by parent, then by word id. Monotone pointers mark where each parent's
children begin. Each id is offset by the last value stored for the previous parent, which makes the
whole level monotone, so a child is found by a successor search relative to its context (Pibiri and
Venturini, "Efficient Data Structures for Massive N-Gram Datasets", 2017).
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from wagebasket.llm.compact import EliasFano, PackedInts
from wagebasket.llm.texts import lengths_to_offsets
from wagebasket.sources.folders import resolve_arrow_path

NOT_FOUND = -1

_PARTS_TYPE = pa.list_(pa.list_(pa.uint64()))


class LevelNodes(NamedTuple):
    """An uncompressed trie level: each node's parent index in the level above, and its word id."""

    parents: np.ndarray
    words: np.ndarray


def build_trie_levels(
    columns: Sequence[np.ndarray],
) -> tuple[list[LevelNodes], np.ndarray]:
    """Return the trie levels and each path's leaf index, given paths as one column per level."""
    levels, node_ids = [], 0
    for word_ids in columns:
        word_bits = int(word_ids.max(initial=0)).bit_length()
        keys, node_ids = _factorize(node_ids << word_bits | word_ids)
        levels.append(LevelNodes(keys >> word_bits, keys & ((1 << word_bits) - 1)))
    return levels, node_ids


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    row_bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()).bit_length() + row_bits > 64:
        return np.unique(keys, return_inverse=True)
    # Sorting keys packed with their row numbers is several times faster than argsort.
    packed = (keys << row_bits | np.arange(len(keys))).view(np.uint64)
    packed.sort()
    sorted_keys = (packed >> row_bits).view(np.int64)
    rows = packed.view(np.int64) & (1 << row_bits) - 1
    is_new = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse = np.empty_like(rows)
    inverse[rows] = is_new.cumsum() - 1
    return sorted_keys[is_new], inverse


class Level:
    """A compressed trie level with an integer value for each node."""

    def __init__(self, parts: Sequence[np.ndarray]) -> None:
        self.parts = parts
        self._pointers = EliasFano(*parts[:2])
        self._words = EliasFano(*parts[2:4])
        self._values = PackedInts(parts[4])
        self._least = parts[5].view(np.int64)

    @classmethod
    def of(cls, nodes: LevelNodes, values: np.ndarray) -> "Level":
        """Encode a level. Every parent up to the last must have a child."""
        pointers = lengths_to_offsets(np.bincount(nodes.parents, minlength=1))
        bases = np.cumsum(np.append(0, nodes.words)[pointers])
        monotone_ids = np.append(0, bases[nodes.parents] + nodes.words)
        min_value = values.min(initial=0, keepdims=True)
        packed = PackedInts.of(
            values - min_value, int((values - min_value).max(initial=0)).bit_length()
        )
        sequences = *EliasFano.of(pointers).parts, *EliasFano.of(monotone_ids).parts
        return cls([*sequences, packed.words, min_value.view(np.uint64)])

    def find(self, queries: LevelNodes) -> np.ndarray:
        """Return each node's index in this level, or ``NOT_FOUND`` if it or its parent is missing."""
        valid_rows = np.flatnonzero(queries.parents != NOT_FOUND)
        start, stop = (
            self._pointers[queries.parents[valid_rows] + offset] for offset in (0, 1)
        )
        target = self._words[start] + queries.words[valid_rows]
        # The sequence has a leading zero, so node i is at i + 1. The last child needs no search.
        positions = self._words.successor(target, start + 1, stop)
        is_match = (self._words[positions] == target) & (start < stop)
        indices = np.full(len(queries.words), NOT_FOUND)
        indices[valid_rows[is_match]] = positions[is_match] - 1
        return indices

    def values(self, indices: np.ndarray) -> np.ndarray:
        return self._values[indices] + self._least


def write_trie(levels: Sequence[Level], uri: str) -> None:
    """Write the levels to an Arrow file atomically, even if two attempts write concurrently."""
    filesystem, path = resolve_arrow_path(uri)
    table = pa.table(
        [pa.array([level.parts for level in levels], _PARTS_TYPE)], ["parts"]
    )
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


def open_trie(uri: str) -> list[Level]:
    """Memory-map a shard, or read it into memory if it is not on a local filesystem."""
    filesystem, path = resolve_arrow_path(uri)
    is_local = isinstance(filesystem, LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        levels = pa.ipc.open_file(source).read_all()["parts"]
    return [Level([part.values.to_numpy() for part in level]) for level in levels]
