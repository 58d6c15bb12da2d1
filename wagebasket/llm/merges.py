"""Apply the ranked merges of a BPE vocabulary to a batch of independent fragments."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

# Maximum fragment length for the vectorised lockstep merge, whose cost is quadratic in the length.
LOCKSTEP_SYMBOLS = 64
DELETED = -1


class MergeTable:
    """Ranked BPE merge rules. The lowest-ranked pair merges first, with ties broken leftmost."""

    def __init__(self, merges: Sequence[Sequence[str]], ids: Mapping[str, int]) -> None:
        # pd.Index caches its hash table across lookups. Duplicate merges keep their last rank.
        pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        is_last = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last]
        self._results = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )[is_last]

    def merge(self, symbols: np.ndarray, ends: np.ndarray) -> None:
        """Merge in place, writing each token over its first symbol and marking the rest DELETED.

        Args:
            symbols: Single-byte token ids of all fragments, concatenated.
            ends: Boolean mask that is True at the last symbol of each fragment.
        """
        stops = np.flatnonzero(ends) + 1
        lengths = np.diff(stops, prepend=0)
        is_short = lengths <= LOCKSTEP_SYMBOLS
        self._merge_in_lockstep(
            symbols, np.flatnonzero(is_short.repeat(lengths)), lengths[is_short]
        )
        for stop, length in zip(stops[~is_short], lengths[~is_short], strict=True):
            fragment = symbols[stop - length : stop]
            fragment[:] = self._merge_by_heap(fragment.tolist())

    def _merge_in_lockstep(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ):
        """Apply one merge per fragment in each vectorised pass until no merges remain."""
        sentinel_rank = len(self._results)
        while len(lengths):
            stops = np.cumsum(lengths)
            active_symbols = symbols[positions]
            pairs = active_symbols << 32 | np.roll(active_symbols, -1)
            pairs[stops - 1] = DELETED
            ranks = self._pairs.get_indexer(pairs)
            ranks[ranks < 0] = sentinel_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), stops - lengths
            )
            has_merge = best_merges >> 32 < sentinel_rank
            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            symbols[positions[merge_idx]] = self._results[ranks[merge_idx]]
            symbols[positions[merge_idx + 1]] = DELETED
            keep_mask = has_merge.repeat(lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge a single fragment of any length in O(n log n) time using a min-heap."""
        size, ranks = len(symbols), self._ranks
        symbols.append(DELETED)
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 2))
        heap: list[int] = []

        def get_rank(left: int) -> int | None:
            return (
                ranks.get(symbols[left] << 32 | symbols[next_idx[left]])
                if left >= 0
                else None
            )

        def push_pair(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, rank << 32 | left)

        for left in range(size):
            push_pair(left)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(left) == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = int(self._results[rank]), DELETED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return symbols[:size]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
