"""Integer array encodings: fixed-width bit packing, Elias-Fano, and varints for shuffle data."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from wagebasket.llm.texts import buffers, binary_array_from_buffers, lengths_to_offsets

# Chunks of this many rows fit in the CPU cache.
_CHUNK_ROWS = 1 << 14


class PackedInts:
    """Fixed-width bit-packed integers with random access. The first word holds the bit width."""

    def __init__(self, words: np.ndarray) -> None:
        self.words, self.width = words, int(words[0])

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> "PackedInts":
        """Pack the lowest ``width`` bits of each value."""
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        word_idx, shift = _bit_positions(np.arange(len(values)), width)
        low = (values & ((1 << width) - 1)).view(np.uint64)
        np.add.at(words[1:], word_idx, low << shift)
        np.add.at(words[2:], word_idx, low >> (64 - shift))
        return cls(words)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word_idx, shift = _bit_positions(places, self.width)
        bits = self.words[1:].take(word_idx) >> shift | self.words[2:].take(
            word_idx
        ) << (64 - shift)
        return bits.view(np.int64) & ((1 << self.width) - 1)


def _bit_positions(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    bit_offsets = places * width
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


class EliasFano:
    """A non-decreasing sequence of n values up to u, encoded in about 2 + log2(u / n) bits each.

    The low bits are stored verbatim. The high parts are unary-coded: a one for each value and a
    zero for each increment. The select indexes over those bits are built lazily.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray) -> None:
        self.parts = lows, highs
        self._lows, self._highs = PackedInts(lows), highs

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty sequence."""
        width = max(int(values[-1]) // len(values), 1).bit_length() - 1
        one_positions = (values >> width) + np.arange(len(values))
        bits = np.zeros((one_positions[-1] // 64 + 2) * 64, bool)
        bits[one_positions] = True
        return cls(
            PackedInts.of(values, width).words, np.packbits(bits).view(np.uint64)
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones.take(places) - places) << self._lows.width | self._lows[
            places
        ]

    def successor(
        self, values: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first element >= each value in [start, stop), or stop if none."""
        high = values >> self._lows.width
        low = values & ((1 << self._lows.width) - 1)
        lower = self._values_below.take(high, mode="clip").clip(start, stop)
        upper = self._values_below.take(high + 1, mode="clip").clip(start, stop)
        # The remaining candidates share the same high part, so binary search their low bits.
        pending = np.flatnonzero(lower < upper)
        left = lower[pending]
        size = (upper - lower)[pending]
        low = low[pending]
        while len(pending):
            half = size >> 1
            go_right = self._lows[left + half] < low
            left = left + go_right * (half + 1)
            size = (size - go_right) >> 1
            lower[pending] = left
            active = np.flatnonzero(size)
            pending = pending[active]
            left = left[active]
            size = size[active]
            low = low[active]
        return lower

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(self._bits())

    @cached_property
    def _values_below(self) -> np.ndarray:
        """For each high part, the number of values with a smaller high part."""
        zero_positions = np.flatnonzero(~self._bits())
        return np.append(0, zero_positions - np.arange(len(zero_positions)))

    def _bits(self) -> np.ndarray:
        return np.unpackbits(self._highs.view(np.uint8)).view(bool)


def pack_rows(columns: Sequence[np.ndarray], starts: Sequence[int] = (0,)) -> pa.Array:
    """Varint-encode rows of non-negative integers into one binary value per start offset."""
    chunks = [np.zeros(0, np.uint8)]
    row_sizes = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(columns[0]), _CHUNK_ROWS):
        chunk_slice = slice(chunk_start, chunk_start + _CHUNK_ROWS)
        values = np.column_stack([column[chunk_slice] for column in columns]).ravel()
        lengths = np.ones(len(values), np.uint8)
        for bits in range(7, int(values.max()).bit_length(), 7):
            lengths += values >= 1 << bits
        offsets = lengths_to_offsets(lengths)
        data = np.empty(offsets[-1], np.uint8)
        positions = offsets[:-1]
        while len(values):
            data[positions] = values.astype(np.uint8) | 0x80
            active = np.flatnonzero(values > 0x7F)
            values = values[active] >> 7
            positions = positions[active] + 1
        data[offsets[1:] - 1] &= 0x7F
        chunks.append(data)
        row_sizes.append(np.diff(offsets[:: len(columns)]))
    boundaries = lengths_to_offsets(np.concatenate(row_sizes))[np.append(starts, -1)]
    return binary_array_from_buffers(np.concatenate(chunks), boundaries).cast(
        pa.binary()
    )


def unpack_rows(packed: pa.Array, num_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_rows` back into columns and start offsets."""
    data, offsets = buffers(packed)
    end_positions = np.flatnonzero(data <= 0x7F)
    values = data[end_positions].astype(np.int64)
    for chunk_start in range(0, len(end_positions), num_columns * _CHUNK_ROWS):
        chunk_slice = slice(chunk_start, chunk_start + num_columns * _CHUNK_ROWS)
        chunk = values[chunk_slice]
        positions = end_positions[chunk_slice] - 1
        pending = np.arange(len(chunk))
        # Scan backwards from each varint's last byte while the continuation bit is set.
        while len(active := np.flatnonzero((byte_values := data[positions]) > 0x7F)):
            pending = pending[active]
            positions = positions[active] - 1
            chunk[pending] = chunk[pending] << 7 | byte_values[active] & 0x7F
    return (
        values.reshape(-1, num_columns).T,
        end_positions.searchsorted(offsets[:-1]) // num_columns,
    )
