"""Bag-of-subwords features: words and their character n-grams, hashed into buckets."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagebasket.llm.texts import splitmix64, to_python_list

BUCKET_BITS = 22
NUM_BUCKETS = 1 << BUCKET_BITS
NGRAM_SIZES = range(3, 7)

# Only whitespace, punctuation and symbols below this code point are treated as word separators.
_SEPARATORS_END = 0x3040
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARS = 1 << 16


def _build_letter_mask() -> np.ndarray:
    categories = (unicodedata.category(chr(code))[0] for code in range(_SEPARATORS_END))
    return np.array([*(category in "LMN" for category in categories), True])


_IS_LETTER = _build_letter_mask()


def extract_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of row indices and hash buckets for all subwords, including duplicates.

    Words are lowercased runs of letters, marks and digits. Word boundaries count as characters in
    n-grams, so prefixes and suffixes differ from the same letters inside a word.
    """
    lowered = pc.utf8_lower(texts)
    joined = " ".join(["", *to_python_list(lowered), ""])
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    chars = chars * _IS_LETTER.take(chars, mode="clip")
    rows = np.arange(len(texts), dtype=np.int32).repeat(
        pc.utf8_length(lowered).to_numpy() + 1
    )
    # Split into chunks at word boundaries so that the arrays fit in the CPU cache.
    separators = np.flatnonzero(chars == 0)
    chunk_bounds = np.unique(
        [
            *separators[separators.searchsorted(range(0, len(chars), _CHUNK_CHARS))],
            separators[-1],
        ]
    )
    for start, end in zip(chunk_bounds, chunk_bounds[1:], strict=False):
        for positions, hashes in _hash_subwords(
            chars[start : end + 1].astype(np.uint64)
        ):
            yield rows[start:][positions], (hashes >> np.uint64(64 - BUCKET_BITS)).view(
                np.int64
            )


def _hash_subwords(chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield subword positions and hashes. ``chars`` must start and end with a zero."""
    positions = np.flatnonzero(chars[1:])
    hashes = (
        (chars[positions] + np.uint64(1)) * _HASH_MULTIPLIER + chars[positions + 1]
    ) * _HASH_MULTIPLIER
    for length in NGRAM_SIZES:
        last_chars = chars[length - 1 :][positions]
        hashes = (hashes + last_chars) * _HASH_MULTIPLIER
        yield positions, hashes
        if length == NGRAM_SIZES[0]:
            # Hash each whole word by combining the hashes of its shortest n-grams.
            word_starts = np.flatnonzero(chars[positions] == 0)
            yield positions[word_starts], np.add.reduceat(
                splitmix64(hashes), word_starts
            )
        extendable = np.flatnonzero(last_chars)
        positions = positions[extendable]
        hashes = hashes[extendable]
