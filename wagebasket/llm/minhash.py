"""Compute shingle sets and MinHash sketches of texts using one-permutation hashing.

Each shingle is hashed once. The hash range is split into bins, and each bin keeps its minimum hash.
An empty bin probes the others in its own random order and copies the first non-empty bin's value
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). The probability
that two sketches collide in a bin then equals the Jaccard similarity of their sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from wagebasket.llm.texts import (
    ArrayFunction,
    splitmix64,
    lengths_to_offsets,
    sliced_udf,
    split_words,
    sanitize_text,
)


def shingles(text: str | Column, shingle_size: int) -> Column:
    """Return the distinct shingles of a text as 64-bit hashes. See :func:`shingle_sets`."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = [
            hashes.view(np.int64) for hashes in shingle_sets(texts, shingle_size)
        ]
        return pa.array(hash_sets, pa.list_(pa.int64()))

    return sliced_udf(lambda: compute_shingles, "array<bigint>")(sanitize_text(text))


def minhash_sketch(
    text: str | Column, shingle_size: int, n_bands: int, bins_per_band: int
) -> Column:
    """Return a struct of ``n_shingles``, the set's 128-bit ``fingerprint`` and its LSH ``buckets``.

    There is one bucket per band of ``bins_per_band`` bins. An empty shingle set has no buckets.
    """

    def make_sketch_fn() -> ArrayFunction:
        hasher = OnePermutationHasher(n_bands * bins_per_band)
        bin_salts = splitmix64(np.arange(1, n_bands * bins_per_band + 1))

        def hash_bands(hashes: np.ndarray) -> np.ndarray:
            salted_hashes = splitmix64(hasher.signature(hashes) + bin_salts)
            return (
                salted_hashes.reshape(n_bands, bins_per_band).sum(axis=1).view(np.int64)
            )

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hash_sets = list(shingle_sets(texts, shingle_size))
            columns = [
                pa.array(map(len, hash_sets), pa.int64()),
                pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
                pa.array(
                    [hash_bands(s) if len(s) else [] for s in hash_sets],
                    pa.list_(pa.int64()),
                ),
            ]
            return pa.StructArray.from_arrays(
                columns, ["n_shingles", "fingerprint", "buckets"]
            )

        return compute_sketches

    return_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return sliced_udf(make_sketch_fn, return_schema)(sanitize_text(text))


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles of ``shingle_size`` words.

    A shorter text has a single shingle containing all its words. A text with no words has none.
    """
    tokenized = split_words(texts)
    # Zero-pad each text so shingles never cross text boundaries and short texts fill one shingle.
    starts = lengths_to_offsets(tokenized.lengths + (shingle_size - 1))
    padded = np.insert(
        tokenized.hashes[tokenized.codes],
        np.cumsum(tokenized.lengths).repeat(shingle_size - 1),
        0,
    )
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        window_hashes = splitmix64(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )
    for start, length in zip(starts.tolist(), tokenized.lengths.tolist(), strict=False):
        hashes = np.sort(
            window_hashes[
                start : start + max(length - shingle_size + 1, min(length, 1))
            ]
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class OnePermutationHasher:
    """Computes densified one-permutation MinHash signatures with a fixed number of bins."""

    def __init__(self, n_bins: int) -> None:
        self._edges = np.array(
            [(bin_idx << 64) // n_bins for bin_idx in range(n_bins)], np.uint64
        )
        # Rank of each bin (column) in each bin's (row) probe order. A bin probes itself first.
        random_keys = splitmix64(np.arange(1, n_bins * n_bins + 1)).reshape(
            n_bins, n_bins
        )
        np.fill_diagonal(random_keys, 0)
        self._turns = random_keys.argsort(axis=1).argsort(axis=1).astype(np.uint16)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return each bin's minimum or densified hash. ``hashes`` must be sorted and non-empty."""
        min_indices = hashes.searchsorted(self._edges)
        is_filled = min_indices < np.append(min_indices[1:], len(hashes))
        source_bins = self._turns[~is_filled][:, is_filled].argmin(axis=1)
        min_indices[~is_filled] = min_indices[is_filled][source_bins]
        return hashes[min_indices]
