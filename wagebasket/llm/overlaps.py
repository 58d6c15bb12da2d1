"""Exact pairwise comparison of a bounded block of shingle sets, reduced to spanning edges."""

import numpy as np
import pyarrow as pa

# For shingles in more sets than this, a matrix product is cheaper than counting pair by pair.
RARE_SHINGLE_THRESHOLD = 12
_MATRIX_COLUMNS = 2048


def find_spanning_edges(
    components: np.ndarray, shingle_sets: pa.Array, percent: int
) -> pa.Table:
    """Return a minimal set of edges ``a, b`` connecting all components that have similar sets."""
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    intersections = _count_intersections(shingle_sets.flatten().to_numpy(), sizes)
    is_similar = (100 + percent) * intersections >= percent * np.add.outer(sizes, sizes)
    is_similar &= components[:, None] != components
    roots = components.copy()
    for row in np.flatnonzero(is_similar.any(axis=1)):
        connected_roots = np.append(roots[is_similar[row]], roots[row])
        roots[np.isin(roots, connected_roots)] = connected_roots.min()
    edges = np.unique(
        [components[roots != components], roots[roots != components]], axis=1
    )
    return pa.table(list(edges), ["a", "b"])


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix with the intersection size of each pair of different sets."""
    order = shingles.argsort()
    set_ids = np.arange(len(sizes)).repeat(sizes)[order]
    _, doc_freqs = np.unique(shingles[order], return_counts=True)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)

    is_rare = ((doc_freqs > 1) & (doc_freqs <= RARE_SHINGLE_THRESHOLD)).repeat(
        doc_freqs
    )
    rare_shingles = shingles[order[is_rare]]
    rare_set_ids = set_ids[is_rare]
    for lag in range(1, min(RARE_SHINGLE_THRESHOLD, len(sizes))):
        matches = np.flatnonzero(rare_shingles[lag:] == rare_shingles[:-lag])
        np.add.at(
            intersections.ravel(),
            rare_set_ids[matches] * len(sizes) + rare_set_ids[matches + lag],
            1,
        )
    intersections = intersections + intersections.T

    common_freqs = doc_freqs[doc_freqs > RARE_SHINGLE_THRESHOLD]
    rows = set_ids[(doc_freqs > RARE_SHINGLE_THRESHOLD).repeat(doc_freqs)]
    columns = np.arange(len(common_freqs)).repeat(common_freqs)
    for start in range(0, len(common_freqs), _MATRIX_COLUMNS):
        chunk = slice(*columns.searchsorted([start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, len(common_freqs) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
