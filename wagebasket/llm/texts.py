"""Arrow and NumPy utilities for processing text columns in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def sliced_udf(
    setup: Callable[[], ArrayFunction], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes each batch in slices to bound its working memory.

    The input must be a string or binary column without nulls.

    Args:
        setup: Called once per task. Returns the function to apply to each slice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = setup()
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                yield process_slice(batch[row_slice])

    return F.arrow_udf(apply, return_type)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of similar byte size, each at most ``slice_bytes`` plus one row."""
    _, offsets = buffers(texts)
    target_offsets = np.linspace(0, offsets[-1], offsets[-1] // slice_bytes + 2)[1:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(offsets, target_offsets), len(texts)]
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, split at the given element offsets."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return offsets.cumsum(out=offsets)


def to_python_list(texts: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``hashes[codes]`` in order, with per-text counts in ``lengths``."""

    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A to Z, split on ASCII whitespace, and hash each distinct word to 64 bits."""
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0)
    distinct_words = to_python_list(encoded.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)
    return TokenizedTexts(hashes, encoded.indices.to_numpy(), lengths.to_numpy())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
