"""Byte-pair encoding and decoding that matches the output of the ``tokenizers`` library.

If two bytes are never adjacent in any vocabulary token, there must be a token boundary between
them. Words are split at these boundaries, the fragments are merged independently, and their ids are
concatenated. Each distinct word in a slice of texts is encoded once. Encoding uses the library only
for the configured normaliser and pre-tokeniser; see :mod:`wagebasket.llm.pre_tokens`.

The operators are column functions, so other columns, duplicate rows and empty tables pass through
unchanged. Texts are encoded without truncation and no shuffle is required.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagebasket.llm.merges import DELETED, MergeTable
from wagebasket.llm.pre_tokens import ADDED_TOKEN_OFFSET, WordPreTokenizer
from wagebasket.llm.texts import (
    buffers,
    binary_array_from_buffers,
    lengths_to_offsets,
    sliced_udf,
    iter_slices,
    sanitize_text,
)

ID_TYPE = np.dtype("<i4")

# Byte-level alphabet: printable Latin-1 bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_TEXT_SLICE_BYTES = 12 << 20
_WORD_BYTES = 1 << 18


class BytePairCodec:
    """Column functions for a byte-level BPE tokenizer file, with an optional end-of-word suffix.

    Added tokens found in the text are encoded to their ids; none are inserted or skipped. The
    configured pre-tokeniser must start a new word at a space, as the common ones do.

    Raises:
        ValueError: If the file uses an unsupported option that would change the token ids.
    """

    def __init__(self, tokenizer_json: str | Path) -> None:
        tokenizer = Tokenizer.from_file(str(tokenizer_json))
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"] or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        self._speller = WordPreTokenizer(tokenizer, config)
        self._merges = MergeTable(config["model"]["merges"], vocab)
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False

        # Per-character lookups: mid-word and end-of-word ids, and valid next characters in a token.
        alphabet_size = ADDED_TOKEN_OFFSET + len(added_tokens)
        self._symbols = np.zeros((2, alphabet_size), np.int64)
        self._symbols[:, ADDED_TOKEN_OFFSET:] = list(added_tokens.values())
        for char in _CHAR_TO_BYTE:
            self._symbols[:, ord(char)] = vocab[char], vocab[char + suffix]
        self._joinable = np.zeros((alphabet_size, alphabet_size), bool)
        stripped_tokens = (
            token.removesuffix(suffix) for token in vocab if token not in added_tokens
        )
        for left, right in {
            pair
            for token in stripped_tokens
            for pair in zip(token, token[1:], strict=False)
        }:
            self._joinable[ord(left), ord(right)] = True

        as_bytes = config["decoder"] is not None
        tokens = map(
            tokenizer.id_to_token, range(max((vocab | added_tokens).values()) + 1)
        )
        self._spellings = pa.array(
            [_spelling(token, as_bytes) for token in tokens], pa.binary()
        )
        self._separator = b"" if as_bytes else b" "

    def encode(self, text: str | Column) -> Column:
        """Encode the full text as an array of token ids. Null or empty text gives an empty array."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _unpack_token_ids(self._encode(texts))

        return sliced_udf(lambda: encode_batch, "array<int>", _TEXT_SLICE_BYTES)(
            sanitize_text(text)
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode an array of token ids, skipping null and unknown ids. A null array gives "".

        If the tokenizer has no decoder, the raw token strings are joined with spaces.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self._decode(id_lists)

        token_ids = F.coalesce(ids, F.array()).cast("array<bigint>")
        return _decode_utf8(F.arrow_udf(decode_batch, "binary")(token_ids))

    def round_trip(self, text: str | Column, packed: bool = False) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded`` text.

        Args:
            packed: Return the ids as binary, packed as little-endian unsigned 32-bit integers.
        """

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            decoded = pa.concat_arrays(
                [
                    self._decode(_unpack_token_ids(ids[chunk]))
                    for chunk in iter_slices(ids)
                ]
            )
            columns = [
                ids.cast(pa.binary()) if packed else _unpack_token_ids(ids),
                decoded,
            ]
            return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

        return_type = (
            f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
        )
        result = sliced_udf(lambda: round_trip_batch, return_type, _TEXT_SLICE_BYTES)(
            sanitize_text(text)
        )
        return result.withField("decoded", _decode_utf8(result["decoded"]))

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, encoding each distinct word only once."""
        data, offsets = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array_from_buffers(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        encoded = [
            self._encode_words(distinct_words[chunk])
            for chunk in iter_slices(distinct_words, _WORD_BYTES)
        ]
        ids_by_word = pa.chunked_array(encoded, pa.large_binary()).combine_chunks()
        packed, word_offsets = buffers(ids_by_word.take(words.indices))
        return binary_array_from_buffers(
            packed, word_offsets[boundaries.searchsorted(offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chars, word_offsets = self._speller.spell(words)
        next_chars = np.roll(chars, -1)
        symbols = self._symbols[(next_chars == 0x20).astype(np.intp), chars]
        symbols[chars == 0x20] = DELETED
        self._merges.merge(symbols, ends=~self._joinable[chars, next_chars])
        is_token = symbols != DELETED
        return binary_array_from_buffers(
            symbols[is_token].astype(ID_TYPE),
            lengths_to_offsets(is_token)[word_offsets],
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().cast(pa.int64()).fill_null(DELETED).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._spellings))
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(ids[in_vocab])
        )
        return pc.binary_join(tokens, self._separator)


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = buffers(packed)
    return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view(ID_TYPE))


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


def _spelling(token: str, as_bytes: bool) -> bytes:
    if as_bytes and all(char in _CHAR_TO_BYTE for char in token):
        return bytes(map(_CHAR_TO_BYTE.get, token))
    return token.encode()


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        **{option: model.get(option) for option in model_options},
        "an alphabet other than bytes": last_step.get("type") != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "its decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        "an added token that is not a plain string without spaces": any(
            " " in token["content"] or any(map(token.get, token_flags))
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [feature for feature, present in checks.items() if present]:
        raise ValueError(f"not supported in a tokenizer file: {', '.join(unsupported)}")
