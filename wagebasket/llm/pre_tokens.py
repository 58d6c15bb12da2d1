"""Pre-tokenize words into the byte-level alphabet of a tokenizer file.

The ``tokenizers`` normalizer and pre-tokenizer take about ten microseconds per word. With the usual
configuration they process Latin script character by character: each character has a fixed encoding,
and whether a pre-token ends after it depends only on its class and that of the next. Both lookup
tables are built from the library once and applied to whole arrays. All other words, and all words
under other configurations, fall back to the library.
"""

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wagebasket.llm.texts import buffers, lengths_to_offsets, to_python_list

# Added tokens are encoded as single code points starting here, above the byte-level alphabet.
ADDED_TOKEN_OFFSET = 0x200

# End of the Latin Unicode blocks. They contain no combining marks, so NFC leaves them unchanged.
_LATIN_END = 0x250
_LETTER, _NUMBER, _SIGN, _LEADING_SPACE, _IRREGULAR = range(5)
_CHAR_CLASS_SAMPLES = "a1."

# Steps known to need only one character of lookahead, except around apostrophes and whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CHARACTER_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


class WordPreTokenizer:
    """Splits words into pre-tokens, each terminated by a space.

    Args:
        tokenizer: A tokenizer whose pre-tokenizer ends with the byte-level step.
        config: The parsed contents of the tokenizer file.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._normaliser = tokenizer.normalizer
        self._pre_tokeniser = tokenizer.pre_tokenizer
        self._added = {
            token: chr(ADDED_TOKEN_OFFSET + index)
            for index, token in enumerate(added_tokens)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Indexed by code point, with a final entry shared by all non-Latin characters.
        self._kinds = np.full(_LATIN_END + 1, _IRREGULAR, np.uint8)
        encodings = [""] * len(self._kinds)
        needs_context = {"'", *(token[0] for token in added_tokens)}
        for code in range(_LATIN_END if _is_character_level(config) else 0):
            char = chr(code)
            pre_tokens = self._through_steps(chr(code)).split(" ")[:-1]
            if (
                len(pre_tokens) == 1
                and not char.isspace()
                and char not in needs_context
            ):
                self._kinds[code], encodings[code] = _classify_char(char), pre_tokens[0]
        encodings[0x20] = self._through_steps(" a").removesuffix("a ")
        self._open_then_closed = _to_code_points(
            [*encodings, *(f"{encoding} " for encoding in encodings)]
        )

        self._ends_between = np.zeros((_IRREGULAR + 1, _IRREGULAR + 1), bool)
        for left, right in np.ndindex(
            len(_CHAR_CLASS_SAMPLES), len(_CHAR_CLASS_SAMPLES)
        ):
            pair = _CHAR_CLASS_SAMPLES[left] + _CHAR_CLASS_SAMPLES[right]
            self._ends_between[left, right] = (
                len(self._pre_tokeniser.pre_tokenize_str(pair)) > 1
            )

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-tokenized code points and per-word offsets. Words must be non-empty."""
        chars = np.frombuffer(
            str(buffers(words)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        chars = np.minimum(chars, _LATIN_END)
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)

        char_classes = self._kinds[chars]
        char_classes[starts[(chars[starts] == 0x20) & (lengths > 1)]] = _LEADING_SPACE
        is_token_end = self._ends_between[char_classes, np.roll(char_classes, -1)]
        is_token_end[word_offsets[1:] - 1] = True
        lookup_indices = chars + is_token_end * len(self._kinds)

        # A fallback word's first character maps to its full encoding, and the rest to empty strings.
        needs_fallback = np.logical_or.reduceat(char_classes == _IRREGULAR, starts)
        fallback_encodings = _to_code_points(
            [
                self.by_library(word)
                for word in to_python_list(words.filter(needs_fallback))
            ]
        )
        lookup_indices[needs_fallback.repeat(lengths)] = _LATIN_END
        lookup_indices[starts[needs_fallback]] = len(
            self._open_then_closed
        ) + np.arange(len(fallback_encodings))
        data, offsets = buffers(
            pa.concat_arrays([self._open_then_closed, fallback_encodings]).take(
                lookup_indices
            )
        )
        return data.view(np.uint32), offsets[word_offsets] // 4

    def by_library(self, word: str) -> str:
        """Pre-tokenize one word using the library's normalizer and pre-tokenizer."""
        return "".join(
            (
                self._added[part] + " "
                if part in self._added
                else self._through_steps(part)
            )
            for part in self._at_added.split(word)
        )

    def _through_steps(self, text: str) -> str:
        normalized = (
            text if self._normaliser is None else self._normaliser.normalize_str(text)
        )
        return "".join(
            [
                pre_token + " "
                for pre_token, _ in self._pre_tokeniser.pre_tokenize_str(normalized)
            ]
        )


def _is_character_level(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    steps = [*steps, *pre_tokenizer.get("pretokenizers", [pre_tokenizer])[:-1]]
    return all(step in _CHARACTER_STEPS for step in steps)


def _classify_char(char: str) -> int:
    return {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(char)[0], _SIGN)


def _to_code_points(texts: list[str]) -> pa.Array:
    return pa.array([text.encode("utf-32-le") for text in texts], pa.large_binary())
