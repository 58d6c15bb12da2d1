"""Detect and redact credentials using regex rules and a token efficiency test.

A BPE vocabulary encodes natural language in few tokens and random strings in many. A long run of
key characters averaging under about two characters per token is therefore reported as ``random``,
unless it is recognisably a digest or an identifier. Single-case keys look like identifiers, and
rare words take just as many tokens, so these must also score as random under a character n-gram
model.

Both operators are column functions, so other columns, duplicate rows and empty tables pass through
unchanged. Texts are scanned in full, in linear time and without a shuffle.
"""

import base64
import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from wagebasket.llm.texts import (
    ArrayFunction,
    sliced_udf,
    to_python_list,
    sanitize_text,
)


class Rule(NamedTuple):
    """A regex rule whose ``group`` captures a secret of at least ``min_length`` characters."""

    pattern: str
    group: int
    min_length: int


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# Built-in rules: credential assignments, cloud access key ids and long hexadecimal strings.
RULES = {
    "assign": Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    "access": Rule("AKIA[A-Z0-9]+", group=0, min_length=20),
    "hex": Rule("[0-9a-f]{24,}", group=0, min_length=24),
}
RANDOM_KIND = "random"

# Pre-tokenization pattern for byte-level rank files, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Strings that look random but are public: UUIDs, timestamps and subresource integrity values.
_PUBLIC_ID_PATTERN = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|\d{4}-?\d\d-?\d\dT[\d-]+Z?"
    r"|^sha(?:1|256|384|512)-.+"
)
# A hexadecimal string is treated as a digest only if one of these labels precedes it.
_DIGEST_LABEL = re.compile(
    r"(?i)(?:md5|sha-?\d*|blake\d\w?|checksum|commit|digest|etag|hash|revision)(?:sum)?\W{1,4}$"
)
_HEX_SUFFIX = re.compile(r"(?<![0-9a-zA-Z])[0-9a-fA-F]{16,128}$")
# An identifier or path segment: a number, or a single-case or camel-case word with up to 4 digits.
_IDENTIFIER_PART = re.compile(
    r"\d*|(?:[A-Z]++|[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+)\d{0,4}"
)
_IDENTIFIER_SEPARATOR = re.compile("[-_/+=]")
# Character classes for single-case keys: letters, dash-separated groups, or any key characters.
_SINGLE_CASE_CLASSES = ("[a-z]", "[a-z0-9-]", "[^A-Z]", "[A-Z]", "[A-Z0-9-]", "[^a-z]")
# Log-likelihood ratio (random vs. language), in bits, that a single-case key must exceed. Below
# _STRICT_RATIO of the characters-per-token limit, where words are rare, any positive score suffices.
_RANDOM_BITS = 7
_STRICT_RATIO = 0.75
# Runs with fewer distinct letters are treated as padding or placeholders.
_MIN_LETTERS = 6
_ALPHABET_SIZE = 26
_LABEL_LOOKBACK_CHARS = 20
_COUNT_CHUNK_SIZE = 512

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class CharNgramModel:
    """Letter unigram, bigram and trigram frequencies over a vocabulary's words."""

    def __init__(self, tokens: Iterable[bytes]) -> None:
        words = {
            word.decode().lower() for word in map(bytes.strip, tokens) if word.isalpha()
        }
        self._grams: Counter[str] = Counter()
        self._contexts: Counter[str] = Counter()
        for ngram, count in Counter(_iter_letter_ngrams(" ".join(words))).items():
            for start in range(len(ngram)):
                self._grams[ngram[start:]] += count
                self._contexts[ngram[start:-1]] += count

    def random_bits(self, value: str) -> float:
        """Return the log2 likelihood ratio of random letters to words, over distinct n-grams."""
        ngrams = set(_iter_letter_ngrams(value.lower()))
        if len({ngram[-1] for ngram in ngrams}) < _MIN_LETTERS:
            return -math.inf
        return -math.fsum(
            math.log2(_ALPHABET_SIZE * self._chance(ngram)) for ngram in ngrams
        )

    def _chance(self, ngram: str) -> float:
        suffixes = (ngram[-1:], ngram[-2:], ngram)
        probs = [
            (self._grams[suffix] + 1) / (self._contexts[suffix[:-1]] + _ALPHABET_SIZE)
            for suffix in suffixes
        ]
        return sum(probs) / len(probs)


class SecretScanner:
    """Column functions that find or redact secrets.

    Args:
        ranks_file: A tiktoken rank file for a byte-level vocabulary.
        max_chars_per_token: Candidates below this ratio are considered random.
        min_length: The shortest run of ``A-Z a-z 0-9 + / _ -`` that is tested.
        allowed: Allowlist of public strings. They skip the ratio test, but the rules still apply.
    """

    def __init__(
        self,
        ranks_file: str | Path,
        max_chars_per_token: float = 2.1,
        min_length: int = 16,
        allowed: Collection[str] = (),
    ) -> None:
        entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._spelling = CharNgramModel(self._ranks)
        self._one_case = [
            re.compile(f"{char_class}{{{min_length},}}")
            for char_class in _SINGLE_CASE_CLASSES
        ]
        self._max_ratio = max_chars_per_token
        self._allowed = frozenset(allowed)
        candidate_rule = Rule(
            f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}", 0, min_length
        )
        self._rules = {**RULES, RANDOM_KIND: candidate_rule}

    def spans(self, text: str | Column) -> Column:
        """Return secrets as an array of ``(kind, start, end)``, empty for null or empty text.

        Offsets are in code points, and ends are exclusive. Spans of the same kind never overlap.
        They are sorted by start, with ties in :data:`RULES` order and ``random`` last. A span covers
        the full match, so an assignment's span runs from its keyword to the end of its value.
        """

        def make_scanner() -> ArrayFunction:
            encoding = self._encoding()
            return lambda texts: pa.array(self._scan(texts, encoding), _SPANS_TYPE)

        return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
        return sliced_udf(make_scanner, return_type)(sanitize_text(text))

    def redact(self, text: str | Column, mask: str = "[SECRET]") -> Column:
        """Replace each run of overlapping secrets with a single mask. Nulls are preserved.

        For assignments, only the value is masked, not the keyword.
        """

        def make_redactor() -> ArrayFunction:
            encoding = self._encoding()

            def redact_batch(texts: pa.Array) -> pa.Array:
                value_spans = self._scan(texts, encoding, values_only=True)
                texts_with_spans = zip(to_python_list(texts), value_spans, strict=True)
                masked = [
                    _mask_spans(original, spans, mask) if spans else None
                    for original, spans in texts_with_spans
                ]
                return pa.array(masked, pa.string())

            return redact_batch

        # The UDF returns null for texts without secrets to avoid sending them back from Python.
        return F.coalesce(
            sliced_udf(make_redactor, "string")(sanitize_text(text)), text
        )

    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _scan(
        self, texts: pa.Array, encoding: tiktoken.Encoding, values_only: bool = False
    ) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, rule in self._rules.items():
            for row, match in _find_matches(texts, rule):
                if kind != RANDOM_KIND or self._is_random(match, encoding):
                    spans_by_row[row].append(
                        Span(kind, *match.span(rule.group if values_only else 0))
                    )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def _is_random(self, match: re.Match, encoding: tiktoken.Encoding) -> bool:
        value = match[0]
        if value in self._allowed or _is_digest(match):
            return False
        if not _is_identifier(value):
            return _chars_per_token(value, encoding) < self._max_ratio
        identifier = _PUBLIC_ID_PATTERN.sub("-", value)
        runs = {
            run for pattern in self._one_case for run in pattern.findall(identifier)
        }
        return any(self._is_one_case_key(run, encoding) for run in runs)

    def _is_one_case_key(self, run: str, encoding: tiktoken.Encoding) -> bool:
        ratio = _chars_per_token(run, encoding)
        threshold_bits = 0 if ratio < _STRICT_RATIO * self._max_ratio else _RANDOM_BITS
        return (
            ratio < self._max_ratio and self._spelling.random_bits(run) > threshold_bits
        )


def _chars_per_token(value: str, encoding: tiktoken.Encoding) -> float:
    tokens = sum(
        len(encoding.encode_ordinary(value[start : start + _COUNT_CHUNK_SIZE]))
        for start in range(0, len(value), _COUNT_CHUNK_SIZE)
    )
    return len(value) / tokens


def _iter_letter_ngrams(text: str) -> Iterator[str]:
    """Yield each lowercase letter with up to two preceding letters from the same word."""
    for word in re.findall("[a-z]+", text):
        for end in range(1, len(word) + 1):
            yield word[max(0, end - 3) : end]


def _find_matches(texts: pa.Array, rule: Rule) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs, prefiltering with Arrow so only matching texts are searched."""
    pattern = re.compile(rule.pattern, re.ASCII)
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, rule.pattern))
    for row, text in zip(
        rows.to_pylist(), to_python_list(texts.take(rows)), strict=True
    ):
        for match in pattern.finditer(text):
            if len(match[rule.group]) >= rule.min_length:
                yield row, match


def _is_identifier(value: str) -> bool:
    return all(
        map(
            _IDENTIFIER_PART.fullmatch,
            _IDENTIFIER_SEPARATOR.split(_PUBLIC_ID_PATTERN.sub("-", value)),
        )
    )


def _is_digest(match: re.Match) -> bool:
    hex_suffix = _HEX_SUFFIX.search(match.string, *match.span())
    if hex_suffix is None:
        return False
    lookback_start = max(0, hex_suffix.start() - _LABEL_LOOKBACK_CHARS)
    return (
        _DIGEST_LABEL.search(match.string, lookback_start, hex_suffix.start())
        is not None
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return mask.join([*segments, text[cursor:]])
