"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a text. A single Viterbi pass over the
matches tracks the best score and its token count for each prefix, so no lattice or backtracking is
needed.

Segmentation follows the ``tokenizers`` library's Unigram model. Scores are summed in double
precision, and ties go to the path whose last piece starts earliest. An out-of-vocabulary character
scores 10 below the lowest-scoring piece. With byte fallback it counts as one token per UTF-8 byte;
otherwise consecutive unknown characters are merged into one token.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from wagebasket.llm.texts import (
    ArrayFunction,
    sliced_udf,
    to_python_list,
    sanitize_text,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_WORD_CACHE_SIZE = 1 << 19


@dataclass(frozen=True)
class UnigramVocabulary:
    """A unigram tokenizer's pieces and their scores.

    Attributes:
        byte_fallback: Whether unknown characters are encoded as byte tokens.
        normaliser: A serialised SentencePiece model used to normalise text before segmentation.
            If omitted, no normalisation is applied.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None

    def __post_init__(self) -> None:
        if not self.scores or "" in self.scores:
            raise ValueError("a vocabulary needs pieces, and none may be empty")

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the non-special pieces, scores and normaliser from a SentencePiece model file.

        A BPE model's scores are used unchanged, so token counts reflect the highest-scoring
        segmentation rather than the BPE merges.
        """
        model_bytes = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=model_bytes)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        return cls(scores, any(map(model.is_byte, ids)), model_bytes)


def count_tokens(text: str | Column, vocabulary: UnigramVocabulary) -> Column:
    """Count the tokens in the full text, returning 0 for null or empty input.

    Runs in time linear in the text length. As a column expression, it needs no shuffle and
    preserves other columns, duplicate rows and empty DataFrames.
    """
    # If this holds, every segmentation splits at word starts, so words can be counted independently.
    by_word = SPACE_MARKER in vocabulary.scores and all(
        map(_WORD_PATTERN.fullmatch, vocabulary.scores)
    )

    def setup() -> ArrayFunction:
        count = _make_viterbi_counter(vocabulary)
        count_word = lru_cache(_WORD_CACHE_SIZE)(count)
        normalise = str
        if vocabulary.normaliser:
            normalise = SentencePieceProcessor(
                model_proto=vocabulary.normaliser
            ).normalize

        def count_text(document: str) -> int:
            return (
                sum(map(count_word, _WORD_PATTERN.findall(document)))
                if by_word
                else count(document)
            )

        return lambda texts: pa.array(
            map(count_text, map(normalise, to_python_list(texts))), pa.int64()
        )

    return sliced_udf(setup, "bigint")(sanitize_text(text))


def _make_viterbi_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    automaton = ahocorasick.Automaton()
    for piece, score in vocabulary.scores.items():
        automaton.add_word(piece, (len(piece), float(score), 1))
    automaton.make_automaton()
    known_chars = frozenset(piece for piece in vocabulary.scores if len(piece) == 1)
    unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def match_unknown(char: str) -> tuple[int, float, int | None]:
        return (
            1,
            unknown_score,
            len(char.encode()) if vocabulary.byte_fallback else None,
        )

    def count(text: str) -> int:
        # Matches are ordered by end position, longest first. To preserve tie-breaking, only a
        # strictly higher score may replace the current best.
        matches = automaton.iter(text)
        if not known_chars.issuperset(text):
            unknown_matches = [
                (i, match_unknown(char))
                for i, char in enumerate(text)
                if char not in known_chars
            ]
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))
        # Index -1, the last element of each list, represents the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        token_counts = [0] * len(best_scores)
        unknown_positions = set()
        for end, (length, score, num_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = end - 1 not in unknown_positions
                    unknown_positions.add(end)
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + num_tokens
        return token_counts[len(text) - 1]

    return count
