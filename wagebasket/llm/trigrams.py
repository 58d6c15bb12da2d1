"""Smoothing and shard assignment for the trigram language model.

The probability of word w following words u, v uses hierarchical Dirichlet smoothing (MacKay and
Peto, "A Hierarchical Dirichlet Language Model", 1995)::

    p(w)       = (c(w) + 0.5) / (N + 0.5 (V + 1))
    p(w | v)   = (c(v w)   + s(v)   p(w))     / (c(v)   + s(v))
    p(w | u v) = (c(u v w) + s(u v) p(w | v)) / (c(u v) + s(u v))

Frequent contexts are followed by more new words, so the prior strength s is
``prior * (1 + e) ** 0.75``, where e is the context's expected count given its unigram counts. The
first word of a text has END as its context.

A context's back-off weights s / (c + s) are included in the value of its last token. A text's log
probability is then a sum of one stored value per token, and the data needed for each value is
co-located with the other trigrams that end in v w.
"""

from dataclasses import dataclass, field

import numpy as np

from wagebasket.llm.ngram_trie import NOT_FOUND, Level, LevelNodes, build_trie_levels
from wagebasket.llm.texts import splitmix64
from wagebasket.llm.word_blocks import WordCounts

# Stored log10 values are integer multiples of this step.
QUANTIZATION_STEP = 1 / 64
# Upper bound on the number of hot bigrams. Any bigram above 1 / HOT_PAIR_ID_LIMIT of all tokens
# is hot, and both its words are among the HOT_PAIR_ID_LIMIT most frequent.
HOT_PAIR_ID_LIMIT = 1 << 16


def build_trigram_paths(tokens: np.ndarray, end_id: int) -> list[np.ndarray]:
    """Return the reversed trigram (w, v, u) ending at each token. Requires complete texts."""
    v = np.roll(tokens, 1)
    return [tokens, v, np.where(v == end_id, end_id, np.roll(tokens, 2))]


def encode_pair_keys(w: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Encode each pair of word ids below :data:`HOT_PAIR_ID_LIMIT` as a single integer key."""
    return w * HOT_PAIR_ID_LIMIT + v


@dataclass(frozen=True)
class TrigramModel:
    """Trigram model state shared by all tasks.

    Attributes:
        end: The id of the END token.
        hot_keys: Sorted keys of bigrams too frequent for one shard, aligned with ``hot_counts``.
    """

    words: WordCounts
    end: int
    prior: float
    shards: int
    hot_keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    hot_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for the given word counts."""
        return (counts + 0.5) / (self.words.total + 0.5 * (self.words.distinct + 1))

    def shard_of(self, w: np.ndarray, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Hash-partition trigrams by their last two words, salting hot keys with the first word."""
        key = splitmix64(w).view(np.int64) + v
        hot_idx = np.flatnonzero(self._hot_count(w, v))
        key[hot_idx] = splitmix64(key[hot_idx]).view(np.int64) + u[hot_idx]
        return splitmix64(key) % np.uint64(self.shards)

    def build(
        self, levels: list[LevelNodes], trigram_counts: np.ndarray
    ) -> list[Level]:
        """Build a shard's trie from its distinct trigrams and their counts."""
        unigrams, bigrams, trigrams = levels
        w = unigrams.words[bigrams.parents]
        v = bigrams.words
        bigram_counts = np.maximum(
            np.bincount(trigrams.parents, trigram_counts, len(v)), self._hot_count(w, v)
        )
        bigram_ratio, back_off = self._pair_terms(w, v, bigram_counts)

        c_v, bigram_idx = self.words[v], trigrams.parents
        weight = (v != self.end) / self._back_off(c_v, c_v)
        strength = self._strength(
            self._expected(self.words[trigrams.words], c_v[bigram_idx])
        )
        trigram_ratio = (
            bigram_ratio[bigram_idx] + weight[bigram_idx] * trigram_counts / strength
        )
        # Unigram values can be derived from the word id, so the first level stores none.
        return [
            Level.of(unigrams, np.zeros_like(unigrams.words)),
            Level.of(bigrams, _quantize_log_probs(bigram_ratio * back_off)),
            Level.of(
                trigrams, _quantize_log_probs(trigram_ratio * back_off[bigram_idx])
            ),
        ]

    def look_up(self, trie: list[Level], paths: list[np.ndarray]) -> np.ndarray:
        """Return the value of each path's longest known n-gram, in ``QUANTIZATION_STEP`` units."""
        (unigrams, bigrams, trigrams), leaves = build_trie_levels(paths)
        unigram_idx = trie[0].find(unigrams)
        bigram_idx = trie[1].find(
            LevelNodes(unigram_idx[bigrams.parents], bigrams.words)
        )
        trigram_idx = trie[2].find(
            LevelNodes(bigram_idx[trigrams.parents], trigrams.words)
        )

        values = np.empty(len(bigram_idx), np.int64)
        unseen = bigram_idx == NOT_FOUND
        w = unigrams.words[bigrams.parents[unseen]]
        v = bigrams.words[unseen]
        values[unseen] = _quantize_log_probs(
            np.multiply(*self._pair_terms(w, v, self._hot_count(w, v)))
        )
        values[~unseen] = trie[1].values(bigram_idx[~unseen])
        values = values[trigrams.parents]
        values[trigram_idx != NOT_FOUND] = trie[2].values(
            trigram_idx[trigram_idx != NOT_FOUND]
        )
        return values[leaves]

    def _pair_terms(
        self, w: np.ndarray, v: np.ndarray, bigram_counts: np.ndarray
    ) -> tuple:
        """Return p(w | v) without v's back-off weight, and the combined weight of w and v w."""
        c_w, c_v = self.words[w], self.words[v]
        bigram_back_off = self._back_off(
            bigram_counts * (w != self.end), self._expected(c_v, c_w)
        )
        bigram_ratio = self.unigram(c_w) + bigram_counts / self._strength(c_v)
        return bigram_ratio, bigram_back_off * self._back_off(c_w, c_w)

    def _expected(
        self, first_counts: np.ndarray, second_counts: np.ndarray
    ) -> np.ndarray:
        return first_counts / max(self.words.total, 1) * second_counts

    def _strength(self, expected: np.ndarray) -> np.ndarray:
        root = np.sqrt(1 + expected)
        return self.prior * root * np.sqrt(root)

    def _back_off(self, count: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + count / self._strength(expected))

    def _hot_count(self, w: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Return each bigram's count if it is a hot key, or 0 otherwise."""
        counts = np.zeros(len(w), np.int64)
        if len(self.hot_keys):
            candidate_idx = np.flatnonzero(
                (w <= self.hot_keys[-1] // HOT_PAIR_ID_LIMIT) & (v < HOT_PAIR_ID_LIMIT)
            )
            keys = encode_pair_keys(w[candidate_idx], v[candidate_idx])
            key_idx = self.hot_keys[:-1].searchsorted(keys)
            counts[candidate_idx] = self.hot_counts[key_idx] * (
                self.hot_keys[key_idx] == keys
            )
        return counts


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / QUANTIZATION_STEP).astype(np.int64)
