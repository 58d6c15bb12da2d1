"""Tests for the trigram model and its compact arrays against naive reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    assign_fold,
    generate_text,
    table,
    words_of,
)
from wagebasket.llm import jobs, word_blocks
from wagebasket.llm.compact import EliasFano, pack_rows, unpack_rows
from wagebasket.llm.language_model import PRIOR, LanguageModel, score_corpus
from wagebasket.llm.trigrams import QUANTIZATION_STEP

END = None


class ReferenceModel:
    """Dictionary-based model with the same smoothing, but no precomputed terms or quantization."""

    def __init__(self, texts) -> None:
        self.counts = Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)

    @staticmethod
    def grams(text: str | None) -> list[tuple]:
        tokens = (END, *words_of(text), END)
        return [tokens[max(0, i - 2) : i + 1] for i in range(1, len(tokens))]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        expected = self.total * math.prod(
            self.counts[word,] / self.total for word in ngram[:-1]
        )
        prior_strength = PRIOR * (1 + expected) ** 0.75
        smoothed_count = self.counts[ngram] + prior_strength * self.probability(
            ngram[1:]
        )
        return smoothed_count / (self.counts[ngram[:-1]] + prior_strength)

    def check(self, row, text: str | None) -> None:
        ngrams = self.grams(text)
        n_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(ngrams),
            n_known,
            self.total,
        )
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert row.score == pytest.approx(
            score, abs=len(ngrams) * QUANTIZATION_STEP / 2
        )


def test_edge_case_scores_are_independent_of_shard_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(word_blocks, "SHARD_ENTRIES", 500)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300).replace("a ", "a of the ") for seed in range(20)),
    ]
    unseen_texts = [
        "unseen words only",
        "unseen of the unseen",
        "the of",
        generate_text(50, 60_000),
    ]
    short_texts = [
        " ".join(train_texts[-1].split()[start : start + 3]) for start in range(100)
    ]
    texts = train_texts + unseen_texts + short_texts
    reference = ReferenceModel(train_texts)

    LanguageModel.train(
        corpus(spark, train_texts), str(tmp_path / "model"), shard_tokens=300
    )
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert model.trigrams.shards > 20
    assert model.trigrams.words.shards > 3
    assert model.trigrams.hot_counts.tolist() == [reference.counts["of", "the"]]
    sharded_scores = sorted(model.score(corpus(spark, texts)).collect())
    for row, text in zip(sharded_scores, texts, strict=True):
        reference.check(row, text)

    unsharded_df = score_corpus(
        corpus(spark, texts).repartition(3), F.col("doc_id") < len(train_texts)
    )
    assert sorted(unsharded_df.drop("learned").collect()) == sharded_scores


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel([generate_text(seed, 200) for seed in range(5)] + [""])
    for context in [
        (END,),
        (END, "ba"),
        reference.grams(generate_text(0, 200))[9][:2],
        ("new", "ba"),
    ]:
        total = sum(
            reference.probability((*context, word))
            for word in [*reference.words, "new"]
        )
        assert total == pytest.approx(1)


def test_sample_corpus_scores_match_reference(spark, medium, documents):
    reference = ReferenceModel(
        doc["text"] for doc in documents if assign_fold(doc["doc_id"], 5) != 1
    )
    scores = {row.doc_id: row for row in jobs.language_scores(spark, medium).collect()}
    assert len(scores) == len(documents)
    for doc in documents:
        assert scores[doc["doc_id"]].held_out == (assign_fold(doc["doc_id"], 5) == 1)
        reference.check(scores[doc["doc_id"]], doc["text"])
    assert (
        sum(row.score - row.base_score for row in scores.values() if row.held_out) > 0
    )


def test_empty_training_set_empty_corpus_and_missing_model(spark, tmp_path):
    docs = table(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    scores = score_corpus(docs, F.lit(None).cast("boolean")).collect()
    assert Counter(scores) == {
        (None, False, 3, 0, 0, 0, 0): 1,
        (1, False, 3, 0, 0, 0, 0): 2,
    }
    assert score_corpus(corpus(spark, []), F.lit(True)).collect() == []
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**60), min_size=1), st.data())
def test_elias_fano_access_and_successors(values, data):
    values = np.sort(values)
    sequence = EliasFano.of(values)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    queries = np.concatenate([values, values + 1, values // 2, [2**62]])
    expected = start + values[start:stop].searchsorted(queries)
    assert np.array_equal(sequence.successor(queries, start, stop), expected)


def test_elias_fano_stays_within_space_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * sum(part.nbytes for part in EliasFano.of(values).parts) <= 12.01 * len(
        values
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(0, 2**63 - 1))),
    st.integers(1, 5000),
)
def test_pack_rows_round_trip(rows, repeats):
    columns = np.array(rows * repeats, np.int64).reshape(-1, 2).T
    starts = np.arange(0, columns.shape[1], 3)
    unpacked, unpacked_starts = unpack_rows(pack_rows(columns, starts), 2)
    assert np.array_equal(unpacked, columns)
    assert np.array_equal(unpacked_starts, starts)
