"""Tests for toxicity scoring on held-out texts. Insults and misspellings are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_column_function,
    corpus,
    assign_fold,
    generate_text,
    table,
)
from wagebasket.llm import jobs
from wagebasket.llm.subwords import extract_subwords
from wagebasket.llm.toxicity import TrainingConfig, train_toxicity

INSULTS = ["blockhead", "nincompoop", "dunderhead"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def count_subword_buckets(text: str) -> Counter:
    return Counter(
        int(bucket)
        for _, buckets in extract_subwords(pa.array([text]))
        for bucket in buckets
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels with an insult in every fifth text, followed by edge cases."""
    rng = random.Random(0)
    texts = [generate_text(doc_id, rng.randint(5, 200)) for doc_id in range(600)]
    texts[::5] = [f"{text} {rng.choice(INSULTS)}" for text in texts[::5]]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "no id")]
    labels = [(doc_id, int(doc_id % 5 == 0 and doc_id < 600)) for doc_id in range(700)]
    return table(spark, rows), table(
        spark, [*labels, (0, 0), (1, None), (None, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_subwords_include_whole_word_and_character_ngrams():
    # With boundary markers, "where" has five 3-grams, four 4-grams, three 5-grams and two 6-grams.
    assert sorted(count_subword_buckets("where").values()) == [1] * 15
    assert count_subword_buckets("WHERE?! Éa, where") == count_subword_buckets(
        "where"
    ) + count_subword_buckets("where") + count_subword_buckets("éa")
    assert len(count_subword_buckets("where") & count_subword_buckets("wherre")) == 7
    assert count_subword_buckets("where " * 30_000) == {
        bucket: 30_000 for bucket in count_subword_buckets("where")
    }


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    clean_texts = [generate_text(seed, 40) for seed in range(1000, 1100)]
    misspelled_texts = [
        f"{clean_texts[0]} {word}"
        for word in ("BLOKHEAD", "nincompooop!", "dunderheadz")
    ]
    scores = apply_column_function(
        spark, misspelled_texts + clean_texts, model.score("text")
    )
    assert min(scores[:3]) > 0.5
    assert max(scores[3:]) < jobs.TOXICITY_THRESHOLD


def test_score_is_softmax_of_mean_embedding_over_full_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000) + " blockhead" * 150,
        "z" * 200_000,
    ]
    embeddings = dict(zip(model.buckets.tolist(), model.vectors, strict=True))
    expected = []
    for counts in (count_subword_buckets(text or "") for text in texts):
        embedding_sum = sum(
            (counts[bucket] * embeddings[bucket] for bucket in embeddings), np.zeros(8)
        )
        clean_logit, toxic_logit = (
            embedding_sum / max(counts.total(), 1) @ model.weights + model.bias
        )
        expected.append(1 / (1 + np.exp(clean_logit - toxic_logit)))
    assert apply_column_function(spark, texts, model.score("text")) == pytest.approx(
        expected, rel=1e-4
    )
    assert expected[0] < jobs.TOXICITY_THRESHOLD
    assert expected[-2] > 2 * expected[0]


def test_training_on_capped_sample_is_independent_of_partitioning(labelled):
    config = TrainingConfig(max_examples=100, batch_examples=32)
    baseline_model = train_toxicity(*labelled, config)
    repartitioned_model = train_toxicity(
        *(df.repartition(5) for df in labelled), config
    )
    assert len(baseline_model.buckets) > 0
    assert np.array_equal(baseline_model.vectors, repartitioned_model.vectors)


def test_model_trained_without_labels_flags_nothing(spark):
    model = train_toxicity(corpus(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        max(apply_column_function(spark, [None, *INSULTS], model.score("text")))
        < jobs.TOXICITY_THRESHOLD
    )
    assert apply_column_function(spark, [], model.score("text")) == []


def test_held_out_recall_and_precision_on_sample_corpus(spark, large):
    scores = {row.doc_id: row for row in jobs.toxicity_scores(spark, large).collect()}
    assert len(scores) == pq.read_metadata(f"{large}/documents.parquet").num_rows
    for row in scores.values():
        assert (row.held_out, row.predicted) == (
            assign_fold(row.doc_id, 4) == 2,
            row.score >= 0.3,
        )
    labels = pq.read_table(f"{large}/labels.parquet").to_pylist()
    held_out = [label for label in labels if scores[label["doc_id"]].held_out]
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]].predicted) for label in held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
