"""Toxicity scoring with a linear softmax classifier over averaged subword embeddings.

A text is represented by the mean embedding of its words and their character n-grams, so an unseen
misspelling still shares most embeddings with the original word (Joulin et al., "Bag of Tricks
for Efficient Text Classification", 2017).

One toxic word in a long document barely affects the mean and would be masked by noise from the
other words. Spark therefore selects features first, using per-class document frequencies. Only
discriminative subwords get an embedding; the rest stay at zero. The embeddings and classifier are
then trained jointly in NumPy. Scoring uses the full text and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.scratch import Scratch
from wagebasket.llm.subwords import BUCKET_BITS, NUM_BUCKETS, extract_subwords
from wagebasket.llm.texts import (
    ArrayFunction,
    lengths_to_offsets,
    sliced_udf,
    iter_slices,
    sanitize_text,
)

# Pseudo-counts (clean, toxic) that determine the prior when a class has no labelled examples.
PRIOR_DOCUMENTS = np.array([1.0, 0.1])
# Training normalises each text to this many subwords, the length at which an occurrence weighs 1.
_NOMINAL_SUBWORDS = 4000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents to use, up to half from each class.
        max_subwords: Maximum number of subwords that get an embedding. The optimiser stores at
            most one count per example and selected subword.
        min_evidence: Minimum G statistic to select a subword; 10.83 corresponds to p = 0.001.
        min_ratio: Minimum ratio between a subword's frequencies in the two classes to select it.
        penalty: L2 regularisation strength. Multiplies half the sum of squared parameters, which
            is added to the summed log loss.
    """

    max_examples: int = 20_000
    max_subwords: int = 4_096
    min_evidence: float = 10.83
    min_ratio: float = 2.0
    dimensions: int = 8
    steps: int = 300
    batch_examples: int = 4_096
    learning_rate: float = 0.05
    penalty: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the selected subword ``buckets``, and a clean/toxic softmax."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str | Column) -> Column:
        """Return the probability that the full text is toxic, based only on its content.

        Null texts and texts without words get the score of the zero vector. As a column
        expression, it preserves other columns, duplicate rows and empty DataFrames.
        """

        def setup() -> ArrayFunction:
            # Averaging commutes with the linear layer, so precompute each subword's log odds.
            log_odds = np.zeros(NUM_BUCKETS, np.float32)
            log_odds[self.buckets] = self.vectors @ self.weights @ [-1, 1]

            def predict(texts: pa.Array) -> pa.Array:
                sums, counts = np.zeros((2, len(texts)))
                for row_idx, buckets in extract_subwords(texts):
                    sums += np.bincount(row_idx, log_odds[buckets], len(texts))
                    counts += np.bincount(row_idx, minlength=len(texts))
                logits = np.outer(sums / np.maximum(counts, 1), [0, 1]) + self.bias
                return pa.array(_softmax(logits)[:, 1])

            return predict

        return sliced_udf(setup, "double")(sanitize_text(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model to a seeded sample of the labelled documents; see :class:`TrainingConfig`.

    A document is toxic if any of its labels is non-zero. Null labels, null ids, labels without a
    matching document and other columns are ignored. Duplicate texts count once. If there are no
    toxic examples, including for empty input, every text gets the same low score.
    """
    texts_df = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    label = F.max((F.col(label_column).cast("int") != 0).cast("int")).alias("label")
    labelled_df = labels.groupBy(F.col(id_column).alias("id")).agg(label).dropna()
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        labelled_df = scratch.store(labelled_df.join(texts_df, "id", "left_semi"))
        class_counts = _count_by_class(labelled_df)
        randomised_df = labelled_df.orderBy(F.xxhash64(F.lit(config.seed), "id"), "id")
        max_per_class = config.max_examples // 2
        clean_df, toxic_df = (
            randomised_df.filter(F.col("label") == class_id).limit(max_per_class)
            for class_id in (0, 1)
        )
        sample_df = texts_df.join(F.broadcast(clean_df.union(toxic_df)), "id")
        sample_df = scratch.store(sample_df.select("text", "label").distinct())

        buckets, log_ratios = _select_subword_features(sample_df, config)
        examples = sample_df.select(
            "label",
            F.xxhash64("text").alias("draw"),
            _bag_of_subwords(buckets).alias("bag"),
        )
        examples = examples.select("label", "draw", "bag.*").toArrow()
    vectors, weights, bias = _fit(examples, log_ratios, config)
    # Correct the log odds for sampling the classes at different rates.
    bias += np.log(np.maximum(class_counts / max_per_class, 1))
    return ToxicityModel(buckets, vectors, weights, bias)


def _count_by_class(df: DataFrame) -> np.ndarray:
    return np.array(
        df.agg(*(F.count_if(F.col("label") == class_id) for class_id in (0, 1))).first()
    )


def _count_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bucket and count of each distinct subword in each text."""
    keys = [
        row_idx.astype(np.int64) << BUCKET_BITS | buckets
        for row_idx, buckets in extract_subwords(texts)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> BUCKET_BITS, keys & (NUM_BUCKETS - 1), counts


def _select_subword_features(
    sample_df: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative buckets and their toxic-to-clean log frequency ratios."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros((NUM_BUCKETS, 2), np.int32)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                row_idx, buckets, _ = _count_subwords(batch["text"][row_slice])
                flat_idx = 2 * buckets + batch["label"][row_slice].to_numpy()[row_idx]
                np.add.at(doc_counts.ravel(), flat_idx, np.int32(1))
        seen_buckets = np.flatnonzero(doc_counts.view(np.int64))
        yield pa.record_batch(
            [seen_buckets, *doc_counts[seen_buckets].T], ["bucket", "clean", "toxic"]
        )

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    n_clean, n_toxic = _count_by_class(sample_df).tolist()
    if not n_clean or not n_toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    clean = F.sum("clean")
    toxic = F.sum("toxic")
    n_total = n_clean + n_toxic
    per_class_log_likelihood = log_likelihood(clean, n_clean) + log_likelihood(
        toxic, n_toxic
    )
    counts_df = sample_df.mapInArrow(
        count_documents, "bucket bigint, clean int, toxic int"
    )
    stats_df = counts_df.groupBy("bucket").agg(
        (2 * (per_class_log_likelihood - log_likelihood(clean + toxic, n_total))).alias(
            "evidence"
        ),
        F.log((toxic / n_toxic + 1 / n_total) / (clean / n_clean + 1 / n_total)).alias(
            "ratio"
        ),
    )
    significant_df = stats_df.filter(F.col("evidence") >= config.min_evidence)
    significant_df = significant_df.filter(F.exp(F.abs("ratio")) >= config.min_ratio)
    top_features = (
        significant_df.orderBy(F.desc("evidence"), "bucket")
        .limit(config.max_subwords)
        .toArrow()
    )
    return top_features["bucket"].to_numpy(), top_features["ratio"].to_numpy()


def _bag_of_subwords(buckets: np.ndarray) -> Column:
    """Encode each text as a sparse vector over the selected ``buckets``.

    ``places`` holds indices into ``buckets``, and ``shares`` holds their frequencies relative to
    all subwords in the text.
    """

    def setup() -> ArrayFunction:
        bucket_to_feature = np.full(NUM_BUCKETS, -1, np.int32)
        bucket_to_feature[buckets] = np.arange(len(buckets))

        def encode(texts: pa.Array) -> pa.Array:
            row_idx, text_buckets, counts = _count_subwords(texts)
            is_selected = bucket_to_feature[text_buckets] >= 0
            freqs = (
                counts[is_selected] / np.bincount(row_idx, counts)[row_idx[is_selected]]
            )
            offsets = lengths_to_offsets(
                np.bincount(row_idx[is_selected], minlength=len(texts))
            )
            columns = bucket_to_feature[text_buckets[is_selected]], freqs.astype(
                np.float32
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in columns
            ]
            return pa.StructArray.from_arrays(list_arrays, ["places", "shares"])

        return encode

    return sliced_udf(setup, "places array<int>, shares array<float>")(F.col("text"))


def _fit(
    examples: pa.Table, log_ratios: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Jointly train the embeddings, weights and bias with Adam on the L2-regularised log loss."""
    rng = np.random.default_rng(config.seed)
    vectors = rng.normal(0, 0.01, (len(log_ratios), config.dimensions))
    weights = rng.normal(0, 0.1, (config.dimensions, 2))
    bias = np.log(
        np.bincount(examples["label"].to_numpy(), minlength=2) + PRIOR_DOCUMENTS
    )
    if not len(log_ratios):
        return vectors, weights, bias
    # Downweight subwords that are common in both classes to limit their effect on the mean.
    scales = (
        _NOMINAL_SUBWORDS * np.square(log_ratios / np.abs(log_ratios).max())[:, None]
    )
    examples = examples.sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    ).combine_chunks()
    num_batches = -(-examples.num_rows // config.batch_examples)
    batches = examples.to_batches(max_chunksize=-(-examples.num_rows // num_batches))

    def compute_gradients(batch: pa.RecordBatch) -> list[np.ndarray]:
        row_idx = batch["places"].value_parent_indices().to_numpy()
        feature_idx, freqs = (
            batch[name].flatten().to_numpy() for name in ("places", "shares")
        )
        subword_logits = (scales * vectors @ weights).T
        logits = [
            np.bincount(row_idx, freqs * class_logits[feature_idx], len(batch))
            for class_logits in subword_logits
        ]
        errors = (
            _softmax(np.transpose(logits) + bias) - np.eye(2)[batch["label"].to_numpy()]
        )
        errors *= examples.num_rows / len(batch)
        subword_grads = [
            np.bincount(feature_idx, freqs * class_errors[row_idx], len(vectors))
            for class_errors in errors.T
        ]
        subword_grads = scales * np.transpose(subword_grads)
        return [
            subword_grads @ weights.T + config.penalty * vectors,
            vectors.T @ subword_grads + config.penalty * weights,
            errors.sum(axis=0),
        ]

    params = [vectors, weights, bias]
    moments = [np.zeros((2, *param.shape)) for param in params]
    for step in range(1, config.steps + 1):
        lr = config.learning_rate * (1 - step / (config.steps + 1))
        grads = compute_gradients(batches[step % len(batches)])
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            params, grads, moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return scales * vectors, weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
