"""Train a word trigram model on a full corpus and score texts with it.

All trigrams are counted without pruning. The model is split into shards of bounded size, each
stored as an Elias-Fano trie file in a shared directory. It grows with the corpus and is never
broadcast. For scoring, trigrams are shuffled to their shards as packed payloads, and the partial
sums are then aggregated per document. See :mod:`wagebasket.llm.trigrams` for the smoothing.

Texts are split on ASCII whitespace, with A-Z lowercased and one END token per text. Texts are never
truncated; a null or empty text is a single END. Each row is a separate document, even if its
integer id is duplicated or null. Other columns are ignored. Empty input returns no rows, and a
model trained on no data assigns every text a log probability of 0.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.compact import pack_rows, unpack_rows
from wagebasket.llm.ngram_trie import (
    Level,
    LevelNodes,
    build_trie_levels,
    open_trie,
    write_trie,
)
from wagebasket.llm.parcels import PAYLOAD_SCHEMA, pack_shard_payloads
from wagebasket.llm.scratch import Scratch, write_table
from wagebasket.llm.texts import lengths_to_offsets, iter_slices
from wagebasket.llm.trigrams import (
    HOT_PAIR_ID_LIMIT,
    QUANTIZATION_STEP,
    TrigramModel,
    encode_pair_keys,
    build_trigram_paths,
)
from wagebasket.llm.word_blocks import (
    WordCounts,
    get_end_token_id,
    encode_blocks,
    iter_token_chunks,
    build_vocabulary,
    build_text_blocks,
)
from wagebasket.sources.folders import Folder
from wagebasket.sources.workspace import checkpoint

PRIOR = 8.0
SHARD_TOKENS = 1 << 19

Batches = Iterator[pa.RecordBatch]

_PAYLOAD_BYTES = 3 << 20
_MAX_UNMERGED_TRIGRAMS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model stored in a directory that all executors can access via Spark and PyArrow."""

    folder: str
    trigrams: TrigramModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        prior: float = PRIOR,
        shard_tokens: int = SHARD_TOKENS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "LanguageModel":
        """Train on all documents and save the model to a new directory.

        Args:
            prior: Smoothing weight that each n-gram order gives to the next lower order.
            shard_tokens: Number of training tokens per shard. Does not affect scores.
        """
        with Scratch(docs.sparkSession, "language-model") as scratch:
            texts = build_text_blocks(docs, id_column, text_column, F.lit(True))
            return _train_model(texts, folder, prior, shard_tokens, scratch)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a saved model. Raises FileNotFoundError if training did not complete."""
        model_json = Folder(spark, folder).marker("model.json")
        if model_json is None:
            raise FileNotFoundError(f"{folder} holds no finished language model")
        metadata = json.loads(model_json, object_hook=_lists_to_arrays)
        return cls(
            folder,
            TrigramModel(**{**metadata, "words": WordCounts(**metadata["words"])}),
        )

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, ``n_known``, ``train_tokens`` and two log10
        probabilities: ``base_score`` (unigram) and ``score`` (trigram).
        """
        spark = docs.sparkSession
        with Scratch(spark, "language-scores") as scratch:
            texts = scratch.store(
                build_text_blocks(docs, id_column, text_column, F.lit(False))
            )
            vocabulary = spark.read.parquet(f"{self.folder}/vocabulary")
            blocks = encode_blocks(texts, vocabulary, self.trigrams.words, scratch)
            return self._score(scratch.store(blocks), id_column, scratch).drop(
                "learned"
            )

    def _build(self, blocks: DataFrame, scratch: Scratch) -> None:
        """Count trigrams per block, then merge the counts and write one trie per shard."""
        model = self.trigrams
        model_uri = Folder(blocks.sparkSession, self.folder).uri()

        def count_trigrams(batches: Batches) -> Batches:
            for chunk in iter_token_chunks(batches):
                counts = _flatten_trie(
                    *_merge_trigram_counts(
                        [*build_trigram_paths(chunk.learned_tokens(), model.end), None]
                    )
                )
                yield pack_shard_payloads(
                    chunk.block, model.shard_of(*counts[:3]), counts
                )

        def write_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            buffer, n_unmerged = [], 0
            for batch in batches:
                if n_unmerged > _MAX_UNMERGED_TRIGRAMS:
                    buffer = [_flatten_trie(*_merge_trigram_counts(np.hstack(buffer)))]
                    n_unmerged = 0
                buffer.append(unpack_rows(batch["parcel"].drop_null(), 4)[0])
                n_unmerged += buffer[-1].shape[1]
            write_trie(
                model.build(*_merge_trigram_counts(np.hstack(buffer))),
                _shard_path(model_uri, key[0].as_py()),
            )
            yield pa.record_batch({"shard": [key[0].as_py()]})

        all_shards = blocks.sparkSession.range(model.shards).toDF("shard")
        payloads = blocks.mapInArrow(count_trigrams, PAYLOAD_SCHEMA).unionByName(
            all_shards, True
        )
        scratch.store(
            payloads.groupBy("shard").applyInArrow(write_shard, "shard bigint")
        )

    def _score(self, blocks: DataFrame, id_column: str, scratch: Scratch) -> DataFrame:
        model = self.trigrams
        model_uri = Folder(blocks.sparkSession, self.folder).uri()

        def build_requests(batches: Batches) -> Batches:
            for chunk in iter_token_chunks(batches):
                paths = build_trigram_paths(chunk.tokens, model.end)
                rows = chunk.rows.repeat(chunk.lengths)
                yield pack_shard_payloads(
                    chunk.block, model.shard_of(*paths), paths, rising=rows
                )

        def score_requests(batches: Batches) -> Batches:
            open_cached_trie = lru_cache(1)(open_trie)
            for batch in batches:
                shards, starts = np.unique(batch["shard"], return_index=True)
                for shard, start, stop in zip(
                    shards, starts, [*starts[1:], None], strict=True
                ):
                    trie = open_cached_trie(_shard_path(model_uri, shard))
                    payloads = batch[start:stop]
                    for row_slice in iter_slices(payloads["parcel"], _PAYLOAD_BYTES):
                        yield _score_payloads(payloads[row_slice], model, trie)

        def sum_scores(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            partial_sums = np.hstack(
                [_unpack_document_sums(batch["parcel"]) for batch in batches]
            )
            scores = QUANTIZATION_STEP * np.bincount(*partial_sums)
            yield pa.record_batch({"block": [key[0].as_py()], "scores": [scores]})

        # Payloads are scored independently, so Spark can split the partition of a skewed shard.
        requests = blocks.mapInArrow(build_requests, PAYLOAD_SCHEMA).hint(
            "rebalance", "shard"
        )
        responses = requests.sortWithinPartitions("shard").mapInArrow(
            score_requests, PAYLOAD_SCHEMA
        )
        scores = responses.groupBy("block").applyInArrow(
            sum_scores, "block bigint, scores array<double>"
        )
        scores = scratch.store(
            scores.select("block", F.posexplode("scores").alias("row", "score"))
        )
        scored = _compute_unigram_scores(blocks, model).join(scores, ["block", "row"])
        return checkpoint(
            scored.drop("block", "row").withColumnRenamed("id", id_column)
        )


def score_corpus(
    docs: DataFrame,
    learn_from: Column,
    prior: float = PRIOR,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows matching ``learn_from`` and score all rows, scanning the input once.

    Returns the columns of :meth:`LanguageModel.score` plus ``learned``, which flags training rows.
    """
    with Scratch(docs.sparkSession, "language-model") as scratch:
        texts = build_text_blocks(docs, id_column, text_column, learn_from)
        model, blocks = _train_model(
            texts, scratch.new_path(), prior, shard_tokens, scratch
        )
        return model._score(blocks, id_column, scratch)


def _train_model(
    texts: DataFrame, folder: str, prior: float, shard_tokens: int, scratch: Scratch
) -> tuple[LanguageModel, DataFrame]:
    """Train and save a model, returning it with the text blocks encoded using its vocabulary."""
    if prior <= 0 or shard_tokens < 1:
        raise ValueError("prior and shard_tokens must be positive")
    spark = texts.sparkSession
    with Scratch(spark, "words") as vocab_scratch:
        texts = vocab_scratch.store(texts)
        vocabulary, word_counts = build_vocabulary(texts, vocab_scratch)
        vocabulary = write_table(vocabulary, f"{folder}/vocabulary")
        blocks = scratch.store(
            encode_blocks(texts, vocabulary, word_counts, vocab_scratch)
        )
    n_shards = max(1, math.ceil(word_counts.total / shard_tokens))
    trigrams = TrigramModel(word_counts, get_end_token_id(vocabulary), prior, n_shards)
    model = LanguageModel(folder, _with_hot_pairs(trigrams, blocks, shard_tokens // 2))
    model._build(blocks, scratch)
    model_json = json.dumps(asdict(model.trigrams), default=np.ndarray.tolist)
    Folder(spark, folder).mark("model.json", model_json)
    return model, blocks


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shards/{shard // 1000}/{shard}.arrow"


def _lists_to_arrays(fields: dict) -> dict:
    return {
        k: np.array(v, np.int64) if isinstance(v, list) else v
        for k, v in fields.items()
    }


def _with_hot_pairs(
    model: TrigramModel, blocks: DataFrame, threshold: int
) -> TrigramModel:
    """Return the model with hot keys for word pairs that occur more than ``threshold`` times.

    Only words that exceed the threshold themselves can be part of a hot pair.
    """
    id_limit = min(
        model.words.first_ids[np.count_nonzero(model.words.counts > threshold)],
        HOT_PAIR_ID_LIMIT,
    )

    def count_pairs(batches: Batches) -> Batches:
        for chunk in iter_token_chunks(batches):
            tokens = chunk.learned_tokens()
            pair_ends = np.flatnonzero(
                (tokens < id_limit) & np.roll(tokens < id_limit, 1)
            )
            key_counts = np.unique(
                encode_pair_keys(tokens[pair_ends], tokens[pair_ends - 1]),
                return_counts=True,
            )
            yield pa.record_batch(list(key_counts), ["key", "count"])

    if not id_limit:
        return model
    counts = blocks.mapInArrow(count_pairs, "key bigint, count bigint")
    pairs = (
        counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > threshold)
    )
    hot_pairs = (
        pairs.orderBy(F.desc("count"), "key")
        .limit(HOT_PAIR_ID_LIMIT)
        .toArrow()
        .sort_by("key")
    )
    return replace(
        model,
        hot_keys=hot_pairs["key"].to_numpy(),
        hot_counts=hot_pairs["count"].to_numpy(),
    )


def _merge_trigram_counts(
    columns: Sequence[np.ndarray | None],
) -> tuple[list[LevelNodes], np.ndarray]:
    """Return trie levels and per-trigram totals from columns w, v, u and count (1 if None)."""
    levels, leaves = build_trie_levels(columns[:3])
    return levels, np.bincount(leaves, columns[3]).astype(np.int64)


def _flatten_trie(levels: list[LevelNodes], counts: np.ndarray) -> list[np.ndarray]:
    unigrams, bigrams, trigrams = levels
    bigram_idx = trigrams.parents
    return [
        unigrams.words[bigrams.parents][bigram_idx],
        bigrams.words[bigram_idx],
        trigrams.words,
        counts,
    ]


def _score_payloads(
    payloads: pa.RecordBatch, model: TrigramModel, trie: list[Level]
) -> pa.RecordBatch:
    """Replace each trigram payload with a payload of its scores summed per document."""
    (*paths, row_deltas), starts = unpack_rows(payloads["parcel"], 4)
    is_doc_start = row_deltas > 0
    is_doc_start[starts] = True
    doc_starts = np.flatnonzero(is_doc_start)
    sums = np.add.reduceat(model.look_up(trie, paths), doc_starts)
    packed_sums = pack_rows(
        [row_deltas[doc_starts], 2 * np.abs(sums) + (sums < 0)],
        doc_starts.searchsorted(starts),
    )
    return payloads.set_column(2, "parcel", packed_sums)


def _unpack_document_sums(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode row indices and signed sums from the payloads built by :func:`_score_payloads`."""
    (row_deltas, sums), starts = unpack_rows(payloads, 2)
    offsets = lengths_to_offsets(row_deltas)
    rows = offsets[1:] - offsets[starts].repeat(np.diff(starts, append=len(row_deltas)))
    return rows, np.where(sums & 1, -1, 1) * (sums >> 1)


def _compute_unigram_scores(blocks: DataFrame, model: TrigramModel) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        for chunk in iter_token_chunks(batches):
            counts = model.words[chunk.tokens]
            starts = lengths_to_offsets(chunk.lengths)[:-1]
            yield pa.record_batch(
                {
                    "block": np.full(len(starts), chunk.block),
                    "row": chunk.rows,
                    "id": chunk.ids,
                    "learned": chunk.learned,
                    "n_tokens": chunk.lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "train_tokens": np.full(len(starts), model.words.total),
                    "base_score": np.add.reduceat(
                        np.log10(model.unigram(counts)), starts
                    ),
                }
            )

    return blocks.mapInArrow(
        score_batches,
        "block bigint, row bigint, id bigint, learned boolean, n_tokens bigint, n_known bigint, "
        "train_tokens bigint, base_score double",
    )
