"""Encode a corpus as blocks of word ids, assigned in descending order of frequency.

Word counts are pre-aggregated per block before the shuffle, so each word produces one entry per
block regardless of its frequency. Words are shuffled as 63-bit hashes. The vocabulary grows with
the corpus, so it is sharded by hash, and each block's words are routed to their shards for id lookup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagebasket.llm.compact import pack_rows, unpack_rows
from wagebasket.llm.parcels import PAYLOAD_SCHEMA, pack_shard_payloads
from wagebasket.llm.scratch import Scratch
from wagebasket.llm.texts import (
    buffers,
    binary_array_from_buffers,
    lengths_to_offsets,
    iter_slices,
    split_words,
    sanitize_text,
)

# End-of-document token, used as a sentinel in place of a word hash.
END = 0
BLOCK_BYTES = 12 << 20
# Blocks are unpacked in chunks of this many bytes, keeping the arrays small enough to be reused.
CHUNK_BYTES = 1 << 19
# Target number of word entries per vocabulary shard, summed over all blocks.
SHARD_ENTRIES = 1 << 18

_DOCUMENTS_SCHEMA = "ids array<bigint>, learned array<boolean>"
_RUNS_SCHEMA = "shard bigint, total bigint, size bigint, words binary"


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts, indexed by word id.

    N tokens have fewer than sqrt(2 N) distinct counts, so this is small enough to ship with every
    task. The last run holds the single id shared by all out-of-vocabulary words, with count 0.

    Attributes:
        shards: Number of vocabulary shards.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    shards: int

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self.first_ids[1:].searchsorted(ids, side="right")]

    @property
    def distinct(self) -> int:
        return int(self.first_ids[-1])

    @property
    def total(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])


def build_text_blocks(
    docs: DataFrame, id_column: str, text_column: str, learned: Column
) -> DataFrame:
    """Tokenize documents into blocks, each with a local ``words`` list, their ``counts`` in the
    training (``learned``) documents, and each document's packed ``tokens`` as indices into that list.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], BLOCK_BYTES):
                yield _build_text_block(batch[rows])

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
        sanitize_text(text_column).alias("text"),
    )
    schema = f"{_DOCUMENTS_SCHEMA}, n_words bigint, words binary, counts binary, tokens array<binary>"
    return texts.mapInArrow(tokenize_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def build_vocabulary(
    blocks: DataFrame, scratch: Scratch
) -> tuple[DataFrame, WordCounts]:
    """Assign ids to all words with a nonzero count, in descending order of frequency.

    The vocabulary has one row per ``shard`` and count, holding the ``words`` sorted by hash and the
    ``first_id`` of their consecutive id range.
    """
    num_shards = (blocks.agg(F.sum("n_words")).first()[0] or 0) // SHARD_ENTRIES + 1

    def shard_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            words, ((counts,), _) = _unpack_hashes(block["words"]), unpack_rows(
                block["counts"], 1
            )
            words = words[counts > 0]
            counts = counts[counts > 0]
            yield pack_shard_payloads(
                block["block"][0].as_py(), words % num_shards, [words, counts]
            )

    def merge_word_counts(payloads: pa.Table) -> pa.Table:
        (words, counts), _ = unpack_rows(payloads["parcel"].combine_chunks(), 2)
        words, inverse = np.unique(words, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        unique_totals, run_lengths = np.unique(totals, return_counts=True)
        runs = binary_array_from_buffers(
            words[totals.argsort(kind="stable")], lengths_to_offsets(run_lengths)
        )
        shard = pa.repeat(payloads["shard"][0], len(runs))
        columns = [shard, unique_totals, run_lengths, runs.cast(pa.binary())]
        return pa.table(columns, ["shard", "total", "size", "words"])

    partial_counts = blocks.select("block", "words", "counts").mapInArrow(
        shard_word_counts, PAYLOAD_SCHEMA
    )
    runs = scratch.store(
        partial_counts.groupBy("shard").applyInArrow(merge_word_counts, _RUNS_SCHEMA)
    )
    histogram = (
        runs.groupBy("total").agg(F.sum("size").alias("size")).orderBy(F.desc("total"))
    )
    counts, run_lengths = (column.to_numpy() for column in histogram.toArrow().columns)

    def exclusive_cumsum(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - F.col("size")

    count_offsets = histogram.select(
        "total", exclusive_cumsum(Window.orderBy(F.desc("total"))).alias("commoner")
    )
    tie_window = Window.partitionBy("total").orderBy("shard")
    run_offsets = runs.select(
        "total", "shard", exclusive_cumsum(tie_window).alias("tied")
    ).join(count_offsets, "total")
    first_id = (F.col("commoner") + F.col("tied")).alias("first_id")
    vocabulary = runs.join(run_offsets, ["total", "shard"]).select(
        "shard", first_id, "size", "words"
    )
    return vocabulary, WordCounts(
        lengths_to_offsets(run_lengths), np.append(counts, 0), num_shards
    )


def get_end_token_id(vocabulary: DataFrame) -> int:
    """Return the id of END, or the out-of-vocabulary id 0 if the vocabulary is empty.

    END is the smallest hash, so it is always the first word in its row.
    """
    has_end_token = F.substring("words", 1, 8) == F.lit(np.int64(END).tobytes())
    row = (
        vocabulary.filter((F.col("shard") == 0) & has_end_token)
        .select("first_id")
        .first()
    )
    return row.first_id if row else 0


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, counts: WordCounts, scratch: Scratch
) -> DataFrame:
    """Map the ``tokens`` of stored text blocks to vocabulary ids and drop the local word lists."""
    num_shards = counts.shards
    unknown_id = counts.distinct

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_row_batches(batches):
            words = _unpack_hashes(block["words"])
            block_id = block["block"][0].as_py()
            yield pack_shard_payloads(
                block_id, words % num_shards, [np.arange(len(words)), words]
            )

    def lookup_word_ids(payloads: pa.Table, runs: pa.Table) -> pa.Table:
        (local_ids, words), starts = unpack_rows(payloads["parcel"].combine_chunks(), 2)
        vocab_hashes = _unpack_hashes(runs["words"].combine_chunks())
        run_lengths = runs["size"].to_numpy()
        id_offsets = runs["first_id"].to_numpy() - lengths_to_offsets(run_lengths)[:-1]
        ids = np.append(
            id_offsets.repeat(run_lengths) + np.arange(len(vocab_hashes)), unknown_id
        )
        indices = (
            pc.index_in(words, pa.array(vocab_hashes))
            .fill_null(len(vocab_hashes))
            .to_numpy()
        )
        id_mappings = pack_rows([local_ids, ids[indices]], starts)
        return pa.table({"block": payloads["block"], "parcel": id_mappings})

    def remap_tokens(block: pa.Table, id_mappings: pa.Table) -> pa.Table:
        (local_ids, global_ids), _ = unpack_rows(
            id_mappings["parcel"].combine_chunks(), 2
        )
        ids = np.empty_like(global_ids)
        ids[local_ids] = global_ids
        chunks = _unpack_tokens(block["tokens"][0].values)
        tokens = pa.concat_arrays(
            [
                pack_rows([ids[local_tokens]], starts)
                for _, local_tokens, starts in chunks
            ]
        )
        return block.drop_columns("tokens").append_column(
            "tokens", _to_singleton_list_array(tokens)
        )

    # Salt the lookups across shard replicas when the input has far more words than the vocabulary
    # was built from.
    num_replicas = (blocks.agg(F.sum("n_words")).first()[0] or 0) // (
        num_shards * SHARD_ENTRIES
    ) + 1
    requests = blocks.select("block", "words").mapInArrow(
        build_lookup_requests, PAYLOAD_SCHEMA
    )
    requests = requests.withColumn(
        "copy", F.pmod(F.hash("block"), num_replicas)
    ).groupBy("shard", "copy")
    replicated_vocab = vocabulary.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    cogrouped = requests.cogroup(replicated_vocab.groupBy("shard", "copy"))
    id_mappings = scratch.store(
        cogrouped.applyInArrow(lookup_word_ids, "block bigint, parcel binary")
    )
    grouped_blocks = blocks.drop("n_words", "words", "counts").groupBy("block")
    schema = f"{_DOCUMENTS_SCHEMA}, block bigint, tokens array<binary>"
    return grouped_blocks.cogroup(id_mappings.groupBy("block")).applyInArrow(
        remap_tokens, schema
    )


@dataclass(frozen=True)
class TokenChunk:
    """A slice of ``rows`` from an encoded block. Token ``lengths`` include each row's trailing END."""

    block: int
    rows: np.ndarray
    ids: pa.Array
    learned: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def learned_tokens(self) -> np.ndarray:
        return self.tokens[self.learned.repeat(self.lengths)]


def iter_token_chunks(blocks: Iterator[pa.RecordBatch]) -> Iterator[TokenChunk]:
    for block in (block for batch in blocks for block in batch.to_struct_array()):
        for rows, tokens, starts in _unpack_tokens(block["tokens"].values):
            yield TokenChunk(
                block["block"].as_py(),
                np.arange(rows.start, rows.stop),
                block["ids"].values[rows],
                block["learned"].values[rows].to_numpy(zero_copy_only=False),
                np.diff(starts, append=len(tokens)),
                tokens,
            )


def _unpack_tokens(
    documents: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for rows in iter_slices(documents, CHUNK_BYTES):
        (tokens,), starts = unpack_rows(documents[rows], 1)
        yield rows, tokens, starts


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _unpack_hashes(words: pa.Array) -> np.ndarray:
    return buffers(words)[0].view(np.int64)


def _to_singleton_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _build_text_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    tokenized = split_words(texts["text"])
    words = np.append((tokenized.hashes >> 1).view(np.int64), END)
    tokens = np.insert(tokenized.codes, np.cumsum(tokenized.lengths), len(words) - 1)
    training_mask = (
        texts["learned"].to_numpy(zero_copy_only=False).repeat(tokenized.lengths + 1)
    )
    return pa.record_batch(
        {
            "ids": _to_singleton_list_array(texts["id"]),
            "learned": _to_singleton_list_array(texts["learned"]),
            "n_words": [len(words)],
            "words": [words.tobytes()],
            "counts": pack_rows(
                [np.bincount(tokens[training_mask], minlength=len(words))]
            ),
            "tokens": _to_singleton_list_array(
                pack_rows([tokens], lengths_to_offsets(tokenized.lengths + 1)[:-1])
            ),
        }
    )
