"""Jobs that run each operator with its production settings on the full tables of a corpus.

The corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id, embedding). Large outputs are
summarised as counts and digests, which are sufficient to compare two runs.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.llm.bpe import ID_TYPE, BytePairCodec
from wagebasket.llm.exact_search import exact_top_k
from wagebasket.llm.language_model import score_corpus
from wagebasket.llm.licenses import FAMILY_PHRASES, scan_licenses
from wagebasket.llm.mixing import cyclic_weights, plan_mix
from wagebasket.llm.near_duplicates import find_near_duplicates
from wagebasket.llm.secrets import RULES, SecretScanner
from wagebasket.llm.token_counts import UnigramVocabulary, count_tokens
from wagebasket.llm.toxicity import ToxicityModel, train_toxicity
from wagebasket.llm.vantage_search import nearest_neighbours
from wagebasket.llm.vocabularies import resolve_tokenizer_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
MERGES_FILE = "word_bpe_49k.json"

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3

Folder = str | Path | None


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory on any Spark-supported file system."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def secret_findings(
    spark: SparkSession, corpus: str, tokenizers: Folder = None
) -> DataFrame:
    """Return each document's secret count per fixed rule, a digest of those spans and all spans."""
    scanner = SecretScanner(resolve_tokenizer_path(RANKS_FILE, tokenizers))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: str | Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, corpus, "documents")
    return docs.select("doc_id", scanner.spans("text").alias("found")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        F.sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def exact_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the exact top 5 neighbours by integer inner product for every 50th vector id."""
    vectors = read_table(spark, corpus, "embeddings")
    return exact_top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicates at 85% similarity of 3-word shingles and flag the documents to keep."""
    return find_near_duplicates(
        read_table(spark, corpus, "documents"), words=3, percent=85
    )


def token_counts(
    spark: SparkSession, corpus: str, tokenizers: Folder = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizers)
    )
    docs = read_table(spark, corpus, "documents")
    return docs.select("doc_id", count_tokens("text", vocabulary).alias("n_tokens"))


def approximate_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by tree search for every 20th vector id."""
    vectors = read_table(spark, corpus, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20, factor=6
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Plan the words to sample per document for a corpus-sized mix with source weights 5, 2, 1."""
    docs = read_table(spark, corpus, "documents")
    plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's family phrase positions, licence labels and highest similarity."""
    family_labels = [template.label for template in FAMILY_PHRASES]
    family_spans = F.filter("spans", lambda span: span["label"].isin(family_labels))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return scan_licenses(read_table(spark, corpus, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_spans).cast("long").alias("n_base"),
        F.array_min(family_spans["start"]).alias("first_word"),
        F.array_max(family_spans["start"]).alias("last_word"),
        format_labels(family_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def build_toxicity_model(
    spark: SparkSession, corpus: str, docs: DataFrame
) -> ToxicityModel:
    """Train a toxicity model, holding out a quarter of the labels for evaluation."""
    labels = read_table(spark, corpus, "labels")
    return train_toxicity(docs, labels.filter(~_in_fold(2, of=4)))


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, corpus, "documents")
    score = build_toxicity_model(spark, corpus, docs).score("text")
    scored = docs.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def token_digests(
    spark: SparkSession, corpus: str, tokenizers: Folder = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(MERGES_FILE, tokenizers))
    docs = read_table(spark, corpus, "documents")
    return docs.select(
        "doc_id", codec.round_trip("text", packed=True).alias("coded")
    ).select(
        "doc_id",
        (F.length("coded.token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def language_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Train on 80% of the corpus and return per-document unigram and trigram log10 probability."""
    scores = score_corpus(
        read_table(spark, corpus, "documents"), learn_from=~_in_fold(1, of=5)
    )
    return scores.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
