"""From raw documents to a tokenised training mix.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the full output of the previous stage, and the corpus folder. Its
result is materialised in shared storage and read back, so losing an executor recomputes at most
part of one stage. Every stage but the last preserves its input schema, including any extra
columns. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket import build_session
from wagebasket.llm import jobs
from wagebasket.llm.bpe import BytePairCodec
from wagebasket.llm.mixing import cyclic_weights, mix_sources
from wagebasket.llm.near_duplicates import drop_near_duplicates
from wagebasket.llm.scratch import Scratch, write_table
from wagebasket.llm.secrets import SecretScanner
from wagebasket.llm.vocabularies import resolve_tokenizer_path
from wagebasket.sources.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus labels.

    Identical texts get the same prediction.
    """
    model = jobs.build_toxicity_model(spark, sf_dir, docs)
    return docs.filter(model.score("text") < jobs.TOXICITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the lowest id.

    Rows with no words or a null id are kept.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Other rows, including null texts, are unchanged."""
    redacted = SecretScanner(resolve_tokenizer_path(jobs.RANKS_FILE)).redact("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to match the source weights, dropping documents with no words."""
    return mix_sources(docs, cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for a null text) and the SHA-256 of the decoded text."""
    encoded = BytePairCodec(resolve_tokenizer_path(jobs.MERGES_FILE)).round_trip("text")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        F.size(encoded["token_ids"]).cast("long").alias("n_tokens"),
        encoded["token_ids"].alias("token_ids"),
        F.sha2(encoded["decoded"], 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on a corpus's documents, then write and return the result.

    Args:
        output: Output path, which must not exist yet. Defaults to a new path in shared storage.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, "corpus"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
