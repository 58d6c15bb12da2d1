"""Per-stage and end-to-end pipeline tests. The toxic text and the credential are synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_fold,
    generate_text,
    table,
    words_of,
)
from wagebasket.llm import jobs
from wagebasket.llm.vocabularies import resolve_tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
TOXIC_IDS = set(range(0, 300, 5))
DUPLICATE_IDS = {301, 302}
SECRET_DOC_ID = 303


def write_corpus(spark, folder, docs, labels) -> str:
    table(spark, docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = [
        generate_text(doc_id, 40 + doc_id % 50) + " nincompoop" * (doc_id in TOXIC_IDS)
        for doc_id in range(301)
    ]
    texts += [
        texts[1],
        f"{texts[2]} more",
        f"{generate_text(999, 50_000)} password: hunter2hunter2",
    ]
    texts += EDGE_CASE_TEXTS
    docs = [
        (doc_id, text, "en", "abc"[doc_id % 3], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[3], (None, None, None, None, None), (None, "no id", None, None, None)]
    # All held-out labels are flipped, which must not affect the result.
    labels = [
        (doc_id, int((doc_id in TOXIC_IDS) != (assign_fold(doc_id, 4) == 2)))
        for doc_id in range(250)
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs, labels)


@pytest.fixture(scope="module")
def results(spark, folder) -> dict[str, list]:
    """Collect the input rows and the output rows of each stage."""
    docs = jobs.read_table(spark, folder, "documents")
    rows_by_stage = {"documents": docs.collect()}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def get_removed_ids(before: list, after: list) -> list[int]:
    return sorted(row.doc_id for row in (Counter(before) - Counter(after)).elements())


def test_toxicity_filter_removes_only_toxic_documents(results):
    assert get_removed_ids(results["documents"], results["toxicity"]) == sorted(
        TOXIC_IDS
    )


def test_deduplication_keeps_one_document_per_group(results):
    duplicate_edge_case_id = (
        SECRET_DOC_ID + 2 + EDGE_CASE_TEXTS.index("Same text twice.")
    )
    removed_ids = get_removed_ids(results["toxicity"], results["near_duplicates"])
    assert removed_ids == [3, *sorted(DUPLICATE_IDS), duplicate_edge_case_id]


def test_redaction_changes_only_the_document_with_a_secret(results):
    assert get_removed_ids(results["near_duplicates"], results["secrets"]) == [
        SECRET_DOC_ID
    ]
    (row,) = Counter(results["secrets"]) - Counter(results["near_duplicates"])
    assert row.text.endswith(" password: [SECRET]")
    assert row.n_chars == len(row.text)


def test_mixing_upsamples_small_sources(results):
    assert set(results["mixing"]) <= set(results["secrets"])
    sizes = Counter(
        row.source for row in results["secrets"] for _ in words_of(row.text)
    )
    sampled_sizes = Counter(
        row.source for row in results["mixing"] for _ in words_of(row.text)
    )
    assert (sampled_sizes[None], sampled_sizes["b"]) == (
        3 * sizes[None],
        3 * sizes["b"],
    )
    assert sampled_sizes["c"] == pytest.approx(
        (sizes.total() - sampled_sizes[None] - sampled_sizes["b"]) / 6, abs=0.5
    )


def test_pipeline_encodes_every_mixed_row(spark, folder, results):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.MERGES_FILE)))
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text).ids) for row in results["mixing"]
    )
    for encoded in (results["encoding"], corpus_pipeline.run(spark, folder).collect()):
        assert Counter((row.doc_id, *row.token_ids) for row in encoded) == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
