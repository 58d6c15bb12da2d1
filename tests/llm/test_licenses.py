"""Tests for licence scanning. The modified notices in this file are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, corpus, generate_text, table
from tests.support import get_physical_plan
from wagebasket.llm import jobs
from wagebasket.llm.licenses import FAMILY_PHRASES, LicenseTemplate, scan_licenses

NOTICE = [f"w{number}" for number in range(30)]
FUZZY_TEMPLATES = [LicenseTemplate("own", " ".join(NOTICE), tolerance=0.2)]


def brute_force(text: str | None) -> tuple[int, list[tuple]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(template.label, template.text.split()) for template in FAMILY_PHRASES]
    spans = [
        (start, start + len(phrase), label, 1.0)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), spans


def collect_license_spans(spark, texts, *templates) -> list[list]:
    return [
        row.spans
        for row in sorted(scan_licenses(corpus(spark, texts), *templates).collect())
    ]


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(0)
    words = "cc CC by BY all rights reserved RİGHTS general public license é".split()
    separators = [" ", " ", " ", "-", "_", ".\n", "", "\u00a0"]
    parts = [word + separator for word in words for separator in separators]
    random_texts = ["".join(rng.choices(parts, k=99)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "cc by cc by",
        "cc",
        generate_text(0, 300_000) + " All rights reserved",
    ]
    actual = sorted(scan_licenses(corpus(spark, texts), FAMILY_PHRASES).collect())
    assert [row[1:] for row in actual] == [*map(brute_force, texts)]


def test_fuzzy_matches_on_adjacent_diagonals_merge_into_one_span(spark):
    filler = ["some", "words", "before"]
    cases = {
        "added": (
            [*filler, *NOTICE[:9], "x", "y", *NOTICE[9:20], "z", *NOTICE[20:]],
            [(3, 36, 3)],
        ),
        "dropped": ([*NOTICE[:10], *NOTICE[13:], *filler], [(0, 27, 3)]),
        "changed at the ends": (
            [*filler, "w0", "x", *NOTICE[2:29], "y", *filler],
            [(3, 33, 2)],
        ),
        "cut off": (NOTICE[2:26], [(0, 24, 6)]),
        "twice": (NOTICE * 2, [(0, 30, 0), (30, 60, 0)]),
        "too many edits": (NOTICE[:23], []),
        "out of order": (
            [*NOTICE[:9], *NOTICE[14:19], *NOTICE[9:14], *NOTICE[19:]],
            [],
        ),
        "far apart": ([*NOTICE[:15], *filler * 20, *NOTICE[15:]], []),
    }
    actual = collect_license_spans(
        spark, [" ".join(words) for words, _ in cases.values()], FUZZY_TEMPLATES
    )
    assert dict(zip(cases, actual, strict=True)) == {
        name: [(start, end, "own", 1 - edits / 30) for start, end, edits in spans]
        for name, (_, spans) in cases.items()
    }


def test_detects_reworded_mit_notice(spark):
    text = (
        "# Permission is granted, free of charge, to any person or firm obtaining a copy of this\n"
        "# library and associated documentation files (the 'Software'), to deal in the Software\n"
        "# without restriction, including the right to copy."
    )
    ((span,),) = collect_license_spans(spark, [text])
    assert (span.label, span.similarity) == ("mit", 1 - 4 / 29)


def test_duplicate_ids_null_ids_and_empty_inputs(spark):
    docs = table(spark, [(1, "cc by"), (1, "cc by"), (1, "by cc"), (None, "a cc by")])
    actual = [
        (row.doc_id, row.n_words, len(row.spans))
        for row in scan_licenses(docs).collect()
    ]
    assert sorted(actual, key=repr) == [(1, 2, 0), (1, 2, 1), (None, 3, 1)]
    assert collect_license_spans(spark, []) == []
    with pytest.raises(ValueError, match="words"):
        scan_licenses(docs, [LicenseTemplate("empty", "...")])


def test_labels_sample_corpus_in_one_scan_without_python_udfs(spark, medium, documents):
    labels_df = jobs.license_labels(spark, medium)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(labels_df))
    assert get_physical_plan(labels_df).count("FileScan") == 1
    rows_by_id = {row.doc_id: row for row in labels_df.collect()}
    assert len(rows_by_id) == len(documents)
    for doc in documents:
        row, (n_words, spans) = rows_by_id[doc["doc_id"]], brute_force(doc["text"])
        starts = [span[0] for span in spans] or [None]
        base_labels = sorted({span[2] for span in spans})
        assert row[1:6] == (
            n_words,
            len(spans),
            starts[0],
            starts[-1],
            ",".join(base_labels),
        )
        assert set(base_labels) <= set(row.labels.split(","))
        assert ("mit" in row.labels) >= ("MIT License" in doc["text"])
        assert row.score == bool(row.labels)
