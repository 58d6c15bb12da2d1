"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, apply_column_function, generate_text
from wagebasket.llm import jobs
from wagebasket.llm.secrets import SecretScanner
from wagebasket.llm.vocabularies import resolve_tokenizer_path

FAKE_API_KEY = "q8Zr2LxV9mKd4TfW7bNc1YhJ"
HEX_DIGEST = hashlib.sha1(b"made up").hexdigest()
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def scanner() -> SecretScanner:
    return SecretScanner(resolve_tokenizer_path(jobs.RANKS_FILE))


def rule_spans(text: str | None) -> list[tuple]:
    rules = [
        ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_random_strings(spark, scanner, texts) -> list[list[str]]:
    texts_with_spans = zip(
        texts, apply_column_function(spark, texts, scanner.spans("text")), strict=True
    )
    return [
        [text[s.start : s.end] for s in spans if s.kind == "random"]
        for text, spans in texts_with_spans
    ]


def test_rules_match_reference_regexes(spark, scanner):
    parts = "token|PassWord|api_key|ſecret|to\u212aen|:|=| |'|\"|abcde|f|AKIA|é".split(
        "|"
    )
    parts.append("\U0001f600")
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices([*parts, "ABCDEFG1", HEX_DIGEST[:12]], k=60))
        for _ in range(1500)
    ]
    boundary_texts = [
        "token:token:abcdefg",
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "0" * 23,
        "0" * 24,
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, *boundary_texts, f'token = "{HEX_DIGEST}"']
    findings = apply_column_function(spark, texts, scanner.spans("text"))
    rule_findings = [
        [span for span in spans if span.kind != "random"] for spans in findings
    ]
    assert rule_findings == [*map(rule_spans, texts)]
    assert findings[-1] == [("assign", 0, 49), ("hex", 9, 49), ("random", 9, 49)]
    assert findings[: len(EDGE_CASE_TEXTS)] == [[]] * len(EDGE_CASE_TEXTS)


def test_detects_random_keys_without_a_matching_rule(spark, scanner):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(16, 64))) for _ in range(500)]
    findings = find_random_strings(
        spark, scanner, [f"přístup \U0001f511 {key}." for key in keys]
    )
    assert (
        sum(matches == [key] for matches, key in zip(findings, keys, strict=True))
        >= 495
    )


def test_redacts_single_case_keys_but_not_rare_words(spark, scanner):
    # The keys and words are synthetic test data.
    keys = ["xkqzjvwpfhgtrbnmcdlsqwzx", "qzxv-kjwp-fhgt-rbnm"]
    keys += [key.upper() for key in keys]
    keys += [f"customers/settings/notifications/unsubscribe/{key}" for key in keys]
    words = [
        "einpfauaueinchpf",
        "SCHCHSTSCHUNGAUPF",
        "ouviviouauxtreai",
        "xxxx-xxxx-xxxx-xxxx",
    ]
    redacted = apply_column_function(spark, [*keys, *words], scanner.redact("text"))
    assert redacted == ["[SECRET]"] * len(keys) + words


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, string.ascii_uppercase])
def test_detects_single_case_random_keys(spark, scanner, alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(16, 64))) for _ in range(500)]
    findings = find_random_strings(spark, scanner, [f"use {key}." for key in keys])
    assert (
        sum(matches == [key] for matches, key in zip(findings, keys, strict=True))
        >= 475
    )


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark, scanner):
    texts = [
        "3f2b8c1e-9d4a-4e7b-a6c5-1b0d9e8f7a6c and users/3F2B8C1E-9D4A-4E7B-A6C5-1B0D9E8F7A6C/edit",
        f"commit {HEX_DIGEST}, SHA1: {HEX_DIGEST.upper()}, example.org/a/b/commit/{HEX_DIGEST}",
        f'integrity="sha384-{FAKE_API_KEY}{FAKE_API_KEY}=="',
        "getElementsByTagName XMLHttpRequestHandler MAX_RETRY_COUNT_2 lib/x86_64/site-packages",
        "2024-06-01T12-30-00Z 4000123412341234 Donaudampfschifffahrtsgesellschaft "
        + "-" * 40,
    ]
    assert find_random_strings(spark, scanner, texts) == [[]] * len(texts)


def test_scanner_respects_threshold_and_allowlist(spark):
    ranks_path = resolve_tokenizer_path(jobs.RANKS_FILE)
    assert find_random_strings(
        spark, SecretScanner(ranks_path, max_chars_per_token=1), [FAKE_API_KEY]
    ) == [[]]
    allowlist_scanner = SecretScanner(ranks_path, allowed={FAKE_API_KEY})
    assert find_random_strings(
        spark, allowlist_scanner, [FAKE_API_KEY, FAKE_API_KEY[::-1]]
    ) == [[], [FAKE_API_KEY[::-1]]]


def test_redaction_merges_overlapping_spans_and_scans_long_texts_fully(spark, scanner):
    long_text = generate_text(0, 300_000) + " " + "z" * 1_000_000
    texts = [
        f'é token = "{HEX_DIGEST}" and {FAKE_API_KEY}',
        f"{long_text} {FAKE_API_KEY}",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        'é token = "[SECRET]" and [SECRET]',
        f"{long_text} [SECRET]",
        *EDGE_CASE_TEXTS,
    ]
    assert apply_column_function(spark, texts, scanner.redact("text")) == expected
    assert apply_column_function(spark, [], scanner.redact("text")) == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark, scanner):
    invalid_utf8 = F.lit(b"\xff " + FAKE_API_KEY.encode()).cast("string")
    assert apply_column_function(spark, [""], scanner.spans(invalid_utf8)) == [
        [("random", 2, 26)]
    ]


def test_reports_full_assignment_but_redacts_only_the_value(spark, scanner, tmp_path):
    # These credentials are fake.
    texts = [
        "\U0001f511 PassWord' : 'abcdef', token=short",
        "0" * 23 + "apikey=AKIA" + "A" * 16,
    ]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        ((1, 0, 0), "assign:2:21"),
        ((1, 1, 1), "hex:0:24,assign:23:50,access:30:50"),
    ]
    assert sorted(
        row[:5] for row in jobs.secret_findings(spark, str(tmp_path)).collect()
    ) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, (counts, spans) in enumerate(expected)
    ]
    redacted = apply_column_function(spark, texts[:1], scanner.redact("text"))
    assert redacted == ["\U0001f511 PassWord' : '[SECRET]', token=short"]


def test_secret_findings_on_sample_corpus(spark, medium, documents):
    findings_by_id = {
        row.doc_id: row for row in jobs.secret_findings(spark, medium).collect()
    }
    assert len(findings_by_id) == len(documents)
    for doc in documents:
        row, spans = findings_by_id[doc["doc_id"]], rule_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)
    assert any("random" in row.spans for row in findings_by_id.values())
