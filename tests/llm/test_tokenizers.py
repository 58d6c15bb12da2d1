"""Tests for token counting and byte-pair encoding, using the tokenizers library as a reference."""

import hashlib
import json
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpora import EDGE_CASE_TEXTS, apply_column_function, generate_text
from tests.support import get_physical_plan
from wagebasket.llm import jobs, merges
from wagebasket.llm.bpe import BytePairCodec
from wagebasket.llm.pre_tokens import WordPreTokenizer
from wagebasket.llm.token_counts import UnigramVocabulary, count_tokens
from wagebasket.llm.vocabularies import resolve_tokenizer_path

LONG_TEXTS = [
    generate_text(0, 40_000),
    "a" * 50_001,
    generate_text(1, 8_000).replace(" ", ""),
    " " * 5_000,
]


def generate_garbled_texts(parts, count: int, max_parts: int = 30) -> list[str]:
    """Generate deliberately garbled test strings by concatenating randomly chosen parts."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(parts, k=rng.randint(1, max_parts))) for _ in range(count)
    ]


def unigram(vocabulary: UnigramVocabulary) -> models.Unigram:
    byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)] * vocabulary.byte_fallback
    pieces = [
        *((piece, 0.0) for piece in ["<unk>", *byte_pieces]),
        *vocabulary.scores.items(),
    ]
    return models.Unigram(pieces, 0, vocabulary.byte_fallback)


@pytest.fixture(scope="module")
def library_count():
    path = resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE)
    model = unigram(UnigramVocabulary.from_sentencepiece(path))
    normalise = SentencePieceProcessor(model_file=str(path)).normalize
    return lambda text: len(model.tokenize(normalise(text or "")))


def test_token_counts_for_edge_case_and_long_texts(spark, library_count):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE)
    )
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    counts = apply_column_function(spark, texts, count_tokens("text", vocabulary))
    assert counts == [*map(library_count, texts)]
    assert counts[:2] == [0, 0]
    assert apply_column_function(spark, [], count_tokens("text", vocabulary)) == []


def test_token_counts_on_sample_corpus(spark, medium, documents, library_count):
    expected = {doc["doc_id"]: library_count(doc["text"]) for doc in documents}
    assert dict(jobs.token_counts(spark, medium).collect()) == expected


def test_score_ties_are_broken_by_longest_last_piece(spark):
    scores = {"a": -1, "b": -1, "c": -5, "d": -1, "abc": -2, "cd": -1}
    # Both abc|d and a|b|cd score -3; breaking the tie by fewest pieces would give the wrong count.
    assert apply_column_function(
        spark, ["abcd"], count_tokens("text", UnigramVocabulary(scores))
    ) == [3]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("pieces_span_words", [False, True])
def test_token_counts_with_many_ties_and_unknown_characters(
    spark, byte_fallback, pieces_span_words
):
    rng = random.Random(2)
    pieces = [
        *"ab▁",
        *generate_garbled_texts("ab", 12, 4),
        "▁a",
        "▁▁",
        "éa",
        "bé",
        *["a▁b"] * pieces_span_words,
    ]
    scores = {piece: -float(rng.randint(1, len(piece) + 1)) for piece in pieces}
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    texts = generate_garbled_texts("aaabbb▁é語", 2000)
    expected = [len(tokens) for tokens in map(unigram(vocabulary).tokenize, texts)]
    assert (
        apply_column_function(spark, texts, count_tokens("text", vocabulary))
        == expected
    )


@pytest.mark.parametrize("name", [jobs.MERGES_FILE, "byte_bpe_50k.json"])
def test_encodes_and_decodes_edge_case_and_long_texts(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    codec = BytePairCodec(resolve_tokenizer_path(name))
    parts = [*"    \n\t'sSaeÉΣİ1!<語\u0301\u00a0\u2003\x1c"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    unicode_chars = [
        chr(code) for code in range(0, 0x20000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = (
        EDGE_CASE_TEXTS
        + LONG_TEXTS
        + generate_garbled_texts(parts, 3000)
        + generate_garbled_texts(unicode_chars + [" "] * 4000, 500)
    )
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert apply_column_function(spark, texts, codec.round_trip("text")) == [
        *zip(ids, decoded, strict=True)
    ]
    decoded_col = codec.decode(codec.encode("text"))
    assert (
        apply_column_function(spark, EDGE_CASE_TEXTS, decoded_col)
        == decoded[: len(EDGE_CASE_TEXTS)]
    )
    assert (
        apply_column_function(spark, [None, ""], codec.round_trip("text", packed=True))
        == [(b"", "")] * 2
    )
    assert apply_column_function(spark, [], codec.encode("text")) == []


def make_pre_tokenizer(name: str, **overrides) -> WordPreTokenizer:
    config = (
        json.loads(resolve_tokenizer_path(name).read_text(encoding="utf-8")) | overrides
    )
    tokenizer = Tokenizer.from_str(json.dumps(config))
    return WordPreTokenizer(tokenizer, json.loads(tokenizer.to_str()))


def pre_tokenize_words(pre_tokenizer: WordPreTokenizer, words: list[str]) -> list[str]:
    code_points, offsets = pre_tokenizer.spell(pa.array(words))
    text = code_points.tobytes().decode("utf-32-le")
    return [text[start:stop] for start, stop in zip(offsets, offsets[1:], strict=False)]


@pytest.mark.parametrize("name", [jobs.MERGES_FILE, "byte_bpe_50k.json"])
def test_lookup_tables_match_library_for_all_latin_characters(name):
    pre_tokenizer = make_pre_tokenizer(name)
    latin_chars = [chr(code) for code in range(0x310)]
    contexts = ["", " ", "a", "É", "7", "½", "-", "'", "\n", "\u0301"]
    words = [
        left + char + right
        for char in latin_chars
        for left in contexts
        for right in contexts
    ]
    words += generate_garbled_texts(latin_chars[:0x250], 5000, 8)
    assert pre_tokenize_words(pre_tokenizer, words) == [
        *map(pre_tokenizer.by_library, words)
    ]


def test_only_irregular_words_fall_back_to_library(monkeypatch):
    pre_tokenizer = make_pre_tokenizer(jobs.MERGES_FILE)
    fallback_words = []
    monkeypatch.setattr(
        pre_tokenizer, "by_library", lambda word: fallback_words.append(word) or ""
    )
    words = ["The", " it's", " No.42,", " 語", " a\nb", "<|endoftext|>"]
    assert pre_tokenize_words(pre_tokenizer, words) == [
        "the ",
        "",
        "no . 4 2 , ",
        "",
        "",
        "",
    ]
    assert fallback_words == [" it's", " 語", " a\nb", "<|endoftext|>"]


def test_context_sensitive_normalizer_disables_lookup_tables():
    normalizer = {"type": "Replace", "pattern": {"String": "ph"}, "content": "f"}
    assert pre_tokenize_words(
        make_pre_tokenizer(jobs.MERGES_FILE, normalizer=normalizer), [" graph"]
    ) == ["graf "]


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    id_rows = [
        (None,),
        ([],),
        ([15496, None, -1, 99_999, 995],),
        ([172, 253, 64, 158],),
    ]
    decoded_df = spark.createDataFrame(id_rows, "ids array<int>").select(
        BytePairCodec(path).decode("ids")
    )
    lossy_text = Tokenizer.from_file(str(path)).decode([172, 253, 64, 158])
    assert [row[0] for row in decoded_df.collect()] == [
        "",
        "",
        "Hello world",
        lossy_text,
    ]


def test_fragments_are_merged_independently_and_leftmost_first():
    merge_table = merges.MergeTable(
        [("a", "a"), ("aa", "a")], {"a": 0, "aa": 1, "aaa": 2}
    )
    long_length = merges.LOCKSTEP_SYMBOLS + 1
    end_mask = np.isin(np.arange(4 + long_length), [0, 3, 3 + long_length])
    symbols = np.zeros(len(end_mask), np.int64)
    merge_table.merge(symbols, end_mask)
    assert symbols[symbols != merges.DELETED].tolist() == [
        0,
        2,
        *[1] * (long_length // 2 - 1),
        2,
    ]


def test_word_is_split_at_byte_pairs_absent_from_vocabulary(monkeypatch):
    captured_mask = []
    monkeypatch.setattr(
        merges.MergeTable,
        "merge",
        lambda _, symbols, end_mask: captured_mask.extend(end_mask),
    )
    BytePairCodec(resolve_tokenizer_path(jobs.MERGES_FILE))._encode(
        pa.array(["theqzone"])
    )
    # No token contains "qz", so the fragments are "theq", "zone" and the end-of-word space.
    assert np.flatnonzero(captured_mask).tolist() == [3, 7, 8]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        resolve_tokenizer_path(jobs.MERGES_FILE).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(tmp_path / "changed.json")


def test_token_digests_on_sample_corpus_are_computed_in_one_pass(
    spark, medium, documents
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.MERGES_FILE)))
    expected = []
    for doc in documents:
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in payloads),
            )
        )
    digests_df = jobs.token_digests(spark, medium)
    assert get_physical_plan(digests_df).count("apply(") == 1
    assert "Exchange" not in get_physical_plan(digests_df)
    assert sorted(digests_df.collect()) == sorted(expected)
