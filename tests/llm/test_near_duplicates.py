"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text, table, words_of
from wagebasket.llm import jobs
from wagebasket.llm.components import connected_components
from wagebasket.llm.minhash import OnePermutationHasher
from wagebasket.llm.near_duplicates import (
    choose_lsh_bands,
    drop_near_duplicates,
    find_near_duplicates,
)
from wagebasket.llm.scratch import Scratch


def find_component_roots(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values()), strict=True):
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(a: set, b: set) -> bool:
        return 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)) > 0

    roots = find_component_roots(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def mutate_text(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


def test_groups_near_threshold_match_brute_force(spark):
    rng = random.Random(0)
    variants = [
        mutate_text(generate_text(1, 150), rng.randint(2, 6), rng) for _ in range(150)
    ]
    chain = [generate_text(2, 200)]
    for _ in range(40):
        chain.append(mutate_text(chain[-1], 4, rng))
    shared_prefix_texts = [
        f"{generate_text(3, 100)} {generate_text(seed, rng.randint(5, 25))}"
        for seed in range(10, 90)
    ]
    long_text = generate_text(4, 100_000)
    short_texts = ["a b", "A\tB", "a b c", "a a a a a", "a a a", "É", "é"]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *[generate_text(5, 50)] * 150,
        long_text,
        f"{long_text} end",
        *short_texts,
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups_df = find_near_duplicates(
        corpus(spark, texts), words=3, percent=85, block_shingles=20_000
    )
    assert sorted(groups_df.collect()) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )


def test_sample_corpus_groups_match_brute_force(spark, medium, documents):
    expected = brute_force_near_duplicates(
        {doc["doc_id"]: doc["text"] for doc in documents}, 3, 85
    )
    assert sorted(jobs.near_duplicate_groups(spark, medium).collect()) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = [f"n{number}" for number in range(104)]
    full_text, overlap_80_pct, overlap_79_pct = (
        " ".join(part) for part in (words, words[:84], words[-83:])
    )
    text = generate_text(0, 60)
    other_text = generate_text(1, 60)
    expected = [
        (1, min(text, other_text)),
        (None, text),
        (None, text),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    expected += [(7, full_text), (9, overlap_79_pct)]
    duplicates = [
        (1, text),
        (1, other_text),
        (2, text),
        (3, other_text),
        (4, None),
        (8, overlap_80_pct),
    ]
    docs = table(spark, expected + duplicates)
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted((row[:2] for row in result.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_minhash_estimates_jaccard_similarity(size):
    hasher = OnePermutationHasher(256)
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        subset_sig, full_sig = (
            hasher.signature(np.sort(x)) for x in (hashes[: size * 8 // 10], hashes)
        )
        estimates.append(np.mean(subset_sig == full_sig))
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 0.04


def test_lower_thresholds_use_shorter_lsh_bands():
    assert [choose_lsh_bands(percent) for percent in (100, 85, 80)] == [
        (1, 256),
        (32, 8),
        (42, 6),
    ]


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(300, 500)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7, 7), (None, 7)], "x bigint, y bigint"
    )
    with Scratch(spark, "test") as scratch:
        actual = connected_components(edges_df, scratch).collect()
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
