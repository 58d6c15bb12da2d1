"""Tests for source mixing: target sizes, budgets and document sampling."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import table, words_of
from wagebasket.llm import jobs
from wagebasket.llm.knapsack import fit_budget
from wagebasket.llm.mixing import cyclic_weights, mix_sources, plan_mix
from wagebasket.session import session_options

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            s: Fraction(remaining * weight, sum(uncapped.values()))
            for s, weight in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, share in shares.items() if share > 3 * sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_meets_targets(plan: list, docs: list[tuple], within: float) -> None:
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, _ in docs
    )
    sizes = Counter()
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        copies[row.source, row.size > 0].add(row.copies)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert row.taken == row.copies * row.size <= 3 * row.size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= within for source in sizes
    )
    assert all(
        max(copy_counts) - min(copy_counts) <= 1 for copy_counts in copies.values()
    )


@pytest.fixture(scope="module")
def uneven() -> list[tuple]:
    """Build skewed data: small sources that hit the cap in turn, a common length and edge cases."""
    counts = {
        "B": 2,
        "a": 400,
        "b": 12,
        "c": 70,
        "\uffff": 90,
        "\U0001f600": 60,
        None: 80,
    }
    rows = [
        (1 + n * n % 23, source)
        for source, count in counts.items()
        for n in range(count)
    ]
    rows += [(7, "a")] * 400
    docs = [
        (doc_id, "w " * length, source) for doc_id, (length, source) in enumerate(rows)
    ]
    return [
        *docs,
        *[docs[9]] * 30,
        (None, "no id", "a"),
        (-1, None, "a"),
        (-2, " ", "wordless"),
    ]


def test_mix_is_exact_and_independent_of_partitioning(spark, uneven):
    docs = table(spark, uneven, SCHEMA)
    weights = cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights).collect()
    assert_meets_targets(plan, uneven, within=0.5)
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert Counter(plan_mix(docs.repartition(5), weights).collect()) == Counter(
            plan
        )
    assert Counter(
        row[:7] for row in plan_mix(docs, weights, seed=1).collect()
    ) != Counter(row[:7] for row in plan)

    mixed_df = mix_sources(docs, weights)
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_sample_corpus_mix_meets_targets(spark, medium, documents):
    docs = [(doc["doc_id"], doc["text"], doc["source"]) for doc in documents]
    assert_meets_targets(jobs.source_mix(spark, medium).collect(), docs, within=5)


def test_custom_weights_share_and_size_column(spark):
    docs = table(
        spark, [(doc_id, "x" * 10, "abc"[doc_id % 3]) for doc_id in range(300)], SCHEMA
    )
    plan = plan_mix(
        docs, {"a": 3, "b": 1, "absent": 9}, share=0.4, size=F.length("text")
    )
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": 900,
        "b": 300,
        "c": 0,
    }


def test_oversized_document_and_empty_input(spark):
    sizes = [(1_000_000, "a"), (240_000, "a"), (300_000, "b")]
    docs = table(spark, [(size, "w " * size, source) for size, source in sizes], SCHEMA)
    plan = plan_mix(docs, {"a": 1, "b": 1}).select("size", "copies")
    # Both targets are 770,000, which the longest text would far exceed.
    assert dict(plan.collect()) == {1_000_000: 0, 240_000: 3, 300_000: 3}
    assert mix_sources(table(spark, [], SCHEMA), {"a": 1}).collect() == []


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 3000), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_fit_budget_finds_closest_total(histogram, data):
    sizes, counts = np.array([*histogram.items()]).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    totals = [
        sizes @ choice for choice in product(*(range(count + 1) for count in counts))
    ]
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_with_uniform_sampling_across_lengths():
    sizes = np.arange(1, 20_001)
    counts = 10**9 // sizes
    budget = int(sizes @ counts) * 3 // 10
    selected_counts = fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=1e-3)
