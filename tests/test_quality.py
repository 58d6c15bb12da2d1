"""Test data-quality job behaviour not covered by the SQL comparison tests."""

import itertools
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tests import datasets
from tests.datasets import food, quote
from tests.support import rows
from wagebasket.functions.text import normalize_text
from wagebasket.operators import audit
from wagebasket.operators.names import fuzzy_match_names
from wagebasket.plans import quality
from wagebasket.sources.readers import read_source


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            substitution_cost = prev_costs[column] + (char_a != char_b)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def test_fuzzy_matching_agrees_with_brute_force(spark):
    queries = [
        "".join(name)
        for size in range(8)
        for name in itertools.product("až𝒳", repeat=size)
    ]
    candidates = ["a", "ž𝒳", *queries[50::97]]
    result = fuzzy_match_names(
        spark.createDataFrame([(name,) for name in queries], "wanted string"),
        spark.createDataFrame([(name,) for name in candidates], "listed string"),
        max_edits=2,
    )
    best_matches = {
        name: min((edit_distance(name, other), other) for other in candidates)
        for name in queries
    }
    expected = {
        (name, other, edits)
        for name, (edits, other) in best_matches.items()
        if edits <= 2
    }
    assert set(rows(result)) == expected


def test_normalize_text_preserves_punctuation_and_non_latin_marks(spark):
    # The unusual spellings are synthetic test data.
    expected = {
        " ŽLUTÝ\t\N{NO-BREAK SPACE}sýr,\r\n45 % ": "zluty syr, 45 %",
        "mle\N{COMBINING ACUTE ACCENT}ko": "mleko",
        "Łosoś": "łosos",
        "パン": "ハ\N{COMBINING KATAKANA-HIRAGANA SEMI-VOICED SOUND MARK}ン",
        None: None,
    }
    df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(rows(df.select("name", normalize_text(F.col("name"))))) == expected


def test_quarantine_contains_exactly_the_rejected_rows_unchanged(
    spark, messy, tmp_path
):
    counts = rows(quality.excluded_row_audit(spark, messy, quarantine=str(tmp_path)))
    for table in ("payroll", "prices"):
        source_rows = rows(read_source(spark, messy, table))
        outcomes = {outcome: count for name, outcome, count in counts if name == table}
        quarantined = rows(spark.read.parquet(f"{tmp_path}/{table}"))
        assert sum(outcomes.values()) == len(source_rows)
        assert Counter(row[-1] for row in quarantined) == {
            k: outcomes[k] for k in audit.REJECTION_REASONS
        }
        assert Counter(row[:-1] for row in quarantined) <= Counter(source_rows)


def test_late_arrival_cutoff_is_start_of_february(spark, tmp_path):
    prices = [
        quote(2020, "F", 10, loaded_at=datetime(2021, 1, 31, 23, 59, 59, 999999)),
        quote(2020, "F", 20, loaded_at=datetime(2021, 2, 1)),
    ]
    data_dir = datasets.write(tmp_path, prices=prices, categories=[food("F")])
    assert rows(quality.late_row_impact(spark, data_dir)) == [
        (2020, "F", 1, 10, 15, 50)
    ]
