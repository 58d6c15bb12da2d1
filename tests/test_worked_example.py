"""Test the study against a small dataset with hand-calculated expected results."""

from collections import Counter

import pytest

from tests import datasets
from tests.datasets import HOME_COUNTRY, country, economy, food, industry, quote, report
from tests.support import rows
from wagebasket import Settings
from wagebasket.functions.labels import GAP
from wagebasket.plans import economy as economy_jobs
from wagebasket.plans import stored, study

BREAD = "Chléb konzumní kmínový"
MILK = "Mléko polotučné pasterované"


def test_annual_means_ignore_nulls_and_round_half_up(spark, worked):
    wages = rows(study.annual_wages(spark, worked))
    prices = rows(study.annual_prices(spark, worked))
    assert (len(wages), len(prices)) == (13, 17)
    assert {(2006, "A", "Zemědělství", 10000.67), (2007, "C", "Doprava", None)} <= set(
        wages
    )
    assert (2006, "bread", BREAD, 1.0, "kg", 16.01) in prices


def test_annual_prices_filters_by_region(spark, worked):
    prices_df = study.annual_prices(spark, worked, region_code="R1")
    assert rows(prices_df) == [(2006, "bread", BREAD, 1, "kg", 999)]


def test_primary_table_pairs_every_industry_with_every_food(spark, worked):
    counts_by_year = Counter(
        row.year for row in stored.wage_price_panel(spark, worked).collect()
    )
    assert counts_by_year == {2006: 9, 2007: 9, 2008: 9, 2009: 3, 2010: 8}


def test_secondary_table_keeps_european_rows_with_non_null_gdp(spark, worked):
    result_df = stored.macro_panel(spark, worked).select("country", "year")
    assert sorted(rows(result_df)) == [
        ("Austria", 2006),
        *((HOME_COUNTRY, y) for y in range(2006, 2011)),
    ]


def test_wage_trend(spark, worked):
    assert rows(study.wage_trend(spark, worked)) == [
        (2007, "Doprava", None, 15000, None, "Nárůst"),
        (2007, "Průmysl", 22000, 20000, 10, "Nárůst"),
        (2008, "Průmysl", 21999, 22000, 0, "Beze změny"),
        (2010, "Průmysl", 24200, 21999, 10.01, "Nárůst"),
        (2007, "Zemědělství", 11000, 10000.67, 9.99, "Nárůst"),
        (2008, "Zemědělství", 11000, 11000, 0, "Beze změny"),
        (2009, "Zemědělství", 10450, 11000, -5, "Pokles"),
        (2010, "Zemědělství", 11495, 10450, 10, "Nárůst"),
    ]


def test_purchasing_power(spark, worked):
    assert rows(study.purchasing_power(spark, worked)) == [
        (2006, 15000.22, BREAD, 16.01, "kg", 937),
        (2006, 15000.22, MILK, 14, "l", 1071),
        (2010, 17847.5, BREAD, 21, "kg", 850),
        (2010, 17847.5, MILK, 16, "l", 1115),
    ]


def test_custom_basket_counts_packs_regardless_of_pack_size(spark, worked):
    result_df = study.purchasing_power(
        spark, worked, Settings(basket_terms=("jogurt",))
    )
    assert rows(result_df) == [(2010, 17847.5, "Jogurt", 8, "g", 2231)]


def test_case_sensitive_lowercase_term_does_not_match_capitalised_name(spark, worked):
    settings = Settings(basket_terms=("mléko", "Chléb"))
    basket_df = study.purchasing_power(spark, worked, settings, case_sensitive=True)
    assert {row.food_category_name for row in basket_df.collect()} == {BREAD}


def test_price_growth_ranking_skips_zero_divisors_and_single_year_categories(
    spark, worked
):
    expected = [("Cukr", -28.52), (MILK, 4.64), (BREAD, 7.71)]
    assert rows(study.price_growth_ranking(spark, worked)) == expected
    assert rows(study.slowest_category(spark, worked, count=2)) == expected[:2]


def test_gap_is_rounded_after_subtracting(spark, worked):
    assert rows(study.price_wage_gap(spark, worked)) == [
        (2007, 10, 24, 14, GAP),
        (2008, 0, -35.51, -35.51, "NE"),
        (2009, -36.67, 32.56, 69.22, GAP),
        (2010, 70.79, -12.28, -83.07, "NE"),
    ]


def test_gap_equal_to_threshold_is_not_flagged(spark, worked):
    flagged_df = study.significant_gap_years(spark, worked, Settings(gap_threshold=14))
    assert [row.year for row in flagged_df.collect()] == [2009]


def test_gdp_wage_price_growth(spark, worked):
    assert rows(economy_jobs.gdp_wage_price_growth(spark, worked)) == [
        (2007, 1060, 6, 16500, None, 20.67, None),
        (2008, 1090, 2.83, 16499.67, 0, 13.33, -35.51),
        (2009, 1040, -4.59, 10450, -36.67, 17.67, 32.56),
        (2010, 1065, 2.4, 17847.5, 70.79, 15.5, -12.28),
    ]


def test_fill_first_year_populates_first_year_growth(spark, worked):
    result_df = economy_jobs.gdp_wage_price_growth(spark, worked, fill_first_year=True)
    assert rows(result_df)[0] == (2007, 1060, 6, 16500, 10, 20.67, 24)


def test_longer_lag_pairs_gdp_growth_with_later_years(spark, worked):
    effects_df = economy_jobs.gdp_lagged_effect(spark, worked, lags=[3])
    assert rows(effects_df) == [(3, 2007, 6, 70.79, -12.28)]


def test_gdp_correlation(spark, worked):
    expected = [(0, 4, 0.5439, -0.3524), (1, 3, -0.8032, -0.1144)]
    assert sorted(rows(economy_jobs.gdp_correlation(spark, worked))) == expected


def test_correlation_is_null_for_constant_gdp_growth(spark, tmp_path):
    constant_growth = [economy(HOME_COUNTRY, 2006 + i, 1000 * 2**i) for i in range(5)]
    source_dir = datasets.write(
        tmp_path, **datasets.make_example_tables() | {"economies": constant_growth}
    )
    result_df = economy_jobs.gdp_correlation(spark, source_dir)
    assert sorted(rows(result_df)) == [(0, 4, None, None), (1, 3, None, None)]


def test_year_without_prices_is_used_only_for_gdp_growth(spark, tmp_path):
    tables = datasets.make_example_tables()
    tables["prices"] = [
        row for row in tables["prices"] if row["date_from"].year != 2008
    ]
    result_df = economy_jobs.gdp_wage_price_growth(
        spark, datasets.write(tmp_path, **tables)
    )
    assert rows(result_df)[1] == (2009, 1040, -4.59, 10450, -36.67, 17.67, -14.51)


@pytest.mark.parametrize(
    ("price_year", "counts"),
    [(2001, [0] * 7), (2000, [2, 1, 0, 1, 0, 0, 0])],
    ids=["none", "one"],
)
def test_row_counts_with_fewer_than_two_comparable_years(
    spark, tmp_path, price_year, counts
):
    source_dir = datasets.write(
        tmp_path,
        payroll=[report(2000, "A", 100), report(2000, "B", 100)],
        industries=[industry("A"), industry("B")],
        prices=[quote(price_year, "F", 10)],
        categories=[food("F", "Mléko")],
        economies=[economy(HOME_COUNTRY, 2000, 1), economy(HOME_COUNTRY, 2001, 2)],
        countries=[country(HOME_COUNTRY)],
    )
    assert [
        row.row_count for row in stored.full_study_run(spark, source_dir).collect()
    ] == counts
