"""Tests for reports on small synthetic datasets with hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests import datasets
from tests.datasets import economy, food, industry, quote, report
from tests.support import assert_same_rows, rows
from wagebasket.operators.monthly import rolling_stats
from wagebasket.plans import affordability, prices, quality, study, wages


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, plus industries A, B and foods F, G."""

    def run_job(job, **tables) -> list[tuple]:
        lookup_tables = {
            "industries": [*map(industry, "AB")],
            "categories": [*map(food, "FG")],
        }
        return rows(job(spark, datasets.write(tmp_path, **lookup_tables, **tables)))

    return run_job


def make_yearly_rows(
    row_factory, code: str, values_by_year: dict, **kwargs
) -> list[dict]:
    return [
        row_factory(year, code, value, **kwargs)
        for year, value in values_by_year.items()
    ]


def make_monthly_quotes(values_by_month: dict) -> list[dict]:
    return [
        quote(date(*year_month, 15), "F", value)
        for year_month, value in values_by_month.items()
    ]


def test_wage_declines_exclude_negligible_decreases(spark, worked):
    declines = rows(study.wage_declines(spark, worked))
    assert declines == [(2009, "Zemědělství", 10450, 11000, -5, "Pokles")]


def test_country_lookup_matches_name_variants_case_sensitively(run):
    names = [
        "Czech Republic",
        "Czech Republic",
        "Czech Republic ",
        "The Czechia",
        "CZECH",
        "Chad",
    ]
    actual = run(
        quality.country_lookup, economies=[economy(name, 2000, 1) for name in names]
    )
    assert_same_rows(
        actual, [("Czech Republic",), ("Czech Republic ",), ("The Czechia",)]
    )


def test_rolling_window_includes_day_363_and_excludes_day_364(run):
    start, day_363, day_364 = (
        date(2020, 1, 1) + timedelta(days) for days in (0, 363, 364)
    )
    quotes = [
        *[quote(start, "F", 10)] * 2,
        quote(day_363, "F", 20),
        quote(day_364, "F", 30.01),
    ]
    assert_same_rows(
        run(prices.rolling_price_stats, prices=[*quotes, quote(day_364, "F", 99, "")]),
        [
            ("F", None, start, 2, 10.0, 10.0, 10.0),
            ("F", None, day_363, 3, 13.33, 10.0, 20.0),
            ("F", None, day_364, 2, 25.01, 20.0, 30.01),
            ("F", "", day_364, 1, 99.0, 99.0, 99.0),
        ],
    )


def test_rolling_window_counts_duplicates_and_skips_invalid_quotes(run):
    day = date(1969, 12, 31)
    duplicates = [quote(day, "F", 1, price_id=1)] * 2 + [quote(day, "F", 4, price_id=1)]
    invalid_quotes = [quote(day, "F", value) for value in (None, 0, -1)]
    invalid_quotes += [quote(None, "F", 9), quote(day, None, 9), quote(day, "f", 9)]
    actual = run(prices.rolling_price_stats, prices=duplicates + invalid_quotes)
    assert actual == [("F", None, day, 3, 2.0, 1.0, 4.0)]


@pytest.mark.parametrize(
    ("places", "values", "mean"),
    [
        (2, ["9999999999999999.99"] * 20 + ["0.01"] * 20, "5000000000000000.00"),
        (2, ["9999999.99", "10000000.00"], "10000000.00"),
        (6, ["1000.005000", "1000.004999"], "1000.00"),
        (
            6,
            ["9999999999999999.000001"] * 20 + ["0.999999"] * 20,
            "5000000000000000.00",
        ),
    ],
)
def test_rolling_mean_is_exact_at_max_precision_and_scale(spark, places, values, mean):
    amounts = [*map(Decimal, values)]
    quotes_df = spark.createDataFrame(
        [
            ("F", None, date(2020, 1, 1 + i % 2), amount)
            for i, amount in enumerate(amounts)
        ],
        "food_category_code string, region_code string, date_from date, "
        f"value decimal({16 + places},{places})",
    )
    stats_df = rolling_stats(
        quotes_df, spark.createDataFrame([("F",)], "code string"), days=2
    )
    last_row = rows(stats_df.orderBy("date_from"))[-1]
    assert last_row[3:] == (len(amounts), Decimal(mean), min(amounts), max(amounts))


def test_monthly_inflation_is_null_when_comparison_month_is_missing(run):
    quotes = make_monthly_quotes(
        {(2020, 1): 8, (2020, 2): 0, (2020, 3): 9, (2021, 1): 10, (2021, 2): 12}
    )
    assert_same_rows(
        run(prices.monthly_price_inflation, prices=quotes),
        [
            ("F", None, date(2020, 1, 1), 8.0, None, None),
            ("F", None, date(2020, 3, 1), 9.0, None, None),
            ("F", None, date(2021, 1, 1), 10.0, None, 25.0),
            ("F", None, date(2021, 2, 1), 12.0, 20.0, None),
        ],
    )


def test_missing_months_are_linearly_interpolated_without_extrapolation(run):
    quotes = make_monthly_quotes(
        {(2019, 12): 10, (2020, 1): None, (2020, 3): 16, (2020, 4): -1}
    )
    assert_same_rows(
        run(prices.monthly_price_fill, prices=quotes),
        [
            ("F", date(2019, 12, 1), 10.0, False),
            ("F", date(2020, 1, 1), 12.0, True),
            ("F", date(2020, 2, 1), 14.0, True),
            ("F", date(2020, 3, 1), 16.0, False),
        ],
    )


def test_decline_streak_resets_on_null_wage_but_not_on_missing_year(run):
    with_null_wage = make_yearly_rows(
        report, "A", {2001: 100, 2002: 90, 2003: None, 2004: 80, 2005: 72}
    )
    with_missing_year = make_yearly_rows(
        report, "B", {2001: 100, 2002: 90, 2004: 45, 2005: 44}
    )
    quotes = make_yearly_rows(quote, "F", dict.fromkeys(range(2001, 2006), 1))
    assert_same_rows(
        run(
            wages.industry_wage_summary,
            payroll=with_null_wage + with_missing_year,
            prices=quotes,
        ),
        [("A", 2, 2, 1, -10.0, 2002), ("B", 3, 3, 3, -50.0, 2004)],
    )


def test_real_wages_use_first_comparable_year_as_base(run):
    payroll = make_yearly_rows(report, "A", {2000: 1, 2001: 100, 2003: 120, 2004: 130})
    quotes = make_yearly_rows(quote, "F", {2001: 10, 2002: 11, 2003: 15, 2004: 0})
    assert_same_rows(
        run(affordability.real_wages, payroll=payroll, prices=quotes),
        [
            (2001, "A", 100.0, 100.0, None),
            (2003, "A", 120.0, 80.0, -20.0),
            (2004, "A", 130.0, None, None),
        ],
    )


def test_series_gaps_treat_null_as_missing_and_zero_as_present(run):
    gaps = run(
        quality.series_gaps,
        payroll=make_yearly_rows(
            report, "A", {2000: None, 2001: 5, 2002: None, 2004: 5}
        ),
        prices=make_yearly_rows(quote, "F", {2001: 5, 2002: 0, 2003: 5, 2005: None}),
        economies=[economy("Chad", year, 1) for year in (1990, 1990, 1992)],
    )
    assert_same_rows(
        gaps, [("wage", "A", 2002, 2003, 2), ("gdp", "Chad", 1991, 1991, 1)]
    )


def test_wage_equal_to_required_wage_is_not_a_shortfall(run):
    payroll_2002 = [
        report(2002, "A", value) for value in (149.99, 149.99, 150, 900, 0, None)
    ]
    payroll = [report(2001, "A", 100), *payroll_2002, report(2002, "unlisted", 1)]
    quotes = make_yearly_rows(quote, "F", {2001: 2, 2002: 3}) + make_yearly_rows(
        quote, "G", {2001: 0, 2002: 7}
    )
    assert_same_rows(
        run(affordability.wage_shortfall, payroll=payroll, prices=quotes),
        [
            (2001, "F", 2001, 100.0, 1, 0, 0.0),
            (2002, "F", 2001, 150.0, 4, 2, 50.0),
            (2002, "G", 2002, 270.0, 4, 3, 75.0),
        ],
    )


def test_affordability_setback_reports_peak_trough_and_recovery(run):
    payroll = make_yearly_rows(report, "A", dict.fromkeys(range(2001, 2006), 100))
    quotes = make_yearly_rows(
        quote, "F", {2001: 5, 2002: 4, 2003: 10, 2004: 5, 2005: 4}
    )
    setbacks = run(affordability.affordability_setbacks, payroll=payroll, prices=quotes)
    assert setbacks == [("F", -60, 2003, 2002, 2005)]


def test_wage_growth_decomposes_into_pay_and_composition_effects(run):
    wage_rows = make_yearly_rows(
        report, "A", {2001: 100, 2002: 110}
    ) + make_yearly_rows(report, "B", {2001: 300, 2002: 330})
    headcount_rows = make_yearly_rows(
        report, "A", {2001: 2, 2002: 1}, value_type_code=2
    )
    headcount_rows += make_yearly_rows(
        report, "B", {2001: 2, 2002: 3}, value_type_code=2
    )
    # The mean wage rises from 200 to 275; with headcounts held constant it would be 220.
    assert run(wages.wage_growth_sources, payroll=wage_rows + headcount_rows) == [
        (2002, 2, 37.5, 10, 27.5)
    ]


def test_inflation_contributions_are_weighted_by_price(run):
    quotes = make_yearly_rows(quote, "F", {2001: 5, 2002: 10}) + make_yearly_rows(
        quote, "G", {2001: 95, 2002: 76}
    )
    assert_same_rows(
        run(prices.inflation_contributions, prices=quotes),
        [(2002, 1, "G", -20.0, -19.0), (2002, 2, "F", 100.0, 5.0)],
    )


def test_price_change_frequency_compares_only_consecutive_months(run):
    quotes = make_monthly_quotes(
        {(2020, 1): 10, (2020, 2): 10, (2020, 3): 12, (2020, 4): 9, (2020, 6): 50}
    )
    assert run(prices.price_change_frequency, prices=quotes) == [
        ("F", 3, 1, 1, 66.67, 22.5)
    ]


def test_corrected_quote_is_deduplicated_to_latest_version(run):
    mistyped = quote(2020, "F", 100)
    unchanged = quote(2020, "G", 5)
    corrected = quote(
        2020, "F", 10, price_id=mistyped["price_id"], loaded_at=datetime(2021, 1, 1)
    )
    impact = run(
        quality.correction_impact,
        prices=[mistyped, mistyped, corrected, unchanged, unchanged],
    )
    assert impact == [(2020, "F", 70, 10, -85.71)]
