"""Purchasing power of wages by industry, food, region, unit, month and quarter."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, INDUSTRY, REGION
from wagebasket.functions import exact
from wagebasket.functions.periods import FIRST_YEAR, LAST_YEAR, quarter_number
from wagebasket.functions.text import contains_any
from wagebasket.operators import observations
from wagebasket.operators.annual import AnnualSeries, national_price, national_wage
from wagebasket.operators.joins import (
    filter_to_matching_years,
    size_aware_join,
    broadcast_join_by_period,
    repartition_by_key,
)
from wagebasket.operators.medians import count_below
from wagebasket.operators.monthly import rounded_monthly_prices
from wagebasket.operators.questions import growth_comparison
from wagebasket.operators.series import (
    consecutive_years,
    first_and_last_years,
    history_window,
    with_change,
    with_lag,
    yearly_mean,
)
from wagebasket.sources.workspace import checkpoint

# Maps each pack unit to (base unit, pack units per base unit).
BASE_UNITS = {
    "kg": ("kg", 1),
    "g": ("kg", 1000),
    "l": ("l", 1),
    "ml": ("l", 1000),
    "ks": ("ks", 1),
}


def industry_purchasing_power(series: AnnualSeries) -> DataFrame:
    """Compute the number of affordable packs, and its change, per year, industry and food.

    Prices are repartitioned by food before the join fans them out across industries, so the window
    does not need to shuffle the joined rows.
    """
    series = series.figures_only()
    joined = size_aware_join(
        repartition_by_key(series.prices, CATEGORY), series.wages, ["year"]
    )
    quantity = exact.affordable_quantity("avg_wages", "avg_price").alias(
        "quantity_affordable"
    )
    prev_quantity = F.lag("quantity_affordable").over(
        history_window([CATEGORY, INDUSTRY])
    )
    return joined.select("year", INDUSTRY, CATEGORY, quantity).withColumn(
        "quantity_change", F.col("quantity_affordable") - prev_quantity
    )


def affordability_losses(series: AnnualSeries, top_n: int) -> DataFrame:
    """Return each industry's foods with the worst affordability change over the comparable period.

    Spark applies the per-industry rank limit within each task before shuffling for the ranking.
    """
    series = series.figures_only().keeping_wages().keeping_prices()
    endpoint_years = first_and_last_years(series.comparable_years())

    def pair_endpoint_values(
        annual: DataFrame, key: str, value_column: str
    ) -> DataFrame:
        endpoints = repartition_by_key(
            filter_to_matching_years(
                annual.filter(F.col(value_column) > 0), endpoint_years
            ),
            key,
        )
        return with_lag(endpoints, [key], value_column).dropna(
            subset=[f"prev_{value_column}"]
        )

    joined = size_aware_join(
        pair_endpoint_values(series.prices, CATEGORY, "avg_price"),
        pair_endpoint_values(series.wages, INDUSTRY, "avg_wages"),
        ["year"],
    )
    # Compare the two years' wage-to-price ratios by cross-multiplying.
    change = exact.percent_change(
        F.col("avg_wages") * F.col("prev_avg_price"),
        F.col("prev_avg_wages") * F.col("avg_price"),
    )
    rank_window = Window.partitionBy(INDUSTRY).orderBy(
        "affordability_change_pct", CATEGORY
    )
    return (
        joined.withColumn("affordability_change_pct", change)
        .withColumn("loss_rank", F.row_number().over(rank_window))
        .filter(F.col("loss_rank") <= top_n)
        .select(INDUSTRY, "loss_rank", CATEGORY, "affordability_change_pct")
    )


def industry_food_gaps(series: AnnualSeries, threshold: float) -> DataFrame:
    """Return each (year, industry, food) where price growth minus wage growth exceeds ``threshold``."""
    series = series.figures_only().keeping_wages().keeping_prices()
    year_pairs = with_lag(series.comparable_years(), [], "year")

    def compute_growth(
        annual: DataFrame, key: str, value_column: str, output_column: str
    ) -> DataFrame:
        comparable = broadcast_join_by_period(annual, year_pairs)
        is_consecutive = F.lag("year").over(history_window([key])) == F.col("prev_year")
        return (
            with_change(
                comparable.withColumn("follows_on", is_consecutive),
                [key],
                value_column,
                output_column,
            )
            .filter("follows_on")
            .drop("follows_on", "prev_year")
        )

    joined = size_aware_join(
        compute_growth(
            repartition_by_key(series.prices, CATEGORY),
            CATEGORY,
            "avg_price",
            "price_growth_pct",
        ),
        compute_growth(series.wages, INDUSTRY, "avg_wages", "wage_growth_pct"),
        ["year"],
    )
    # The rounded rates approximate the gap to within 0.01, so most rows can skip the exact arithmetic.
    approx_gap = F.col("price_growth_pct").cast("double") - F.col(
        "wage_growth_pct"
    ).cast("double")
    exact_gap = exact.growth_gap(
        "avg_price", "prev_avg_price", "avg_wages", "prev_avg_wages"
    )
    return (
        joined.withColumn(
            "difference_pct", F.when(approx_gap > threshold - 0.02, exact_gap)
        )
        .filter(F.col("difference_pct") > threshold)
        .select(
            "year",
            INDUSTRY,
            CATEGORY,
            "wage_growth_pct",
            "price_growth_pct",
            "difference_pct",
        )
    )


def regional_purchasing_power(
    quotes: DataFrame, categories: DataFrame, wages: DataFrame, terms: Iterable[str]
) -> DataFrame:
    """Compute how many packs of each staple the national wage buys at each region's annual price."""
    staples = (
        categories.filter(contains_any(F.col("name"), terms))
        .select("code")
        .toDF(CATEGORY)
    )
    staple_quotes = size_aware_join(
        observations.filter_regional(quotes), staples, [CATEGORY], "left_semi"
    )
    prices = yearly_mean(staple_quotes, [REGION, CATEGORY], "avg_price")
    quantity = exact.affordable_quantity("avg_national_wage", "avg_price")
    return broadcast_join_by_period(prices, national_wage(wages)).select(
        "year",
        REGION,
        CATEGORY,
        "avg_national_wage",
        "avg_price",
        quantity.alias("quantity_affordable"),
    )


def unit_price_affordability(series: AnnualSeries) -> DataFrame:
    """Compute the price per kilogram, litre or piece, and how many units the national wage buys."""
    entries = (
        (
            F.lit(unit),
            F.struct(
                F.lit(base_unit).alias("base"), F.lit(units_per_base).alias("parts")
            ),
        )
        for unit, (base_unit, units_per_base) in BASE_UNITS.items()
    )
    conversion = F.create_map(*chain.from_iterable(entries))[
        F.lower(F.trim("food_price_unit"))
    ]
    pack_size = F.col("food_price_value")
    price = F.col("avg_price")
    # NaN sorts above infinity, so the upper bound excludes both.
    is_valid_pack = (
        (pack_size > 0) & (pack_size < float("inf")) & conversion.isNotNull()
    )
    unit_price = price.cast("double") * conversion["parts"] / pack_size
    prices = series.prices.filter(is_valid_pack & (price > 0))
    return broadcast_join_by_period(prices, national_wage(series.wages)).select(
        "year",
        CATEGORY,
        conversion["base"].alias("base_unit"),
        unit_price.alias("unit_price"),
        F.try_divide(F.col("avg_national_wage"), unit_price).alias("units_affordable"),
    )


def monthly_purchasing_power(
    national_quotes: DataFrame, categories: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute affordable packs per food and month at the latest completed quarter's economy-wide wage.

    Each wage is forward-filled over later quarters, up to and including the next reported one. This
    turns the as-of join into an equi-join with at most one wage row per calendar quarter.
    """
    economy_wide_reports = observations.filter_quarterly(
        observations.filter_positive(observations.filter_economy_wide(reports))
    )
    wages = economy_wide_reports.groupBy(
        quarter_number(F.col("year"), F.col("quarter")).alias("reported")
    ).agg(exact.mean("value").alias("avg_wage"))
    valid_from = F.greatest(F.col("reported") + 1, F.lit(FIRST_YEAR * 4))
    valid_to = F.least(
        F.lead("reported").over(history_window(period="reported")),
        F.lit(LAST_YEAR * 4 + 3),
    )
    filled_wages = (
        wages.withColumns({"first": valid_from, "last": valid_to})
        .filter(F.col("first") <= F.col("last"))
        .select(F.explode(F.sequence("first", "last")).alias("quarter"), "avg_wage")
    )
    prices = rounded_monthly_prices(national_quotes, categories, [CATEGORY]).withColumn(
        "quarter", quarter_number(F.year("month_start"), F.quarter("month_start"))
    )
    quantity = exact.affordable_quantity("avg_wage", "avg_price")
    return broadcast_join_by_period(prices, filled_wages, "quarter", "left").select(
        CATEGORY,
        "month_start",
        "avg_price",
        "avg_wage",
        quantity.alias("quantity_affordable"),
    )


def quarterly_gap(
    reports: DataFrame,
    industries: DataFrame,
    national_quotes: DataFrame,
    categories: DataFrame,
    threshold: float,
) -> DataFrame:
    """Compute national year-over-year price growth minus wage growth for each quarter."""

    def average_by_quarter(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy("year", "quarter", key).agg(
            exact.mean("value").alias("value")
        )

    quotes = national_quotes.withColumn("quarter", F.quarter("date_from"))
    wages = observations.filter_listed_industries(
        average_by_quarter(observations.filter_quarterly(reports), INDUSTRY), industries
    )
    prices = observations.filter_listed_foods(
        average_by_quarter(quotes, CATEGORY), categories
    )
    levels = broadcast_join_by_period(
        yearly_mean(prices, ["quarter"], "price"),
        yearly_mean(wages, ["quarter"], "wage"),
        ["year", "quarter"],
    )
    return (
        consecutive_years(levels, ["quarter"], "wage", "price")
        .dropna()
        .filter((F.col("prev_wage") != 0) & (F.col("prev_price") != 0))
        .select("year", "quarter", *growth_comparison("wage", "price"))
        .withColumn("is_significant", F.col("difference_pct") > threshold)
    )


def real_wages(series: AnnualSeries) -> DataFrame:
    """Deflate each industry's wage to the first comparable year's food prices and add its change."""
    series = series.figures_only().keeping_wages()
    price_levels = national_price(series.comparable_prices()).withColumn(
        "base_price", F.first("avg_national_price").over(history_window())
    )
    deflated = broadcast_join_by_period(series.wages, price_levels).withColumn(
        "real_wage",
        exact.ratio(F.col("avg_wages") * F.col("base_price"), "avg_national_price"),
    )
    return with_change(deflated, [INDUSTRY], "real_wage", "real_change_pct").select(
        "year", INDUSTRY, "avg_wages", "real_wage", "real_change_pct"
    )


def national_affordability(series: AnnualSeries) -> DataFrame:
    """Compute how many packs of each food the national wage buys in each comparable year."""
    quantity = exact.affordable_quantity("avg_national_wage", "avg_price").alias(
        "quantity_affordable"
    )
    joined = broadcast_join_by_period(series.prices, national_wage(series.wages))
    return joined.select("year", CATEGORY, quantity)


def max_drawdowns(affordability: DataFrame) -> DataFrame:
    """Find each food's maximum drawdown in :func:`national_affordability` and its recovery year.

    Ties resolve to the earliest drawdown. ``recovery_year`` is null if the peak is never regained.
    """
    quantity = F.col("quantity_affordable")
    window = history_window([CATEGORY])
    peak_year = F.when(quantity == F.col("peak"), F.col("year"))
    forward_window = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    drawdown = F.struct(
        "setback_pct", F.col("year").alias("low_year"), "peak_year", "recovery_year"
    )
    return (
        affordability.filter(quantity > 0)
        .withColumn("peak", F.max(quantity).over(window))
        .withColumns(
            {
                "peak_year": F.max(peak_year).over(window),
                "recovery_year": F.min(peak_year).over(forward_window),
                "setback_pct": exact.percent_change(quantity, "peak"),
            }
        )
        .filter(quantity < F.col("peak"))
        .groupBy(CATEGORY)
        .agg(F.min(drawdown).alias("deepest"))
        .select(CATEGORY, "deepest.*")
    )


def wage_shortfall(series: AnnualSeries, reports: DataFrame) -> DataFrame:
    """Compute the wage that maintains each food's base-year affordability and count reports below it.

    Required and reported wages are ranked together per year to avoid joining foods to reports.
    """
    national_wages = national_wage(series.wages).filter(F.col("avg_national_wage") > 0)
    joined = broadcast_join_by_period(
        series.prices.filter(F.col("avg_price") > 0), national_wages
    )
    baseline = F.first(F.struct("year", "avg_national_wage", "avg_price")).over(
        history_window([CATEGORY])
    )
    required_wage = exact.ratio(
        F.col("base.avg_national_wage") * F.col("avg_price"), "base.avg_price"
    )
    wage_thresholds = checkpoint(
        joined.withColumn("base", baseline).select(
            "year",
            CATEGORY,
            F.col("base.year").alias("base_year"),
            required_wage.alias("value"),
        )
    )
    ranks = count_below(
        observations.filter_positive(reports), wage_thresholds, ["year"]
    )
    return wage_thresholds.join(ranks, ["year", "value"]).select(
        "year",
        CATEGORY,
        "base_year",
        F.col("value").alias("needed_wage"),
        F.col("size").alias("report_count"),
        F.col("below").alias("short_count"),
        exact.ratio(100 * F.col("below"), "size").alias("short_pct"),
    )
