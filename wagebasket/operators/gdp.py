"""GDP growth and its relationship to wage and price growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, INDUSTRY
from wagebasket.functions import exact
from wagebasket.functions.statistics import correlation
from wagebasket.operators.joins import broadcast_join_by_period
from wagebasket.operators.series import consecutive_years, with_change

LAGS = (0, 1)

# Two regressors are treated as collinear when their covariance determinant is below this fraction
# of the product of their mean squares, at which point it is only floating-point noise.
_COLLINEARITY_TOLERANCE = 1e-13


def gdp_growth(macro_panel: DataFrame) -> DataFrame:
    """Compute each country's GDP growth since its previous available year, ignoring duplicates."""
    deduplicated = macro_panel.select("country", "year", "gdp").distinct()
    return with_change(deduplicated, ["country"], "gdp", "gdp_growth_pct")


def filter_country(df: DataFrame, country: str) -> DataFrame:
    """Return the deduplicated annual rows for one country."""
    return df.filter(F.col("country") == country).drop("country").distinct()


def gdp_per_capita(macro_panel: DataFrame) -> DataFrame:
    """Rank countries by GDP per capita in each year and add the all-country GDP per capita."""
    valid_df = macro_panel.filter(F.col("population") > 0)
    countries = valid_df.select("country", "year", "gdp", "population").distinct()
    year_window = Window.partitionBy("year")
    total_population = F.sum(F.col("population").cast("decimal(20,0)"))
    overall = exact.ratio(
        F.sum("gdp").over(year_window), total_population.over(year_window)
    )
    return countries.withColumn(
        "gdp_per_head", exact.ratio("gdp", "population")
    ).select(
        "country",
        "year",
        "gdp_per_head",
        F.rank().over(year_window.orderBy(F.desc("gdp_per_head"))).alias("wealth_rank"),
        overall.alias("europe_gdp_per_head"),
    )


def join_lagged_gdp_growth(
    annual_metrics: DataFrame, domestic_growth: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Join annual metrics to the GDP growth of ``gdp_year``, which is ``lag_years`` earlier."""
    lagged_gdp = domestic_growth.dropna(subset=["gdp_growth_pct"]).select(
        F.col("year").alias("gdp_year"),
        "gdp_growth_pct",
        F.explode(F.lit(list(lags))).alias("lag_years"),
    )
    lagged_gdp = lagged_gdp.withColumn("year", F.col("gdp_year") + F.col("lag_years"))
    return broadcast_join_by_period(annual_metrics, lagged_gdp)


def lagged_effect(
    domestic_growth: DataFrame, national_growth: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Pair each year's GDP growth with national wage and price growth ``lag_years`` later."""
    return join_lagged_gdp_growth(national_growth, domestic_growth, lags).select(
        "lag_years",
        F.col("gdp_year").alias("year"),
        "gdp_growth_pct",
        "wage_growth_pct",
        "price_growth_pct",
    )


def lagged_correlation(lagged_growth: DataFrame) -> DataFrame:
    """Compute correlations per lag from :func:`lagged_effect`, excluding rows with nulls."""
    return (
        lagged_growth.dropna()
        .groupBy("lag_years")
        .agg(
            F.count("*").alias("n"),
            correlation("gdp_growth_pct", "wage_growth_pct").alias("wage_corr"),
            correlation("gdp_growth_pct", "price_growth_pct").alias("price_corr"),
        )
    )


def food_correlation(
    prices: DataFrame,
    domestic_gdp: DataFrame,
    lags: Sequence[int] = LAGS,
    min_pairs: int = 3,
) -> DataFrame:
    """Correlate each food's year-over-year price growth with GDP growth at each lag."""
    domestic_growth = consecutive_years(domestic_gdp, [], "gdp").withColumn(
        "gdp_growth_pct", exact.percent_change("gdp", "prev_gdp")
    )
    price_growth = (
        consecutive_years(prices, [CATEGORY], "avg_price")
        .withColumn(
            "price_growth_pct", exact.percent_change("avg_price", "prev_avg_price")
        )
        .dropna(subset=["price_growth_pct"])
    )
    return (
        join_lagged_gdp_growth(price_growth, domestic_growth, lags)
        .groupBy(CATEGORY, "lag_years")
        .agg(
            F.count("*").alias("n"),
            correlation("gdp_growth_pct", "price_growth_pct").alias("price_corr"),
        )
        .filter(F.col("n") >= min_pairs)
    )


def yoy_growth(
    series: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Compute unrounded year-over-year percent growth, dropping rows with no prior-year value."""
    growth = exact.unrounded_change(column, f"prev_{column}").alias(output_col)
    return (
        consecutive_years(series, keys, column).select(*keys, "year", growth).dropna()
    )


def wage_response_models(
    wages: DataFrame, domestic_gdp: DataFrame, min_years: int = 5
) -> DataFrame:
    """Fit an OLS regression of each industry's wage growth on current and prior-year GDP growth.

    The two-regressor normal equations are solved in closed form from one aggregate per industry.
    """
    regressors = consecutive_years(yoy_growth(domestic_gdp, [], "gdp", "x"), [], "x")
    samples = broadcast_join_by_period(
        yoy_growth(wages, [INDUSTRY], "avg_wages", "y"), regressors
    )

    var_x = F.var_pop("x")
    var_lag = F.var_pop("prev_x")
    cov_x_lag = F.covar_pop("x", "prev_x")
    cov_y_x = F.covar_pop("y", "x")
    cov_y_lag = F.covar_pop("y", "prev_x")
    determinant = var_x * var_lag - cov_x_lag * cov_x_lag
    scale = F.avg(F.col("x") ** 2) * F.avg(F.col("prev_x") ** 2)
    divisor = F.when(determinant > _COLLINEARITY_TOLERANCE * scale, determinant)
    coef_x = (cov_y_x * var_lag - cov_y_lag * cov_x_lag) / divisor
    coef_lag = (cov_y_lag * var_x - cov_y_x * cov_x_lag) / divisor
    intercept = F.avg("y") - coef_x * F.avg("x") - coef_lag * F.avg("prev_x")
    return (
        samples.groupBy(INDUSTRY)
        .agg(
            F.count("*").alias("n"),
            F.round(intercept, 4).alias("intercept"),
            F.round(coef_x, 4).alias("same_year_effect"),
            F.round(coef_lag, 4).alias("next_year_effect"),
        )
        .filter(F.col("n") >= min_years)
    )
