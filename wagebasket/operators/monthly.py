"""Sub-annual price series, built from the positive quotes of listed foods.

Quotes are first aggregated to one row per series and month or date. This bounds the input to
windows and joins by the number of periods per series, regardless of the number of quotes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, REGION
from wagebasket.functions import exact
from wagebasket.functions.periods import month_number
from wagebasket.operators.observations import filter_listed_foods, filter_positive
from wagebasket.operators.series import history_window, lag_by_periods

DAYS_PER_YEAR = 365.25


def monthly_prices(quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the unrounded mean ``price`` per food and ``month_start``."""
    by_month = filter_positive(quotes).groupBy(
        CATEGORY, F.trunc("date_from", "month").alias("month_start")
    )
    return filter_listed_foods(
        by_month.agg(exact.unrounded_mean("value").alias("price")), categories
    )


def rounded_monthly_prices(
    quotes: DataFrame, categories: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``avg_price``, rounded to the cent, per key and ``month_start``."""
    by_month = filter_positive(quotes).groupBy(
        *keys, F.trunc("date_from", "month").alias("month_start")
    )
    return filter_listed_foods(
        by_month.agg(exact.mean("value").alias("avg_price")), categories
    )


def monthly_inflation(quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year price changes per food and region."""
    month_window = history_window([CATEGORY, REGION], "month")
    return (
        rounded_monthly_prices(quotes, categories, [CATEGORY, REGION])
        .withColumn("month", month_number("month_start"))
        .withColumns(
            {
                "month_ago": lag_by_periods("avg_price", month_window, 1),
                "year_ago": lag_by_periods("avg_price", month_window, 12),
            }
        )
        .select(
            CATEGORY,
            REGION,
            "month_start",
            "avg_price",
            exact.percent_change("avg_price", "month_ago").alias("mom_change_pct"),
            exact.percent_change("avg_price", "year_ago").alias("yoy_change_pct"),
        )
    )


def change_frequency(national_quotes: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the frequency and mean absolute size of month-over-month price changes per food."""
    price = F.col("avg_price")
    prev_price = F.col("month_ago")
    abs_change_pct = F.when(
        price != prev_price, F.abs(exact.percent_change(price, prev_price))
    )
    return (
        rounded_monthly_prices(national_quotes, categories, [CATEGORY])
        .withColumn("month", month_number("month_start"))
        .withColumn(
            "month_ago",
            lag_by_periods("avg_price", history_window([CATEGORY], "month"), 1),
        )
        .dropna(subset=["month_ago"])
        .withColumn("size", abs_change_pct)
        .groupBy(CATEGORY)
        .agg(
            F.count("*").alias("month_count"),
            F.count_if(price > prev_price).alias("rise_count"),
            F.count_if(price < prev_price).alias("fall_count"),
            exact.ratio(100 * F.count("size"), F.count("*")).alias(
                "change_frequency_pct"
            ),
            exact.ratio(F.sum("size"), F.count("size")).alias("mean_change_size_pct"),
        )
    )


def rolling_stats(quotes: DataFrame, categories: DataFrame, days: int) -> DataFrame:
    """Compute quote count, mean, min and max per food and region over the trailing ``days``.

    The daily aggregate can be nearly as large as the input and is shuffled twice, so its rows are
    kept narrow: the date is stored only as a day number, and the total as integers.
    """
    scale = quotes.schema["value"].dataType.scale
    billions, remainder = exact.integer_parts("value", scale)
    daily = (
        filter_positive(quotes)
        .groupBy(CATEGORY, REGION, F.unix_date("date_from").alias("day"))
        .agg(
            F.count("*").alias("quotes"),
            F.sum(billions).alias("billions"),
            F.sum(remainder).alias("rest"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    window = history_window([CATEGORY, REGION], "day").rangeBetween(
        1 - days, Window.currentRow
    )
    total = exact.from_integer_parts("trailing_billions", "trailing_rest", scale)
    return (
        filter_listed_foods(daily, categories)
        .withColumns(
            {
                "quote_count": F.sum("quotes").over(window),
                "trailing_billions": F.sum("billions").over(window),
                "trailing_rest": F.sum("rest").over(window),
                "min_price": F.min("low").over(window),
                "max_price": F.max("high").over(window),
            }
        )
        .withColumns(
            {"date_from": F.date_from_unix_date("day"), "trailing_total": total}
        )
        .withColumn("avg_price", exact.mean_from_total("trailing_total", "quote_count"))
        .select(
            CATEGORY,
            REGION,
            "date_from",
            "quote_count",
            "avg_price",
            "min_price",
            "max_price",
        )
    )


def interpolate_gaps(monthly: DataFrame) -> DataFrame:
    """Fill interior gaps in each food's :func:`monthly_prices` by linear interpolation."""
    window = history_window([CATEGORY], "month_start")
    next_month = F.coalesce(F.lead("month_start").over(window), "month_start")
    price, step = F.col("price"), F.col("step")
    interpolated_price = price + (F.col("next_price") - price) * step / F.col(
        "distance"
    )
    return (
        monthly.withColumns(
            {"next_month": next_month, "next_price": F.lead(price).over(window)}
        )
        .withColumn(
            "distance", month_number("next_month") - month_number("month_start")
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(F.lit(0), F.greatest(F.col("distance") - 1, F.lit(0)))
            ),
        )
        .select(
            CATEGORY,
            F.add_months("month_start", step).alias("month_start"),
            F.when(step == 0, price).otherwise(interpolated_price).alias("price"),
            (step > 0).alias("is_filled"),
        )
    )


def seasonal_indices(monthly: DataFrame) -> DataFrame:
    """Average each month's ratio of price to annual mean over a food's complete years."""
    window = Window.partitionBy(CATEGORY, "year")
    # Partitioning by food alone lets the window and the aggregation share one shuffle.
    return (
        monthly.repartition(CATEGORY)
        .withColumn("year", F.year("month_start"))
        .withColumns(
            {"months": F.count("*").over(window), "level": F.avg("price").over(window)}
        )
        .filter(F.col("months") == 12)
        .groupBy(CATEGORY, F.month("month_start").alias("month_of_year"))
        .agg(
            F.count("*").alias("year_count"),
            F.avg(F.col("price") / F.col("level")).alias("seasonal_index"),
        )
    )


def log_linear_trends(
    quotes: DataFrame, categories: DataFrame, min_days: int = 365
) -> DataFrame:
    """Fit an OLS regression of log price on date per food and region in a single aggregation."""
    day = F.unix_date("date_from")
    log_price = F.log("value")
    fits = (
        filter_positive(quotes)
        .groupBy(CATEGORY, REGION)
        .agg(
            F.count("*").alias("quote_count"),
            (F.max(day) - F.min(day)).alias("days"),
            F.regr_slope(log_price, day).alias("slope"),
            F.avg(log_price).alias("mean_log_price"),
            (F.max(day) - F.avg(day)).alias("days_past_mean"),
        )
    )
    slope = F.col("slope")
    return filter_listed_foods(
        fits.filter(F.col("days") >= min_days), categories
    ).select(
        CATEGORY,
        REGION,
        "quote_count",
        F.exp(slope * DAYS_PER_YEAR).alias("annual_factor"),
        F.exp(F.col("mean_log_price") + slope * F.col("days_past_mean")).alias(
            "fitted_last_price"
        ),
    )
