"""Industry wage analysis: declines, rankings, weighted means and subtotals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.columns import INDUSTRY
from wagebasket.functions import exact
from wagebasket.operators import observations
from wagebasket.operators.series import (
    consecutive_years,
    history_window,
    lag_by_periods,
    yearly_mean,
)


def decline_summary(changes: DataFrame) -> DataFrame:
    """Summarize year-over-year wage declines per industry: count, longest run and worst change."""
    change = F.col("yoy_change_pct")
    is_decline = F.coalesce(change < 0, F.lit(False))
    # Gaps and islands: consecutive declines share the same running count of non-declining rows.
    runs = changes.withColumn(
        "run", F.count_if(~is_decline).over(history_window([INDUSTRY]))
    )
    runs = runs.withColumn(
        "falls", F.count_if(is_decline).over(Window.partitionBy(INDUSTRY, "run"))
    )
    return (
        runs.filter(change.isNotNull())
        .groupBy(INDUSTRY)
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(is_decline).alias("fall_count"),
            F.max("falls").alias("longest_fall_run"),
            F.min(change).alias("worst_change_pct"),
            F.min(F.struct(change, "year"))["year"].alias("worst_year"),
        )
    )


def rank_industries(wages: DataFrame) -> DataFrame:
    """Rank industries by wage within each year and compute the year-over-year rank gain."""
    year_window = Window.partitionBy("year")
    national_wage = exact.mean_from_total(
        F.sum("avg_wages").over(year_window), F.count("*").over(year_window)
    )
    ranked = wages.dropna(subset=["avg_wages"]).withColumns(
        {
            "wage_rank": F.rank().over(year_window.orderBy(F.desc("avg_wages"))),
            "national": national_wage,
        }
    )
    prev_rank = lag_by_periods(
        "wage_rank", history_window([INDUSTRY], F.col("year").cast("long")), 1
    )
    return ranked.select(
        "year",
        INDUSTRY,
        "avg_wages",
        "wage_rank",
        (prev_rank - F.col("wage_rank")).alias("rank_gain"),
        exact.ratio(100 * F.col("avg_wages"), "national").alias("pct_of_national"),
    )


def wages_with_employment(
    payroll: DataFrame,
    industries: DataFrame,
    wage_type_code: int,
    staff_type_code: int,
    calculation_code: int,
) -> DataFrame:
    """Compute annual ``wage`` and ``staff`` for industries that have both, in one payroll scan."""
    is_wage = observations.is_measure(wage_type_code, calculation_code)
    is_staff = observations.is_measure(staff_type_code, calculation_code)
    annual = (
        observations.dated_reports(payroll)
        .filter(is_wage | is_staff)
        .groupBy("year", INDUSTRY)
        .agg(
            exact.mean(F.when(is_wage, F.col("value"))).alias("wage"),
            exact.mean(F.when(is_staff, F.col("value"))).alias("staff"),
        )
    )
    wage_employment = annual.filter(F.col("wage").isNotNull() & (F.col("staff") > 0))
    return observations.filter_listed_industries(wage_employment, industries)


def weighted_wage(wage_employment: DataFrame) -> DataFrame:
    """Average :func:`wages_with_employment` by year, with and without employment weights."""
    return wage_employment.groupBy("year").agg(
        F.count("*").alias("industry_count"),
        _weighted_mean("wage", "staff").alias("weighted_wage"),
        exact.mean("wage").alias("unweighted_wage"),
    )


def shift_share(wage_employment: DataFrame) -> DataFrame:
    """Decompose employment-weighted wage growth into a pay effect and an industry mix effect.

    The pay effect holds employment at the previous year's levels; the mix effect is the residual.
    Only industries present in :func:`wages_with_employment` for both calendar years are included.
    """
    return (
        consecutive_years(wage_employment, [INDUSTRY], "wage", "staff")
        .groupBy("year")
        .agg(
            F.count("*").alias("industry_count"),
            _weighted_mean("wage", "staff").alias("now"),
            _weighted_mean("wage", "prev_staff").alias("with_old_staff"),
            _weighted_mean("prev_wage", "prev_staff").alias("before"),
        )
        .select(
            "year",
            "industry_count",
            exact.percent_change("now", "before").alias("wage_growth_pct"),
            exact.percent_change("with_old_staff", "before").alias("pay_effect_pct"),
        )
        .withColumn(
            "mix_effect_pct", F.col("wage_growth_pct") - F.col("pay_effect_pct")
        )
    )


def compare_derived_to_reported(reports: DataFrame, industries: DataFrame) -> DataFrame:
    """Compare the mean of annual industry wages with the reported all-industry wage."""
    means = yearly_mean(reports, [INDUSTRY], "wage")
    means = means.join(industries, F.col(INDUSTRY) == F.col("code"), "left")
    is_listed = F.col("code").isNotNull()
    is_total = F.col(INDUSTRY).isNull()
    return (
        means.filter(is_listed | is_total)
        .groupBy("year")
        .agg(
            exact.mean(F.when(is_listed, F.col("wage"))).alias("derived_wage"),
            F.max(F.when(is_total, F.col("wage"))).alias("reported_wage"),
        )
        .withColumn(
            "difference_pct", exact.percent_change("derived_wage", "reported_wage")
        )
    )


def report_cube(reports: DataFrame, industries: DataFrame) -> DataFrame:
    """Build a cube of wage statistics by year, quarter and industry. Null dimensions mark totals.

    The input is pre-aggregated to the finest grain because a cube replicates it per grouping set.
    """
    dimensions = ("year", "quarter", INDUSTRY)
    pre_aggregated = (
        observations.filter_quarterly(observations.filter_non_null(reports))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("reports"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    return (
        observations.filter_listed_industries(pre_aggregated, industries)
        .cube(*dimensions)
        .agg(
            F.sum("reports").alias("report_count"),
            exact.mean_from_total(F.sum("total"), F.sum("reports")).alias("avg_wages"),
            F.min("least").alias("min_wage"),
            F.max("greatest").alias("max_wage"),
        )
    )


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return exact.mean_from_total(
        F.sum(F.col(value_col) * F.col(weight_col)), F.sum(weight_col)
    )
