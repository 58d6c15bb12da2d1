"""Imputation of missing wages and prices.

A cell's log value is modelled as a sum of effects, each fitted as the mean residual of the
preceding effects. Cells flagged ``is_hidden`` form a holdout set: they are imputed as if they were
missing, to measure imputation accuracy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, INDUSTRY, REGION
from wagebasket.functions import exact
from wagebasket.operators import observations
from wagebasket.operators.joins import size_aware_join, repartition_by_key
from wagebasket.sources.workspace import checkpoint


def wage_cells(reports: DataFrame, industries: DataFrame, hold_out: bool) -> DataFrame:
    """Aggregate wages by industry and quarter. ``hold_out`` flags 20% of cells, across both."""
    valid_df = observations.filter_quarterly(observations.filter_positive(reports))
    cells = _aggregate_cells(valid_df, [INDUSTRY, "year", "quarter"])
    fold_key = F.ascii(INDUSTRY).cast("long") + F.col("year") + F.col("quarter")
    return observations.filter_listed_industries(cells, industries).withColumn(
        "is_hidden", F.lit(hold_out) & (fold_key % 5 == 0)
    )


def estimate_wages(cells: DataFrame) -> DataFrame:
    """Impute :func:`wage_cells` that are held out, or missing in an otherwise reported quarter."""
    cells = checkpoint(_with_known_logs(cells))
    quarters = cells.select("year", "quarter").distinct()
    grid = _cross_join_periods(cells.select(INDUSTRY).distinct(), quarters)
    model = grid.join(cells, grid.columns, "left").withColumn(
        "fitted", F.zeroifnull(cells.agg(F.avg("known")).scalar())
    )
    year_window = Window.partitionBy("year")
    industry_window = Window.partitionBy(INDUSTRY)
    # Each effect's window and shrinkage: the report count at which the effect is shrunk by half.
    for window, shrinkage in [
        (year_window, 0),
        (industry_window, 0),
        (Window.partitionBy("quarter"), 0),
        (year_window, 0),
        (Window.partitionBy("year", "quarter"), 100),
        (industry_window.orderBy(F.col("year").cast("long")).rangeBetween(-2, 2), 3),
        (Window.partitionBy(INDUSTRY, "year"), 8),
    ]:
        model = _add_effect(model, window, F.col("observations"), shrinkage)
    return _imputed_values(model, grid.columns, "wage")


def regional_cells(
    quotes: DataFrame, categories: DataFrame, hold_out: bool
) -> DataFrame:
    """Aggregate prices by year, food and non-empty region code.

    Where a food has at least three regions in a year, ``hold_out`` flags one, rotating by year.
    """
    valid_df = observations.filter_positive(quotes).filter(F.col(REGION) != "")
    cells = _aggregate_cells(valid_df, ["year", CATEGORY, REGION]).repartition(CATEGORY)
    window = Window.partitionBy(CATEGORY, "year")
    n_regions = F.count("*").over(window)
    row_number = F.row_number().over(window.orderBy(REGION))
    is_holdout = (n_regions >= 3) & (row_number - 1 == F.pmod("year", n_regions))
    return observations.filter_listed_foods(cells, categories).withColumn(
        "is_hidden", F.lit(hold_out) & is_holdout
    )


def estimate_regional_prices(cells: DataFrame) -> DataFrame:
    """Impute :func:`regional_cells` that are held out, or missing in a year the food has prices.

    Each estimate combines a food-year effect, a region effect across all foods, and a food-region
    interaction estimated from other years.
    """
    food_year_window = Window.partitionBy(CATEGORY, "year")
    residual = F.col("known") - F.avg("known").over(food_year_window)
    keys = ["year", CATEGORY, REGION]
    cells = _with_known_logs(cells).select(
        *keys, "actual", "known", residual.alias("excess")
    )
    cells = checkpoint(cells)
    region_effects = cells.groupBy(REGION).agg(
        F.zeroifnull(F.avg("excess")).alias("fitted")
    )
    by_region = F.map_from_entries(
        F.collect_list(F.struct(REGION, F.struct("actual", "known")))
    )
    # Repartition by food before the join fans out by region; later steps reuse this partitioning.
    food_years = (
        repartition_by_key(cells, CATEGORY)
        .groupBy("year", CATEGORY)
        .agg(by_region.alias("cells"))
    )
    # Region code cardinality is unbounded, so check the lookup's size before broadcasting it.
    region_years = _cross_join_periods(region_effects, cells.select("year").distinct())
    model = (
        size_aware_join(food_years, region_years, ["year"])
        .withColumn("cell", F.col("cells")[F.col(REGION)])
        .select(*keys, "cell.*", "fitted")
    )
    food_region_window = Window.partitionBy(CATEGORY, REGION)
    for window, shrinkage in [
        (food_year_window, 0),
        (food_region_window, 1),
        (food_year_window, 0),
    ]:
        model = _add_effect(model, window, F.lit(1), shrinkage)
    return _imputed_values(model, keys, "price")


def _aggregate_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each cell's mean (``actual``) and trimmed mean without min and max (``typical``)."""
    count = F.count("*")
    trimmed_sum = (F.sum("value") - F.min("value") - F.max("value")).cast("double")
    mean = exact.unrounded_mean("value")
    return df.groupBy(*keys).agg(
        count.alias("observations"),
        mean.alias("actual"),
        F.when(count > 2, trimmed_sum / (count - 2)).otherwise(mean).alias("typical"),
    )


def _with_known_logs(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "known", F.when(~F.col("is_hidden"), F.log("typical"))
    ).drop("typical")


def _cross_join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join each row with a set of years or quarters, whose size the date range bounds."""
    entries = periods.agg(F.collect_list(F.struct("*"))).scalar()
    return df.withColumn("entries", entries).select(*df.columns, F.inline("entries"))


def _add_effect(
    model: DataFrame, window: WindowSpec, weight: Column, shrinkage: float
) -> DataFrame:
    residual = F.col("known") - F.col("fitted")
    observed_weight = F.sum(F.when(F.col("known").isNotNull(), weight)).over(window)
    effect = F.sum(weight * residual).over(window) / (observed_weight + shrinkage)
    return model.withColumn("fitted", F.col("fitted") + F.zeroifnull(effect))


def _imputed_values(model: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    return model.filter(F.col("known").isNull()).select(
        *keys,
        F.col("actual").alias(f"actual_{metric}"),
        F.exp("fitted").alias(f"estimated_{metric}"),
    )
