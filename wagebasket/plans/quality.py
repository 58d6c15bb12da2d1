"""Data-quality reports to review before relying on the study's results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY, INDUSTRY
from wagebasket.operators import audit, names, quality, wages
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location
from wagebasket.sources.schemas import SOURCE_SCHEMAS
from wagebasket.sources.tables import StoredTable
from wagebasket.sources.workspace import new_scratch_path

# Expected unique key of each source table that may contain duplicates.
TABLE_KEYS = {
    "payroll": ["payroll_id"],
    "prices": ["price_id"],
    "economies": ["country", "year"],
    "countries": ["country"],
}


def source_load_profile(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the completeness of each declared column in the six sources; fail if one is missing.

    Counts are exact. A string counts as padded if it is empty or has a leading or trailing space.
    """
    tables = Inputs(spark, location, settings).open_all()
    return _union_with_label(
        "table_name", {name: quality.column_profile(tables[name]) for name in tables}
    )


def excluded_row_audit(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    quarantine: str | None = None,
) -> DataFrame:
    """Count all wage and price rows by outcome: used by the study, or the reason for exclusion.

    Rows with an unknown code, no year or no value are also written in full, with their outcome,
    to the ``payroll`` and ``prices`` tables in the ``quarantine`` directory.
    """
    inputs = Inputs(spark, location, settings)
    payroll = audit.payroll_audit_table(
        inputs.payroll,
        inputs.industries,
        settings.wage_type_code,
        settings.calculation_code,
    )
    prices = audit.prices_audit_table(inputs.prices, inputs.categories)
    outcomes = audit.cell_outcomes(payroll, prices)
    quarantine = quarantine or new_scratch_path(spark, "quarantine")
    for table in (payroll, prices):
        schema = {**SOURCE_SCHEMAS[table.name], "outcome": "string"}
        quarantine_table = StoredTable(spark, f"{quarantine}/{table.name}", schema)
        quarantine_table.replace(audit.rejected_rows(table, outcomes).hint("rebalance"))
    return outcomes.groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )


def repeated_key_report(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate keys, which bias means or cause join fan-out.

    A ``version_count`` of 1 means plain duplicates; higher values mean corrections or conflicts.
    """
    inputs = Inputs(spark, location, settings)
    duplicates = {
        name: quality.find_duplicate_keys(inputs.table(name), key)
        for name, key in TABLE_KEYS.items()
    }
    return _union_with_label("table_name", duplicates)


def series_gaps(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps within each series, where a multi-year change would be reported as annual.

    Returns one row per run of consecutive missing years in an industry's wage, a food's national
    price or a country's GDP.
    """
    inputs = Inputs(spark, location, settings)
    gaps = {
        "wage": quality.find_year_gaps(inputs.annual_wages(), INDUSTRY, "avg_wages"),
        "price": quality.find_year_gaps(inputs.annual_prices(), CATEGORY, "avg_price"),
        "gdp": quality.find_year_gaps(inputs.economies, "country", "gdp"),
    }
    return _union_with_label("series_kind", gaps)


def all_industry_wage_check(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the study's national wage with the reported all-industry wage that it excludes."""
    inputs = Inputs(spark, location, settings)
    return as_report(
        wages.compare_derived_to_reported(inputs.wage_reports(), inputs.industries)
    )


def national_price_check(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often a food's national price is outside the same week's regional price range.

    Returns one row per food and year, using dates that have both national and regional quotes.
    """
    inputs = Inputs(spark, location, settings)
    return quality.compare_national_to_regional(inputs.quotes(), inputs.categories)


def price_outliers(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    factor: float = 3,
) -> DataFrame:
    """Find outlier quotes that distort the annual means.

    A quote is an outlier if it is not positive, or differs from the median positive quote for its
    food and year by a ratio greater than ``factor``. Quotes are not deduplicated.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        quality.find_outlier_quotes(inputs.quotes(), inputs.categories, factor)
    )


def late_row_impact(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much late-arriving rows and corrections changed each annual price.

    The baseline is a run on 1 February of the following year. Prices with no late-arriving rows are
    excluded.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(
        quality.late_row_impact(inputs.national_quotes(), inputs.categories)
    )


def correction_impact(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how duplicate and superseded quotes, which the study includes, affect annual prices.

    Returns one row per food and year whose price changes when quotes are deduplicated to their
    latest version.
    """
    inputs = Inputs(spark, location, settings)
    return as_report(quality.correction_impact(inputs.prices, inputs.categories))


def country_lookup(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    term: str = "Czech",
) -> DataFrame:
    """Look up the home country's spelling in the indicators by case-sensitive substring match."""
    countries = Inputs(spark, location, settings).economies.select("country")
    return countries.filter(F.col("country").contains(term)).distinct()


def country_name_matching(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    max_edits: int = 2,
) -> DataFrame:
    """Find countries left unmatched by the join on name and suggest a fuzzy match for each.

    The suggestion is the listed name with the smallest edit distance, ignoring case and surrounding
    spaces, or null if none is within ``max_edits``.
    """
    inputs = Inputs(spark, location, settings)
    return names.unlisted_countries(inputs.economies, inputs.countries, max_edits)


def category_name_variants(
    spark: SparkSession, location: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find food codes that share a name, ignoring case, accents and spacing.

    Returns one row per such code, with the size of its group and the group's first code.
    """
    return names.food_name_variants(Inputs(spark, location, settings).categories)


def _union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    labelled = (
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.union, labelled)
