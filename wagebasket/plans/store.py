"""Build, incrementally refresh and query the study's two stored tables."""

import uuid
from datetime import datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY_NAME, INDUSTRY_NAME
from wagebasket.functions.periods import timestamp_ntz_literal
from wagebasket.operators import annual, gdp, observations, questions
from wagebasket.operators.series import year_span
from wagebasket.plans.inputs import Inputs
from wagebasket.session import unsorted_writes
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.schemas import MACRO_PANEL, WAGE_PRICE_PANEL
from wagebasket.sources.tables import StoredTable, UnfinishedBuildError
from wagebasket.sources.workspace import checkpoint, new_scratch_path

# The column summed for each output's control total.
CONTROL_COLUMNS = {
    "wage_price_panel": "avg_price",
    "macro_panel": "gdp",
    "wage_trend": "yoy_change_pct",
    "purchasing_power": "quantity_affordable",
    "price_growth_ranking": "avg_annual_growth_pct",
    "price_wage_gap": "difference_pct",
    "gdp_wage_price_growth": "gdp_growth_pct",
}

# The column holding each answer's headline metric.
HEADLINE_COLUMNS = {
    "wage_trend": "avg_wages",
    "purchasing_power": "quantity_affordable",
    "price_growth_ranking": "avg_annual_growth_pct",
    "price_wage_gap": "difference_pct",
    "gdp_wage_price_growth": "gdp_growth_pct",
}

_OUTDATED = "outdated"


class StudyStore:
    """The primary table of wages and prices, and the secondary table of country indicators.

    Each table name is a path or a catalog name, and defaults to a new path in the shared scratch
    directory. Reading a table left incomplete by an interrupted run raises
    :class:`UnfinishedBuildError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        primary: str | None = None,
        secondary: str | None = None,
    ) -> None:
        primary = primary or new_scratch_path(spark, "wage_price_panel")
        secondary = secondary or new_scratch_path(spark, "macro_panel")
        self.primary = StoredTable(
            spark, primary, WAGE_PRICE_PANEL, partition_by="year"
        )
        self.secondary = StoredTable(spark, secondary, MACRO_PANEL)

    def replace_primary(self, inputs: Inputs) -> None:
        """Overwrite the primary table with annual industry wages and food prices joined on year."""
        panel = inputs.series().panel()
        self._outdate_secondary()
        with unsorted_writes(inputs.spark):
            self.primary.replace(panel)

    def replace_secondary(self, inputs: Inputs, span: DataFrame | None = None) -> None:
        """Overwrite the secondary table with the country indicators for the year range ``span``.

        Defaults to the primary table's year range.
        """
        self.secondary.replace(
            inputs.macro_panel(self.span() if span is None else span)
        )

    def rebuild(self, inputs: Inputs, build_id: str | None = None) -> None:
        """Rebuild the primary table, then the secondary table for the same year range.

        All sources are validated before anything is written. An interrupted build can be retried;
        a retry with the same ``build_id`` skips the primary table if it was already completed.
        """
        build_marker = f"build-{quote(build_id or uuid.uuid4().hex, safe='')}"
        inputs.open_all()
        if build_marker not in self.primary.stamps():
            self.replace_primary(inputs)
            self.primary.stamp(build_marker)
        self.replace_secondary(inputs)

    def refresh(self, inputs: Inputs, loaded_since: datetime) -> list[int]:
        """Run :meth:`refresh_primary`, then rebuild the secondary table for the new year range."""
        inputs.open_all()
        years = self.refresh_primary(inputs, loaded_since)
        self.replace_secondary(inputs)
        return years

    def refresh_primary(self, inputs: Inputs, loaded_since: datetime) -> list[int]:
        """Recompute the partitions with rows loaded since ``loaded_since`` and return their years.

        Each affected year is rebuilt from all its source rows, so late-arriving rows update past
        years and a newly comparable year is written in full. The refresh is idempotent and safe to
        retry after an interruption.
        """
        if not self.primary.was_built():
            raise UnfinishedBuildError(
                f"{self.primary.name} must be built before it is refreshed"
            )
        reports = inputs.wage_reports()
        quotes = inputs.national_quotes()
        is_new = F.col("loaded_at") >= timestamp_ntz_literal(loaded_since)
        updates = _build_annual_series(
            inputs, reports.filter(is_new), quotes.filter(is_new)
        )
        updated_years = (
            updates.wages.select("year").union(updates.prices.select("year")).distinct()
        )
        years = sorted(row.year for row in updated_years.collect())
        if years:
            reports = reports.filter(F.col("year").isin(years))
            quotes = observations.filter_years(quotes, years)
            self._outdate_secondary()
            with unsorted_writes(inputs.spark):
                self.primary.replace_partitions(
                    _build_annual_series(inputs, reports, quotes).panel()
                )
        return years

    def span(self) -> DataFrame:
        """Return one row with the first and last year of the primary table."""
        years = F.lit(_require_complete(self.primary).partitions()).cast("array<int>")
        return year_span(self.primary.spark.tvf.explode(years).toDF("year"))

    def series(self) -> annual.AnnualSeries:
        """Read the annual wage and price series from the primary table."""
        return annual.AnnualSeries.from_panel(_require_complete(self.primary).read())

    def indicators(self) -> DataFrame:
        """Read the country indicators from the secondary table."""
        return _require_complete(self.secondary).read()

    def tables(self) -> dict[str, DataFrame]:
        """Return both tables, keyed by the name of the job that writes each one."""
        panel = _require_complete(self.primary).read()
        return {"wage_price_panel": panel, "macro_panel": self.indicators()}

    def yearly_totals(self) -> DataFrame:
        """Return the row count (``rows``) and control total (``total``) per table and year.

        The result is checkpointed so that it survives a rebuild.
        """
        totals = (
            df.groupBy(F.lit(name).alias("table_name"), "year").agg(
                F.count("*").alias("rows"), F.sum(CONTROL_COLUMNS[name]).alias("total")
            )
            for name, df in self.tables().items()
        )
        return checkpoint(reduce(DataFrame.union, totals))

    def changes_since(self, previous_totals: DataFrame) -> DataFrame:
        """Compare each table and year with a :meth:`yearly_totals` snapshot taken earlier."""
        before = previous_totals.select(
            "table_name", "year", F.col("rows").alias("rows_before")
        )
        return before.join(self.yearly_totals(), ["table_name", "year"], "full").select(
            "table_name",
            "year",
            F.zeroifnull("rows_before").alias("rows_before"),
            F.zeroifnull("rows").alias("rows_after"),
            F.col("total").alias("total_after"),
        )

    def answers(self, settings: Settings = DEFAULTS) -> dict[str, DataFrame]:
        """Compute the five answers, each sorted for presentation, reading the series only once."""
        home_growth = gdp.filter_country(
            gdp.gdp_growth(self.indicators()), settings.home_country
        )
        series = self.series().keeping_wages().keeping_prices()
        levels = series.national_levels()
        return {
            "wage_trend": questions.wage_trend(series),
            "purchasing_power": questions.purchasing_power(
                series, settings.basket_terms
            ),
            "price_growth_ranking": questions.price_growth_ranking(series),
            "price_wage_gap": questions.price_wage_gap(levels, settings.gap_threshold),
            "gdp_wage_price_growth": questions.gdp_wage_price_growth(
                home_growth, levels
            ),
        }

    def _outdate_secondary(self) -> None:
        if self.secondary.exists():
            self.secondary.stamp(_OUTDATED)


def control_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, year range and exact control total of each study output."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        year = F.col("year") if "year" in df.columns else F.lit(None).cast("int")
        return df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sum(CONTROL_COLUMNS[name]).cast("double").alias("control_total"),
        )

    return reduce(
        DataFrame.union, (summarize(name, df) for name, df in outputs.items())
    )


def headline_figures(outputs: dict[str, DataFrame]) -> DataFrame:
    """Union the five answers, keeping each row's year, industry or food, and headline metric."""

    def select_figures(name: str, df: DataFrame) -> DataFrame:
        def find_column(*candidates: str) -> Column:
            return next(
                (df[column] for column in candidates if column in df.columns),
                F.lit(None),
            )

        return df.select(
            F.lit(name).alias("output_name"),
            find_column("year").cast("int").alias("year"),
            find_column(INDUSTRY_NAME, CATEGORY_NAME).cast("string").alias("item_name"),
            df[HEADLINE_COLUMNS[name]].cast("double").alias("figure"),
        )

    return reduce(
        DataFrame.union,
        (select_figures(name, outputs[name]) for name in HEADLINE_COLUMNS),
    )


def _build_annual_series(
    inputs: Inputs, reports: DataFrame, quotes: DataFrame
) -> annual.AnnualSeries:
    return annual.AnnualSeries(
        annual.annual_wages(reports, inputs.industries),
        annual.annual_prices(quotes, inputs.categories),
    )


def _require_complete(table: StoredTable) -> StoredTable:
    if not table.is_complete() or _OUTDATED in table.stamps():
        raise UnfinishedBuildError(
            f"{table.name} is missing or unfinished; run its build again"
        )
    return table
