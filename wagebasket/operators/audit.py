"""Audit every payroll and price row, recording whether the study uses it and, if not, why.

A row's outcome depends only on its cell, a grouping key made of its exclusion reason or, if it is
in scope, its code, year and whether it has a value. Rows are counted per cell, and only these
aggregates are joined to the lookup tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import INDUSTRY, REGION
from wagebasket.operators.joins import size_aware_join, broadcast_join_by_period
from wagebasket.operators.observations import is_measure
from wagebasket.sources.workspace import checkpoint

# Outcomes that indicate an invalid row, as opposed to one that is outside the study's scope.
REJECTION_REASONS = ("unknown_code", "no_year", "null_value")


@dataclass(frozen=True)
class AuditedTable:
    """A source table with its code lookup table and the expression for each row's cell key."""

    name: str
    rows: DataFrame
    codes: DataFrame
    cell: Column


def payroll_audit_table(
    payroll: DataFrame,
    industries: DataFrame,
    value_type_code: int,
    calculation_code: int,
) -> AuditedTable:
    """Define the payroll audit. Rows reporting the given measure for a single industry are in scope."""
    is_wage = F.coalesce(is_measure(value_type_code, calculation_code), F.lit(False))
    exclusion_reason = F.when(~is_wage, "other_measure").when(
        F.col(INDUSTRY).isNull(), "all_industries"
    )
    cell = _cell_key(exclusion_reason, F.col(INDUSTRY), F.col("payroll_year"))
    return AuditedTable("payroll", payroll, industries, cell)


def prices_audit_table(prices: DataFrame, categories: DataFrame) -> AuditedTable:
    """Define the price audit. Only national rows are in scope."""
    exclusion_reason = F.when(F.col(REGION).isNotNull(), "regional")
    cell = _cell_key(exclusion_reason, F.col("category_code"), F.year("date_from"))
    return AuditedTable("prices", prices, categories, cell)


def cell_outcomes(payroll: AuditedTable, prices: AuditedTable) -> DataFrame:
    """Return the ``outcome`` and ``row_count`` for each ``table_name`` and ``cell``."""
    cells = checkpoint(_validate_cells(payroll).union(_validate_cells(prices)))
    year_coverage = (
        cells.filter(F.col("rejection").isNull())
        .groupBy("year")
        .agg((F.min("table_name") < F.max("table_name")).alias("in_both"))
    )
    fallback_outcome = (
        F.when(~F.col("in_both"), "unshared_year")
        .when(~F.col("cell.has_value"), "null_value")
        .otherwise("used")
    )
    return broadcast_join_by_period(cells, year_coverage, how="left").select(
        "table_name",
        "cell",
        F.coalesce("rejection", fallback_outcome).alias("outcome"),
        "row_count",
    )


def rejected_rows(table: AuditedTable, outcomes: DataFrame) -> DataFrame:
    """Return a table's invalid rows with all source columns and their ``outcome``."""
    rejected_cells = outcomes.filter(
        (F.col("table_name") == table.name) & F.col("outcome").isin(*REJECTION_REASONS)
    )
    in_scope_rows = table.rows.withColumn("cell", table.cell).filter(
        F.col("cell.left_out").isNull()
    )
    return size_aware_join(
        in_scope_rows, rejected_cells.select("cell", "outcome"), ["cell"]
    ).drop("cell")


def _cell_key(exclusion_reason: Column, code: Column, year: Column) -> Column:
    in_scope = exclusion_reason.isNull()
    return F.struct(
        exclusion_reason.alias("left_out"),
        F.when(in_scope, code).alias("code"),
        F.when(in_scope, year).alias("year"),
        F.col("value").isNotNull().alias("has_value"),
    )


def _validate_cells(table: AuditedTable) -> DataFrame:
    """Count rows per cell and set ``rejection`` from checks that do not depend on the other table."""
    cells = table.rows.groupBy(table.cell.alias("cell")).agg(
        F.count("*").alias("row_count")
    )
    validation_error = F.when(F.col("code").isNull(), "unknown_code").when(
        F.col("cell.year").isNull(), "no_year"
    )
    return cells.join(table.codes, F.col("cell.code") == F.col("code"), "left").select(
        F.lit(table.name).alias("table_name"),
        "cell",
        "cell.year",
        "row_count",
        F.coalesce("cell.left_out", validation_error).alias("rejection"),
    )
