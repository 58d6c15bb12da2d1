"""Schemas for the six source tables and the study's two stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

SOURCE_SCHEMAS: Mapping[str, Schema] = {
    "payroll": {
        "payroll_id": "bigint",
        "payroll_year": "int",
        "payroll_quarter": "int",
        "industry_branch_code": "string",
        "value_type_code": "int",
        "calculation_code": "int",
        "value": "decimal(18,2)",
        "loaded_at": "timestamp_ntz",
    },
    "industries": {"code": "string", "name": "string"},
    "prices": {
        "price_id": "bigint",
        "date_from": "date",
        "category_code": "string",
        "region_code": "string",
        "value": "decimal(18,2)",
        "loaded_at": "timestamp_ntz",
    },
    "categories": {
        "code": "string",
        "name": "string",
        "price_value": "double",
        "price_unit": "string",
    },
    "economies": {
        "country": "string",
        "year": "int",
        "gdp": "decimal(18,2)",
        "gini": "double",
        "population": "bigint",
        "taxes": "double",
    },
    "countries": {
        "country": "string",
        "capital_city": "string",
        "currency_name": "string",
        "region_in_world": "string",
        "continent": "string",
    },
}

WAGE_PRICE_PANEL: Schema = {
    "year": "int",
    "industry_branch_code": "string",
    "industry_branch_name": "string",
    "avg_wages": "decimal(18,2)",
    "food_category_code": "string",
    "food_category_name": "string",
    "food_price_value": "double",
    "food_price_unit": "string",
    "avg_price": "decimal(18,2)",
}

MACRO_PANEL: Schema = {
    "country": "string",
    "capital_city": "string",
    "currency_name": "string",
    "region_in_world": "string",
    "year": "int",
    "gdp": "decimal(18,2)",
    "gini": "double",
    "population": "bigint",
    "taxes": "double",
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser knows to be empty."""
    columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
    return spark.range(1).select(*columns).limit(0)


def conform(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Select and cast the declared columns, dropping all others.

    Raises:
        MissingColumnError: If declared columns are missing. The message names them and the table.
    """
    present = {name.lower() for name in df.columns}
    missing = [name for name in schema if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {table} has no column {', '.join(missing)}")
    if df.dtypes == list(schema.items()):
        return df
    return df.select(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in schema.items())
    )
