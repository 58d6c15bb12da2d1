"""Test helpers for comparing results with expected rows and reference SQL."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wagebasket.plans.sql import with_shared_ctes
from wagebasket.sources.schemas import SOURCE_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the six source tables registered as views."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
    return connection


def select(source_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the shared CTEs."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(with_shared_ctes(query)).df()


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture physical plans this thread runs in the block, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    sc = spark.sparkContext
    job_description, plans = uuid.uuid4().hex, []

    def get_last_execution_id() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_id = get_last_execution_id() + 1
    sc.setJobDescription(job_description)
    try:
        yield plans
    finally:
        sc.setJobDescription(None)
    for execution in map(
        status_store.execution, range(first_id, get_last_execution_id() + 1)
    ):
        if execution.isDefined() and execution.get().description() == job_description:
            plans.append(execution.get().physicalPlanDescription())
    assert plans, "nothing was run"


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark always gives a rewritten file a new name."""
    return set(directory.rglob("*.parquet"))


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-12
) -> None:
    """Assert rows match in any order, including duplicates. Floats use a relative tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        is_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_ordered(df: DataFrame, *columns: str) -> None:
    """Assert rows are sorted ascending by the columns (nulls first, strings by code point)."""
    sort_keys = [
        [(row[name] is not None, row[name]) for name in columns] for row in df.collect()
    ]
    assert sort_keys == sorted(sort_keys), f"rows are not ordered by {columns}"


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(query)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
        assert (
            df.dtypes == expected_dtypes
        ), f"got {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(rows(df), expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.9g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
