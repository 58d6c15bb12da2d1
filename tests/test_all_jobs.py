"""Tests that every catalogue job matches its reference SQL and avoids unscalable plan operators."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, assert_ordered, executed_plans
from wagebasket.columns import CATEGORY, CATEGORY_NAME
from wagebasket.plans.catalogue import discover_jobs
from wagebasket.plans.sql import load_job_sql
from wagebasket.sources.readers import Sources

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if load_job_sql(job)
}
JOBS_WITHOUT_SQL = {
    name: job for name, job in discover_jobs().items() if name not in JOBS_WITH_SQL
}
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def locations(spark, medium, messy, sparse, empty) -> dict:
    """Map each source directory to its job input. The messy tables span multiple partitions."""
    repartitioned = {
        name: df.repartition(3) for name, df in Sources(spark, messy).open_all().items()
    }
    return {medium: medium, messy: repartitioned, sparse: sparse, empty: empty}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, locations):
    def check_job(source_dir: str) -> None:
        with executed_plans(spark) as plans:
            result_df = JOBS_WITH_SQL[name](spark, locations[source_dir])
            assert_matches_sql(result_df, source_dir, load_job_sql(JOBS_WITH_SQL[name]))
        assert not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_job, locations))


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_sources(spark, name, empty):
    with executed_plans(spark) as plans:
        assert JOBS_WITHOUT_SQL[name](spark, empty).collect() == []
    assert not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("price_list", ["year", CATEGORY_NAME, CATEGORY]),
        ("foods_by_price", ["avg_price", CATEGORY]),
    ],
)
def test_listing_is_sorted(spark, messy, name, order):
    assert_ordered(JOBS_WITH_SQL[name](spark, messy), *order)
