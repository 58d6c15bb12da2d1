"""Tests for physical plan structure and skewed joins, where one key holds a third of the rows."""

import re
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    get_physical_plan,
    rows,
)
from wagebasket.operators import joins, paths
from wagebasket.plans import (
    affordability,
    drill_down,
    models,
    prices,
    quality,
    stored,
    study,
    wages,
)
from wagebasket.plans.inputs import Inputs
from wagebasket.plans.sql import load_job_sql
from wagebasket.plans.store import StudyStore
from wagebasket.session import session_options
from wagebasket.settings import DEFAULTS


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.wagebasket.rowsPerSalt": "2",
    }
    with session_options(spark, options):
        yield


def find_table_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


def steps(plan: str) -> list[str]:
    """Return the plan's operator names in reverse execution order."""
    return re.findall(r"^[ :+-]*(\w+)", plan, flags=re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        study.wage_trend,
        study.price_growth_ranking,
        study.price_wage_gap,
        prices.basket_composition_effect,
        affordability.quarterly_price_wage_gap,
        affordability.monthly_purchasing_power,
    ],
)
def test_sources_are_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, small, job
):
    plan = get_physical_plan(job(spark, small))
    (prices_scan,), (payroll_scan,) = find_table_scans(
        plan, "prices"
    ), find_table_scans(plan, "payroll")
    assert "IsNull(region_code)" in prices_scan
    assert "EqualTo(value_type_code,1), EqualTo(calculation_code,100)" in payroll_scan
    assert not re.search("loaded_at|price_id|payroll_id", prices_scan + payroll_scan)


def test_categories_are_joined_after_aggregation_without_broadcast(spark, small):
    operators = steps(get_physical_plan(study.annual_prices(spark, small)))
    below_join = operators[
        operators.index("SortMergeJoin") : operators.index("FileScan")
    ]
    assert "BroadcastExchange" not in operators
    assert below_join.count("HashAggregate") == 2


@pytest.mark.parametrize(
    "job", [drill_down.wage_price_pairs, affordability.industry_purchasing_power]
)
def test_no_shuffle_after_industry_fan_out(spark, small, job):
    operators = steps(get_physical_plan(job(spark, small)))
    assert "Exchange" not in operators[: operators.index("BroadcastHashJoin")]


def test_rolling_stats_shuffle_narrow_daily_aggregates(spark, small):
    plan = get_physical_plan(prices.rolling_price_stats(spark, small))
    # Pre-aggregation gives the window one row per date, regardless of a series' quote count.
    above_scan = steps(plan[: plan.index("/prices.parquet")])
    operators = [
        op for op in above_scan if op in ("Window", "Exchange", "HashAggregate")
    ]
    assert operators == [
        "Window",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    for columns in re.findall(r"HashAggregate.* output=\[(.*)\]", plan):
        # An isEmpty flag in the aggregation buffer indicates a decimal sum.
        assert not re.search("isEmpty|date_from", columns)


def test_default_session_writes_primary_table_without_sort(spark, messy):
    session = spark.newSession()
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(max_writers_key)
    store = StudyStore(session)
    inputs = Inputs(session, messy, DEFAULTS)
    with executed_plans(session) as plans:
        store.replace_primary(inputs)
        store.replace_primary(inputs)
        assert store.refresh_primary(inputs, datetime(1970, 1, 1))
    # Replacing an existing table takes two writes.
    assert ["Sort [" in plan for plan in plans if "WriteFiles" in plan] == [False] * 4
    assert session.conf.get(max_writers_key, None) is None
    assert_same_rows(rows(store.primary.read()), rows(inputs.series().panel()))


@pytest.mark.parametrize(
    "job", [affordability.affordability_losses, prices.inflation_contributions]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small, job):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_physical_plan(job(spark, small)),
    )


def test_regional_quotes_are_semi_joined_to_staples_before_aggregation(spark, small):
    plan = get_physical_plan(affordability.regional_purchasing_power(spark, small))
    above_scan = plan[: plan.index("/prices.parquet")]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", above_scan.rpartition("HashAggregate")[2]
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_outlier_detection_scans_quotes_only_twice_despite_skew(
    spark, small, broadcast_bytes
):
    limits = {"hotGroupRows": "40", "broadcastBytes": broadcast_bytes}
    limits = {f"spark.wagebasket.{name}": value for name, value in limits.items()}
    with session_options(spark, limits), executed_plans(spark) as plans:
        quality.price_outliers(spark, small).collect()
    plan = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    assert "band#" in plan
    assert len(find_table_scans(plan, "prices")) == 2


def test_imputation_broadcasts_regions_only_within_threshold(spark, messy):
    with session_options(spark, {"spark.wagebasket.broadcastBytes": "0"}):
        shuffled_df = models.regional_price_imputation(spark, messy)
    broadcast_df = models.regional_price_imputation(spark, messy)
    assert re.search(r"SortMergeJoin \[year#\d+, salt", get_physical_plan(shuffled_df))
    assert "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert_same_rows(rows(shuffled_df), rows(broadcast_df), tolerance=1e-9)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and the rest have rare or null keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id % 700)
    return spark.range(9000).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(1000).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = joins.salted_join(skewed, lookup, ["key"], how)
    assert_same_rows(rows(salted_df), rows(skewed.join(lookup, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(skewed, lookup):
    salted_df = joins.salted_join(skewed, lookup, ["key"], "left_semi")
    counts_df = salted_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 0).alias("hot")
    )
    assert max(row.hot for row in counts_df.collect()) < 1500


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, skewed, lookup, limit, strategy
):
    with session_options(spark, {"spark.wagebasket.broadcastBytes": str(limit)}):
        joined_df = joins.size_aware_join(skewed, lookup, ["key"])
    assert (
        next(op for op in steps(get_physical_plan(joined_df)) if op.endswith("Join"))
        == strategy
    )
    assert_same_rows(rows(joined_df), rows(skewed.join(lookup, "key")))


@pytest.mark.parametrize(
    "job",
    [
        stored.wage_price_panel,
        affordability.industry_purchasing_power,
        affordability.industry_category_gaps,
        affordability.regional_purchasing_power,
        affordability.wage_shortfall,
        wages.wage_inequality,
        quality.excluded_row_audit,
        quality.price_outliers,
        quality.category_name_variants,
    ],
)
def test_results_match_sql_when_size_thresholds_are_exceeded(spark, messy, job):
    limits = {
        "spark.wagebasket.broadcastBytes": "0",
        "spark.wagebasket.hotGroupRows": "40",
    }
    with session_options(spark, limits):
        assert_matches_sql(job(spark, messy), messy, load_job_sql(job))


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['wagebasket'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(paths.nearest),
        check=True,
    )
