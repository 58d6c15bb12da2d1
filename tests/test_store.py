"""Tests for building, recovering and refreshing the study tables, and for merging corrections."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import datasets
from tests.datasets import quote, report
from tests.support import (
    assert_matches_sql,
    assert_ordered,
    assert_same_rows,
    list_parquet_files,
    executed_plans,
    rows,
)
from wagebasket import Settings
from wagebasket.plans import economy, stored, study
from wagebasket.plans.current_quotes import CurrentQuotes
from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.plans.sql import load_job_sql
from wagebasket.plans.store import StudyStore, UnfinishedBuildError
from wagebasket.session import session_options
from wagebasket.sources.readers import Sources, read_source
from wagebasket.sources.schemas import MissingColumnError

# Maps each research question's job to the sort columns of its result.
QUESTION_SORT_KEYS = {
    study.wage_trend: ["industry_branch_name", "year"],
    study.purchasing_power: ["year", "food_category_name"],
    study.price_growth_ranking: ["avg_annual_growth_pct", "food_category_name"],
    study.price_wage_gap: ["year"],
    economy.gdp_wage_price_growth: ["year"],
}
LATER_LOADED_AT = datetime(2013, 1, 1)


class InterruptedStore(StudyStore):
    def replace_secondary(self, inputs, span=None):
        raise KeyboardInterrupt


def assert_store_matches_sources(store: StudyStore, source_dir: str) -> None:
    for name, table in store.tables().items():
        assert_matches_sql(
            as_report(table), source_dir, load_job_sql(getattr(stored, name))
        )


@pytest.fixture(scope="module")
def outputs(spark, messy):
    return stored.run_study(
        spark, messy, primary="wages_and_prices", secondary="indicators"
    )


@pytest.mark.parametrize("question", QUESTION_SORT_KEYS, ids=lambda job: job.__name__)
def test_results_from_stored_tables_match_sql_and_are_sorted(
    spark, messy, outputs, question
):
    standalone_result = question(
        spark, StudyStore(spark, "wages_and_prices", "indicators")
    )
    for result in (as_report(outputs[question.__name__]), standalone_result):
        assert_matches_sql(result, messy, load_job_sql(question))
        assert_ordered(result, *QUESTION_SORT_KEYS[question])


def test_secondary_table_uses_year_range_of_stored_primary(spark, worked, tmp_path):
    stored.wage_price_panel(spark, worked, primary=str(tmp_path))
    source_paths = {
        name: f"{worked}/{name}.parquet" for name in ("economies", "countries")
    }
    result = stored.macro_panel(spark, source_paths, primary=str(tmp_path))
    assert_matches_sql(result, worked, load_job_sql(stored.macro_panel))


def test_missing_source_column_fails_before_any_write(spark, worked, tmp_path):
    tables = Sources(spark, worked).open_all()
    tables["countries"] = tables["countries"].drop("continent")
    with pytest.raises(MissingColumnError, match="countries"):
        stored.full_study_run(
            spark, tables, primary=f"{tmp_path}/a", secondary=f"{tmp_path}/b"
        )
    assert not any(tmp_path.iterdir())


def test_interrupted_rebuild_is_detected_and_resumed(spark, messy, tmp_path):
    table_paths = f"{tmp_path}/primary", f"{tmp_path}/secondary"
    store = StudyStore(spark, *table_paths)
    inputs = Inputs(spark, messy, Settings())
    store.rebuild(Inputs(spark, messy, Settings(loaded_before=LATER_LOADED_AT)))
    with pytest.raises(KeyboardInterrupt):
        InterruptedStore(spark, *table_paths).rebuild(inputs, "nightly/03:00")
    with pytest.raises(UnfinishedBuildError, match="secondary"):
        store.answers()
    committed_files = list_parquet_files(tmp_path / "primary")

    store.rebuild(inputs, "nightly/03:00")

    assert_store_matches_sources(store, messy)
    assert list_parquet_files(tmp_path / "primary") == committed_files


def test_refresh_rewrites_only_affected_years_and_is_idempotent(spark, tmp_path):
    tables = datasets.make_example_tables()
    tables["prices"] += [
        quote(2007, "milk", 30, loaded_at=LATER_LOADED_AT),
        quote(2008, "milk", 30, "R1", loaded_at=LATER_LOADED_AT),
        quote(2009, "unknown", 30, loaded_at=LATER_LOADED_AT),
    ]
    tables["payroll"].append(report(2011, "B", 25000, loaded_at=LATER_LOADED_AT))
    source_dir = datasets.write(tmp_path / "sources", **tables)
    store = StudyStore(spark, f"{tmp_path}/primary")
    store.rebuild(Inputs(spark, source_dir, Settings(loaded_before=LATER_LOADED_AT)))
    files_before = list_parquet_files(tmp_path / "primary")
    totals_before = store.yearly_totals()

    for _ in range(2):
        assert store.refresh(
            Inputs(spark, source_dir, Settings()), LATER_LOADED_AT
        ) == [2007, 2011]
        assert_store_matches_sources(store, source_dir)

    changed_files = files_before ^ list_parquet_files(tmp_path / "primary")
    assert {file.parent.name for file in changed_files} == {"year=2007", "year=2011"}
    count_changes_df = store.changes_since(totals_before).filter(
        "rows_after <> rows_before"
    )
    assert sorted(rows(count_changes_df)) == [
        ("macro_panel", 2011, 0, 1, 1100),
        ("wage_price_panel", 2011, 0, 1, 25),
    ]


def test_failed_refresh_is_detected_and_can_be_retried(spark, worked, monkeypatch):
    def fail_write(*args):
        raise OSError("staged failure")

    store = StudyStore(spark)
    inputs = Inputs(spark, worked, Settings())
    store.rebuild(inputs)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged"):
        patch.setattr(DataFrameWriter, "parquet", fail_write)
        store.refresh(inputs, datasets.LOADED_AT)
    with pytest.raises(UnfinishedBuildError):
        study.wage_trend(spark, store)

    store.refresh(inputs, datasets.LOADED_AT)

    assert_store_matches_sources(store, worked)


def test_refresh_fails_before_initial_build(spark, worked):
    with pytest.raises(UnfinishedBuildError):
        StudyStore(spark).refresh(Inputs(spark, worked, Settings()), LATER_LOADED_AT)


def test_quote_merge_is_order_independent_and_idempotent(spark, messy, tmp_path):
    prices_df = read_source(spark, messy, "prices")
    table = CurrentQuotes(spark, str(tmp_path), ids_per_bucket=1000)
    for batch_id, threshold in (
        (2, "9999999"),
        (0, "0"),
        (1, "9999999"),
        (0, "9999999"),
    ):
        with session_options(spark, {"spark.wagebasket.broadcastBytes": threshold}):
            table.merge(
                prices_df.filter(F.pmod(F.hash(*prices_df.columns), 3) == batch_id)
            )

    def precedence_key(row) -> list:
        fields = (
            row.loaded_at,
            row.value,
            row.date_from,
            row.category_code,
            row.region_code,
        )
        return [(value is not None, value) for value in fields]

    latest_by_id = {
        row.price_id: tuple(row)
        for row in sorted(prices_df.collect(), key=precedence_key)
    }
    assert_same_rows(rows(table.read()), latest_by_id.values())


def test_correction_can_set_null_and_rewrites_only_its_bucket(spark, tmp_path):
    initial = [
        quote(2020, "F", 10, price_id=price_id) for price_id in (-5, 7, 3_000_000_000)
    ]
    correction = [
        quote(date(2019, 1, 1), "F", None, price_id=7, loaded_at=LATER_LOADED_AT)
    ]
    table = CurrentQuotes(spark, f"{tmp_path}/quotes")
    table.merge(
        read_source(spark, datasets.write(tmp_path / "a", prices=initial), "prices")
    )
    files_before = list_parquet_files(tmp_path / "quotes")

    with executed_plans(spark) as plans:
        table.merge(
            read_source(
                spark, datasets.write(tmp_path / "b", prices=correction), "prices"
            )
        )

    assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans) == 1
    assert dict(rows(table.read().select("price_id", "value"))) == {
        -5: 10,
        7: None,
        3 * 10**9: 10,
    }
    assert (
        len(files_before),
        len(files_before & list_parquet_files(tmp_path / "quotes")),
    ) == (3, 2)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_merge_computes_batch_stats_at_most_once(spark, tmp_path, broadcast_bytes):
    initial = [quote(2020, "F", 10, price_id=price_id) for price_id in (1, 1, 2, 2000)]
    updates = [
        quote(2020, None, None, price_id=price_id, loaded_at=LATER_LOADED_AT)
        for price_id in (2, 2, 5000)
    ]
    table = CurrentQuotes(spark, f"{tmp_path}/quotes", 1000)
    actions = []
    for batch_id, batch in enumerate([initial, updates, updates, []]):
        prices_df = read_source(
            spark, datasets.write(tmp_path / str(batch_id), prices=batch), "prices"
        )
        conf_override = session_options(
            spark, {"spark.wagebasket.broadcastBytes": broadcast_bytes}
        )
        with conf_override, executed_plans(spark) as plans:
            table.merge(prices_df)
        actions.append(
            ["write" if "WriteFiles" in plan else "measure" for plan in plans]
        )

    assert actions == [
        ["write"],
        ["measure", "write"],
        ["measure", "write"],
        ["measure"],
    ]
    actual = rows(table.read().select("price_id", "category_code", "value"))
    assert_same_rows(
        actual, [(1, "F", 10), (2, None, None), (2000, "F", 10), (5000, None, None)]
    )


@pytest.mark.parametrize("batches", [1, 2])
def test_quotes_with_null_id_are_deduplicated_to_one_row(spark, tmp_path, batches):
    id_by_value = {5: 1, 7: None, 9: None}
    quotes = [
        quote(2020, "F", value, price_id=price_id)
        for value, price_id in id_by_value.items()
    ]
    prices_df = read_source(
        spark, datasets.write(tmp_path / "sources", prices=quotes), "prices"
    )
    table = CurrentQuotes(spark, f"{tmp_path}/quotes")
    for batch_df in [prices_df.dropna(subset="price_id"), prices_df][-batches:]:
        table.merge(batch_df)
    assert_same_rows(
        rows(table.read().select("price_id", "value")), [(1, 5), (None, 9)]
    )


def test_current_quotes_rejects_bucket_size_change_and_read_after_failed_merge(
    spark, worked, tmp_path
):
    prices_df = read_source(spark, worked, "prices")
    table = CurrentQuotes(spark, str(tmp_path), 1000)
    table.merge(prices_df)
    with pytest.raises(ValueError, match="has ranges-of-1000"):
        CurrentQuotes(spark, str(tmp_path), 8).merge(prices_df)
    with pytest.raises(Exception, match="staged failure"):
        table.merge(prices_df.withColumn("value", F.raise_error("staged failure")))
    with pytest.raises(UnfinishedBuildError):
        table.read()
    table.merge(prices_df.limit(0))
    assert_same_rows(rows(table.read()), rows(prices_df))
