"""Validate feeds against brute-force results, using dirty, out-of-order data and a mid-stream crash."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests import datasets
from tests.datasets import quote, report
from tests.support import assert_same_rows, list_parquet_files, rows
from wagebasket import streaming
from wagebasket.sources.schemas import to_ddl
from wagebasket.streaming.batch_log import BatchLog

TABLES = datasets.make_dirty_tables()
FOOD_CODES = {row["code"] for row in TABLES["categories"]}
INDUSTRY_CODES = {row["code"] for row in TABLES["industries"]}
QUOTES = [
    row
    for row in TABLES["prices"]
    if row["date_from"] and row["category_code"] in FOOD_CODES
]
NATIONAL_QUOTES = [row for row in QUOTES if row["region_code"] is None]


def round_half_up(amount: Decimal, step: str = "0.01") -> Decimal:
    return amount.quantize(Decimal(step), ROUND_HALF_UP)


def group_values_by_key(pairs) -> dict:
    """Return the non-null values for each key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].extend([] if value is None else [value])
    return groups


def means(pairs) -> dict:
    return {
        key: round_half_up(sum(v) / len(v)) if v else None
        for key, v in group_values_by_key(pairs).items()
    }


def get_national_prices() -> list[tuple]:
    return [
        ((row["date_from"].year, row["category_code"]), row["value"])
        for row in NATIONAL_QUOTES
    ]


def run_with_crash_recovery(
    feed_cls: type[streaming.Feed], spark, source_dir: str, work_dir
) -> streaming.Feed:
    """Stream all rows in three micro-batches, with a crash and restart before the second commits.

    The crash occurs after that batch has been written, so the restart replays it.
    """

    class CrashingFeed(feed_cls):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("staged crash")

    for table in feed_cls.streamed:
        records = random.Random(1).sample(TABLES[table], len(TABLES[table]))
        for part in range(3):
            datasets.write_table(
                work_dir / table / f"{part}.parquet", table, records[part::3]
            )
    crashing_feed, feed = (
        cls(spark, source_dir, f"{work_dir}/feed") for cls in (CrashingFeed, feed_cls)
    )
    with pytest.raises(StreamingQueryException, match="staged crash"):
        crashing_feed.follow(str(work_dir), files_per_batch=1).awaitTermination()
    restarted_query = feed.follow(str(work_dir), files_per_batch=1)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]
    return feed


def test_annual_prices(spark, messy, tmp_path):
    feed = run_with_crash_recovery(streaming.AnnualPrices, spark, messy, tmp_path)
    prices = group_values_by_key(get_national_prices())
    avg_prices = means(get_national_prices())
    assert_same_rows(
        rows(feed.result()),
        [(*key, len(prices[key]), avg_prices[key]) for key in avg_prices],
    )


def test_wage_price_levels(spark, messy, tmp_path):
    feed = run_with_crash_recovery(streaming.WagePriceLevels, spark, messy, tmp_path)
    wages = [
        ((row["payroll_year"], row["industry_branch_code"]), row["value"])
        for row in TABLES["payroll"]
        if (row["value_type_code"], row["calculation_code"]) == (1, 100)
        and row["industry_branch_code"] in INDUSTRY_CODES
    ]
    avg_wages, avg_prices = (
        means((year, mean) for (year, _), mean in means(pairs).items())
        for pairs in (wages, get_national_prices())
    )
    expected = [
        (
            year,
            avg_wages[year],
            avg_prices[year],
            int(round_half_up(avg_wages[year] / avg_prices[year], "1")),
        )
        for year in avg_wages.keys() & avg_prices.keys()
    ]
    assert_same_rows(rows(feed.result()), expected)


def test_latest_prices(spark, messy, tmp_path):
    feed = run_with_crash_recovery(streaming.LatestPrices, spark, messy, tmp_path)
    valid_quotes = [row for row in QUOTES if (row["value"] or 0) > 0]
    valid_quotes.sort(
        key=lambda row: (
            row["date_from"],
            row["loaded_at"],
            row["price_id"],
            row["value"],
        )
    )
    latest = {(row["category_code"], row["region_code"]): row for row in valid_quotes}
    expected = [
        (*key, r["price_id"], r["date_from"], r["value"]) for key, r in latest.items()
    ]
    assert_same_rows(rows(feed.result()), expected)


def test_price_alerts(spark, messy, tmp_path):
    feed = run_with_crash_recovery(streaming.PriceAlerts, spark, messy, tmp_path)
    avg_prices = means(get_national_prices())
    expected = set()
    for row in NATIONAL_QUOTES:
        value = row["value"]
        baseline = avg_prices.get((row["date_from"].year - 1, row["category_code"]))
        if value and baseline and 0 < 5 * baseline < 4 * value:
            alert = (
                row["price_id"],
                row["date_from"],
                row["category_code"],
                value,
                baseline,
            )
            expected.add((*alert, round_half_up(100 * (value - baseline) / baseline)))
    assert_same_rows(rows(feed.result()), expected)


def test_payroll_ingest(spark, messy, tmp_path):
    def get_status(row: dict) -> str:
        violations = {
            "no_year": row["payroll_year"] is None,
            "no_measure": None in (row["value_type_code"], row["calculation_code"]),
            "unknown_code": row["industry_branch_code"] not in INDUSTRY_CODES | {None},
            "null_value": row["value"] is None,
        }
        return next(
            (rule for rule, violated in violations.items() if violated), "accepted"
        )

    feed = run_with_crash_recovery(streaming.PayrollIngest, spark, messy, tmp_path)
    distinct_rows = {(*row.values(), get_status(row)) for row in TABLES["payroll"]}
    accepted_rows = {row for row in distinct_rows if row[-1] == "accepted"}
    assert_same_rows(
        rows(feed.accepted.read().drop("id_range")), [row[:-1] for row in accepted_rows]
    )
    assert_same_rows(
        rows(feed.quarantine.read().drop("id_range")), distinct_rows - accepted_rows
    )
    assert sum(row.row_count for row in feed.result().collect()) == len(distinct_rows)


def test_year_is_emitted_once_in_both_streams_without_rewriting_other_years(
    spark, worked, tmp_path
):
    feed = streaming.WagePriceLevels(spark, worked, f"{tmp_path}/feed")
    prices = [quote(2020, "milk", 20), quote(2021, "milk", 25)]
    datasets.write_table(tmp_path / "prices" / "0.parquet", "prices", prices)
    datasets.write_table(
        tmp_path / "payroll" / "0.parquet", "payroll", [report(2020, "A", 1000)]
    )
    query = feed.follow(str(tmp_path), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(feed.result()) == [(2020, 1000, 20, 50)]
        files_before = {
            file
            for file in list_parquet_files(tmp_path / "feed")
            if file.parent.name == "year=2020"
        }

        staged_file = tmp_path / "arriving.parquet"
        datasets.write_table(staged_file, "payroll", [report(2021, "A", 1000)])
        staged_file.rename(tmp_path / "payroll" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(rows(feed.result())) == [(2020, 1000, 20, 50), (2021, 1000, 25, 40)]
    assert files_before < list_parquet_files(tmp_path / "feed")


def ingest_batch(
    feed: streaming.Feed, landing_dir, batch_name: str, records: list[dict]
):
    """Write one file to the landing directory and run the feed until all input is processed."""
    (table,) = feed.streamed
    datasets.write_table(landing_dir / table / f"{batch_name}.parquet", table, records)
    query = feed.follow(str(landing_dir))
    query.awaitTermination()
    return query


def corrupt_files(directory) -> None:
    """Corrupt the Parquet files in a directory so that reading any of them fails."""
    assert list_parquet_files(directory)
    for file in list_parquet_files(directory):
        file.write_bytes(b"made-up damage")


@pytest.mark.parametrize("kind", [streaming.LatestPrices, streaming.AnnualPrices])
def test_small_batch_is_written_incrementally(spark, messy, tmp_path, kind):
    feed = kind(spark, messy, f"{tmp_path}/feed")
    ingest_batch(
        feed, tmp_path, "history", [quote(2020, f"F{i}", 10) for i in range(5000)]
    )
    files_before = list_parquet_files(tmp_path / "feed")
    ingest_batch(feed, tmp_path, "news", [quote(2020, f"F{i}", 12) for i in range(100)])
    files_after = list_parquet_files(tmp_path / "feed")
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 100
    )
    assert feed.prices.read().count() == 5000


def test_alerts_read_only_year_partitions_in_batch(spark, worked, tmp_path):
    feed = streaming.PriceAlerts(spark, worked, f"{tmp_path}/feed")
    old, duplicate, new = (quote(year, "milk", 99) for year in (2007, 2009, 2009))
    ingest_batch(feed, tmp_path, "first", [old, duplicate])
    corrupt_files(tmp_path / "feed" / "alerts" / "0-0" / "year=2007")
    ingest_batch(feed, tmp_path, "second", [duplicate, new])
    alerted_ids = sorted(row.price_id for row in feed.alerts.read([2009]).collect())
    assert alerted_ids == [duplicate["price_id"], new["price_id"]]


def test_ingest_is_stateless_and_reads_only_id_ranges_in_batch(spark, worked, tmp_path):
    feed = streaming.PayrollIngest(spark, worked, f"{tmp_path}/feed")
    old, duplicate, new = (
        report(2001, "A", 1, payroll_id=n) for n in (1, 7_000_000, 7_000_001)
    )
    ingest_batch(feed, tmp_path, "first", [old, duplicate])
    corrupt_files(tmp_path / "feed" / "payroll" / "0-0" / "id_range=0")
    query = ingest_batch(feed, tmp_path, "second", [duplicate, new, new])
    assert query.lastProgress.stateOperators == []
    assert sorted(row[0] for row in rows(feed.accepted.read([7]))) == [
        7_000_000,
        7_000_001,
    ]


def test_running_feed_fails_on_file_with_missing_column(spark, worked, tmp_path):
    feed = streaming.AnnualPrices(spark, worked, f"{tmp_path}/feed")
    valid_file = tmp_path / "prices" / "0.parquet"
    staged_file = tmp_path / "arriving.parquet"
    datasets.write_table(
        valid_file, "prices", [quote(2020, "milk", 10), quote(2020, "milk", 999, "R1")]
    )
    query = feed.follow(str(tmp_path), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        pq.write_table(
            pq.read_table(valid_file).drop_columns("region_code"), staged_file
        )
        staged_file.rename(tmp_path / "prices" / "1.parquet")
        with pytest.raises(
            StreamingQueryException, match="table prices has no column region_code"
        ):
            query.awaitTermination(120)
    finally:
        query.stop()
    with pytest.raises(StreamingQueryException, match="MissingColumnError"):
        feed.follow(str(tmp_path)).awaitTermination()
    assert rows(feed.result()) == [(2020, "milk", 1, 10)]


def test_batch_log_appends_are_atomic_and_idempotent_across_compaction(spark, tmp_path):
    schema = {"code": "string", "amount": "int"}
    log = BatchLog(spark, str(tmp_path), schema, keys=["code"], base=2)
    expected = {}
    for batch_id in range(7):
        changes = {
            [None, "", "a"][batch_id % 3]: -batch_id,
            f"only in {batch_id}": batch_id,
        }
        batch_df = spark.createDataFrame(
            list(changes.items()), to_ddl(schema)
        ).coalesce(1)
        with pytest.raises(PySparkException, match="staged failure"):
            log.append(
                batch_df.withColumn("amount", F.raise_error("staged failure")), batch_id
            )
        assert_same_rows(rows(log.read()), expected.items())
        log.append(batch_df, batch_id)
        log.append(batch_df, batch_id)
        expected |= changes
    assert_same_rows(rows(log.read()), expected.items())
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0-0", "1-0", "2-0"]
    with pytest.raises(ValueError, match="holds 7 batches"):
        log.append(batch_df, 0)
