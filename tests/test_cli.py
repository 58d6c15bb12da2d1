"""Tests for the command-line interface."""

import re

from tests import datasets
from tests.support import rows
from wagebasket.cli import FEEDS, main
from wagebasket.plans.catalogue import discover_jobs
from wagebasket.sources.schemas import SOURCE_SCHEMAS


def test_list_describes_every_report_and_feed(capsys):
    main(["list"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in entries] == [*discover_jobs(), *FEEDS]
    assert all(len(words) > 5 for words in entries)


def test_report_applies_settings_and_writes_output(spark, worked, tmp_path):
    options = ["--sources", worked, "--gap-threshold", "14", "--output", str(tmp_path)]
    main(["report", "significant_gap_years", *options])
    assert rows(spark.read.parquet(str(tmp_path)).select("year")) == [(2009,)]


def test_report_parameters_can_be_described_and_overridden(
    spark, worked, tmp_path, capsys
):
    main(["describe", "slowest_category"])
    options = ["--sources", worked, "--set", "count=2", "--output", str(tmp_path)]
    main(["report", "slowest_category", *options])
    assert "--set count=1" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_study_then_refresh(spark, worked, tmp_path, capsys):
    options = [
        "--sources",
        worked,
        "--primary",
        f"{tmp_path}/a",
        "--secondary",
        f"{tmp_path}/b",
    ]
    main(["study", *options, "--output", f"{tmp_path}/answers"])
    main(["refresh", *options, "--since", "2012-01-01"])
    assert spark.read.parquet(f"{tmp_path}/answers/wage_trend").count() == 8
    assert spark.read.parquet(f"{tmp_path}/a").count() == 38
    assert "Refreshed years: 2005 2006" in capsys.readouterr().out


def test_merge_and_stream(spark, worked, tmp_path, capsys):
    prices = datasets.make_example_tables()["prices"]
    datasets.write_table(tmp_path / "prices" / "0.parquet", "prices", prices * 2)
    main(["merge", "--batch", f"{tmp_path}/prices", "--table", f"{tmp_path}/current"])
    options = [
        "--sources",
        worked,
        "--inbox",
        str(tmp_path),
        "--folder",
        f"{tmp_path}/feed",
    ]
    main(["stream", "annual_prices", *options])
    assert spark.read.parquet(f"{tmp_path}/current").count() == len(prices)
    assert "16.01" in capsys.readouterr().out


def test_load_then_report_on_renamed_columns(spark, worked, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    header = ",".join(SOURCE_SCHEMAS["prices"])
    (tmp_path / "csv" / "a.csv").write_text(f"{header}\n1,2020-06-15,F,,9.5,\n")
    table_options = [
        "--table",
        f"{tmp_path}/prices.parquet",
        "--quarantine",
        f"{tmp_path}/rest",
    ]
    main(["load", "--delivery", f"{tmp_path}/csv", *table_options])
    categories_df = spark.createDataFrame(
        [("F", "Sýr", 1.0, "kg")], ["kod", *[*SOURCE_SCHEMAS["categories"]][1:]]
    )
    categories_df.write.parquet(f"{tmp_path}/categories.parquet")
    column_options = [
        "--column",
        "categories.code=kod",
        "--column",
        "prices.loaded_at=",
    ]
    main(["report", "annual_prices", "--sources", str(tmp_path), *column_options])
    assert re.search(r"2020\| +F\| +Sýr.* 9\.5\|", capsys.readouterr().out)
