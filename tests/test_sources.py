"""Tests for source readers, table storage and the shared workspace directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import list_parquet_files, rows
from wagebasket.functions.ids import id_range
from wagebasket.plans import stored
from wagebasket.sources import footers, workspace
from wagebasket.sources.readers import LandingZone, read_source
from wagebasket.sources.schemas import SOURCE_SCHEMAS, MissingColumnError, to_ddl
from wagebasket.sources.tables import (
    UnexpectedFilesError,
    StoredTable,
    UnfinishedBuildError,
)

SCHEMA = {"year": "int", "code": "string", "amount": "int"}


def upsert(stored_rows, changes):
    return stored_rows.join(changes, ["year", "code"], "left_anti").union(changes)


def test_read_source_drops_extra_columns_and_casts_to_schema(spark, worked):
    expected_df = read_source(spark, worked, "economies")
    drifted_df = expected_df.withColumns(
        {"note": F.lit("x"), "year": F.col("year").cast("long")}
    )
    drifted_df = drifted_df.withColumnRenamed("gdp", "GDP")
    result = read_source(
        spark,
        {"economies": drifted_df.select(*reversed(drifted_df.columns))},
        "economies",
    )
    assert result.dtypes == list(SOURCE_SCHEMAS["economies"].items())
    assert rows(result) == rows(expected_df)


def test_missing_column_error_names_table_and_column(spark, worked, tmp_path):
    read_source(spark, worked, "prices").drop("value").write.parquet(
        f"{tmp_path}/prices.parquet"
    )
    with pytest.raises(MissingColumnError, match="table prices has no column value"):
        read_source(spark, tmp_path, "prices")
    with pytest.raises(MissingColumnError, match="table prices has no column value"):
        LandingZone(spark, f"{tmp_path}/prices.parquet", "prices").check()


@pytest.mark.parametrize("only_spark_reads", [False, True])
def test_study_fails_when_one_file_is_missing_a_column(
    spark, worked, tmp_path, monkeypatch, only_spark_reads
):
    if only_spark_reads:
        monkeypatch.setattr(footers, "_arrow_can_open", lambda file: False)
    else:
        monkeypatch.delattr(footers, "_gaps_in_rows")
    source_paths = {table: f"{worked}/{table}.parquet" for table in SOURCE_SCHEMAS}
    prices_df = read_source(spark, source_paths, "prices").filter("region_code IS NULL")
    source_paths["prices"] = f"{tmp_path}/mé ceny"
    prices_df.repartition(3).write.parquet(f"{tmp_path}/mé ceny/delivery=1")
    assert read_source(spark, source_paths, "prices").count() == prices_df.count()

    prices_df.drop("region_code").write.parquet(f"{tmp_path}/mé ceny/delivery=2")
    with pytest.raises(
        MissingColumnError, match="prices has no column region_code in .*=2/"
    ):
        stored.full_study_run(
            spark, source_paths, primary=f"{tmp_path}/a", secondary=f"{tmp_path}/b"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["mé ceny"]


def test_partition_column_passes_schema_validation(spark, worked, tmp_path):
    payroll_df = read_source(spark, worked, "payroll")
    payroll_df.write.partitionBy("payroll_year").parquet(f"{tmp_path}/payroll.parquet")
    assert set(rows(read_source(spark, tmp_path, "payroll"))) == set(rows(payroll_df))


def test_reads_source_from_catalog_database(spark, worked):
    expected_df = read_source(spark, worked, "industries")
    spark.sql("CREATE DATABASE raw")
    expected_df.write.saveAsTable("raw.industries")
    assert rows(read_source(spark, "raw", "industries")) == rows(expected_df)


@pytest.fixture(params=["path", "catalog"])
def table(spark, tmp_path, request) -> StoredTable:
    name = f"{tmp_path}/table" if request.param == "path" else tmp_path.name
    return StoredTable(spark, name, SCHEMA, partition_by="year")


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(
        list(records), to_ddl(SCHEMA)
    ).coalesce(1)


def test_replace_overwrites_all_rows(table, frame):
    assert not table.is_complete()
    assert table.read_if_any().isEmpty()
    table.replace(frame((2020, "a", 1), (2021, "b", 2)))
    table.stamp("first")
    table.replace(frame((2021, "c", 3)))
    assert rows(table.read()) == [(2021, "c", 3)]
    assert (table.is_complete(), table.stamps(), table.partitions()) == (
        True,
        [],
        [2021],
    )
    table.replace(frame())
    assert rows(table.read()) == []


def test_failed_replace_preserves_existing_rows(table, frame):
    table.replace(frame((2020, "a", 1), (2021, "b", 2)))
    with pytest.raises(PySparkException, match="staged failure"):
        table.replace(
            frame((2021, "c", 3)).withColumn("amount", F.raise_error("staged failure"))
        )
    assert sorted(rows(table.read())) == [(2020, "a", 1), (2021, "b", 2)]


def test_merge_updates_affected_partitions_and_preserves_other_rows(table, frame):
    table.merge(frame((2020, "a", 1), (2021, "a", 2), (2021, "", 3)), upsert)
    affected_partitions = table.merge(frame((2021, "a", 20), (2022, "b", 4)), upsert)
    assert sorted(affected_partitions) == [2021, 2022]
    expected = [(2020, "a", 1), (2021, "", 3), (2022, "b", 4), (2021, "a", 20)]
    assert rows(table.read().orderBy("amount")) == expected


@pytest.mark.parametrize("years", [[], [2020, 2020, 2021], [2020, None]])
def test_initial_merge_returns_written_partitions(table, frame, years):
    written_partitions = table.merge(frame(*((year, "a", 1) for year in years)), upsert)
    assert sorted(written_partitions, key=str) == sorted(set(years), key=str)


def test_replace_rejects_directory_with_unexpected_files(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(UnexpectedFilesError, match="notes.txt"):
        StoredTable(spark, str(tmp_path), SCHEMA).replace(frame((2020, "a", 1)))
    assert (tmp_path / "notes.txt").exists()


def test_next_merge_recovers_interrupted_partition_swap(spark, frame, tmp_path):
    class InterruptedSwapTable(StoredTable):
        def _swap_in(self, df):
            df.write.partitionBy("year").parquet(f"{tmp_path}/.spark-staging-1")
            for file in list_parquet_files(tmp_path / "year=2020"):
                file.unlink()
            raise KeyboardInterrupt

    table = StoredTable(spark, str(tmp_path), SCHEMA, "year")
    table.replace(frame((2020, "a", 1), (2020, "b", 2)))
    with pytest.raises(KeyboardInterrupt):
        InterruptedSwapTable(spark, table.name, SCHEMA, "year").merge(
            frame((2020, "b", 3)), upsert
        )
    with pytest.raises(UnfinishedBuildError):
        table.read_if_any()

    table.merge(frame((2020, "c", 4)), upsert)
    with pytest.raises(PySparkException, match="staged"):
        table.merge(
            frame((2020, "d", 0)).withColumn("amount", F.raise_error("staged")), upsert
        )
    table.merge(frame((2021, "a", 5)), upsert)

    expected = [(2020, "a", 1), (2020, "b", 3), (2020, "c", 4), (2021, "a", 5)]
    assert sorted(rows(table.read())) == expected
    assert [path.name for path in tmp_path.glob(".spark-staging-*")] == [
        ".spark-staging-1"
    ]


def test_merge_detects_partition_lost_in_failed_swap(spark, frame, tmp_path):
    class PartitionDroppingTable(StoredTable):
        def _swap_in(self, df):
            shutil.rmtree(tmp_path / "year=2020")
            raise OSError("staged failure")

    table = StoredTable(spark, str(tmp_path), SCHEMA, "year")
    updates_df = frame((2020, "b", 3))
    table.replace(frame((2020, "a", 1), (2021, "a", 2)))
    with pytest.raises(OSError, match="staged"):
        PartitionDroppingTable(spark, table.name, SCHEMA, "year").merge(
            updates_df, upsert
        )
    with pytest.raises(UnfinishedBuildError, match="lost partition 2020"):
        table.merge(updates_df, upsert)


def test_id_ranges_do_not_wrap_around(spark):
    millions = [-2, -1, 0, 1, 4095, 4096, 4097, 4098, 10**6]
    ids = [-(2**63), *(10**6 * n + 999_999 for n in millions), 2**63 - 1]
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id bigint")
    fixed, widening = zip(
        *df.select(id_range("id", 10), id_range("id")).collect(), strict=True
    )
    assert list(fixed) == [row_id // 10 for row_id in ids]
    assert widening[1:-2] == (-2, -1, 0, 1, 4095, 4096, 4096, 4097)
    assert 4097 < widening[-2] < widening[-1] == -1 - widening[0] < 75_000


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(workspace.new_scratch_path(spark, "trial")).parent == Path(
        checkpoint_dir
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
