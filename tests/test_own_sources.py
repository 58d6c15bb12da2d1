"""Test tables and CSV files that differ from the source schemas. All bad data is synthetic."""

import bz2
import gzip
import re
import zlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, executed_plans, rows
from wagebasket import Layout, Settings
from wagebasket.plans import stored, study
from wagebasket.plans.catalogue import discover_jobs
from wagebasket.plans.inputs import as_report
from wagebasket.plans.price_files import PriceFileLoad
from wagebasket.plans.sql import load_job_sql
from wagebasket.plans.store import HEADLINE_COLUMNS, headline_figures
from wagebasket.sources.layout import METADATA_COLUMNS
from wagebasket.sources.readers import Sources, read_source
from wagebasket.sources.schemas import SOURCE_SCHEMAS, MissingColumnError
from wagebasket.sources.text_files import read_csv_files

MINIMAL_COLUMN_MAPPING = dict.fromkeys(METADATA_COLUMNS) | {
    "payroll.value": "Amount",
    "prices.value": "Amount",
}


@pytest.fixture(scope="module")
def bare(spark, worked) -> dict:
    metadata_cols = [name.partition(".")[2] for name in METADATA_COLUMNS]
    tables = Sources(spark, worked).open_all().items()
    return {
        name: df.drop(*metadata_cols).withColumnRenamed("value", "Amount")
        for name, df in tables
    }


def test_study_requires_explicit_layout_for_minimal_tables(spark, worked, bare):
    with pytest.raises(
        MissingColumnError, match="payroll_id, payroll_quarter, value, loaded_at"
    ):
        stored.run_study(spark, bare)
    outputs = stored.run_study(
        spark, bare, Settings(layout=Layout(MINIMAL_COLUMN_MAPPING, decimal_places=6))
    )
    for name in HEADLINE_COLUMNS:
        assert_matches_sql(
            as_report(outputs[name]), worked, load_job_sql(discover_jobs()[name])
        )
    assert ("wage_trend", 2009, "Zemědělství", 10450) in rows(headline_figures(outputs))


@pytest.mark.parametrize(("places", "mean"), [(2, 1.01), (4, 1.0)])
def test_high_precision_amounts_are_averaged_before_rounding(spark, bare, places, mean):
    amounts = F.lit([Decimal("1.0050"), Decimal("1.0050"), Decimal("1.0049")])
    prices = bare["prices"].limit(1).withColumn("Amount", F.explode(amounts))
    settings = Settings(layout=Layout(MINIMAL_COLUMN_MAPPING, places))
    assert (
        study.annual_prices(spark, bare | {"prices": prices}, settings)
        .first()
        .avg_price
        == mean
    )


@pytest.mark.parametrize(
    "columns", [{"prices.region_code": None}, {"prices.colour": "hue"}]
)
def test_layout_rejects_dropped_required_or_unknown_columns(columns):
    with pytest.raises(ValueError, match=next(iter(columns))):
        Layout(columns)


def test_field_count_is_validated_against_each_file_header(spark, tmp_path):
    # The rows with too few or too many fields are synthetic and deliberately malformed.
    long_text = '"' + 'a,""\n' * 400_000 + '"'
    narrow_lines = [
        "1,a,b",
        "2,a",
        "3,a,",
        '4,"a,b"',
        '5,"a,""\n,",b',
        '6,5" pot,2" lid',
        "7,a,b,",
    ]
    narrow_lines += [f"8,{long_text},b", f"9,{long_text}"]
    (tmp_path / "narrow.csv").write_text("\n".join(["id,food,region", *narrow_lines]))
    (tmp_path / "wide.csv").write_text(
        "id,food,region,note\n10,a,b,c\n11,a,b\n12,a,b,c,d\n"
    )
    df = read_csv_files(
        spark, str(tmp_path), {"id": "int", "food": "string", "region": "string"}
    )
    statuses = dict(df.select("id", "status").collect())
    valid_ids = {1, 3, 5, 6, 8, 10}
    assert statuses == {
        key: "loaded" if key in valid_ids else "bad_value" for key in range(1, 13)
    }


@pytest.mark.parametrize(
    ("suffix", "pack", "scans"),
    [
        (".csv", bytes, 0),
        (".csv.gz", gzip.compress, 0),
        (".csv.bz2", bz2.compress, 0),
        (".csv.deflate", zlib.compress, 1),
    ],
)
def test_header_read_triggers_scan_only_when_codec_needs_spark(
    spark, tmp_path, suffix, pack, scans
):
    # The unusual file names, line endings and bytes are synthetic test data.
    files = {
        "plain": b"id,food\n1,a\n1,a\n,\n",
        "50% #2 ml\u00e9ko+?": b"FOOD,ID\r\nb,2\r\n",
        "blank_lines": b"\n\nid,food\n3,c\n",
        "marked": b'\xef\xbb\xbf"id",food\n4,d\n',
        "carriage_returns": b"id,food\r5,e\r",
        "not_unicode": b"id,\xe8\xedslo\n6,f\n",
        "header_comes_late": b"a,b\nid,food\n",
        "header_only": b"id,food",
        "only_blank": b"\n\n",
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / f"{name}{suffix}").write_bytes(pack(content))

    with executed_plans(spark) as plans:
        df = read_csv_files(spark, str(tmp_path), {"id": "int", "food": "string"})

    valid_rows = [
        (1, "a"),
        (1, "a"),
        (None, None),
        (2, "b"),
        (3, "c"),
        (4, "d"),
        (5, "e"),
    ]
    assert_same_rows(
        rows(df.select("id", "food", "status", "header")),
        [
            *((*row, "loaded", None) for row in valid_rows),
            (6, None, "missing_column", ["id", "\ufffd\ufffdslo"]),
            (None, None, "missing_column", None),
        ],
    )
    assert sum("Scan text" in plan for plan in plans) == scans


def test_csv_load_casts_columns_by_name_and_quarantines_invalid_rows(spark, tmp_path):
    def to_csv_line(fields: list) -> str:
        return ",".join(
            "" if x is None else '"' + str(x).replace('"', '""') + '"' for x in fields
        )

    def write_csv(name: str, header: list, records: list, newline: str = "\n") -> None:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            newline.join(map(to_csv_line, [header, *records])).encode()
        )

    day = date(2020, 6, 15)
    loaded_at = datetime(2021, 1, 2, 3, 4, 5, 678901)
    codes = [
        None,
        "",
        " pad ",
        'a "b", c\\',
        "two\nlines\r\nprice_id",
        "#Mléko\N{BREAD}",
        "null",
    ]
    valid_rows = [
        (-n, day, code, code, Decimal("12.30"), loaded_at)
        for n, code in enumerate(codes)
    ]
    valid_rows.append((9, None, "F", "R1", None, loaded_at))
    invalid_rows = [
        (1, day, "F", None, "n/a", loaded_at),
        (1, day, "F", None, "1.234", loaded_at),
        (1.5, day, "F", None, 1, loaded_at),
        (1, "2020-02-30", "F", None, 1, loaded_at),
        (1, "2020", "F", None, 1, loaded_at),
        (1, day, "F", None, 1, loaded_at, "one field", "too many"),
    ]
    columns = list(SOURCE_SCHEMAS["prices"])
    write_csv("a b/plain.csv", columns, valid_rows + invalid_rows)
    write_csv(
        "reversed.csv",
        [*map(str.upper, columns[::-1])],
        [record[::-1] for record in valid_rows],
    )
    write_csv(
        "extra.csv",
        ["note, free", *columns],
        [("x", *valid_rows[0]), ("cut", 1, day)],
        newline="\r\n",
    )
    write_csv(
        "short.csv", [*columns[:3], *columns[4:]], [(1, day, "F", 5, loaded_at)] * 2
    )
    write_csv("foreign.csv", ["a", "b"], [columns])
    loader = PriceFileLoad(spark, f"{tmp_path}/prices", f"{tmp_path}/quarantine")

    for _ in range(2):
        loader.load(f"{tmp_path}/in")
        loaded_df = read_source(spark, {"prices": loader.prices.name}, "prices")
        assert_same_rows(rows(loaded_df), [*valid_rows, *valid_rows, valid_rows[0]])
        assert_same_rows(
            rows(loader.summary()),
            [
                (2021, "loaded", 17, 3, 7, Decimal("184.50")),
                (2021, "bad_value", 6, None, None, None),
                (None, "bad_value", 1, None, None, None),
                (2021, "missing_column", 2, None, None, None),
                (None, "missing_column", 1, None, None, None),
            ],
        )
    quarantined = (
        loader.quarantine.read().filter(F.array_contains("fields", "n/a")).first()
    )
    assert (quarantined.header, quarantined.fields[:5]) == (
        columns,
        ["1", "2020-06-15", "F", None, "n/a"],
    )
    assert quarantined.file.endswith("plain.csv")


@pytest.mark.parametrize("values", [[], ["1", "1", ""], ["n/a"], ["1", "n/a", "n/a"]])
def test_load_prunes_staging_partitions_for_each_target_table(spark, tmp_path, values):
    # The unparseable values are synthetic test data.
    lines = [",".join(SOURCE_SCHEMAS["prices"]), *(f",,,,{value}," for value in values)]
    (tmp_path / "quotes.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    loader = PriceFileLoad(session, f"{tmp_path}/prices", f"{tmp_path}/quarantine")

    with executed_plans(session) as plans:
        loader.load(f"{tmp_path}/quotes.csv")

    valid_rows = [
        (None, Decimal("1.00") if value else None) for value in values if value != "n/a"
    ]
    assert_same_rows(rows(loader.prices.read().select("price_id", "value")), valid_rows)
    assert rows(loader.quarantine.read().select("status")) == [
        ("bad_value",)
    ] * values.count("n/a")
    staging_plan, *copy_plans = (plan for plan in plans if "WriteFiles" in plan)
    assert "Sort [" not in staging_plan
    pruned = [
        plan
        for plan in copy_plans
        if re.search(r"PartitionFilters: \[\w+\(status", plan)
    ]
    assert len(pruned) == (2 if values else 0)
