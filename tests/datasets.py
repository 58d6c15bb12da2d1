"""Small source tables for the tests. All rows and their data quality issues are synthetic."""

import itertools
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wagebasket.sources.schemas import SOURCE_SCHEMAS

HOME_COUNTRY = "Czech Republic"
LOADED_AT = datetime(2012, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_ids = itertools.count(1)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def report(year, industry, value, quarter=1, **other) -> dict:
    """Build a payroll row for the wage measure."""
    return {
        "payroll_id": next(_ids),
        "payroll_year": year,
        "payroll_quarter": quarter,
        "industry_branch_code": industry,
        "value_type_code": 1,
        "calculation_code": 100,
        "value": money(value),
        "loaded_at": LOADED_AT,
    } | other


def quote(when, food, value, region=None, **other) -> dict:
    """Build a price row. If ``when`` is a year, the date is 15 June of that year."""
    return {
        "price_id": next(_ids),
        "date_from": date(when, 6, 15) if isinstance(when, int) else when,
        "category_code": food,
        "region_code": region,
        "value": money(value),
        "loaded_at": LOADED_AT,
    } | other


def food(code, name=None, size=1.0, unit="kg") -> dict:
    return {"code": code, "name": name, "price_value": size, "price_unit": unit}


def industry(code, name=None) -> dict:
    return {"code": code, "name": name}


def economy(name, year, gdp, **other) -> dict:
    row = {
        "country": name,
        "year": year,
        "gdp": money(gdp),
        "population": 1000,
        "taxes": 15.0,
    }
    return row | other


def country(name, continent="Europe", **other) -> dict:
    return {"country": name, "continent": continent} | other


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SOURCE_SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write(folder: Path, **tables: list[dict]) -> str:
    """Write all six source tables to a folder as Parquet. Omitted tables are written empty."""
    for table in SOURCE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_example_tables() -> dict[str, list[dict]]:
    """Build tables small enough to verify by hand, with gaps, nulls, a zero and a rounding tie."""
    wages = {
        "A": [(2005, 9000), (2006, 10000), (2006, 10001), (2006, 10001), (2006, None)]
        + [(2007, 11000), (2008, 11000), (2009, 10450), (2010, 11495)],
        "B": [(2006, 20000), (2007, 22000), (2008, 21999), (2010, 24200)],
        "C": [(2006, 15000), (2007, None), (2008, 16500)],
    }
    prices = {
        "bread": [(2006, 16), (date(2006, 12, 31), 16.01), (2007, 20), (2008, 22)]
        + [(2009, 20), (2010, 21), (2011, 25)],
        "milk": [(2006, 14), (2007, 18), (2008, 18), (2009, 15), (2010, 16)],
        "sugar": [(2006, 20), (2007, 24), (2008, 0), (2009, 18), (2010, 17)],
        "yogurt": [(2010, 8)],
    }
    home_gdp = zip(
        range(2005, 2012), [950, 1000, 1060, 1090, 1040, 1065, 1100], strict=True
    )
    return {
        "industries": [
            industry("A", "Zemědělství"),
            industry("B", "Průmysl"),
            industry("C", "Doprava"),
        ],
        "payroll": [
            report(year, code, value) for code in wages for year, value in wages[code]
        ]
        + [
            report(2006, None, 99999),
            report(2006, "Z", 99999),
            report(2006, "A", 99999, value_type_code=2),
            report(2006, "A", 99999, calculation_code=200),
        ],
        "categories": [
            food("bread", "Chléb konzumní kmínový"),
            food("milk", "Mléko polotučné pasterované", unit="l"),
            food("sugar", "Cukr"),
            food("yogurt", "Jogurt", 150.0, "g"),
        ],
        "prices": [
            quote(when, code, value) for code in prices for when, value in prices[code]
        ]
        + [quote(2006, "bread", 999, "R1"), quote(2006, "unknown", 999)],
        "economies": [economy(HOME_COUNTRY, year, gdp) for year, gdp in home_gdp]
        + [
            economy("Austria", 2006, 2000),
            economy("Austria", 2007, None),
            economy("Japan", 2006, 5000),
            economy("World", 2006, 9000),
        ],
        "countries": [
            country(HOME_COUNTRY, capital_city="Praha", currency_name="Koruna"),
            country("Austria", capital_city="Wien", currency_name="Euro"),
            country("Japan", "Asia", capital_city="Tokyo", currency_name="Yen"),
        ],
    }


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate random source tables with frequent ties and data quality issues of every kind."""
    rng = random.Random(seed)
    industries = [
        industry("A", "Mlýny"),
        industry("B", "Mlýny"),
        industry("C", None),
        industry("D", " čistírny "),
        industry("", "Bez kódu"),
        industry("Ž", "Železnice"),
        industry("unused", "Voroplavba"),
    ]
    categories = [
        food("F0", "Chléb tmavý"),
        food("F1", "MLÉKO a chléb", 500.0, " ML "),
        food("F2", "Chléb tmavý"),
        food("F3", unicodedata.normalize("NFD", "Chléb  tmavý"), 0.0, "g"),
        food("F4", None, float("nan"), "l"),
        food("F5", "\tchleb\N{NO-BREAK SPACE}tmavy\n", float("inf"), "kg"),
        food("F6", "Vejce", 10.0, "ks"),
        food("f6", " \N{COMBINING ACUTE ACCENT} ", None, None),
        food("", "Sůl " * 500 + "mléko", 250.0, "g"),
        food("unused", "", 1.0, "bal."),
    ]
    return {
        "industries": industries,
        "categories": categories,
        "payroll": _inject_errors(
            rng, _make_dirty_reports(rng, [row["code"] for row in industries[:-1]])
        ),
        "prices": _inject_errors(
            rng, _make_dirty_quotes(rng, [row["code"] for row in categories[:-1]])
        ),
        **_make_dirty_country_tables(rng),
    }


def make_sparse_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate dirty tables sparse enough that entire years are missing, null, zero or negative."""
    rng = random.Random(seed)
    tables = make_dirty_tables(seed)
    for name, count in (("payroll", 90), ("prices", 130)):
        tables[name] = [
            row | {"value": money(rng.choice([None, None, 0, -8, 8, 8, 8.01, 12, 40]))}
            for row in tables[name][:count]
        ]
    return tables


def _make_dirty_reports(rng: random.Random, codes: list[str]) -> list[dict]:
    rows = []
    for code, year in itertools.product([*codes, None, "a", "A "], range(2008, 2023)):
        if year == 2017 or rng.random() < 0.1:
            continue
        fixed_value = rng.choice([None, 0, 20000] + [...] * 20)
        for _ in range(rng.randint(4, 24)):
            value = 15000 + 500 * (year - 2008) + rng.randint(0, 40) * 125.25
            row = report(
                year,
                code,
                value if fixed_value is ... else fixed_value,
                quarter=rng.choice([1, 2, 3, 4] * 5 + [0, 5]),
                payroll_id=len(rows),
                value_type_code=rng.choice([1, 1, 1, 2]),
                calculation_code=rng.choice([100] * 6 + [200]),
                loaded_at=datetime(year, 4, 1) + timedelta(days=rng.randint(0, 700)),
            )
            rows.append(row)
    return rows


def _make_dirty_quotes(rng: random.Random, codes: list[str]) -> list[dict]:
    rows = []
    for code, year in itertools.product([*codes, None, " F0"], range(2010, 2024)):
        if rng.random() < 0.1:
            continue
        fixed_value = rng.choice([None, 0, 12.5] + [...] * 20)
        coverage = rng.choice([0.3, 1, 1])
        for month, region in itertools.product(
            range(1, 13), [None, None, "R1", "R2", "r1", ""]
        ):
            if rng.random() > coverage or (year == 2013 and region is None):
                continue
            quoted_at = datetime(year, month, rng.choice([1, 28]))
            value = 10 + (year - 2010) * (1 + year % 3) + rng.randint(0, 8) * 0.25
            row = quote(
                quoted_at.date(),
                code,
                value if fixed_value is ... else fixed_value,
                region,
                price_id=len(rows),
                loaded_at=quoted_at + timedelta(days=rng.choice([3, 3, 3, 62, 500])),
            )
            rows.append(row)
    return rows


def _inject_errors(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Inject nulls and incorrect values, add duplicates and corrections, and shuffle the rows."""
    nullable_cols = [name for name in rows[0] if not name.endswith(("_id", "_at"))]
    for row in rows:
        if row["value"] and rng.random() < 0.03:
            row["value"] = money(row["value"] * rng.choice([0, -1, 10, Decimal("0.1")]))
        if rng.random() < 0.04:
            row[
                rng.choice([name for name in nullable_cols if name != "region_code"])
            ] = None
    duplicates = rng.choices(rows, k=len(rows) // 20)
    corrections = [
        row
        | {
            "value": rng.choice([None, row["value"] and row["value"] + 1]),
            "loaded_at": row["loaded_at"] + timedelta(days=rng.choice([0, 1, 900])),
        }
        for row in rng.choices(rows, k=len(rows) // 20)
    ]
    dirty_rows = rows + duplicates + corrections
    rng.shuffle(dirty_rows)
    return dirty_rows


def _make_dirty_country_tables(rng: random.Random) -> dict[str, list[dict]]:
    countries = [
        country(HOME_COUNTRY, capital_city="Praha"),
        country("Ardland"),
        country("Arland"),
        country("Belmark", "europe"),
        country("Dorvia", None),
        country("Oz", "Oceania"),
    ]
    unmatched_names = [
        "CZECH REPUBLIC",
        "Czech Republic ",
        "Czech Rep.",
        "Arxland",
        "Bélmárk",
        "",
        "X",
    ]
    economies = [
        economy(
            name,
            year,
            rng.choice([None, 0, 5000] + [rng.randint(10**13, 2 * 10**13) / 100] * 25),
            gini=rng.choice([None, 25.5, 31.0]),
            population=rng.choice([None, 0, 1000, 1000, 7_000_003]),
        )
        for name in [row["country"] for row in countries] + unmatched_names
        for year in range(2005, 2025)
        if rng.random() < 0.93
    ]
    return {
        "countries": countries + countries[:2],
        "economies": economies + rng.sample(economies, 30),
    }
