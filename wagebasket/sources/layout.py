"""Column mappings for source tables that differ from the declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wagebasket.sources.schemas import SOURCE_SCHEMAS, Schema, conform

# Optional columns: neither the two stored tables nor the five research questions require them.
METADATA_COLUMNS = (
    "payroll.payroll_id",
    "payroll.payroll_quarter",
    "payroll.loaded_at",
    "prices.price_id",
    "prices.loaded_at",
)


@dataclass(frozen=True)
class Layout:
    """Schema overrides for a user's source tables. Any undeclared difference is an error.

    Attributes:
        columns: Maps a declared ``table.column`` to its name in the user's table. An absent column
            in :data:`METADATA_COLUMNS` may be mapped to None; reports that need it then fail.
        decimal_places: Decimal scale used to read wages and prices, from 2 to 6. Values are
            averaged exactly, and only the means are rounded to two decimal places.
    """

    columns: Mapping[str, str | None] = field(default_factory=dict, hash=False)
    decimal_places: int = 2

    def __post_init__(self) -> None:
        if not 2 <= self.decimal_places <= 6:
            raise ValueError(
                f"decimal_places must be between 2 and 6, not {self.decimal_places}"
            )
        for declared, actual in self.columns.items():
            table, _, column = declared.partition(".")
            if column not in SOURCE_SCHEMAS.get(table, ()):
                raise ValueError(f"{declared} is no declared table.column")
            if actual is None and declared not in METADATA_COLUMNS:
                raise ValueError(f"the study cannot do without {declared}")

    def stored_schema(self, table: str) -> Schema:
        """Return a table's required columns and read types, keyed by source column name."""
        value_type = f"decimal({16 + self.decimal_places},{self.decimal_places})"
        types = {**SOURCE_SCHEMAS[table], "value": value_type}
        return {
            actual: types[declared] for declared, actual in self._names(table).items()
        }

    def conform(self, raw_df: DataFrame, table: str) -> DataFrame:
        """Validate, cast and rename the required columns of a source table, dropping all others."""
        df = conform(raw_df, self.stored_schema(table), table)
        declared = list(self._names(table))
        return df if df.columns == declared else df.toDF(*declared)

    def _names(self, table: str) -> dict[str, str]:
        names = {
            column: self.columns.get(f"{table}.{column}", column)
            for column in SOURCE_SCHEMAS[table]
        }
        return {
            declared: actual for declared, actual in names.items() if actual is not None
        }


DEFAULT_LAYOUT = Layout()
