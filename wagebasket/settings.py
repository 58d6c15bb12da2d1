"""Study configuration."""

from dataclasses import dataclass
from datetime import datetime

from wagebasket.sources.layout import DEFAULT_LAYOUT, Layout


@dataclass(frozen=True)
class Settings:
    """Analysis parameters for a job. The defaults describe the Czech wage and food price study.

    Attributes:
        wage_type_code: Payroll value type code for the average gross monthly wage.
        staff_type_code: Payroll value type code for the number of employees.
        calculation_code: Headcount calculation method; 100 is full-time equivalents.
        home_country: Country covered by the wage and price data.
        continent: Continent whose countries are compared with the home country.
        basket_terms: Search terms that identify staple foods; by default Czech for milk and bread.
        gap_threshold: Percentage points by which prices must outgrow wages to be flagged.
        loaded_before: If set, payroll and price rows loaded at or after this time are ignored,
            which reproduces a run as of that time.
        layout: Overrides for the declared source schemas; none by default.
    """

    wage_type_code: int = 1
    staff_type_code: int = 2
    calculation_code: int = 100
    home_country: str = "Czech Republic"
    continent: str = "Europe"
    basket_terms: tuple[str, ...] = ("mléko", "chléb")
    gap_threshold: float = 10
    loaded_before: datetime | None = None
    layout: Layout = DEFAULT_LAYOUT


DEFAULTS = Settings()
