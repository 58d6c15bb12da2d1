"""Jobs that write the study's tables. Table names are paths or catalog names."""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.plans.inputs import Inputs, as_report
from wagebasket.plans.store import StudyStore, control_totals
from wagebasket.settings import DEFAULTS, Settings
from wagebasket.sources.readers import Location


def wage_price_panel(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    primary: str | None = None,
) -> DataFrame:
    """Write the primary table (industry wages joined to food prices on year) and read it back."""
    store = StudyStore(spark, primary=primary)
    store.replace_primary(Inputs(spark, location, settings))
    return as_report(store.primary.read())


def macro_panel(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    primary: str | None = None,
    secondary: str | None = None,
) -> DataFrame:
    """Write the secondary table (European indicators for the comparable period) and read it back.

    The period comes from the stored primary table if one is given, otherwise from the sources.
    """
    inputs = Inputs(spark, location, settings)
    store = StudyStore(spark, primary, secondary)
    store.replace_secondary(inputs, span=None if primary else inputs.series().span())
    return as_report(store.secondary.read())


def run_study(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    primary: str | None = None,
    secondary: str | None = None,
    build_id: str | None = None,
) -> dict[str, DataFrame]:
    """Rebuild both tables and return them with the five derived answers, keyed by name."""
    store = StudyStore(spark, primary, secondary)
    store.rebuild(Inputs(spark, location, settings), build_id)
    return store.tables() | store.answers(settings)


def full_study_run(
    spark: SparkSession,
    location: Location,
    settings: Settings = DEFAULTS,
    primary: str | None = None,
    secondary: str | None = None,
) -> DataFrame:
    """Run the whole study and report a control total for each table and each answer."""
    return control_totals(run_study(spark, location, settings, primary, secondary))
