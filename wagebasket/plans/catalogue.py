"""Registry of report jobs by name, used by the CLI and for bulk runs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wagebasket.plans import (
    affordability,
    drill_down,
    economy,
    models,
    prices,
    quality,
    stored,
    study,
    wages,
)

MODULES = (
    stored,
    study,
    economy,
    affordability,
    wages,
    prices,
    models,
    quality,
    drill_down,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
