"""Wage, food price and purchasing-power analytics on Spark.

``plans`` contains end-to-end jobs that take a session and the location of the six source tables.
They are built from ``operators`` (DataFrame transformations), ``functions`` (column expressions)
and ``sources`` (table I/O). ``streaming`` updates results incrementally as rows arrive.
"""

import sys

from pyspark import cloudpickle

from wagebasket.session import build_session
from wagebasket.settings import Settings
from wagebasket.sources.layout import Layout

__all__ = ["Layout", "Settings", "build_session"]

# Pickle the few NumPy functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
