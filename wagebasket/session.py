"""Spark session creation and configuration helpers."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One food category can hold a third of all quotes, so skew handling is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes few year partitions, so concurrent writers are cheaper than sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and micro-batches repeat the same stages. A shared class loader and a larger codegen
    # cache let them reuse the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Size thresholds at which operators switch strategy. Each can be set like any other Spark option.
LIMITS = {
    # Maximum measured size of a lookup table to broadcast.
    "spark.wagebasket.broadcastBytes": 64 * 1024 * 1024,
    # Target number of rows per salt bucket in a salted join.
    "spark.wagebasket.rowsPerSalt": 100_000,
    # Maximum number of rows in a group that is sorted by a single task.
    "spark.wagebasket.hotGroupRows": 1_000_000,
}

_CONF_LOCK = threading.RLock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the library's jobs. Any other session works too.

    Explicit options and ``spark-submit`` options take precedence over :data:`SESSION_DEFAULTS`.
    """
    overrides = [
        *(options or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    # SparkConf only picks up spark-submit options once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def size_limit(df: DataFrame, name: str) -> int:
    """Return the session's ``spark.wagebasket.<name>`` threshold, defaulting to :data:`LIMITS`."""
    key = f"spark.wagebasket.{name}"
    return int(df.sparkSession.conf.get(key, str(LIMITS[key])))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions in the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options while holding a lock, and restore them on exit."""
    with _CONF_LOCK:
        previous_options = {key: spark.conf.get(key, None) for key in options}
        for key, value in options.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_options.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables concurrent file writers, one per table partition.

    By default Spark first sorts each task's rows by partition, so memory use grows with the row
    count. A writer limit that is already set on the session is left unchanged.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(key, None) is not None:
        return nullcontext()
    return session_options(spark, {key: SESSION_DEFAULTS[key]})
