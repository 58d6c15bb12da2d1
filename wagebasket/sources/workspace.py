"""Working directory shared by all executors, used for checkpoints and scratch tables."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from wagebasket.session import unsorted_writes
from wagebasket.sources.folders import Folder, ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or a temporary one on a single machine.

    Raises:
        RuntimeError: On a cluster that names none, where no local folder would be shared.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = _temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a unique scratch directory under the shared directory."""
    return ScratchFolder(Folder(spark, shared_folder(spark)), prefix)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for storing an unnamed table."""
    return scratch_folder(spark, prefix).path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def written_out(
    frame: DataFrame, spark: SparkSession, split_by: str | None = None
) -> Iterator[DataFrame]:
    """Stage a DataFrame in the shared directory and read it back with ``spark``.

    The staged files are deleted when the context exits.

    Args:
        split_by: A low-cardinality column to partition by, so that filters on it benefit from
            partition pruning.
    """
    folder = scratch_folder(spark, "rows")
    try:
        with unsorted_writes(frame.sparkSession) if split_by else nullcontext():
            frame.write.parquet(folder.path, partitionBy=split_by)
        yield spark.read.schema(frame.schema).parquet(folder.path)
    finally:
        folder.remove()


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wagebasket-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
