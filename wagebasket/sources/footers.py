"""Per-file validation of required columns in Parquet tables.

Spark infers a table's schema from one file and returns null for columns missing from other files.
Nulls are meaningful in the source data: a quote with a null region is treated as national.
"""

from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from wagebasket.sources.folders import resolve_arrow_path
from wagebasket.sources.schemas import MissingColumnError

FILES_PER_TASK = 64


def input_files(df: DataFrame) -> list[str]:
    """Fetch input file URIs in bulk. ``inputFiles`` would make one JVM call per file."""
    files = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return files.mkString(" ").split()


def require_columns(
    spark: SparkSession, files: Sequence[str], columns: Collection[str], table: str
) -> None:
    """Validate the columns of each file URI on the executors. Partition columns count as present.

    Raises:
        MissingColumnError: If a file lacks columns. The message names the table, file and columns.
    """
    if not files:
        return
    find_missing = _find_missing_columns if _arrow_can_open(files[0]) else _gaps_in_rows
    missing_df = find_missing(spark, files, [name.lower() for name in columns])
    if failure := missing_df.filter(F.col("missing") != "").orderBy("file").first():
        raise MissingColumnError(
            f"table {table} has no column {failure.missing} in {failure.file}"
        )


def _arrow_can_open(file: str) -> bool:
    try:
        _read_footer_columns(file)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_footer_columns(file: str) -> list[str]:
    filesystem, path = resolve_arrow_path(file)
    return pq.read_schema(path, filesystem=filesystem).names


def _partition_columns(file: str) -> list[str]:
    return [
        unquote(part).split("=")[0].lower()
        for part in file.split("/")[:-1]
        if "=" in part
    ]


def _find_missing_columns(
    spark: SparkSession, files: Sequence[str], columns: list[str]
) -> DataFrame:
    def get_missing(file: str) -> str:
        present = {
            *map(str.lower, _read_footer_columns(file)),
            *_partition_columns(file),
        }
        return ", ".join(name for name in columns if name not in present)

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "missing", pa.array(map(get_missing, batch["file"].to_pylist()))
            )

    files_df = spark.createDataFrame(pa.table({"file": files}))
    num_tasks = len(files) // FILES_PER_TASK + 1
    partitioned_df = (
        files_df.repartition(num_tasks, "file")
        if num_tasks > 1
        else files_df.coalesce(1)
    )
    return partitioned_df.mapInArrow(check_batches, "file string, missing string")


def _gaps_in_rows(
    spark: SparkSession, files: Sequence[str], columns: list[str]
) -> DataFrame:
    """Find missing columns with two scans, as a fallback for storage that PyArrow cannot access.

    Spark applies a column's default when a file lacks the column, but preserves stored nulls. A
    file's non-null count therefore changes with the default if and only if the column is missing.
    """
    paths = [unquote(file) for file in files]
    merged_schema = spark.read.parquet(*paths, mergeSchema=True).schema
    types = {field.name.lower(): field.dataType for field in merged_schema}
    columns = [name for name in columns if name not in _partition_columns(files[0])]
    if missing := [name for name in columns if name not in types]:
        return spark.createDataFrame(
            pa.table({"file": files[:1], "missing": [", ".join(missing)]})
        )

    def count_non_nulls(with_defaults: bool) -> DataFrame:
        def build_field(name: str) -> StructField:
            literal = "0" if isinstance(types[name], NumericType) else "2000-01-01"
            metadata = {
                "EXISTS_DEFAULT": f"CAST('{literal}' AS {types[name].simpleString()})"
            }
            return StructField(
                name, types[name], metadata=metadata if with_defaults else {}
            )

        df = spark.read.schema(StructType([*map(build_field, columns)])).parquet(*paths)
        counts = F.array(
            *(F.struct(F.lit(name).alias("name"), F.count(name)) for name in columns)
        )
        return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(counts)

    counts_df = (
        count_non_nulls(True)
        .toDF("file", "filled")
        .join(count_non_nulls(False).toDF("file", "stored"), "file")
    )
    missing_columns = F.array_except("filled", "stored")["name"]
    return counts_df.select(
        "file", F.array_join(missing_columns, ", ").alias("missing")
    )
