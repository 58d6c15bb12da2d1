"""CSV reader for source tables whose headers vary between files.

Spark's reader maps fields to columns by position and turns unparseable values into null. This
module reads every field as a string, joins each row to its file's header, and casts by column name.
"""

import io
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.operators.joins import size_aware_join
from wagebasket.sources.folders import resolve_arrow_path
from wagebasket.sources.footers import FILES_PER_TASK, input_files
from wagebasket.sources.schemas import Schema
from wagebasket.sources.workspace import checkpoint

LOADED = "loaded"
MISSING_COLUMN = "missing_column"
BAD_VALUE = "bad_value"

_LINEAGE_COLUMNS = ("file", "header", "fields")

# File suffixes for which Spark and PyArrow infer the same compression codec.
_ARROW_SUFFIXES = (".csv", ".CSV", ".txt", ".gz", ".bz2")

# Spark's casts are lenient: they would round a third decimal place or accept a bare year as a date.
_DATE_PATTERN = r"\s*[+-]?\d{4,}-\d\d?-\d\d?"
_FORMAT_PATTERNS = {
    "date": rf"^{_DATE_PATTERN}\s*$",
    "timestamp_ntz": rf"^{_DATE_PATTERN}([T ]\d\d?:\d\d(:\d\d(\.\d{{1,6}}0*)?)?)?\s*$",
    "decimal(18,2)": r"^\s*[+-]?\d*(\.\d{0,2}0*)?\s*$",
}


def read_csv_files(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read CSV files recursively, returning the typed columns and a ``status`` for each row.

    Columns may appear in any order and case, and extra ones are ignored. An unquoted empty field is
    null and a quoted one is an empty string. The status is ``missing_column`` if the file lacks a
    column, ``bad_value`` if a field cannot be parsed or the field count differs from the header's,
    and otherwise ``loaded``. Rejected rows also include their ``file``, ``header`` and ``fields``,
    and their typed columns are null where parsing failed.
    """
    headers_df = _read_headers(spark, location, schema)
    max_fields = headers_df.agg(F.max(F.size("header"))).first()[0] or len(schema)
    field_names = [f"field_{index}" for index in range(max_fields)]
    raw_df = spark.read.csv(
        location,
        ", ".join(f"{name} string" for name in [*field_names, "record"]),
        columnNameOfCorruptRecord="record",
        header=True,
        multiLine=True,
        recursiveFileLookup=True,
        **_csv_options(),
    ).select(_file_path_column(), F.array(*field_names).alias("fields"), "record")

    header = F.coalesce("header", F.array())
    positions = {name: F.array_position(header, name).cast("int") for name in schema}
    raw_values = {name: F.get("fields", positions[name] - 1) for name in schema}
    parsed_values = {
        name: _parse_field(raw_values[name], dtype) for name, dtype in schema.items()
    }
    parse_failures = [
        raw_values[name].isNotNull() & F.col(name).isNull() for name in schema
    ]
    # The corrupt record column is only populated when a row's field count differs from max_fields.
    is_malformed = F.coalesce(
        _field_count(F.col("record")), F.lit(max_fields)
    ) != F.size(header)
    status = (
        F.when(F.array_min(F.array(*positions.values())) == 0, MISSING_COLUMN)
        .when(F.greatest(is_malformed, *parse_failures), BAD_VALUE)
        .otherwise(LOADED)
    )
    parsed_df = size_aware_join(raw_df, headers_df, ["file"], "left").withColumns(
        parsed_values
    )
    lineage = (
        F.when(F.col("status") != LOADED, F.col(name)).alias(name)
        for name in _LINEAGE_COLUMNS
    )
    return parsed_df.withColumn("status", status).select(*schema, "status", *lineage)


def _csv_options() -> dict[str, str]:
    # Use a null sentinel that matches no field, so only unquoted empty fields are read as null.
    return {"escape": '"', "nullValue": uuid.uuid4().hex}


def _file_path_column() -> Column:
    return F.col("_metadata.file_path").alias("file")


def _read_headers(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Return each file's lowercased header, or null if its first line names no schema column."""
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    files = input_files(files_df)
    header_text = F.when(
        F.col("value").rlike(f"(?i){'|'.join(schema)}"), F.lower("value")
    )
    if _arrow_can_read(files):
        paths_df = files_df.select(_file_path_column()).coalesce(
            len(files) // FILES_PER_TASK + 1
        )
        lines_df = paths_df.mapInArrow(_with_first_lines, "file string, value string")
        first_lines_df = lines_df.select("file", header_text.alias("text"))
    else:
        first_lines_df = _first_lines_by_scan(spark, location, header_text)
    names = F.split("text", r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    header = F.transform(
        names, lambda name: F.btrim(name, F.lit('" \N{BYTE ORDER MARK}'))
    )
    return checkpoint(first_lines_df.select("file", header.alias("header")))


def _arrow_can_read(files: Sequence[str]) -> bool:
    if not files or not all(file.endswith(_ARROW_SUFFIXES) for file in files):
        return False
    try:
        _read_first_line(files[0])
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_first_line(file: str) -> str | None:
    """Return the first non-empty line without reading the rest of the file."""
    fs, path = resolve_arrow_path(file)
    with io.TextIOWrapper(
        fs.open_input_stream(path), "utf-8-sig", errors="replace"
    ) as lines:
        return next((line.rstrip("\n") for line in lines if line != "\n"), None)


def _with_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = map(_read_first_line, batch["file"].to_pylist())
        yield batch.append_column("value", pa.array(lines, pa.string()))


def _first_lines_by_scan(
    spark: SparkSession, location: str, header_text: Column
) -> DataFrame:
    """Find header lines with a full scan, for storage and codecs that only Spark can read."""
    lines_df = spark.read.text(location, recursiveFileLookup=True)
    lines_df = lines_df.filter(
        (F.col("_metadata.file_block_start") == 0) & (F.col("value") != "")
    )
    indexed_df = lines_df.select(
        _file_path_column(), "value", F.monotonically_increasing_id().alias("line")
    )
    # Only lines that name a column have their text shuffled; all others form one group per file.
    grouped_df = indexed_df.groupBy("file", header_text.alias("text")).agg(
        F.min("line").alias("line")
    )
    return grouped_df.groupBy("file").agg(F.min_by("text", "line").alias("text"))


def _field_count(record: Column) -> Column:
    """Count the fields in a raw CSV record. A field is quoted only if it starts with a quote."""
    unquoted = F.regexp_replace(record, r'(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+"', "")
    return F.regexp_count(unquoted, F.lit(",")) + 1


def _parse_field(text: Column, dtype: str) -> Column:
    value = text.try_cast(dtype)
    return (
        F.when(text.rlike(_FORMAT_PATTERNS[dtype]), value)
        if dtype in _FORMAT_PATTERNS
        else value
    )
