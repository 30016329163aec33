"""Read and write CSV directories with headers, using RFC 4180 quoting so that any string round-trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import StructType

from stallwatch.functions.csv_fields import split_record
from stallwatch.sources.csv_records import read_records

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With a null marker that never occurs in the data, only unquoted empty fields are read as null.
_UNUSED_NULL_MARKER = "\x00null\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with `df` as CSV. Sort order is preserved when the part files are read in name order."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file, or of one file in a directory."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` by name, ignoring column order and any extra columns.

    Large files are read in parallel. A mismatched header or malformed record raises an error.
    """
    header = read_csv_header(spark, path)
    if missing_columns := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing_columns}.")
    text = col("line_text")
    fields = col("fields")
    is_header = col("line_id") == 1
    matches_header = when(is_header, fields == lit(header)).otherwise(
        size(fields) == len(header)
    )
    error_message = format_string(
        "Line %d of %s does not fit the header.", "line_id", "file_name"
    )
    records = (
        read_records(spark, path)
        .filter(text != "")
        .withColumn("fields", split_record(text))
    )
    # Avoid validating in a filter: Spark could push it down to the raw lines, before they are merged into records.
    validated_row = when(matches_header, when(~is_header, array(fields))).otherwise(
        raise_error(error_message)
    )
    values = {
        column: nullif(get(fields, header.index(column.name)), lit(""))
        for column in schema
    }
    return records.select(explode(validated_row).alias("fields")).select(
        *(
            value.cast(column.dataType).alias(column.name)
            for column, value in values.items()
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read `write_csv` output or a small CSV file, failing on a mismatched header or malformed record.

    Each file is read by a single task. Without `schema`, types are inferred at the cost of an extra pass. Empty
    fields are read as null; with `keep_empty_text`, quoted ones are read as empty strings, matching `write_csv`.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    if keep_empty_text:
        reader = reader.option("nullValue", _UNUSED_NULL_MARKER)
    return reader.csv(path, schema=schema, inferSchema=schema is None)
