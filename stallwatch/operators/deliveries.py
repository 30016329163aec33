"""Schema validation, type casting and schema inference for raw CSV feed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructType

from stallwatch.functions.csv_fields import (
    has_valid_quoting,
    is_full_match,
    split_record,
    parse_field,
)
from stallwatch.functions.numbers import total
from stallwatch.operators.merges import get_latest_per_key
from stallwatch.operators.reshape import (
    create_literal_table,
    combine_single_rows,
    union_all,
)
from stallwatch.sources.schemas import FEED_SCHEMAS
from stallwatch.workspace import staged

# Validation statuses for a line. The last three are rejection reasons.
OK = "ok"
SKIPPED = "skipped"
MALFORMED = "malformed"
MISSING_ID = "missing_id"
BAD_VALUE = "bad_value"

_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_BIGINT_PATTERN = r"-?[0-9]{1,18}"

# Salt buckets for the header join. One feed has most of the lines, which would skew a shuffle join.
_HEADER_COPIES = 1024


def _get_field(position: int) -> Column:
    return get("fields", position)


def _validation_status(schema: StructType) -> Column:
    status = (
        when(col("line_text").isin("", ",".join(schema.names)), SKIPPED)
        .when(col("fields").isNull() | (size("fields") != len(schema)), MALFORMED)
        .when(_get_field(0) == "", MISSING_ID)
    )
    for position, column in enumerate(schema):
        if not isinstance(column.dataType, StringType):
            field = _get_field(position)
            status = status.when(
                (field != "") & parse_field(field, column.dataType).isNull(), BAD_VALUE
            )
    return status.otherwise(OK)


def _evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that filter pushdown does not re-evaluate it at every reference."""
    return explode(array(expr))


def validate_lines(
    lines: DataFrame, tables: Sequence[str] = tuple(FEED_SCHEMAS)
) -> DataFrame:
    """Return the lines of the given feeds with their unquoted `fields` and validation `status`."""
    table = col("table_name")
    status = coalesce(
        *(
            when(table == name, _validation_status(FEED_SCHEMAS[name]))
            for name in tables
        )
    )
    parsed_lines = lines.filter(table.isin(*tables)).withColumn(
        "fields", _evaluate_once(split_record(col("line_text")))
    )
    return parsed_lines.withColumn("status", _evaluate_once(status))


def stage_validated_lines(
    lines: DataFrame, tables: Sequence[str] = tuple(FEED_SCHEMAS)
) -> DataFrame:
    """Stage the output of `validate_lines`, partitioned by feed and status so each can be read separately.

    Valid lines keep `fields` but not `line_text`; all other lines keep `line_text` but not `fields`.
    """
    is_valid = col("status") == OK
    payload_columns = {
        "fields": when(is_valid, col("fields")),
        "line_text": when(~is_valid, col("line_text")),
    }
    return staged(
        validate_lines(lines, tables).withColumns(payload_columns),
        partition_by=["table_name", "status"],
    )


def build_typed_columns(table: str) -> list[Column]:
    """Build expressions that cast a validated line's fields to the schema of `table`; all null unless it is valid."""
    is_valid = col("status") == OK
    return [
        when(is_valid & (_get_field(position) != ""), _get_field(position))
        .try_cast(column.dataType)
        .alias(column.name)
        for position, column in enumerate(FEED_SCHEMAS[table])
    ]


def parse_feed_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse one feed's lines into a status and typed columns, skipping headers and empty lines."""
    data_lines = lines.filter(
        ~col("line_text").isin("", ",".join(FEED_SCHEMAS[table].names))
    )
    return validate_lines(data_lines, [table]).select(
        "line_id", "status", *build_typed_columns(table)
    )


def get_valid_rows(validated_lines: DataFrame, table: str) -> DataFrame:
    """Return the valid lines of one feed as typed rows, with their `line_id`."""
    valid_lines = validated_lines.filter(
        (col("table_name") == table) & (col("status") == OK)
    )
    return valid_lines.select("line_id", *build_typed_columns(table))


def get_latest_valid_rows(validated_lines: DataFrame, table: str) -> DataFrame:
    """Deduplicate one feed by id, returning the last valid line for each as a typed row."""
    return get_latest_per_key(
        get_valid_rows(validated_lines, table),
        FEED_SCHEMAS[table].names[:1],
        ["line_id"],
    ).drop("line_id")


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute one row of control totals for a typed feed, so its sender can reconcile the load with the source."""

    def sum_columns(columns: list[Column]) -> Column:
        return sum(map(total, columns), lit(0))

    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    totals = df.agg(
        F.count("*").alias("rows_loaded"),
        sum_columns([col(name).isNull().cast("int") for name in df.columns]).alias(
            "null_values"
        ),
        sum_columns([length(name) for name in string_columns]).alias("text_length"),
        sum_columns([col(name) for name in decimal_columns])
        .cast("decimal(38,2)")
        .alias("money_total"),
    )
    # Count distinct ids separately; a combined aggregation would shuffle every partial sum for every id.
    distinct_id_count = df.agg(count_distinct(df.columns[0]).alias("distinct_ids"))
    return combine_single_rows(totals, distinct_id_count).select(
        "rows_loaded", "distinct_ids", *totals.columns[1:]
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location and rejection reason."""
    rejected_lines = validated_lines.filter(~col("status").isin(OK, SKIPPED))
    return rejected_lines.select(
        "table_name", "file_name", "line_id", col("status").alias("reason"), "line_text"
    )


def summarise_load(validated_lines: DataFrame) -> DataFrame:
    """Count the lines read, skipped, rejected and loaded, and the distinct ids loaded, for each of the four feeds."""
    status = col("status")
    counts_per_id = validated_lines.groupBy(
        "table_name", "status", when(status == OK, _get_field(0)).alias("id")
    ).count()
    all_feeds = create_literal_table(
        validated_lines.sparkSession, ({"table_name": name} for name in FEED_SCHEMAS)
    )
    return (
        union_all([counts_per_id, all_feeds])
        .groupBy("table_name")
        .agg(
            total("count").alias("lines_read"),
            total("count", status == SKIPPED).alias("lines_skipped"),
            total("count", ~status.isin(OK, SKIPPED)).alias("lines_rejected"),
            total("count", status == OK).alias("rows_loaded"),
            F.count("id").alias("distinct_ids"),
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each feed's column names and types from all its lines, and return them with the supporting counts.

    A feed's first line with valid quoting is its header. Lines with a different number of fields are ignored.
    """
    text, value = col("line_text"), col("value")
    non_empty_lines = lines.filter(text != "")
    headers = staged(
        non_empty_lines.filter(has_valid_quoting(text))
        .groupBy("table_name")
        .agg(min_by(text, "line_id").alias("header"))
        .withColumn("names", split_record(col("header")))
        .withColumn("salt", explode(sequence(lit(0), lit(_HEADER_COPIES - 1))))
    )
    counts = {
        "empty_values": count_if(value == ""),
        "filled_values": count_if(value != ""),
        "non_numeric_values": count_if(
            (value != "") & ~is_full_match(value, _NUMBER_PATTERN)
        ),
        "bigint_values": count_if(is_full_match(value, _BIGINT_PATTERN)),
    }
    column_stats = (
        non_empty_lines.withColumn("salt", pmod(F.hash("line_id"), lit(_HEADER_COPIES)))
        .join(headers, ["table_name", "salt"])
        .filter(text != col("header"))
        .withColumn("fields", split_record(text))
        .select(
            "table_name",
            posexplode(when(size("fields") == size("names"), col("fields"))).alias(
                "index", "value"
            ),
        )
        .groupBy("table_name", "index")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    inferred_type = (
        when((col("non_numeric_values") > 0) | (col("filled_values") == 0), "string")
        .when(col("bigint_values") == col("filled_values"), "bigint")
        .otherwise("double")
    )
    return (
        headers.filter(col("salt") == 0)
        .select("table_name", posexplode("names").alias("index", "column_name"))
        .join(column_stats, ["table_name", "index"], "left")
        .fillna(0, list(counts))
        .select(
            "table_name",
            (col("index") + 1).alias("column_position"),
            "column_name",
            inferred_type.alias("inferred_type"),
            "empty_values",
            "filled_values",
            "non_numeric_values",
        )
    )
