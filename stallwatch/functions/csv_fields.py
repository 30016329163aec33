"""Strict parsing of RFC 4180 records stored in a string column.

`from_csv` repairs malformed quoting and accepts values such as `1e3` or `1,249.50`. Ingestion needs to
detect malformed lines in order to quarantine them, so it cannot use such a lenient parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# Possessive quantifiers keep the match iterative, so a very long field cannot overflow the stack.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"

# Required input format for each data type.
_VALUE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegerType: r"-?[0-9]{1,9}",
    DecimalType: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_valid_quoting(line: Column) -> Column:
    """Check whether `line` is a single record with valid quoting."""
    return is_full_match(line, _RECORD_PATTERN)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether `line` is a partial record that ends in an unterminated quoted field."""
    return is_full_match(line, rf'(?:(?:{_FIELD_PATTERN}),)*+"(?:[^"]++|"")*+')


def split_record(line: Column) -> Column:
    """Split `line` into an array of unquoted fields, or return null if its quoting is malformed."""
    has_special_chars = line.contains('"') | line.contains("\n") | line.contains("\r")
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~has_special_chars, split(line, ",")).when(
        has_valid_quoting(line), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse an unquoted field as `data_type`, or return null if it is empty or malformed."""
    if isinstance(data_type, StringType):
        return when(field != "", field)
    return when(
        is_full_match(field, _VALUE_PATTERNS[type(data_type)]),
        field.try_cast(data_type),
    )
