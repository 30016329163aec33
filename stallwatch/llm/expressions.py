"""Column expression helpers for text processing."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    lit,
    regexp_extract_all,
    split,
    transform,
    translate,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of `pattern`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the nth match of `pattern` in `text` with the nth element of `replacements`."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(segments, "")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
