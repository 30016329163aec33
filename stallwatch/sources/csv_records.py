"""Parallel record reader for CSV files of any size, with support for line breaks in quoted fields.

Spark's multiline reader uses one task per file. This reader splits files into lines and finds record boundaries from
only the lines containing quotes, treating each as a transition between two states: inside or outside a quoted field.
Transitions are composed within each split and then across a file's splits, so no task has to read a whole file.

An unterminated quote corrupts only its own line, not subsequent lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from stallwatch.functions.csv_fields import ends_inside_quotes, has_valid_quoting
from stallwatch.operators.ranking import with_row_numbers
from stallwatch.workspace import staged


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each line's `file_name`, input `split`, `line_id` (1-based per file) and `text`."""
    lines = staged(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("text"),
        ),
        compact=True,
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("last")
    split_offsets = staged(
        split_stats.select("file_name", "split", offset.alias("shift"))
    )
    line_id = (col("serial") + col("shift")).alias("line_id")
    return lines.join(split_offsets, ["file_name", "split"]).select(
        "file_name", "split", line_id, "text"
    )


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose transitions cumulatively. Each assigns `sets` to the state (unless null), then toggles it if `flips`."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_parity = transitions.withColumn(
        "odd", count_if("flips").over(running_window) % 2 == 1
    )
    state_before_flips = (col("sets") != col("flips")) != col("odd")
    composed = {
        "sets": last(state_before_flips, ignorenulls=True).over(running_window),
        "flips": col("odd"),
    }
    return with_parity.withColumns(composed).drop("odd")


def _is_in_quotes_before(initial_state: Column, window: WindowSpec) -> Column:
    """Return whether the parser is inside a quoted field before each row, given composed transitions."""
    return coalesce(
        lag(coalesce("sets", initial_state) != col("flips")).over(window), initial_state
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return `file_name`, `line_id` and the record's `first` line ID for each line of a multiline record."""
    text = _strip_carriage_return(col("text"))
    continuation_text = concat(lit('"'), text)
    opens, continues, closes = map(col, ("opens", "continues", "closes"))
    lines_with_quotes = lines.filter(text.contains('"')).select(
        *("file_name", "split", "line_id"),
        ends_inside_quotes(text).alias("opens"),
        ends_inside_quotes(continuation_text).alias("continues"),
        has_valid_quoting(continuation_text).alias("closes"),
    )
    # A line that neither continues nor closes an open field is parsed as the start of a new record.
    stays_in_quotes = continues | ~closes & opens
    transitions = lines_with_quotes.withColumns(
        {"sets": when(opens == stays_in_quotes, opens), "flips": opens & closes}
    )
    split_window = Window.partitionBy("file_name", "split").orderBy("line_id")
    file_window = Window.partitionBy("file_name").orderBy("split")
    transitions = staged(_compose_quote_transitions(transitions, split_window))
    split_transitions = transitions.groupBy("file_name", "split").agg(
        *(max_by(c, "line_id").alias(c) for c in ("sets", "flips"))
    )
    initial_states = (
        _compose_quote_transitions(split_transitions, file_window)
        .withColumn("start", _is_in_quotes_before(lit(False), file_window))
        .drop("sets", "flips")
    )

    in_quotes = col("inside")
    boundary_markers = array(
        when(in_quotes & ~continues, 0),
        when(opens & ~(in_quotes & (continues | closes)), 1),
    )
    record_boundaries = (
        transitions.join(initial_states, ["file_name", "split"])
        .withColumn("inside", _is_in_quotes_before(col("start"), split_window))
        .select(
            "file_name",
            "line_id",
            "closes",
            explode(array_compact(boundary_markers)).alias("edge"),
        )
    )
    return (
        with_row_numbers(record_boundaries, ["line_id", "edge"], by=["file_name"])
        .groupBy("file_name", ceil(col("position") / 2))
        .agg(
            F.min("line_id").alias("first"),
            F.max(when(closes & (col("edge") == 0), col("line_id"))).alias("last"),
        )
        .select(
            "file_name", "first", explode(sequence("first", "last")).alias("line_id")
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as raw records, including headers: `file_name`, first `line_id` and `line_text`."""
    lines = _read_numbered_lines(spark, path)
    multiline_index = staged(_find_multiline_record_lines(lines))
    join_keys = ["file_name", "line_id"]
    record_text = array_join(
        sort_array(collect_list(struct("line_id", "text")))["text"], "\n"
    )
    multiline_records = (
        lines.join(multiline_index, join_keys)
        .groupBy("file_name", "first")
        .agg(record_text)
    )
    records = (
        lines.join(multiline_index, join_keys, "left_anti")
        .select(*join_keys, "text")
        .union(multiline_records)
    )
    return records.select(
        *join_keys, _strip_carriage_return(col("text")).alias("line_text")
    )
