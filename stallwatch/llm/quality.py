"""Quality rules that reject documents that are too short, too repetitive, or outliers on tokenizer metrics.

The tokenizer metrics are defined in `fertility`. For every vocabulary, a document must meet both the fixed thresholds
for its script and the thresholds derived from corpus documents in the same language.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import chain
from operator import or_
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    percentile,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from stallwatch.llm.balancing import prepare_lookup_table, filter_by_ids
from stallwatch.llm.fertility import (
    FERTILITY_TYPE,
    FERTILITY_METRICS,
    OTHER_SCRIPT,
    FertilityMeter,
)
from stallwatch.llm.vocabulary import broadcast_vocabulary
from stallwatch.llm.words import (
    EncodedWords,
    map_arrow_batches,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
    sanitise_text,
    hash_word_ngrams,
)
from stallwatch.workspace import staged

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


class ScriptThresholds(NamedTuple):
    """Tokenizer metric thresholds for prose in one script, regardless of language."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_fallback_share: float
    min_token_entropy: float


# Intended for vocabularies of 30,000 to 50,000 tokens trained mostly on Latin script. These tokenise other scripts at
# character or byte level, so those thresholds are looser.
SCRIPT_THRESHOLDS = {
    "Latin": ScriptThresholds(1.1, 8.0, 0.25, 4.75),
    "Cyrillic": ScriptThresholds(1.1, 8.0, 0.25, 4.75),
    "Greek": ScriptThresholds(0.5, 8.0, 0.5, 3.0),
    "Arabic": ScriptThresholds(0.5, 8.0, 0.5, 3.0),
    "Hebrew": ScriptThresholds(0.5, 8.0, 0.5, 3.0),
    "Devanagari": ScriptThresholds(0.5, 8.0, 0.5, 3.0),
    "Thai": ScriptThresholds(0.5, 8.0, 0.5, 3.0),
    "Hangul": ScriptThresholds(0.4, 8.0, 0.7, 3.0),
    "Han": ScriptThresholds(0.4, 8.0, 0.7, 3.0),
    "Hiragana": ScriptThresholds(0.4, 8.0, 0.7, 3.0),
    "Katakana": ScriptThresholds(0.4, 8.0, 0.7, 3.0),
    OTHER_SCRIPT: ScriptThresholds(0.2, 8.0, 1.0, 2.0),
}


class QualityRules(NamedTuple):
    """Thresholds for the quality rules.

    Per-language thresholds are one-sided: `spreads` standard deviations from the language's corpus median, with a
    minimum margin of `tolerance` times the median. The margin widens for texts with fewer than `steady_tokens`
    tokens, whose metrics are noisier.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    script_bands: Mapping[str, ScriptThresholds] = SCRIPT_THRESHOLDS
    spreads: float = 4.0
    tolerance: float = 0.08
    steady_tokens: int = 500


_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = pc.dictionary_encode(pc.list_flatten(lines))
    codes = encoded.indices.to_numpy()
    doc_indices = pc.list_parent_indices(lines).to_numpy()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(encoded.dictionary), "").to_numpy(
        zero_copy_only=False
    )
    keys = np.sort((doc_indices << 32 | codes)[has_word[codes]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    hashes, offsets = hash_word_ngrams(words, REPEAT_WINDOW)
    doc_indices = offsets_to_segment_ids(offsets)
    keys = hashes.view(np.int64) ^ doc_indices
    sorted_keys = np.sort(keys)
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    repeat_indices = np.flatnonzero(
        pc.is_in(keys, value_set=duplicate_keys).to_numpy(zero_copy_only=False)
    )
    # Count only words not covered by the previous window. Offset each text by a full window so texts never overlap.
    starts = repeat_indices + doc_indices[repeat_indices] * REPEAT_WINDOW
    new_word_counts = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(
        doc_indices[repeat_indices], new_word_counts, len(offsets) - 1
    ).astype(np.int64)


def _compute_quality_metrics(
    docs_df: DataFrame, vocabularies: Mapping[str, str], scripts: list[str]
) -> DataFrame:
    """Compute each document's counts, a hash of its `lang` as `language`, and a metrics struct per vocabulary."""
    meter_loaders = {
        column: broadcast_vocabulary(
            docs_df.sparkSession,
            path,
            partial(FertilityMeter, Path(path).suffix, scripts),
        )
        for column, path in vocabularies.items()
    }

    def compute_batch_metrics(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "language": batch["language"],
            "n_words": np.diff(words.bounds),
            "word_chars": segment_sums(
                pc.utf8_length(words.distinct).to_numpy()[words.codes], words.bounds
            ),
            "n_symbols": pc.count_substring_regex(batch["text"], SYMBOL_PATTERN).cast(
                pa.int64()
            ),
            "n_dup_lines": _count_duplicate_lines(batch["text"]),
            "n_repeat_words": _count_repeated_words(words),
            **{
                column: load_meter()(words)
                for column, load_meter in meter_loaders.items()
            },
        }

    texts_df = docs_df.select(
        "doc_id", xxhash64("lang").alias("language"), sanitise_text("text")
    )
    metric_fields = [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        *(f"{column} {FERTILITY_TYPE}" for column in meter_loaders),
    ]
    return map_arrow_batches(
        texts_df,
        "text",
        compute_batch_metrics,
        ["doc_id", "language"],
        ", ".join(metric_fields),
    )


def _compute_language_quartiles(
    metrics_df: DataFrame, vocabulary_cols: Sequence[str]
) -> DataFrame:
    """Compute the quartiles of each metric, as `<vocabulary>_<metric>`, per `language` and `script`.

    Duplicate texts count once. Values are rounded to keep each group's percentile histogram small.
    """
    quartiles = (
        percentile(F.round(f"{vocabulary_col}.{metric}", 2), [0.25, 0.5, 0.75]).alias(
            f"{vocabulary_col}_{metric}"
        )
        for vocabulary_col in vocabulary_cols
        for metric in FERTILITY_METRICS
    )
    return (
        metrics_df.select("language", "script", *vocabulary_cols)
        .distinct()
        .groupBy("language", "script")
        .agg(*quartiles)
    )


def _flag_outliers(vocabulary_col: str, rules: QualityRules) -> dict[str, Column]:
    """Return a condition per metric that is true when it violates the script or language thresholds."""
    entries = (
        (lit(script), lit(list(map(float, thresholds))))
        for script, thresholds in rules.script_bands.items()
    )
    threshold_array = try_element_at(
        create_map(*chain.from_iterable(entries)), "script"
    )
    script_thresholds = ScriptThresholds(
        *(threshold_array[i] for i in range(len(ScriptThresholds._fields)))
    )
    metrics = col(vocabulary_col)
    short_text_factor = sqrt(
        greatest(rules.steady_tokens / greatest(metrics["n_tokens"], lit(1)), lit(1.0))
    )

    def get_language_threshold(
        metric: str, direction: int, scale: Column | None = None
    ) -> Column:
        q1, median, q3 = (col(f"{vocabulary_col}_{metric}")[i] for i in range(3))
        min_margin = rules.tolerance * (median if scale is None else scale)
        return median + direction * short_text_factor * greatest(
            rules.spreads * (q3 - q1) / _IQR_PER_STDDEV, min_margin
        )

    chars, fallback, entropy = FERTILITY_METRICS
    min_chars = greatest(
        script_thresholds.min_chars_per_token, get_language_threshold(chars, -1)
    )
    return {
        chars: ~metrics[chars].between(
            min_chars, script_thresholds.max_chars_per_token
        ),
        fallback: metrics[fallback]
        > least(
            script_thresholds.max_byte_fallback_share,
            get_language_threshold(fallback, 1, lit(1.0)),
        ),
        entropy: metrics[entropy]
        < greatest(
            script_thresholds.min_token_entropy, get_language_threshold(entropy, -1)
        ),
    }


def evaluate_quality(
    docs_df: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Apply quality rules to documents (`doc_id`, `text`, `lang`) using local `.model` and `.tiktoken` vocabularies.

    Returns `doc_id`; the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
    earlier one) and `n_repeat_words` (words covered by repeated 8-grams); `base_failed` (too short or too repetitive);
    `kept`; the first failed rule as `reason`; the dominant `script` according to the first vocabulary; and the
    `fertility` metrics for each vocabulary. Texts are read once, in full, and only their metrics are shuffled.

    A null or blank text has zero counts and null metrics, and fails as too short. A null language or id is treated
    like any other value. Thresholds are inclusive. Duplicate rows each get the same result. Other columns are
    ignored, regardless of name. Empty input produces an empty result.
    """
    vocabularies = {f"vocabulary{i}": path for i, path in enumerate(vocabulary_paths)}
    is_too_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics_df = staged(
        _compute_quality_metrics(docs_df, vocabularies, list(rules.script_bands))
    ).select("*", "vocabulary0.script")
    quartiles_df = prepare_lookup_table(
        _compute_language_quartiles(
            metrics_df.filter(~(is_too_short | is_repetitive)), list(vocabularies)
        )
    )

    outlier_flags = [
        _flag_outliers(vocabulary_col, rules) for vocabulary_col in vocabularies
    ]
    failure_conditions = {"too_short": is_too_short, "repetitive": is_repetitive}
    failure_conditions |= {
        metric: reduce(or_, (flags[metric] for flags in outlier_flags))
        for metric in FERTILITY_METRICS
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    evaluated_df = metrics_df.join(
        quartiles_df, ["language", "script"], "left"
    ).withColumn("reason", reason)
    return evaluated_df.select(
        *("doc_id", *_COUNT_COLUMNS),
        (is_too_short | is_repetitive).alias("base_failed"),
        col("reason").isNull().alias("kept"),
        *("reason", "script"),
        array(*vocabularies).alias("fertility"),
    )


def filter_by_quality(
    docs_df: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Drop documents whose ids are rejected by `evaluate_quality`, preserving all columns."""
    rejected_df = evaluate_quality(docs_df, vocabulary_paths, rules).filter(
        ~col("kept")
    )
    return filter_by_ids(docs_df, rejected_df.select("doc_id"), present=False)
