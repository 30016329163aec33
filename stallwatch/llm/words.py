"""Word-level column expressions and task-local array utilities. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# To bound memory use, a task processes at most this much text at a time, plus one document.
SLICE_BYTES = 3 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitise_text(text_col: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can read the column."""
    return coalesce(make_valid_utf8(text_col), lit("")).alias(text_col)


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate `text` after its first `max_words` words."""
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, max_words.cast("int")), "")


def map_arrow_batches(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[[pa.RecordBatch], dict],
    passthrough_cols: list[str],
    added_schema: str,
) -> DataFrame:
    """Apply `batch_fn` to size-limited Arrow slices of `df`.

    `batch_fn` must return `passthrough_cols` and the columns declared in the DDL string `added_schema`.

    Sets the session's Arrow batch size limit to `SLICE_BYTES` unless it is already configured. Spark's default is
    twenty times larger, and both the JVM and the Python worker would retain buffers of that size off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    schema = StructType(
        [
            *df.select(*passthrough_cols).schema.toNullable(),
            *StructType.fromDDL(added_schema),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                lengths_to_offsets(pc.binary_length(batch[text_col]).to_numpy())[:-1]
                // SLICE_BYTES
            )
            _, starts, lengths = np.unique(
                slice_ids, return_index=True, return_counts=True
            )
            for start, length in zip(starts, lengths):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(batch.slice(start, length)), arrow_schema
                )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Unsigned sums wrap around on overflow."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i has the words `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into dictionary-encoded words. `texts` must not contain nulls."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # Convert empty texts to null, because splitting an empty string would produce one empty word.
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.dictionary_encode(pc.list_flatten(word_lists))
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(word_counts)
    )


def hash_word_ngrams(words: EncodedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every `width`-word n-gram, in text order, and the offsets that delimit each text.

    A text with fewer than `width` words produces one n-gram of all its words, and a text without words produces none.
    """
    distinct_words = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that its n-grams do not extend into the next one.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[_leading_indices(padded_offsets, word_counts)] = word_hashes[
        words.codes
    ]

    ngram_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        ngram_hashes ^= padded_hashes[shift : shift + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
    ngram_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return ngram_hashes[
        _leading_indices(padded_offsets, ngram_counts)
    ], lengths_to_offsets(ngram_counts)


def _leading_indices(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the first `lengths[i]` indices of each segment i, given the segment offsets."""
    output_offsets = lengths_to_offsets(lengths)
    return np.repeat((offsets - output_offsets)[:-1], lengths) + np.arange(
        output_offsets[-1]
    )
