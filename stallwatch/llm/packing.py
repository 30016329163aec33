"""Packing tokenised documents into training sequences by bounded-space best fit (Csirik and Johnson, 2001).

`tokenise_and_chunk` tokenises documents and splits only those longer than a sequence, `pack_pieces` assigns each chunk
a sequence and offset, and `assemble_sequences` concatenates the ids. Only the last step needs to shuffle token ids.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from stallwatch.llm.balancing import with_salted_hash
from stallwatch.llm.vocabulary import CachedWordEncoder, broadcast_vocabulary
from stallwatch.llm.words import (
    lengths_to_offsets,
    map_arrow_batches,
    offsets_to_segment_ids,
    split_words,
    sanitise_text,
)
from stallwatch.workspace import staged

MAX_OPEN_BINS = 1024
WAVES_PER_STREAM = 8

# Chunks with more duplicates than this are salted to spread them across waves.
_REPEATS_PER_WAVE = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Detects tokenizers that preserve or merge across whitespace: they encode this text differently word by word.
_WHITESPACE_PROBE = " It's one,  two\tand\r\nthree 45 .\n\nThe\x0bend\x0cof it "

# A sentinel that rarely occurs in text, used to delimit words that are encoded in a single call.
_SEPARATOR = "\x01"


def _load_encoder(
    content: bytes,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts as a flat array of token ids and per-text offsets."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = pa.array(encode(texts.to_pylist()), pa.large_list(pa.uint32()))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    (separator_ids,) = encode([_SEPARATOR])

    def encode_words(words: list[str]) -> Sequence:
        ids = np.array(encode([f" {_SEPARATOR} ".join(["", *words, ""])])[0], np.uint32)
        separator_indices = np.flatnonzero(ids == separator_ids[0])
        if len(separator_indices) != len(words) + 1:
            return encode(words)
        return pa.ListArray.from_arrays(
            separator_indices - np.arange(len(separator_indices)),
            np.delete(ids, separator_indices),
        )

    if len(separator_ids) != 1 or encode([_WHITESPACE_PROBE])[0] != sum(
        encode(_WHITESPACE_PROBE.split()), []
    ):
        return encode_full_texts
    word_encoder = CachedWordEncoder(encode_words)
    return lambda texts: word_encoder(split_words(texts))


def tokenise_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise documents (`doc_id`, `text`), append `eos_id`, and split them into chunks of at most `capacity` tokens.

    `tokenizer_path` is a local file in the `tokenizers` library's format. Returns `doc_id`, `piece` (zero-based chunk
    index), `start` (token offset in the document), `length`, and `ids` as little-endian unsigned 32-bit integers.

    Null or empty text yields one chunk containing only `eos_id`. Duplicate rows yield duplicate chunks, and empty
    input yields none. Null ids are preserved, and extra columns are ignored regardless of name.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    get_encoder = broadcast_vocabulary(docs.sparkSession, tokenizer_path, _load_encoder)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        ids, token_offsets = get_encoder()(batch["text"])
        doc_lengths = np.diff(token_offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_segment_ids(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        chunk_lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        byte_offsets = (
            lengths_to_offsets(chunk_lengths) * _TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        ids_with_eos = np.insert(ids, token_offsets[1:], eos_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids_with_eos)],
            ),
        }

    texts = docs.select("doc_id", sanitise_text("text"))
    return map_arrow_batches(
        texts,
        "text",
        chunk_batch,
        ["doc_id"],
        "piece int, start long, length long, ids binary",
    )


class BestFitPacker:
    """Online best-fit bin packer that keeps at most `limit` bins open to bound memory use."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        # Bitmask: bit n is set if any open bin has exactly n tokens free.
        self._free_spaces = 0
        self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin, or a new one, and return the bin id and the item's offset."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._free_spaces))
            self._by_free_space[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        """Pop an open bin with exactly `free_space` tokens free and return its id. It is closed unless reinserted."""
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    chunks: DataFrame, capacity: int, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks (`doc_id`, `piece`, `length`), overwriting them if present.

    Chunks are hashed into buckets (waves) sized to fill about half of the open bins. Several waves form a stream,
    which is packed by one `BestFitPacker`. Each wave is sorted by descending length, so its short chunks fill the gaps
    before the next wave evicts the fullest bins. Streams are independent, and their number scales with the input.

    Ties in length are broken by id, and duplicate chunks are each packed. Thousands of duplicates under one id,
    including null, are salted per row; only then does the result depend on input partitioning. Raises `ValueError`
    if a length is null or outside 1 to `capacity`. Empty input produces an empty result.
    """
    if open_bins < 1:
        raise ValueError("open_bins must be positive.")
    chunks = staged(chunks.drop("sequence_id", "offset"))
    has_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    total_tokens, invalid_count = chunks.agg(
        F.sum("length"), count_if(~has_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} pieces have no length between 1 and {capacity}."
        )
    wave_count = max(1, math.ceil(2 * (total_tokens or 0) / (capacity * open_bins)))
    sorted_chunks = (
        with_salted_hash(
            chunks.select(struct("*").alias("row")),
            ["row.doc_id", "row.piece"],
            _REPEATS_PER_WAVE,
        )
        .withColumn("wave", pmod("draw", lit(wave_count)))
        .withColumn("stream", col("wave") % math.ceil(wave_count / WAVES_PER_STREAM))
        .repartition("stream")
        .sortWithinPartitions(
            "stream", "wave", col("row.length").desc(), "row.doc_id", "row.piece"
        )
        .select("row", "stream", col("row.length").cast("long").alias("length"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row_index, (stream, length) in enumerate(
                zip(batch[1].to_pylist(), batch[2].to_pylist())
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                assignments[:, row_index] = stream << 32 | bin_id, offset
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            )

    packed = sorted_chunks.mapInArrow(
        pack_partition, sorted_chunks.toDF("row", "sequence_id", "offset").schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: `sequence_id`, `length`, `ids`, `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), chunks.alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
