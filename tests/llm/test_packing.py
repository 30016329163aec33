"""Test chunking against direct tokenizer output, and bin packing against a naive best-fit search."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from stallwatch.llm import queries
from stallwatch.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenise_and_chunk,
)
from stallwatch.llm.vocabulary import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import require_dataset_dir

pytestmark = pytest.mark.usefixtures("vocabularies")

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|> ΟΔΟΣ \u0301x 1234 a'll\r\n'd",
    "x" * 20_000,
    " ".join(generate_words(1, 30_000)),
]
TEXTS.append("with the \x01 divider\x01")


def expected_chunks(docs, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within `capacity`, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_packer_matches_naive_best_fit_that_evicts_fullest_bin(lengths, limit):
    packer, free_spaces, bin_sizes = BestFitPacker(20, limit), [], Counter()
    for length in lengths:
        free = min((free for free in free_spaces if free >= length), default=20)
        if free < 20:
            free_spaces.remove(free)
        if free > length:
            free_spaces = [
                *sorted(free_spaces, reverse=True)[: limit - 1],
                free - length,
            ]
        bin_id, offset = packer.place(length)
        assert offset == 20 - free == bin_sizes[bin_id]
        bin_sizes[bin_id] += length


@pytest.mark.parametrize(
    "vocabulary", [queries.TRAINING_VOCABULARY, "byte_bpe_50k.json"]
)
def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, vocabulary):
    ids = [*range(len(TEXTS)), 3, None]
    texts = [*TEXTS, TEXTS[3], "no id"]
    packed_df = pack_pieces(
        tokenise_and_chunk(
            make_documents(spark, texts, ids=ids), vocabulary_path(vocabulary), 512, 1
        ),
        512,
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_chunks(zip(ids, texts), vocabulary, 512)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 512)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_dataset_packs_into_near_optimal_sequence_count(spark):
    rows = queries.best_fit_packing(spark, require_dataset_dir("sf0.01")).collect()
    docs = (
        queries.read_corpus_table(spark, require_dataset_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = expected_chunks(docs, queries.TRAINING_VOCABULARY, 4096)
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_multi_stream_packing_is_dense_and_independent_of_partitioning(spark):
    length = (F.pow(pmod(xxhash64("id"), lit(1000)) / 1000, 3) * 100).cast("int") + 1
    chunks_df = spark.range(8000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length.alias("length")
    )
    chunks_df = with_conflicting_columns(chunks_df).withColumn("offset", lit("old"))
    rows = pack_pieces(chunks_df, 100, open_bins=64).collect()
    assert len({row.sequence_id >> 32 for row in rows}) > 4
    assert (
        validate_and_count_sequences(rows, 100)
        < 1.01 * sum(row.length for row in rows) / 100
    )
    assert set(rows) == set(
        pack_pieces(chunks_df.repartition(5, "length"), 100, open_bins=64).collect()
    )


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert queries.build_packing_manifest(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
            ),
            10,
        )
