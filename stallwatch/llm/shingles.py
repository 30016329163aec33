"""Word shingle sets and their task-local intersections. Shingles and sets are identified by 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stallwatch.llm.words import (
    lengths_to_offsets,
    map_arrow_batches,
    segment_sums,
    split_words,
    sanitise_text,
    hash_word_ngrams,
)

_MATRIX_CELLS = 1 << 22


def build_shingle_sets(
    docs_df: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Build each document's set of distinct `width`-word shingles, after lowercasing ASCII letters.

    Returns `doc_id`, the `size` of the set, its hash `node` (null if it is empty) and the `shingles`. If
    `sample_fraction` is below 1, `shingles` contains only hashes in that lowest fraction of the hash space, so
    sampling is consistent across documents.
    """
    max_sampled_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        hashes, offsets = hash_word_ngrams(
            split_words(pc.ascii_lower(batch["text"])), width
        )
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes) + 1, bool)
        is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets] = True
        sizes = segment_sums(is_first_occurrence, offsets)
        hashes = hashes[is_first_occurrence[:-1]]
        offsets = lengths_to_offsets(sizes)
        is_sampled = hashes <= max_sampled_hash
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "node": pa.array(
                segment_sums(hashes, offsets).view(np.int64), mask=sizes == 0
            ),
            "shingles": pa.ListArray.from_arrays(
                lengths_to_offsets(segment_sums(is_sampled, offsets)),
                hashes[is_sampled].view(np.int64),
            ),
        }

    texts_df = docs_df.select("doc_id", sanitise_text("text"))
    return map_arrow_batches(
        texts_df,
        "text",
        compute_shingles,
        ["doc_id"],
        "size long, node long, shingles array<long>",
    )


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the matrix of intersection sizes for a few hundred sets using incidence matrix products."""
    sizes = [len(members) for members in sets]
    codes = pc.dictionary_encode(
        np.concatenate([np.empty(0, np.int64), *sets])
    ).indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_entry_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(sets)), sizes)[shared_entry_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_entry_mask]]

    counts = np.zeros((len(sets), len(sets)), np.int64)
    num_shared = int(is_shared.sum())
    block_size = _MATRIX_CELLS // max(len(sets), 1)
    for start in range(0, num_shared, block_size):
        in_block = (columns >= start) & (columns < start + block_size)
        incidence = np.zeros(
            (len(sets), min(block_size, num_shared - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts
