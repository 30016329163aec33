"""A blocked Bloom filter stored in a DataFrame (Putze, Sanders and Singler, 2007).

Each value sets one bit in each of the eight 64-bit words of one block. The filter can therefore be built with a
single aggregation and probed with a single join, and it can be far larger than one machine's memory.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from stallwatch.llm.balancing import prepare_lookup_table

_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def _block_index(value_column: str, block_count: int) -> Column:
    return pmod(xxhash64(value_column), lit(block_count))


def _bit_mask(value_column: str, word_index: int) -> Column:
    """Return the value's bit mask for one word, using six bits of a hash independent of the block index."""
    bit_index = (
        shiftrightunsigned(xxhash64(lit("bits"), value_column), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


class BloomFilter(NamedTuple):
    """A sparse Bloom filter, stored as its non-empty blocks and the total block count."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, value_column: str, bits_per_value: float = 16
    ) -> BloomFilter:
        """Build a filter from a column. At 16 bits per value, the false positive rate is about 0.1%."""
        block_count = max(1, math.ceil(df.count() * bits_per_value / _BLOCK_BITS))
        word_aggs = (
            bit_or(_bit_mask(value_column, i)).alias(word)
            for i, word in enumerate(_WORD_COLUMNS)
        )
        return cls(
            prepare_lookup_table(
                df.groupBy(_block_index(value_column, block_count).alias("_block")).agg(
                    *word_aggs
                )
            ),
            block_count,
        )

    def probe(self, df: DataFrame, value_column: str, output_column: str) -> DataFrame:
        """Add the boolean `output_column`, which is false only if the value is null or definitely absent."""
        bits_set = (
            col(word).bitwiseAND(_bit_mask(value_column, i)) != 0
            for i, word in enumerate(_WORD_COLUMNS)
        )
        might_contain = coalesce(
            reduce(and_, bits_set, col(value_column).isNotNull()), lit(False)
        )
        joined_df = df.join(
            self.blocks,
            _block_index(value_column, self.block_count) == col("_block"),
            "left",
        )
        return joined_df.withColumn(output_column, might_contain).drop(
            "_block", *_WORD_COLUMNS
        )
