"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built and probed in Spark SQL.

Each key hashes to one block of eight 64-bit words (a cache line) and one bit in each word. The
filter is a table with one row per block, so a probe is a single hash lookup.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.runtime import materialize

WORD_COLUMNS = tuple(f"bloom_word_{i}" for i in range(8))
BLOCK_BYTES = 8 * len(WORD_COLUMNS)
# Gives a false positive rate of about 0.1% for up to 33 million keys.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls,
        keys_df: DataFrame,
        key_count: int,
        bits_per_key: int = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> Self:
        """Build a filter from a single-column DataFrame.

        The size is capped at ``max_bytes``; beyond that, more keys raise the false positive rate.
        """
        size_bytes = min(key_count * bits_per_key / 8, max_bytes)
        block_count = max(1, math.ceil(size_bytes / BLOCK_BYTES))
        hashed_df = _with_hashes(keys_df, keys_df.columns[0], block_count)
        words = [
            F.bit_or(_bit_mask(i)).alias(word) for i, word in enumerate(WORD_COLUMNS)
        ]
        return cls(
            materialize(hashed_df.groupBy("bloom_block").agg(*words)), block_count
        )

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only for keys not in the filter."""
        bits_set = [
            F.col(word).bitwiseAND(_bit_mask(i)) != 0
            for i, word in enumerate(WORD_COLUMNS)
        ]
        may_contain = F.coalesce(
            reduce(and_, bits_set) & F.col(key_col).isNotNull(), F.lit(False)
        )
        return (
            _with_hashes(df, key_col, self.block_count)
            .join(F.broadcast(self.blocks), "bloom_block", "left")
            .withColumn(output_col, may_contain)
            .drop("bloom_block", "bloom_bits", *WORD_COLUMNS)
        )


def _with_hashes(df: DataFrame, key_col: str, block_count: int) -> DataFrame:
    key_hash = F.xxhash64(key_col)
    return df.withColumns(
        {
            "bloom_block": F.pmod(key_hash, block_count),
            "bloom_bits": F.xxhash64(key_hash),
        }
    )


def _bit_mask(word_index: int) -> Column:
    return F.expr(f"shiftleft(1L, int(shiftright(bloom_bits, {6 * word_index}) & 63))")
