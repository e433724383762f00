"""A Bloom filter stored as a table, so that its size is not limited by one machine's memory.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one row and sets one
bit in each of the row's words. Building is an aggregation and probing is a join.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# 16 bits per key, for a false positive rate of about 0.1%.
_WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 32
_SCHEMA = ", ".join(f"{column} long" for column in ("block", "blocks", *_WORD_COLUMNS))
_BLOCK_BYTES = 8 * (2 + len(_WORD_COLUMNS))


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter over a set of keys, stored as Parquet.

    If ``broadcast_bytes`` is set, the filter is broadcast so that probing avoids a shuffle. It is
    then capped at that size, at the cost of more false positives once it exceeds capacity.
    """

    spark: SparkSession
    path: str
    broadcast_bytes: int | None = None

    def build(self, df: DataFrame, key_col: str) -> None:
        """Write the filter for ``key_col`` to a new directory, at about 2.3 bytes per distinct key."""
        distinct_count = df.select(approx_count_distinct(key_col)).first()[0]
        num_blocks = distinct_count // _KEYS_PER_BLOCK + 1
        if self.broadcast_bytes is not None:
            num_blocks = min(num_blocks, max(self.broadcast_bytes // _BLOCK_BYTES, 1))
        bloom_df = df.groupBy(_block_index(key_col, num_blocks).alias("block")).agg(
            *(bit_or(mask).alias(word) for word, mask in _bit_masks(key_col).items())
        )
        bloom_df.withColumn("blocks", lit(num_blocks).cast("long")).write.parquet(
            self.path
        )

    def screen(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``: true for every key in the filter, and false for nearly all others."""
        bloom_df = self.spark.read.schema(_SCHEMA).parquet(self.path)
        first_block = bloom_df.select("blocks").first()
        num_blocks = first_block["blocks"] if first_block else 1
        all_bits_set = reduce(
            operator.and_,
            (
                col(word).bitwiseAND(mask) != 0
                for word, mask in _bit_masks(key_col).items()
            ),
        )
        if self.broadcast_bytes is not None:
            bloom_df = broadcast(bloom_df)
        probed_df = df.join(
            bloom_df, _block_index(key_col, num_blocks) == col("block"), "left"
        )
        return probed_df.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(output_col)
        )


def _block_index(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_blocks))


def _bit_masks(key_col: str) -> dict[str, Column]:
    second_hash = xxhash64(lit("bits"), key_col)
    one = lit(1).cast("long")
    return {
        word: call_function(
            "shiftleft",
            one,
            shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
