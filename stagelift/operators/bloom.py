"""A blocked Bloom filter stored as a table, so it can exceed the memory of a single machine.

Each key maps to one 256-bit block, and each block is a row. The filter is built with a bitwise OR
aggregation and probed with a join on the block index. The false positive rate is about 1 in 700.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

BITS_PER_KEY = 16

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def build_bloom_filter(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, sized for up to ``capacity`` distinct values."""
    num_blocks = capacity * BITS_PER_KEY // _BLOCK_BITS + 1
    word_aggs = [bit_or(_bits(key, word)).alias(word) for word in _WORD_COLUMNS]
    blocks_df = df.groupBy(_block_index(key, num_blocks).alias("block")).agg(*word_aggs)
    return blocks_df.withColumn("blocks", lit(num_blocks).cast("long"))


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to rows with distinct keys. False means the key is definitely absent."""
    metadata = bloom_filter.select("blocks").first()
    if metadata is None:
        return df.withColumn(flag_col, lit(False))
    joined_df = df.withColumn("block", _block_index(key, metadata.blocks)).join(
        bloom_filter, "block", "left"
    )
    has_bits = [
        col(word).bitwiseAND(_bits(key, word)) == _bits(key, word)
        for word in _WORD_COLUMNS
    ]
    return joined_df.select(
        *df.columns, coalesce(least(*has_bits), lit(False)).alias(flag_col)
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bits(key: str, word: str) -> Column:
    """Return the key's two-bit mask for one word. Only the low six bits of a shift count apply."""
    hash_expr = f"hash(`{key}`, '{word}')"
    return expr(
        f"shiftleft(1L, {hash_expr}) | shiftleft(1L, shiftright({hash_expr}, 6))"
    )
