"""Blocked Bloom filter in plain columns.

A key sets four bits of one 64-bit block, so a look-up touches one array
element. The filter has about 16 bits a key and at most ``max_blocks`` blocks,
a bound on what every task is sent; beyond it there are more false positives,
which the exact join that follows removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four of the block's 64 bits, from a second hash."""
    second, one = F.xxhash64(key, F.lit(1)), F.lit(1).cast("long")
    masks = [F.call_function("shiftleft", one, F.pmod(F.shiftright(second, shift), F.lit(64)).cast("int")) for shift in (0, 6, 12, 18)]
    return masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2]).bitwiseOR(masks[3])


class BloomFilter:
    """Built from the one column of ``keys``."""

    def __init__(self, keys: DataFrame, max_blocks: int = 1 << 20):
        key = F.col(keys.columns[0])
        self.blocks = min(max_blocks, max(16, keys.count() // 4 + 1))
        filled = keys.groupBy(_block(key, self.blocks).alias("block")).agg(F.bit_or(_bits(key)).alias("bits"))
        whole = keys.sparkSession.range(self.blocks).select(F.col("id").cast("int").alias("block")).join(filled, "block", "left")
        pairs = F.array_sort(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
        self.words = whole.agg(pairs.alias("words")).select(F.col("words.bits").alias("words"))

    def may_hold(self, column: str) -> Column:
        """False only for keys that the filter was not built from."""
        bits = _bits(F.col(column))
        return F.get(self.words.scalar(), _block(F.col(column), self.blocks)).bitwiseAND(bits) == bits
