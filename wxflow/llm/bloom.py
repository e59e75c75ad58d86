"""A blocked Bloom filter made of DataFrame operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of a filter, each of WORDS 64-bit words. Fixed, so a filter never has more
#: than about a megabyte, whatever the number of keys.
BLOCKS = 1 << 13
WORDS = 8


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(BLOCKS))


def _masks(key: Column) -> list[Column]:
    """One bit of each word, picked by six bits of a hash."""
    bits = F.xxhash64(F.lit("bits"), key)
    return [_bit(F.shiftrightunsigned(bits, 6 * i)) for i in range(WORDS)]


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))


def blocked_filter(keys: DataFrame, key: str) -> DataFrame:
    """A filter of the keys: at most BLOCKS rows, each a block number and its words."""
    marked = keys.select(_block(F.col(key)).alias("block"), *(m.alias(f"m{i}") for i, m in enumerate(_masks(F.col(key)))))
    return marked.groupBy("block").agg(*(F.bit_or(f"m{i}").alias(f"w{i}") for i in range(WORDS)))


def possible_members(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """The rows whose key may be among those of the filter: all that are, and few others.

    Each row looks at one block only. The filter is broadcast; its size is
    bounded by BLOCKS.
    """
    held = [F.col(f"f.w{i}").bitwiseAND(mask) != 0 for i, mask in enumerate(_masks(F.col(f"r.{key}")))]
    return rows.alias("r").join(
        F.broadcast(members).alias("f"),
        reduce(Column.__and__, held, _block(F.col(f"r.{key}")) == F.col("f.block")),
        "left_semi",
    )
