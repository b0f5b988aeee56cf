"""A blocked Bloom filter as a small DataFrame.

The filter is a table of at most ``BLOCKS`` rows, one 64-bit block each, so its
size has a fixed bound whatever the number of keys. A key sets four bits of one
block. A table is filtered by a broadcast join with the blocks: no row with a
listed key is lost, and a few others pass, which an exact join then removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 18
_BLOCK, _BITS = "_bloom_block", "_bloom_bits"


def _block(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(F.lit(BLOCKS - 1))


def _mask(key_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    bits = [F.call_function("shiftleft", one, F.shiftrightunsigned(key_hash, s).bitwiseAND(F.lit(63)).cast("int"))
            for s in (20, 28, 36, 44)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def build(keys: DataFrame, *columns: str) -> DataFrame:
    """The filter of the key tuples in ``columns``."""
    h = F.xxhash64(*columns)
    return keys.select(_block(h).alias(_BLOCK), _mask(h).alias("_m")).groupBy(_BLOCK).agg(F.bit_or("_m").alias(_BITS))


def _hit(bloom: DataFrame, key: list[Column]) -> Column:
    h = F.xxhash64(*key)
    return (_block(h) == bloom[_BLOCK]) & (bloom[_BITS].bitwiseAND(_mask(h)) == _mask(h))


def may_contain(df: DataFrame, bloom: DataFrame, *key: Column) -> DataFrame:
    """The rows of ``df`` whose key may be listed."""
    return df.join(F.broadcast(bloom), _hit(bloom, list(key)), "left_semi")


def flag(df: DataFrame, bloom: DataFrame, name: str, *key: Column) -> DataFrame:
    """All rows of ``df`` with a boolean column: may the key be listed?"""
    return (df.join(F.broadcast(bloom), _hit(bloom, list(key)), "left")
            .withColumn(name, F.col(_BITS).isNotNull()).drop(_BLOCK, _BITS))


def packed(keys: DataFrame, *columns: str, blocks: int = 1 << 14) -> Column:
    """The filter as one array of blocks, for a plain predicate; Spark fills it in when the query runs."""
    h = F.xxhash64(*columns)
    bits = (keys.select(F.pmod(h, F.lit(blocks)).alias("block"), _mask(h).alias("m"))
            .unionByName(keys.sparkSession.range(blocks).select(F.col("id").alias("block"), F.lit(0).cast("long").alias("m")))
            .groupBy("block").agg(F.bit_or("m").alias("bits")))
    in_order = F.array_sort(F.collect_list(F.struct("block", "bits")))
    return bits.agg(F.transform(in_order, lambda b: b["bits"]).alias("bits")).scalar()


def in_packed(bits: Column, key: Column, blocks: int = 1 << 14) -> Column:
    """May the filter hold this key?"""
    h = F.xxhash64(key)
    return F.get(bits, F.pmod(h, F.lit(blocks)).cast("int")).bitwiseAND(_mask(h)) == _mask(h)
