"""Price candles at several interval lengths from one pass over the ticks."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktape.config import MINUTE
from ticktape.functions.numeric import clean
from ticktape.functions.time import floor_to

CANDLE_MINUTES = (1, 5, 60, 1440)


def candles(ticks: DataFrame, intervals: tuple[int, ...] = CANDLE_MINUTES) -> DataFrame:
    """One row per product, interval length in minutes and UTC interval with a valid tick.

    Valid ticks have a positive size and price. Open and close are the prices
    of the first and last tick by time, then sequence; repeated rows count each
    time in volume and num_trades. Ticks are aggregated once, to the greatest
    length that divides all others. Those candles carry the place of their
    first and last tick, so that longer ones are merged from them.
    """
    size, price = clean("last_size"), clean("price")
    base = MINUTE * gcd(*intervals)
    valid = ticks.where((size > 0) & (price > 0)).select(
        "product_id", floor_to("time", base).alias("start"), "price", "last_size", F.struct("time", "sequence").alias("at"))
    short = valid.groupBy("product_id", "start").agg(
        F.min(F.struct("at", "price")).alias("first"), F.max(F.struct("at", "price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.sum("last_size").alias("volume"), F.count("*").alias("num_trades"))
    lengths = F.array(*[F.struct(F.lit(m).cast("long").alias("minutes"), floor_to("start", MINUTE * m).alias("start")) for m in intervals])
    return short.withColumn("i", F.explode(lengths)).groupBy(
        "product_id", F.col("i.minutes").alias("interval_minutes"), F.col("i.start").alias("start")).agg(
        F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last")["price"].alias("close"),
        F.sum("volume").alias("volume"), F.sum("num_trades").alias("num_trades"))
