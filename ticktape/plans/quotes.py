"""Liquidity from the top of book: spreads weighted by the time they were in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.config import DEFAULT_AS_OF, HOUR
from ticktape.functions.numeric import clean
from ticktape.functions.time import epoch_micros, micros_literal
from ticktape.plans.common import as_of_micros
from ticktape.sources.tables import read_ticks, table_path

_US = 1_000_000


def _hour(second: Column) -> Column:
    return second - F.pmod(second, F.lit(HOUR))


def quoted_spread(ticks: DataFrame, as_of_us: int) -> DataFrame:
    """Mean relative spread per product and UTC hour over the whole seconds before ``as_of``.

    A quote has a positive bid and ask. It is in force from the first whole
    second at or after its time until the product's next quote, through silence
    too, so hours without ticks have a row. Of several quotes for one second the
    last by time, then sequence, counts.

    Quotes are weighed within their hour, where at most 3,600 count. The last
    one of an hour is then carried to the next hour with a quote; that step sees
    one row per product and hour, never a product's ticks.
    """
    bid, ask = clean("best_bid"), clean("best_ask")
    end = -(-as_of_us // _US)
    second = F.ceil(epoch_micros("time") / F.lit(_US)).cast("long")
    quotes = (ticks.where((bid > 0) & (ask > 0) & (F.col("time") < micros_literal(as_of_us)))
              .select("product_id", second.alias("second"), F.struct("time", "sequence", ((ask - bid) / ((ask + bid) / 2)).alias("spread")).alias("quote"))
              .where(F.col("second") < end)
              .groupBy("product_id", "second").agg(F.max("quote")["spread"].alias("spread")))

    hour = _hour(F.col("second"))
    following = F.lead("second").over(Window.partitionBy("product_id", "hour").orderBy("second"))
    until = F.coalesce(following, F.least(F.col("hour") + HOUR, F.lit(end)))
    hours = (quotes.withColumn("hour", hour).withColumn("seconds", until - F.col("second"))
             .groupBy("product_id", "hour").agg(
                 F.sum("seconds").alias("seconds"), F.sum(F.col("seconds") * F.col("spread")).alias("weighed"),
                 F.min("second").alias("first"), F.max(F.struct("second", "spread"))["spread"].alias("last")))

    next_quote = F.lead("first", 1, end).over(Window.partitionBy("product_id").orderBy("hour"))
    after = F.col("hour") + HOUR
    carried = (hours.withColumn("until", next_quote).where(F.col("until") > after)
               .select("product_id", "until", "last", F.explode(F.sequence(after, F.col("until") - 1, F.lit(HOUR).cast("long"))).alias("hour"))
               .withColumn("seconds", F.least(F.lit(HOUR).cast("long"), F.col("until") - F.col("hour")))
               .select("product_id", "hour", "seconds", (F.col("seconds") * F.col("last")).alias("weighed")))
    return (hours.select("product_id", "hour", "seconds", "weighed").unionByName(carried).groupBy("product_id", "hour")
            .agg(F.sum("seconds").alias("quoted_seconds"), (F.sum("weighed") / F.sum("seconds")).alias("spread"))
            .select("product_id", F.timestamp_seconds("hour").alias("hour"), "quoted_seconds", "spread"))


def quoted_spread_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    us = as_of_micros(as_of)
    return quoted_spread(read_ticks(spark, table_path(tables_dir, "ticker"), until_us=us), us)
