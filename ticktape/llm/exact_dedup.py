"""Exact duplicates by progressive refinement.

Texts are first told apart by length, then by a hash of their first characters,
and only those that still share both with another text are hashed in full. Each
round passes a fixed-size Bloom filter to the next, so texts are never shuffled
and a group that holds a large part of the corpus is only ever counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm import bloom
from ticktape.llm.common import documents, stored


def exact_duplicates(docs: DataFrame, digest: bool = False, prefix_chars: int = 64) -> DataFrame:
    """One row per document: doc_id, keep_id (of equal texts, the largest doc_id), group_size, kept.

    A NULL text counts as empty, and empty texts are equal. Texts are equal only
    if identical. Rows that share both doc_id and text have the same result and
    are all counted. ``digest`` adds text_sha256, the SHA-256 of every text.
    """
    text = F.coalesce("text", F.lit(""))
    length, head = F.octet_length(text), F.xxhash64(F.substring(text, 1, prefix_chars))
    sized = docs.select("doc_id", text.alias("text"), length.alias("length"), head.alias("head"))

    # Rounds 1 and 2 read these few bytes per document.
    keys = stored(sized.select("length", "head"), "dedup-keys")
    repeated_length = keys.groupBy("length").count().where("count > 1")
    repeated_head = (bloom.may_contain(keys, bloom.build(repeated_length, "length"), keys["length"])
                     .groupBy("length", "head").count().where("count > 1"))

    # Round 3 hashes whole texts, of surviving groups only.
    survivors = bloom.flag(sized, bloom.build(repeated_head, "length", "head"), "survives", F.col("length"), F.col("head"))
    full = F.when(F.col("survives"), F.sha2("text", 256))
    extra = [F.sha2("text", 256).alias("text_sha256")] if digest else []
    hashed = stored(survivors.select("doc_id", "length", full.alias("full"), *extra), "dedup-hashes")
    groups = (hashed.where("full IS NOT NULL").groupBy(F.col("full").alias("key"), "length")
              .agg(F.max("doc_id").alias("last_id"), F.count("*").alias("members")).where("members > 1").drop("length"))

    # A document without a full hash is alone; its own key spreads such rows over all tasks.
    keyed = hashed.withColumn("key", F.coalesce("full", F.concat(F.lit("#"), F.col("doc_id").cast("string"))))
    return keyed.join(groups, "key", "left").select(
        "doc_id", F.coalesce("last_id", "doc_id").alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        *(["text_sha256"] if digest else []))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document for each distinct text: the one with the largest doc_id.

    Rows that repeat both doc_id and text are one document and stay as they are.
    """
    dropped = exact_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicates(documents(spark, tables_dir), digest=True)
