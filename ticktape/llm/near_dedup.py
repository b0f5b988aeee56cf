"""Near duplicates: MinHash bands propose links, full shingle sets confirm them.

Documents with equal sets are one class and only its representative is
compared. Within a band's bucket every member is first compared with one pivot;
once the confirmed links have merged what belongs together, members of
different components are compared with each other as far as a link is still
possible, without handing on the pairs that fail. Two bounds need no look at the sets: shingles that occur in no other
candidate cannot be shared, and signatures that agree in too few places rule a
link out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm import bloom
from ticktape.llm.common import documents, stored
from ticktape.llm.components import connected_components
from ticktape.llm.shingles import mix, shingle_sets

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


def banding(percent: int) -> tuple[int, int]:
    """Bands and rows of a signature: a pair at the least similarity shares no band with a probability of about 1e-6."""
    least = min(percent, 99) / 100
    rows = max(1, min(7, int(math.log(0.32) / math.log(least))))
    return math.ceil(math.log(1e-6) / math.log(1 - least ** rows)), rows


def _sketcher(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n_bands, n_rows = banding(percent)
    hashes = n_bands * n_rows
    rng = np.random.default_rng(7)
    factor = rng.integers(1, 1 << 63, hashes, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 63, hashes, dtype=np.uint64)[:, None]
    band = mix(np.arange(1, hashes + 1, dtype=np.uint64)).reshape(n_bands, n_rows) | np.uint64(1)

    def minima(shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each universal hash function over a set."""
        least = np.full(hashes, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 1024):
            np.minimum(least, (factor * shingles[at:at + 1024] + shift).min(axis=1), out=least)
        return least

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            sizes, keys = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
            # A signature keeps one byte of each minimum, eight to a long.
            bands, signatures = np.zeros((rows, n_bands), np.uint64), np.zeros((rows, 8 * -(-hashes // 8)), np.uint8)
            for i, s in enumerate(shingle_sets(batch.column(1))):
                sizes[i] = len(s)
                if len(s):
                    least = minima(s)
                    keys[0, i], keys[1, i] = s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)
                    bands[i] = mix((least.reshape(n_bands, n_rows) * band).sum(axis=1, dtype=np.uint64))
                    signatures[i, :hashes] = (least >> np.uint64(20)) & np.uint64(255)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * x.shape[1]), pa.array(x.reshape(-1)))
                     for x in (bands.view(np.int64), signatures.view(np.int64))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), *lists],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])

    return sketch


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at, sets, size = 0, [], 0
        for i, s in enumerate(shingle_sets(batch.column(1))):
            sets.append(s.view(np.int64))
            size += len(s)
            if size > 1 << 20 or i + 1 == batch.num_rows:
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:i + 1], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))],
                    ["id", "shingles"])
                at, sets, size = i + 1, [], 0


def _similar(shared: Column, total: Column, percent: int) -> Column:
    """Is the similarity of two sets at least ``percent``, given the sum of their sizes?"""
    return 100 * shared >= percent * (total - shared)


def _possible(percent: int) -> Column:
    """Can x and y be similar, given the shingles that each shares with any other candidate?"""
    return _similar(F.least("x.shared", "y.shared"), F.col("x.n") + F.col("y.n"), percent)


def _likely(a: Column, b: Column, percent: int) -> Column:
    """Do two signatures agree in enough places for a link?

    At the least similarity, fewer places agree about once in a million pairs.
    """
    def differing(x: Column) -> Column:
        for bits in (4, 2, 1):  # gathers each byte's bits in its lowest one
            x = x.bitwiseOR(F.shiftrightunsigned(x, bits))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    places = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda n, d: n + d)
    hashes, least = math.prod(banding(percent)), percent / 100
    return places <= int(hashes * (1 - least) + 4.9 * math.sqrt(hashes * least * (1 - least)))


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = signatures.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
    right = signatures.select(F.col("id").alias("b"), F.col("signature").alias("sb"))
    likely = pairs.join(left, "a").join(right, "b").where(_likely(F.col("sa"), F.col("sb"), percent)).select("a", "b")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("xs"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("ys"))
    shared, total = F.size(F.array_intersect("xs", "ys")), F.size("xs") + F.size("ys")
    return likely.join(left, "a").join(right, "b").where(_similar(shared, total, percent)).select("a", "b")


def _similar_sets(reps: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """(id, component) of the representatives that belong to a smaller one, by confirmed links."""
    banded = reps.select("id", "n", F.explode("bands").alias("bucket"))
    shared_buckets = banded.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(banded.join(shared_buckets, "bucket"), "near-buckets")
    candidates = members.select("id").distinct()

    listed = bloom.may_contain(docs.select("doc_id", "text"), bloom.build(candidates, "id"), docs["doc_id"])
    sets = stored(listed.mapInArrow(_sets, "id long, shingles array<long>"), "near-sets")
    alone = (sets.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("id").alias("id"), F.count("*").alias("docs"))
             .where("docs = 1").groupBy("id").agg(F.count("*").alias("own")))
    linkable = members.join(alone, "id", "left").withColumn("shared", F.col("n") - F.coalesce("own", F.lit(0)))
    members = stored(linkable.where(_similar(F.col("shared"), F.col("n") + F.col("shared"), percent)).drop("own"), "near-members")
    signatures = reps.select("id", "signature")

    # Two pivots for each bucket, the ends of one random order, so that a group of copies meets the same few in all its buckets.
    member, luck = F.struct("id", "n", "shared"), F.xxhash64("id")
    pivots = (members.groupBy("bucket").agg(F.array(F.min_by(member, luck), F.max_by(member, luck)).alias("both"))
              .select("bucket", F.explode("both").alias("y")))
    stars = (members.alias("x").join(pivots, "bucket").where((F.col("x.id") != F.col("y.id")) & _possible(percent))
             .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct())
    links = stored(_confirmed(stars, signatures, sets, percent), "near-links")
    merged = connected_components(links)

    # What a pivot could not decide: members of one bucket that are still apart.
    placed = stored(members.join(merged, "id", "left").withColumn("component", F.coalesce("component", "id")), "near-placed")
    per_part = placed.groupBy("bucket", "component").count()
    largest = (per_part.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").select("bucket", "largest"))
    # A pair with several common buckets is compared in the first of them only, and on the spot: only links leave the join.
    apart = placed.join(largest, "bucket").join(reps.select("id", "bands", "signature"), "id").join(sets, "id")
    x, y = apart.where("component != largest").alias("x"), apart.alias("y")
    crossing = ((F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")) & _possible(percent)
                & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
                & _likely(F.col("x.signature"), F.col("y.signature"), percent)
                & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket"))
                & _similar(F.size(F.array_intersect("x.shingles", "y.shingles")), F.col("x.n") + F.col("y.n"), percent))
    more = stored(x.join(y, crossing).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), "near-links")
    return connected_components(merged.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept.

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` % of their union. A document without words is linked with none,
    one without doc_id is kept. Rows that repeat a doc_id have the same result.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(_sketcher(percent), _SKETCH), "near-sketches")
    classes = (sketches.where("n_shingles > 0").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("id"), F.count("*").alias("documents")))
    reps = stored(sketches.where("n_shingles > 0").join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
                  .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands", "signature"), "near-representatives")
    merged = stored(_similar_sets(reps, docs, percent), "near-components")
    moved = (classes.join(merged, "id", "left").where("documents > 1 OR component IS NOT NULL")
             .select("set_a", "set_b", F.coalesce("component", "id").alias("component")))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b")
            .withColumn("set_a", F.when(F.col("n_shingles") > 0, F.col("set_a")).otherwise(F.xxhash64("doc_id")))
            .join(moved, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest doc_id."""
    dropped = near_duplicates(docs, percent).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(documents(spark, tables_dir))
