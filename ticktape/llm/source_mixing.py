"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all document rates that meet
the targets, entropy balancing takes those closest to one copy of everything:
``rate = exp(tilt * words)`` with one tilt for each source, held at a greatest
rate. The tilts solve the convex dual problem by Newton steps whose sums Spark
computes over a table of document sizes; the driver holds one row per source,
which is the size of the recipe. Rates are then rounded into whole copies.
Documents above a tenth of their source's target, of which a source has only a
few for each time it holds its target, are rounded one after another, so that
what one takes too much or too little is made up for by the next. The others
are rounded by a fixed random number of each document, shifted so that the
source meets its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticktape.llm.common import documents, n_words, stored

#: Shifts of the rounding are chosen among this many steps per copy.
STEPS = 2048


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """``total`` dealt out by weight, no share above ``most`` times its size; the excess goes to the others by weight."""
    shares, full = [0.0] * len(sizes), [False] * len(sizes)
    while True:
        left = total - sum(s for s, f in zip(shares, full) if f)
        open_weight = sum(w for w, f in zip(weights, full) if not f)
        shares = [s if f else left * w / open_weight for s, w, f in zip(shares, weights, full)]
        above = [i for i, f in enumerate(full) if not f and shares[i] > most * sizes[i]]
        if not above:
            return [float(s) for s in shares]
        for i in above:
            shares[i], full[i] = most * sizes[i], True


def _solve_tilts(sizes: DataFrame, totals: list[int], targets: list[float], most: float, tolerance: float) -> list[float]:
    """The tilt of each source, from ``sizes`` (k, size, n): how many documents of source ``k`` have ``size`` words."""
    cap = math.log(most)
    tilt, low, high = [0.0] * len(totals), [-math.inf] * len(totals), [cap] * len(totals)
    for i, (total, target) in enumerate(zip(totals, targets)):
        if target >= most * total:
            tilt[i] = cap
    todo = {i for i, t in enumerate(totals) if t and targets[i] < most * t}
    spark = sizes.sparkSession
    for _ in range(100):
        if not todo:
            break
        now = F.broadcast(spark.createDataFrame([(i, tilt[i]) for i in sorted(todo)], "k int, tilt double"))
        bent = F.col("tilt") * F.col("size")
        taken = F.col("n") * F.col("size") * F.exp(F.least(bent, F.lit(cap)))
        sums = (sizes.join(now, "k").groupBy("k")
                .agg(F.sum(taken).alias("taken"), F.sum(F.when(bent < cap, taken * F.col("size")).otherwise(0.0)).alias("slope"))
                .collect())
        for k, got, slope in sums:
            if abs(got - targets[k]) <= tolerance * targets[k]:
                todo.discard(k)
                continue
            if got > targets[k]:
                high[k] = tilt[k]
            else:
                low[k] = tilt[k]
            step = tilt[k] - math.log(got / targets[k]) * got / slope if got > 0 and slope > 0 else math.nan
            if not low[k] < step < high[k]:  # a step beyond what is known: halve the range instead
                step = (low[k] + high[k]) / 2 if low[k] > -math.inf else 2 * min(tilt[k], -1e-6)
            if step == tilt[k]:
                todo.discard(k)
            tilt[k] = step
    return tilt


def _draw(size: Column) -> Column:
    """A whole number below 2^40 that depends on the document alone, so that reruns agree."""
    return F.pmod(F.xxhash64("doc_id", size), F.lit(1 << 40))


def _raised(size: Column, most: float) -> Column:
    """Rate plus a random number in [0, 1), whose whole part is the number of copies before the shift."""
    return F.exp(F.least(F.col("tilt") * size, F.lit(math.log(most)))) + _draw(size) / float(1 << 40)


def _copies(size: Column, most: int) -> Column:
    rounded = F.greatest(F.lit(0), F.least(F.floor(_raised(size, float(most)) + F.col("shift")), F.lit(most)))
    return F.when(size > F.col("large"), F.try_element_at("large_copies", _draw(size))).otherwise(rounded).cast("long")


def round_in_turn(documents: list[tuple[int, int, int]], tilt: float, most: int) -> tuple[dict[int, int], int]:
    """Copies by draw, and the words in all of them, of documents given as (draw, size, how many are alike)."""
    copies, wanted, taken = {}, 0.0, 0
    for draw, size, alike in sorted(documents):
        words = size * alike
        wanted += words * math.exp(min(tilt * size, math.log(most)))
        copies[draw] = max(0, min(most, math.floor((wanted - taken) / words + 0.5)))
        taken += copies[draw] * words
    return copies, taken


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: int = 2,
             tolerance: float = 1e-4) -> DataFrame:
    """One row per source: source, source_size, target, and what fixes the copies of its documents.

    Sources in order of code points, NULL last, have the weights in turn. They
    share ``total_share`` of all words; no target exceeds ``most`` times its source.
    """
    spark = docs.sparkSession
    counted = stored(docs.select("source", "doc_id", n_words(F.col("text")).alias("size")), "mix-sizes")
    rows = counted.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted((r for r in rows), key=lambda r: (r["source"] is None, r["source"] or ""))
    totals = [r["size"] for r in rows]
    targets = share_out(totals, [weights[i % len(weights)] for i in range(len(rows))], total_share * sum(totals), most) if rows else []
    schema = "k int, source string, source_size long, target double, tilt double, large double, shift double, large_copies map<long,long>"

    def table(tilts, shifts, large_copies):
        return spark.createDataFrame([(i, r["source"], totals[i], targets[i], tilts[i], targets[i] / 10, shifts[i], large_copies[i])
                                      for i, r in enumerate(rows)], schema)

    zeros, nothing = [0.0] * len(rows), [{}] * len(rows)
    index = table(zeros, zeros, nothing).select("k", F.col("source").alias("s"))
    named = counted.join(F.broadcast(index), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    sizes = stored(named.where("size > 0").groupBy("k", "size").agg(F.count("*").alias("n")), "mix-histogram")
    tilts = _solve_tilts(sizes, totals, targets, float(most), tolerance)

    known = F.broadcast(table(tilts, zeros, nothing).drop("source"))
    size = F.col("size")
    placed = named.where("size > 0").join(known, "k")
    large = [[] for _ in rows]
    for k, *document in placed.where("size > large").groupBy("k", _draw(size).alias("draw"), "size").agg(F.count("*")).collect():
        large[k].append(document)
    rounded = [round_in_turn(documents, tilt, most) for documents, tilt in zip(large, tilts)]

    # Any other document gains its c-th copy at the shift c - raised; sum the words gained at each step of the shift.
    gains = F.transform(F.sequence(F.lit(1), F.lit(most)), lambda c: F.struct(
        F.ceil((c - _raised(size, float(most))) * STEPS).cast("long").alias("step"), size.cast("double").alias("words")))
    start = spark.createDataFrame([(i, targets[i], -most * STEPS, float(taken)) for i, (_, taken) in enumerate(rounded)],
                                  "k int, target double, step long, words double")
    steps = (placed.where("size <= large").select("k", "target", F.explode(gains).alias("g")).select("k", "target", "g.step", "g.words")
             .union(start).groupBy("k", "target", "step").agg(F.sum("words").alias("words")))
    running = F.sum("words").over(Window.partitionBy("k").orderBy("step"))
    near = F.min_by("step", F.abs(F.col("running") - F.col("target")))
    shifts = {r["k"]: r["step"] / STEPS for r in steps.withColumn("running", running).groupBy("k").agg(near.alias("step")).collect()}
    return table(tilts, [float(shifts[i]) for i in range(len(rows))], [copies for copies, _ in rounded]).drop("k")


def with_copies(docs: DataFrame, plan: DataFrame, most: int = 2) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken (words in all copies) of every document."""
    sized = docs.select("doc_id", F.col("source").alias("of"), n_words(F.col("text")).alias("size"))
    joined = sized.join(F.broadcast(plan), F.col("of").eqNullSafe(F.col("source")))
    return joined.select("doc_id", "size", "source_size", "target", _copies(F.col("size"), most).alias("copies")) \
        .withColumn("taken", F.col("copies") * F.col("size"))


def mix_sources(docs: DataFrame, **recipe) -> DataFrame:
    """``docs`` with each document as often as the mix takes it, copies beside each other.

    Documents without words belong to no target and are left out.
    """
    plan = plan_mix(docs, **recipe).withColumnRenamed("source", "of")
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "doc_id", "source", n_words(F.col("text")).alias("size"))
    taken = (rows.where("size > 0").join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
             .select("row", _copies(F.col("size"), recipe.get("most", 2)).alias("copies")).where("copies > 0"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    return with_copies(docs, plan_mix(docs))
