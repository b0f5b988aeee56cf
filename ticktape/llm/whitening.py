"""Whitening embeddings: leading principal components with unit variance.

Tasks reduce their centred vectors block by block to triangular factors, which
are reduced again until one is left; it has the covariance of all vectors. Its
decomposition is a small job of a size that only the vectors' length sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.bidiagonal import leading_directions
from ticktape.llm.common import stored

_BLOCK = 4096
#: Tasks that share the factors of all others.
_MERGERS = 32
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and x, the entries times ``scale`` rounded down, of all rows without NULL or non-finite entries."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (table.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def _matrices(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(at, _BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _reduce(mean: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Triangular factor of the rows less ``mean``, as rows again."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, len(mean)))
        for _, x in _matrices(batches, 0, len(mean)):
            factor = np.linalg.qr(np.vstack([factor, x - mean]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], ["x"])

    return reduce


def _factor(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Square triangular factor of all centred rows."""
    centred = rows.select("x").mapInArrow(_reduce(mean), "x array<double>")
    merged = centred.repartition(_MERGERS).mapInArrow(_reduce(np.zeros(len(mean))), "x array<double>").toArrow()
    parts = merged.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean))
    return np.linalg.qr(np.vstack([parts, np.zeros((len(mean), len(mean)))]), mode="r")


def _identity_error(rows: DataFrame, n: int, mean: np.ndarray, directions: np.ndarray) -> float:
    """Largest entry by which the covariance of the whitened rows differs from the identity."""
    size = directions.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, x in _matrices(batches, 0, len(mean)):
            w = (x - mean) @ directions
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["entry", "total"])

    sums = rows.select("x").mapInArrow(products, "entry int, total double").groupBy("entry").agg(F.sum("total")).collect()
    covariance = np.zeros(size * size)
    for entry, total in sums:
        covariance[entry] = total / n
    return float(np.abs(covariance - np.eye(size).ravel()).max(initial=0))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector (vec_id, x) and component: its whitened coordinate and how well the components fit.

    Repeated vectors count once in the fit, ``n`` is their number. ``deviation``
    is the sum over all dimensions of (n x - sum)^2, exact, or NULL where it
    exceeds a long; ``explained`` is the component's share of the variance.
    Components without variance have no rows, so equal vectors alone, or an
    empty table, give none. Vectors of another length than the most frequent
    one are left out.
    """
    spark = vectors.sparkSession
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    sums = (distinct.select(F.size("x").alias("width"), F.posexplode("x").alias("at", "c")).groupBy("width", "at")
            .agg(F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(38,0)")).alias("s")).collect())
    if not sums:
        return spark.createDataFrame([], _RESULT)
    n, width = max((r["n"], r["width"]) for r in sums)
    total = [int(r["s"]) for r in sorted((r for r in sums if r["width"] == width), key=lambda r: r["at"])]
    mean = np.array([s / n for s in total])
    rows = distinct.where(F.size("x") == width)

    factor = _factor(rows, mean)
    values, directions = leading_directions(factor / np.sqrt(n), components)
    explained = values / np.square(factor / np.sqrt(n)).sum() if len(values) else values
    directions = directions / np.sqrt(values)
    error = _identity_error(rows, n, mean, directions)
    size = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, 1, width):
            about = np.square(n * x.astype(float) - n * mean).sum(axis=1)
            exact = about < 9e18
            off = np.where(exact[:, None], x, 0) * n - np.where(exact[:, None], np.array(total, object), 0).astype(np.int64)
            deviation = pa.array(np.square(off).sum(axis=1), mask=~exact)
            row = np.repeat(np.arange(len(x)), size)
            each = len(row)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))), pa.array(np.full(each, n)),
                deviation.take(pa.array(row)), pa.array(((x - mean) @ directions).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(each, error))], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.where(F.size("x") == width).select("vec_id", "x").mapInArrow(project, _RESULT)


def whiten_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whiten(fixed_point(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
