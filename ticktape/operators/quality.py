"""Column checks that return their violations; an empty result means pass.

* not-null: rows where a column is NULL (NaN, 0 and '' are values);
* unique: non-null values seen in more than one row, with counts;
* accepted values: non-null values outside a list, compared exactly.

Several columns are checked in one pass: counts of NULLs are one global
aggregation, and uniqueness of several columns is one aggregation over
(column, value) pairs, which spreads over tasks by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """Rows (relation, column, check='not_null', failures), one per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) as (column, failures)")).select(
        F.lit(relation).alias("relation"), "column", F.lit("not_null").alias("check"),
        F.col("failures").cast("long").alias("failures"),
    )


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows (column, value, n_records) for non-null values occurring more than once.

    All columns must share one type.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    cells = df.select(F.expr(f"stack({len(columns)}, {pairs}) as (column, value)")).where(F.col("value").isNotNull())
    return (
        cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def unique_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """Rows (relation, column, check='unique', failures): distinct repeated values per column."""
    spark = df.sparkSession
    found = repeated_values(df, columns).groupBy("column").agg(F.count(F.lit(1)).alias("failures"))
    every = spark.createDataFrame([(c, 0) for c in columns], "column string, failures long")
    return every.unionByName(found).groupBy("column").agg(F.sum("failures").alias("failures")).select(
        F.lit(relation).alias("relation"), "column", F.lit("unique").alias("check"),
        F.col("failures").cast("long").alias("failures"),
    )


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Rows (value, n_records) for non-null values outside ``accepted``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
    )



def null_and_accepted_counts(df: DataFrame, relation: str, columns: Sequence[str], column: str,
                             accepted: Sequence[str]) -> DataFrame:
    """Rows (relation, column, check, failures) of the not-null checks of
    ``columns`` and the accepted-values check of ``column`` (distinct non-null
    values outside ``accepted``), all from one aggregation pass."""
    c = F.col(column)
    outside = F.when(c.isNotNull() & ~c.isin(list(accepted)), c)
    counts = df.agg(
        *[F.count_if(F.col(n).isNull()).alias(f"_n{i}") for i, n in enumerate(columns)],
        F.count_distinct(outside).alias("_bad"),
    )
    pairs = ", ".join(f"'{n}', 'not_null', _n{i}" for i, n in enumerate(columns))
    stacked = f"stack({len(columns) + 1}, {pairs}, '{column}', 'accepted_values', _bad) as (column, check, failures)"
    return counts.select(F.expr(stacked)).select(
        F.lit(relation).alias("relation"), "column", "check", F.col("failures").cast("long").alias("failures"),
    )
