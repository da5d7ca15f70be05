"""Row selection and filtering helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per ``key``, ordered by ``order_by``, with the group's row count in ``copies``.

    This is an aggregation, so each task shuffles one row per key regardless of how many duplicates it reads.
    """
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order_by)).alias("first")
    # Spark uses sort-based aggregation for whole rows. URLs share a prefix, so a leading hash sorts much faster.
    grouped = df.groupBy(F.xxhash64(*key), *key)
    return grouped.agg(first_row, F.count("*").alias("copies")).select(
        "first.*", "copies"
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per ``key``, ordered by ``order_by``, with the row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent whole to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Pushdown inlines a column's expression into the predicate once per reference.
    Exploding zero or one element filters the rows without duplicating those expressions.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def is_latest_run(df: DataFrame) -> Column:
    """Return a predicate matching the maximum ``run_id`` in ``df``. The ID is a literal, so it can be pushed down."""
    return F.col("run_id") == F.lit(df.agg(F.max("run_id")).first()[0])
