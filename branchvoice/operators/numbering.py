"""Assign consecutive row numbers starting at 1, without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.functions.values import nested_literal
from branchvoice.operators.partitioning import repartition_for_sort
from branchvoice.sources import scratch

# Blocks are hash-partitioned, so they must be much smaller than a partition to balance the load.
BLOCK_BITS = 14
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a row number as ``output_col``, ordered by the ``order_by`` columns, ascending with nulls first.

    Each task sorts and numbers one range partition. Range boundaries are sampled, so the result is checkpointed:
    otherwise a recomputation could pick different boundaries and invalidate the counts collected here.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) + 1
    partitioned = scratch.checkpoint(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), output_col: local_row_number}
        )
    )
    return partitioned.withColumn(
        output_col, F.col(output_col) + _compute_range_offset(partitioned, F.lit(1))
    ).drop("_range")


def add_row_number_by_id(df: DataFrame, row_id: str, output_col: str) -> DataFrame:
    """Add a row number like :func:`add_row_number`, for large tables ordered by the unique integer ``row_id``.

    A block of consecutive IDs holds a bounded number of rows, so fixed blocks replace sampled ranges. Only the
    block sizes are checkpointed; the rows themselves are shuffled once and never materialized.
    """
    with_block = df.withColumn("_block", F.shiftright(row_id, BLOCK_BITS))
    block_sizes = with_block.groupBy("_block").agg(F.count("*").alias("size"))
    partitioned_sizes = scratch.checkpoint(
        block_sizes.repartitionByRange("_block").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_in_range = F.sum("size").over(
        Window.partitionBy("_range").orderBy("_block")
    ) - F.col("size")
    global_offset = offset_in_range + _compute_range_offset(
        partitioned_sizes, F.col("size")
    )
    block_offsets = partitioned_sizes.select("_block", global_offset.alias("_earlier"))
    local_row_number = F.row_number().over(Window.partitionBy("_block").orderBy(row_id))
    repartitioned = repartition_for_sort(
        with_block, partitioned_sizes.agg(F.sum("size")).first()[0] or 0, "_block"
    )
    return (
        repartitioned.join(block_offsets, "_block")
        .withColumn(output_col, F.col("_earlier") + local_row_number)
        .drop("_block", "_earlier")
    )


def _compute_range_offset(df: DataFrame, weight: Column) -> Column:
    """Sum ``weight`` over all range partitions before a row's own. Collects one total per partition to the driver."""
    totals = dict(df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return nested_literal(list(offsets), "array<bigint>")[F.col("_range")]
