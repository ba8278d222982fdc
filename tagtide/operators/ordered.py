"""Row numbering and lag over sequences that are too long for one task.

A window partitioned by topic puts the whole topic into one task. These operators split each
sequence into blocks, process the blocks in parallel, and use one summary row per block to
combine results across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.clock import floor_div
from tagtide.workspace import materialize

OFFSETS_PER_BLOCK = 2**16

_BLOCK = "_block"


def offset_block(block_size: int = OFFSETS_PER_BLOCK) -> Column:
    """Return a record's block index, where each block spans `block_size` consecutive offsets."""
    return floor_div(F.col("offset_no"), block_size)


def with_previous(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], block: Column
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns`; null for a group's first row.

    The first of `columns` is the sort key and must be unique within the group. `block` must be
    non-decreasing in that key.
    """
    order_col = columns[0]
    current = F.struct(*columns)
    block_window = Window.partitionBy(*group_cols, block).orderBy(order_col)
    lagged = df.withColumns(
        {
            "previous": F.lag(current).over(block_window),
            "_next": F.lead(order_col).over(block_window),
        }
    )
    is_block_start = F.col("previous").isNull()
    is_block_end = F.col("_next").isNull()
    block_starts = (
        lagged.filter(is_block_start | is_block_end)
        .withColumn(
            "_carried",
            F.lag(current).over(Window.partitionBy(*group_cols).orderBy(order_col)),
        )
        .filter(is_block_start)
        .select(*df.columns, F.col("_carried").alias("previous"))
    )
    return lagged.filter(~is_block_start).drop("_next").unionByName(block_starts)


def number_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column,
) -> DataFrame:
    """Add `row_no`, the 1-based row number within each group, and `row_count`, the group's size.

    Rows are numbered by `order_by`, and `block` must be non-decreasing in that order.
    """
    with_block = df.withColumn(_BLOCK, block)
    group_window = Window.partitionBy(*group_cols)
    block_sizes = with_block.groupBy(*group_cols, _BLOCK).agg(
        F.count("*").alias("_size")
    )
    block_offsets = block_sizes.select(
        *group_cols,
        _BLOCK,
        (F.sum("_size").over(group_window.orderBy(_BLOCK)) - F.col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(group_window).alias("row_count"),
    )
    row_in_block = F.row_number().over(
        Window.partitionBy(*group_cols, _BLOCK).orderBy(*order_by)
    )
    return with_block.join(block_offsets, [*group_cols, _BLOCK]).select(
        *df.columns, (F.col("_before") + row_in_block).alias("row_no"), "row_count"
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Like `number_in_blocks`, but use range partitioning to get evenly sized blocks."""
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so both passes must read the same materialized partitions.
    return number_in_blocks(
        materialize(partitioned), group_cols, order_by, F.col("_range")
    ).drop("_range")


def merge_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    gap: Column,
    *aggregates: Column,
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most `gap` apart.

    Each group runs in a single task, so callers should first reduce it to a few intervals per block.
    """
    window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
    merge_cutoff = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    flagged = intervals.withColumn("_opens", F.col(start_col) > merge_cutoff)
    numbered = flagged.withColumn("_run", F.count_if("_opens").over(window))
    return (
        numbered.groupBy(*group_cols, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_run")
    )
