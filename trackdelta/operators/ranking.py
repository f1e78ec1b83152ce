"""Running totals and rankings that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    spark_partition_id,
)

from trackdelta.session import get_shuffle_partitions
from trackdelta.sources.scratch import materialise

Order = Sequence[Column | str]


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``amount`` within each group, including the current row.

    A plain window would sort a whole group in one task. Instead, the data is range-partitioned evenly, each partition
    is summed by one task, and a group that spans partitions is offset by its total from the preceding ones. The result
    keeps those partitions. ``group_by`` must have no nulls, and ``order_by`` no ties within a group.
    """
    # Range boundaries are sampled, so materialise the partitions to ensure that a retried task sees the same ones.
    ranged_df = materialise(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy(*range_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(*range_keys, F.sum("_total").over(preceding_ranges).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    # Only the first group in a range can start in an earlier one, so there is at most one offset row per partition.
    return partitioned_df.join(broadcast(offsets_df), range_keys, "left").select(
        *df.columns,
        (F.sum(amount).over(running_window) + coalesce("_carried", lit(0))).alias(
            output_col
        ),
    )


def add_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group. See :func:`add_running_total`."""
    return add_running_total(df, group_by, order_by, lit(1), output_col)


def batch_number(row_number_col: str, batch_size: int) -> Column:
    """Return the 0-based batch index for a row number from :func:`add_row_number`, given ``batch_size``."""
    return floor((col(row_number_col) - 1) / batch_size).cast("int")


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``output_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)
