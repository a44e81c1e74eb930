"""Numbering rows in a global order without funnelling them through one task.

A window with an ORDER BY but no PARTITION BY runs in a single task. Here the
rows are range-partitioned on the sort key instead (contiguous slices of the
order, balanced by sampling), written once to the checkpoint folder so the
sampled bounds cannot change between the two passes, counted per slice, and
numbered within each slice; a table with one row per slice (bounded by the
partition count) gives every slice its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialize


def sliced_by_order(df: DataFrame, order_by: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` written in contiguous slices of an order, numbered by ``_slice``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(max(n, 1), *order_by).withColumn("_slice", F.spark_partition_id()))


def global_position(
    df: DataFrame,
    order_by: list[Column],
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position_col`` = 1..n following ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be reproducible.
    """
    sliced = sliced_by_order(df, order_by, partitions)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_slice_rows"))
    offsets = sizes.select(
        "_slice",
        F.coalesce(
            F.sum("_slice_rows").over(
                Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_slice_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(*order_by))
    return (
        sliced.withColumn("_slice_rank", within)
        .join(F.broadcast(offsets), "_slice")
        .withColumn(position_col, F.col("_slice_offset") + F.col("_slice_rank"))
        .drop("_slice", "_slice_rank", "_slice_offset")
    )
