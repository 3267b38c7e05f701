"""Global positions in a sorted order without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one task. Here the
rows are range-partitioned on the sort key instead, so each task holds one contiguous slice of
the order; per-slice totals (one row per partition and group) give each slice its offset.
This is the DataFrame form of ``RDD.zipWithIndex`` and costs one range shuffle plus a
checkpoint that pins the slices, so the offsets and the rows they apply to agree even when a
task is re-run on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import checkpoint_root


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def weighted_positions(df: DataFrame, order_by: list, group_by: tuple[str, ...] = (),
                       weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``pos_start`` (0-based first position) and ``pos_end`` (exclusive) to every row.

    Positions count within each ``group_by`` group, in ``order_by`` order; a row covers
    ``weight`` positions (1 when ``weight`` is None). Rows that tie on the order keys get
    adjacent, arbitrary positions, so callers order by a key that is unique when they need a
    total order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    weight_col = F.col(weight) if weight else F.lit(1).cast("bigint")
    group_cols = list(group_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c) for c in group_cols] + _as_cols(order_by)
    slices = (df.withColumn("_w", weight_col.cast("bigint"))
              .repartitionByRange(n, *sort_cols)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    running = Window.partitionBy("_slice", *group_cols).orderBy(*sort_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = slices.withColumn("_cum", F.sum("_w").over(running))
    earlier = Window.partitionBy(*group_cols).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # One row per (slice, group): bounded by the partition count plus the number of groups.
    offsets = (slices.groupBy("_slice", *group_cols).agg(F.sum("_w").alias("_slice_total"))
               .withColumn("_offset", F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)))
               .drop("_slice_total"))
    return (within.join(F.broadcast(offsets), ["_slice", *group_cols])
            .withColumn("pos_end", F.col("_offset") + F.col("_cum"))
            .withColumn("pos_start", F.col("pos_end") - F.col("_w"))
            .drop("_w", "_slice", "_cum", "_offset"))


def with_position(df: DataFrame, order_by: list, name: str = "position") -> DataFrame:
    """1-based global position of each row in ``order_by`` order (a total order is assumed)."""
    ranked = weighted_positions(df, order_by)
    return ranked.withColumn(name, F.col("pos_end")).drop("pos_start", "pos_end")
