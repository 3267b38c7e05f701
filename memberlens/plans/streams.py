"""Streaming jobs over the shipped tables: each table is read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.session import work_dir
from memberlens.sources.tables import read_table, table_path
from memberlens.streaming import orders, segments


def order_stream_metrics(spark: SparkSession, root: str, as_of: str = "2021-12-20") -> DataFrame:
    """Metrics kept current from the order feed; the final result equals ``rfm_metrics``."""
    base = work_dir(spark, "order-stream")
    return orders.order_stream_metrics_from(spark, table_path(root, "member_orders"),
                                            read_table(spark, root, "members"),
                                            base + "/store", base + "/checkpoint", as_of)


def segment_change_stream(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "segment-stream")
    return segments.segment_changes_from(spark, table_path(root, "segment_history"),
                                         base + "/state", base + "/checkpoint")
