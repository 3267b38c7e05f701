"""Maintaining member metrics by daily order slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import date_range, iso
from memberlens.operators import incremental
from memberlens.session import work_dir
from memberlens.sources.tables import read_table


def rfm_metrics_upsert(spark: SparkSession, root: str, start: str = "2021-12-13",
                       end: str = "2021-12-20", store_root: str | None = None) -> DataFrame:
    """Start the store from all orders up to ``start``, merge each later day's orders, and
    return the metrics as of ``end``."""
    store = incremental.MetricsStore(spark, store_root or work_dir(spark, "metrics-store"))
    members = read_table(spark, root, "members")
    orders = read_table(spark, root, "member_orders")
    incremental.merge_slice(store, incremental.entering_rows(orders, members, start), iso(start))
    for day in date_range(start, end)[1:]:
        day_rows = orders.filter(F.col("order_date_ist") == F.lit(day))
        incremental.merge_slice(store, incremental.entering_rows(day_rows, members, day), day)
    return incremental.metrics_as_of(store, members, end)
