"""Per-member metrics kept current from the order feed, read as a stream.

Distinct counts are not a streaming aggregate in Spark, and late orders must never be
dropped, so each micro-batch is merged into a :class:`MetricsStore` from ``foreachBatch``:
the batch id names the slice, and a batch replayed after a restart rewrites its own slice
instead of counting again. The member table is a static side of the batch join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.operators import incremental
from memberlens.sources.tables import MEMBER_ORDERS, stream_reader


def slice_label(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def start_order_metrics(spark: SparkSession, orders_path: str, members: DataFrame, store_root: str,
                        checkpoint: str, as_of: str, max_files_per_trigger: int = 100):
    """Start the stream with an available-now trigger; returns the running query."""
    store = incremental.MetricsStore(spark, store_root)
    feed = stream_reader(spark, orders_path, MEMBER_ORDERS, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.merge_slice(store, incremental.entering_rows(batch, members, as_of), slice_label(batch_id))

    return (feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def order_stream_metrics_from(spark: SparkSession, orders_path: str, members: DataFrame,
                              store_root: str, checkpoint: str, as_of: str) -> DataFrame:
    query = start_order_metrics(spark, orders_path, members, store_root, checkpoint, as_of)
    query.awaitTermination()
    return incremental.metrics_as_of(incremental.MetricsStore(spark, store_root), members, as_of)
