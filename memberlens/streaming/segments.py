"""Segment change detection over the segment history read as a stream.

The state is the best two rows of every member, in hash buckets of members: each micro-batch is
ranked together with the buckets it touches, and only those are written anew. Rows that arrive late
with an older date simply rank lower. The current result is change detection over the state, which
equals change detection over every row seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators import history
from memberlens.sources.store import BucketedTable
from memberlens.sources.tables import SEGMENT_ROWS, stream_reader

TOP_TWO = "member_id string, category string, rfm_score string, created_on string"


def slice_label(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class TopTwoState:
    def __init__(self, spark: SparkSession, root: str):
        self.table = BucketedTable(spark, root, "top2", "member_id", TOP_TWO)

    def merge(self, batch: DataFrame, label: str) -> None:
        rows = batch.select(*history.ROW_COLUMNS)
        touched = {r[0] for r in rows.select(self.table.bucket()).distinct().collect()}
        self.table.merge(touched, label, lambda state: history.top_two(state.unionByName(rows)).drop("rank"))

    def current(self) -> DataFrame:
        return self.table.state(self.table.latest())


def start_segment_changes(spark: SparkSession, history_path: str, state_root: str, checkpoint: str,
                          max_files_per_trigger: int = 100):
    state = TopTwoState(spark, state_root)
    feed = (stream_reader(spark, history_path, SEGMENT_ROWS, max_files_per_trigger)
            .filter(F.col("member_id").isNotNull()))
    return (feed.writeStream.foreachBatch(lambda batch, batch_id: state.merge(batch, slice_label(batch_id)))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def segment_changes_from(spark: SparkSession, history_path: str, state_root: str, checkpoint: str) -> DataFrame:
    start_segment_changes(spark, history_path, state_root, checkpoint).awaitTermination()
    return history.detect_changes(TopTwoState(spark, state_root).current())
