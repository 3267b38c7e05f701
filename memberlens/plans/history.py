"""Jobs over the daily segment history and the append-only change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.operators import history
from memberlens.session import work_dir
from memberlens.sources.store import VersionedTable
from memberlens.sources.tables import SEGMENT_ROWS, read_table

DEFAULT_AS_OF = "2021-12-20"


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_history")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_log")


def segment_changes(spark: SparkSession, root: str) -> DataFrame:
    """New members and members whose latest category differs from the previous one."""
    return history.detect_changes(_history(spark, root))


def changed_members(spark: SparkSession, root: str) -> DataFrame:
    return history.changed_members(_history(spark, root))


def new_members(spark: SparkSession, root: str) -> DataFrame:
    return history.new_members(_history(spark, root))


def segment_log_audit(spark: SparkSession, root: str) -> DataFrame:
    """Members whose last logged segment is not their current one."""
    return history.log_differences(_history(spark, root), _log(spark, root))


def compact(spark: SparkSession, rows: DataFrame, store_root: str, label: str,
            reading: str | None = None) -> DataFrame:
    """Write the latest row per member as snapshot version ``label`` and read it back."""
    table = VersionedTable(spark, store_root, "snapshot")
    table.write(history.latest_by_key(rows), label, reading=reading)
    return table.read(label, SEGMENT_ROWS)


def latest_snapshot(spark: SparkSession, root: str, store_root: str | None = None,
                    label: str = DEFAULT_AS_OF) -> DataFrame:
    """Compaction: the history's latest row per member, written as a new snapshot version."""
    store_root = store_root or work_dir(spark, "segment-store")
    return compact(spark, _history(spark, root), store_root, label)


def segment_transitions(spark: SparkSession, root: str, d1: str = "2021-12-13",
                        d2: str = DEFAULT_AS_OF) -> DataFrame:
    return history.transitions(_history(spark, root), d1, d2)


def segment_as_of(spark: SparkSession, root: str, at: str = "2021-12-01") -> DataFrame:
    return history.state_at(_log(spark, root), at)


def segment_tenure(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return history.tenure(_log(spark, root), as_of)


def daily_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.daily_change_counts(_log(spark, root))


def history_replay(spark: SparkSession, root: str) -> DataFrame:
    return history.replay(_history(spark, root))


def segment_migration_rates(spark: SparkSession, root: str, d1: str = "2021-12-13",
                            d2: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each segment's members (at ``d1``) found in every segment at ``d2``; members
    without a state at ``d1`` form the NULL source segment."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    moves = history.transitions(_history(spark, root), d1, d2)
    per_source = Window.partitionBy("from_category")
    return moves.withColumn("rate", F.col("members") / F.sum("members").over(per_source))
