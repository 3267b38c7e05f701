"""The daily segmentation run: score, export, log changes, compact and sync.

Store layout under ``store_root`` (a shared folder):

* ``snapshot/version=<day>/`` the latest row per member after the run for ``<day>``;
* ``log/created_on=<day>/``   the change log, one partition per run day;
* ``exports/as_of=<day>/``    the day's segments as CSV with a header;
* ``sync/as_of=<day>/``       the outcome of sending that day's batches.

A run for ``as_of`` reads only the newest complete snapshot *older* than ``as_of`` and its own
inputs, and replaces only its own day's outputs, so a run stopped at any step and started again
ends with the same tables as one clean run. A run older than the newest snapshot is refused.
Steps run in the order export, log, snapshot, sync; the snapshot is written after the log, so a
stop in between leaves the previous snapshot as the newest complete one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import iso, shift
from memberlens.operators import history, sync
from memberlens.plans import rfm
from memberlens.session import work_dir
from memberlens.sources import segment_files
from memberlens.sources.store import VersionedTable, partition_values
from memberlens.sources.tables import SEGMENT_ROWS, read_table

ALL_STEPS = ("export", "log", "snapshot", "sync")


@dataclass
class DailyRunReport:
    as_of: str
    previous_snapshot: str | None
    loaded_rows: int | None = None
    logged_rows: int | None = None
    batches_sent: int | None = None
    steps_done: list = field(default_factory=list)


class SegmentStore:
    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.root = store_root.rstrip("/")
        self.snapshots = VersionedTable(spark, self.root, "snapshot")
        self.log_path = f"{self.root}/log"
        self.exports = f"{self.root}/exports"
        self.outbox = f"{self.root}/outbox"

    def export_path(self, as_of: str) -> str:
        return f"{self.exports}/as_of={as_of}"

    def days(self, folder: str) -> list[str]:
        """The run days that ``folder`` (the change log or the exports) has a partition for."""
        return partition_values(self.spark, folder)

    def sync_path(self, as_of: str) -> str:
        return f"{self.root}/sync/as_of={as_of}"

    def snapshot(self, label: str | None) -> DataFrame:
        if label is None:
            return self.spark.createDataFrame([], SEGMENT_ROWS)
        return self.snapshots.read(label, SEGMENT_ROWS)

    def log_day(self, day: str) -> DataFrame:
        return (self.spark.read.schema("member_id string, category string, rfm_score string")
                .parquet(f"{self.log_path}/created_on={day}")
                .withColumn("created_on", F.lit(day)))

    def write_log_day(self, rows: DataFrame, day: str) -> None:
        """Replace the day's partition, also by an empty one."""
        rows.drop("created_on").write.mode("overwrite").parquet(f"{self.log_path}/created_on={day}")


def bootstrap_store(spark: SparkSession, rows: DataFrame, store_root: str, label: str) -> SegmentStore:
    """Start a store from an existing segment history: its compaction becomes version ``label``."""
    store = SegmentStore(spark, store_root)
    store.snapshots.write(history.latest_by_key(rows), label)
    return store


def changes_against(today: DataFrame, previous: DataFrame) -> DataFrame:
    """Today's rows to log: members without a previous row, or whose category changed (both
    non-NULL and different). Both sides hold one row per member, so the join is one-to-one."""
    prev = previous.filter(F.col("member_id").isNotNull()).select(
        "member_id", F.col("category").alias("_prev_category"), F.lit(True).alias("_known"))
    joined = today.filter(F.col("member_id").isNotNull()).join(prev, "member_id", "left")
    logged = (F.col("_known").isNull()
              | (F.col("category").isNotNull() & F.col("_prev_category").isNotNull()
                 & (F.col("category") != F.col("_prev_category"))))
    return joined.filter(logged).select("member_id", "category", "rfm_score", "created_on")


def run_daily(spark: SparkSession, root: str, store_root: str, as_of: str, today: str | None = None,
              transport=None, steps: tuple[str, ...] = ALL_STEPS,
              batch_size: int = sync.DEFAULT_BATCH_SIZE) -> DailyRunReport:
    as_of = iso(as_of)
    store = SegmentStore(spark, store_root)
    newest = store.snapshots.latest()
    if newest is not None and as_of < newest:
        raise ValueError(f"as-of date {as_of} is older than the newest snapshot {newest}")
    previous_label = store.snapshots.latest(before=as_of)
    report = DailyRunReport(as_of, previous_label)
    previous = store.snapshot(previous_label)

    export_path = store.export_path(as_of)
    if "export" in steps:
        segment_files.write_csv(rfm.rfm_segments(spark, root, as_of, today), export_path)
        report.steps_done.append("export")
    # Everything downstream reads the exported file: the day's rows are computed once.
    todays = segment_files.read_csv(spark, export_path)
    report.loaded_rows = todays.count()

    if "log" in steps:
        store.write_log_day(changes_against(todays, previous), as_of)
        report.logged_rows = store.log_day(as_of).count()
        report.steps_done.append("log")
    if "snapshot" in steps:
        merged = history.latest_by_key(previous.unionByName(todays))
        store.snapshots.write(merged, as_of, reading=previous_label)
        report.steps_done.append("snapshot")
    if "sync" in steps:
        messages = sync.payloads(sync.sync_delta(store.log_day(as_of), as_of))
        sender = transport or sync.Outbox(f"{store.outbox}/{as_of}")
        outcome = sync.deliver_to(sync.batches(messages, as_of, batch_size), sender, store.sync_path(as_of))
        report.batches_sent = outcome.count()
        report.steps_done.append("sync")
    return report


def daily_segment_run(spark: SparkSession, root: str, as_of: str = "2021-12-21",
                      store_root: str | None = None, transport=None) -> DataFrame:
    """Run the daily job for ``as_of`` on a store started from the segment history dated
    before it, and return the day's change-log rows."""
    store_root = store_root or work_dir(spark, "daily-store")
    past = read_table(spark, root, "segment_history").filter(F.col("created_on") < F.lit(iso(as_of)))
    store = bootstrap_store(spark, past, store_root, shift(as_of, -1))
    run_daily(spark, root, store_root, as_of, transport=transport)
    return store.log_day(iso(as_of))


def daily_run_rerun(spark: SparkSession, root: str, as_of: str = "2021-12-21", stop_after: str = "log",
                    store_root: str | None = None) -> DataFrame:
    """Restart drill: run the day up to ``stop_after`` (as if it stopped there), run it again
    in full, and return the day's log partition, which must equal one clean run's."""
    store_root = store_root or work_dir(spark, "daily-rerun")
    past = read_table(spark, root, "segment_history").filter(F.col("created_on") < F.lit(iso(as_of)))
    store = bootstrap_store(spark, past, store_root, shift(as_of, -1))
    first = ALL_STEPS[:ALL_STEPS.index(stop_after) + 1]
    run_daily(spark, root, store_root, as_of, steps=first)
    run_daily(spark, root, store_root, as_of)
    return store.log_day(iso(as_of))
