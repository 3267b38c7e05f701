"""Erasure of members from every stored table, raw export and the daily job's own files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.plans.daily import SegmentStore
from memberlens.session import work_dir
from memberlens.sources import segment_files
from memberlens.sources.tables import read_table

#: Internal test accounts and one member, the requests that are open now.
REQUESTED = ("123ud", "456ud", "5c1d0e7a9b3f2c4d6e8fa001")
#: Tables that name members, and the column that does.
MEMBER_TABLES = {"members": "_id", "member_orders": "member_id", "segment_history": "member_id",
                 "segment_log": "member_id", "segment_upload_lines": "line"}


def names_member(table: str, ids: tuple[str, ...]) -> Column:
    """Whether a row belongs to one of ``ids``. A raw line does if it holds the id as a word of its own."""
    column = F.col(MEMBER_TABLES[table])
    if not ids:
        return F.lit(False)
    if table != "segment_upload_lines":
        return F.coalesce(column.isin(*ids), F.lit(False))
    return mentions(column, ids)


def mentions(text: Column, ids: tuple[str, ...]) -> Column:
    words = "|".join(re.escape(i) for i in ids)
    return F.coalesce(text.rlike(f"(?<![A-Za-z0-9])(?:{words})(?![A-Za-z0-9])"), F.lit(False))


def member_erasure(spark: SparkSession, root: str, ids: tuple[str, ...] = REQUESTED,
                   target: str | None = None) -> DataFrame:
    """Write every table without the rows of ``ids`` to ``target``, by default a new folder in the
    shared work folder, and count what went and what stayed. The source tables stay as they are."""
    target, counts = target or work_dir(spark, "erased"), []
    for table in MEMBER_TABLES:
        rows = read_table(spark, root, table)
        path = f"{target}/{table}.parquet"
        rows.filter(~names_member(table, ids)).write.mode("overwrite").parquet(path)
        kept = spark.read.parquet(path).count()
        counts.append((table, rows.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, erased bigint, kept bigint")


def erase_from_store(spark: SparkSession, store_root: str, target: str, ids: tuple[str, ...] = REQUESTED) -> None:
    """Copy the daily job's snapshots, change log and exports to ``target`` without ``ids``.

    Messages that were sent already are not copied. Point the job to the copy and delete the old
    folder once nothing reads it any more."""
    old, new = SegmentStore(spark, store_root), SegmentStore(spark, target)
    stays = ~F.coalesce(F.col("member_id").isin(*ids), F.lit(False)) if ids else F.lit(True)
    for day in old.snapshots.versions():
        new.snapshots.write(old.snapshot(day).filter(stays), day)
    for day in old.days(old.log_path):
        new.write_log_day(old.log_day(day).filter(stays), day)
    for day in old.days(old.exports):
        segment_files.write_csv(segment_files.read_csv(spark, old.export_path(day)).filter(stays), new.export_path(day))
