"""File hand-offs: segment CSV and JSON Lines exports, metrics CSV, and raw CSV upload loads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.operators import scoring
from memberlens.plans import rfm
from memberlens.plans.history import compact
from memberlens.session import work_dir
from memberlens.sources import segment_files, upload_lines
from memberlens.sources.tables import read_table

DEFAULT_AS_OF = "2021-12-20"
_log = logging.getLogger(__name__)

#: Purchaser metrics as handed over in CSV by the older script.
METRICS_CSV = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("total_payable_amount", T.DecimalType(28, 2)),
    T.StructField("order_count", T.LongType()),
    T.StructField("diff_in_date", T.IntegerType()),
])


def segment_csv_export(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       path: str | None = None) -> DataFrame:
    """Write the day's segments as CSV with a header; return the rows read back."""
    path = path or work_dir(spark, "segment-csv")
    segment_files.write_csv(rfm.rfm_segments(spark, root, as_of), path)
    back = segment_files.read_csv(spark, path)
    _log.info("segment CSV %s: %d rows read back", path, back.count())
    return back


def segment_json_export(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        path: str | None = None) -> DataFrame:
    path = path or work_dir(spark, "segment-json")
    segment_files.write_json_lines(rfm.rfm_segments(spark, root, as_of), path)
    return segment_files.read_json_lines(spark, path)


def metrics_csv_roundtrip(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                          path: str | None = None) -> DataFrame:
    """Hand the purchasers' metrics over as CSV and read them back with the declared types."""
    path = path or work_dir(spark, "metrics-csv")
    base = rfm.base_for(spark, root, as_of)
    segment_files.write_csv(scoring.purchasers(base), path, METRICS_CSV)
    return segment_files.read_csv(spark, path, METRICS_CSV)


def scores_from_metrics_csv(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Score members from a metrics CSV hand-off, as the older script did."""
    m = segment_files.read_csv(spark, path, METRICS_CSV)
    base = m.withColumn("created_on", F.lit(as_of))
    return scoring.rfm_scores(base, scoring.rfm_quantiles(base))


LOADED_SCHEMA = ("line_no long, member_id string, category string, rfm_score string, created_on string, "
                 "file_name string")
REJECTED_SCHEMA = "line_no long, line string, reason string, file_name string"


@dataclass
class LoadReport:
    loaded: int
    rejected: int
    table_rows: int


def load_segment_lines(spark: SparkSession, lines: DataFrame, history_path: str,
                       quarantine_path: str) -> LoadReport:
    """Append the valid rows to the history table and the refused lines to the quarantine.

    Both outputs are partitioned by source file and replace only the partitions of the files
    in this load, so loading the same files again changes nothing.
    """
    # A row without a line number marks each loaded file in both tables, so that a corrected
    # file also replaces rows of a kind that it no longer has.
    marks = lines.select("file_name").distinct()
    counts = []
    for rows, path, schema in ((upload_lines.valid_rows(lines), history_path, LOADED_SCHEMA),
                               (upload_lines.rejects(lines), quarantine_path, REJECTED_SCHEMA)):
        (rows.unionByName(marks, allowMissingColumns=True).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path))
        table = _loaded(spark, path, schema)
        counts += [table.join(marks, "file_name", "left_semi").count(), table]
    return LoadReport(loaded=counts[0], rejected=counts[2], table_rows=counts[1].count())


def _loaded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where("line_no IS NOT NULL")


def segment_csv_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the raw upload lines: valid rows go to a history table, bad lines to quarantine."""
    target = target or work_dir(spark, "segment-load")
    lines = read_table(spark, root, "segment_upload_lines")
    report = load_segment_lines(spark, lines, target + "/history", target + "/quarantine")
    _log.info("segment load into %s: %d loaded, %d quarantined, %d rows in the table",
              target, report.loaded, report.rejected, report.table_rows)
    return (_loaded(spark, target + "/history", LOADED_SCHEMA)
            .select("file_name", "line_no", "member_id", "category", "rfm_score", "created_on"))


def upload_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return upload_lines.rejects(read_table(spark, root, "segment_upload_lines"))


def snapshot_upsert(spark: SparkSession, root: str, store_root: str | None = None,
                    label: str = DEFAULT_AS_OF) -> DataFrame:
    """Merge the day's loaded rows into the snapshot: latest row per member over both."""
    loaded = upload_lines.valid_rows(read_table(spark, root, "segment_upload_lines")).drop("file_name", "line_no")
    rows = read_table(spark, root, "segment_history").unionByName(loaded)
    return compact(spark, rows, store_root or work_dir(spark, "segment-store"), label)
