"""Member metrics kept current by merging slices of orders instead of re-reading all history.

Store layout under ``root``:

* ``metrics/`` one row per member: revenue, distinct order count, last order date, over every
  slice so far, in hash buckets of members;
* ``seen/slice=<label>/bucket=<n>/`` the (member, order id) pairs first seen in that slice.

Merging a slice reads and rewrites only the buckets of the members it touches, and writes its own
outputs. Re-running a slice (a retried stream batch or a rerun day) therefore replaces its own work
and never counts twice. Order ids are counted once per member however many slices repeat them;
every row's amount is added.

Member rules that do not depend on the date (type, flag, excluded ids) are applied when rows
enter the store; the sign-up cut depends on the as-of date and is applied when metrics are
read, so a member who signs up later still finds their earlier orders counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import iso
from memberlens.operators.eligibility import DEFAULT_RULES, Rules, member_filter, order_filter
from memberlens.operators.metrics import order_day
from memberlens.sources.store import BucketedTable

STATE_SCHEMA = "member_id string, total_payable_amount decimal(28,2), order_count bigint, last_order date"
SEEN_SCHEMA = "member_id string, id bigint"
SEEN_PARTS = "slice string, bucket int"


class MetricsStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.metrics = BucketedTable(spark, self.root, "metrics", "member_id", STATE_SCHEMA)
        self.seen_path = f"{self.root}/seen"

    def seen(self) -> DataFrame:
        return self.spark.read.schema(f"{SEEN_SCHEMA}, {SEEN_PARTS}").parquet(self.seen_path)

    def seen_before(self, label: str, buckets: set[int]) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.seen_path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath) or not buckets:
            return self.spark.createDataFrame([], SEEN_SCHEMA)
        return (self.seen().filter((F.col("slice") < F.lit(label)) & F.col("bucket").isin(*buckets))
                .select("member_id", "id"))


def static_member_filter(rules: Rules = DEFAULT_RULES):
    """Member rules without the sign-up cut."""
    return member_filter("9999-12-31", rules)


def entering_rows(orders: DataFrame, members: DataFrame, as_of: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order rows that may enter the store: order rules and date-independent member rules."""
    keys = members.filter(static_member_filter(rules)).select(F.col("_id").alias("member_id"))
    return orders.filter(order_filter(as_of, rules)).join(keys, "member_id", "inner")


def merge_slice(store: MetricsStore, rows: DataFrame, label: str) -> str:
    """Merge the eligible order ``rows`` of one slice as metrics version ``label``."""
    bucket = store.metrics.bucket()
    rows = rows.select("member_id", "id", "payable_amount", order_day().alias("_day")).persist()
    touched = {r[0] for r in rows.select(bucket).distinct().collect()}
    pairs = rows.select("member_id", "id").distinct()
    new_pairs = pairs.join(store.seen_before(label, touched), ["member_id", "id"], "left_anti")
    slice_path = f"{store.seen_path}/slice={label}"
    new_pairs.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(slice_path)
    fresh = store.spark.read.schema(f"{SEEN_SCHEMA}, bucket int").parquet(slice_path)
    counts = fresh.groupBy("member_id").agg(F.count(F.lit(1)).alias("_new"))
    sums = rows.groupBy("member_id").agg(
        F.sum(F.coalesce(F.col("payable_amount"), F.lit(0))).alias("_amount"),
        F.max("_day").alias("_last"))

    def merged(state: DataFrame) -> DataFrame:
        return (state.join(sums, "member_id", "full").join(counts, "member_id", "full")
                .select("member_id",
                        (F.coalesce("total_payable_amount", F.lit(0)) + F.coalesce("_amount", F.lit(0)))
                        .cast("decimal(28,2)").alias("total_payable_amount"),
                        (F.coalesce("order_count", F.lit(0)) + F.coalesce("_new", F.lit(0)))
                        .cast("bigint").alias("order_count"),
                        F.greatest(F.col("last_order"), F.col("_last")).alias("last_order")))

    store.metrics.merge(touched, label, merged)
    rows.unpersist()
    return label


def metrics_as_of(store: MetricsStore, members: DataFrame, as_of: str, label: str | None = None) -> DataFrame:
    """``rfm_metrics`` rows from the store: members signed up by ``as_of`` with orders."""
    label = label or store.metrics.latest()
    signed_up = members.filter(F.col("date_created_ist") <= F.lit(iso(as_of)).cast("date")) \
        .select(F.col("_id").alias("member_id"))
    state = store.metrics.state(label).filter(F.col("order_count") > 0).join(signed_up, "member_id")
    return state.select("member_id", "total_payable_amount", "order_count",
                        F.datediff(F.lit(iso(as_of)).cast("date"), F.col("last_order")).alias("diff_in_date"))
