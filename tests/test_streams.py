"""Streaming and incremental jobs equal their batch versions, across restarts (landing files are
copies of the test tables split for the test)."""

import tempfile

from pyspark.sql import functions as F

from memberlens.operators import history, incremental, metrics
from memberlens.sources.tables import read_table
from memberlens.streaming import orders, segments
from tests.conftest import data_dir


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_stream_restarts_without_double_counting(spark):
    root = data_dir("odd")
    members = read_table(spark, root, "members")
    feed = read_table(spark, root, "member_orders")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = F.col("order_date_ist")
    feed.filter(day < "2021-06-01").write.mode("append").parquet(landing)
    orders.start_order_metrics(spark, landing, members, work + "/store", work + "/ck", "2021-12-20").awaitTermination()
    # More files land, including late rows with old order dates and repeated rows.
    feed.filter((day >= "2021-06-01") | day.isNull()).write.mode("append").parquet(landing)
    feed.filter(day < "2021-03-01").limit(50).write.mode("append").parquet(landing)
    got = orders.order_stream_metrics_from(spark, landing, members, work + "/store", work + "/ck", "2021-12-20")
    everything = spark.read.parquet(landing)
    assert _sorted(got) == _sorted(metrics.rfm_metrics(everything, members, "2021-12-20"))


def test_segment_change_stream_equals_batch_detection(spark):
    root = data_dir("odd")
    h = read_table(spark, root, "segment_history")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    h.filter(F.col("created_on") >= "2021-12-15").write.mode("append").parquet(landing)
    segments.start_segment_changes(spark, landing, work + "/state", work + "/ck").awaitTermination()
    h.filter(F.col("created_on") < "2021-12-15").write.mode("append").parquet(landing)  # late, older rows
    got = segments.segment_changes_from(spark, landing, work + "/state", work + "/ck")
    assert _sorted(got) == _sorted(history.detect_changes(h))


def test_upsert_slices_equal_full_recompute(spark):
    from memberlens.plans import incremental as plan
    root = data_dir("odd")
    members = read_table(spark, root, "members")
    full = metrics.rfm_metrics(read_table(spark, root, "member_orders"), members, "2021-12-20")
    store_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert _sorted(plan.rfm_metrics_upsert(spark, root, store_root=store_root)) == _sorted(full)
    # Re-merging a day replaces that day's work.
    store = incremental.MetricsStore(spark, store_root)
    day = read_table(spark, root, "member_orders").filter(F.col("order_date_ist") == "2021-12-20")
    incremental.merge_slice(store, incremental.entering_rows(day, members, "2021-12-20"), "2021-12-20")
    assert _sorted(incremental.metrics_as_of(store, members, "2021-12-20")) == _sorted(full)


def test_a_slice_rewrites_only_the_buckets_of_its_members(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = incremental.MetricsStore(spark, root)
    rows = lambda ids: spark.createDataFrame([(f"m{k}", k, 5, "2021-12-01") for k in ids], "member_id string, id long, "
                                             "payable_amount int, order_date_ist string")
    incremental.merge_slice(store, rows(range(200)), "a")
    incremental.merge_slice(store, rows([7]), "b")
    stored = store.metrics.stored("b")
    assert len(stored) == 32 and sum(v == "b" for v in stored.values()) == 1
    state = {r.member_id: (int(r.total_payable_amount), r.order_count) for r in store.metrics.state("b").collect()}
    assert len(state) == 200 and state["m7"] == (10, 1) and state["m8"] == (5, 1)
    incremental.merge_slice(store, rows([]), "c")
    assert store.metrics.state("c").count() == 200
