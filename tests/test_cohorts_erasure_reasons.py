"""Cohorts, erasure, churn reasons and buyer clusters (rows and ids are made up for the test)."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlens.operators import features as feat
from memberlens.plans import churn, clusters, cohorts, daily, erasure
from memberlens.sources.tables import SEGMENT_UPLOAD_LINES, read_table
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_match_their_sql(spark, folder):
    root = data_dir(folder)
    assert_same(cohorts.cohort_retention(spark, root), root, cohorts.COHORT_RETENTION_SQL)


def test_ids_in_raw_lines_are_whole_words(spark):
    lines = ["123ud,Loyalist", '"123ud",x', " 123ud ;", "x123ud", "123udx", "123UD", "é123ud", "a_123ud_b", ""]
    df = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], SEGMENT_UPLOAD_LINES)
    found = df.filter(erasure.names_member("segment_upload_lines", ("123ud", "a.c"))).select("line_no").collect()
    assert sorted(r.line_no for r in found) == [0, 1, 2, 6, 7]
    assert df.filter(erasure.names_member("segment_upload_lines", ())).count() == 0


def test_erased_tables_hold_everything_else(spark, tmp_path):
    root = data_dir("odd")
    found = {r.table_name: r for r in erasure.member_erasure(spark, root, target=f"{tmp_path}/new").collect()}
    assert set(found) == set(erasure.MEMBER_TABLES)
    for table, r in found.items():
        rows = read_table(spark, root, table)
        stays = rows.filter(~erasure.names_member(table, erasure.REQUESTED))
        assert stays.exceptAll(spark.read.parquet(f"{tmp_path}/new/{table}.parquet")).count() == 0
        assert r.erased + r.kept == rows.count()
    assert found["members"].erased > 0
    again = erasure.member_erasure(spark, f"{tmp_path}/new", target=f"{tmp_path}/newer").collect()
    assert [r.erased for r in again] == [0] * 5


def test_members_vanish_from_the_daily_store(spark):
    root, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = "2021-12-21"
    gone = daily.daily_segment_run(spark, root, day, store_root=f"{work}/old").first().member_id
    erasure.erase_from_store(spark, f"{work}/old", f"{work}/new", (gone,))
    old, new = daily.SegmentStore(spark, f"{work}/old"), daily.SegmentStore(spark, f"{work}/new")
    assert new.snapshots.versions() == old.snapshots.versions()
    for read in (lambda s: s.snapshot(day), lambda s: s.log_day(day), lambda s: spark.read.csv(s.export_path(day))):
        before, after = read(old), read(new)
        assert before.count() - after.count() == 1
        assert after.filter(F.col(after.columns[0]) == gone).count() == 0


def test_reasons_add_up_to_the_risk(spark):
    root = data_dir("sf0.001")
    rows = churn.churn_reasons(spark, root).collect()
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r.CustomerID, []).append(r)
    constants = []
    for reasons in by_customer.values():
        reasons.sort(key=lambda r: r.place)
        assert [r.place for r in reasons] == list(range(1, len(feat.CATEGORICAL + feat.NUMERIC) + 1))
        values = [r.contribution for r in reasons]
        assert values == sorted(values, reverse=True)
        p = reasons[0].probability
        constants.append(math.log(p / (1 - p)) - sum(values))
    assert np.ptp(constants) < 1e-4
    train = {r.CustomerID for r in churn.train_test_split(spark, root).collect() if r.split == "train"}
    tenure = [r.contribution for r in rows if r.column == "Tenure" and r.CustomerID in train]
    assert abs(np.mean(tenure)) < 1e-9


def test_clusters_are_compact_and_none_is_empty(spark):
    root = data_dir("sf0.01")
    found = clusters.buyer_clusters(spark, root)
    assert {r.cluster for r in found.select("cluster").distinct().collect()} == set(range(7))
    base = clusters.rfm.base_for(spark, root).filter("order_count > 0")
    rows = clusters.scaled_behaviour(base).select("member_id", "point").join(found, "member_id").collect()
    points, labels = np.array([r.point.toArray() for r in rows]), np.array([r.cluster for r in rows])
    centres = np.array([points[labels == k].mean(axis=0) for k in range(7)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distances[np.arange(len(rows)), labels] - distances.min(axis=1)).max() <= 0.01
