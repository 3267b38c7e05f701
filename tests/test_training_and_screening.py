"""Training on any table, folds, feature importance, screening and lapse risk (rows are made up)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlens.operators import features as feat
from memberlens.operators import models, screening, training
from memberlens.plans import churn, lapse
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def pets(spark):
    """A table whose names and types differ from the churn table's: size and kind decide."""
    rng = random.Random(5)
    rows = []
    for k in range(400):
        kind, size = rng.choice("cat dog fish".split()), rng.random()
        rows.append((f"p{k}", kind, size if k % 9 else None, k % 4, int(kind == "dog" and size > 0.3)))
    return spark.createDataFrame(rows, "tag string, kind string, size double, legs int, barks int")


def test_roles_follow_the_column_types(pets):
    assert training.column_roles(pets, ("barks", "tag")) == (["kind"], ["size", "legs"])


def test_any_table_can_be_trained_on(pets):
    fitted, preprocessing, metrics = training.train_and_evaluate(pets, "barks", "tag", models.decision_tree(),
                                                                 test_percent=50)
    found = {r.split: r for r in metrics.collect()}
    assert found["train"].rows + found["test"].rows == 400 and found["test"].rows > 120
    assert found["test"].accuracy > 0.9
    cells = found["test"]
    assert (cells.tn + cells.tp) / cells.rows == pytest.approx(cells.accuracy)
    again = fitted.transform(preprocessing.transform(pets))
    assert again.filter("prediction <> barks").count() == sum(r.fp + r.fn for r in found.values())


def test_feature_vector_holds_levels_first_and_numbers_after(spark):
    rows = [(1, "b", 1.0, 5), (2, "a", 3.0, 5), (3, "b", None, 5)]
    df = spark.createDataFrame(rows, "id int, kind string, x double, y int").withColumn("split", F.lit("train"))
    p = training.prepare(df.withColumn("label", F.col("id") % 2), "label", "id")
    got = {r.id: (r.label, r.features) for r in feat.features_array(p.features).collect()}
    assert {k: label for k, (label, _) in got.items()} == {1: 1, 2: 0, 3: 1}
    assert got[1][1] == pytest.approx([0, 1, -1.224745, 0], abs=1e-6)
    assert got[2][1] == pytest.approx([1, 0, 1.224745, 0], abs=1e-6)
    assert got[3][1] == pytest.approx([0, 1, 0, 0], abs=1e-6)


def test_importance_names_every_position(spark):
    found = churn.churn_feature_importance(spark, data_dir("sf0.001")).orderBy("feature_index").collect()
    vector = churn.churn_features(spark, data_dir("sf0.001")).first().features
    assert [r.feature_index for r in found] == list(range(len(vector)))
    assert sum(r.importance for r in found) == pytest.approx(1, abs=1e-6)
    assert [r.column for r in found if r.level is None] == feat.NUMERIC
    assert [r.level for r in found if r.column == "Gender"] == ["Female", "Male"]


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3))
    table = np.column_stack([x, x[:, 0] + 0.1 * x[:, 1], np.full(300, 7.0)])
    columns = list("abcde")
    found = screening.correlations(spark.createDataFrame([tuple(map(float, row)) for row in table], columns), columns)
    expected = np.corrcoef(table[:, :4].T)
    assert set(found) == {frozenset((a, b)) for a in "abcd" for b in "abcd" if a != b}
    for i, a in enumerate("abcd"):
        for j, b in enumerate("abcd"):
            assert i == j or found[frozenset((a, b))] == pytest.approx(expected[i, j])


def test_a_redundant_feature_makes_no_other_redundant():
    found = {frozenset("ab"): -0.95, frozenset("bc"): 0.95, frozenset("ac"): 0.5}
    assert screening.redundant_columns(list("abc"), found) == {"b"}


def test_screening_drops_rows_with_outliers_and_repeated_features(spark):
    rows = [(k, float(k % 5), float(k % 5), float(k % 3)) for k in range(60)] + [(99, 500.0, 500.0, 1.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    report, kept = screening.screen(df, feat.MeanImputeScaler(["a", "b", "c"]).fit(df))
    assert [(r.column, r.outliers, r.correlated_with, r.redundant) for r in report.collect()][:2] == [
        ("a", 1, "b", False), ("b", 1, "a", True)]
    assert kept.columns == ["id", "a", "c"] and kept.count() == 60


def test_screened_table_is_written(spark, tmp_path):
    report = churn.churn_feature_screening(spark, data_dir("sf0.001"), f"{tmp_path}/kept").collect()
    assert [r.column for r in report] == feat.NUMERIC
    kept = spark.read.parquet(f"{tmp_path}/kept")
    assert 0 < kept.count() and not {r.column for r in report if r.redundant} & set(kept.columns)


MEMBERS = "_id string, type string, is_member_bg int, date_created_ist date"
ORDERS = ("id long, member_id string, consumer_id string, payable_amount decimal(18,2), order_type int, "
          "status_id int, order_date_ist string, loaded_at timestamp")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Members and orders on both sides of the date that labels and segments are taken from."""
    root = str(tmp_path_factory.mktemp("shop"))
    members = [("m1", "consumer", 0, "2020-01-01"), ("m2", "consumer", 0, "2020-01-01"),
               ("m3", "consumer", 0, "2021-09-01"), ("m4", "consumer", 0, "2021-10-01"), ("m5", "consumer", 0, None)]
    orders = [(1, "m1", "2021-09-20", 10), (2, "m1", "2021-09-21", 5), (2, "m1", "2021-09-21", 5),
              (3, "m2", "2021-01-01", 7), (4, "m3", "2021-12-01", None), (5, "m4", "2021-12-02", 9)]
    (spark.createDataFrame(members, "a string, b string, c int, d string").selectExpr(
        "a as _id", "b as type", "c as is_member_bg", "to_date(d) as date_created_ist")
        .write.parquet(f"{root}/members.parquet"))
    (spark.createDataFrame(orders, "id long, member_id string, order_date_ist string, amount int").selectExpr(
        "id", "member_id", "member_id as consumer_id", "cast(amount as decimal(18,2)) as payable_amount",
        "0 as order_type", "15 as status_id", "order_date_ist", "timestamp'2021-12-20' as loaded_at")
        .write.parquet(f"{root}/member_orders.parquet"))
    return root


def test_buyers_without_later_orders_have_lapsed(spark, shop):
    found = {r.member_id: (r.order_count, r.diff_in_date, r.lapsed) for r in lapse.labelled_buyers(spark, shop).collect()}
    assert found == {"m1": (1, 0, 0), "m2": (1, 262, 1)}


def test_backtest_counts_only_later_orders(spark, shop):
    found = lapse.segment_backtest(spark, shop).collect()
    scored = [r for r in found if r.scored]
    assert sum(r.members for r in scored) == 2 and sum(r.buyers for r in scored) == 1
    assert sum(r.revenue for r in scored) == 10
    assert {(r.category, r.members, r.buyers, r.buyer_share, int(r.revenue)) for r in found if not r.scored} == {
        ("RNP_60", 1, 1, 1.0, 0), ("RNP_120+", 1, 0, 0.0, 0)}


def test_lapse_jobs_beat_the_majority(spark):
    root = data_dir("sf0.01")
    found = {r.split: r for r in lapse.lapse_training_run(spark, root).collect()}
    common = int(2 * found["train"].lapsed > found["train"].rows)
    test = found["test"]
    assert test.accuracy > (test.lapsed if common else test.rows - test.lapsed) / test.rows
    scored = lapse.lapse_scoring(spark, root)
    assert scored.filter("rfm_score = '000' or probability < 0 or probability > 1").count() == 0


def test_folds_are_judged_by_models_that_never_saw_them(spark):
    found = churn.churn_cross_validation(spark, data_dir("sf0.001")).collect()
    assert len(found) == 15
    sizes = {(r.fold, r.rows) for r in found}
    assert len(sizes) == 5 and sum(rows for _, rows in sizes) == churn.customers(spark, data_dir("sf0.001")).count()
