"""Churn cleaning, features, evaluation and models (customer rows are made up for the test)."""

import io
import threading
import zipfile
from xml.sax.saxutils import escape

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from memberlens.operators import boosting, churn_profile as profile
from memberlens.operators import features as feat
from memberlens.operators import models
from tests.conftest import data_dir


def test_whole_value_replacement(spark):
    df = spark.createDataFrame([("Mobile Phone",), ("Phone",), ("Credit Card",), ("mobile phone",), ("Mobile Phones",)], "v string")
    assert [r["v"] for r in profile.normalize_categories(df).collect()] == \
        ["Mobile", "Phone", "CC", "mobile phone", "Mobile Phones"]


def test_impute_then_scale_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "id int, x double")
    model = feat.MeanImputeScaler(["x"], ["x_std"]).fit(df)
    got = [r["x_std"] for r in model.transform(df).orderBy("id").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = feat.MeanImputeScaler(["x"], ["x_std"]).fit(spark.createDataFrame([(1, 2.0), (2, 2.0)], "id int, x double"))
    assert const.stats["x"] == (2.0, 0.0)


def test_metrics_and_confusion_cells(spark):
    df = spark.createDataFrame([("test", 0, 0), ("test", 0, 1), ("test", 1, 1), ("test", 1, 1)],
                               "split string, label int, prediction int")
    assert models.accuracy_by_split(df).collect()[0]["accuracy"] == 0.75
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in models.confusion_cells(df).collect() if r["split"] == "test"}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_split_is_a_stable_fifth(spark):
    from memberlens.plans import churn
    root = data_dir("sf0.01")
    a = {r["CustomerID"]: r["split"] for r in churn.train_test_split(spark, root).collect()}
    b = {r["CustomerID"]: r["split"] for r in churn.customers(spark, root).repartition(3)
         .select("CustomerID", feat.split_column().alias("split")).collect()}
    assert a == b
    assert 0.15 < sum(v == "test" for v in a.values()) / len(a) < 0.25


def test_unseen_level_fails(spark):
    from memberlens.plans import churn
    df = churn.customers(spark, data_dir("sf0.001"))
    test_row = df.filter(feat.split_column() == "test").limit(1).withColumn("Gender", F.lit("Unseen"))
    with pytest.raises(Exception):
        churn.prepare(df.filter(feat.split_column() == "train").unionByName(test_row)).features.collect()


def test_test_rows_never_affect_fitted_statistics(spark):
    from memberlens.plans import churn
    df = churn.customers(spark, data_dir("sf0.01"))
    changed = df.withColumn("Tenure", F.when(feat.split_column() == "test", F.lit(999.0)).otherwise(F.col("Tenure")))
    assert feat.scaler_of(churn.prepare(df).model).stats == feat.scaler_of(churn.prepare(changed).model).stats


@pytest.mark.parametrize("name", ["logistic", "tree", "boosted_small"])
def test_models_beat_the_majority_class(spark, name):
    from memberlens.plans import churn
    p = churn.prepared(spark, data_dir("sf0.01"))
    base = {r["split"]: r["accuracy"] for r in models.majority(p.features).collect()}
    est = {"logistic": models.logistic(p.n_train), "tree": models.decision_tree(),
           "boosted_small": models.boosted_trees(n_trees=10)}[name]
    acc = {r["split"]: r["accuracy"] for r in churn._accuracy(p, est).collect()}
    assert acc["test"] > base["test"]


def test_boosting_penalties_shrink_leaf_values():
    x, y = np.arange(40.0)[:, None], (np.arange(40) >= 20).astype(float)
    bins = boosting.Bins([np.arange(40.0)])
    rows = boosting.TrainingRows(bins.codes(x), y, np.zeros(40))
    step = [boosting.grow_tree(rows, bins, models.boosted_trees(alpha=a, lam=lam))[:, boosting.VALUE].max()
            for a, lam in ((0.0, 1.0), (0.0, 9.0), (5.0, 1.0))]
    assert step[0] > step[1] > 0 and step[0] > step[2] > 0


def test_spread_rows_grow_the_trees_of_a_single_task(spark, monkeypatch):
    rows = [(Vectors.dense(k % 7, k % 11, (k * k) % 13), int(k % 7 + k % 11 > 8)) for k in range(600)]
    train = spark.createDataFrame(rows, ["features", "label"])
    settings = models.boosted_trees(max_depth=3, n_trees=4)
    together = settings.fit(train)
    monkeypatch.setattr(boosting, "PARTITION_ROWS", 150)
    monkeypatch.setattr(boosting, "TREES_STORED", 2)
    monkeypatch.setattr(boosting, "NODES_AT_ONCE", 3)
    spread = settings.fit(train)
    assert spread.start == together.start and len(spread.trees) == 4
    for a, b in zip(spread.trees, together.trees, strict=True):
        assert np.allclose(a, b)
    assert together.importances(3).sum() == pytest.approx(1) and together.importances(3)[2] < 0.1


def test_a_level_of_spread_rows_takes_one_job_however_many_its_nodes(spark, monkeypatch):
    rows = [(Vectors.dense(k % 7, k % 11, (k * k) % 13), int((k % 7) * (k % 11) % 3 == 1)) for k in range(600)]
    train = spark.createDataFrame(rows, ["features", "label"]).persist()
    monkeypatch.setattr(boosting, "PARTITION_ROWS", 150)
    monkeypatch.setattr(boosting, "NODES_AT_ONCE", 1)
    jobs = {}
    for depth in (1, 4):
        spark.sparkContext.setJobGroup(f"depth {depth}", "boosting")
        trees = models.boosted_trees(max_depth=depth, n_trees=1).fit(train).trees
        jobs[depth] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(trees[0]) > 9 and 0 < jobs[4] - jobs[1] <= 3


def test_features_summed_together_have_the_sums_of_each():
    rng = np.random.default_rng(4)
    levels = np.eye(4)[rng.integers(0, 4, 200)]
    x = np.column_stack([levels, rng.integers(0, 5, 200), levels[:, 0], rng.integers(0, 2, 200)])
    bins = boosting.Bins([np.unique(column)[:-1] for column in x.T])
    rows = boosting.TrainingRows(bins.codes(x), rng.integers(0, 2, 200), rng.normal(size=200)).grouped(bins)
    assert len(rows.groups) < x.shape[1]
    at, slopes = rng.integers(0, 3, 200), rows.derivatives()
    expected = np.zeros((2, 3, bins.start[-1]))
    for row, codes in enumerate(bins.codes(x)):
        expected[:, at[row], codes] += slopes[:, row, None]
    assert np.array_equal(rows.sums(slopes, np.arange(200), at, 3, bins.start[-1]), expected)


def test_levels_of_a_category_share_sums_with_other_features(spark):
    rng = np.random.default_rng(6)
    x = np.column_stack([np.eye(4)[rng.integers(0, 4, 3000)], rng.integers(0, 5, 3000), rng.integers(0, 9, 3000)])
    edges = boosting.bin_edges(spark.createDataFrame([(row,) for row in x.tolist()], "values array<double>"), 16)
    assert [list(ends) for ends in edges[:5]] == [[0]] * 4 + [[0, 1, 2, 3]]
    bins = boosting.Bins(edges)
    rows = boosting.TrainingRows(bins.codes(x), rng.integers(0, 2, 3000), rng.normal(size=3000)).grouped(bins)
    # One pass over the rows instead of six.
    assert len(rows.groups) == 3 and len(rows.crossed[0][1]) == 1
    slopes = rows.derivatives()
    for nodes in (2, 9, 2000):
        at = rng.integers(0, nodes, 3000)
        expected = np.zeros((2, nodes, bins.start[-1]))
        for column in bins.codes(x).T:
            np.add.at(expected, (slice(None), at, column), slopes)
        assert np.array_equal(rows.sums(slopes, np.arange(3000), at, nodes, bins.start[-1]), expected)


def test_features_of_many_bins_share_a_pass_over_many_rows():
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.integers(0, 60, 5000), rng.integers(0, 50, 5000)])
    bins = boosting.Bins([np.arange(59), np.arange(49)])
    rows = boosting.TrainingRows(bins.codes(x), rng.integers(0, 2, 5000), rng.normal(size=5000)).grouped(bins)
    assert len(rows.crossed[0][1]) == 1
    slopes, at = rows.derivatives(), np.zeros(5000, np.int64)
    expected = np.zeros((2, 1, 110))
    for column in bins.codes(x).T:
        np.add.at(expected, (slice(None), at, column), slopes)
    assert np.array_equal(rows.sums(slopes, np.arange(5000), at, 1, 110), expected)


def test_models_of_a_sweep_share_the_bins_of_their_rows(spark, monkeypatch):
    rows = [("test" if k % 5 == 0 else "train", int(k % 7 > 3), Vectors.dense(k % 7, k % 11)) for k in range(200)]
    features = spark.createDataFrame(rows, ["split", "label", "features"])
    calls, edges = [], boosting.bin_edges
    monkeypatch.setattr(boosting, "bin_edges", lambda *given: calls.append(1) or edges(*given))
    found = models.sweep(features, "max_depth", (1, 2, 3), {"n_trees": 8})
    assert len(calls) == 1
    assert [(param, depth) for param, depth, _ in found] == [("max_depth", d) for d in (1.0, 2.0, 3.0)]
    assert found[-1][2] == 1.0


def test_classifiers_of_a_fold_are_fitted_side_by_side(spark, monkeypatch):
    from memberlens.plans import churn
    table = spark.createDataFrame([(k, k % 2, "ab"[k // 2 % 2], float(k % 7)) for k in range(100)],
                                  "CustomerID long, Churn int, Gender string, Tenure double")
    together = threading.Barrier(3, timeout=60)

    class Waiting:
        def fit(self, train):
            together.wait()
            return self

        def transform(self, df):
            return df.withColumn("prediction", F.lit(1))

    monkeypatch.setattr(churn, "cleaned", lambda *given: table)
    for learner in ("logistic", "decision_tree", "boosted_trees"):
        monkeypatch.setattr(models, learner, lambda *given: Waiting())
    found = churn.churn_cross_validation(spark, "", parallelism=1).collect()
    assert [r.model for r in found] == ["logistic", "tree", "boosted"] * 5
    assert sum(r.rows for r in found) == 300


def test_workbooks_of_one_file_are_dealt_out_to_all_cores(spark, tmp_path):
    from memberlens.plans import churn
    (spark.range(40).selectExpr("concat('book', id) AS path", "timestamp '2021-01-01' AS modificationTime",
                                "id AS length", "cast('x' AS binary) AS content")
     .coalesce(1).write.parquet(str(tmp_path / "churn_workbooks.parquet")))
    files = churn.workbook_files(spark, str(tmp_path))
    assert files.count() == 40 and files.select(F.spark_partition_id()).distinct().count() > 1


def test_boosted_trees_match_the_accuracy_of_spark_ml(spark):
    from pyspark.ml.classification import GBTClassifier

    from memberlens.plans import churn
    p = churn.prepared(spark, data_dir("sf0.01"))
    train = p.features.filter(F.col("split") == "train")
    own = models._test_accuracy(models.boosted_trees(max_depth=4, n_trees=15).fit(train).transform(p.features))
    other = models._test_accuracy(GBTClassifier(maxDepth=4, maxIter=15, stepSize=0.3, seed=1)
                                  .fit(train).transform(p.features))
    assert own > other - 0.03


def _xlsx(sheets):
    """A minimal workbook with inline-string and number cells (made up for the test)."""
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            xml = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c) if c < 26 else 'A' + chr(65 + c - 26)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                xml.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet {ns}><sheetData>{"".join(xml)}</sheetData></worksheet>')
    return buf.getvalue()


def test_prefix_scoring_equals_separate_fits(spark):
    from memberlens.plans import churn
    p = churn.prepared(spark, data_dir("sf0.001"))
    train = p.features.filter(F.col("split") == "train")
    long_fit = models.boosted_trees(max_depth=3, n_trees=5, learning_rate=0.4).fit(train)
    prefixes = models.prefix_accuracies(long_fit, p.features, [1, 3, 5])
    separate = [models._test_accuracy(models.boosted_trees(max_depth=3, n_trees=k, learning_rate=0.4)
                                      .fit(train).transform(p.features)) for k in (1, 3, 5)]
    assert prefixes == pytest.approx(separate)


def test_model_store_reuses_a_fit_with_the_same_inputs_and_settings(spark):
    from memberlens.operators import model_store
    from memberlens.plans import churn
    p = churn.prepared(spark, data_dir("sf0.001"))
    est = models.decision_tree(max_depth=3)
    first = churn.fit(p, est)
    key = model_store.fingerprint(est, p.inputs, churn.FIT_SETTINGS)
    from memberlens.session import checkpoint_root
    stored = f"{checkpoint_root(spark)}/memberlens/models/DecisionTreeClassifier-{key}/metadata/_SUCCESS"
    assert model_store._exists(spark, stored)
    again = churn.fit(p, est)
    assert type(again).__name__ == "DecisionTreeClassificationModel"
    assert again.toDebugString.split(maxsplit=5)[5:] == first.toDebugString.split(maxsplit=5)[5:]
    a = sorted(map(tuple, first.transform(p.features).select("CustomerID", "prediction").collect()))
    b = sorted(map(tuple, again.transform(p.features).select("CustomerID", "prediction").collect()))
    assert a == b
    other = model_store.fingerprint(models.decision_tree(max_depth=4), p.inputs, churn.FIT_SETTINGS)
    assert other != key
