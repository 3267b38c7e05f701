"""Churn classifiers, their evaluation and holdout sweeps.

Every learner is fitted on training rows of a cached feature frame and scored on both splits.
They match the capability of the original learners, not their exact predictions:

* logistic regression with an L2 penalty of inverse strength ``C``: the summed log loss plus
  ``||w||^2 / 2`` equals MLlib's mean loss with ``regParam = 1 / (C * n_train)``;
* a Gini decision tree grown to depth 30, thresholds binned;
* gradient-boosted trees with logistic loss and both penalties on leaf values, from
  :mod:`memberlens.operators.boosting`.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.boosting import BoostedModel, BoostedTrees, layout

SPLITS = ("train", "test")


def logistic(n_train: int, c: float = 1.0) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n_train),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=200, tol=1e-8)


def decision_tree(seed: int = 42, max_depth: int = 30, max_bins: int = 256) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1, seed=seed)


def boosted_trees(max_depth: int = 6, learning_rate: float = 0.3, n_trees: int = 100,
                  alpha: float = 0.0, lam: float = 1.0) -> BoostedTrees:
    if not 0.0 < learning_rate <= 1.0:
        raise ValueError("learning rate must lie in (0, 1]")
    return BoostedTrees(max_depth, learning_rate, n_trees, alpha, lam)


def churn_probability(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("probability", vector_to_array(F.col("probability"))[1]) \
        .withColumn("prediction", F.col("prediction").cast("int"))


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


def confusion_cells(predictions: DataFrame) -> DataFrame:
    """All eight (split, actual, predicted) cells, 0 for empty ones."""
    counts = predictions.groupBy("split", F.col("label").alias("actual"),
                                 F.col("prediction").alias("predicted")).agg(F.count(F.lit(1)).alias("rows"))
    cells = predictions.sparkSession.createDataFrame(
        [(s, a, p) for s in SPLITS for a in (0, 1) for p in (0, 1)],
        "split string, actual int, predicted int")
    return (F.broadcast(cells).join(counts, ["split", "actual", "predicted"], "left")
            .select("split", "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def majority(features: DataFrame) -> DataFrame:
    """Always predict the most common training label (0 on a tie)."""
    ones, total = features.filter(F.col("split") == "train").agg(
        F.sum("label"), F.count(F.lit(1))).collect()[0]
    ones, total = ones or 0, total or 0
    predicted = 1 if ones * 2 > total else 0
    return (features.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("label") == predicted).cast("double")).alias("accuracy"))
            .select("split", "rows", F.lit(predicted).alias("predicted_label"), "accuracy"))


def _test_accuracy(predictions: DataFrame) -> float:
    row = predictions.filter(F.col("split") == "test").agg(
        F.avg((F.col("prediction").cast("int") == F.col("label")).cast("double"))).collect()[0]
    return float(row[0]) if row[0] is not None else float("nan")


def _parallel(jobs, parallelism: int | None):
    """Run independent Spark fits as concurrent jobs, by default all at once: boosted trees grow on
    one core each, and Spark queues what exceeds the cluster's cores."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, parallelism or len(jobs))) as pool:
        return list(pool.map(lambda job: job(), jobs))


def sweep_jobs(features: DataFrame, param: str, values, settings: dict | None = None,
               fitter=None) -> list:
    """Independent fits for a holdout sweep of ``param``; each job returns result rows.

    ``param`` is ``max_depth``, ``learning_rate`` or ``n_trees``. A learning rate of 0 learns
    nothing and scores as the majority baseline. The tree-count sweep is one job: it fits once
    with the largest count and scores every prefix of that ensemble, since boosting is
    deterministic here and the first ``k`` trees of a long fit are exactly the ``k``-tree model.
    """
    settings = dict(settings or {})
    train = features.filter(F.col("split") == "train")
    if fitter is None:
        known = layout(train)
        fitter = lambda estimator: estimator.fit(train, known)
    values = list(values)
    if param == "n_trees":
        def long_fit():
            model = fitter(boosted_trees(**{**settings, "n_trees": max(values)}))
            return [(param, float(k), a) for k, a in zip(values, prefix_accuracies(model, features, values))]
        return [long_fit]

    def job(value):
        def run():
            if param == "learning_rate" and value == 0:
                base = majority(features).filter(F.col("split") == "test").collect()[0]
                return [(param, float(value), float(base["accuracy"]))]
            est = boosted_trees(**{**settings, param: value})
            return [(param, float(value), _test_accuracy(fitter(est).transform(features)))]
        return run

    return [job(v) for v in values]


def run_jobs(jobs, parallelism: int | None = None) -> list:
    """Run fitting jobs concurrently and concatenate their rows, in job order."""
    return [row for rows in _parallel(jobs, parallelism) for row in rows]


def sweep(features: DataFrame, param: str, values, settings: dict | None = None,
          parallelism: int | None = None, fitter=None) -> list[tuple[str, float, float]]:
    """Holdout accuracy of boosted trees on the test rows for each value of ``param``.
    ``fitter`` (estimator -> fitted model) defaults to a plain fit on the training rows."""
    return run_jobs(sweep_jobs(features, param, values, settings, fitter), parallelism)


def prefix_accuracies(model: BoostedModel, features: DataFrame, sizes) -> list[float]:
    """Test accuracy of the first ``k`` trees of a boosted model, for every ``k`` in ``sizes``
    (ascending). All are scored in one pass, each tree once."""
    sizes = [int(k) for k in sizes]
    scored = model.margins(features.filter(F.col("split") == "test"), sizes)
    row = scored.agg(*[F.avg(((F.col("margins")[i] > 0).cast("int") == F.col("label")).cast("double"))
                       for i in range(len(sizes))]).first()
    return [float("nan") if v is None else float(v) for v in row]
