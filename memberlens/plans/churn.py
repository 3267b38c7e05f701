"""Churn jobs: profile and clean the customer table, split it, build features, and train,
tune and evaluate classifiers.

Preprocessing is fitted once on training rows and the feature frame is cached for every fit
that follows; only statistics, label counts and fitted models reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators import churn_profile as profile
from memberlens.operators import features as feat
from memberlens.operators import models, screening, training
from memberlens.operators.boosting import BoostedTrees, layout
from memberlens.operators.training import Prepared
from memberlens.session import work_dir
from memberlens.sources.tables import read_table

_log = logging.getLogger(__name__)

#: Holdout grids of the tuning job, and the settings it settles on.
DEPTH_GRID = tuple(range(4, 30, 2))
RATE_GRID = tuple(i / 10 for i in range(10))
TREES_GRID = tuple(range(1, 1000, 50))
TUNED = {"max_depth": 16, "learning_rate": 0.4, "n_trees": 400, "alpha": 0.0, "lam": 1.0}
SWEEP_DEPTH_FOR_RATE = 12
SWEEP_RATE_FOR_TREES = 0.4


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "churn_customers")


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return profile.clean(customers(spark, root))


# ---- profiling and cleaning -------------------------------------------------------------

def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(customers(spark, root))


def duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_check(customers(spark, root))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_groups(customers(spark, root))


def categorical_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.categorical_values(customers(spark, root))


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    return profile.normalize_categories(customers(spark, root))


def churn_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return cleaned(spark, root)


def churn_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    return profile.churn_rate_by_level(cleaned(spark, root))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview(customers(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return customers(spark, root).select("CustomerID", feat.split_column().alias("split"))


# ---- features ---------------------------------------------------------------------------

def prepare(df: DataFrame) -> Prepared:
    return training.prepare(profile.clean(df), profile.LABEL_COLUMN, profile.ID_COLUMN)


def prepared(spark: SparkSession, root: str) -> Prepared:
    from memberlens.operators.model_store import files_fingerprint
    from memberlens.sources.tables import table_path
    p = prepare(customers(spark, root))
    p.inputs = files_fingerprint(spark, table_path(root, "churn_customers"))
    return p


def _scaler(spark: SparkSession, root: str):
    """Cleaned rows, and the numeric preprocessing fitted on the training rows among them."""
    rows = feat.with_split(profile.clean(customers(spark, root)))
    return rows, feat.MeanImputeScaler(feat.NUMERIC).fit(rows.filter(F.col("split") == "train"))


def preprocessing_stats(spark: SparkSession, root: str) -> DataFrame:
    stats = _scaler(spark, root)[1].stats
    return spark.createDataFrame([(c, float(m) if m is not None else None, float(s))
                                  for c, (m, s) in stats.items()], "column string, mean double, std double")


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    rows, scaler = _scaler(spark, root)
    return rows.select("CustomerID", *[scaler.imputed(c).alias(c) for c in feat.NUMERIC])


def standardize(spark: SparkSession, root: str) -> DataFrame:
    rows, scaler = _scaler(spark, root)
    return rows.select("CustomerID", *[scaler.scaled(c).alias(c) for c in feat.NUMERIC])


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Level, its index among the training levels, and the level count, per customer and text
    column. Indexing fails the job on a level the training rows never showed."""
    p = prepared(spark, root)
    indexer = feat.indexer_of(p.model)
    indexed = indexer.transform(p.rows)
    sizes = F.create_map(*[x for c, labels in zip(feat.CATEGORICAL, indexer.labelsArray)
                           for x in (F.lit(c), F.lit(len(labels)))])
    stacked = F.expr("stack({n}, {pairs}) as (column, level, level_index)".format(
        n=len(feat.CATEGORICAL),
        pairs=", ".join(f"'{c}', `{c}`, cast(`{c}__idx` as int)" for c in feat.CATEGORICAL)))
    return (indexed.select("CustomerID", stacked)
            .withColumn("levels", F.element_at(sizes, F.col("column")).cast("int")))


def churn_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.features_array(prepared(spark, root).features)


# ---- models -----------------------------------------------------------------------------

#: Everything besides the learner that decides a fit: the split and the cleaning rules.
FIT_SETTINGS = {"split_seed": feat.SPLIT_SEED, "test_percent": feat.TEST_PERCENT,
                "replacements": profile.DEFAULT_REPLACEMENTS,
                "categorical": feat.CATEGORICAL, "numeric": feat.NUMERIC}


def fit(p: Prepared, estimator):
    """Fit on training rows; a model fitted before on the same input files and settings is
    loaded from the model store instead."""
    if isinstance(estimator, BoostedTrees):
        return estimator.fit(p.train, p.layout)
    if p.inputs is None:
        return estimator.fit(p.train)
    from memberlens.operators.model_store import fit_or_load
    return fit_or_load(p.features.sparkSession, estimator, p.train, p.inputs, FIT_SETTINGS)


def fit_and_score(p: Prepared, estimator) -> DataFrame:
    return models.churn_probability(fit(p, estimator).transform(p.features))


def _accuracy(p: Prepared, estimator) -> DataFrame:
    return models.accuracy_by_split(fit_and_score(p, estimator))


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    rows = feat.with_split(profile.clean(customers(spark, root)))
    return models.majority(rows.select("split", F.col("Churn").cast("int").alias("label")))


def churn_predictions(spark: SparkSession, root: str) -> DataFrame:
    p = prepared(spark, root)
    scored = fit_and_score(p, models.logistic(p.n_train))
    return scored.select("CustomerID", "split", "label", "prediction", "probability")


def churn_logistic(spark: SparkSession, root: str) -> DataFrame:
    p = prepared(spark, root)
    return _accuracy(p, models.logistic(p.n_train))


def churn_tree(spark: SparkSession, root: str) -> DataFrame:
    return _accuracy(prepared(spark, root), models.decision_tree())


def churn_boosted(spark: SparkSession, root: str) -> DataFrame:
    return _accuracy(prepared(spark, root), models.boosted_trees())


def churn_tuned(spark: SparkSession, root: str) -> DataFrame:
    return _accuracy(prepared(spark, root), models.boosted_trees(**TUNED))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return models.accuracy_by_split(churn_predictions(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return models.confusion_cells(churn_predictions(spark, root))


def churn_model_comparison(spark: SparkSession, root: str, parallelism: int = 4) -> DataFrame:
    """Train and test accuracy of the majority baseline, the three baselines and the tuned
    model; the four fits run as concurrent jobs."""
    p = prepared(spark, root)
    p.layout = layout(p.train)
    learners = (("tuned", models.boosted_trees(**TUNED)), ("boosted", models.boosted_trees()),
                ("tree", models.decision_tree()), ("logistic", models.logistic(p.n_train)))

    def job(name, est):
        return lambda: [(name, r["split"], r["rows"], r["accuracy"]) for r in _accuracy(p, est).collect()]

    rows = models.run_jobs([job(n, e) for n, e in learners], parallelism)
    rows += [("majority", r["split"], r["rows"], r["accuracy"]) for r in models.majority(p.features).collect()]
    p.features.unpersist()
    return spark.createDataFrame(rows, "model string, split string, rows bigint, accuracy double")


def churn_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Clean, split, fit preprocessing and logistic regression on training rows, evaluate both
    splits with accuracy and confusion cells. The raw table's profile (missing values,
    duplicates, categorical values) is logged first, as the job's data report."""
    for name, report in profile_report(spark, root).items():
        _log.info("churn table %s: %s", name, [tuple(r) for r in report.collect()])
    _, _, metrics = training.train_and_evaluate(cleaned(spark, root), profile.LABEL_COLUMN, profile.ID_COLUMN)
    return metrics


def feature_positions(p: Prepared) -> list[tuple[str, str | None]]:
    """Source column and level (None if numeric) of each position of the feature vector."""
    indexer = feat.indexer_of(p.model)
    levels = [(c, level) for c, labels in zip(indexer.getInputCols(), indexer.labelsArray) for level in labels]
    return levels + [(c, None) for c in feat.scaler_of(p.model).input_cols]


def churn_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Share of the tuned model's split gain that each position of the feature vector brings."""
    p = prepared(spark, root)
    positions = feature_positions(p)
    shares = fit(p, models.boosted_trees(**TUNED)).importances(len(positions)).tolist()
    p.features.unpersist()
    return spark.createDataFrame([(k, *position, share) for k, (position, share) in enumerate(zip(positions, shares))],
                                 "feature_index int, column string, level string, importance double")


def churn_reasons(spark: SparkSession, root: str) -> DataFrame:
    """What each feature column adds to a customer's churn risk, largest first.

    A column's contribution is its part of the logistic model's score, less what it adds on average
    for training rows, so a customer's contributions add up to their score but for a constant."""
    p = prepared(spark, root)
    model = fit(p, models.logistic(p.n_train))
    weights = model.coefficients.toArray().tolist()
    means = p.train.select(Summarizer.mean(F.col("features"))).first()[0].toArray().tolist()
    parts: dict[str, list] = {}
    for k, (column, _) in enumerate(feature_positions(p)):
        parts.setdefault(column, []).append((F.col("values")[k] - means[k]) * weights[k])
    # Sorting by the negated value puts the largest first, and equal ones in order of their names.
    reasons = F.sort_array(F.array(*[F.struct((-sum(terms, F.lit(0.0))).alias("less"), F.lit(column).alias("column"))
                                     for column, terms in parts.items()]))
    scored = models.churn_probability(model.transform(p.features)).withColumn("values", vector_to_array("features"))
    return (scored.select("CustomerID", "probability", F.posexplode(reasons).alias("at", "reason"))
            .select("CustomerID", "reason.column", (-F.col("reason.less")).alias("contribution"),
                    (F.col("at") + 1).alias("place"), "probability"))


FOLDS = 5


def churn_cross_validation(spark: SparkSession, root: str, parallelism: int = 5) -> DataFrame:
    """Accuracy of the three baseline classifiers on each fold, fitted on the other folds.

    Preprocessing is fitted anew for every fold, so a fold's own rows never reach its statistics. The
    classifiers of a fold are fitted side by side, as boosted trees take one core for long.
    """
    rows = cleaned(spark, root).withColumn("fold", (feat.id_number(profile.ID_COLUMN) % FOLDS).cast("int")).persist()

    def job(fold: int):
        def run():
            part = F.when(F.col("fold") == fold, "test").otherwise("train")
            p = training.prepare(rows.withColumn("split", part).drop("fold"), profile.LABEL_COLUMN, profile.ID_COLUMN)
            tested = p.features.filter(F.col("split") == "test")

            def judged(name, learner):
                return lambda: [(name, fold, r.rows, r.accuracy) for r in
                                models.accuracy_by_split(learner.fit(p.train).transform(tested)).collect()]

            found = models.run_jobs([judged("logistic", models.logistic(p.n_train)),
                                     judged("tree", models.decision_tree()), judged("boosted", models.boosted_trees())])
            p.features.unpersist()
            return found
        return run

    present = [r.fold for r in rows.select("fold").distinct().collect()]
    found = models.run_jobs([job(fold) for fold in sorted(present)], parallelism)
    rows.unpersist()
    return spark.createDataFrame(found, "model string, fold int, rows bigint, accuracy double")


def churn_feature_screening(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Outliers and correlations of the numeric features, over training rows.

    The training rows without outliers, and without redundant features, are written as a table
    to ``path``, by default a new folder in the shared work folder."""
    rows, scaler = _scaler(spark, root)
    train = rows.filter(F.col("split") == "train")
    report, kept = screening.screen(train, scaler)
    path = path or work_dir(spark, "churn-screened")
    kept.write.parquet(path)
    before, after = train.count(), spark.read.parquet(path).count()
    _log.info("screening removed %d of %d training rows; the others are in %s", before - after, before, path)
    return report


def profile_report(spark: SparkSession, root: str) -> dict:
    """Missing values, duplicates and categorical values of the raw table, as the training run
    logs them before fitting."""
    df = customers(spark, root)
    return {"missing": profile.column_profile(df), "duplicates": profile.duplicate_check(df),
            "categories": profile.categorical_values(df)}


# ---- tuning -----------------------------------------------------------------------------

SWEEP_SCHEMA = "param string, value double, validation_accuracy double"


def _sweep(spark: SparkSession, root: str, param: str, values, settings: dict) -> DataFrame:
    p = prepared(spark, root)
    p.layout = layout(p.train)
    rows = models.sweep(p.features, param, values, settings, fitter=lambda est: fit(p, est))
    p.features.unpersist()
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def sweep_depth(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root, "max_depth", DEPTH_GRID, {})


def sweep_rate(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root, "learning_rate", RATE_GRID, {"max_depth": SWEEP_DEPTH_FOR_RATE})


def sweep_trees(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root, "n_trees", TREES_GRID,
                  {"max_depth": SWEEP_DEPTH_FOR_RATE, "learning_rate": SWEEP_RATE_FOR_TREES})


def churn_tuning_run(spark: SparkSession, root: str, parallelism: int | None = None) -> DataFrame:
    """All three holdout sweeps, then the chosen settings: one row per point plus 'final'.

    Every fit is an independent job on one shared pool, longest first, so the long tree-count
    fit overlaps the rest. Scores are validation scores on the one holdout split, not
    cross-validation."""
    p = prepared(spark, root)
    p.layout = layout(p.train)

    def final():
        model = fit(p, models.boosted_trees(**TUNED))
        return [("final", 0.0, models._test_accuracy(model.transform(p.features)))]

    stored = lambda est: fit(p, est)
    trees = models.sweep_jobs(p.features, "n_trees", TREES_GRID,
                              {"max_depth": SWEEP_DEPTH_FOR_RATE, "learning_rate": SWEEP_RATE_FOR_TREES}, stored)
    depth = models.sweep_jobs(p.features, "max_depth", DEPTH_GRID, {}, stored)
    rate = models.sweep_jobs(p.features, "learning_rate", RATE_GRID, {"max_depth": SWEEP_DEPTH_FOR_RATE}, stored)
    rows = models.run_jobs(trees + [final] + depth + rate, parallelism)
    p.features.unpersist()
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


# ---- uploaded workbooks -----------------------------------------------------------------

def workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded files, dealt out to all cores: a table of few files would be parsed by few tasks."""
    return read_table(spark, root, "churn_workbooks").repartition(spark.sparkContext.defaultParallelism)


def workbook_ingest(spark: SparkSession, root: str) -> DataFrame:
    from memberlens.sources import workbooks
    return workbooks.ingest(workbook_files(spark, root))


def workbook_rejects(spark: SparkSession, root: str) -> DataFrame:
    from memberlens.sources import workbooks
    return workbooks.rejects(workbook_files(spark, root))


def churn_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Fit the tuned model on the churn table's training rows and score the uploaded
    workbooks' customers after the same cleaning; an unseen level fails the job."""
    from memberlens.sources import workbooks
    p = prepared(spark, root)
    model = fit(p, models.boosted_trees(**TUNED))
    new_rows = profile.clean(workbooks.ingest(workbook_files(spark, root)))
    scored = models.churn_probability(model.transform(p.model.transform(new_rows)))
    return scored.select("path", "CustomerID", "probability", "prediction")
