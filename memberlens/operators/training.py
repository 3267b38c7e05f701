"""Training a classifier on any labelled table.

Column roles come from the schema: text columns are encoded, all others are filled and scaled. The
split depends on the id column alone, and everything that is fitted sees training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.operators import features as feat
from memberlens.operators import models
from memberlens.operators.boosting import Layout


def column_roles(df: DataFrame, leave_out: tuple[str, ...]) -> tuple[list[str], list[str]]:
    """Names of the text columns and of all others, in table order."""
    text, other = [], []
    for field in df.schema.fields:
        if field.name not in leave_out:
            (text if isinstance(field.dataType, T.StringType) else other).append(field.name)
    return text, other


@dataclass
class Prepared:
    """A table ready for fitting. ``features`` holds id, ``split``, ``label`` and the vector, and is cached."""

    rows: DataFrame
    model: object
    features: DataFrame
    n_train: int
    inputs: list | None = None   # identity of the input files, when read from a table
    layout: Layout | None = None   # of the training rows, when several boosted models are fitted

    @property
    def train(self) -> DataFrame:
        return self.features.filter(F.col("split") == "train")


def prepare(rows: DataFrame, label: str, id_column: str, test_percent: int = feat.TEST_PERCENT) -> Prepared:
    """Split ``rows``, unless they have a ``split`` column already, and fit the preprocessing on the
    training rows. A level that only test rows have fails the job."""
    if "split" not in rows.columns:
        rows = rows.withColumn("split", feat.split_column(id_column, test_percent=test_percent))
    model = feat.fit_preprocessing(rows.filter(F.col("split") == "train"),
                                   *column_roles(rows, (label, id_column, "split")))
    vectors = (model.transform(rows)
               .select(id_column, "split", F.col(label).cast("int").alias("label"), "features").persist())
    return Prepared(rows, model, vectors, vectors.filter(F.col("split") == "train").count())


def evaluation(scored: DataFrame) -> DataFrame:
    """Rows, accuracy and the four confusion cells of each split."""
    cell = lambda a, b: F.count_if((F.col("label") == a) & (F.col("prediction") == b)).cast("bigint")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def train_and_evaluate(rows: DataFrame, label: str, id_column: str, classifier=None,
                       test_percent: int = feat.TEST_PERCENT):
    """The fitted classifier, the fitted preprocessing and the evaluation of both splits.

    ``rows`` has a 0/1 ``label``, an ``id_column`` that is no feature, and features of any names.
    ``classifier`` is any estimator over ``features`` and ``label``; the default is the
    L2-penalised logistic regression.
    """
    p = prepare(rows, label, id_column, test_percent)
    fitted = (classifier or models.logistic(p.n_train)).fit(p.train)
    return fitted, p.model, evaluation(models.churn_probability(fitted.transform(p.features)))
