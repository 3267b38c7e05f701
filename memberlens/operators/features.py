"""Churn features: a seeded hash split and preprocessing fitted on training rows only.

The split hashes the customer id, so a customer's side never depends on partitioning, row
order or the other rows. Preprocessing is an MLlib ``Pipeline``: alphabetically ordered
``StringIndexer`` + ``OneHotEncoder`` keeping every level (an unseen level fails the job), then
:class:`MeanImputeScaler`, which fills missing numerics with the training mean and centres and
scales them by the *population* deviation of the imputed training values (a constant column
scales to 0), then ``VectorAssembler``: categorical blocks first, numerics after.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 42
TEST_PERCENT = 20
CATEGORICAL = ["PreferredLoginDevice", "PreferredPaymentMode", "Gender", "PreferedOrderCat", "MaritalStatus"]
NUMERIC = ["Tenure", "CityTier", "WarehouseToHome", "HourSpendOnApp", "SatisfactionScore",
           "OrderAmountHikeFromlastYear", "CouponUsed", "OrderCount", "DaySinceLastOrder", "CashbackAmount"]


def id_number(id_col: str = "CustomerID", seed: int = SPLIT_SEED):
    """The first 8 hex digits of md5('<seed>:<id>') as a number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def split_column(id_col: str = "CustomerID", seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT):
    """'test' when the id's number modulo 100 falls below the test percentage, else 'train'."""
    return F.when(id_number(id_col, seed) % 100 < test_percent, F.lit("test")).otherwise(F.lit("train"))


def with_split(df: DataFrame, id_col: str = "CustomerID") -> DataFrame:
    return df.withColumn("split", split_column(id_col))


class MeanImputeScaler(Estimator):
    """Fill NULLs with the training mean, then centre and divide by the population deviation
    of the imputed training values. Fitting is one aggregate over the training rows."""

    def __init__(self, input_cols: list[str], output_cols: list[str] | None = None):
        super().__init__()
        self.input_cols = list(input_cols)
        self.output_cols = list(output_cols or input_cols)

    def _fit(self, df: DataFrame) -> "MeanImputeScalerModel":
        aggs = [F.count(F.lit(1)).alias("_n")]
        for c in self.input_cols:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.var_pop(x).alias(f"v_{c}"), F.count(x).alias(f"k_{c}")]
        row = df.agg(*aggs).collect()[0]
        n = row["_n"]
        stats = {}
        for c in self.input_cols:
            mean, var, k = row[f"m_{c}"], row[f"v_{c}"], row[f"k_{c}"]
            # Imputed values sit on the mean, so only the k present values add to the spread.
            std = ((var or 0.0) * k / n) ** 0.5 if n and k else 0.0
            stats[c] = (mean, std)
        return MeanImputeScalerModel(self.input_cols, self.output_cols, stats)


class MeanImputeScalerModel(Model):
    def __init__(self, input_cols, output_cols, stats: dict[str, tuple[float, float]]):
        super().__init__()
        self.input_cols, self.output_cols, self.stats = input_cols, output_cols, stats

    def imputed(self, c: str):
        mean = self.stats[c][0]
        return F.coalesce(F.col(c).cast("double"), F.lit(mean).cast("double"))

    def scaled(self, c: str):
        mean, std = self.stats[c]
        if not std:
            return F.lit(0.0)
        return (self.imputed(c) - F.lit(mean)) / F.lit(std)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({o: self.scaled(c) for c, o in zip(self.input_cols, self.output_cols)})


def preprocessing(categorical=CATEGORICAL, numeric=NUMERIC) -> Pipeline:
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    num = [f"{c}__std" for c in numeric]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(categorical), outputCols=idx, stringOrderType="alphabetAsc",
                      handleInvalid="error"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=False, handleInvalid="error"),
        MeanImputeScaler(list(numeric), num),
        VectorAssembler(inputCols=ohe + num, outputCol="features", handleInvalid="error"),
    ])


def fit_preprocessing(train: DataFrame, categorical=CATEGORICAL, numeric=NUMERIC):
    return preprocessing(categorical, numeric).fit(train)


def indexer_of(model):
    return model.stages[0]


def scaler_of(model) -> MeanImputeScalerModel:
    return model.stages[2]


def features_array(df: DataFrame) -> DataFrame:
    return df.withColumn("features", vector_to_array(F.col("features")))
