"""Buyers at risk of not ordering again: a classifier trained on purchase history.

It learns from buyers as they stood on a past date and from whether they ordered since.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators import models, training
from memberlens.plans import rfm

_log = logging.getLogger(__name__)

#: Buyers are taken as they stood on this date; later orders up to the as-of date give their label.
LEARN_FROM = "2021-09-20"
FEATURES = ("total_payable_amount", "order_count", "diff_in_date", "category")


def _buyers(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return rfm.base_for(spark, root, as_of).filter(F.col("order_count") > 0)


def later_orders(spark: SparkSession, root: str, after: str, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    """Orders and revenue of each member between two dates, the first one not included."""
    return (rfm.eligible_orders(spark, root, as_of).filter(F.col("order_date_ist") > F.lit(after))
            .groupBy("member_id").agg(F.count(F.lit(1)).alias("later_orders"),
                                      F.sum(F.coalesce("payable_amount", F.lit(0))).alias("later_revenue")))


def labelled_buyers(spark: SparkSession, root: str, learn_from: str = LEARN_FROM) -> DataFrame:
    """Buyers on ``learn_from`` with ``lapsed``: 1 if they have not ordered since, else 0."""
    return (_buyers(spark, root, learn_from).join(later_orders(spark, root, learn_from), "member_id", "left")
            .select("member_id", *FEATURES, F.col("later_orders").isNull().cast("int").alias("lapsed")))


def lapse_training_run(spark: SparkSession, root: str) -> DataFrame:
    """Train on past buyers and evaluate both splits; confusion cells are logged."""
    _, _, metrics = training.train_and_evaluate(labelled_buyers(spark, root), "lapsed", "member_id")
    found = metrics.collect()
    _log.info("lapse classifier: %s", found)
    return spark.createDataFrame([(r.split, r.rows, r.fn + r.tp, r.accuracy) for r in found],
                                 "split string, rows bigint, lapsed bigint, accuracy double")


def lapse_scoring(spark: SparkSession, root: str, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    """All buyers on ``as_of`` with their segment and the probability that they lapse."""
    classifier, preprocessing, _ = training.train_and_evaluate(labelled_buyers(spark, root), "lapsed", "member_id")
    segments = rfm.segments_for(rfm.base_for(spark, root, as_of).withColumn("band", F.col("category")),
                                keep=(*FEATURES[:3], "band"))
    buyers = segments.filter(F.col("order_count") > 0).withColumnRenamed("category", "segment")
    scored = classifier.transform(preprocessing.transform(buyers.withColumnRenamed("band", "category")))
    return models.churn_probability(scored).select(
        "member_id", F.col("segment").alias("category"), "rfm_score", "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"))


def segment_backtest(spark: SparkSession, root: str, as_of: str = LEARN_FROM) -> DataFrame:
    """What the members of each segment of a past date have bought since."""
    members, orders = rfm.load(spark, root)
    joined_on = F.col("date_created_ist")
    known = members.filter(joined_on.isNull() | (joined_on <= F.lit(as_of).cast("date")))
    segments = rfm.segments_of(known, orders, as_of)
    joined = segments.join(later_orders(spark, root, as_of), "member_id", "left")
    return (joined.groupBy("category", (F.col("rfm_score") != "000").alias("scored"))
            .agg(F.count(F.lit(1)).alias("members"), F.count("later_orders").alias("buyers"),
                 F.coalesce(F.sum("later_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
            .select("category", "scored", "members", "buyers",
                    (F.col("buyers") / F.col("members")).alias("buyer_share"), "revenue"))
