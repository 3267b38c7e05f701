"""Groups of buyers by behaviour alone, to compare with the named segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.plans import rfm

#: As many clusters as there are named segments, and the number of starts that the best is taken of.
CLUSTERS, STARTS = 7, 5
BEHAVIOUR = ("diff_in_date", "order_count", "total_payable_amount")


def scaled_behaviour(buyers: DataFrame) -> DataFrame:
    """``buyers`` with ``point``: logarithms of the three metrics, centred and divided by their spread."""
    logs = {f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in BEHAVIOUR}
    rows = buyers.withColumns(logs)
    stats = rows.agg(*[f(c).alias(f"{name}_{c}") for c in logs for name, f in (("mean", F.avg), ("std", F.stddev_pop))]
                     ).first()
    scaled = {c: (F.col(c) - stats[f"mean_{c}"]) / stats[f"std_{c}"] if stats[f"std_{c}"] else F.lit(0.0) for c in logs}
    return VectorAssembler(inputCols=list(logs), outputCol="point").transform(rows.withColumns(scaled)).drop(*logs)


def buyer_clusters(spark: SparkSession, root: str, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    """The segment and the cluster of every buyer. Equal buyers share a cluster."""
    segments = rfm.segments_for(rfm.base_for(spark, root, as_of), keep=BEHAVIOUR).filter(F.col("order_count") > 0)
    points = scaled_behaviour(segments).select("member_id", "category", "point").persist()
    distinct = points.select("point").distinct().limit(CLUSTERS + 1).count()
    if not distinct:
        return points.select("member_id", "category", F.lit(0).alias("cluster"))
    fits = [KMeans(k=min(CLUSTERS, max(distinct, 2)), seed=seed, maxIter=200, tol=1e-5, featuresCol="point",
                   predictionCol="cluster").fit(points) for seed in range(STARTS)]
    best = min(fits, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("member_id", "category", "cluster")
