"""Data-quality reports and late-arrival tracking for the segmentation inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.functions.dates import shift
from memberlens.operators import quality
from memberlens.sources.tables import read_table

DEFAULT_AS_OF = "2021-12-20"


def order_validation(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.order_checks(read_table(spark, root, "member_orders"),
                                read_table(spark, root, "members"), as_of)


def member_validation(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.member_checks(read_table(spark, root, "members"), as_of)


def late_arrivals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders the run for ``as_of`` (started at midnight UTC the next day) did not see."""
    return quality.late_arrivals(read_table(spark, root, "member_orders"),
                                 read_table(spark, root, "members"), as_of, shift(as_of, 1))
