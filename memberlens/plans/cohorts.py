"""Buyers by the month of their first order, followed through the later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import iso, parse_iso_date
from memberlens.plans import rfm


def cohort_retention(spark: SparkSession, root: str, as_of: str = rfm.DEFAULT_AS_OF) -> DataFrame:
    """Buyers, retention and revenue of each first-order month in every month since.

    Orders shrink to one row per member and month first, so members with very many orders weigh no
    more than others in what follows."""
    day = parse_iso_date(F.col("order_date_ist"))
    months = (rfm.eligible_orders(spark, root, as_of)
              .withColumn("month", F.trunc(day, "month")).filter(F.col("month").isNotNull())
              .groupBy("member_id", "month").agg(F.sum(F.coalesce("payable_amount", F.lit(0))).alias("spent")))
    firsts = months.groupBy("member_id").agg(F.min("month").alias("first"))
    bought = months.join(firsts, "member_id")
    sums = bought.groupBy("first", "month").agg(F.count(F.lit(1)).alias("buyers"), F.sum("spent").alias("revenue"))
    last = F.trunc(F.lit(iso(as_of)).cast("date"), "month")
    # A cohort's size is its number of buyers in its own month.
    cohorts = (sums.filter(F.col("first") == F.col("month")).select("first", F.col("buyers").alias("members"))
               .withColumn("month", F.explode(F.sequence("first", last, F.expr("interval 1 month")))))
    return cohorts.join(sums, ["first", "month"], "left").select(
        F.date_format("first", "yyyy-MM").alias("cohort"),
        F.months_between("month", "first").cast("int").alias("month_no"), "members",
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        (F.coalesce("buyers", F.lit(0)) / F.col("members")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


#: Every order belongs to its member's first month; months without orders are filled in.
COHORT_RETENTION_SQL = """
WITH orders AS (
  SELECT member_id, payable_amount, date_trunc('month', TRY_CAST(order_date_ist AS DATE)) AS month
  FROM member_orders SEMI JOIN (
    SELECT _id AS member_id FROM members
    WHERE type <> 'retailer' AND is_member_bg = 0 AND date_created_ist <= '2021-12-20') USING (member_id)
  WHERE order_type IN (0, 2) AND status_id IN (11, 12, 14, 15, 20, 74, 75) AND order_date_ist <= '2021-12-20'
    AND member_id NOT IN ('123ud', '456ud') AND TRY_CAST(order_date_ist AS DATE) IS NOT NULL),
dated AS (SELECT *, MIN(month) OVER (PARTITION BY member_id) AS first FROM orders),
grid AS (SELECT first, COUNT(DISTINCT member_id) AS members,
                UNNEST(generate_series(first::TIMESTAMP, TIMESTAMP '2021-12-01', INTERVAL 1 MONTH)) AS month
         FROM dated GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', first, grid.month)::INTEGER AS month_no, members,
       COUNT(DISTINCT member_id) AS buyers, COUNT(DISTINCT member_id) / members AS retention,
       COALESCE(SUM(payable_amount), 0)::DECIMAL(38, 2) AS revenue
FROM grid LEFT JOIN dated USING (first, month)
GROUP BY first, grid.month, members
"""
