"""Per-member recency, frequency and monetary metrics.

Orders are aggregated *before* they meet the member table: the aggregate is partial per task
(map-side combine), so a member with a huge share of the orders never lands whole in one task,
and the join that follows is member-to-member with unique keys on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import iso, parse_iso_date
from memberlens.functions.segments import NO_SCORE, tenure_band
from memberlens.operators.eligibility import (DEFAULT_RULES, Rules, eligible_members,
                                              eligible_order_rows, member_filter)

METRIC_COLUMNS = ["member_id", "total_payable_amount", "order_count", "diff_in_date"]


def days_since(last_date, as_of: str):
    """Whole days from a date column to ``as_of``."""
    return F.datediff(F.lit(iso(as_of)).cast("date"), last_date)


def order_day():
    """The order date parsed once per row; its maximum is a fixed-width aggregate buffer, so
    the aggregation stays hash-based instead of sorting for a text maximum."""
    return parse_iso_date(F.col("order_date_ist"))


def rfm_metrics(orders: DataFrame, members: DataFrame, as_of: str,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue (NULL amounts as 0, every row adds), distinct order ids and days since the last
    order, per member with eligible orders on ``as_of``."""
    per_member = (eligible_order_rows(orders, as_of, rules)
                  .groupBy("member_id")
                  .agg(F.sum(F.coalesce(F.col("payable_amount"), F.lit(0))).alias("total_payable_amount"),
                       F.count_distinct("id").alias("order_count"),
                       F.max(order_day()).alias("last_order")))
    return (per_member.join(eligible_members(members, as_of, rules), "member_id", "inner")
            .select("member_id",
                    F.col("total_payable_amount").cast("decimal(28,2)").alias("total_payable_amount"),
                    "order_count",
                    days_since(F.col("last_order"), as_of).alias("diff_in_date")))


def legacy_metrics(orders: DataFrame, members: DataFrame, as_of: str,
                   rules: Rules, keys: tuple[str, ...] = ("member_id",)) -> DataFrame:
    """The older metric definition: plain row count (repeats included) and a plain sum of the
    non-NULL amounts (NULL when all are NULL), grouped by ``keys``."""
    per_key = (eligible_order_rows(orders, as_of, rules)
               .groupBy(*keys)
               .agg(F.sum("payable_amount").alias("total_payable_amount"),
                    F.count(F.lit(1)).alias("order_count"),
                    F.max(order_day()).alias("last_order")))
    return (per_key.join(eligible_members(members, as_of, rules), "member_id", "inner")
            .select(*keys,
                    F.col("total_payable_amount").cast("decimal(28,2)").alias("total_payable_amount"),
                    "order_count",
                    days_since(F.col("last_order"), as_of).alias("diff_in_date")))


def approx_distinct_orders(orders: DataFrame, members: DataFrame, as_of: str,
                           rules: Rules = DEFAULT_RULES, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct eligible order ids per member.

    Unlike the exact count it needs no shuffle on (member, order id): each task keeps one
    fixed-size sketch per member, so the cost stays flat however many orders a member has.
    Repeated rows hash alike and never raise the estimate.
    """
    per_member = (eligible_order_rows(orders, as_of, rules)
                  .groupBy("member_id")
                  .agg(F.approx_count_distinct("id", rsd).alias("approx_order_count")))
    return (per_member.join(eligible_members(members, as_of, rules), "member_id", "inner")
            .select("member_id", F.greatest(F.col("approx_order_count"), F.lit(1)).cast("bigint")
                    .alias("approx_order_count")))


def rfm_base(members: DataFrame, metrics: DataFrame, as_of: str, today: str) -> DataFrame:
    """Every member, eligible or not, with metrics defaulted to 0, the tenure band as the
    provisional category, the default score and the run date."""
    tenure = F.datediff(F.lit(iso(today)).cast("date"), F.col("date_created_ist"))
    return (members.select(F.col("_id").alias("member_id"), "date_created_ist")
            .join(metrics, "member_id", "left")
            .select("member_id",
                    F.coalesce(F.col("total_payable_amount"), F.lit(0).cast("decimal(28,2)"))
                    .alias("total_payable_amount"),
                    F.coalesce(F.col("order_count"), F.lit(0).cast("bigint")).alias("order_count"),
                    F.coalesce(F.col("diff_in_date"), F.lit(0)).alias("diff_in_date"),
                    tenure_band(tenure).alias("category"),
                    F.lit(NO_SCORE).alias("rfm_score"),
                    F.lit(iso(as_of)).alias("created_on")))


def _days_array(days: list[str]):
    return F.array(*[F.lit(iso(d)) for d in days])


def rfm_metrics_multi(orders: DataFrame, members: DataFrame, days: list[str],
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``rfm_metrics`` for several as-of days in one pass, keyed by ``(created_on, member_id)``.

    Each order gets a bucket: its own date, or the first day when it is older. Amounts and last
    dates are aggregated per (member, bucket) and each order id is counted once, in the bucket
    where it first appears; every day then sums the buckets on or before it. The work is one
    scan of the orders and two partial aggregations, not one pipeline per day.
    """
    days = sorted(iso(d) for d in days)
    first, last = days[0], days[-1]
    rows = (eligible_order_rows(orders, last, rules)
            .withColumn("bucket", F.when(F.col("order_date_ist") > F.lit(first), F.col("order_date_ist"))
                        .otherwise(F.lit(first))))
    sums = rows.groupBy("member_id", "bucket").agg(
        F.sum(F.coalesce(F.col("payable_amount"), F.lit(0))).alias("amount"),
        F.max(order_day()).alias("last_order"))
    firsts = (rows.groupBy("member_id", "id").agg(F.min("bucket").alias("bucket"))
              .groupBy("member_id", "bucket").agg(F.count(F.lit(1)).alias("new_ids")))
    per_bucket = sums.join(firsts, ["member_id", "bucket"], "left")
    visible = per_bucket.withColumn(
        "created_on", F.explode(F.filter(_days_array(days), lambda d: d >= F.col("bucket"))))
    per_day = visible.groupBy("created_on", "member_id").agg(
        F.sum("amount").alias("total_payable_amount"),
        F.sum(F.coalesce(F.col("new_ids"), F.lit(0))).alias("order_count"),
        F.max("last_order").alias("last_order"))
    # Member rules at the last day; the sign-up cut is then applied per day.
    passing = (members.filter(member_filter(last, rules))
               .select(F.col("_id").alias("member_id"), "date_created_ist"))
    ok = (per_day.join(passing, "member_id")
          .filter(F.col("date_created_ist") <= F.col("created_on").cast("date")))
    return ok.select(
        "created_on", "member_id",
        F.col("total_payable_amount").cast("decimal(28,2)").alias("total_payable_amount"),
        F.col("order_count").cast("bigint").alias("order_count"),
        F.datediff(F.col("created_on").cast("date"), F.col("last_order")).alias("diff_in_date"))


def rfm_base_multi(members: DataFrame, orders: DataFrame, days: list[str],
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``rfm_base`` for several as-of days (today = day + 1), keyed by ``(created_on, member_id)``."""
    days = sorted(iso(d) for d in days)
    m = rfm_metrics_multi(orders, members, days, rules)
    every_day = members.select(F.col("_id").alias("member_id"), "date_created_ist",
                               F.explode(_days_array(days)).alias("created_on"))
    tenure = F.datediff(F.date_add(F.col("created_on").cast("date"), 1), F.col("date_created_ist"))
    return (every_day.join(m, ["created_on", "member_id"], "left")
            .select("member_id",
                    F.coalesce(F.col("total_payable_amount"), F.lit(0).cast("decimal(28,2)"))
                    .alias("total_payable_amount"),
                    F.coalesce(F.col("order_count"), F.lit(0).cast("bigint")).alias("order_count"),
                    F.coalesce(F.col("diff_in_date"), F.lit(0)).alias("diff_in_date"),
                    tenure_band(tenure).alias("category"),
                    F.lit(NO_SCORE).alias("rfm_score"),
                    "created_on"))


def rfm_base_from_orders(members: DataFrame, orders: DataFrame, as_of: str, today: str,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``rfm_base`` with one pass over the member table.

    The member rules become a flag on the single member scan, and the per-member order
    aggregate joins it once (left): metrics count only where the flag holds. Same rows as
    ``rfm_base(members, rfm_metrics(...))`` with one join and one member shuffle fewer.
    """
    per_member = (eligible_order_rows(orders, as_of, rules)
                  .groupBy("member_id")
                  .agg(F.sum(F.coalesce(F.col("payable_amount"), F.lit(0))).alias("_amount"),
                       F.count_distinct("id").alias("_orders"),
                       F.max(order_day()).alias("_last")))
    flagged = members.select(F.col("_id").alias("member_id"), "date_created_ist",
                             member_filter(as_of, rules).alias("_eligible"))
    joined = flagged.join(per_member, "member_id", "left")
    counts = F.col("_eligible") & F.col("_orders").isNotNull()
    tenure = F.datediff(F.lit(iso(today)).cast("date"), F.col("date_created_ist"))
    return joined.select(
        "member_id",
        F.when(counts, F.col("_amount")).otherwise(F.lit(0)).cast("decimal(28,2)").alias("total_payable_amount"),
        F.when(counts, F.col("_orders")).otherwise(F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.when(counts, days_since(F.col("_last"), as_of)), F.lit(0)).alias("diff_in_date"),
        tenure_band(tenure).alias("category"),
        F.lit(NO_SCORE).alias("rfm_score"),
        F.lit(iso(as_of)).alias("created_on"))
