"""Segmentation jobs: from members and orders to scored, named segments on an as-of date.

Orders are filtered, aggregated per member and joined to the members once; that table is stored.
Cut points over purchasers come from it, join it as a broadcast one-row table, and one projection
gives scores and segments. No member rows reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import date_range, iso, shift
from memberlens.functions.segments import UNMAPPED
from memberlens.operators import eligibility, metrics, scoring
from memberlens.operators.eligibility import DEFAULT_RULES, LEGACY_RULES, LEGACY_TYPE1_RULES
from memberlens.operators.ranking import with_position
from memberlens.session import checkpoint_root
from memberlens.sources.tables import read_table

#: The as-of date the shipped tables are cut for; ``today`` defaults to the day after.
DEFAULT_AS_OF = "2021-12-20"
PAGE_SIZE = 5_000_000


def _today(as_of: str, today: str | None) -> str:
    return iso(today) if today else shift(as_of, 1)


def load(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "members"), read_table(spark, root, "member_orders")


def base_for(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
             today: str | None = None) -> DataFrame:
    members, orders = load(spark, root)
    return metrics.rfm_base_from_orders(members, orders, as_of, _today(as_of, today))


def stored(base: DataFrame) -> DataFrame:
    """``base`` written to the shared checkpoint folder: cut points and scores then read one row
    per member instead of aggregating the orders again each time."""
    checkpoint_root(base.sparkSession)
    return base.checkpoint()


def eligible_orders(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Order rows that count toward segmentation (repeats kept)."""
    members, orders = load(spark, root)
    return eligibility.eligible_orders(orders, members, as_of).select(
        "id", "member_id", "payable_amount", "order_date_ist")


def rfm_metrics(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    members, orders = load(spark, root)
    return metrics.rfm_metrics(orders, members, as_of)


def rfm_metrics_legacy(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    members, orders = load(spark, root)
    return metrics.legacy_metrics(orders, members, as_of, LEGACY_RULES)


def rfm_metrics_by_consumer(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    members, orders = load(spark, root)
    return metrics.legacy_metrics(orders, members, as_of, LEGACY_TYPE1_RULES,
                                  keys=("member_id", "consumer_id"))


def distinct_orders_approx(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    members, orders = load(spark, root)
    return metrics.approx_distinct_orders(orders, members, as_of, DEFAULT_RULES)


def rfm_base(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
             today: str | None = None) -> DataFrame:
    return base_for(spark, root, as_of, today)


def non_purchasers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return (base_for(spark, root, as_of).filter(F.col("order_count") == 0)
            .select("member_id", "category", "rfm_score", "created_on"))


def rfm_quantiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.rfm_quantiles(stored(base_for(spark, root, as_of)))


def rfm_metrics_sort_quantiles(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The exact cut points with every metric placed by the distributed sort, to check
    :func:`rfm_quantiles`, which counts days and orders per distinct value."""
    methods = {axis: "sort" for axis, _ in scoring.AXES}
    return scoring.rfm_quantiles(stored(base_for(spark, root, as_of)), methods=methods)


def rfm_quantiles_approx(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.rfm_quantiles(base_for(spark, root, as_of), approximate=True)


def rfm_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    base = stored(base_for(spark, root, as_of))
    return scoring.rfm_scores(base, scoring.rfm_quantiles(base))


def rfm_scores_approx(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    base = base_for(spark, root, as_of)
    return scoring.rfm_scores(base, scoring.rfm_quantiles(base, approximate=True))


def segments_for(base: DataFrame, unmapped_label: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    base = stored(base)
    return scoring.rfm_segments(base, scoring.rfm_quantiles(base), unmapped_label=unmapped_label, keep=keep)


def segments_of(members: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """Segments of the given members on ``as_of``, from their orders up to then."""
    return segments_for(metrics.rfm_base_from_orders(members, orders, as_of, _today(as_of, None)))


def rfm_segments(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 today: str | None = None) -> DataFrame:
    """The segmentation job's result: every member's segment and score on ``as_of``."""
    return segments_for(base_for(spark, root, as_of, today))


def rfm_segments_unmapped(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return segments_for(base_for(spark, root, as_of), unmapped_label=UNMAPPED)


def segment_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.segment_counts(rfm_segments(spark, root, as_of))


def unmapped_score_codes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return scoring.unmapped_score_codes(rfm_scores(spark, root, as_of))


def segment_profile(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    base = base_for(spark, root, as_of)
    return scoring.segment_profile(segments_for(base, keep=scoring.PROFILE_COLUMNS))


def member_page(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                offset: int = 0, limit: int = PAGE_SIZE) -> DataFrame:
    """One page of the base table in member id order, with 1-based positions.

    Positions come from a range-partitioned sort (see ``with_position``), never from a
    single-partition window, so the page costs the same per row however large the table.
    """
    ranked = with_position(base_for(spark, root, as_of), [F.col("member_id")])
    page = ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + limit))
    return page.select("position", "member_id", "total_payable_amount", "order_count",
                       "diff_in_date", "category", "rfm_score", "created_on")


def segment_backfill(spark: SparkSession, root: str, start: str = "2021-12-14",
                     end: str = DEFAULT_AS_OF) -> DataFrame:
    """Segments recomputed for each as-of day from ``start`` to ``end``, in one job.

    Orders are bucketed by the first day each can count (dates before ``start`` share one
    bucket) and aggregated once; each day then adds up the buckets it can see. Cut points are
    computed per day, grouped by the run date, so days never share them.
    """
    members, orders = load(spark, root)
    days = date_range(start, end)
    base = stored(metrics.rfm_base_multi(members, orders, days))
    quantiles = scoring.rfm_quantiles(base, groups=("created_on",))
    return scoring.rfm_segments(base, quantiles, groups=("created_on",))


#: The base query as parameterised Spark SQL over the views ``members`` and ``member_orders``
#: (named parameters ``:as_of`` and ``:today``), for teams that keep their jobs in SQL.
RFM_BASE_SPARK_SQL = """
WITH purchases AS (
  SELECT member_id, SUM(COALESCE(payable_amount, 0)) AS spent, COUNT(DISTINCT id) AS orders,
         MAX(try_to_date(order_date_ist, 'yyyy-MM-dd')) AS newest
  FROM member_orders
  WHERE order_date_ist <= :as_of AND order_type IN (0, 2) AND status_id IN (11, 12, 14, 15, 20, 74, 75)
  GROUP BY member_id
), accounts AS (
  SELECT _id AS account, datediff(DATE(:today), date_created_ist) AS age,
         type <> 'retailer' AND is_member_bg = 0 AND _id NOT IN ('123ud', '456ud')
           AND date_created_ist <= DATE(:as_of) AS counts
  FROM members
)
SELECT account AS member_id, CAST(COALESCE(spent, 0) AS DECIMAL(28, 2)) AS total_payable_amount,
       COALESCE(orders, 0L) AS order_count, COALESCE(datediff(DATE(:as_of), newest), 0) AS diff_in_date,
       CASE WHEN age <= 60 THEN 'RNP_60' WHEN age <= 120 THEN 'RNP_120' ELSE 'RNP_120+' END AS category,
       '000' AS rfm_score, :as_of AS created_on
FROM accounts LEFT JOIN purchases ON counts AND member_id = account
"""


def rfm_base_sql(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 today: str | None = None) -> DataFrame:
    """``rfm_base`` through ``spark.sql`` with named parameters (same plan shape: orders are
    aggregated before they meet the member table)."""
    members, orders = load(spark, root)
    members.createOrReplaceTempView("members")
    orders.createOrReplaceTempView("member_orders")
    return spark.sql(RFM_BASE_SPARK_SQL, args={"as_of": iso(as_of), "today": _today(as_of, today)})


def cut_point_drift(spark: SparkSession, root: str, start: str = "2021-12-14",
                    end: str = DEFAULT_AS_OF) -> DataFrame:
    """The exact cut points of every as-of day from ``start`` to ``end``, one row per day and
    metric, to watch how the quintile boundaries move as orders arrive and age."""
    members, orders = load(spark, root)
    base = stored(metrics.rfm_base_multi(members, orders, date_range(start, end)))
    return scoring.rfm_quantiles(base, groups=("created_on",)).select(
        F.col("created_on").alias("as_of"), "metric", "q20", "q40", "q60", "q80")
