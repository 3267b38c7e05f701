"""Data checks on the raw member and order tables, reported as counts of failing rows.

Each report is a handful of aggregates over one scan (plus one grouped count per uniqueness
check); rows are never changed or removed. The single-row aggregates are unpivoted into one
row per check and unioned, so every check appears, with 0 when nothing fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import is_iso_date, iso, parse_iso_date, utc_date, utc_instant
from memberlens.operators.eligibility import DEFAULT_RULES, Rules, eligible_orders


def _unpivot(one_row: DataFrame, checks: list[str]) -> DataFrame:
    return one_row.unpivot([], checks, "check", "failing").select(
        "check", F.col("failing").cast("bigint").alias("failing"))


def _report(parts: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """One ``(check, failing)`` row per check, from single-row aggregates (a union, no join)."""
    out = None
    for one_row, checks in parts:
        rows = _unpivot(one_row, checks)
        out = rows if out is None else out.unionByName(rows)
    return out


def _repeated_rows(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Rows whose key occurs two or more times, every such row counted (one grouped count)."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias(name)))


def order_checks(orders: DataFrame, members: DataFrame, as_of: str) -> DataFrame:
    scan = orders.agg(F.count_if(F.col("payable_amount").isNull()).alias("null_amount"),
                      F.count_if(F.col("order_type").isNull()).alias("null_order_type"),
                      F.count_if(F.col("status_id").isNull()).alias("null_status"),
                      F.count_if(~is_iso_date(F.col("order_date_ist"))).alias("bad_order_date"),
                      F.count_if(F.col("order_date_ist") > F.lit(iso(as_of))).alias("after_as_of"))
    # Orders are counted per member id first (partial aggregation), so the lookup against the
    # member table joins unique keys and a bulk buyer's rows never meet in one task.
    per_member = orders.groupBy("member_id").agg(F.count(F.lit(1)).alias("_n"))
    known = members.select(F.col("_id").alias("member_id"))
    unknown = (per_member.join(known, "member_id", "left_anti")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("unknown_member")))
    ids = _repeated_rows(orders, ["id"], "repeated_id")
    rows = _repeated_rows(orders, orders.columns, "repeated_row")
    return _report([(scan, ["null_amount", "null_order_type", "null_status", "bad_order_date", "after_as_of"]),
                    (unknown, ["unknown_member"]), (ids, ["repeated_id"]), (rows, ["repeated_row"])])


def member_checks(members: DataFrame, as_of: str) -> DataFrame:
    t = F.col("type")
    scan = members.agg(
        F.count_if(t.isNull()).alias("null_type"),
        F.count_if((F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")) == "retailer") & (t != "retailer"))
        .alias("retailer_variant"),
        F.count_if(F.col("is_member_bg").isNull()).alias("null_flag"),
        F.count_if(F.col("date_created_ist").isNull()).alias("null_signup"),
        F.count_if(F.col("date_created_ist") > F.lit(iso(as_of)).cast("date")).alias("future_signup"))
    ids = _repeated_rows(members, ["_id"], "repeated_id")
    return _report([(scan, ["null_type", "retailer_variant", "null_flag", "null_signup", "future_signup"]),
                    (ids, ["repeated_id"])])


def late_arrivals(orders: DataFrame, members: DataFrame, as_of: str, run_start_day: str,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible orders loaded at or after the run started (midnight UTC of ``run_start_day``),
    which that run missed and the next run picks up."""
    started = utc_instant(run_start_day)
    late = eligible_orders(orders, members, as_of, rules).filter(F.unix_seconds(F.col("loaded_at")) >= started)
    return late.select("id", "member_id", "order_date_ist", "loaded_at",
                       F.datediff(utc_date(F.col("loaded_at")), parse_iso_date(F.col("order_date_ist")))
                       .alias("lag_days"))
