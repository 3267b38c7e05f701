"""Which members and order rows count toward segmentation on an as-of date.

The rules are data, not code: :class:`Rules` carries the published defaults and the older
variants (completed orders only, legacy member type) as options. A NULL in any column a rule
reads fails that rule, as SQL comparison does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import iso

#: Order types and statuses that count, member type that does not, and internal test accounts.
ELIGIBLE_ORDER_TYPES = (0, 2)
ELIGIBLE_STATUSES = (11, 12, 14, 15, 20, 74, 75)
INELIGIBLE_MEMBER_TYPE = "retailer"
EXCLUDED_MEMBER_IDS = ("123ud", "456ud")


@dataclass(frozen=True)
class Rules:
    """Eligibility rules. ``order_types=None`` accepts any order type, NULL included.

    ``member_type`` set means the member's type must equal it exactly; otherwise the type must
    differ from ``excluded_member_type`` (exact text, so ``Retailer`` passes).
    """

    order_types: tuple[int, ...] | None = ELIGIBLE_ORDER_TYPES
    statuses: tuple[int, ...] = ELIGIBLE_STATUSES
    excluded_member_type: str = INELIGIBLE_MEMBER_TYPE
    member_type: str | None = None
    excluded_ids: tuple[str, ...] = EXCLUDED_MEMBER_IDS


DEFAULT_RULES = Rules()
#: Older definition: completed orders (status 15) only, any order type.
LEGACY_RULES = Rules(order_types=None, statuses=(15,))
#: Older per-account definition: as LEGACY_RULES, for members of legacy type '1' only.
LEGACY_TYPE1_RULES = Rules(order_types=None, statuses=(15,), member_type="1")


def member_filter(as_of: str, rules: Rules = DEFAULT_RULES) -> Column:
    if rules.member_type is not None:
        type_ok = F.col("type") == F.lit(rules.member_type)
    else:
        type_ok = F.col("type") != F.lit(rules.excluded_member_type)
    cond = (type_ok
            & (F.col("is_member_bg") == 0)
            & ~F.col("_id").isin(*rules.excluded_ids)
            & (F.col("date_created_ist") <= F.lit(iso(as_of)).cast("date")))
    return cond


def order_filter(as_of: str, rules: Rules = DEFAULT_RULES) -> Column:
    cond = (F.col("status_id").isin(*rules.statuses)
            & ~F.col("member_id").isin(*rules.excluded_ids)
            & (F.col("order_date_ist") <= F.lit(iso(as_of))))
    if rules.order_types is not None:
        cond = cond & F.col("order_type").isin(*rules.order_types)
    return cond


def eligible_members(members: DataFrame, as_of: str | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keys of members whose own attributes pass the rules, as ``member_id``."""
    return members.filter(member_filter(as_of, rules)).select(F.col("_id").alias("member_id"))


def eligible_order_rows(orders: DataFrame, as_of: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order rows passing the order-level rules (no member attributes needed)."""
    return orders.filter(order_filter(as_of, rules))


def eligible_orders(orders: DataFrame, members: DataFrame, as_of: str,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order rows that count on ``as_of``: order rules, then an inner join to eligible members.

    Members are unique by ``_id``, so the join is a lookup and never multiplies rows. Adaptive
    execution broadcasts the member keys when their measured size allows and otherwise splits
    the partitions of hot member ids (one buyer may hold a large share of all orders).
    """
    return (eligible_order_rows(orders, as_of, rules)
            .join(eligible_members(members, as_of, rules), "member_id", "inner"))
