"""Quintile scores, score codes and named segments.

Cut points are computed over purchasers only (members with ``order_count > 0``). A value scores
by how many of its metric's four cut points lie strictly below it: recency scores ``1 + k``,
frequency and revenue ``5 - k``, so 1 is always best, equal values share a score and equal cut
points skip digits. The cut points join the member rows as a one-row-per-group table, small
enough to broadcast whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.segments import NO_SCORE, segment_label
from memberlens.operators.quantiles import (QUINTILE_CUTS, approx_quantiles, exact_quantiles,
                                            prob_name)

#: Score axes: output name, base-table column, metric name in the cut-point table.
AXES = (("recency", "diff_in_date"), ("frequency", "order_count"), ("revenue", "total_payable_amount"))
#: Recency is measured in days and frequency in orders: few distinct values, so the exact
#: aggregate is safe. Revenue is nearly unique per member and is placed by a distributed sort.
RFM_QUANTILE_METHODS = {"recency": "aggregate", "frequency": "aggregate", "revenue": "sort"}


def purchasers(base: DataFrame) -> DataFrame:
    return base.filter(F.col("order_count") > 0)


def metric_values(base: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """Purchasers' metrics in long form ``(*groups, metric, value)``, one scan."""
    stacked = F.expr("stack(3, 'recency', cast(diff_in_date as double), "
                     "'frequency', cast(order_count as double), "
                     "'revenue', cast(total_payable_amount as double)) as (metric, value)")
    return purchasers(base).select(*groups, stacked)


def rfm_quantiles(base: DataFrame, groups: tuple[str, ...] = (), methods=None,
                  approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Cut points over purchasers. Exact ones read ``base`` more than once, so pass a stored table."""
    values = metric_values(base, groups)
    if approximate:
        return approx_quantiles(values, QUINTILE_CUTS, groups, accuracy)
    return exact_quantiles(values, QUINTILE_CUTS, groups, methods or RFM_QUANTILE_METHODS, default=None)


def _cut_row(quantiles: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """One row per group with an array of cut points per axis."""
    aggs = []
    for axis, _ in AXES:
        arr = F.array(*[F.col(prob_name(p)) for p in QUINTILE_CUTS])
        aggs.append(F.max(F.when(F.col("metric") == axis, arr)).alias(f"_cuts_{axis}"))
    return quantiles.groupBy(*groups).agg(*aggs)


def _below(value: Column, cuts: Column) -> Column:
    """Number of cut points strictly below ``value`` (four comparisons, codegen-friendly)."""
    terms = [F.coalesce((cuts[i] < value).cast("int"), F.lit(0)) for i in range(len(QUINTILE_CUTS))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _with_cuts(base: DataFrame, quantiles: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    cuts = F.broadcast(_cut_row(quantiles, groups))
    if groups:
        return base.join(cuts, list(groups), "left")
    # Without groups the cut table is one row (a global aggregate): attaching it to every
    # member is a broadcast of twelve numbers, not a pairing of rows.
    return base.crossJoin(cuts)


def _score_exprs():
    r = (F.lit(1) + _below(F.col("diff_in_date").cast("double"), F.col("_cuts_recency")))
    f = (F.lit(5) - _below(F.col("order_count").cast("double"), F.col("_cuts_frequency")))
    m = (F.lit(5) - _below(F.col("total_payable_amount").cast("double"), F.col("_cuts_revenue")))
    return r, f, m


def rfm_scores(base: DataFrame, quantiles: DataFrame, groups: tuple[str, ...] = ()) -> DataFrame:
    """One row per purchaser with the three scores and the score code."""
    r, f, m = _score_exprs()
    scored = _with_cuts(purchasers(base), quantiles, groups)
    return scored.select(
        *groups, "member_id",
        F.col("diff_in_date").alias("recency"),
        F.col("order_count").alias("frequency"),
        F.col("total_payable_amount").alias("revenue"),
        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"))


def rfm_segments(base: DataFrame, quantiles: DataFrame, groups: tuple[str, ...] = (),
                 unmapped_label: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every member's segment and score in one projection over the base table.

    Non-purchasers keep their tenure band and ``000``. A purchaser gets its score code and the
    code's label; a code without a label keeps the tenure band, or ``unmapped_label`` if given.
    """
    r, f, m = _score_exprs()
    code = F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
    buyer = F.col("order_count") > 0
    label = segment_label(F.col("_code"))
    fallback = F.lit(unmapped_label) if unmapped_label else F.col("category")
    return (_with_cuts(base, quantiles, groups)
            .withColumn("_code", F.when(buyer, code))
            .select("member_id",
                    F.when(buyer, F.coalesce(label, fallback)).otherwise(F.col("category")).alias("category"),
                    F.coalesce(F.col("_code"), F.lit(NO_SCORE)).alias("rfm_score"),
                    "created_on", *keep))


PROFILE_COLUMNS = ("diff_in_date", "order_count", "total_payable_amount")


def segment_counts(segments: DataFrame) -> DataFrame:
    return segments.groupBy("category").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("rfm_score") != NO_SCORE, 1)).alias("scored"))


def unmapped_score_codes(scores: DataFrame) -> DataFrame:
    return (scores.filter(segment_label(F.col("rfm_score")).isNull())
            .groupBy("rfm_score").agg(F.count(F.lit(1)).alias("members")))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and average behaviour per segment, from segments that kept their metric columns
    (``rfm_segments(..., keep=PROFILE_COLUMNS)``): one aggregation, no self-join."""
    return segments.groupBy("category").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(F.col("diff_in_date").cast("double")).alias("avg_recency"),
        F.avg(F.col("order_count").cast("double")).alias("avg_frequency"),
        F.sum("total_payable_amount").cast("decimal(38,2)").alias("revenue"))


