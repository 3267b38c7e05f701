"""Cut points of a metric at given probabilities: exact (two strategies) and approximate.

Input is *long*: one row per value with columns ``(*groups, metric, value)``. Output is one row
per ``(*groups, metric)`` with a double column per probability (``q20`` for 0.2 ...).

Exact cut points use linear interpolation between order statistics: for ``n`` sorted values
``x0..x(n-1)`` and probability ``p``, ``h = p(n-1)`` and ``q = x[floor h] + (h - floor h) *
(x[floor h + 1] - x[floor h])``; ties are separate values.

* ``aggregate`` uses Spark's exact ``percentile`` aggregate. It keeps one count per *distinct*
  value of a group in a single task, which is right for metrics with a bounded domain
  (recency in days, order counts).
* ``sort`` never holds a group in one task: values are first counted per distinct value
  (partial aggregation), then placed by :func:`weighted_positions`, and only the rows holding
  the wanted order statistics are kept. Use it for nearly-unique metrics such as revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.ranking import weighted_positions

QUINTILE_CUTS = (0.2, 0.4, 0.6, 0.8)


def prob_name(p: float) -> str:
    return f"q{round(p * 100):d}"


def _aggregate_exact(values: DataFrame, groups: list[str], probs) -> DataFrame:
    arr = F.percentile(F.col("value"), list(probs)).alias("_q")
    out = values.groupBy(*groups, "metric").agg(arr)
    return out.select(*groups, "metric",
                      *[F.col("_q")[i].alias(prob_name(p)) for i, p in enumerate(probs)])


def _sorted_exact(values: DataFrame, groups: list[str], probs) -> DataFrame:
    keys = [*groups, "metric"]
    distinct_values = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    placed = weighted_positions(distinct_values, ["value"], tuple(keys), weight="_c")
    # One row per group: the sizes are tiny and safe to broadcast.
    sizes = placed.groupBy(*keys).agg(F.max("pos_end").alias("_n"))
    placed = placed.join(F.broadcast(sizes), keys)
    aggs = [F.first("_n").alias("_n")]
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("_n") - 1)
        covers_lo = (F.col("pos_start") <= lo) & (lo < F.col("pos_end"))
        covers_hi = (F.col("pos_start") <= hi) & (hi < F.col("pos_end"))
        aggs.append(F.max(F.when(covers_lo, F.col("value"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(covers_hi, F.col("value"))).alias(f"_hi{i}"))
    picked = placed.groupBy(*keys).agg(*aggs)
    cols = []
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("_n") - 1)
        frac = h - F.floor(h)
        cols.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(prob_name(p)))
    return picked.select(*keys, *cols)


_IMPLEMENTATIONS = {"aggregate": _aggregate_exact, "sort": _sorted_exact}


def exact_quantiles(values: DataFrame, probs=QUINTILE_CUTS, groups: tuple[str, ...] = (),
                    methods: dict[str, str] | None = None, default: str | None = "sort") -> DataFrame:
    """Exact interpolated cut points per ``(*groups, metric)``.

    ``methods`` maps metric names to ``aggregate`` or ``sort``; metrics not named use ``default``
    (``None`` drops them).
    """
    groups = list(groups)
    methods = dict(methods or {})
    values = values.select(*groups, "metric", F.col("value").cast("double").alias("value"))
    parts = []
    for how, impl in _IMPLEMENTATIONS.items():
        metrics = [m for m, chosen in methods.items() if chosen == how]
        if metrics:
            parts.append(impl(values.filter(F.col("metric").isin(*metrics)), groups, probs))
    if default is not None:
        rest = values.filter(~F.col("metric").isin(*methods)) if methods else values
        parts.append(_IMPLEMENTATIONS[default](rest, groups, probs))
    if not parts:
        raise ValueError("no metric selected")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_quantiles(values: DataFrame, probs=QUINTILE_CUTS, groups: tuple[str, ...] = (),
                     accuracy: int = 10_000) -> DataFrame:
    """Cut points within rank error ``1/accuracy`` from mergeable sketches of bounded size.

    Each returned cut point is a value of the data, so it lies between the group's minimum and
    maximum, and the points come out in probability order.
    """
    groups = list(groups)
    arr = F.percentile_approx(F.col("value").cast("double"), list(probs), accuracy).alias("_q")
    out = values.groupBy(*groups, "metric").agg(arr)
    return out.select(*groups, "metric",
                      *[F.col("_q")[i].cast("double").alias(prob_name(p)) for i, p in enumerate(probs)])
