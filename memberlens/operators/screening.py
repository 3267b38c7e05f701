"""Screening of numeric features: rows with outliers and features that repeat one another."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.operators.features import MeanImputeScalerModel

#: A scaled value further than this from 0 is an outlier.
OUTLIER = 3.0
#: Absolute correlation from which on the later of two features is redundant.
REDUNDANT = 0.9


def correlations(rows: DataFrame, columns: list[str]) -> dict[frozenset[str], float]:
    """Pearson's correlation of each pair of ``columns``, in one pass; none for a constant column."""
    pairs = list(combinations(columns, 2))
    found = rows.agg(*[F.min(c).alias(f"min_{c}") for c in columns], *[F.max(c).alias(f"max_{c}") for c in columns],
                     *[F.stddev_pop(c).alias(f"std_{c}") for c in columns],
                     *[F.covar_pop(a, b).alias(f"cov_{k}") for k, (a, b) in enumerate(pairs)]).first()
    varies = {c for c in columns if found[f"min_{c}"] != found[f"max_{c}"] and found[f"std_{c}"]}
    return {frozenset((a, b)): found[f"cov_{k}"] / (found[f"std_{a}"] * found[f"std_{b}"])
            for k, (a, b) in enumerate(pairs) if {a, b} <= varies}


def redundant_columns(columns: list[str], found: dict[frozenset[str], float]) -> set[str]:
    """Columns that strongly correlate with an earlier one which itself stays."""
    staying: list[str] = []
    for c in columns:
        if all(abs(found.get(frozenset((c, other)), 0.0)) < REDUNDANT for other in staying):
            staying.append(c)
    return set(columns) - set(staying)


def screen(train: DataFrame, scaler: MeanImputeScalerModel) -> tuple[DataFrame, DataFrame]:
    """A report with one row per numeric feature, and the training rows and columns that stay.

    Rows with an outlier in any feature go; correlations are those of the other rows, with missing
    values filled by the training mean. Of two equal features the first one stays."""
    columns = scaler.input_cols
    outlying = {c: F.abs(scaler.scaled(c)) > OUTLIER for c in columns}
    outliers = train.agg(*[F.count_if(outlying[c]).alias(c) for c in columns]).first()
    kept = train.filter(~F.array_contains(F.array(*outlying.values()), True))
    found = correlations(kept.select(*[scaler.imputed(c).alias(c) for c in columns]), columns)
    redundant = redundant_columns(columns, found)
    report = []
    for c in columns:
        others = {other: found[frozenset((c, other))] for other in columns if frozenset((c, other)) in found}
        closest = max(others, key=lambda other: abs(others[other]), default=None)
        report.append((c, outliers[c], closest, others.get(closest), c in redundant))
    return (train.sparkSession.createDataFrame(
        report, "column string, outliers bigint, correlated_with string, correlation double, redundant boolean"),
        kept.drop(*redundant))
