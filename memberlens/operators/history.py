"""Segment history: latest rows, change detection, point-in-time state and replay.

Rows of one member are ranked newest first: ``created_on`` descending (ISO text), ties broken
by ``category`` then ``rfm_score``, both descending with NULL after every value. Identical
rows tie completely, so any of them may take a rank and the output does not change.

Two shapes keep hot keys (a test account, or the NULL member id, holding a large share of the
rows) out of a single task:

* the best row per key is an aggregate, ``max(struct(created_on, category, rfm_score))``:
  struct order compares field by field with NULL lowest, which is exactly the rank order, and
  the aggregate is partial per task;
* the best two rows per key use ``row_number() <= 2``, which Catalyst turns into a partial
  top-2 per task before the shuffle (``WindowGroupLimit``), so at most two rows per key and
  task cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import iso, parse_iso_date

ROW_COLUMNS = ["member_id", "category", "rfm_score", "created_on"]


def rank_order():
    return [F.col("created_on").desc_nulls_last(), F.col("category").desc_nulls_last(),
            F.col("rfm_score").desc_nulls_last()]


def _row_struct():
    return F.struct("created_on", "category", "rfm_score")


def latest_by_key(rows: DataFrame, key: str = "member_id") -> DataFrame:
    """The rank-1 row of every key (NULL keys form one more group)."""
    best = rows.groupBy(key).agg(F.max(_row_struct()).alias("_top"))
    return best.select(key, "_top.category", "_top.rfm_score", "_top.created_on")


def top_two(rows: DataFrame, key: str = "member_id") -> DataFrame:
    """Rank-1 and rank-2 rows of every non-NULL key, with ``rank`` 1 or 2."""
    w = Window.partitionBy(key).orderBy(*rank_order())
    return (rows.filter(F.col(key).isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= 2))


def _pairs(rows: DataFrame) -> DataFrame:
    """Per member: the rank-1 row, the rank-2 category and how many of the two exist."""
    ranked = top_two(rows)
    return ranked.groupBy("member_id").agg(
        F.max(F.when(F.col("rank") == 1, _row_struct())).alias("_top"),
        F.max(F.when(F.col("rank") == 2, F.col("category"))).alias("previous_category"),
        F.count(F.lit(1)).alias("_rows"))


def _changed(pairs: DataFrame):
    top = F.col("_top.category")
    prev = F.col("previous_category")
    return (F.col("_rows") == 2) & top.isNotNull() & prev.isNotNull() & (top != prev)


def _out(pairs: DataFrame, *extra) -> DataFrame:
    return pairs.select("member_id", "_top.category", "_top.rfm_score", "_top.created_on", *extra)


def detect_changes(rows: DataFrame) -> DataFrame:
    """Members to log: new ones (a single row) and those whose category changed between their
    rank-2 and rank-1 rows. A change to or from NULL, or of the score alone, logs nothing."""
    pairs = _pairs(rows)
    return _out(pairs.filter((F.col("_rows") == 1) | _changed(pairs)))


def changed_members(rows: DataFrame) -> DataFrame:
    pairs = _pairs(rows)
    return _out(pairs.filter(_changed(pairs)), "previous_category")


def new_members(rows: DataFrame) -> DataFrame:
    pairs = _pairs(rows)
    return _out(pairs.filter(F.col("_rows") == 1))


def log_differences(history: DataFrame, log: DataFrame) -> DataFrame:
    """Members whose last logged segment is not the one that the history gives them.

    Both states come from one aggregation over the two tables, so repeated rows change nothing. A
    NULL category never counts as a difference, as changes to or from it are not logged."""
    rows = (history.withColumn("logged", F.lit(False)).unionByName(log.withColumn("logged", F.lit(True)))
            .filter(F.col("member_id").isNotNull()))
    states = rows.groupBy("member_id").agg(
        F.max(F.when(~F.col("logged"), _row_struct())).alias("now"),
        F.max(F.when(F.col("logged"), _row_struct())).alias("then"))
    issue = (F.when(F.col("then").isNull(), "not_logged").when(F.col("now").isNull(), "not_in_snapshot")
             .when(F.col("now.category") != F.col("then.category"), "category_differs"))
    return states.select("member_id", issue.alias("issue"), F.col("now.category").alias("current_category"),
                         F.col("then.category").alias("logged_category")).filter(F.col("issue").isNotNull())


def state_at(rows: DataFrame, day: str) -> DataFrame:
    """Each non-NULL member's best-ranked row dated on or before ``day``."""
    kept = rows.filter(F.col("member_id").isNotNull() & (F.col("created_on") <= F.lit(iso(day))))
    return latest_by_key(kept)


def transitions(rows: DataFrame, d1: str, d2: str) -> DataFrame:
    """Members per (category at ``d1``, category at ``d2``), for members with a state at ``d2``.

    Both states come from one partial aggregation per member.
    """
    kept = rows.filter(F.col("member_id").isNotNull() & (F.col("created_on") <= F.lit(iso(d2))))
    states = kept.groupBy("member_id").agg(
        F.max(_row_struct()).alias("_s2"),
        F.max(F.when(F.col("created_on") <= F.lit(iso(d1)), _row_struct())).alias("_s1"))
    return (states.select(F.col("_s1.category").alias("from_category"),
                          F.col("_s2.category").alias("to_category"))
            .groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("members")))


def tenure(log: DataFrame, as_of: str) -> DataFrame:
    current = state_at(log, as_of)
    return current.select("member_id", "category", F.col("created_on").alias("since"),
                          F.datediff(F.lit(iso(as_of)).cast("date"), parse_iso_date(F.col("created_on")))
                          .alias("days_in_segment"))


def daily_change_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("created_on", "category").agg(
        F.count_distinct("member_id").alias("members"),
        F.count(F.lit(1)).alias("rows"))


def replay(rows: DataFrame) -> DataFrame:
    """The change log a daily run would have written, replaying the history day by day.

    Each member's best row per day is an aggregate; a row is logged on the member's first day,
    or when its category and the previous day's are both non-NULL and differ. The previous
    state is the member's latest earlier day, whether or not that day was logged. Days per
    member are bounded by the calendar, so the per-member window stays small.
    """
    daily = (rows.filter(F.col("member_id").isNotNull())
             .groupBy("member_id", "created_on")
             .agg(F.max(F.struct("category", "rfm_score")).alias("_d")))
    w = Window.partitionBy("member_id").orderBy("created_on")
    prev = F.lag(F.struct(F.col("_d.category").alias("category")), 1).over(w)
    with_prev = daily.withColumn("_prev", prev)
    logged = (F.col("_prev").isNull()
              | (F.col("_d.category").isNotNull() & F.col("_prev.category").isNotNull()
                 & (F.col("_d.category") != F.col("_prev.category"))))
    return with_prev.filter(logged).select("member_id", "_d.category", "_d.rfm_score", "created_on")
