"""Scoring rules on small hand-built tables (member ids and amounts are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from memberlens.operators import metrics, scoring
from memberlens.operators.quantiles import exact_quantiles
from memberlens.sources.tables import MEMBER_ORDERS, MEMBERS

AS_OF, TODAY = "2021-12-20", "2021-12-21"


def members(spark, rows):
    return spark.createDataFrame(rows, MEMBERS)


def order(i, member, amount="10.00", day="2021-12-01", order_type=0, status=15):
    return (i, member, None, None if amount is None else Decimal(amount), order_type, status, day,
            dt.datetime(2021, 12, 1))


def orders(spark, rows):
    return spark.createDataFrame(rows, MEMBER_ORDERS)


def consumer(mid, signup=dt.date(2020, 1, 1), kind="consumer", flag=0):
    return (mid, kind, flag, signup)


def base_of(spark, mem, ords):
    m = metrics.rfm_metrics(orders(spark, ords), members(spark, mem), AS_OF)
    return metrics.rfm_base(members(spark, mem), m, AS_OF, TODAY)


def cuts(spark, values, method):
    df = spark.createDataFrame([("m", float(v)) for v in values], "metric string, value double")
    row = exact_quantiles(df, methods={"m": method}, default=None).collect()[0]
    return [row["q20"], row["q40"], row["q60"], row["q80"]]


@pytest.mark.parametrize("method", ["aggregate", "sort"])
def test_interpolated_cut_points(spark, method):
    assert cuts(spark, [10, 20, 30, 40], method) == pytest.approx([16, 22, 28, 34])


@pytest.mark.parametrize("method", ["aggregate", "sort"])
def test_tied_cut_points(spark, method):
    assert cuts(spark, [1] * 7 + [2, 2, 5], method) == pytest.approx([1, 1, 1, 2])


def test_sort_path_equals_aggregate_on_real_revenue(spark, sf001):
    from memberlens.plans import rfm
    values = scoring.metric_values(rfm.base_for(spark, sf001))
    agg = exact_quantiles(values, methods={"revenue": "aggregate", "recency": "aggregate"}, default=None)
    srt = exact_quantiles(values, methods={"revenue": "sort", "recency": "sort"}, default=None)
    a = {r["metric"]: [r["q20"], r["q40"], r["q60"], r["q80"]] for r in agg.collect()}
    s = {r["metric"]: [r["q20"], r["q40"], r["q60"], r["q80"]] for r in srt.collect()}
    assert a.keys() == s.keys()
    for k in a:
        assert s[k] == pytest.approx(a[k], rel=1e-12)


def test_recency_scores_follow_cut_points(spark):
    mem = [consumer(f"m{i}") for i in range(4)]
    days = ["2021-12-10", "2021-11-30", "2021-11-20", "2021-11-10"]  # recency 10, 20, 30, 40
    ords = [order(i, f"m{i}", day=d) for i, d in enumerate(days)]
    base = base_of(spark, mem, ords)
    scores = {r["member_id"]: r["r_score"] for r in scoring.rfm_scores(base, scoring.rfm_quantiles(base)).collect()}
    assert scores == {"m0": 1, "m1": 2, "m2": 4, "m3": 5}


def test_lone_purchaser_scores_155_promising(spark):
    base = base_of(spark, [consumer("a"), consumer("b")], [order(1, "a")])
    seg = {r["member_id"]: (r["category"], r["rfm_score"])
           for r in scoring.rfm_segments(base, scoring.rfm_quantiles(base)).collect()}
    assert seg["a"] == ("Promising", "155")
    assert seg["b"][1] == "000"


def test_no_purchasers_gives_default_scores(spark):
    base = base_of(spark, [consumer("a"), consumer("b")], [order(1, "zz")])
    seg = scoring.rfm_segments(base, scoring.rfm_quantiles(base)).collect()
    assert sorted(r["rfm_score"] for r in seg) == ["000", "000"]


def test_tenure_bands(spark):
    today = dt.date(2021, 12, 21)
    mem = [consumer(f"d{d}", today - dt.timedelta(days=d)) for d in (-1, 60, 61, 120, 121)] + \
          [("dnull", "consumer", 0, None)]
    base = base_of(spark, mem, [])
    bands = {r["member_id"]: r["category"] for r in base.collect()}
    assert bands == {"d-1": "RNP_60", "d60": "RNP_60", "d61": "RNP_120", "d120": "RNP_120",
                     "d121": "RNP_120+", "dnull": "RNP_120+"}


def test_ineligible_buyers_are_kept_with_default_score(spark):
    mem = [consumer("ok"), consumer("ret", kind="retailer"), ("nul", None, 0, dt.date(2020, 1, 1)),
           consumer("Ret", kind="Retailer")]
    ords = [order(1, "ok"), order(2, "ret"), order(3, "nul"), order(4, "Ret")]
    rows = {r["member_id"]: r["order_count"] for r in base_of(spark, mem, ords).collect()}
    assert rows == {"ok": 1, "ret": 0, "nul": 0, "Ret": 1}


def test_as_of_boundary(spark):
    ords = [order(1, "a", day="2021-12-20"), order(2, "a", day="2021-12-21")]
    row = metrics.rfm_metrics(orders(spark, ords), members(spark, [consumer("a")]), AS_OF).collect()[0]
    assert (row["order_count"], row["diff_in_date"]) == (1, 0)


def test_repeated_order_counts_once_in_frequency_twice_in_revenue(spark):
    ords = [order(1, "a", "10.00"), order(1, "a", "10.00"), order(2, "a", None)]
    row = metrics.rfm_metrics(orders(spark, ords), members(spark, [consumer("a")]), AS_OF).collect()[0]
    assert row["order_count"] == 2
    assert row["total_payable_amount"] == Decimal("20.00")


def test_unmapped_code_keeps_band_or_gets_label(spark):
    # Frequency 4 has no label: build cut points that give member 'x' the code 141.
    base = spark.createDataFrame(
        [("x", Decimal("5.00"), 3, 1, "RNP_120+", "000", AS_OF)],
        "member_id string, total_payable_amount decimal(28,2), order_count bigint, diff_in_date int, "
        "category string, rfm_score string, created_on string")
    q = spark.createDataFrame([("recency", 5.0, 6.0, 7.0, 8.0), ("frequency", 1.0, 4.0, 5.0, 6.0),
                               ("revenue", 1.0, 2.0, 3.0, 4.0)],
                              "metric string, q20 double, q40 double, q60 double, q80 double")
    kept = scoring.rfm_segments(base, q).collect()[0]
    labelled = scoring.rfm_segments(base, q, unmapped_label="Unmapped").collect()[0]
    assert (kept["category"], kept["rfm_score"]) == ("RNP_120+", "141")
    assert (labelled["category"], labelled["rfm_score"]) == ("Unmapped", "141")


def test_scores_are_monotone_and_repartition_invariant(spark, sf001):
    from memberlens.plans import rfm
    base = rfm.base_for(spark, sf001)
    one = {r["member_id"]: r["rfm_score"] for r in scoring.rfm_scores(base, scoring.rfm_quantiles(base)).collect()}
    shuffled = base.repartition(7, "diff_in_date")
    two = {r["member_id"]: r["rfm_score"] for r in scoring.rfm_scores(shuffled, scoring.rfm_quantiles(shuffled)).collect()}
    assert one == two
    rows = scoring.rfm_scores(base, scoring.rfm_quantiles(base)).collect()
    by_recency = sorted(rows, key=lambda r: r["recency"])
    assert all(a["r_score"] <= b["r_score"] for a, b in zip(by_recency, by_recency[1:]))
    by_revenue = sorted(rows, key=lambda r: r["revenue"])
    assert all(a["m_score"] >= b["m_score"] for a, b in zip(by_revenue, by_revenue[1:]))


def test_approximate_cut_points_meet_rank_error(spark, sf001):
    from memberlens.plans import rfm
    base = rfm.base_for(spark, sf001)
    values = scoring.metric_values(base).collect()
    q = {r["metric"]: r for r in scoring.rfm_quantiles(base, approximate=True).collect()}
    for metric in ("recency", "frequency", "revenue"):
        xs = sorted(v["value"] for v in values if v["metric"] == metric)
        n = len(xs)
        for p in (0.2, 0.4, 0.6, 0.8):
            c = q[metric][f"q{int(p * 100)}"]
            assert sum(x < c for x in xs) <= (p + 0.01) * n
            assert sum(x <= c for x in xs) >= (p - 0.01) * n


def test_approximate_distinct_orders_within_bounds(spark, sf001):
    from memberlens.plans import rfm
    exact = {r["member_id"]: r["order_count"] for r in rfm.rfm_metrics(spark, sf001).collect()}
    approx = {r["member_id"]: r["approx_order_count"] for r in rfm.distinct_orders_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    errors = []
    for k, n in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - n) <= max(2, 0.15 * n)
        errors.append(abs(approx[k] - n) / n)
    assert sum(errors) / len(errors) <= 0.05


def test_positions_match_a_full_sort(spark, sf001):
    from memberlens.operators.ranking import with_position
    from memberlens.sources.tables import read_table
    m = read_table(spark, sf001, "members").select(F.col("_id").alias("member_id"))
    got = [(r["position"], r["member_id"]) for r in with_position(m, ["member_id"]).collect()]
    expected = list(enumerate(sorted(r["member_id"] for r in m.collect()), start=1))
    assert sorted(got) == expected


def test_segmentation_plan_stays_on_the_jvm(spark, sf001):
    from memberlens.plans import rfm
    plan = rfm.rfm_segments(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_spark_sql_form_equals_dataframe_form(spark, sf001):
    from memberlens.plans import rfm
    a = sorted(map(tuple, rfm.rfm_base(spark, sf001).collect()), key=repr)
    b = sorted(map(tuple, rfm.rfm_base_sql(spark, sf001).collect()), key=repr)
    assert a == b


def test_grouped_sort_path_equals_aggregate(spark, sf001):
    from memberlens.operators import metrics as m
    from memberlens.sources.tables import read_table
    members, orders = read_table(spark, sf001, "members"), read_table(spark, sf001, "member_orders")
    base = m.rfm_base_multi(members, orders, ["2021-12-18", "2021-12-19", "2021-12-20"])
    values = scoring.metric_values(base, ("created_on",))
    methods = {"recency": "aggregate", "frequency": "aggregate", "revenue": "aggregate"}
    a = exact_quantiles(values, groups=("created_on",), methods=methods, default=None)
    s = exact_quantiles(values, groups=("created_on",), methods={k: "sort" for k in methods}, default=None)
    key = lambda r: (r["created_on"], r["metric"])
    a = {key(r): [r["q20"], r["q40"], r["q60"], r["q80"]] for r in a.collect()}
    s = {key(r): [r["q20"], r["q40"], r["q60"], r["q80"]] for r in s.collect()}
    assert a.keys() == s.keys() and len(a) == 9
    for k in a:
        assert s[k] == pytest.approx(a[k], rel=1e-12)


def test_multi_day_base_equals_single_days(spark, sf001):
    from memberlens.operators import metrics as m
    from memberlens.sources.tables import read_table
    members, orders = read_table(spark, sf001, "members"), read_table(spark, sf001, "member_orders")
    multi = m.rfm_base_multi(members, orders, ["2021-12-14", "2021-12-20"])
    for day, today in (("2021-12-14", "2021-12-15"), ("2021-12-20", "2021-12-21")):
        single = m.rfm_base(members, m.rfm_metrics(orders, members, day), day, today)
        got = sorted(map(tuple, multi.filter(F.col("created_on") == day).collect()), key=repr)
        assert got == sorted(map(tuple, single.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_pass_base_equals_composed_base(spark, folder):
    from tests.conftest import data_dir
    from memberlens.sources.tables import read_table
    root = data_dir(folder)
    members, orders = read_table(spark, root, "members"), read_table(spark, root, "member_orders")
    composed = metrics.rfm_base(members, metrics.rfm_metrics(orders, members, AS_OF), AS_OF, TODAY)
    single = metrics.rfm_base_from_orders(members, orders, AS_OF, TODAY)
    assert sorted(map(tuple, single.collect()), key=repr) == sorted(map(tuple, composed.collect()), key=repr)
