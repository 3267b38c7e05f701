"""Change detection, compaction and the change log on hand-built rows (made up for the test)."""

from memberlens.operators import history

COLS = "member_id string, category string, rfm_score string, created_on string"


def detect(spark, rows):
    return sorted(tuple(r) for r in history.detect_changes(spark.createDataFrame(rows, COLS)).collect())


def test_category_change_is_logged(spark):
    rows = [("a", "Loyalist", "113", "2021-12-19"), ("a", "Champions", "111", "2021-12-20")]
    assert detect(spark, rows) == [("a", "Champions", "111", "2021-12-20")]


def test_score_change_alone_is_not_logged(spark):
    rows = [("a", "Champions", "111", "2021-12-19"), ("a", "Champions", "112", "2021-12-20")]
    assert detect(spark, rows) == []
    snap = history.latest_by_key(spark.createDataFrame(rows, COLS)).collect()
    assert snap[0]["rfm_score"] == "112"


def test_null_category_change_is_not_logged(spark):
    rows = [("a", None, "111", "2021-12-19"), ("a", "Champions", "111", "2021-12-20")]
    assert detect(spark, rows) == []


def test_new_member_is_logged_and_null_ids_never(spark):
    rows = [("n", None, "000", "2021-12-20"), (None, "Champions", "111", "2021-12-20")]
    assert detect(spark, rows) == [("n", None, "000", "2021-12-20")]


def test_identical_rows_rank_one_and_two(spark):
    rows = [("a", "Champions", "111", "2021-12-20")] * 2
    assert detect(spark, rows) == []


def test_compaction_is_idempotent_and_keeps_one_null_group(spark, sf001):
    from memberlens.sources.tables import read_table
    h = read_table(spark, sf001, "segment_history")
    once = history.latest_by_key(h)
    twice = history.latest_by_key(once)
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)
    assert sum(1 for r in a if r[0] is None) <= 1
    assert a == sorted(map(tuple, history.latest_by_key(h.repartition(5)).collect()), key=repr)


def test_top_two_is_limited_before_the_shuffle(spark, sf001):
    from memberlens.sources.tables import read_table
    plan = history.detect_changes(read_table(spark, sf001, "segment_history"))._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_audit_finds_unlogged_vanished_and_differing_members(spark):
    now = [("same", "Loyalist", "113", "2021-12-20"), ("new", None, "000", "2021-12-20"),
           ("moved", "Champions", "111", "2021-12-20"), ("moved", "Loyalist", "113", "2021-12-19"),
           ("null", None, "111", "2021-12-20"), (None, "Loyalist", "113", "2021-12-20")]
    log = [("same", "Loyalist", "111", "2021-12-01"), ("moved", "Loyalist", "113", "2021-12-19"),
           ("gone", "Champions", "111", "2021-12-02"), ("null", "Loyalist", "113", "2021-12-19")]
    found = history.log_differences(spark.createDataFrame(now * 2, COLS), spark.createDataFrame(log * 2, COLS))
    assert sorted(map(tuple, found.collect())) == [
        ("gone", "not_in_snapshot", None, "Champions"), ("moved", "category_differs", "Champions", "Loyalist"),
        ("new", "not_logged", None, None)]
