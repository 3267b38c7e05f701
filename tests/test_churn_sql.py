"""Churn table jobs against SQL that states their results, and small cases of encoding and scoring."""

import pytest

from memberlens.operators import churn_profile, models
from memberlens.plans import churn, churn_sql, history, rfm
from memberlens.sources import segment_files
from memberlens.sources.tables import SEGMENT_ROWS
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("column_profile", churn_sql.COLUMN_PROFILE_SQL),
    ("duplicate_check", churn_sql.DUPLICATE_CHECK_SQL),
    ("duplicate_groups", churn_sql.DUPLICATE_GROUPS_SQL),
    ("categorical_values", churn_sql.CATEGORICAL_VALUES_SQL),
    ("normalize_categories", churn_sql.NORMALIZE_CATEGORIES_SQL),
    ("churn_cleaning", churn_sql.CHURN_CLEANING_SQL),
    ("churn_rate_by_level", churn_sql.CHURN_RATE_BY_LEVEL_SQL),
    ("table_preview", churn_sql.TABLE_PREVIEW_SQL),
    ("train_test_split", churn_sql.TRAIN_TEST_SPLIT_SQL),
    ("preprocessing_stats", churn_sql.PREPROCESSING_STATS_SQL),
    ("impute_mean", churn_sql.IMPUTE_MEAN_SQL),
    ("standardize", churn_sql.STANDARDIZE_SQL),
    ("majority_baseline", churn_sql.MAJORITY_BASELINE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_result_sql(spark, name, sql, folder):
    root = data_dir(folder)
    assert_same(getattr(churn, name)(spark, root), root, sql)


def test_profile_of_a_small_table(spark):
    rows = [(1, 0, "a", 1.0), (2, 0, "a", 1.0), (3, 1, None, float("nan")), (4, 1, None, None)]
    df = spark.createDataFrame(rows, "CustomerID long, Churn int, kind string, x double")
    assert sorted(map(tuple, churn_profile.column_profile(df).collect())) == [
        ("Churn", "numeric", 0, 4), ("kind", "categorical", 2, 4), ("x", "numeric", 2, 4)]
    assert churn_profile.duplicate_check(df).first() == (True, 2)
    assert sorted(map(tuple, churn_profile.duplicate_groups(df).collect())) == [(1, 2, [1, 2]), (3, 2, [3, 4])]
    assert sorted(map(tuple, churn_profile.churn_rate_by_level(df).collect()), key=repr) == [
        ("kind", "a", 2, 0, 0.0), ("kind", None, 2, 2, 1.0)]


def test_levels_are_numbered_in_alphabetical_order(spark):
    root = data_dir("sf0.001")
    found = {(r.column, r.level): (r.level_index, r.levels) for r in churn.one_hot(spark, root).collect()}
    for column in {c for c, _ in found}:
        levels = sorted(level for c, level in found if c == column)
        assert [found[column, level] for level in levels] == [(k, len(levels)) for k in range(len(levels))]


def test_predictions_agree_with_the_training_report(spark):
    root = data_dir("sf0.001")
    scored = churn.churn_predictions(spark, root)
    assert scored.filter("(probability > 0.5) <> (prediction = 1)").count() == 0
    report = {r.split: r for r in churn.churn_training_run(spark, root).collect()}
    for r in models.accuracy_by_split(scored).collect():
        assert (r.rows, r.accuracy) == (report[r.split].rows, pytest.approx(report[r.split].accuracy))


def test_uploaded_customers_are_scored_by_the_tuned_model(spark):
    root = data_dir("sf0.001")
    scored = churn.churn_scoring(spark, root)
    assert scored.count() == churn.workbook_ingest(spark, root).count() > 0
    assert scored.filter("probability < 0 or probability > 1 or (probability > 0.5) <> (prediction = 1)").count() == 0


def test_json_lines_keep_unusual_text(spark, tmp_path):
    rows = [('a"b\\c', "é\n\t", "000", "2021-12-20"), (" x ", None, "111", "2021-12-20"), ("", "null", "1", "")]
    segment_files.write_json_lines(spark.createDataFrame(rows, SEGMENT_ROWS), f"{tmp_path}/rows")
    back = segment_files.read_json_lines(spark, f"{tmp_path}/rows")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_a_loaded_day_replaces_older_rows_of_the_snapshot(spark):
    from memberlens.operators.history import latest_by_key
    old = [("a", "Loyalist", "113", "2021-12-19"), ("b", "Loyalist", "113", "2021-12-21")]
    new = [("a", "Champions", "111", "2021-12-20"), ("b", "Champions", "111", "2021-12-20"), ("c", None, "000", "2021-12-20")]
    merged = latest_by_key(spark.createDataFrame(old + new, SEGMENT_ROWS))
    assert {r.member_id: r.category for r in merged.collect()} == {"a": "Champions", "b": "Loyalist", "c": None}
    assert history.latest_snapshot(spark, data_dir("odd")).groupBy("member_id").count().filter("count > 1").count() == 0


def test_approximate_scores_are_close_to_the_exact_ones(spark):
    root = data_dir("sf0.01")
    both = rfm.rfm_scores(spark, root).select("member_id", "r_score", "f_score", "m_score").join(
        rfm.rfm_scores_approx(spark, root).selectExpr("member_id", "r_score as r", "f_score as f", "m_score as m"), "member_id")
    total = both.count()
    assert both.filter("abs(r - r_score) + abs(f - f_score) + abs(m - m_score) > 1").count() < 0.01 * total
