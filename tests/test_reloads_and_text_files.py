"""Loads, exports and the daily log on inputs that are empty, repeated or hold unusual text."""

from __future__ import annotations

import pytest

from memberlens.operators import sync
from memberlens.plans import daily, files
from memberlens.session import work_dir
from memberlens.sources import segment_files

LINES = "file_name string, line_no long, line string"
GOOD, BAD = "m1,Champions,111,2021-12-19", "m1,Champions,999,2021-12-19"


@pytest.mark.parametrize("line,loaded,rejected", [(GOOD, 1, 0), (BAD, 0, 1), (GOOD + "\r", 1, 0), (GOOD + "\r\r", 0, 1)])
def test_loads_where_all_lines_are_of_one_kind(spark, line, loaded, rejected):
    target = work_dir(spark, "load-test")
    lines = spark.createDataFrame([("20211219", 1, line)], LINES)
    report = files.load_segment_lines(spark, lines, target + "/history", target + "/quarantine")
    assert (report.loaded, report.rejected, report.table_rows) == (loaded, rejected, loaded)


def test_a_corrected_file_replaces_its_rejects(spark):
    target = work_dir(spark, "load-test")
    for line, expected in ((BAD, (0, 1)), (GOOD, (1, 0)), (BAD, (0, 1))):
        lines = spark.createDataFrame([("a.csv", 1, line)], LINES)
        report = files.load_segment_lines(spark, lines, target + "/history", target + "/quarantine")
        assert (report.loaded, report.rejected) == expected


def test_csv_keeps_unusual_text(spark):
    rows = [(" a ", 'say "hi"', "000", "2021-12-20"), ("b\nc", "", "111", None), ("d,e", None, "\\", "x")]
    df = spark.createDataFrame(rows, "member_id string, category string, rfm_score string, created_on string")
    path = work_dir(spark, "csv-test")
    segment_files.write_csv(df, path)
    assert sorted(map(tuple, segment_files.read_csv(spark, path).collect())) == sorted(rows)


def test_an_empty_rerun_empties_the_days_log(spark):
    store = daily.SegmentStore(spark, work_dir(spark, "store-test"))
    rows = spark.createDataFrame([("m1", "Champions", "111", "2021-12-20")],
                                 "member_id string, category string, rfm_score string, created_on string")
    store.write_log_day(rows, "2021-12-20")
    assert store.log_day("2021-12-20").count() == 1
    store.write_log_day(rows.where("false"), "2021-12-20")
    assert store.log_day("2021-12-20").count() == 0


def test_long_batch_numbers_stay_whole(spark):
    padded = spark.createDataFrame([(7,), (1_000_000,), (1_000_001,)], "n long").select(sync._padded("n", 6))
    assert [r[0] for r in padded.collect()] == ["000007", "1000000", "1000001"]
