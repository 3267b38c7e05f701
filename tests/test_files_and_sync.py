"""File hand-offs, raw upload parsing, sync batching and the daily run (rows built here are made up for the test)."""

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberlens.operators import sync
from memberlens.sources import segment_files, upload_lines
from tests.conftest import data_dir


def _parse_line(line):
    """Independent splitter: a plain character loop over one cleaned line."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields, quoted


def _expected_load(lines):
    import datetime as dt
    import re
    valid, rejected = [], []
    for file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        text = text[1:] if text.startswith("﻿") else text
        if text == "" or text == upload_lines.HEADER:
            continue
        fields, open_quote = _parse_line(text)
        reason = None
        if open_quote:
            reason = "unclosed_quote"
        elif len(fields) != 4:
            reason = "field_count"
        elif fields[0] == "":
            reason = "empty_member"
        elif not re.fullmatch(r"000|[1-5]{3}", fields[2]):
            reason = "bad_score"
        else:
            try:
                ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}", fields[3]) and dt.date.fromisoformat(fields[3])
            except ValueError:
                ok = False
            if not ok:
                reason = "bad_date"
        if reason:
            rejected.append((file_name, line_no, line, reason))
        else:
            valid.append((file_name, line_no, *fields))
    return sorted(valid), sorted(rejected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upload_lines_match_a_character_loop(spark, folder):
    from memberlens.sources.tables import read_table
    root = data_dir(folder)
    lines = read_table(spark, root, "segment_upload_lines")
    exp_valid, exp_rej = _expected_load([tuple(r) for r in lines.collect()])
    assert sorted(map(tuple, upload_lines.valid_rows(lines).collect())) == exp_valid
    assert sorted(map(tuple, upload_lines.rejects(lines).collect())) == exp_rej


def test_csv_round_trip_keeps_text(spark):
    rows = [("a", "Needs Attention", "000", "2021-12-20"), ("b", None, "111", "2021-12-20")]
    df = spark.createDataFrame(rows, segment_files.SEGMENT_ROWS)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    segment_files.write_csv(df, path)
    back = sorted(map(tuple, segment_files.read_csv(spark, path).collect()), key=repr)
    assert back == sorted(rows, key=repr)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "member_id,category,rfm_score,created_on"


def test_payloads_are_the_published_message_shape(spark):
    delta = spark.createDataFrame([("m1", "Champions"), ("m2", None), ("m\"3", "Can not loose")],
                                  "member_id string, new_rfm string")
    got = {r["member_id"]: json.loads(r["message"]) for r in sync.payloads(delta, "crmSync", "abc").collect()}
    assert got["m2"] == {"vendorCode": "abc", "identifier": "m2", "key": "crmSync",
                         "value": {"userId": "m2", "attributes": {"RFM Category": None}}}
    assert got['m"3']["value"]["attributes"]["RFM Category"] == "Can not loose"
    assert list(json.loads(sync.payloads(delta, "k", "v").first()["message"]))[0] == "vendorCode"


def test_batches_cover_every_message_once_with_partial_batches(spark):
    rows = [("hot", "Champions")] * 23 + [(f"m{i}", "Loyalist") for i in range(7)]
    messages = sync.payloads(spark.createDataFrame(rows, "member_id string, new_rfm string"))
    for copies in (4, 10, 1000):
        out = sync.batches(messages, "2021-12-20", 10, copies).collect()
        assert sorted(r["size"] for r in out) == [10, 10, 10]
        assert len({r["batch_id"] for r in out}) == len(out)
        sent = Counter(json.dumps(m, sort_keys=True) for r in out for m in json.loads(r["body"]))
        expected = Counter(json.dumps(json.loads(r["message"]), sort_keys=True) for r in messages.collect())
        assert sent == expected
        again = sync.batches(messages.repartition(4), "2021-12-20", 10, copies).collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, out))
    sizes = sorted(r["size"] for r in sync.batches(messages, "2021-12-20", 7).collect())
    assert sizes == [2, 7, 7, 7, 7]


def test_long_batch_numbers_stay_whole_in_the_id(spark):
    """Made-up messages: one repeated so often that batch numbers get seven digits."""
    message = spark.range(1_000_003).selectExpr("'m' as member_id", "'{}' as message")
    ids = sync.batches(message, "2021-12-20", 1).select("batch_id")
    assert ids.distinct().count() == 1_000_003
    assert ids.filter(F.col("batch_id") == "2021-12-20-1000002").count() == 1


def test_delivery_retries_then_fails(spark):
    class Flaky:
        def __init__(self, folder, failures):
            self.folder, self.failures = folder, failures

        def send(self, batch_id, body):
            marker = os.path.join(self.folder, batch_id + ".tries")
            tries = int(open(marker).read()) if os.path.exists(marker) else 0
            with open(marker, "w") as fh:
                fh.write(str(tries + 1))
            if tries < self.failures:
                raise IOError("endpoint unavailable")
            return 200

    batches = spark.createDataFrame([("b1", 1, "[]")], "batch_id string, size int, body string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = sync.deliver(batches, Flaky(folder, 2), retries=3, backoff=0.0).collect()
    assert (out[0]["status"], out[0]["attempts"]) == (200, 3)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception):
        sync.deliver(batches, Flaky(folder, 10), retries=2, backoff=0.0).collect()


def test_http_transport_posts_the_body_with_its_headers(monkeypatch):
    sent = []

    class Answer:
        def __init__(self, status):
            self.status = status

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return False

    def answer(status):
        return lambda request, timeout: sent.append((request, timeout)) or Answer(status)

    # A made-up address and key; nothing is sent.
    transport = sync.HttpTransport("https://crm.example/messages", "not-a-key", timeout=3, headers={"X-Team": "crm"})
    monkeypatch.setattr(sync.urllib.request, "urlopen", answer(202))
    assert transport.send("2021-12-20-000001", '[{"é": 1}]') == 202
    request, timeout = sent[0]
    assert (request.full_url, request.method, request.data, timeout) == (
        "https://crm.example/messages", "POST", '[{"é": 1}]'.encode(), 3)
    headers = {k.lower(): v for k, v in request.header_items()}
    assert headers == {"content-type": "application/json", "accept": "*/*", "apikey": "not-a-key",
                       "idempotency-key": "2021-12-20-000001", "x-team": "crm"}
    monkeypatch.setattr(sync.urllib.request, "urlopen", answer(302))
    with pytest.raises(IOError, match="302"):
        transport.send("2021-12-20-000002", "[]")


def test_outbox_holds_every_batch_and_needs_a_known_file_system(spark):
    batches = spark.createDataFrame([("b1", 1, '["x"]'), ("b2", 2, '["é","z"]')], "batch_id string, size int, body string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        outcome = sync.deliver_to(batches, sync.Outbox(f"{folder}/outbox"), f"{folder}/outcome")
        assert sorted(map(tuple, outcome.collect())) == [("b1", 1, 200, 1), ("b2", 2, 200, 1)]
        assert {r.batch_id: r.body for r in spark.read.json(f"{folder}/outbox").collect()} == {
            "b1": '["x"]', "b2": '["é","z"]'}
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        sync.deliver_to(batches, sync.Outbox("nowhere://outbox"), f"{folder}/outcome")


def test_daily_run_rerun_equals_a_clean_run(spark, sf0001):
    from memberlens.plans import daily
    from memberlens.sources.tables import read_table
    clean_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = sorted(map(tuple, daily.daily_segment_run(spark, sf0001, store_root=clean_root).collect()))
    rerun_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rerun = sorted(map(tuple, daily.daily_run_rerun(spark, sf0001, store_root=rerun_root).collect()))
    assert rerun == clean and len(clean) == len(set(clean))
    snap = lambda root: sorted(map(tuple, daily.SegmentStore(spark, root).snapshot("2021-12-21").collect()), key=repr)
    assert snap(clean_root) == snap(rerun_root)
    outbox = lambda root: {r.batch_id: r.body for r in spark.read.json(f"{root}/outbox/2021-12-21").collect()}
    assert outbox(clean_root) == outbox(rerun_root)
    total = sum(len(json.loads(b)) for b in outbox(clean_root).values())
    assert total == len(clean)
    with pytest.raises(ValueError):
        daily.run_daily(spark, sf0001, clean_root, "2021-12-15")
