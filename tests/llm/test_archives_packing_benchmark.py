"""Web archives, packing and benchmark decontamination."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
from tokenizers import Tokenizer

from memberlens.llm import decontamination, packing, warc
from memberlens.session import work_dir
from tests.llm.conftest import prose

DATE = "2024-01-01T00:00:00Z"


def test_archives_round_trip_with_revisits(spark):
    pages = [(1, "http://a/\r\nx y", "same"), (2, None, "same"), (3, "u", ""), (4, "u", None), (5, "é", "é\r\n\r\nWARC/1.1\r\n"),
             (5, "é", "é\r\n\r\nWARC/1.1\r\n"), (None, "u", "same"), (None, "u", "alone")]
    path = work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = warc.read_archives(spark, path).select("page_id", "record_type", "refers_to", "payload_bytes").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("1", "response", None, 4), ("2", "revisit", "1", 4), ("3", "response", None, 0), ("4", "revisit", "3", 0),
        ("5", "response", None, 16), ("5", "response", None, 16), (None, "revisit", "1", 4), (None, "response", None, 5)]))


def test_reader_recovers_after_deliberate_damage():
    records = [warc.build_record(k, "u", prose(k, 50).encode(), None, DATE) for k in range(6)]
    packed = [gzip.compress(r) for r in records]
    packed[2] = packed[2][:60] + b"\x00\x01" + packed[2][62:]
    plain = records[4].replace(b"the", b"THE", 1)
    data = b"".join([*packed[:4], b"garbage", plain, records[5]])
    rows = list(warc.read_records(data))
    assert [r["page_id"] for r in rows if "gap" not in r] == ["0", "1", "3", "5"] or plain == records[4]
    gaps = [(r["offset"], r["length"]) for r in rows if "gap" in r]
    start = len(b"".join(packed[:2]))
    assert gaps[0] == (start, len(packed[2])) and len(gaps) == 2
    assert sum(r["length"] for r in rows) == len(data)


def one_by_one(lengths: list[int], size: int) -> int:
    """Sequences that best-fit decreasing opens when it places each piece by itself."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else size) - length)
    return len(room)


def test_plan_equals_placing_pieces_one_by_one():
    for seed in range(30):
        rng = random.Random(seed)
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 200))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = packing.plan_packing(counts, 50)
        places = []
        ends = np.r_[plan[1:, 0], len(lengths)]
        for (at, length, first, each, offset), end in zip(plan, ends, strict=True):
            places += [(first + k // each, offset + k % each * length, length) for k in range(end - at)]
        places.sort()
        assert sorted(p[2] for p in places) == sorted(lengths)
        for (a, x, n), (b, y, _) in zip(places, places[1:], strict=False):
            assert y == (x + n if a == b else 0)
        assert max(x + n for _, x, n in places) <= 50
        assert len({p[0] for p in places}) == one_by_one(lengths, 50)


def test_word_ids_equal_the_tokenizers_own(docs, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    own = packing.WordIds(open(path, encoding="utf-8").read())
    for text in [r[1] or "" for r in rows] + ["it's 12 3a x<|endoftext|>y É naïve’s “q” ΣΑΣ é ª [a]{b} __"]:
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == ids
    assert packing.pack_documents(docs, path, size=64).where("piece = 0").count() == len(rows)
    assert packing.pack_documents(no_docs, path).count() == 0


def test_benchmark_passages_are_found_and_clean_documents_left(spark, docs, rows, no_docs):
    items = [(k, prose(500 + k, 15 + k)) for k in range(30)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, " ")], "item_id long, text string")
    held = [(k, prose(700 + k, 30) + " (" + text.upper() + "). " + prose(800 + k, 20)) for k, text in items]
    found = decontamination.benchmark_matches(spark.createDataFrame(held, "doc_id long, text string"), benchmark)
    assert all(set(r["items"]) == {r["doc_id"]} for r in found.collect())
    clean = decontamination.benchmark_matches(docs, benchmark)
    assert clean.where("size(items) = 0").count() == len(rows)
    assert decontamination.benchmark_matches(no_docs, benchmark).count() == 0


def test_remembered_words_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 10)
    known = packing._Remembered(len)
    assert [known["x" * n] for n in range(1, 26)] == list(range(1, 26))
    assert len(known) + len(known.earlier) <= 10
    held = set(known)
    assert known["y" * 100_000] == 100_000 and set(known) == held
