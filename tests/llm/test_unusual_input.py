"""Unusual tables and texts that the corpus jobs must take: clashing names, missing ids, damage, odd numbers."""

import pytest
from pyspark.sql import functions as F

from memberlens.llm import decontamination, personal_data, warc
from memberlens.llm.decontamination import benchmark_matches
from memberlens.llm.line_dedup import drop_shared_lines
from memberlens.llm.quality_rules import quality_rules
from memberlens.llm.simhash_dedup import drop_near_duplicates
from tests.llm.conftest import prose

CLASHES = ["_id", "_own", "_keep", "_words", "_version", "_group", "m0", "l00", "v0", "d2", "group", "salt", "doc",
           "version", "keep", "id", "of", "own_id", "changed", "n", "scale", "limit", "row"]


@pytest.mark.parametrize("job", [drop_shared_lines, drop_near_duplicates, quality_rules])
def test_extra_columns_of_any_name_survive(docs, job):
    plain = job(docs)
    clashing = job(docs.withColumns({c: F.lit(k) for k, c in enumerate(CLASHES)}))
    assert set(CLASHES) <= set(clashing.columns)
    first = clashing.first()
    assert [first[c] for c in CLASHES] == list(range(len(CLASHES)))
    key = lambda df: sorted(map(repr, df.select("doc_id", "text").collect()))
    assert key(clashing) == key(plain)


def test_items_without_id_are_found_too(spark):
    docs = spark.createDataFrame([(1, "x " * 9 + prose(3, 40)), (2, prose(4, 60))], "doc_id long, text string")
    items = spark.createDataFrame([(None, prose(3, 40)), (None, None), (7, "")], "item_id long, text string")
    found = {r.doc_id: set(r["items"]) for r in benchmark_matches(docs, items).collect()}
    assert found == {1: {decontamination.NO_ID}, 2: set()}


def test_a_benchmark_searched_in_blocks_gives_the_same_matches(spark, monkeypatch):
    items = [(k, prose(100 + k // 2, 30) + " " + prose(200 + k, 25)) for k in range(12)]
    texts = [(k, prose(k, 50) + " " + items[k][1] + " " + prose(50 + k, 20)) for k in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([*texts, (99, prose(77, 300))], "doc_id long, text string")
    found = lambda: {r.doc_id: {k: round(v, 9) for k, v in r["items"].items()}
                     for r in benchmark_matches(docs, benchmark).collect()}
    together = found()
    assert all(k in together[k] for k in range(12)) and together[99] == {}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 900)
    assert found() == together


def test_altered_copies_of_items_are_found(spark):
    items = [(k, prose(300 + k, 60)) for k in range(20)]
    texts = []
    for k, text in items:
        words = text.split()
        words[k % 50 + 5] = "changed"   # at most five of 56 shingles differ
        texts.append((k, prose(k, 30) + " " + " ".join(words) + " " + prose(70 + k, 30)))
    matches = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"),
                                spark.createDataFrame(items, "item_id long, text string"))
    assert all(r.doc_id in r["items"] for r in matches.collect())


def test_reading_goes_on_after_a_record_with_a_negative_length():
    good = warc.build_record(1, "https://site.example/", b"text", None, "2021-01-01T00:00:00Z")
    # A deliberately damaged record.
    bad = good.replace(b"Content-Length: ", b"Content-Length: -", 1)
    found = list(warc.read_records(bad + good))
    assert [r.get("page_id") for r in found if "gap" not in r] == ["1"]
    assert sum(r["length"] for r in found) == len(bad + good)


def test_numbers_with_thousands_of_zeros():
    zeros = "0" * 5000
    text = f"at {zeros}10.{zeros}.255.{zeros}1 or {zeros}256.1.1.1"
    assert [kind for _, _, kind in personal_data.pattern_spans(text)] == ["ip"]


def test_small_groups_keep_ordinary_documents(spark):
    rows = [(k, prose(k, 80 + k), "en", f"s{k % 40}") for k in range(120)]
    odd = (500, " ".join("# $ % & | < >".split() * 40), "en", "s1")
    judged = quality_rules(spark.createDataFrame([*rows, odd], "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {500}
    few = quality_rules(spark.createDataFrame(rows[:3], "doc_id long, text string, lang string, source string"))
    assert few.where("kept").count() == 3
