"""Byte-level BPE against the tokenizer library, and the round trip from text to ids and back."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from memberlens.llm import byte_tokens
from memberlens.llm.byte_tokens import decode_tokens, encode_texts, token_round_trip
from tests.llm.conftest import prose

TEXTS = [
    None, "", " ", "  \n ", "a  b   c \n d\n\n  e ", "x\t y\t\tz  ", "\x1c \x1d a\x1f  b", "don't we'll I'M 's",
    "1234 56 ½ ²", "日本語 テキスト　です", "👍🏽 ok", "\u0085   x", "\xa0　 　z", "᠎ a ​ b", "\x00 \x00",
    "<|endoftext|>", "é" * 900, "ab" * 300, "a" * 50_000, prose(5, 4000), "word " * 20_000,
    "".join(random.Random(4).choices("abcdefghijklmnop", k=700)),
]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=byte_tokens.WORD.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file, library):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, TEXTS[3]), (None, "x")], "doc_id long, text string")
    encoded = encode_texts(docs.withColumn("ids", docs.doc_id).repartition(3), rank_file, with_content=True)
    rows = encoded.collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "x" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert bytes(row.content) == text.encode()
    assert sorted(bytes(r.content) for r in decode_tokens(encoded, rank_file).collect()) == sorted(
        bytes(r.content) for r in rows)


def test_forgetting_words_changes_nothing(spark, rank_file, library, monkeypatch):
    monkeypatch.setattr(byte_tokens, "REMEMBERED", 100)
    monkeypatch.setattr(byte_tokens, "QUERY_BYTES", 50)
    with open(rank_file, encoding="ascii") as file:
        tokens = byte_tokens.ByteTokens(file.read())
    for k in range(4):
        texts = [prose(seed, 60) for seed in range(k, k + 3)]
        ids = tokens.encode(byte_tokens.pa.array([t.encode() for t in texts], byte_tokens.pa.binary()))
        assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == library.encode_ordinary_batch(texts)


def test_unknown_ids_decode_to_nothing(spark, rank_file):
    ids = np.array([65, 10**6, 4 * 10**9], "<u4").tobytes()
    df = spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids binary")
    found = {row.doc_id: bytes(row.content) for row in decode_tokens(df, rank_file).collect()}
    assert len(found[1]) == 1 and found[2] == b""


def test_digests_of_a_table(spark, library, tmp_path):
    rows = [(k, text) for k, text in enumerate(TEXTS[:12])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = set()
    for k, text in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        expected.add((k, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                      hashlib.sha256((text or "").encode()).hexdigest()))
    assert set(map(tuple, token_round_trip(spark, str(tmp_path)).collect())) == expected


def test_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(docs, rank_file), rank_file).collect() == []
