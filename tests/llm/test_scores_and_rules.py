"""Quality rules, language models and the personal-data tagger."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from memberlens.llm import language_model, personal_data, quality_rules
from tests.llm.conftest import SCHEMA, prose


def test_counts_match_a_plain_loop(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)))
    found = quality_rules.with_counts(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_outliers_go_and_ordinary_documents_stay(spark):
    good = [(k, prose(k, 80 + k % 50), "en", "site", None, None) for k in range(300)]
    junk = [(1000 + k, re.sub(r"(\S+)", r"\1***", prose(k, 90)), "en", "site", None, None) for k in range(12)]
    found = quality_rules.quality_rules(spark.createDataFrame(good + junk, SCHEMA)).select("doc_id", "kept").collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {r[0] for r in junk}


def test_masked_model_prefers_held_out_text_to_shuffled_text():
    texts = [("the cat sat on the mat and the dog lay by the door " * 20).encode()] * 40
    words = Counter(b" ".join(texts).split())
    vocabulary = language_model.Vocabulary([w for w, _ in words.most_common(language_model.FREQUENT_WORDS)])
    net = language_model.new_network()
    for _ in range(8):
        language_model.train(net, *vocabulary.windows(texts)[:2])
    mixed = texts[0].split()
    random.Random(3).shuffle(mixed)
    scores = [language_model._forward(net, *vocabulary.windows([t])[:2])[2].mean() for t in (texts[0], b" ".join(mixed))]
    assert scores[0] > scores[1] + 1


def test_rare_words_with_one_ending_are_told_apart_by_their_neighbours():
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(f"{w} red {a} sky {w} blue {b} sea" for w in words).encode()
             for a, b in (("oaken", "golden"), ("quxoaken", "quxgolden")) for _ in range(20)]
    vocabulary = language_model.Vocabulary([w.encode() for w in [*words, "red", "blue", "sky", "sea", "oaken", "golden"]])
    net = language_model.new_network()
    for _ in range(8):
        language_model.train(net, *vocabulary.windows(texts)[:2])
    for a, b in (("oaken", "golden"), ("quxoaken", "quxgolden")):
        right, wrong = (language_model._forward(net, *vocabulary.windows([f"w1 red {w} sky w1".encode()])[:2])[2].sum()
                        for w in (a, b))
        assert right > wrong + 1


def test_chances_of_all_tokens_sum_to_one_and_spell_every_word():
    rng = np.random.default_rng(1)
    net = language_model.new_network()
    net["out"] = rng.standard_normal(net["out"].shape).astype(np.float32)
    edges = [language_model.EDGE] * 2
    total = 0
    for every in np.array_split(np.arange(language_model.TOKENS), 16):
        rows = np.array([[*edges, 5, token, 7, *edges] for token in every], np.uint16).ravel()
        total += np.exp(language_model._forward(net, rows, 3 + 7 * np.arange(len(every)))[2], dtype=np.float64).sum()
    assert total == pytest.approx(1, abs=1e-3)
    vocabulary = language_model.Vocabulary([b"in", b"side", b"inner", b"sidewalk"])
    words = [b"in", b"side", b"inside", b"i", b"n", b"\xff\x00", b"sidewalks", b"insidewalk"]
    assert len({vocabulary.encode([w]) for w in words} | {vocabulary.encode([b"in", b"side"])}) == len(words) + 1


@pytest.mark.parametrize("shared_words", [1_000_000, 30])
def test_every_word_counts_by_its_share_of_its_class(docs, rows, monkeypatch, shared_words):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared_words)
    # A network that finds both ways of every decision equally likely leaves only their number to differ.
    flat = {k: np.zeros_like(v) for k, v in language_model.new_network().items()}
    monkeypatch.setattr(language_model, "fit_network", lambda texts: flat)
    texts = [(doc_id, (text or "").encode().lower().split()) for doc_id, text, *_ in rows]
    counts = Counter(w for _, words in texts for w in words)
    frequent = [w for w in sorted(counts, key=lambda w: (-counts[w], w)) if counts[w] * shared_words >= counts.total()]
    vocabulary = language_model.Vocabulary(frequent)
    _, near, _, far = language_model.decisions()
    depth = np.count_nonzero(near, axis=1) + np.count_nonzero(far, axis=1)
    expected = [(doc_id, len(words), sum(-np.log(2) * depth[np.frombuffer(vocabulary[w], "<u2")].sum() for w in words))
                for doc_id, words in texts]
    found = language_model.pseudo_likelihood(docs).select("doc_id", "n_tokens", "log_likelihood").collect()
    assert Counter((i, n, round(p, 2)) for i, n, p in found) == Counter((i, n, round(p, 2)) for i, n, p in expected)


def test_email_search_equals_the_whole_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b.c-d@e.f x@y @z.z", "a@b.c@d.e", "a@b.@c.d", "..@a.b.", "x" * 50_000, "é a.b@c.d.é"):
        assert [m.span() for m in pattern.finditer(text)] == list(personal_data._emails(text))


@pytest.fixture(scope="module")
def tagger():
    return personal_data.train_tagger()


def test_tagger_reads_long_addresses_and_secrets_without_digits(tagger):
    # Addresses and password are made up for this test.
    for item in ("maximilian.von.hohenberg-stein [at] uni.edu", "anna.meyer [AT] uni.edu"):
        text = f"{prose(4, 60)} {item} {prose(5, 60)}"
        assert [text[a:b] for a, b, _ in personal_data.tagged_spans(tagger, ["", text])[1]] == [item]
    text = f"{prose(4, 60)} password=hunterhunterhunter {prose(5, 60)}"
    assert [(a, kind) for a, _, kind in personal_data.tagged_spans(tagger, [text])[0]] == [(text.index("password"), "secret")]


def test_windows_left_out_change_no_span(tagger, monkeypatch):
    sentences = [text for text, _ in personal_data.labelled_sentences(60, seed=7)]
    texts = [prose(k, 150) + " " + " ".join(sentences[k:k + 3]) + prose(k + 1, 90 * (k % 3)) for k in range(0, 60, 3)]
    found = personal_data.tagged_spans(tagger, ["", *texts])
    monkeypatch.setattr(personal_data, "_certain", lambda move: np.inf)
    assert found == personal_data.tagged_spans(tagger, ["", *texts])
    assert sum(map(len, found)) > 50


def test_tagger_finds_held_out_spans(tagger):
    held_out = personal_data.labelled_sentences(200, seed=99)
    found = personal_data.tagged_spans(tagger, [text for text, _ in held_out])
    right = sum(len(set(f) & set(spans)) for f, (_, spans) in zip(found, held_out, strict=True))
    assert right > 0.85 * sum(len(spans) for _, spans in held_out)
    assert right > 0.85 * sum(map(len, found))


def test_crf_gradient_matches_differences():
    rng = np.random.default_rng(1)
    e, move = rng.standard_normal((4, 2, 3)), rng.standard_normal((3, 3))
    tags = rng.integers(0, 3, (4, 2))
    loss, de, dmove = personal_data.crf_gradient(e, move, tags)
    e[2, 1, 0] += 1e-5
    assert (personal_data.crf_gradient(e, move, tags)[0] - loss) / 1e-5 == pytest.approx(de[2, 1, 0], abs=1e-3)
    e[2, 1, 0] -= 1e-5
    move[1, 2] += 1e-5
    assert (personal_data.crf_gradient(e, move, tags)[0] - loss) / 1e-5 == pytest.approx(dmove[1, 2], abs=1e-3)
