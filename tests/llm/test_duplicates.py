"""Duplicate removal against brute-force versions on small documents."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from memberlens.llm import line_dedup, passage_dedup, simhash_dedup

SPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def counted(rows) -> Counter:
    return Counter(map(tuple, rows))


def test_repeated_passages_match_a_search_for_every_window(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = []
    for doc_id, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        expected.append((doc_id, len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    found = passage_dedup.repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256")
    assert counted(found.collect()) == counted(expected)
    assert sum(e[2] > 0 for e in expected) > 4


def test_long_and_periodic_texts_have_the_same_anchors_wherever_they_start():
    rng = np.random.default_rng(2)
    body = rng.integers(97, 120, 3000, np.uint8).tobytes() + b"ab" * 500
    ids = [set(passage_dedup.text_anchors(b"x" * shift + body)[0].tolist()) for shift in (0, 777)]
    assert ids[0] <= ids[1]


def test_shared_lines_stay_only_in_the_last_document(docs, rows):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(SPACE))].add((-1 if doc_id is None else doc_id, text))
    expected = []
    for doc_id, text, *_ in rows:
        keep = []
        for line in (text or "").split("\n"):
            key = lower(line.strip(SPACE))
            own = (-1 if doc_id is None else doc_id, text)
            if len(key) < 20 or len(holders[key]) < 3 or max(holders[key], key=lambda h: h[0]) == own:
                keep.append(line)
        n = (text or "").count("\n") + 1
        expected.append((doc_id, None if text is None else "\n".join(keep), n, n - len(keep)))
    found = line_dedup.drop_shared_lines(docs)
    assert set(found.columns) == {*docs.columns, "n_lines", "n_dropped"}
    assert counted(found.select("doc_id", "text", "n_lines", "n_dropped").collect()) == counted(expected)


def test_near_duplicate_groups_match_all_pairs(docs, rows):
    prints = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None)
                for g in group}
    found = simhash_dedup.near_duplicates(docs).select("doc_id", F.lower(F.hex("fingerprint")), "component_id")
    assert counted((a, int(b, 16), c) for a, b, c in found.collect()) == counted(
        (r[0], p, smallest[g]) for r, p, g in zip(rows, prints, group, strict=True))
    assert simhash_dedup.drop_near_duplicates(docs).count() == len(set(group))


def test_bucket_links_connect_all_near_fingerprints():
    rng = np.random.default_rng(4)
    points = np.unique(rng.integers(0, 1 << 12, 400, dtype=np.uint64))
    root = {int(p): int(p) for p in points}
    for a, b in simhash_dedup.near_links(points, 2):
        assert (a ^ b).bit_count() <= 2
        old, new = root[a], root[b]
        root = {k: new if v == old else v for k, v in root.items()}
    near = [(a, b) for a in root for b in root if (a ^ b).bit_count() <= 2]
    assert all(root[a] == root[b] for a, b in near)


def test_empty_tables_give_empty_results(no_docs):
    assert passage_dedup.repeated_passages(no_docs).count() == 0
    assert line_dedup.drop_shared_lines(no_docs).count() == 0
    assert simhash_dedup.drop_near_duplicates(no_docs).count() == 0
