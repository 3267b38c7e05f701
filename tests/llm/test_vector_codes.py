"""Vector compression against a plain version with Python's integers."""

import hashlib
import math
import random

import pytest

from memberlens.llm.vector_codes import compress_vectors, vector_codes_digest

SCHEMA = "vec_id long, embedding array<float>, label int, row string, codes int"


def plain(vectors, parts, entries, rounds, scale=4096):
    """Codes and error by id, and the codebooks; ``vectors`` is a list of (id, components)."""
    size = len(vectors[0][1]) // parts
    cut = {k: [[math.floor(scale * x) for x in v[p * size:(p + 1) * size]] for p in range(parts)] for k, v in vectors}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(assign(v[p], book)[1], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k], strict=True)] if k in members else entry
                        for k, entry in enumerate(book)]
    best = {k: [assign(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: ([n for _, n in b], sum(d for d, _ in b)) for k, b in best.items()}, books


def points(n, size, seed=3, spread=0.2):
    rng = random.Random(seed)
    # Quarters are exact in single precision; a few points make up half of all rows.
    near = [[round(rng.gauss(0, spread) * 1024) / 1024 for _ in range(size)] for _ in range(5)]
    return [(k, near[k % 5] if k % 2 else [round(rng.gauss(0, spread) * 1024) / 1024 for _ in range(size)])
            for k in rng.sample(range(10 * n), n)]


def result(df, books):
    return ({r.vec_id: (r.codes, r.error) for r in df.collect()},
            [[[int(x) for x in entry] for entry in book] for book in books])


@pytest.mark.parametrize("n, parts, entries, rounds", [(300, 8, 16, 6), (40, 3, 4, 2), (5, 2, 16, 3)])
def test_codes_and_codebooks_equal_the_plain_version(spark, n, parts, entries, rounds):
    vectors = points(n, 4 * parts)
    df = spark.createDataFrame([(k, v, 1, "x", 7) for k, v in vectors], SCHEMA).repartition(5)
    assert result(*compress_vectors(df, (), parts, entries, rounds)) == plain(vectors, parts, entries, rounds)


def test_very_large_components_are_exact(spark):
    vectors = [*points(30, 4), (900, [2.0**40, 0.0, -3.5, 1.0]), (901, [2.0**40, 1.0, 2.0**30, -1.0])]
    df = spark.createDataFrame([(k, v, 1, "x", 7) for k, v in vectors], SCHEMA)
    codes, books = plain(vectors, 2, 4, 3)
    codes = {k: (c, min(e, 2**63 - 1)) for k, (c, e) in codes.items()}
    assert result(*compress_vectors(df, (), 2, 4, 3)) == (codes, books)


def test_unusable_vectors_are_left_out_and_repeated_rows_stay(spark):
    vectors = points(20, 8)
    inf, nan = float("inf"), float("nan")
    bad = [None, [], [1.0] * 7, [1.0] * 7 + [None], [nan] * 8, [1.0] * 7 + [-inf]]
    rows = [(k, v, None, "x", 7) for k, v in vectors] + [(1000 + k, v, 1, None, None) for k, v in enumerate(bad)]
    df, _ = compress_vectors(spark.createDataFrame([*rows, rows[3]], SCHEMA), keep=("label",), parts=4)
    found = df.collect()
    assert df.columns == ["vec_id", "label", "codes", "error"]
    assert sorted(r.vec_id for r in found) == sorted([k for k, _ in vectors] + [rows[3][0]])


def test_empty_table(spark):
    df, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert df.collect() == [] and books == []


def test_digest_of_a_table(spark, tmp_path):
    vectors = points(60, 16)
    rows = [(k, v, None if k % 3 == 0 else k % 3, "x", 7) for k, v in vectors]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, books = plain(vectors, 8, 16, 6)
    entries = ",".join(str(x) for book in books for entry in book for x in entry)
    by_label = {}
    for k, _ in vectors:
        by_label[k % 3] = by_label.get(k % 3, 0) + codes[k][1]
    expected = {(k, "".join(f"{c:02x}" for c in codes[k][0]), codes[k][1], by_label[k % 3],
                 hashlib.sha256(entries.encode()).hexdigest()) for k, _ in vectors}
    assert set(map(tuple, vector_codes_digest(spark, str(tmp_path)).collect())) == expected
