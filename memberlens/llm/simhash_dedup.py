"""Near-duplicate documents by SimHash fingerprints and distance tables to reference points.

A 64-bit fingerprint holds, for each bit, the majority vote of the hashes of a text's word
shingles; texts with almost the same shingles differ in few bits. Equal fingerprints collapse
first. The others meet in buckets: with eight blocks of eight bits, two fingerprints at most
``max_bits`` apart agree on all but ``max_bits`` blocks. Within a bucket the distances of every
fingerprint to many reference fingerprints are worked out once. By the triangle inequality, a
pair whose distances to any reference differ by more than ``max_bits`` can't be near, so most
pairs are discarded from that table, and only the rest are compared bit by bit. A bucket holds
distinct fingerprints that agree on at least 64 - 8 * ``max_bits`` bits, so its size has a bound
that doesn't depend on the number of documents.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import materialize, prepare_workers, read_table, text_bytes
from memberlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 8
#: Reference fingerprints: 32 fixed random points.
REFERENCES = np.random.default_rng(17).integers(0, 2**64, 32, dtype=np.uint64)


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text's lower-case word shingles; zero for a text without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        votes += np.ones(len(bits), np.float32).dot(bits.astype(np.float32)).astype(np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(words: int = SHINGLE_WORDS, column: str = "text") -> Column:
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())
    return run(text_bytes(column))


def near_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all near fingerprints of a bucket: at most one less than it holds.

    Pairs are discarded by the largest difference between their reference distances.
    """
    table = np.bitwise_count(points[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    points, table = points[order], table[order]
    root = np.arange(len(points))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    links = []
    for i in range(len(points) - 1):
        close = np.abs(table[i + 1:ends[i]] - table[i]).max(axis=1, initial=0) <= max_bits
        for j in np.flatnonzero(close) + i + 1:
            if int(points[i] ^ points[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                if a != b:
                    root[b] = a
                    links.append((int(points[i]), int(points[j])))
    return links


def _bucket_links(max_bits: int):
    @F.arrow_udf("array<struct<a:long,b:long>>")
    def run(buckets: pa.Array) -> pa.Array:
        out = []
        for bucket in buckets:
            found = near_links(bucket.values.to_numpy().view(np.uint64), max_bits)
            both = np.array(found, np.uint64).reshape(-1, 2).view(np.int64).tolist()
            out.append([{"a": a, "b": b} for a, b in both])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
    return run


def _bucket_masks(max_bits: int) -> list[int]:
    """The bits on which two near fingerprints may agree, one mask per choice of blocks."""
    masks = []
    for left_out in combinations(range(BLOCKS), max_bits):
        mask = (1 << 64) - 1
        for block in left_out:
            mask ^= 0xFF << (8 * block)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` apart."""
    if not 0 <= max_bits < BLOCKS // 2:
        raise ValueError(f"max_bits must be from 0 to {BLOCKS // 2 - 1}")
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(_bucket_masks(max_bits))])
    # A fixed number of partitions: each fingerprint becomes many rows, which two tasks would take long for.
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (points.select("fingerprint").repartition(partitions)
               .select("fingerprint", F.explode(masks).alias("key"))
               .groupBy("key.mask", "key.bits").agg(F.collect_list("fingerprint").alias("bucket"))
               .where(F.size("bucket") > 1))
    return buckets.select(F.explode(_bucket_links(max_bits)("bucket")).alias("link")).select("link.a", "link.b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``version``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, or NULL if none there has an id.
    NULL and empty texts have fingerprint zero and are linked like any other. ``version`` is a
    hash of the text, which tells rows with the same id apart.
    """
    prepare_workers(docs.sparkSession)
    marked = materialize(docs.select("doc_id", F.xxhash64(text_bytes()).alias("version"),
                                     fingerprint(words).alias("fingerprint")), "fingerprints")
    points = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(points, max_bits))
    rooted = materialize(points.join(roots, points["fingerprint"] == roots["node"], "left")
                         .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")),
                         "fingerprint-roots")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "version", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Of rows without any id in their group, and of rows that repeat id and text, one stays.
    """
    found = near_duplicates(docs, words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version"))
    group = F.coalesce("component_id", "fingerprint")
    kept = (found.groupBy(group, F.col("component_id").isNull()).agg(first.alias("kept"))
            .select(F.col("kept.doc_id").alias("id"), F.col("kept.version").alias("of")))
    # The row travels as one column, so that its names meet no others.
    marked = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("own_id"),
                         F.xxhash64(text_bytes()).alias("version"))
    return (marked.join(kept, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left_semi")
            .dropDuplicates(["own_id", "version"]).select("doc.*"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
