"""Removal of documents that hold benchmark items.

A passage counts as an item if a window of the document as long as the item has almost the same
word shingles. Windows get a SimHash fingerprint whose shingles weigh more the fewer items hold
them. Fingerprints are looked up in blocks: two that differ in at most ``max_bits`` bits differ
in at most ``max_bits // 4`` in one of four blocks, so the blocks of all items, with all their
variants that near, find every fingerprint within the radius. Each candidate is then verified by
its exact weighted shingle similarity. Only windows that share a shingle with some item are
fingerprinted; the similarity of others is zero.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.llm.common import materialize, prepare_workers, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MAX_BITS = 19
BLOCKS, BLOCK_BITS = 4, 16
#: ASCII white space and signs separate words; texts come in lower case.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Text of the items that are searched for at once, as their index goes to every task. A larger
#: benchmark takes more than one pass over the documents.
BLOCK_BYTES = 32 << 20
#: Stands for items without an id.
NO_ID = -1

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63], np.uint64)


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``words`` words; a shorter text is one shingle, an empty one none."""
    tokens = text.translate(_PLAIN).split()
    if not tokens:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = max(1, len(tokens) - words + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(words, len(tokens))):
        out = (out ^ single[k:k + n]) * _MIX[k % len(_MIX)]
        out ^= out >> np.uint64(29)
    return out


def _held(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class ItemIndex:
    """Benchmark items by fingerprint blocks, with shingle weights for the exact check."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float, max_bits: int, total: int | None = None,
                 shared: dict[int, int] | None = None):
        """``total`` and ``shared`` are the number of all items and of those that hold a shingle, for
        shingles of more than one item; by default ``items`` are all there are."""
        self.similarity, self.max_bits = similarity, max_bits
        self.ids = [item for item, _ in items]
        self.sets = [shingles(text) for _, text in items]
        held = Counter(h for s in self.sets for h in set(s.tolist()))
        held.update({h: n - held[h] for h, n in (shared or {}).items() if h in held})
        # Inverse document frequency over all items; shingles of no item here weigh as the rarest do.
        total = total or len(items)
        self.rarest = float(np.log(1 + total))
        self.weight = {h: float(np.log((1 + total) / n)) + 0.1 for h, n in held.items()}
        self.spread = min(self.weight.values(), default=1.0) / max(self.rarest, *self.weight.values(), 0.1)
        self.known = np.array(sorted(held), np.uint64)
        self.screen = np.zeros(1 << 20, bool)
        self.screen[(self.known & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        sizes = {len(s) for s in self.sets}
        self.by_size = {n: np.unique(np.concatenate([s for s in self.sets if len(s) == n])) for n in sizes - {0}}
        self.counts = [Counter(s.tolist()) for s in self.sets]
        self.prints = [self.fingerprint(s) for s in self.sets]
        near = [0]
        for k in range(1, max_bits // BLOCKS + 1):
            near += [sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), k)]
        self.near = np.array(near, np.uint16)
        self.blocks: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(BLOCKS)]
        for k, point in enumerate(self.prints):
            for block, found in enumerate(self.blocks):
                found[point >> (BLOCK_BITS * block) & 0xFFFF].append(k)
        self.parts = [np.array(sorted(found), np.uint16) for found in self.blocks]

    def fingerprint(self, hashes: np.ndarray) -> int:
        """Weighted majority vote of the shingle hashes, bit by bit."""
        if not len(hashes):
            return 0
        weights = np.array([self.weight.get(h, self.rarest) for h in hashes.tolist()], np.float32)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = weights @ bits.astype(np.float32)
        return int(np.packbits(2 * votes > weights.sum(), bitorder="little").view(np.uint64)[0])

    def candidates(self, point: int) -> set[int]:
        """All items whose fingerprint differs from ``point`` in at most ``max_bits`` bits."""
        out = set()
        for block, found in enumerate(self.blocks):
            part, parts = np.uint16(point >> (BLOCK_BITS * block) & 0xFFFF), self.parts[block]
            if len(parts) > len(self.near):
                keys = self.near ^ part
            else:  # fewer filled blocks than near variants
                keys = parts[np.bitwise_count(parts ^ part) <= self.max_bits // BLOCKS]
            for key in keys.tolist():
                out.update(k for k in found.get(key, ()) if (self.prints[k] ^ point).bit_count() <= self.max_bits)
        return out

    def alike(self, window: Counter, item: int) -> float:
        """Weighted Jaccard similarity of two bags; what the item doesn't hold weighs as the rarest shingles."""
        other = self.counts[item]
        both = sum(self.weight[h] * min(n, other[h]) for h, n in window.items() if h in other)
        total = sum(self.weight[h] * n for h, n in other.items()) + sum(
            (self.weight[h] if h in other else self.rarest) * n for h, n in window.items())
        return both / (total - both) if total > both else 1.0

    def search(self, text: bytes) -> dict[int, float]:
        """Best similarity of each item found in ``text``."""
        hashes = shingles(text)
        maybe = np.flatnonzero(self.screen[(hashes & np.uint64(self.screen.size - 1)).astype(np.int64)])
        hits = maybe[_held(hashes[maybe], self.known)] if len(maybe) else maybe
        found: dict[int, float] = {}
        if not len(hits):
            return found
        for size, known in self.by_size.items():
            # A window alike enough to an item of this size shares many shingles with such items.
            own = hits[_held(hashes[hits], known)]
            size = min(size, len(hashes))
            least = max(1, self._least(size))
            if len(own) < least:
                continue
            marked = np.zeros(len(hashes) + 1, np.int64)
            marked[own + 1] = 1
            marked = np.cumsum(marked)
            starts = np.flatnonzero(marked[size:] - marked[:-size] >= least)
            for start in starts.tolist():
                window = hashes[start:start + size]
                near = self.candidates(self.fingerprint(window))
                bag = Counter(window.tolist()) if near else None
                for item in near:
                    score = self.alike(bag, item)
                    if score >= self.similarity:
                        found[self.ids[item]] = max(score, found.get(self.ids[item], 0.0))
        return found

    def _least(self, size: int) -> int:
        """Fewest shingles shared by windows alike enough, whatever their weights."""
        return int(self.similarity * size * self.spread)


def _lowered() -> Column:
    return F.coalesce(F.lower("text"), F.lit("")).cast("binary")


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(shingles(t.as_py())).view(np.int64) for t in texts], pa.list_(pa.int64()))


def item_indexes(benchmark: DataFrame, similarity: float, max_bits: int) -> Iterator[ItemIndex]:
    """Indexes of all items in blocks of about ``BLOCK_BYTES`` of text. Shingles weigh by all items."""
    items = benchmark.select(F.coalesce("item_id", F.lit(NO_ID)).alias("item_id"), _lowered().alias("text"))
    items = items.where("octet_length(text) > 0")
    size, total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    blocks = max(1, -(-size // BLOCK_BYTES))
    if blocks == 1:
        yield ItemIndex([(r["item_id"], bytes(r["text"])) for r in items.collect()], similarity, max_bits)
        return
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    held = items.select("block", F.explode(_distinct_shingles("text")).alias("shingle"))
    shared = materialize(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.collect_set("block").alias("blocks"))
                         .where("n > 1").select(F.explode("blocks").alias("block"), "shingle", "n"), "shared-shingles")
    for block in range(blocks):
        here = F.col("block") == block
        counts = {r.shingle % (1 << 64): r.n for r in shared.where(here).collect()}
        yield ItemIndex([(r["item_id"], bytes(r["text"])) for r in items.where(here).collect()], similarity, max_bits,
                        total, counts)


def _search(index: Broadcast):
    @F.arrow_udf("map<bigint,double>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([list(index.value.search(t.as_py()).items()) for t in texts],
                        pa.map_(pa.int64(), pa.float64()))
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with ``items``: a map from each benchmark item found to its similarity.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared in lower case, without signs.
    NULL and empty texts and items match nothing; repeated rows are each searched. Items without an
    id are found as item -1. An input column ``items`` is replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    found = None
    for index in item_indexes(benchmark, similarity, max_bits):
        items = _search(spark.sparkContext.broadcast(index))(_lowered())
        if found is None:
            found = docs.withColumn("items", items)
        else:  # the earlier search is stored, so that a task holds one index at a time
            found = materialize(found, "matches").withColumn("items", F.map_concat("items", items))
    return found


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table, one row per document and item."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    matches = benchmark_matches(docs, read_table(spark, root, "benchmark"))
    return matches.select("doc_id", F.explode("items").alias("item_id", "similarity"))
