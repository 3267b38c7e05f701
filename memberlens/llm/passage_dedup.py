"""Removal of long passages that occur more than once in the corpus, byte for byte.

A suffix array would put equal strings side by side. Here only equality matters, so suffixes are
kept in buckets, as in bucket-pointer refinement: a first bucket id comes from the next eight
bytes, and the id for twice the length follows from a suffix's own id and that of the suffix as
many bytes later, which the last round has already refined. Ids depend on the text alone, so
every task derives the same ones without exchanging them.

Buckets with one member drop out early, from coarse to fine, each time by counting ids in Spark:

1. Of every window of 400 bytes, only the suffix with the least id is counted, at 128 bytes. Equal
   windows choose the same place, so no repeat is lost.
2. Around the repeated ones, 32 neighbouring windows at a time: what they have in common, and all
   that they cover. If the latter repeats, all 32 do; if the former doesn't, none does.
3. The windows left, at the ends of repeated passages, one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import materialize, prepare_workers, read_table, text_bytes

PASSAGE_BYTES = 400
ANCHOR_BYTES = 128
GROUP = 32
#: Windows worked on at once, which bounds the memory a long text takes.
BLOCK = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)


def _refine(own: np.ndarray, later: np.ndarray, salt: int = 0) -> np.ndarray:
    """Bucket ids from the ids at two offsets."""
    out = own * np.uint64(0x9E3779B97F4A7C15) + (later ^ (later >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    out += np.uint64(salt)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def bucket_ids(text: np.ndarray, length: int) -> np.ndarray:
    """Id of the ``length`` bytes (8 times a power of two) at every offset of ``text``."""
    n = len(text) - 7
    if len(text) < length:
        return np.zeros(0, np.uint64)
    ids = np.lib.stride_tricks.as_strided(text, (n, 8), (1, 1)).copy().view("<u8")[:, 0]
    ids = _refine(ids, ids)
    reach = 8
    while reach < length:
        ids = _refine(ids[:-reach], ids[reach:])
        reach *= 2
    return ids


def _anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``text``, the place with the least id; and the ids."""
    ids = bucket_ids(text, ANCHOR_BYTES)
    width = PASSAGE_BYTES - ANCHOR_BYTES + 1
    keys = (ids & ~_PLACE) | np.arange(len(ids), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(text) - PASSAGE_BYTES + 1
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & _PLACE).astype(np.int64), ids


def _blocks(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Offset and bytes of overlapping parts that have every window once."""
    whole = np.frombuffer(text, np.uint8)
    for at in range(0, len(text) - PASSAGE_BYTES + 1, BLOCK):
        yield at, whole[at:at + BLOCK + PASSAGE_BYTES - 1]


def text_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and places of the suffixes that stand for the windows of ``text``."""
    ids, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for at, part in _blocks(text):
        chosen, found = _anchors(part)
        chosen = chosen[np.r_[True, np.diff(chosen) != 0]]
        ids.append(found[chosen])
        places.append(chosen + at)
    every, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(ids)[first], every


def window_groups(text: bytes, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last windows of all groups around ``repeated`` anchors, with their core and cover ids."""
    lasts = [np.zeros(0, np.int64)]
    for at, part in _blocks(text):
        chosen = _anchors(part)[0] + at
        windows = np.arange(at, at + len(chosen))
        windows, chosen = (x[np.isin(chosen, repeated)] for x in (windows, chosen))
        lasts.append(np.unique(chosen - (chosen - windows) // GROUP * GROUP))
    last = np.unique(np.concatenate(lasts))
    first = last - GROUP + 1
    begin, end = np.maximum(first, 0), np.minimum(last + PASSAGE_BYTES, len(text))
    core = range_ids(text, last, first + PASSAGE_BYTES)
    # How far the text's own ends cut the group is part of what it covers.
    cut = (begin - first) * 1000 + (last + PASSAGE_BYTES - end)
    return last, core, _refine(range_ids(text, begin, end), cut.astype(np.uint64))


def range_ids(text: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Ids of byte ranges of 256 to 512 bytes, from the buckets at 256 bytes of both ends."""
    out = np.zeros(len(begin), np.uint64)
    whole = np.frombuffer(text, np.uint8)
    for at in range(0, len(text), BLOCK):
        own = np.flatnonzero((begin >= at) & (begin < at + BLOCK))
        if len(own):
            ids = bucket_ids(whole[at:at + BLOCK + 512], 256)
            out[own] = _refine(ids[begin[own] - at], ids[end[own] - 256 - at]) + (end - begin)[own].astype(np.uint64)
    return out


def group_windows(text: bytes, lasts: np.ndarray) -> np.ndarray:
    """All windows of the groups that end with ``lasts``."""
    every = np.unique(lasts[:, None] - np.arange(GROUP)[None, :])
    return every[(every >= 0) & (every <= len(text) - PASSAGE_BYTES)]


def removed_ranges(text: bytes, lasts: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the byte ranges that repeated windows cover."""
    every = np.union1d(group_windows(text, lasts), windows).astype(np.int64)
    if not len(every):
        return every, every
    gap = np.flatnonzero(np.diff(every) > PASSAGE_BYTES)
    return every[np.r_[0, gap + 1]], every[np.r_[gap, len(every) - 1]] + PASSAGE_BYTES


def _int_array(values) -> np.ndarray:
    return np.array(values or (), np.int64)


def _per_text(function, names: list[str]):
    """Rows of ``function(text, *lists)``, which returns equally long columns, with their owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                lists = [part.column(k) for k in range(3, part.num_columns)]  # after id, version and text
                rows, found = [], []
                for row, text in enumerate(part.column("text")):
                    columns = function(text.as_py(), *(_int_array(c[row].as_py()) for c in lists))
                    rows.append(np.full(len(columns[0]), row, np.int32))
                    found.append([c.view(np.int64) for c in columns])
                owner = part.select(["doc_id", "version"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*owner.columns, *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))],
                    ["doc_id", "version", *names])
    return run


def _lists(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Values of ``column`` per document; as many as the document has windows at most."""
    return rows.groupBy("doc_id", "version").agg(F.collect_set(column).alias(name))


def _with_lists(texts: DataFrame, lists: DataFrame, how: str = "left") -> DataFrame:
    named = lists.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return texts.join(named.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_id"))
                      & (F.col("version") == F.col("_version")), how).drop("_id", "_version")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` ranges and ``kept_sha256`` of each row.

    ``removed`` lists byte ranges ``begin``, ``end`` that strings of ``PASSAGE_BYTES`` bytes cover
    which start anywhere else too, in the same text or another; ``kept_sha256`` is the digest of the
    other bytes. NULL texts are empty; rows that repeat a text lose all of it if it is long enough.
    """
    prepare_workers(docs.sparkSession)
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long"
    given = docs.select("doc_id", F.xxhash64(text_bytes()).alias("version"), text_bytes().alias("text"))

    anchors = given.mapInArrow(_per_text(text_anchors, ["bucket", "place"]), f"{key}, bucket long, place long")
    anchors = materialize(anchors, "passage-anchors")
    shared = anchors.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    places = _lists(anchors.join(shared, "bucket"), "place", "places")
    # From here on only texts with a repeated anchor are needed; of others, the digest.
    marked = materialize(_with_lists(given, places).select(
        "doc_id", "version", F.when(F.col("places").isNotNull(), F.col("text")).alias("text"), "places",
        F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), "passage-texts")
    texts = marked.where("text IS NOT NULL").select("doc_id", "version", "text", "places")

    groups = materialize(texts.mapInArrow(_per_text(window_groups, ["last", "core", "cover"]),
                                          f"{key}, last long, core long, cover long"), "passage-groups")
    covers = groups.groupBy("core", "cover").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version", "last")).alias("one"))
    covers = materialize(covers, "passage-covers")
    whole = _lists(groups.join(covers.where("n > 1").select("core", "cover"), ["core", "cover"]), "last", "lasts")
    # Where equal cores lie in different covers, one member of each shows its windows.
    mixed = covers.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    shown = _lists(covers.join(mixed, "core").select("one.doc_id", "one.version", "one.last"), "last", "shown")

    def windows(text: bytes, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        every = group_windows(text, lasts)
        return every, range_ids(text, every, every + PASSAGE_BYTES)

    single = materialize(_with_lists(texts.drop("places"), shown, "inner").mapInArrow(
        _per_text(windows, ["window", "bucket"]), f"{key}, window long, bucket long"), "passage-windows")
    again = single.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    ends = _lists(single.join(again, "bucket"), "window", "windows")

    ranges = "removed array<struct<begin:long,end:long>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, digests = [], []
            for text, lasts, own in zip(*(batch.column(c) for c in ("text", "lasts", "windows")), strict=True):
                text = text.as_py()
                begins, stops = removed_ranges(text, _int_array(lasts.as_py()), _int_array(own.as_py()))
                kept = hashlib.sha256()
                for a, b in zip(np.r_[0, stops], np.r_[begins, len(text)], strict=True):
                    kept.update(text[a:b])
                found.append([{"begin": a, "end": b} for a, b in zip(begins.tolist(), stops.tolist(), strict=True)])
                digests.append(kept.hexdigest())
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(found, kind),
                                              pa.array(digests, pa.string())],
                                             ["doc_id", "n_bytes", "removed", "kept_sha256"])

    lists = whole.join(ends.withColumnsRenamed({"doc_id": "_id", "version": "_version"}),
                       F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "full") \
        .select(F.coalesce("doc_id", "_id").alias("doc_id"), F.coalesce("version", "_version").alias("version"),
                "lasts", "windows")
    changed = _with_lists(marked.where("text IS NOT NULL").drop("places", "sha"), lists).mapInArrow(
        cut, f"{key.split(',')[0]}, n_bytes long, {ranges}, kept_sha256 string")
    same = marked.where("text IS NULL").select("doc_id", "n_bytes", F.array().cast(
        "array<struct<begin:long,end:long>>").alias("removed"), F.col("sha").alias("kept_sha256"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return changed.union(same).select("doc_id", "n_bytes", size.alias("n_removed"), "removed", "kept_sha256")


def passage_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, removed bytes and ranges, and the digest of the rest of every document."""
    found = repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
