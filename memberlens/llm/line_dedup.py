"""Removal of lines that many documents share, such as menus, notices and license texts.

Each long enough line becomes a hash with its document and its places there. The hashes are
sorted over the whole corpus by range partitioning, the largest document id first, so one pass
over a sorted slice sees the first holder of a line, which keeps it, and then all others, which
lose it. A line that a third of all documents hold spreads over as many slices as it fills;
neighbouring slices exchange a few hashes at their borders. What comes back is a compressed
bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.llm.common import prepare_workers, read_table, text_bytes
from memberlens.session import checkpoint_root

MIN_CHARS = 20
MIN_DOCS = 3


def _line_keys(text: bytes, min_chars: int) -> dict[int, list[int]]:
    """Places of every long enough line by the hash of its trimmed, ASCII-lowered form."""
    places: dict[int, list[int]] = {}
    for i, line in enumerate(text.split(b"\n")):
        key = line.strip().lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars
                                      or len(key.decode("utf-8", "replace")) >= min_chars):
            places.setdefault(xxhash.xxh64_intdigest(key) - (1 << 63), []).append(i)
    return places


def _entries(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, rows, places, n_lines = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                for key, found in _line_keys(text, min_chars).items():
                    lines.append(key)
                    rows.append(row)
                    places.append(found)
                    n_lines.append(text.count(b"\n") + 1)
            owner = batch.select(["doc_id", "version"]).take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.int64()), *owner.columns, pa.array(places, pa.list_(pa.int32())),
                 pa.array(n_lines, pa.int32())],
                ["line", "doc_id", "version", "places", "n_lines"])
    return run


def _borders(size: int):
    """The first and last ``size`` hashes of each slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = [], []
        for batch in batches:
            lines = batch.column("line")
            if len(first) < size:
                first += lines.slice(0, size - len(first)).to_pylist()
            last = (last + lines.slice(max(0, len(lines) - size)).to_pylist())[-size:]
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array([TaskContext.get().partitionId()], pa.int32()),
             "first": pa.array([first], pa.list_(pa.int64())),
             "last": pa.array([last], pa.list_(pa.int64()))})
    return run


def _dropped(before: dict[int, list[int]], after: dict[int, list[int]], min_docs: int):
    """Rows of a sorted slice whose line has an earlier holder and ``min_docs`` holders in all.

    Whether a line has so many shows within ``min_docs`` rows around it, so batches pass one by one."""
    def marked(batch: pa.RecordBatch, head: list[int], tail: list[int]) -> pa.RecordBatch:
        lines = np.concatenate([np.array(head, np.int64), batch.column("line").to_numpy(), np.array(tail, np.int64)])
        edges = np.flatnonzero(np.diff(lines)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(lines)]
        drop = np.repeat(ends - starts >= min_docs, ends - starts)
        drop[starts] = False
        return batch.select(["doc_id", "version", "places", "n_lines"]).filter(
            pa.array(drop[len(head):len(lines) - len(tail)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        head = before.get(part, [])
        for batch in batches:
            if held is not None and len(batch) < min_docs:
                held = pa.concat_batches([held, batch])
                continue
            if held is not None:
                yield marked(held, head, batch.column("line")[:min_docs].to_pylist())
                head = (head + held.column("line")[-min_docs:].to_pylist())[-min_docs:]
            held = batch
        if held is not None:
            yield marked(held, head, after[part])
    return run


def _halos(borders: list, size: int) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
    """For each slice, the ``size`` hashes just before it and just after it."""
    before, after, seen = {}, {}, []
    for row in borders:
        before[row["slice"]] = seen
        seen = (seen + row["last"])[-size:]
    seen = []
    for row in reversed(borders):
        after[row["slice"]] = seen
        seen = (row["first"] + seen)[:size]
    return before, after


@F.arrow_udf(T.BinaryType())
def _bitmap(places: pa.Array, n_lines: pa.Array) -> pa.Array:
    out = []
    for gone, n in zip(places.to_pylist(), n_lines.to_pylist(), strict=True):
        keep = np.ones(n, bool)
        keep[gone] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.BinaryType())
def _kept_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    out = []
    for raw, packed in zip(text.to_pylist(), keep.to_pylist(), strict=True):
        if packed is None:
            out.append(None)
            continue
        lines = raw.split(b"\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
        out.append(b"\n".join([lines[i] for i in np.flatnonzero(bits)]))
    return pa.array(out, pa.binary())


def _version() -> Column:
    return F.xxhash64(text_bytes())


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text), ``n_dropped`` and ``keep`` of changed documents.

    ``keep`` is a zlib-compressed bitmap with one bit per line, first line in the highest bit.
    Rows that repeat both id and text count as one document; a NULL id counts as the smallest.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    prepare_workers(spark)
    identity = docs.select("doc_id", _version().alias("version"), text_bytes().alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    order = ["line", F.col("doc_id").desc_nulls_last(), "version"]
    slices = (identity
              .mapInArrow(_entries(min_chars), f"line long, doc_id {id_type}, version long, places array<int>, n_lines int")
              .dropDuplicates(["line", "doc_id", "version"])
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .sortWithinPartitions(*order)
              .checkpoint())
    # One row per slice, so as many as there are partitions.
    borders = (slices.select("line")
               .mapInArrow(_borders(min_docs), "slice int, first array<long>, last array<long>")
               .orderBy("slice").collect())
    before, after = _halos(borders, min_docs)
    dropped = slices.mapInArrow(_dropped(before, after, min_docs),
                                f"doc_id {id_type}, version long, places array<int>, n_lines int")
    return (dropped.groupBy("doc_id", "version")
            .agg(F.flatten(F.collect_list("places")).alias("places"), F.first("n_lines").alias("n_lines"))
            .select("doc_id", "version", F.size("places").cast("long").alias("n_dropped"),
                    _bitmap("places", "n_lines").alias("keep")))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    A line counts by its text without outer ASCII white space and in ASCII lower case, from
    ``min_chars`` characters on; the document with the largest id keeps it. Adds ``n_lines`` (of
    the input) and ``n_dropped``, which replace columns of these names. A NULL text is one empty
    line and stays NULL. All rows stay, also those that lose every line.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = line_bitmaps(docs, min_chars, min_docs).withColumnsRenamed({"doc_id": "id", "version": "of"})
    # The row travels as one column, so that its names meet no others.
    joined = docs.select(F.struct(*columns).alias("doc"), _version().alias("version")).join(
        bitmaps.hint("shuffle_hash"),
        F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    # Only texts that lose lines go through Python.
    text = F.coalesce("doc.text", F.lit(""))
    changed = _kept_text(F.when(F.col("keep").isNotNull(), text_bytes("doc.text")), "keep").cast("string")
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return (joined.withColumn("changed", changed)
            .select(*[F.coalesce("changed", "doc.text").alias("text") if c == "text" else F.col("doc")[c].alias(c)
                      for c in columns],
                    n_lines.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).alias("n_dropped")))


def line_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and the SHA-256 of the remaining text of every document."""
    kept = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("kept_sha256"))
