"""Compression of vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's method on integers, so results don't depend on partitioning. Parts
live with the owner of their entry: an owner is a (position, entry, salt), and the salt spreads an
entry that holds very many parts over all partitions. In each round owners sum up the parts that
live with them, the driver forms the new entries from these sums, and only parts that change their
entry move to another owner in the next shuffle; all others stay where they are.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import materialize, prepare_workers, read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Up to this component, squared distances of parts of up to 2,048 components are exact in double
#: precision; larger ones are worked out with Python's integers.
EXACT = 1 << 20
#: Parts of one owner that are worked on together.
BLOCK_ROWS = 4096
LARGEST = (1 << 63) - 1

#: Position, entry and salt of the owner; row numbers and components of parts that live there.
Block = tuple[tuple[int, int, int], np.ndarray, np.ndarray]


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, exact for any size."""
    if not vectors.size or np.abs(vectors).max() * float(scale) < EXACT:
        return np.floor(vectors.astype(np.float64) * scale).astype(np.int32)
    exact = [int(x) * scale if abs(x) >= 2**53 else math.floor(x * scale) for x in vectors.ravel().tolist()]
    return np.array(exact, object).reshape(vectors.shape)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry, the lower one on a tie, and the squared distance."""
    small = all(a.dtype != object or np.abs(a).max(initial=0) < EXACT for a in (parts, entries))
    kind = np.float64 if small else object
    apart = parts.astype(kind)[:, None] - entries.astype(kind)[None]
    distances = (apart * apart).sum(axis=2)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(parts)), found]


def with_owners(position: int, rows: np.ndarray, parts: np.ndarray, entries: np.ndarray,
                salts: int) -> Iterator[Block]:
    """The parts in blocks, one for each owner."""
    owner = nearest(parts, entries)[0] * salts + rows % salts
    order = np.argsort(owner, kind="stable")
    starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
    for here in np.split(order, starts[1:]):
        entry, salt = divmod(int(owner[here[0]]), salts)
        yield (position, entry, salt), rows[here], parts[here]


def joined(blocks: Iterator[Block]) -> Iterator[Block]:
    """Small blocks of the same owner as larger ones."""
    held: dict[tuple, list[Block]] = defaultdict(list)
    sizes: dict[tuple, int] = defaultdict(int)
    for block in blocks:
        owner = block[0]
        held[owner].append(block)
        sizes[owner] += len(block[1])
        if sizes[owner] >= BLOCK_ROWS:
            yield owner, *_concatenated(held.pop(owner))
            sizes[owner] = 0
    for owner, rest in held.items():
        yield owner, *_concatenated(rest)


def _concatenated(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    _, rows, parts = zip(*blocks, strict=True)
    return np.concatenate(rows), np.concatenate(parts)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def first_owners(vectors: DataFrame, codebooks: list[np.ndarray], scale: int, salts: int) -> RDD:
    """Blocks of all parts of all vectors, with the owners that the first codebooks give them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            whole = np.array_split(whole_numbers(_matrix(batch.column("embedding")), scale), len(codebooks), axis=1)
            blocks = [pickle.dumps(block) for position, parts in enumerate(whole)
                      for block in with_owners(position, rows, parts, codebooks[position], salts)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.binary())})

    return vectors.select("row", "embedding").mapInArrow(run, "block binary").rdd.map(lambda r: pickle.loads(r.block))


def _sums(blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Count and sum of the parts that live here, by position and entry."""
    found: dict[tuple[int, int], np.ndarray] = {}
    for _, ((position, entry, _), rows, parts) in blocks:
        kind = object if parts.dtype == object else np.int64
        here = np.concatenate([np.array([len(rows)], kind), parts.sum(axis=0, dtype=kind)])
        found[position, entry] = found[position, entry] + here if (position, entry) in found else here
    yield from found.items()


def train_codebooks(blocks: RDD, codebooks: list[np.ndarray], rounds: int, salts: int,
                    partitions: int) -> tuple[list[np.ndarray], RDD]:
    """The codebooks after ``rounds`` rounds, and the parts where they live by then.

    ``blocks`` have their first owners. The parts are cached where they live. If an executor is
    lost, Spark works out its share again, from the stored vectors at worst.
    """
    entries = max(map(len, codebooks))

    def home(block: Block) -> tuple[int, Block]:
        position, entry, salt = block[0]
        return ((position * entries + entry) * salts + salt) % partitions, block

    def settle(resident: RDD, books: list[np.ndarray]) -> RDD:
        def run(place: int, here: Iterator[tuple[int, Block]]) -> Iterator[tuple[bool, tuple[int, Block]]]:
            for (position, _, _), rows, parts in joined(block for _, block in here):
                for block in with_owners(position, rows, parts, books[position], salts):
                    found = home(block)
                    yield found[0] != place, found

        dealt = resident.mapPartitionsWithIndex(run, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(dealt)
        staying = dealt.mapPartitions(lambda found: (x for moves, x in found if not moves), preservesPartitioning=True)
        moving = dealt.mapPartitions(lambda found: (x for moves, x in found if moves))
        return staying.union(moving.partitionBy(partitions, int))

    cached: list[RDD] = []
    resident = blocks.map(home).partitionBy(partitions, int)
    for left in reversed(range(rounds)):
        sums = dict(resident.mapPartitions(_sums).reduceByKey(add, len(codebooks)).collect())
        codebooks = [np.array([sums[position, k][1:] // sums[position, k][0] if (position, k) in sums else entry
                               for k, entry in enumerate(book)]) for position, book in enumerate(codebooks)]
        # The sums have filled the newest cache, which later rounds start from.
        for old in cached[:-1]:
            old.unpersist()
        if left:
            resident = settle(resident, codebooks)
    return codebooks, resident


def _codes(resident: RDD, codebooks: list[np.ndarray]) -> DataFrame:
    """``row``, ``position``, ``entry`` and ``error`` of every part, from where the parts live."""
    def run(here: Iterator[tuple[int, Block]]) -> Iterator[tuple[bytes]]:
        for (position, _, _), rows, parts in joined(block for _, block in here):
            found, distances = nearest(parts, codebooks[position])
            errors = [min(int(x), LARGEST) for x in distances.tolist()]
            yield (pickle.dumps((position, rows, found, errors)),)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                position, rows, found, errors = pickle.loads(block.as_py())
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(rows), "position": pa.array(np.full(len(rows), position, np.int32)),
                    "entry": pa.array(found.astype(np.int32)), "error": pa.array(errors, pa.int64())})

    blocks = resident.mapPartitions(run).toDF("block binary")
    return blocks.mapInArrow(unpacked, "row long, position int, entry int, error long")


def total(column: str):
    """The sum of a long column, or the largest long if it is larger still."""
    return F.least(F.sum(F.col(column).cast("decimal(19,0)")), F.lit(LARGEST)).cast("long")


def compress_vectors(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of the ``embedding`` of each row, and the codebooks, one for each part position.

    Returns ``vec_id``, the columns named in ``keep``, ``codes`` (entry numbers in part order) and
    ``error``, the squared distance between vector and entries in units of ``1 / scale``. The
    codebooks start as the parts of the rows with the smallest ids.

    Left out are rows whose vector is NULL or has a NULL or non-finite component, or another length
    than most (of equally common lengths, the largest counts). Repeated rows and ids are each
    compressed. Fewer rows than ``entries`` make as many entries as there are rows; no row, none.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(finite)
    length = (usable.groupBy(F.size("embedding").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    stored = materialize(usable.where(F.size("embedding") == (length.length if length else 0))
                         .select(F.monotonically_increasing_id().alias("row"), "embedding",
                                 F.struct("vec_id", *keep).alias("given")), "vectors")
    first = stored.orderBy(F.asc_nulls_last("given.vec_id"), "embedding").limit(entries).toArrow()["embedding"]
    codebooks = np.array_split(whole_numbers(_matrix(first.combine_chunks()), scale), parts, axis=1) if first else []
    if codebooks:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # So many salts that even an entry that all vectors use spreads over all partitions.
        salts = -(-partitions // parts)
        codebooks, resident = train_codebooks(first_owners(stored, codebooks, scale, salts), codebooks, rounds,
                                              salts, partitions)
        found = _codes(resident, codebooks)
    else:
        found = spark.createDataFrame([], "row long, position int, entry int, error long")
    codes = found.groupBy("row").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "entry"))), lambda x: x.entry).alias("codes"),
        total("error").alias("error"))
    return stored.select("row", "given").join(codes, "row").select("given.*", "codes", "error"), codebooks


def vector_codes_digest(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every usable vector, the error of its label, and a digest of the codebooks."""
    found, codebooks = compress_vectors(read_table(spark, root, "embeddings"), keep=("label",))
    coded = materialize(found, "codes")
    labels = coded.groupBy(F.col("label").alias("same")).agg(total("error").alias("label_error"))
    entries = ",".join(str(int(x)) for book in codebooks for entry in book for x in entry)
    code = F.array_join(F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", code.alias("code"), "error", "label_error",
                    F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256")))
