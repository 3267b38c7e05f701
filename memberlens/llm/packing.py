"""Packing of tokenized documents into sequences of fixed length, best fit first.

Documents become token ids plus an end id; only those longer than a sequence are cut. Pieces go
into sequences by best-fit decreasing: longest first, each into the open sequence with the least
room that still takes it. Pieces of one length are interchangeable, so the plan needs only how
many there are of each length. A segment tree over the possible remaining capacities finds the
tightest open sequence in logarithmic time, for whole runs of equal pieces at once. The driver
thus plans from one row per length, and the pieces look up their place in parallel.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import prepare_workers, read_table, text_bytes
from memberlens.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers at most, and the length of a word worth remembering.
#: Parts of words are only asked for when a word is new, so a tenth as many do.
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64


class _Remembered(dict):
    """A mapping that works out missing values, never keeps those of long keys, and forgets those not asked for lately."""

    def __init__(self, work_out, share: int = 1):
        self.work_out, self.earlier, self.limit = work_out, {}, CACHED_WORDS // share

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.work_out(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= self.limit // 2:
                self.earlier = dict(self)
                self.clear()
            self[key] = value
        return value


class WordIds:
    """Token ids of texts, as little-endian 32-bit integers, worked out once per distinct word.

    For tokenizers that drop white space and take runs of letters and runs of other signs apart.
    A word of Latin letters with signs after it goes to the tokenizer's model piece by piece,
    which spares most of the work; any other word takes the tokenizer's whole way.
    """

    LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
    SIMPLE = re.compile(f"([{LETTERS}]*)([!-&(-/:-@[-`{{-~]*)")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        signs = [chr(c) for c in (*range(33, 127), *range(0xC0, 0x100)) if self.SIMPLE.fullmatch(chr(c))]
        normal, split = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.table = {ord(c): split(normal(c))[0][0] for c in signs}
        self.pieces = _Remembered(self._piece, share=10)
        self.words = _Remembered(self._word)

    def _piece(self, piece: str) -> bytes:
        found = self.tokenizer.model.tokenize(piece)
        return struct.pack(f"<{len(found)}I", *[token.id for token in found])

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        simple = self.SIMPLE.fullmatch(text)
        if simple:
            return b"".join([self.pieces[part.translate(self.table)] for part in simple.groups() if part])
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordIds(definition)


def _pieces(definition: str, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_ids(definition)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                data = tokens.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at:at + 4 * size]
                    rows.append(row)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    ids.append(part if with_ids else None)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int32())),
                       "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                       "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
    return run


class CapacityTree:
    """Segment tree over remaining capacities that tells which have open sequences.

    ``runs[c]`` lists ``(first, count)`` runs of sequences with room for ``c`` more tokens.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, capacity: int) -> None:
        node = capacity + self.leaves
        self.filled[node] = bool(self.runs[capacity])
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def add(self, capacity: int, first: int, count: int) -> None:
        if count:
            self.runs[capacity].append((first, count))
            self._mark(capacity)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return a run with the least capacity of at least ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node % 2:  # a right child: go on beside its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        first, count = self.runs[capacity].pop()
        self._mark(capacity)
        return capacity, first, count


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Pieces are numbered by ascending length. Each row of the plan is a run of equal pieces: first
    piece number, length, first sequence, pieces per sequence, offset of the first of them.
    """
    starts, total = {}, 0
    for length in sorted(counts):
        starts[length] = total
        total += counts[length]
    tree, opened, plan = CapacityTree(size), 0, []
    for length in sorted(counts, reverse=True):
        at, left = starts[length], counts[length]
        while left:
            found = tree.take_tightest(length)
            if found is None:
                count = -(-left // (size // length))
                found, opened = (size, opened, count), opened + count
            capacity, first, count = found
            fit = capacity // length
            full = min(count, left // fit)
            for sequences, each in ((full, fit), (int(full < count), min(left - full * fit, fit - 1))):
                if sequences and each:
                    plan.append((at, length, first, each, size - capacity))
                    tree.add(capacity - each * length, first, sequences)
                    at, left = at + sequences * each, left - sequences * each
                    first, count = first + sequences, count - sequences
            tree.add(capacity, first, count)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _placed(plan: np.ndarray, offsets: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = offsets.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            number = np.arange(at, at + batch.num_rows)
            at += batch.num_rows
            row = plan[np.searchsorted(plan[:, 0], number, side="right") - 1]
            within = number - row[:, 0]
            batch = batch.append_column("sequence_id", pa.array(row[:, 2] + within // row[:, 3]))
            yield batch.append_column("offset", pa.array(row[:, 4] + within % row[:, 3] * row[:, 1]))
    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, place.

    ``tokenizer`` is the path of a ``tokenizers`` definition file that the driver can read.
    ``with_ids`` adds the piece's token ids as little-endian 32-bit integers. NULL and empty texts
    are the end id alone; repeated rows are packed each for itself.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    prepare_workers(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    order = ["length", "doc_id", "piece"]
    # Written first: finding the borders of the slices reads the pieces once more.
    pieces = (docs.select("doc_id", text_bytes().alias("text"))
              .mapInArrow(_pieces(definition, size, with_ids), schema).checkpoint())
    slices = (pieces.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .sortWithinPartitions(*order)
              .checkpoint())
    # At most one row per length and slice border: bounded by the sequence length and the slices.
    counts: dict[int, int] = {}
    sizes: dict[int, int] = {}
    for part, length, n in (slices.groupBy(F.spark_partition_id().alias("slice"), "length")
                            .count().collect()):
        counts[length] = counts.get(length, 0) + n
        sizes[part] = sizes.get(part, 0) + n
    offsets, total = {}, 0
    for part in sorted(sizes):
        offsets[part] = total
        total += sizes[part]
    return slices.mapInArrow(_placed(plan_packing(counts, size), offsets),
                             f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of the ``documents`` table in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, root, "documents"), tokenizer)
