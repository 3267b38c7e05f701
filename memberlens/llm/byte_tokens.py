"""Byte-level BPE: texts to token ids and back, by recursive DuckDB queries inside each partition.

A text is cut into words by the tokenizer's split pattern. Every new word becomes rows of (word,
position, token), one per byte. A recursive query joins neighbours with the table of possible
merges and contracts each word's leftmost pair of lowest rank, until no pair is left to merge. A
worker remembers the words it has met, so each is worked out once. Decoding joins ids with the
vocabulary and puts the pieces of each document together in order.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import prepare_workers, read_table, slices_by_size, text_bytes

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Where the tokenizer cuts a text into words.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: First bytes of characters that are surely no white space. No word reaches over a space before one.
VISIBLE = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0x80, 0x100)]) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Words, alone or with what is written onto them, that a worker remembers before it starts afresh.
REMEMBERED = 2_000_000
#: Bytes of text encoded at once, bytes of new words in one query, and bytes of ids decoded at once.
TEXT_BYTES = 8 << 20
QUERY_BYTES = 1 << 18
ID_BYTES = 2 << 20
#: Longer words contract equal pairs in one step where that can't change the result.
LONG_WORD = 64

VOCABULARY = """
CREATE TABLE merges AS
WITH halves AS (SELECT id, bytes, unnest(range(1, octet_length(bytes))) AS cut FROM tokens)
SELECT a.id AS first, b.id AS second, h.id AS merged, octet_length(h.bytes)::INTEGER AS size
FROM (SELECT id, octet_length(bytes) AS size, hex(bytes) AS digits, cut, bytes FROM halves) h
JOIN (SELECT id, hex(bytes) AS digits FROM tokens) a ON a.digits = left(h.digits, 2 * cut)
JOIN (SELECT id, hex(bytes) AS digits FROM tokens) b ON b.digits = substr(h.digits, 2 * cut + 1);

-- A merge goes alone if its token can take part in a merge of lower rank, which would come next.
ALTER TABLE merges ADD COLUMN alone BOOLEAN;
UPDATE merges SET alone = merged IN (SELECT first FROM merges WHERE merged < first
                                     UNION ALL SELECT second FROM merges WHERE merged < second);
"""

#: The leftmost pair of lowest rank in each word.
LEFTMOST = """
SELECT step, word, pos, token, merged, pos = leftmost AS hit
FROM state JOIN (SELECT word, arg_min(pos, merged::BIGINT << 32 | pos) AS leftmost
                 FROM state WHERE merged IS NOT NULL GROUP BY word) USING (word)
"""

#: As before, and also every other pair in a run of such pairs, unless one goes alone.
ALL_EQUAL = """
SELECT step, word, pos, token, merged, coalesce(
         merged = lowest AND CASE WHEN alone THEN pos = leftmost ELSE (pos - run) % size = 0 END, false) AS hit
FROM (SELECT *, coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN stop END)
                         OVER (PARTITION BY word ORDER BY pos), 0) AS run
      FROM (SELECT *, coalesce(lead(pos) OVER (PARTITION BY word ORDER BY pos), pos) AS stop
            FROM state LEFT JOIN (SELECT DISTINCT merged, size, alone FROM merges) USING (merged))
      JOIN (SELECT word, min(merged) AS lowest, arg_min(pos, merged::BIGINT << 32 | pos) AS leftmost
            FROM state WHERE merged IS NOT NULL GROUP BY word) USING (word))
"""

CONTRACT = """
WITH RECURSIVE state AS (
  SELECT 0 AS step, word, pos, token, merged
  FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS after FROM letters)
  LEFT JOIN merges ON first = token AND second = after
  UNION ALL
  SELECT step + 1, word, pos, token, m.merged
  FROM (SELECT step, word, pos, token, lag(hit, 1, false) OVER line AS gone,
               CASE WHEN hit THEN lead(token, 2) OVER line ELSE lead(token) OVER line END AS after
        FROM (SELECT step, word, pos, hit, CASE WHEN hit THEN merged ELSE token END AS token FROM ({hits}))
        WINDOW line AS (PARTITION BY word ORDER BY pos))
  LEFT JOIN merges m ON first = token AND second = after
  WHERE NOT gone)
SELECT word, list(token ORDER BY pos) AS ids
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

DECODE = """
SELECT doc, array_to_string(list(piece ORDER BY pos), '') AS content
FROM ids JOIN pieces USING (id) GROUP BY doc
"""


class ByteTokens:
    """Encodes and decodes with a vocabulary given as the text of a rank file."""

    def __init__(self, ranks: str):
        rows = [line.split() for line in ranks.splitlines() if line.strip()]
        tokens, ids = [base64.b64decode(token) for token, _ in rows], [int(rank) for _, rank in rows]
        letter = dict(zip(tokens, ids, strict=True))
        self.letters = np.array([letter[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1")
        column = pa.array(ids, pa.int32())
        self._load("tokens", {"id": column, "bytes": pa.array(tokens, pa.binary())})
        # One character per byte, as texts but not bytes can be put together in order.
        self._load("pieces", {"id": column, "piece": pa.array([token.decode("latin-1") for token in tokens])})
        self.db.execute(VOCABULARY)
        #: Known words and their ids. A word that is a token of its own needs no merge.
        self.vocabulary = (pa.array(tokens, pa.binary()),
                           pa.array([i.to_bytes(4, "little") for i in ids], pa.binary()))
        self.known, self.ids = self.vocabulary

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _ask(self, query: str, name: str, columns: dict) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(query).to_arrow_table().combine_chunks()
        self.db.unregister(name)
        return found

    def _contract(self, words: list[bytes], hits: str) -> Iterator[bytes]:
        sizes = np.array([len(word) for word in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        pos = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = self._ask(CONTRACT.format(hits=hits), "letters",
                          {"word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
                           "pos": pos.astype(np.int32), "token": self.letters[data]})
        lists = found["ids"].combine_chunks()
        packed = lists.flatten().to_numpy().astype("<u4").tobytes()
        ends = 4 * np.cumsum(lists.value_lengths().to_numpy())
        return (packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))

    def _learn(self, chunks: pa.BinaryArray) -> pa.Array:
        """Work out the ids of new words, and of what is written onto them; places of the latter."""
        parts = {chunk: [word.encode() for word in WORD.findall(chunk.decode("utf-8", "replace"))]
                 for chunk in chunks.to_pylist()}
        words = pa.array({word for found in parts.values() for word in found}, pa.binary())
        places = pc.index_in(words, self.known)
        met = dict(zip(words.filter(places.is_valid()).to_pylist(),
                       self.ids.take(places.drop_null()).to_pylist(), strict=True))
        new: dict[bytes, bytes] = {}
        todo: dict[str, list[bytes]] = {LEFTMOST: [], ALL_EQUAL: []}
        for word in words.filter(places.is_null()).to_pylist():
            todo[LEFTMOST if len(word) <= LONG_WORD else ALL_EQUAL].append(word)
        for hits, left in todo.items():
            start, size = 0, 0
            for k, word in enumerate(left, 1):
                size += len(word)
                if size >= QUERY_BYTES or k == len(left):
                    new.update(zip(left[start:k], self._contract(left[start:k], hits), strict=True))
                    start, size = k, 0
        met |= new
        # Words that only occur with something written onto them are remembered first.
        new = {word: ids for word, ids in new.items() if word not in parts}
        places = pa.array(np.arange(len(parts)) + len(self.known) + len(new), pa.int32())
        self.known = pa.concat_arrays([self.known, pa.array([*new, *parts], pa.binary())])
        self.ids = pa.concat_arrays([self.ids, pa.array(
            [*new.values(), *(b"".join([met[word] for word in found]) for found in parts.values())], pa.binary())])
        return places

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Token ids of each text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known, self.ids = self.vocabulary
        begins, data = _content(texts)
        spaces = np.flatnonzero((data[:-1] == 0x20) & VISIBLE[data[1:]])
        starts_text = np.zeros(len(data) + 1, bool)
        starts_text[begins] = True
        cuts = np.sort(np.concatenate([begins, spaces[~starts_text[spaces + 1]]])).astype(np.int32)
        chunks = pa.BinaryArray.from_buffers(
            pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        places = pc.index_in(chunks.dictionary, self.known)
        if places.null_count:
            places = pc.replace_with_mask(places, places.is_null(),
                                          self._learn(chunks.dictionary.filter(places.is_null())))
        ends, packed = _content(self.ids.take(places.take(chunks.indices)))
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(ends[np.searchsorted(cuts, begins)].astype(np.int32)), pa.py_buffer(packed)])

    def decode(self, tokens: pa.BinaryArray) -> pa.BinaryArray:
        """The bytes that ids stand for; ids outside the vocabulary stand for none."""
        begins, data = _content(tokens)
        size, out = ID_BYTES, [b""] * len(tokens)
        start = 0
        while start < len(tokens):
            end = max(start + 1, int(np.searchsorted(begins, begins[start] + size, side="right")) - 1)
            ids = data[begins[start]:begins[end]].view("<u4")
            found = self._ask(DECODE, "ids", {
                "doc": np.repeat(np.arange(start, end, dtype=np.int32), np.diff(begins[start:end + 1]) // 4),
                "pos": np.arange(len(ids), dtype=np.int32), "id": ids.astype(np.int64)})
            for doc, content in zip(found["doc"].to_pylist(), found["content"], strict=True):
                out[doc] = content.as_py().encode("latin-1")
            start = end
        return pa.array(out, pa.binary())


def _content(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value begins, and the last one ends, in the bytes of all values."""
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, np.int32)[values.offset:values.offset + len(values) + 1]
    content = np.frombuffer(data or b"", np.uint8)[places[0]:places[-1]]
    return places - places[0], content


@functools.lru_cache(maxsize=1)
def _tokens(ranks: str) -> ByteTokens:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return ByteTokens(ranks)


def _ranks(path: str) -> str:
    with open(path, encoding="ascii") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: str, with_content: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: the tokens as little-endian 32-bit integers.

    ``rank_file`` is a path that the driver can read. ``with_content`` adds the bytes that the ids
    decode to. NULL and empty texts have no tokens; repeated rows are each encoded. The time for one
    word without any space grows with the square of its length, unless it mostly repeats a letter.
    """
    return _run(docs.select("doc_id", text_bytes().alias("text")), rank_file, "text", TEXT_BYTES,
                ["ids", "content"] if with_content else ["ids"])


def decode_tokens(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``content``, the bytes that the ``ids`` of a row stand for; NULL ids count as none."""
    return _run(encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")), rank_file, "ids", ID_BYTES,
                ["content"])


def _run(rows: DataFrame, rank_file: str, given: str, size: int, wanted: list[str]) -> DataFrame:
    prepare_workers(rows.sparkSession)
    with open(rank_file, encoding="ascii") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks)
        for batch in slices_by_size(batches, given, size):
            columns = {"doc_id": batch.column("doc_id"), given: batch.column(given)}
            if given == "text":
                columns["ids"] = tokens.encode(columns.pop("text"))
            if "content" in wanted:
                columns["content"] = tokens.decode(columns["ids"])
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in ("doc_id", *wanted)})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{name} binary" for name in wanted))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    found = encode_texts(read_table(spark, root, "documents"), rank_file, with_content=True)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))
