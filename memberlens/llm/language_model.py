"""Document scores from a masked language model that looks at both sides of every token.

The most frequent words of the whole corpus are tokens; every other word is spelled in pieces, so
different texts have different tokens and no word is unknown. A small window network predicts
every token from the two before and the two after it, as a series of yes/no decisions down a tree
with all tokens at its leaves, whose probabilities sum to one. Every partition of the corpus trains
its own copy in numpy from the same start, and Spark averages the copies, weighted by their tokens.
A document's score is its pseudo-log-likelihood: the sum of the log-probabilities of all its tokens.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import materialize, prepare_workers, read_table, slices_by_size, text_bytes

#: Words with a token of their own, which the network learns as a whole; there are fewer in small corpora.
FREQUENT_WORDS = 48_000
#: Such a word makes up at least one in so many of all words: others are too rare to be learned.
SHARED_WORDS = 1_000_000
#: Strings that continue a word, learned from the frequent words, besides all single bytes.
PIECES = 16_000
PIECE_BYTES = 6
TOKENS = FREQUENT_WORDS + PIECES + 2 * 256
#: The token beside the first and last word of a text; it is never predicted.
EDGE = TOKENS
HIDDEN = 16
SIDES = (-2, -1, 1, 2)
MINIBATCH = 4096
RATE = 0.1
#: A vector moves by at most this many mean steps in one minibatch.
REACH = 8
#: Words whose tokens a task remembers before it starts afresh.
CACHED_WORDS = 500_000
#: Decisions near the root, which most tokens share, are worked out for all tokens at once.
TOP = 64
#: Numbers of a network that are averaged together.
BLOCK = 4096
#: Tokens of texts that are worked on at once, in bytes.
SLICE_BYTES = 1 << 20


def _token(k: int) -> bytes:
    return k.to_bytes(2, "little")


def word_pieces(frequent: list[bytes]) -> list[bytes]:
    """The strings of two bytes and more that most ``frequent`` words hold after their first byte."""
    found: Counter = Counter()
    for word in frequent:
        found.update({word[a:b] for a in range(1, len(word)) for b in range(a + 2, min(len(word), a + PIECE_BYTES) + 1)})
    return heapq.nsmallest(PIECES, found, key=lambda piece: (-found[piece], piece))


class Vocabulary(dict):
    """Tokens of each lower-case word, as 16-bit numbers: one if it is frequent, else those that spell it."""

    def __init__(self, frequent: list[bytes], pieces: list[bytes] | None = None):
        super().__init__()
        pieces = word_pieces(frequent) if pieces is None else pieces
        self.lists = frequent, pieces
        single = [bytes([k]) for k in range(256)]
        # Starts and continuations have different tokens, so that no two rows of words share their tokens.
        self.starts = {word: _token(TOKENS - 256 + k) for k, word in enumerate(single)}
        self.starts |= {word: _token(k) for k, word in enumerate(frequent)}
        self.further = {piece: _token(FREQUENT_WORDS + k) for k, piece in enumerate([*single, *pieces])}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        tokens = self.starts.get(word)
        self[word] = tokens = self.spell(word) if tokens is None else tokens
        return tokens

    def spell(self, word: bytes) -> bytes:
        """The longest known start of ``word``, then always the longest piece that continues it."""
        at, out, known, size = 0, b"", self.starts, len(word)
        while at < size:
            end = min(size, at + PIECE_BYTES)
            while (token := known.get(word[at:end])) is None:
                end -= 1
            out += token
            at, known = end, self.further
        return out

    def __reduce__(self):
        return Vocabulary, self.lists

    def encode(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.__getitem__, words))

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens with edges between texts, the places to predict, and tokens per text."""
        return windows([self.encode(text.lower().split()) for text in texts])


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same from texts that are tokens already."""
    edges = 2 * _token(EDGE)
    tokens = np.frombuffer(edges + b"".join(text + edges for text in texts), "<u2")
    return tokens, np.flatnonzero(tokens != EDGE), np.array([len(text) // 2 for text in texts], np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: Counter = Counter()
        for text in batch.column("text"):
            found.update(text.as_py().lower().split())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Each lower-case ``word`` of all texts and how often it stands there, ``n``."""
    counts = texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return materialize(counts, "word-counts")


def frequent_words(counts: DataFrame) -> list[bytes]:
    """The most frequent words of all, in order."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") * SHARED_WORDS >= total).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return found.toArrow()["word"].to_pylist()


@lru_cache(maxsize=1)
def decisions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes and signs of the decisions that lead to each token: those at the first ``TOP`` nodes, then all others.

    Tokens are ordered by frequency. The tree is Huffman's for frequencies that fall with the rank,
    half as high for pieces, so frequent tokens take few decisions. The root is node 0. Rows are
    filled up with sign 0, which decides nothing; the edge has no other.
    """
    rank = np.arange(TOKENS)
    weight = np.where(rank < FREQUENT_WORDS, 1 / (rank + 20), 0.5 / (np.abs(rank - FREQUENT_WORDS) + 20))
    heap = [(w, k) for k, w in enumerate(weight.tolist())]
    heapq.heapify(heap)
    root = 2 * TOKENS - 2
    parent, side = np.full(root + 1, root), np.zeros(root + 1, np.float32)
    for node in range(TOKENS, root + 1):
        one, other = heapq.heappop(heap), heapq.heappop(heap)
        parent[one[1]] = parent[other[1]] = node
        side[one[1]], side[other[1]] = 1, -1
        heapq.heappush(heap, (one[0] + other[0], node))
    at, nodes, signs = rank, [], []
    while (at != root).any():
        nodes.append(root - parent[at])
        signs.append(side[at])
        at = parent[at]
    node, sign = (np.vstack([np.stack(x, axis=1), np.zeros((1, len(x)), x[0].dtype)]) for x in (nodes, signs))
    found = []
    for own in (node < TOP, node >= TOP):
        kept = np.where(own, sign, 0)
        order = np.argsort(kept == 0, axis=1, kind="stable")[:, :np.count_nonzero(kept, axis=1).max()]
        kept = np.take_along_axis(kept, order, 1)
        found += [np.where(kept == 0, 0, np.take_along_axis(node, order, 1)).astype(np.int32), kept]
    return tuple(found)


def new_network(seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {"context": (0.3 * rng.standard_normal((TOKENS + 1, HIDDEN))).astype(np.float32),
            "side": rng.standard_normal((len(SIDES), HIDDEN)).astype(np.float32),
            "out": np.zeros((TOKENS - 1, HIDDEN), np.float32)}


def _forward(net: dict, tokens: np.ndarray, places: np.ndarray) -> tuple[dict, list[np.ndarray], np.ndarray]:
    """States of the network from first to last place, its errors, and the log-probability at each of ``places``."""
    first, size = places[0], places[-1] - places[0] + 1
    vectors = net["context"].take(tokens[first + SIDES[0]:first + size + SIDES[-1]], axis=0)
    hidden = np.zeros((size, HIDDEN), np.float32)
    for side, weight in zip(SIDES, net["side"], strict=True):
        hidden += vectors[side - SIDES[0]:][:size] * weight
    np.tanh(hidden, out=hidden)
    hidden[:, -1] = 1
    near, near_sign, far, far_sign = (x.take(tokens[first:first + size], axis=0) for x in decisions())
    weights = net["out"].take(far, axis=0)
    near += np.arange(0, size * TOP, TOP, dtype=np.int32)[:, None]
    sums = (hidden @ net["out"][:TOP].T).take(near), (weights @ hidden[:, :, None])[:, :, 0]
    chance, errors = np.zeros(size, np.float32), []
    for logit, sign in zip(sums, (near_sign, far_sign), strict=True):
        right = 1 / (1 + np.exp(-sign * logit))
        errors.append(sign * (1 - right))
        chance += np.einsum("ij,ij->i", np.log(right), np.abs(sign))
    return {"vectors": vectors, "hidden": hidden, "near": near, "far": far, "weights": weights}, errors, chance[places - first]


def _rate(n: np.ndarray) -> np.ndarray:
    """A vector moves by its mean step times a root of their number, so that rare tokens learn too."""
    return (RATE * np.minimum(np.sqrt(n, dtype=np.float32), REACH) / np.maximum(n, 1)).astype(np.float32)


def _add(table: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
    """Add ``steps`` to the ``rows`` of ``table``, which may repeat; numpy is fastest at single numbers."""
    cells = rows.astype(np.intp)[:, None] * HIDDEN + np.arange(HIDDEN)
    np.add.at(table.reshape(-1), cells.reshape(-1), steps.reshape(-1))


def train(net: dict, tokens: np.ndarray, places: np.ndarray) -> None:
    """One pass of gradient ascent over all ``places``, in order."""
    top = net["out"][:TOP]
    for at in range(0, len(places), MINIBATCH):
        part = places[at:at + MINIBATCH]
        state, (near, far), _ = _forward(net, tokens, part)
        hidden, vectors = state["hidden"], state["vectors"]
        error = np.bincount(state["near"].ravel(), near.ravel(), len(hidden) * TOP).astype(np.float32).reshape(-1, TOP)
        inner = error @ top + np.einsum("ij,ijk->ik", far, state["weights"])
        top += (error.T @ hidden) * _rate(np.count_nonzero(error, axis=0))[:, None]

        own = np.flatnonzero(far)
        nodes = state["far"].take(own)
        moves = far.take(own) * _rate(np.bincount(nodes).take(nodes))
        _add(net["out"], nodes, hidden.take(own // far.shape[1], axis=0) * moves[:, None])

        inner *= 1 - hidden ** 2
        steps = np.zeros_like(vectors)
        for side, weight in zip(SIDES, net["side"], strict=True):
            beside = slice(side - SIDES[0], side - SIDES[0] + len(inner))
            steps[beside] += inner * weight
            weight += RATE * np.einsum("ij,ij->j", inner, vectors[beside]) / len(part)
        seen = tokens[part[0] + SIDES[0]:part[-1] + SIDES[-1] + 1]
        _add(net["context"], seen, steps * _rate(np.bincount(seen).take(seen))[:, None])


def _blocks(net: dict) -> np.ndarray:
    """All numbers of a network, in rows of ``BLOCK``."""
    flat = np.concatenate([table.ravel() for table in net.values()])
    return np.pad(flat, (0, -len(flat) % BLOCK)).reshape(-1, BLOCK)


def _network(blocks: list[bytes]) -> dict[str, np.ndarray]:
    flat, net, at = np.frombuffer(b"".join(blocks), np.float32), new_network(), 0
    for name, table in net.items():
        net[name] = flat[at:at + table.size].reshape(table.shape)
        at += table.size
    return net


def _mean(block: pa.Table) -> pa.Table:
    """The mean of one block over all networks, weighted by the tokens each has seen."""
    total, seen = np.zeros(BLOCK), 0
    for value, n in zip(block["value"], block["seen"].to_pylist(), strict=True):
        total += n * np.frombuffer(value.as_py(), np.float32)
        seen += n
    return pa.table({"block": block["block"][:1], "value": pa.array([(total / seen).astype(np.float32).tobytes()])})


def fit_network(texts: DataFrame) -> dict[str, np.ndarray]:
    """The token-weighted mean of the networks that the partitions of ``texts``, given as ``tokens``, train."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, seen = new_network(), 0
        for batch in slices_by_size(batches, "tokens", SLICE_BYTES):
            tokens, places, _ = windows(batch.column("tokens").to_pylist())
            train(net, tokens, places)
            seen += len(places)
        if seen:
            blocks = _blocks(net)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array([b.tobytes() for b in blocks], pa.binary()),
                 pa.array(np.full(len(blocks), seen))], ["block", "value", "seen"])

    # A group holds one block of every partition's network, however many tokens they have seen.
    mean = (texts.select("tokens").mapInArrow(run, "block int, value binary, seen long").groupBy("block")
            .applyInArrow(_mean, "block int, value binary").orderBy("block").toArrow())
    return _network(mean["value"].to_pylist()) if len(mean) else new_network()


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``log_likelihood`` and its mean per word for every row.

    ``n_tokens`` counts words, however many pieces spell them. NULL and empty texts have none,
    likelihood 0 and no mean. Repeated rows are each scored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    frequent = frequent_words(word_counts(docs.select(text_bytes().alias("text"))))
    vocabulary = spark.sparkContext.broadcast(Vocabulary(frequent))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, tokens = [], []
            for text in batch.column("text"):
                words = text.as_py().lower().split()
                sizes.append(len(words))
                tokens.append(vocabulary.value.encode(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.binary())],
                ["doc_id", "n_tokens", "tokens"])

    encoded = materialize(docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, n_tokens long, tokens binary"), "text-tokens")
    network = spark.sparkContext.broadcast(fit_network(encoded))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_size(batches, "tokens", SLICE_BYTES):
            tokens, places, sizes = windows(part.column("tokens").to_pylist())
            found = [_forward(network.value, tokens, places[k:k + MINIBATCH])[2] for k in range(0, len(places), MINIBATCH)]
            sums = np.r_[0, np.cumsum(np.concatenate(found or [np.zeros(0)]), dtype=np.float64)]
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_tokens"), pa.array(sums[ends] - sums[ends - sizes])],
                ["doc_id", "n_tokens", "log_likelihood"])

    scored = encoded.mapInArrow(score, f"doc_id {id_type}, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document in the ``documents`` table."""
    return pseudo_likelihood(read_table(spark, root, "documents"))
