"""Gradient-boosted trees whose training rows stay where Spark keeps them.

Spark ML needs several jobs for a tree level, which for hundreds of deep trees takes far longer than
the arithmetic. Here rows are kept as bin numbers, in partitions of bounded size. A table that fits one
partition grows its trees inside one task. For a larger one, the partitions sum up gradients by node and
bin, Spark adds up these sums by node and chooses the splits where they lie, and the driver only gets
the splits: one job per level. Derivatives are rounded so that sums are exact in any order, hence both
ways grow the same trees. The loss is logistic, with the usual penalties on leaf values.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import ship_package

#: Training rows in one partition at most.
PARTITION_ROWS = 2_000_000
#: Tree nodes whose sums are worked out together.
NODES_AT_ONCE = 512
#: Trees after which spread rows store their log-odds anew.
TREES_STORED = 4
#: Cells of combined features at most. Rows are summed up by the largest combinations that they outnumber.
CROSSED_CELLS = (4096, 512, 128, 1)
#: Least sum of second derivatives in a leaf.
LEAST_WEIGHT = 1.0
#: Least gain of a split.
LEAST_GAIN = 1e-6

#: Columns of a tree, which has a row for each node. A leaf has feature -1; the right child follows the left.
FEATURE, THRESHOLD, LEFT, VALUE, GAIN, BIN = range(6)
LEAF = (-1.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def _shrunk(gradient: np.ndarray, alpha: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - alpha, 0)


def leaves(tree: np.ndarray, x: np.ndarray, limit: int = THRESHOLD) -> np.ndarray:
    """The node where each row ends. ``limit`` is the column that its features are compared with."""
    feature, left = tree[:, FEATURE].astype(np.int64), tree[:, LEFT].astype(np.int64)
    border = np.ascontiguousarray(tree[:, limit])
    at = np.zeros(len(x), np.int64)
    rows = np.arange(len(x)) if feature[0] >= 0 else np.zeros(0, np.int64)
    node = at[rows]
    while len(rows):
        node = left[node] + (x[rows, feature[node]] > border[node])
        at[rows] = node
        inner = feature[node] >= 0
        rows, node = rows[inner], node[inner]
    return at


class Bins:
    """Borders of the bins of each feature; bin numbers run on from one feature to the next."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        sizes = [len(e) + 1 for e in edges]
        self.start = np.r_[0, np.cumsum(sizes)]
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        #: Upper end of each bin; the last one of a feature has none.
        self.upper = np.concatenate([np.r_[e, np.inf] for e in edges])

    def codes(self, x: np.ndarray) -> np.ndarray:
        """Bin numbers of each row, stored feature by feature."""
        kind = np.min_scalar_type(int(self.start[-1]))
        return np.stack([(np.searchsorted(e, column) + s).astype(kind) for e, column, s
                         in zip(self.edges, x.T, self.start, strict=False)]).T


@dataclass
class TrainingRows:
    """Bin numbers, labels and log-odds so far of some training rows."""

    codes: np.ndarray
    label: np.ndarray
    margin: np.ndarray
    #: Derivatives are rounded to multiples of this.
    unit: float = 2.0 ** -24
    groups: list | None = None
    #: The same groups in combinations, by the cells that these have at most.
    crossed: list | None = None

    def after(self, trees: list[np.ndarray]) -> TrainingRows:
        added = sum((tree[leaves(tree, self.codes, BIN), VALUE] for tree in trees), np.zeros(len(self.label)))
        return replace(self, margin=self.margin + added)

    def derivatives(self) -> np.ndarray:
        """First and second derivative of each row's loss."""
        chance = 1 / (1 + np.exp(-self.margin))
        return np.rint(np.stack([chance - self.label, chance * (1 - chance)]) / self.unit) * self.unit

    def grouped(self, bins: Bins) -> TrainingRows:
        """With features brought together for summing, as cells and the bins that these stand for.

        Features of two bins share a group as long as no row is in the upper bin of two of them, as
        for the levels of a category. Cell 0 then holds rows that are in no upper bin.
        """
        plain, shared = [], []
        for column, begin, end in zip(self.codes.T, bins.start[:-1], bins.start[1:], strict=True):
            if end - begin != 2:
                plain.append(((column - begin).astype(np.min_scalar_type(end - begin)), np.arange(begin, end), False))
                continue
            upper = column > begin
            cells, own = next((group for group in shared if not group[0][upper].any()), (None, None))
            if own is None:
                cells, own = np.zeros(len(column), self.codes.dtype), []
                shared.append((cells, own))
            own.append(begin + 1)
            cells[upper] = len(own)
        groups = plain + [(cells, np.array(own), True) for cells, own in shared]
        return replace(self, groups=groups, crossed=[(most, _crossed(groups, most)) for most in CROSSED_CELLS])

    def sums(self, slopes: np.ndarray, rows: np.ndarray, at: np.ndarray, nodes: int, width: int) -> np.ndarray:
        """``slopes`` of ``rows``, which lie in the nodes ``at``, by derivative, node and bin."""
        out = np.empty((2, nodes, width))
        every = len(rows) == len(self.label)
        weights = slopes if every else slopes[:, rows]
        # Combined groups take fewer passes over the rows, but have more cells to add up afterwards.
        combined = next((found for most, found in self.crossed if most * nodes <= len(rows)), self.crossed[-1][1])
        for cells, size, own, holds in combined:
            places = cells if every else cells[rows]
            if nodes > 1:
                places = at * size + places
            table = np.stack([np.bincount(places, weight, nodes * size) for weight in weights])
            out[..., own] = (table.reshape(-1, size) @ holds).reshape(2, nodes, -1)
        return out


def _crossed(groups: list[tuple], most: int) -> list[tuple]:
    """``groups`` in combinations of ``most`` cells at most; larger groups stay alone.

    Each comes with the number of its cells, its bins, and a matrix of the cells that each bin holds.
    """
    out = []
    for cells, own, is_shared in sorted(groups, key=lambda group: -len(group[1]) - group[2]):
        size = len(own) + is_shared
        holds = np.eye(size)
        if is_shared:
            own, holds = np.r_[own, own - 1], np.hstack([holds[:, 1:], 1 - holds[:, 1:]])
        fitting = next((k for k, group in enumerate(out) if group[1] * size <= most), None)
        if fitting is None:
            out.append((cells, size, own, holds))
            continue
        others, before, bins, held = out[fitting]
        out[fitting] = ((others.astype(np.int64) * size + cells).astype(np.min_scalar_type(before * size)), before * size,
                        np.r_[bins, own], np.hstack([np.repeat(held, size, axis=0), np.tile(holds, (before, 1))]))
    return out


def leaf_values(total: np.ndarray, settings: BoostedTrees) -> np.ndarray:
    return -_shrunk(total[0], settings.alpha) / (total[1] + settings.lam) * settings.learning_rate


def best_splits(sums: np.ndarray, total: np.ndarray, bins: Bins, settings: BoostedTrees) -> tuple:
    """Each node's largest gain, the last bin that goes left for it, and what goes left of ``total``."""
    def score(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return (_shrunk(g, settings.alpha) if settings.alpha else g) ** 2 / (h + settings.lam)

    # The bins of each feature before add up to the total.
    left = np.cumsum(sums, axis=2) - total[..., None] * bins.feature
    right = total[..., None] - left
    gain = score(*left) + score(*right) - score(*total)[:, None]
    gain[np.minimum(left[1], right[1]) < LEAST_WEIGHT] = 0
    gain[:, bins.start[1:] - 1] = 0
    cut, node = gain.argmax(axis=1), np.arange(len(gain))
    return gain[node, cut], cut, left[:, node, cut]


class GrowingTree:
    """Nodes of a tree so far, numbered in the order in which they came up."""

    def __init__(self, total: np.ndarray, bins: Bins, settings: BoostedTrees):
        self.bins, self.settings, self.size = bins, settings, 1
        self.values, self.splits = [leaf_values(total, settings)], []

    def split(self, nodes: np.ndarray, gain: np.ndarray, cut: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Split ``nodes``; ``totals`` belong to their children, whose values are returned."""
        left = self.size + 2 * np.arange(len(nodes))
        self.size += 2 * len(nodes)
        self.values.append(leaf_values(totals, self.settings))
        self.splits.append((nodes, np.stack([self.bins.feature[cut], self.bins.upper[cut], left, gain, cut], axis=1)))
        return self.values[-1]

    def table(self) -> np.ndarray:
        tree = np.tile(LEAF, (self.size, 1))
        tree[:, VALUE] = np.concatenate(self.values)
        for nodes, split in self.splits:
            tree[nodes[:, None], [FEATURE, THRESHOLD, LEFT, GAIN, BIN]] = split
        return tree


def _children(total: np.ndarray, left: np.ndarray) -> np.ndarray:
    return np.stack([left, total - left], axis=2).reshape(2, -1)


def _placed(members: np.ndarray, at: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose node has a new ``place``, and that place; others are marked -1."""
    own = place[at]
    if place.min() >= 0:
        return members, own
    kept = np.flatnonzero(own >= 0)
    return members[kept], own[kept]


def _places(nodes: np.ndarray, size: int) -> np.ndarray:
    """The position in ``nodes`` of each of ``size`` nodes, -1 for others."""
    place = np.full(size, -1)
    place[nodes] = np.arange(len(nodes))
    return place


def grow_tree(rows: TrainingRows, bins: Bins, settings: BoostedTrees) -> np.ndarray:
    return _grown(rows.grouped(bins), bins, settings)[0]


def _grown(rows: TrainingRows, bins: Bins, settings: BoostedTrees) -> tuple[np.ndarray, np.ndarray]:
    """A tree, and the value that it gives to each row.

    Of two siblings only the one with fewer rows is summed up; the other has what is left of the parent.
    Rows are followed only into nodes that are split further.
    """
    slopes, codes, width = rows.derivatives(), rows.codes.T.ravel(), bins.start[-1]
    total = slopes.sum(axis=1, keepdims=True)
    tree = GrowingTree(total, bins, settings)
    given = np.full(len(rows.label), tree.values[0][0])
    waiting = []

    def follow(level: int, first: int, nodes: np.ndarray, total: np.ndarray, sums: np.ndarray,
               members: np.ndarray, at: np.ndarray) -> None:
        """Note which ``nodes`` are to be split, and set the value of the rows in all others."""
        gain, cut, left = best_splits(sums, total[:, nodes], bins, settings)
        chosen = np.flatnonzero(gain > LEAST_GAIN)
        place = _places(nodes[chosen], total.shape[1])
        own = place[at]
        if place.min() < 0:
            ended = np.flatnonzero(own < 0)
            given[members[ended]] = tree.values[-1][at[ended]]
            kept = np.flatnonzero(own >= 0)
            members, own = members[kept], own[kept]
        for k in range(0, len(chosen), NODES_AT_ONCE):
            part = chosen[k:k + NODES_AT_ONCE]
            inside = (members, own) if len(part) == len(chosen) else _placed(members, own, _places(
                np.arange(k, k + len(part)), len(chosen)))
            waiting.append((level, first + nodes[part], gain[part], cut[part],
                            _children(total[:, nodes[part]], left[:, part]), sums[:, part], *inside))

    members, at = np.arange(len(given)), np.zeros(len(given), np.int64)
    follow(0, 0, np.zeros(1, np.int64), total, rows.sums(slopes, members, at, 1, width), members, at)
    while waiting:
        level, nodes, gain, cut, total, sums, members, at = waiting.pop()
        first = tree.size
        values = tree.split(nodes, gain, cut, total)
        is_right = codes[(bins.feature[cut] * len(given))[at] + members] > cut.astype(codes.dtype)[at]
        at = 2 * at
        at += is_right
        # A node lighter than two leaves can't be split.
        is_open = total[1] >= 2 * LEAST_WEIGHT
        pairs = np.flatnonzero(is_open.reshape(-1, 2).any(axis=1))
        if level + 1 == settings.max_depth or not len(pairs):
            given[members] = values[at]
            continue
        fewer = np.bincount(at, minlength=len(is_open)).reshape(-1, 2).argmin(axis=1)[pairs]
        place = _places(2 * pairs + fewer, len(is_open))
        small = rows.sums(slopes, *_placed(members, at, place), len(pairs), width)
        both = np.empty((2, len(is_open), width))
        both[:, 2 * pairs + fewer] = small
        both[:, 2 * pairs + 1 - fewer] = sums[:, pairs] - small
        following = np.flatnonzero(is_open)
        follow(level + 1, first, following, total, both[:, following], members, at)
    return tree.table(), given


def grow_trees(rows: TrainingRows, bins: Bins, settings: BoostedTrees) -> list[np.ndarray]:
    """The trees of a model, with their values already scaled by the learning rate."""
    trees, rows = [], rows.grouped(bins)
    for _ in range(settings.n_trees):
        tree, given = _grown(rows, bins, settings)
        trees.append(tree)
        rows = replace(rows, margin=rows.margin + given)
    return trees


def grow_spread_tree(rows: RDD, earlier: list[np.ndarray], bins: Bins, settings: BoostedTrees) -> np.ndarray:
    """The tree that follows ``earlier`` ones, by one Spark job per level over partitions of training rows."""
    tree, nodes = None, np.zeros(1, np.int64)
    for _ in range(settings.max_depth):
        known = np.array([LEAF]) if tree is None else tree.table()

        def sums(part: TrainingRows, known=known, nodes=nodes) -> Iterator[tuple[int, np.ndarray]]:
            place = np.full(len(known), -1)
            place[nodes] = np.arange(len(nodes))
            at, slopes = place[leaves(known, part.codes, BIN)], part.after(earlier).derivatives()
            for first in range(0, len(nodes), NODES_AT_ONCE):
                size = min(NODES_AT_ONCE, len(nodes) - first)
                own = np.flatnonzero((at >= first) & (at < first + size))
                yield first, part.sums(slopes, own, at[own] - first, size, bins.start[-1])

        def choose(found: tuple[int, np.ndarray]) -> tuple:
            first, added = found
            # Every row is in one bin of the first feature.
            total = added[..., :bins.start[1]].sum(axis=2)
            return first, total, *best_splits(added, total, bins, settings)

        found = sorted(rows.flatMap(sums).reduceByKey(add).map(choose).collect(), key=lambda part: part[0])
        total, gain, cut, left = (np.concatenate(parts, axis=-1) for parts in list(zip(*found, strict=True))[1:])
        tree = tree or GrowingTree(total, bins, settings)
        chosen = np.flatnonzero(gain > LEAST_GAIN)
        first, total = tree.size, _children(total[:, chosen], left[:, chosen])
        tree.split(nodes[chosen], gain[chosen], cut[chosen], total)
        nodes = first + np.flatnonzero(total[1] >= 2 * LEAST_WEIGHT)
        if not len(nodes):
            break
    return tree.table()


def grow_spread_trees(rows: RDD, bins: Bins, settings: BoostedTrees) -> list[np.ndarray]:
    """The same trees as ``grow_trees``, for rows in many partitions."""
    trees: list[np.ndarray] = []
    rows, stored = rows.persist(StorageLevel.MEMORY_AND_DISK), 0
    for _ in range(settings.n_trees):
        trees.append(grow_spread_tree(rows, trees[stored:], bins, settings))
        if len(trees) - stored == TREES_STORED:
            known, old = trees[stored:], rows
            rows = old.map(lambda part, known=known: part.after(known)).persist(StorageLevel.MEMORY_AND_DISK)
            rows.count()
            old.unpersist()
            stored = len(trees)
    rows.unpersist()
    return trees


def bin_edges(rows: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Upper ends of each feature's bins, at its quantiles over all rows of ``values``.

    The last bin has no end, so the largest value is none: a level of a category has two bins.
    """
    width = len(rows.first()["values"])
    steps = [i / max_bins for i in range(1, max_bins)]
    found = rows.select(*[F.struct(F.percentile_approx(F.col("values")[i], steps), F.max(F.col("values")[i])).alias(f"f{i}")
                          for i in range(width)]).first()
    return [np.array([end for end in np.unique(ends) if end < largest]) for ends, largest in found]


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _values(train: DataFrame) -> DataFrame:
    return train.select(vector_to_array("features").alias("values"), F.col("label").cast("double").alias("label"))


@dataclass(frozen=True)
class Layout:
    """What all models of the same training rows start from: the number of rows, the log-odds of their
    labels and the bins of their features."""

    count: int
    start: float
    bins: Bins | None


def layout(train: DataFrame, max_bins: int = 64) -> Layout:
    rows = _values(train)
    count, ones = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not count:
        return Layout(0, 0.0, None)
    share = float(np.clip(ones / count, 1e-6, 1 - 1e-6))
    return Layout(count, float(np.log(share / (1 - share))), Bins(bin_edges(rows, max_bins)))


@dataclass(frozen=True)
class BoostedTrees:
    """Settings of a model; ``fit`` takes rows with a ``features`` vector and a 0/1 ``label``."""

    max_depth: int = 6
    learning_rate: float = 0.3
    n_trees: int = 100
    alpha: float = 0.0
    lam: float = 1.0
    max_bins: int = 64

    def fit(self, train: DataFrame, known: Layout | None = None) -> BoostedModel:
        """``known`` is the layout of ``train``, for several models of the same rows."""
        ship_package(train.sparkSession)
        known = known or layout(train, self.max_bins)
        count, start, bins = known.count, known.start, known.bins
        if not count:
            return BoostedModel(0.0, [])
        together = count <= PARTITION_ROWS
        partitions = 1 if together else max(-(-count // PARTITION_ROWS), train.sparkSession.sparkContext.defaultParallelism)
        # Sums over all rows and features then fit the 53 bits of a float.
        unit = 2.0 ** ((count * len(bins.edges)).bit_length() - 52)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = [(bins.codes(_matrix(batch.column("values"))), batch.column("label").to_numpy())
                   for batch in batches if batch.num_rows]
            if not own:
                return
            codes, label = map(np.concatenate, zip(*own, strict=True))
            found = TrainingRows(np.asfortranarray(codes), label, np.full(len(label), start), unit)
            yield pa.RecordBatch.from_pydict({"found": pa.array([pickle.dumps(
                grow_trees(found, bins, self) if together else found.grouped(bins))])})

        found = (_values(train).repartition(partitions).mapInArrow(run, "found binary").rdd
                 .map(lambda row: pickle.loads(row.found)))
        return BoostedModel(start, found.first() if together else grow_spread_trees(found, bins, self))


@dataclass
class BoostedModel:
    start: float
    trees: list[np.ndarray]

    def margins(self, df: DataFrame, counts: list[int]) -> DataFrame:
        """``df`` with ``margins``: the log-odds after the first ``counts`` trees, ascending."""
        ship_package(df.sparkSession)
        model = df.sparkSession.sparkContext.broadcast((self.start, self.trees))

        @F.arrow_udf("array<double>")
        def run(values: pa.Array) -> pa.Array:
            start, trees = model.value
            x = _matrix(values)
            total, done, out = np.full(len(x), start), 0, []
            for count in counts:
                for tree in trees[done:count]:
                    total = total + tree[leaves(tree, x), VALUE]
                done = count
                out.append(total)
            return pa.array(list(np.stack(out, axis=1)), pa.list_(pa.float64()))

        return df.withColumn("margins", run(vector_to_array("features")))

    def importances(self, width: int) -> np.ndarray:
        """Each feature's share of the gain of all splits; zeros if no tree splits."""
        gains = np.zeros(width)
        for tree in self.trees:
            splits = tree[tree[:, FEATURE] >= 0]
            np.add.at(gains, splits[:, FEATURE].astype(np.int64), splits[:, GAIN])
        return gains / (gains.sum() or 1)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (a vector of both classes) and ``prediction``."""
        chance = 1 / (1 + F.exp(-F.col("margins")[0]))
        return (self.margins(df, [len(self.trees)])
                .withColumn("probability", array_to_vector(F.array(1 - chance, chance)))
                .withColumn("prediction", (F.col("margins")[0] > 0).cast("double")).drop("margins"))
