"""Random forests of regression trees, grown in a few jobs however deep they are.

Summing every feature's bins for each node of a level works while nodes are few. In a deep
forest most nodes hold a handful of rows, and their empty bins outweigh the table many times
over. So only nodes with more than ``LOCAL_ROWS`` rows are split by sums over all tasks. The
rows of a smaller node go to one task, which grows everything below it. Each tree has a
bootstrap sample of its own, so nodes of different trees are finished side by side. A table
of no more rows than that is copied to every task once, which draws the samples of its trees.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import boosting

#: Rows of the largest node that is finished in one task.
LOCAL_ROWS = 500_000
#: Rows of all trees together that are worth a task of their own.
ROWS_PER_TASK = 100_000
#: Cells (nodes times bins) that are summed at once, so that they stay in a processor's cache.
CELLS = 2 ** 17
#: Rows in nodes too small to be split that are worth leaving out of the next level.
IDLE_ROWS = 10_000
#: Gains below this share of a node's squares are rounding errors.
LEAST_GAIN = 1e-9


@dataclass(frozen=True)
class Settings:
    """``numTrees`` trees of at most ``maxDepth`` levels of splits, with at least
    ``minInstancesPerNode`` rows in every leaf. Every split may use every feature."""

    numTrees: int = 20
    maxDepth: int = 5
    minInstancesPerNode: int = 1
    seed: int = 42


@dataclass
class Nodes:
    """A binary tree: the children of node i are ``child[i]`` (bins up to ``split[i]``) and
    the one after it. Leaves have feature -1."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def join(self, at: int, other: Nodes) -> Nodes:
        """This tree with the leaf ``at`` replaced by ``other``."""
        shifted = np.where(other.feature >= 0, other.child + len(self.feature) - 1, 0)
        both = {}
        for name, own in vars(self).items():
            new = shifted if name == "child" else getattr(other, name)
            both[name] = np.concatenate([own, new[1:]])
            both[name][at] = new[0]
        return Nodes(**both)


# ---------------------------------------------------------------- steps within tasks

def grow(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, depth: int, least_rows: int,
         columns: boosting.Columns | None = None) -> Nodes:
    """The tree below a node with these rows (``bins``: features x rows, or ``columns`` x rows), level by level.

    Rows are summed by node and bin. Only bins that hold rows are looked at further, so a
    level costs little more than reading its rows, however many nodes it has."""
    if columns is None:
        columns = boosting.Columns.share(bins)
        bins = columns.fill(bins)
    bits = [int(b.max(initial=0)).bit_length() for b in bins]
    at_once = CELLS >> max(bits, default=0)
    wy, node = weight * y, np.zeros(len(y), np.int64)
    total, sums, squares = (np.array([v.sum()]) for v in (weight, wy, wy * y))
    levels, made, n_nodes, present = [], 1, 1, np.ones(1, bool)
    for level in range(depth + 1):
        feature, split, gain = np.full(n_nodes, -1, np.int16), np.zeros(n_nodes, np.uint8), LEAST_GAIN * squares
        for first in range(0, n_nodes, at_once) if level < depth else ():
            part = slice(first, first + at_once)
            rows = slice(*np.searchsorted(node, (first, first + at_once)))
            _split_nodes(columns, bits, bins[:, rows], node[rows] - first, weight[rows], wy[rows], total[part], sums[part],
                         present[part], least_rows, feature[part], split[part], gain[part])
        inner = feature >= 0
        below = 2 * (np.cumsum(inner) - 1)  # the left child's number on the next level
        levels.append((feature, split, np.where(inner, made + below, 0), sums / total, np.where(inner, gain, 0)))
        n_nodes = 2 * int(inner.sum())
        made += n_nodes
        if not n_nodes:
            break
        rows = np.flatnonzero(inner[node])
        old = node[rows]
        column, above, upto = columns.right_side(feature, split)
        value = bins[column[old], rows]
        node = below[old] + ((value > above[old]) & (value <= upto[old]))
        # Sorted by node, so that the sums of neighbouring rows are near each other in memory.
        order = np.argsort(node.astype(np.uint16 if n_nodes < 65_536 else np.int32), kind="stable")
        rows, node = rows[order], node[order]
        y, wy, weight = y[rows], wy[rows], weight[rows]
        total, sums, squares = (np.bincount(node, v, n_nodes) for v in (weight, wy, wy * y))
        if level + 1 == depth:
            continue  # Leaves need no bins.
        present = total >= 2 * least_rows
        kept = present[node]
        if len(node) - np.count_nonzero(kept) > IDLE_ROWS:
            rows, node, y, wy, weight = (v[kept] for v in (rows, node, y, wy, weight))
        else:
            present = np.ones(n_nodes, bool)
        bins = np.take(bins, rows, axis=1)
    return Nodes(*(np.concatenate(part) for part in zip(*levels)))


def _split_nodes(columns: boosting.Columns, bits: list[int], bins: np.ndarray, node: np.ndarray, weight: np.ndarray, wy: np.ndarray,
                 total: np.ndarray, sums: np.ndarray, present: np.ndarray, least_rows: int,
                 feature: np.ndarray, split: np.ndarray, gain: np.ndarray) -> None:
    """Writes the best split of each node into ``feature``, ``split`` and ``gain``, if it gains more than is there.
    Only the rows of nodes that are ``present`` are among these."""
    own = sums ** 2 / total
    before_w, before = (np.cumsum(v * present) - v * present for v in (total, sums))
    for f, members in enumerate(columns.members):
        cell = (node << bits[f]) + bins[f]
        w = np.bincount(cell, weight)
        filled = np.flatnonzero(w > 0)
        k, value = filled >> bits[f], filled & ((1 << bits[f]) - 1)
        if len(members) == 1:
            left_w, left = np.cumsum(w[filled]) - before_w[k], np.cumsum(np.bincount(cell, wy)[filled]) - before[k]
        else:  # Rows with an indicator go right, all others left.
            left_w, left = total[k] - w[filled], sums[k] - np.bincount(cell, wy)[filled]
            left_w[value == 0] = 0
        right_w = total[k] - left_w
        allowed = np.flatnonzero((left_w >= least_rows) & (right_w >= least_rows))
        if not len(allowed):
            continue
        k, left = k[allowed], left[allowed]
        gains = left ** 2 / left_w[allowed] + (sums[k] - left) ** 2 / right_w[allowed] - own[k]
        starts = np.flatnonzero(np.diff(k, prepend=-1))
        best, owner = np.maximum.reduceat(gains, starts), k[starts]
        target = np.full(len(total), np.inf)
        target[owner] = np.where(best > gain[owner], best, np.inf)
        hit = np.flatnonzero(gains == target[k])[::-1]  # of equal ones the first is written last
        value = value[allowed[hit]]
        feature[k[hit]], split[k[hit]] = (members[0], value) if len(members) == 1 else (members[value - 1], 0)
        gain[k[hit]] = gains[hit]


def _draw(seed: int, tree: int, partition: int, block: int, n: int) -> np.ndarray:
    """How often a tree's bootstrap sample has each of a block's ``n`` rows."""
    return np.random.default_rng([seed, tree, partition, block]).poisson(1.0, n).astype(np.uint8)


def _copies(partition: int, blocks: Iterator, tasks: int) -> Iterator[tuple]:
    """Every block, for each of the tasks."""
    for i, (_, bins, labels, predicted) in enumerate(blocks):
        packed = pickle.dumps((np.ascontiguousarray(bins.T), labels - predicted))
        yield from ((task, (partition, i, packed)) for task in range(tasks))


def _grow_trees(group: tuple, tasks: int, settings: Settings) -> Iterator[tuple[int, bytes]]:
    """Every ``tasks``-th tree, from all rows."""
    task, parts = group
    places, parts = zip(*(((partition, i), pickle.loads(packed)) for partition, i, packed in sorted(parts)))
    bins, residual = np.concatenate([part[0] for part in parts], axis=1), np.concatenate([part[1] for part in parts])
    columns = boosting.Columns.share(bins)
    bins = columns.fill(bins)
    for tree in range(task, settings.numTrees, tasks):
        drawn = np.concatenate([_draw(settings.seed, tree, *place, len(part[1])) for place, part in zip(places, parts)])
        used = np.flatnonzero(drawn)
        if len(used):
            sample = np.take(bins, used, axis=1), residual[used], drawn[used].astype(float)
            yield tree, _packed(grow(*sample, settings.maxDepth, settings.minInstancesPerNode, columns))


def _sampled(partition: int, blocks: list, tree: int, top: boosting.Tree, levels: int, seed: int) -> Iterator[tuple]:
    """(bins, residuals, times drawn, node of the top) of a tree's bootstrap sample, block by block."""
    for i, (_, bins, labels, predicted) in enumerate(blocks):
        drawn = _draw(seed, tree, partition, i, len(labels))
        used = np.flatnonzero(drawn)
        yield bins[used], (labels - predicted)[used], drawn[used], boosting.find_leaves(top.feature, top.split, bins[used], levels)


def _large_node_sums(partition: int, blocks: Iterator, tops: dict, large: dict, level: int, seed: int) -> Iterator[tuple]:
    """((tree, node), sums of residuals and counts by feature and bin) for the nodes to be split over all tasks."""
    blocks = list(blocks)
    for tree, nodes in large.items():
        sums = {}
        for bins, residual, drawn, at in _sampled(partition, blocks, tree, tops[tree], level, seed):
            for node in nodes:
                rows = at == node
                own = boosting.sum_bins(bins[rows], np.zeros(int(rows.sum()), np.int64), residual[rows], 1, drawn[rows])
                sums[node] = sums[node] + own if node in sums else own
        yield from (((tree, node), found) for node, found in sums.items())


def _split_node(sums: np.ndarray, least_rows: int) -> tuple:
    """(feature, split, gain, counts and means of both sides)"""
    best = {name: found[0] for name, found in boosting.best_splits(sums, least_rows).items()}
    counts = sums[1, 0, int(best["feature"])]
    left = counts[: int(best["split"]) + 1].sum()
    return best["feature"], best["split"], best["gain"], (left, counts.sum() - left), (best["left"], best["right"])


def _rows_by_node(partition: int, blocks: Iterator, tops: dict, numbers: dict, levels: int, seed: int) -> Iterator[tuple]:
    """Each tree's sample, by the number of the node in which it is finished."""
    blocks = list(blocks)
    for tree, top in tops.items():
        for bins, residual, drawn, at in _sampled(partition, blocks, tree, top, levels, seed):
            for node in np.unique(at).tolist():
                if (tree, node) in numbers:
                    rows = at == node
                    yield numbers[tree, node], pickle.dumps((bins[rows], residual[rows], drawn[rows]))


def _finish(group: tuple, keys: list[tuple], settings: Settings) -> tuple[tuple, bytes]:
    number, parts = group
    bins, residual, drawn = (np.concatenate(part) for part in zip(*map(pickle.loads, parts)))
    depth = settings.maxDepth - (keys[number][1] + 1).bit_length() + 1
    return keys[number], _packed(grow(np.ascontiguousarray(bins.T), residual, drawn.astype(float), depth, settings.minInstancesPerNode))


def _packed(nodes: Nodes) -> bytes:
    return zlib.compress(pickle.dumps(nodes), 1)


# ---------------------------------------------------------------- growing

def fit_forest(frame: DataFrame, settings: Settings) -> ForestModel:
    """A forest for a frame of (features vector, label). Rows without a label are left
    out; without rows it predicts 0."""
    rows = boosting.model_rows([frame])
    edges, start, counts = boosting.summarize(rows)
    if not counts:
        return ForestModel()
    n, edges, start = counts[0], edges[0], start[0]
    blocks = boosting.binned_blocks(rows, {0: edges}, {0: start}, n).persist(StorageLevel.MEMORY_AND_DISK)
    if n <= LOCAL_ROWS:
        tasks = min(settings.numTrees, math.ceil(settings.numTrees * n / ROWS_PER_TASK), 3 * blocks.context.defaultParallelism)
        grown = dict(blocks.mapPartitionsWithIndex(partial(_copies, tasks=tasks)).groupByKey(tasks)
                     .flatMap(partial(_grow_trees, tasks=tasks, settings=settings)).collect())
        blocks.unpersist()
        # A tree whose sample is empty predicts the mean.
        mean = _packed(Nodes(*(np.array([v]) for v in (-1, 0, 0, 0.0, 0.0))))
        return ForestModel(start, edges, [grown.get(t, mean) for t in range(settings.numTrees)])
    tops = {t: boosting.Tree(0) for t in range(settings.numTrees)}
    # Nodes to be split by all tasks, by tree; the others are finished by one task each.
    large, small, level = {t: [0] for t in tops}, [], 0
    while large and level < settings.maxDepth:
        sums = blocks.mapPartitionsWithIndex(partial(_large_node_sums, tops=tops, large=large, level=level, seed=settings.seed))
        found = sums.reduceByKey(np.add).mapValues(partial(_split_node, least_rows=settings.minInstancesPerNode)).collect()
        level += 1
        tops = {t: top.deepen() for t, top in tops.items()}
        large = {}
        for (t, node), (feature, split, gain, sizes, means) in found:
            if gain <= 0:
                continue
            top = tops[t]
            top.feature[node], top.split[node], top.gain[node] = feature, split, gain
            for child, size, mean in zip((2 * node + 1, 2 * node + 2), sizes, means):
                top.value[child] = mean
                if size > LOCAL_ROWS:
                    large.setdefault(t, []).append(child)
                else:
                    small.append((t, child))
    numbers = {key: i for i, key in enumerate(small)}
    parts = blocks.mapPartitionsWithIndex(partial(_rows_by_node, tops=tops, numbers=numbers, levels=level, seed=settings.seed))
    tasks = min(len(small), math.ceil(settings.numTrees * n / LOCAL_ROWS))
    grown = dict(parts.groupByKey(max(1, tasks)).map(partial(_finish, keys=small, settings=settings)).collect())
    blocks.unpersist()
    trees = []
    for t, top in tops.items():
        inner = top.feature >= 0
        nodes = Nodes(top.feature.astype(np.int16), top.split, np.where(inner, 2 * np.arange(len(inner)) + 1, 0), top.value, top.gain)
        for key in [key for key in grown if key[0] == t]:
            nodes = nodes.join(key[1], pickle.loads(zlib.decompress(grown[key])))
        trees.append(_packed(nodes))
    return ForestModel(start, edges, trees)


# ---------------------------------------------------------------- pipeline stages

class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model = self.instance
        shape = pickle.dumps((model.start, model.edges))
        self.sparkSession.createDataFrame([(i, part) for i, part in enumerate([shape, *model.trees])], "id int, part binary").write.parquet(f"{path}/trees")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        shape, *model.trees = [bytes(r.part) for r in self.sparkSession.read.parquet(f"{path}/trees").orderBy("id").collect()]
        model.start, model.edges = pickle.loads(shape)
        return model


class ForestModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """Predicts the mean over its trees; saved and loaded as a stage of an ML pipeline."""

    def __init__(self, start: float = 0.0, edges: list = (), trees: list = ()):
        super().__init__()
        self.start, self.edges, self.trees = start, list(edges), list(trees)

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)

    @property
    def numFeatures(self) -> int:
        return len(self.edges)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gain, as a mean over trees."""
        total = np.zeros(self.numFeatures)
        for packed in self.trees:
            nodes = pickle.loads(zlib.decompress(packed))
            inner = nodes.feature >= 0
            gain = np.bincount(nodes.feature[inner], nodes.gain[inner], self.numFeatures)
            total += gain / (gain.sum() or 1.0)
        return DenseVector(total / (total.sum() or 1.0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        start, edges, packed = self.start, self.edges, self.trees

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [pickle.loads(zlib.decompress(tree)) for tree in packed]
            for features in batches:
                out = np.zeros(len(features))
                if trees:
                    bins = boosting.to_bins(features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1), edges)
                    for tree in trees:
                        out += _values(tree, bins)
                yield pa.array(start + out / max(1, len(trees)))

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))


def _values(tree: Nodes, bins: np.ndarray) -> np.ndarray:
    node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(rows):
        at = node[rows]
        inner = tree.feature[at] >= 0
        rows, at = rows[inner], at[inner]
        node[rows] = tree.child[at] + (bins[rows, tree.feature[at]] > tree.split[at])
    return tree.value[node]


class ForestRegressor(Estimator):
    def __init__(self, **settings):
        super().__init__()
        self.settings = Settings(**settings)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        return fit_forest(dataset, self.settings)
