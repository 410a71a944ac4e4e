"""Gradient-boosted regression trees, many models grown together.

Boosting takes a pass over the rows for every level of every tree, and a tree can't start
before the one before it is done: 300 trees of depth 5 are 1,500 passes. On small and
middling tables nearly all of that time is the scheduling of jobs. Here one pass serves
all models at once (folds, targets), so fifteen fits take as many jobs as one. A model
whose table is so small that a task sums it faster than a job starts is grown in that task,
beside those of the other small tables.

A pass sums residuals and counts for each model, tree node, feature and bin within every
task, adds the sums up over tasks, and picks the best splits where they were added up.
Only the splits reach the driver. The rows stay on the executors with their present
predictions, cached once a tree, and checkpointed now and then to keep the lineage short.
The passes are RDD steps, as planning a query for each would take longer than the work.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 64
ROWS_PER_PARTITION = 50_000
#: Values (rows times features) that a task sums in about the time that a job takes to start
#: and to wait for others.
LOCAL_VALUES = 20_000_000
#: Indicators that take a task about as long as one other feature.
INDICATORS_PER_FEATURE = 8
#: Trees between two checkpoints of the rows.
CHECKPOINT_TREES = 50


@dataclass(frozen=True)
class Settings:
    """``maxIter`` trees of at most ``maxDepth`` levels of splits, each fitted to a random
    share ``subsamplingRate`` of the rows and counted with weight ``stepSize``."""

    maxIter: int = 100
    maxDepth: int = 5
    stepSize: float = 0.1
    subsamplingRate: float = 1.0
    seed: int = 42


class Tree:
    """A binary tree in heap order: the children of node i are 2i+1 and 2i+2. Rows go left
    if their bin of ``feature`` is at most ``split``; leaves have feature -1."""

    def __init__(self, depth: int):
        nodes = 2 ** (depth + 1) - 1
        self.feature = np.full(nodes, -1, np.int32)
        self.split = np.zeros(nodes, np.uint8)
        self.value = np.zeros(nodes)
        self.gain = np.zeros(nodes)

    def values_below(self) -> np.ndarray:
        """The value of every node, where nodes below a leaf have that of the leaf."""
        value = self.value.copy()
        for node in range(len(value) // 2):
            if self.feature[node] < 0:
                value[2 * node + 1:2 * node + 3] = value[node]
        return value

    def deepen(self) -> Tree:
        """This tree with room for one more level."""
        tree = Tree(len(self.feature).bit_length())
        for name, values in vars(self).items():
            getattr(tree, name)[: len(values)] = values
        return tree


def find_leaves(feature: np.ndarray, split: np.ndarray, values: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row of ``values`` (rows x features) reaches after ``levels`` splits."""
    node = np.zeros(len(values), np.int64)
    rows = np.arange(len(values))
    for _ in range(levels):
        wanted = feature[node]
        inner = wanted >= 0
        if not inner.any():
            break
        right = values[rows, wanted] > split[node]
        node = np.where(inner, 2 * node + 1 + right, node)
    return node


# ---------------------------------------------------------------- steps within tasks

def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every value of a table (rows x features), stored feature by feature."""
    bins = np.zeros(values.shape, np.uint8, order="F")
    for f, edge in enumerate(edges):
        bins[:, f] = np.searchsorted(edge, values[:, f])
    return bins


def take_rows(bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """These rows, still stored feature by feature, which plain indexing doesn't promise."""
    return np.take(bins.T, rows, axis=1).T


def sum_bins(bins: np.ndarray, node: np.ndarray, residual: np.ndarray, nodes: int, times: np.ndarray | None = None) -> np.ndarray:
    """Residuals and counts [2, node, feature, bin] of rows, each taken ``times`` times.

    Most rows of an indicator are in its first bin. Only the others are summed then; the
    first bin has what they leave of the total."""
    sums = np.zeros((2, nodes, bins.shape[1], MAX_BINS))
    first = node * MAX_BINS
    weights = residual if times is None else residual * times, times
    totals = [np.bincount(node, weight, nodes) for weight in weights]
    for f in range(bins.shape[1]):
        others = bins[:, f] > 0
        rows = np.flatnonzero(others) if 2 * np.count_nonzero(others) < len(node) else None
        cell = first + bins[:, f] if rows is None else first[rows] + bins[rows, f]
        for k, weight in enumerate(weights):
            weight = weight if rows is None or weight is None else weight[rows]
            sums[k, :, f] = np.bincount(cell, weight, nodes * MAX_BINS).reshape(nodes, MAX_BINS)
            if rows is not None:
                sums[k, :, f, 0] = totals[k] - sums[k, :, f].sum(axis=1)
    return _without_rounding(sums)


def pair_up(bins: np.ndarray) -> np.ndarray:
    """Two neighbouring features in one value each, so that one pass over the rows sums both."""
    pairs = bins[:, ::2].astype(np.uint16, order="F") * np.uint16(MAX_BINS)
    pairs[:, :bins.shape[1] // 2] += bins[:, 1::2]
    return pairs


def sum_pairs(pairs: np.ndarray, node: np.ndarray, residual: np.ndarray, nodes: int, features: int) -> np.ndarray:
    """What :func:`sum_bins` returns, from paired features. Faster if rows outnumber the pairs of bins."""
    sums = np.zeros((2, nodes, pairs.shape[1], 2, MAX_BINS))
    first = node * MAX_BINS ** 2
    for f in range(pairs.shape[1]):
        cell = first + pairs[:, f]
        for k, weight in enumerate((residual, None)):
            both = np.bincount(cell, weight, nodes * MAX_BINS ** 2).reshape(nodes, MAX_BINS, MAX_BINS)
            sums[k, :, f, 0], sums[k, :, f, 1] = both.sum(axis=2), both.sum(axis=1)
    return _without_rounding(sums.reshape(2, nodes, -1, MAX_BINS)[:, :, :features])


@dataclass(frozen=True)
class Columns:
    """Features in as few columns as hold them. Indicators of which no row has two, like those of one
    category, share a column: 0 stands for none of them and k for the kth. A split of any of them is
    found in the sums of their column."""

    members: list[np.ndarray]

    @classmethod
    def share(cls, bins: np.ndarray) -> Columns:
        """The columns for these rows (``bins``: features x rows)."""
        indicators = np.flatnonzero(bins.max(axis=1, initial=0) <= 1)
        together = np.zeros((len(indicators), len(indicators)), bool)
        for start in range(0, bins.shape[1], ROWS_PER_PARTITION):
            part = bins[indicators, start:start + ROWS_PER_PARTITION].astype(np.float32)
            together |= part @ part.T > 0
        groups = []
        for i in range(len(indicators)):
            free = (g for g in groups if len(g) < MAX_BINS - 1 and not together[i, g].any())
            group = next(free, None)
            if group is None:
                groups.append([i])
            else:
                group.append(i)
        others = np.setdiff1d(np.arange(len(bins)), indicators)
        return cls([np.array([f]) for f in others] + [indicators[g] for g in groups])

    def fill(self, bins: np.ndarray) -> np.ndarray:
        """The rows (``bins``: features x rows) as columns x rows."""
        filled = np.zeros((len(self.members), bins.shape[1]), np.uint8)
        for column, features in zip(filled, self.members):
            for k, f in enumerate(features, 1):
                column += bins[f] * np.uint8(k)
        return filled

    def right_side(self, feature: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The column of each split and the range (above, up to) of its values that go right."""
        column, place = np.zeros((2, sum(map(len, self.members))), np.int64)
        for c, features in enumerate(self.members):
            column[features] = c
            place[features] = np.arange(1, len(features) + 1) if len(features) > 1 else 0
        place = place[feature]
        return column[feature], np.where(place, place - 1, split), np.where(place, place, MAX_BINS)

    def by_feature(self, sums: np.ndarray) -> np.ndarray:
        """Sums [2, node, column, bin] as those of every feature."""
        found = np.zeros((*sums.shape[:2], sum(map(len, self.members)), MAX_BINS))
        for c, features in enumerate(self.members):
            if len(features) == 1:
                found[:, :, features[0]] = sums[:, :, c]
            else:
                own = sums[:, :, c, 1:len(features) + 1]
                found[:, :, features, 1] = own
                found[:, :, features, 0] = sums[:, :, c].sum(axis=2, keepdims=True) - own
        return _without_rounding(found)


def _without_rounding(sums: np.ndarray) -> np.ndarray:
    """Bins without rows have no residual, also where a difference of sums left a rounding error."""
    sums[0][sums[1] == 0] = 0
    return sums


def _to_blocks(batches: Iterator[pa.RecordBatch], edges: dict, start: dict) -> Iterator[pa.RecordBatch]:
    """Rows as blocks (model, bins, labels, predictions) of one model each."""
    for batch in batches:
        for model in pc.unique(batch["model"]).to_pylist():
            rows = batch.filter(pc.equal(batch["model"], model))
            values = rows["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(edges[model]))
            block = model, to_bins(values, edges[model]), rows["label"].to_numpy(), np.full(len(rows), start[model])
            yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})


def _add_tree(block: tuple, trees: dict, settings: dict) -> tuple:
    model, bins, labels, predicted = block
    if model in trees:
        tree, s = trees[model], settings[model]
        predicted = predicted + s.stepSize * tree.value[find_leaves(tree.feature, tree.split, bins, s.maxDepth)]
    return model, bins, labels, predicted


def _drawn(s: Settings, number: int, partition: int, block: int, n: int) -> np.ndarray:
    """Which of a block's ``n`` rows a tree is fitted to: the same ones at every level, also in a task that runs again."""
    if s.subsamplingRate >= 1:
        return np.ones(n, bool)
    return np.random.default_rng([s.seed, number, partition, block]).random(n) < s.subsamplingRate


def _level_sums(partition: int, blocks, trees: dict, settings: dict, number: int, level: int) -> Iterator[tuple]:
    """(model, sums): residuals and counts [2, node of the level, feature, bin] of a task's rows."""
    sums = {}
    for i, (model, bins, labels, predicted) in enumerate(blocks):
        if model not in trees:
            continue
        tree, s = trees[model], settings[model]
        node = find_leaves(tree.feature, tree.split, bins, level) - (2 ** level - 1)
        used = np.flatnonzero((node >= 0) & _drawn(s, number, partition, i, len(node)))
        both = sum_bins(take_rows(bins, used), node[used], (labels - predicted)[used], 2 ** level)
        sums[model] = sums[model] + both if model in sums else both
    yield from sums.items()


def best_splits(sums: np.ndarray, least_rows: int = 1) -> dict[str, np.ndarray]:
    """For each node of a level the split that lowers the squared error most and leaves ``least_rows``
    on both sides, its gain (0: none) and the mean residual of the node (``own``) and of both sides."""
    nodes, features, bins = sums.shape[1:]
    if not features:
        return {k: np.zeros(nodes) for k in ("feature", "split", "gain", "own", "left", "right")}
    below = sums.cumsum(axis=3)
    total = below[..., -1:]
    above = total - below
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = below[0] ** 2 / below[1] + above[0] ** 2 / above[1] - total[0] ** 2 / total[1]
        gain = np.where((below[1] >= least_rows) & (above[1] >= least_rows), gain, 0.0).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        at = np.arange(nodes), *np.divmod(best, bins)
        mean = lambda s: np.nan_to_num(s[0] / s[1])
        return {"feature": at[1], "split": at[2], "gain": gain[at[0], best], "own": mean(total[:, :, 0, 0]),
                "left": mean(below[:, *at]), "right": mean(above[:, *at])}


# ---------------------------------------------------------------- growing

def _bin_edges(rows: DataFrame) -> dict[int, list[np.ndarray]]:
    """Up to 63 quantiles of every feature of every model: where bins end."""
    shares = [k / MAX_BINS for k in range(1, MAX_BINS)]
    found = (rows.select("model", F.posexplode("x").alias("f", "v")).groupBy("model", "f")
             .agg(F.percentile_approx("v", shares).alias("edges")).orderBy("model", "f").collect())
    edges = {}
    for r in found:
        edges.setdefault(r["model"], []).append(np.unique(r["edges"]))
    return edges


def _grow_tree(find_splits, trees: dict[int, Tree], settings: dict) -> None:
    """Fills one tree of each model. ``find_splits(growing, level)`` gives (model, best splits) of a level."""
    growing = trees
    for level in range(max(settings[m].maxDepth for m in trees)):
        growing = {m: t for m, t in growing.items() if level < settings[m].maxDepth}
        if not growing:
            break
        first = 2 ** level - 1
        splitting = {}
        for m, found in find_splits(growing, level):
            tree = trees[m]
            if level == 0:
                tree.value[0] = found["own"][0]
            at = np.flatnonzero(found["gain"] > 0)
            if len(at):
                splitting[m] = tree
            node = first + at
            tree.feature[node], tree.split[node], tree.gain[node] = found["feature"][at], found["split"][at], found["gain"][at]
            tree.value[2 * node + 1], tree.value[2 * node + 2] = found["left"][at], found["right"][at]
        growing = splitting


def model_rows(frames: list[DataFrame]) -> DataFrame:
    """``model, x, label``: the labelled rows of all frames, numbered by frame."""
    return reduce(DataFrame.unionByName, [
        f.select(F.lit(i).alias("model"), vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"))
        for i, f in enumerate(frames)]).where(F.col("label").isNotNull())


def summarize(rows: DataFrame) -> tuple[dict, dict, dict]:
    """Bin edges, mean label and number of rows of each model that has rows."""
    totals = {r["model"]: r for r in rows.groupBy("model").agg(F.avg("label").alias("mean"), F.count("*").alias("n")).collect()}
    return {m: [] for m in totals} | _bin_edges(rows), {m: t["mean"] for m, t in totals.items()}, {m: t["n"] for m, t in totals.items()}


def binned_blocks(rows: DataFrame, edges: dict, start: dict, n: int):
    """The ``n`` rows as an RDD of blocks (model, bins, labels, predictions)."""
    partitions = max(1, math.ceil(n / ROWS_PER_PARTITION))
    return rows.coalesce(partitions).mapInArrow(partial(_to_blocks, edges=edges, start=start), "block binary").rdd.map(lambda r: pickle.loads(r[0]))


class _Sample:
    """The rows that a tree is fitted to, if one task has them all, and the node of its level that each has reached.
    ``bins`` has the features in ``columns``, or one by one."""

    def __init__(self, bins: np.ndarray, residual: np.ndarray, columns: Columns | None = None):
        self.bins, self.residual = bins, residual
        self.columns = columns or Columns([np.array([f]) for f in range(bins.shape[1])])
        self.node = np.zeros(len(residual), np.int64)
        self.pairs = pair_up(bins) if len(residual) >= MAX_BINS ** 2 else None
        self.sums = self._sum(slice(None), self.node, 1)

    def _sum(self, rows, node: np.ndarray, nodes: int) -> np.ndarray:
        paired = len(node) >= nodes * MAX_BINS ** 2
        bins = self.pairs if paired else self.bins
        bins = bins if isinstance(rows, slice) else take_rows(bins, rows)
        if paired:
            return sum_pairs(bins, node, self.residual[rows], nodes, self.bins.shape[1])
        return sum_bins(bins, node, self.residual[rows], nodes)

    def route(self, feature: np.ndarray, split: np.ndarray) -> None:
        """Moves every row to a child of its node; below a leaf (feature -1) either will do."""
        column, above, upto = self.columns.right_side(feature, split)
        value = self.bins.T.reshape(-1).take(column[self.node] * len(self.node) + np.arange(len(self.node)))
        self.node = 2 * self.node + ((value > above[self.node]) & (value <= upto[self.node]))

    def descend(self, feature: np.ndarray, split: np.ndarray) -> None:
        """Goes on to the next level. Of two children only the one with fewer rows is summed;
        the other has what it leaves of their parent. Those of a leaf (feature -1) stay empty."""
        parent, parents, inner = self.node, len(feature), feature >= 0
        self.route(feature, split)
        sizes = np.bincount(self.node, minlength=2 * parents)
        fewer = 2 * np.arange(parents) + (sizes[1::2] < sizes[::2])
        summed = np.zeros(2 * parents, bool)
        summed[fewer[inner]] = True
        rows = np.flatnonzero(summed[self.node])
        part = self._sum(rows, parent[rows], parents)
        both = np.zeros((2, 2 * parents, *part.shape[2:]))
        both[:, fewer], both[:, (fewer ^ 1)[inner]] = part, (self.sums - part)[:, inner]
        self.sums = _without_rounding(both)


def _grow_alone(blocks, settings: dict) -> list[Tree]:
    """All trees of one model, from all its blocks."""
    blocks = list(blocks)
    model = blocks[0][0]
    bins, labels, predicted = (np.concatenate(part) for part in list(zip(*blocks))[1:])
    bins, grown, s = np.asfortranarray(bins), [], settings[model]
    columns = Columns.share(bins.T)
    shared = columns.fill(bins.T).T
    for number in range(s.maxIter):
        drawn = _drawn(s, number, 0, 0, len(labels))
        used, others = np.flatnonzero(drawn), np.flatnonzero(~drawn)
        sample, tree, searched = _Sample(take_rows(shared, used), (labels - predicted)[used], columns), Tree(s.maxDepth), 0

        def find(growing: dict[int, Tree], level: int) -> list[tuple]:
            nonlocal searched
            if level:
                above = slice(2 ** (level - 1) - 1, 2 ** level - 1)
                sample.descend(tree.feature[above], tree.split[above])
            searched = level + 1
            return [(model, best_splits(columns.by_feature(sample.sums)))]

        _grow_tree(find, {model: tree}, settings)
        grown.append(tree)
        if searched:
            last = slice(2 ** (searched - 1) - 1, 2 ** searched - 1)
            sample.route(tree.feature[last], tree.split[last])
        # Rows of the sample have been led to their leaves already.
        predicted[used] += s.stepSize * tree.values_below()[2 ** searched - 1 + sample.node]
        predicted[others] += s.stepSize * tree.value[find_leaves(tree.feature, tree.split, take_rows(bins, others), s.maxDepth)]
    return grown


def _grow_in_jobs(blocks, models: list[int], settings: dict) -> dict[int, list[Tree]]:
    """All trees of several models, with one job for each level of a tree."""
    grown, partitions, before = {m: [] for m in models}, blocks.getNumPartitions(), None
    for number in range(max(settings[m].maxIter for m in models)):
        trees = {m: Tree(settings[m].maxDepth) for m in models if number < settings[m].maxIter}
        blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_TREES == 0:
            blocks.checkpoint()

        def find(growing: dict[int, Tree], level: int) -> list[tuple]:
            sums = blocks.mapPartitionsWithIndex(partial(_level_sums, trees=growing, settings=settings, number=number, level=level))
            if partitions > 1:
                sums = sums.reduceByKey(np.add, min(partitions, len(growing)))
            return sums.mapValues(best_splits).collect()

        _grow_tree(find, trees, settings)
        if before is not None:
            before.unpersist()
        before = blocks
        for m, tree in trees.items():
            grown[m].append(tree)
        blocks = blocks.map(partial(_add_tree, trees=trees, settings=settings))
    if before is not None:
        before.unpersist()
    return grown


def _width(edges: list[np.ndarray]) -> int:
    """How many features a table is as wide as, in the time that its sums take."""
    indicators = sum(len(edge) <= 2 for edge in edges)
    return max(1, len(edges) - indicators + math.ceil(indicators / INDICATORS_PER_FEATURE))


def fit_together(frames: list[DataFrame], settings: list[Settings]) -> list[BoostedTreesModel]:
    """A model for each frame of (features vector, label), all grown in the same jobs.

    Rows without a label are left out. A model without rows predicts 0."""
    rows = model_rows(frames)
    edges, start, counts = summarize(rows)
    settings = dict(enumerate(settings))
    small = [m for m, n in counts.items() if n * _width(edges[m]) <= LOCAL_VALUES]
    large = [m for m in counts if m not in small]
    blocks = lambda models: binned_blocks(rows.where(F.col("model").isin(models)), edges, start, sum(counts[m] for m in models))
    grown = {}
    if small:
        # A task for each model.
        numbered = blocks(small).map(lambda block: (small.index(block[0]), block)).groupByKey(len(small))
        grown |= {small[i]: trees for i, trees in numbered.mapValues(partial(_grow_alone, settings=settings)).collect()}
    if large:
        grown |= _grow_in_jobs(blocks(large), large, settings)
    return [_to_model(grown.get(m, []), edges.get(m, []), start.get(m, 0.0), settings[m].stepSize) for m in settings]


def _to_model(trees: list[Tree], edges: list[np.ndarray], start: float, rate: float) -> BoostedTreesModel:
    importance = np.zeros(len(edges))
    stored = []
    for tree in trees:
        inner = tree.feature >= 0
        gain = np.bincount(tree.feature[inner], tree.gain[inner], len(edges))
        importance += gain / (gain.sum() or 1.0)
        threshold = [float(edges[f][s]) if f >= 0 else 0.0 for f, s in zip(tree.feature, tree.split)]
        stored.append([tree.feature.tolist(), threshold, (rate * tree.value).tolist()])
    return BoostedTreesModel(trees=json.dumps({"start": start, "importance": (importance / (importance.sum() or 1.0)).tolist(), "trees": stored}))


# ---------------------------------------------------------------- pipeline stages

class BoostedTreesModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts with fitted trees; saved and loaded as a stage of an ML pipeline."""

    trees = Param(Params._dummy(), "trees", "JSON: start value, feature importances and trees", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees: str = '{"start": 0.0, "importance": [], "trees": []}'):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gain, as a mean over trees."""
        return DenseVector(json.loads(self.getOrDefault(self.trees))["importance"])

    @property
    def numFeatures(self) -> int:
        return len(self.featureImportances)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = json.loads(self.getOrDefault(self.trees))
        start, width = model["start"], len(model["importance"])
        trees = [(np.array(f, np.int32), np.array(t), np.array(v)) for f, t, v in model["trees"]]

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            out = np.full(len(features), start)
            if not trees:
                return pa.array(out)
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), width)
            for feature, threshold, value in trees:
                out += value[find_leaves(feature, threshold, x, len(feature).bit_length() - 1)]
            return pa.array(out)

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))


class BoostedTreesRegressor(Estimator):
    """Fits one model; :func:`fit_together` fits many in the time of one."""

    def __init__(self, **settings):
        super().__init__()
        self.settings = Settings(**settings)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        return fit_together([dataset], [self.settings])[0]
