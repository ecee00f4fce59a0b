"""A regression forest grown level by level from sums that Spark adds up.

Every tree learns from its own bootstrap sample of all rows. For each level,
tasks count their rows and add up the labels by tree, node and feature bin;
Spark brings the sums of a node together, and the node takes the split that
explains most variance. Numbers are cut into bins near their quantiles, and
a node orders its categories by mean label before it splits them. The driver
only sees bin limits and chosen splits.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that a task works on at once.
BLOCK_ROWS = 500_000
# How often a bootstrap sample holds a row: Poisson with mean 1, looked up by 16 random bits.
_POISSON = np.exp(-1) * np.cumsum(1 / np.cumprod([1, *range(1, 9)]))
DRAWS = np.searchsorted(_POISSON, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


@dataclass
class Bins:
    """How feature values become codes: each feature has its own range of codes, side by side."""

    limits: list[np.ndarray | None]  # upper limits of a number's bins; None for categories
    starts: np.ndarray  # first code of each feature, and the number of codes

    def codes(self, values: np.ndarray) -> np.ndarray:
        coded = [v if limits is None else np.searchsorted(limits, v) for v, limits in zip(values.T, self.limits)]
        return (np.column_stack(coded) + self.starts[:-1]).astype(np.min_scalar_type(int(self.starts[-1])))


@dataclass
class Trees:
    """Full binary trees, level after level. A row turns right where ``right[offset + code]`` is set,
    with its code of the node's feature; at a node without a split every row turns left."""

    feature: np.ndarray
    offset: np.ndarray
    right: np.ndarray
    leaves: np.ndarray

    def nodes(self, tree: int, codes: np.ndarray, depth: int) -> np.ndarray:
        """The node of each row at ``depth``, counted from the left."""
        feature, offset, flat = self.feature[tree], self.offset[tree], codes.ravel()
        first, node = np.arange(len(codes)) * codes.shape[1], np.zeros(len(codes), np.int64)
        for level in range(depth):
            at = node + ((1 << level) - 1)
            node = 2 * node + self.right.take(offset.take(at) + flat.take(first + feature.take(at)))
        return node

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Mean over all trees of the leaf that each row reaches."""
        depth = self.leaves.shape[1].bit_length() - 1
        total = np.zeros(len(codes))
        for tree, leaves in enumerate(self.leaves):
            total += leaves.take(self.nodes(tree, codes, depth))
        return np.clip(total / len(self.leaves), self.leaves.min(), self.leaves.max())


def _numbers(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of a partition, at most about ``BLOCK_ROWS`` rows at once."""
    held, rows = [], 0
    for batch in batches:
        held.append((_numbers(batch["features"], batch.num_rows), batch["label"].to_numpy()))
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*held)))


def find_bins(rows: DataFrame, categories: Sequence[int], max_bins: int) -> Bins:
    """Bins of all features; ``categories`` has the number of categories, or 0 for a number."""
    most = 2 * max_bins
    numbers = [i for i, n in enumerate(categories) if not n]

    def run(batches):
        for values, _ in _blocks(batches):
            for i in numbers:
                found, counts = np.unique(values[:, i], return_counts=True)
                if len(found) > most:
                    at = (np.arange(most) + 0.5) / most * len(values)
                    found, counts = found[np.searchsorted(np.cumsum(counts), at)], np.full(most, len(values) / most)
                yield pa.RecordBatch.from_pydict({"feature": np.full(len(found), i, np.int32), "value": found, "weight": counts.astype(float)})

    seen = rows.mapInArrow(run, "feature int, value double, weight double").toPandas()
    limits: list[np.ndarray | None] = [None] * len(categories)
    for i in numbers:
        own = seen[seen["feature"] == i].groupby("value")["weight"].sum()
        values, weights = own.index.to_numpy(), np.cumsum(np.round(own.to_numpy(), 3))
        if len(values) > max_bins:
            at = np.searchsorted(weights, np.arange(1, max_bins) / max_bins * weights[-1])
            values = np.unique([*values[at], values[-1]])
        limits[i] = (values[:-1] + values[1:]) / 2
    return Bins(limits, np.cumsum([0, *(n or len(limits[i]) + 1 for i, n in enumerate(categories))]))


def _node_sums(trees: Trees, depth: int, width: int, seed: int):
    """Per block, tree and node at ``depth``: drawn rows and their label sum by code."""
    def run(batches):
        for block in (row for batch in batches for row in batch.to_pylist()):
            labels = np.frombuffer(block["labels"])
            codes = np.frombuffer(block["codes"], np.min_scalar_type(width)).reshape(len(labels), -1)
            for tree in range(len(trees.leaves)):
                random = np.random.default_rng([seed, block["part"], block["number"], tree])
                drawn = DRAWS[random.integers(0, 1 << 16, len(labels), np.uint16)]
                kept = np.flatnonzero(drawn)
                drawn, own = drawn.take(kept), codes.take(kept, axis=0)
                weighted, cell = drawn * labels.take(kept), trees.nodes(tree, own, depth) * width
                size = width << depth
                counts, sums = np.zeros(size), np.zeros(size)
                for column in own.T:
                    at = cell + column
                    counts += np.bincount(at, drawn, size)
                    sums += np.bincount(at, weighted, size)
                counts, sums = counts.reshape(-1, width), sums.reshape(-1, width)
                nodes = np.flatnonzero(counts.any(axis=1))
                yield pa.RecordBatch.from_pydict({
                    "tree": np.full(len(nodes), tree, np.int32), "node": nodes.astype(np.int32),
                    "part": np.full(len(nodes), block["part"], np.int32), "number": np.full(len(nodes), block["number"], np.int32),
                    "counts": pa.array([c.tobytes() for c in counts[nodes].astype(np.uint32)], pa.binary()),
                    "sums": pa.array([s.tobytes() for s in sums[nodes]], pa.binary())})
    return run


def best_split(counts: np.ndarray, sums: np.ndarray, bins: Bins) -> tuple[int, bytes, float, float]:
    """The feature that splits a node best, its codes that turn right, and the mean labels left and right."""
    first = slice(bins.starts[0], bins.starts[1])
    rows, total = counts[first].sum(), sums[first].sum()
    unsplit = total * total / rows
    best, found = unsplit * (1 + 1e-12), (0, bytes(int(bins.starts[1])), total / rows, total / rows)
    for i, limits in enumerate(bins.limits):
        n, s = counts[bins.starts[i]:bins.starts[i + 1]], sums[bins.starts[i]:bins.starts[i + 1]]
        order = np.flatnonzero(n)
        if limits is None:
            order = order[np.argsort(s[order] / n[order], kind="stable")]
        if len(order) < 2:
            continue
        left_n, left_s = np.cumsum(n[order])[:-1], np.cumsum(s[order])[:-1]
        explained = left_s ** 2 / left_n + (total - left_s) ** 2 / (rows - left_n)
        at = int(np.argmax(explained))
        if explained[at] > best:
            right = np.ones(len(n), bool)
            right[order[:at + 1] if limits is None else slice(order[at] + 1)] = False
            best, found = explained[at], (i, right.tobytes(), left_s[at] / left_n[at], (total - left_s[at]) / (rows - left_n[at]))
    return found


def _choose(bins: Bins):
    """Add up the sums of each node, which arrive one after another, and choose its split."""
    def run(batches):
        key, counts, sums = None, None, None
        chosen = []
        for batch in batches:
            for tree, node, n, s in zip(*(batch[c].to_pylist() for c in ("tree", "node", "counts", "sums"))):
                n, s = np.frombuffer(n, np.uint32), np.frombuffer(s)
                if key == (tree, node):
                    counts += n
                    sums += s
                    continue
                if key:
                    chosen.append((*key, *best_split(counts, sums, bins)))
                key, counts, sums = (tree, node), n.astype(float), s.copy()
        if key:
            chosen.append((*key, *best_split(counts, sums, bins)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*chosen)], ["tree", "node", "feature", "codes", "left", "right"])
    return run


@dataclass
class Forest:
    """Settings of a forest; :meth:`fit` grows it on the columns ``features_col`` and ``label``."""

    features_col: str
    categories: Sequence[int]
    num_trees: int
    seed: int
    max_depth: int
    max_bins: int

    def fit(self, rows: DataFrame) -> ForestModel:
        rows = rows.select(vector_to_array(self.features_col).alias("features"), F.col("label").cast("double").alias("label"))
        mean = rows.agg(F.avg("label")).first()[0]
        if mean is None:
            raise ValueError("a forest needs training rows")
        bins = find_bins(rows, self.categories, self.max_bins)

        def code(batches):
            part = TaskContext.get().partitionId()
            for number, (values, labels) in enumerate(_blocks(batches)):
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                                                  "codes": [bins.codes(values).tobytes()], "labels": [labels.tobytes()]})

        blocks = rows.mapInArrow(code, "part int, number int, codes binary, labels binary").persist()
        try:
            trees = self._grow(blocks, bins, mean)
        finally:
            blocks.unpersist()
        return ForestModel(self.features_col, bins, trees)

    def _grow(self, blocks: DataFrame, bins: Bins, mean: float) -> Trees:
        inner = (self.num_trees, (1 << self.max_depth) - 1)
        # A tree whose sample is empty, as few rows can give, predicts the mean; an empty node predicts as its parent.
        trees = Trees(np.zeros(inner, np.int64), np.zeros(inner, np.int64), np.zeros(bins.starts[1], bool), np.full((self.num_trees, 1), mean))
        for depth in range(self.max_depth):
            sums = blocks.mapInArrow(_node_sums(trees, depth, int(bins.starts[-1]), self.seed),
                                     "tree int, node int, part int, number int, counts binary, sums binary")
            # In a fixed order, the sums are the same in every run.
            together = sums.repartition("tree", "node").sortWithinPartitions("tree", "node", "part", "number")
            splits = together.mapInArrow(_choose(bins), "tree long, node long, feature long, codes binary, left double, right double").toPandas()
            splits = splits.sort_values(["tree", "node"])
            tree, node, feature = (splits[c].to_numpy() for c in ("tree", "node", "feature"))
            at = node + (1 << depth) - 1
            lengths = splits["codes"].map(len).to_numpy(np.int64)
            trees.feature[tree, at] = feature
            trees.offset[tree, at] = len(trees.right) + np.cumsum(lengths) - lengths - bins.starts[feature]
            trees.right = np.append(trees.right, np.frombuffer(b"".join(splits["codes"]), bool))
            trees.leaves = np.repeat(trees.leaves, 2, axis=1)
            trees.leaves[tree, 2 * node], trees.leaves[tree, 2 * node + 1] = splits["left"], splits["right"]
        return trees


class ForestModel(Model, MLReadable, MLWritable):
    """A fitted forest, which adds ``prediction`` to rows with the features it was fitted on."""

    def __init__(self, features_col: str, bins: Bins, trees: Trees):
        super().__init__()
        self.features_col, self.bins, self.trees = features_col, bins, trees

    @property
    def getNumTrees(self) -> int:
        return len(self.trees.leaves)

    @property
    def numFeatures(self) -> int:
        return len(self.bins.limits)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins, trees = self.bins, self.trees

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            return pa.array(trees.predict(bins.codes(_numbers(features, len(features)))) if len(features) else [], pa.float64())

        return dataset.withColumn("prediction", predict(vector_to_array(self.features_col)))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    """Saves a forest as arrays in one row, next to its metadata."""

    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        model, data = self.model, io.BytesIO()
        limits = {f"limits_{i}": v for i, v in enumerate(model.bins.limits) if v is not None}
        np.savez_compressed(data, starts=model.bins.starts, **vars(model.trees), **limits)
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, extraMetadata={"featuresCol": model.features_col})
        self.sparkSession.createDataFrame([(data.getvalue(),)], "forest binary").coalesce(1).write.parquet(f"{path}/data")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        saved = np.load(io.BytesIO(self.sparkSession.read.parquet(f"{path}/data").first()[0]))
        bins = Bins([saved[f"limits_{i}"] if f"limits_{i}" in saved else None for i in range(len(saved["starts"]) - 1)], saved["starts"])
        model = ForestModel(metadata["featuresCol"], bins, Trees(*(saved[c] for c in ("feature", "offset", "right", "leaves"))))
        return model._resetUid(metadata["uid"])
