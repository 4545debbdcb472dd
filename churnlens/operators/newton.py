"""Boosted trees of second order: each leaf takes a regularised Newton step on the log-loss.

Features are cut at exact quantiles, so a row is one byte per feature, and rows are
kept in blocks of many.  For each level of a tree every task sums gradient, curvature
and rows per (node, feature, bin) over its blocks; the sums are added up in a tree of
tasks, and the driver reads nodes x features x bins of them to choose the splits.
Blocks keep the margin of the finished trees.  It is brought up to date once a tree
and checkpointed every few trees, so a lost executor costs little.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlens import FEATURE_COLUMNS
from churnlens.operators.boosting import LABEL, WEIGHT, complete
from churnlens.operators.evaluation import cut_points_by

BINS = 256
BLOCKS = "bins binary, label binary, weight binary"
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # bins [feature, row], label, weight, margin
NODES = "tree int, node int, rows bigint, hessian double, feature string, threshold double, gain double, value double"


@dataclass(frozen=True)
class NewtonParams:
    """Parameters of the fit; ``l2`` is added to the curvature of every node, and ``min_hessian`` is the least curvature of a child."""

    n_estimators: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    l2: float = 1.0
    min_hessian: float = 1.0
    rounds_per_checkpoint: int = 10


class Tree:
    """A tree in arrays by node number: the root is 1, and the children of n are 2n and 2n + 1."""

    def __init__(self, depth: int):
        size = 2 ** (depth + 1)
        self.feature = np.full(size, -1)  # -1 for leaves
        self.bin = np.zeros(size, int)  # rows up to this bin go left
        self.value = np.zeros(size)

    def nodes(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row reaches within so many levels; ``bins`` is [feature, row]."""
        at, rows = np.ones(bins.shape[1], int), np.arange(bins.shape[1])
        for _ in range(levels):
            feature = self.feature[at]
            at = np.where(feature < 0, at, 2 * at + (bins[feature, rows] > self.bin[at]))
        return at


def _packed(rows: DataFrame, cols: list[str], cuts: list[np.ndarray]) -> DataFrame:
    """The rows in blocks of many, as ``BLOCKS``: the bin of a value is the number of cuts below it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(cols))]
            bins = np.array([np.searchsorted(cut, v, side="left") for cut, v in zip(cuts, values)], np.uint8)
            parts = [bins, batch.column(LABEL).to_numpy(), batch.column(WEIGHT).to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["bins", "label", "weight"])

    values = [F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)]
    return rows.select(*values, LABEL, F.col(WEIGHT).cast("double").alias(WEIGHT)).mapInArrow(pack, BLOCKS)


def _block(row: Row, width: int) -> Block:
    """A block at the start of the fit, when all margins are 0."""
    label, weight = np.frombuffer(row.label), np.frombuffer(row.weight)
    return np.frombuffer(row.bins, np.uint8).reshape(width, -1), label, weight, np.zeros(len(label))


def _advanced(block: Block, tree: Tree, depth: int) -> Block:
    """The block with a finished tree added to its margins."""
    bins, label, weight, margin = block
    return bins, label, weight, margin + tree.value[tree.nodes(bins, depth)]


def _histograms(blocks: RDD[Block], tree: Tree, level: int, width: int) -> np.ndarray:
    """Gradient, curvature and rows of the nodes of one level: an array [3, node, feature, bin]."""
    count = 2**level

    def add_up(mine: Iterator[Block]) -> Iterator[np.ndarray]:
        sums = np.zeros((3, count, width, BINS))
        for bins, label, weight, margin in mine:
            node = tree.nodes(bins, level) - count
            here = node >= 0  # other rows have reached a leaf above
            if not here.all():
                bins, label, weight, margin, node = bins[:, here], label[here], weight[here], margin[here], node[here]
            p = 1 / (1 + np.exp(-margin))
            stats = weight * (p - label), weight * p * (1 - p), None
            for f in range(width):
                cell = node * BINS + bins[f]
                for total, s in zip(sums, stats):
                    total[:, f] += np.bincount(cell, s, count * BINS).reshape(count, BINS)
        yield sums

    return blocks.mapPartitions(add_up).treeReduce(np.add)


def _grow(blocks: RDD[Block], cuts: list[np.ndarray], params: NewtonParams) -> tuple[Tree, dict[int, dict]]:
    """The next tree, and what is known of each of its nodes."""
    tree, nodes = Tree(params.max_depth), {}
    usable = np.arange(BINS) < np.array([[len(cut)] for cut in cuts])
    score = lambda g, h: g * g / (h + params.l2)
    waiting = {1}  # nodes of this level
    for level in range(max(params.max_depth, 1)):
        sums = _histograms(blocks, tree, level, len(cuts))
        below = set()
        for node in sorted(waiting):
            g, h, n = sums[:, node - 2**level]
            G, H, N = g[0].sum(), h[0].sum(), n[0].sum()
            nodes.setdefault(node, {"g": G, "h": H, "n": N})
            if params.max_depth == 0:
                continue
            left_g, left_h, left_n = g.cumsum(1), h.cumsum(1), n.cumsum(1)
            gain = score(left_g, left_h) + score(G - left_g, H - left_h) - score(G, H)
            allowed = usable & (left_h >= params.min_hessian) & (H - left_h >= params.min_hessian)
            gain = np.where(allowed, gain, -np.inf)
            f, b = np.unravel_index(gain.argmax(), gain.shape)
            if gain[f, b] > 0:
                tree.feature[node], tree.bin[node] = f, b
                nodes[node]["gain"] = gain[f, b]
                left = {"g": left_g[f, b], "h": left_h[f, b], "n": left_n[f, b]}
                nodes[2 * node] = left
                nodes[2 * node + 1] = {k: nodes[node][k] - left[k] for k in "ghn"}
                below |= {2 * node, 2 * node + 1}
        waiting = below
        if not waiting:
            break
    for node, known in nodes.items():
        if tree.feature[node] < 0:
            tree.value[node] = -params.learning_rate * known["g"] / (known["h"] + params.l2)
    return tree, nodes


def _scoring_statement(trees: list[Tree], cuts: list[np.ndarray], cols: list[str], depth: int) -> str:
    """SQL that adds ``margin``, ``probability`` and ``prediction`` to plain feature rows, NULL for incomplete ones."""
    threshold = lambda t: [float(cuts[f][b]) if f >= 0 else 0.0 for f, b in zip(t.feature, t.bin)]
    stored = json.dumps([{"f": t.feature.tolist(), "t": threshold(t), "v": t.value.tolist()} for t in trees])
    packed = ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in cols)
    incomplete = " OR ".join(f"`{c}` IS NULL OR isnan(`{c}`)" for c in cols)
    step = "IF(tree.f[node] < 0, node, 2 * node + IF(packed_features[tree.f[node]] > tree.t[node], 1, 0))"
    leaf = f"aggregate(array_repeat(0, {depth}), 1, (node, level) -> {step})"
    trees_sql = f"from_json('{stored}', 'array<struct<f: array<int>, t: array<double>, v: array<double>>>')"
    margin = f"IF({incomplete}, NULL, aggregate({trees_sql}, 0D, (total, tree) -> total + tree.v[{leaf}]))"
    return (
        "SELECT * EXCEPT (packed_features), 1 / (1 + exp(-margin)) AS probability, CAST(margin > 0 AS INT) AS prediction "
        f"FROM (SELECT *, {margin} AS margin FROM (SELECT *, array({packed}) AS packed_features FROM __THIS__))"
    )


def fit_newton(
    rows: DataFrame, params: NewtonParams = NewtonParams(), cols: list[str] = FEATURE_COLUMNS
) -> tuple[PipelineModel, DataFrame]:
    """Fit on rows prepared by ``boosting.training_rows``; returns the model and its nodes.

    The model can be stored as one unit and takes plain feature columns.  The nodes
    come as one row each: its rows and curvature, and either a split (rows with
    ``feature <= threshold`` go to the first child) or a leaf's value.  Without rows
    the model has no trees and its margin is 0.  Needs a checkpoint folder.
    """
    spark: SparkSession = rows.sparkSession
    rows = rows.filter(complete(cols))
    pairs = ", ".join(f"{i}, CAST(`{c}` AS DOUBLE)" for i, c in enumerate(cols))
    found = cut_points_by(rows.selectExpr(f"stack({len(cols)}, {pairs}) AS (feature, value)"), "value", ["feature"], BINS).collect()
    cuts = [np.array(sorted(r.cut for r in found if r.feature == i)) for i in range(len(cols))]  # at most 255 a feature
    even = rows.repartition(spark.sparkContext.defaultParallelism)  # every level waits for its slowest task
    blocks = _packed(even, cols, cuts).checkpoint().rdd.map(lambda row: _block(row, len(cols))).persist(StorageLevel.MEMORY_AND_DISK)
    earlier, trees, table = None, [], []
    for number in range(1, params.n_estimators + 1 if found else 1):
        tree, nodes = _grow(blocks, cuts, params)
        trees.append(tree)
        if earlier:
            earlier.unpersist()  # the new margins are stored by now
        earlier, blocks = blocks, blocks.map(lambda block, tree=tree: _advanced(block, tree, params.max_depth)).persist(StorageLevel.MEMORY_AND_DISK)
        if number % params.rounds_per_checkpoint == 0:
            blocks.checkpoint()
        for node, known in sorted(nodes.items()):
            f = int(tree.feature[node])
            split = (cols[f], float(cuts[f][tree.bin[node]]), float(known["gain"]), None) if f >= 0 else (None, None, None, float(tree.value[node]))
            table.append((number, node, int(known["n"]), float(known["h"]), *split))
    for stored in filter(None, [earlier, blocks]):
        stored.unpersist()
    model = PipelineModel(stages=[SQLTransformer(statement=_scoring_statement(trees, cuts, cols, params.max_depth))])
    return model, spark.createDataFrame(table, NODES)
