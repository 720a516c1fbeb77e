"""Scoring with a frozen binary random forest stored as a node table.

The node table has one row per node (``treeID`` and a ``nodeData`` struct, the
layout Spark ML uses when it saves a forest).  The forest is a model, not data:
it is read to the driver once, under a hard size limit, checked for
completeness and packed into small padded arrays (split feature, threshold,
children and leaf value per node).  Scoring is an Arrow-batched pandas UDF
that walks every tree one level at a time with vectorised numpy indexing, so
its cost is (trees x depth) array operations per batch, whatever the batch
size.  It is a narrow projection: no shuffle, no per-row Python.

A JVM-only alternative (nested CASE WHEN per tree) overflows the 64 KB method
limit of whole-stage code generation for a 20-tree forest, and the failed
compile costs more than the whole scoring pass.

Rule: in each tree start at node 0; at an inner node go to ``leftChild`` when
feature ``featureIndex`` is at most the threshold, else to ``rightChild``; a
leaf gives ``impurityStats[1] / (impurityStats[0] + impurityStats[1])``.
The fraud probability is the mean over the trees; the prediction is 1.0 when
it exceeds 0.5 by more than 1e-12.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.spec import FEATURES

# A forest larger than this is not a scoring model we compile into expressions.
MAX_NODES = 200_000
DECISION_MARGIN = 1e-12


class IncompleteModelError(RuntimeError):
    """The model location exists but lacks parts needed for scoring."""


class MissingModelError(RuntimeError):
    """Nothing usable exists at the model location."""


class AmbiguousModelError(IncompleteModelError):
    """A tree holds the same node id twice with different contents, so no path is defined."""


@dataclass(frozen=True)
class Node:
    node_id: int
    left: int
    right: int
    feature: int
    threshold: float | None
    fraud: float | None
    stats_total: float


@dataclass(frozen=True)
class Forest:
    """A checked forest: per tree, its nodes by id."""

    trees: dict[int, dict[int, Node]]

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.trees)

    def depth(self) -> int:
        """Longest root-to-leaf path over all trees, in edges."""

        def longest(tree, node_id):
            node = tree[node_id]
            return 0 if node.left < 0 else 1 + max(longest(tree, node.left), longest(tree, node.right))

        return max(longest(tree, 0) for tree in self.trees.values())

    def packed(self) -> dict[str, np.ndarray]:
        """Per-tree node arrays, padded to the widest tree (trees x nodes)."""
        width = max(max(tree) + 1 for tree in self.trees.values())
        count = len(self.trees)
        feature = np.full((count, width), -1, dtype=np.int64)
        threshold = np.zeros((count, width))
        left = np.zeros((count, width), dtype=np.int64)
        right = np.zeros((count, width), dtype=np.int64)
        fraud = np.zeros((count, width))
        for k, tree_id in enumerate(self.tree_ids):
            for node_id, node in self.trees[tree_id].items():
                if node.left >= 0:
                    feature[k, node_id] = node.feature
                    threshold[k, node_id] = node.threshold
                    left[k, node_id] = node.left
                    right[k, node_id] = node.right
                else:
                    left[k, node_id] = right[k, node_id] = node_id
                    fraud[k, node_id] = node.fraud
        return {"feature": feature, "threshold": threshold, "left": left, "right": right, "fraud": fraud,
                "depth": self.depth()}

    def shares(self) -> np.ndarray:
        """Fraud share of every node, inner ones included, laid out like ``packed``."""
        width = max(max(tree) + 1 for tree in self.trees.values())
        share = np.zeros((len(self.trees), width))
        for k, tree_id in enumerate(self.tree_ids):
            for node_id, node in self.trees[tree_id].items():
                if node.fraud is None:
                    raise IncompleteModelError(f"tree {tree_id} node {node_id} has no class counts")
                share[k, node_id] = node.fraud
        return share

    def leaf_rows(self) -> list[tuple[int, int, int, int, float]]:
        """(position, tree_id, leaf_id, depth, leaf_fraud) for every leaf; bounded by MAX_NODES."""
        out = []

        def visit(pos, tree_id, tree, node_id, depth):
            node = tree[node_id]
            if node.left < 0:
                out.append((pos, tree_id, node_id, depth, node.fraud))
            else:
                visit(pos, tree_id, tree, node.left, depth + 1)
                visit(pos, tree_id, tree, node.right, depth + 1)

        for pos, tree_id in enumerate(self.tree_ids):
            visit(pos, tree_id, self.trees[tree_id], 0, 0)
        return out


# Probabilities are means of 20 leaf fractions; equal means can differ in the
# last bits by summation order, so ranking compares them at 12 decimals.
TIE_DECIMALS = 12


def tie_key(probability: Column) -> Column:
    """The probability as ranked: values within about 1e-12 compare equal."""
    return F.round(probability, TIE_DECIMALS)


def prediction(probability: Column) -> Column:
    return F.when(probability > F.lit(0.5 + DECISION_MARGIN), F.lit(1.0)).otherwise(F.lit(0.0))


def feature_columns(names=FEATURES) -> list[Column]:
    return [F.col(name) for name in names]


def load_forest(nodes: DataFrame, max_nodes: int = MAX_NODES) -> Forest:
    """Read a node table to the driver (bounded) and check that every tree is whole.

    Raises ``MissingModelError`` for an empty table, ``IncompleteModelError``
    when a tree lacks its root or a child node, or a leaf lacks class counts,
    and ``AmbiguousModelError`` when a node id repeats with other contents.
    """
    rows = (
        nodes.select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
            F.col("nodeData.impurityStats").alias("stats"),
        )
        .limit(max_nodes + 1)
        .collect()
    )
    if not rows:
        raise MissingModelError("the forest node table is empty")
    if len(rows) > max_nodes:
        raise IncompleteModelError(f"the forest has more than {max_nodes} nodes")
    trees: dict[int, dict[int, Node]] = {}
    for r in rows:
        stats = list(r.stats or [])
        total = float(sum(stats)) if stats else 0.0
        fraud = (stats[1] / total) if len(stats) >= 2 and total > 0 else None
        node = Node(r.id, r.left, r.right, r.feature, r.threshold, fraud, total)
        tree = trees.setdefault(r.tree, {})
        if r.id in tree and tree[r.id] != node:
            raise AmbiguousModelError(f"tree {r.tree} holds node {r.id} twice with different contents")
        tree[r.id] = node
    for tree_id, tree in trees.items():
        if 0 not in tree:
            raise IncompleteModelError(f"tree {tree_id} has no root node")
        for node in tree.values():
            if node.left >= 0:
                if node.left not in tree or node.right not in tree:
                    raise IncompleteModelError(f"tree {tree_id} node {node.node_id} lacks a child")
                if node.threshold is None or not 0 <= node.feature < len(FEATURES):
                    raise IncompleteModelError(f"tree {tree_id} node {node.node_id} has no usable split")
            elif node.fraud is None:
                raise IncompleteModelError(f"tree {tree_id} leaf {node.node_id} has no class counts")
    return Forest(trees)


def walk_leaves(packed: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Leaf reached in every tree for each row of ``x`` (rows x features): rows x trees.

    Go left when the feature is at most the threshold; NaN goes right, as in
    the JVM comparison.  Leaves point to themselves, so extra levels are no-ops.
    """
    rows = np.arange(x.shape[0])
    count = packed["feature"].shape[0]
    out = np.zeros((x.shape[0], count), dtype=np.int64)
    for k in range(count):
        feature, threshold = packed["feature"][k], packed["threshold"][k]
        left, right = packed["left"][k], packed["right"][k]
        node = np.zeros(x.shape[0], dtype=np.int64)
        for _ in range(packed["depth"]):
            f = feature[node]
            inner = f >= 0
            value = x[rows, np.where(inner, f, 0)]
            with np.errstate(invalid="ignore"):
                go_left = value <= threshold[node]
            node = np.where(inner, np.where(go_left, left[node], right[node]), node)
        out[:, k] = node
    return out


def leaf_share_sums(packed: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Sum over trees (in tree order) of the reached leaf's fraud fraction, for each row of ``x``."""
    leaves = walk_leaves(packed, x)
    total = np.zeros(len(x))
    for k in range(leaves.shape[1]):
        total = total + packed["fraud"][k][leaves[:, k]]
    return total


def path_credits(packed: dict[str, np.ndarray], share: np.ndarray, x: np.ndarray) -> np.ndarray:
    """What each feature adds to the sum of leaf shares, for each row of ``x``: rows x features.

    Every step from a node to its child credits the difference of their shares
    to the feature that the node splits on. NaN where no node on the row's
    paths splits on the feature.
    """
    rows = np.arange(x.shape[0])
    credits, met = np.zeros(x.shape), np.zeros(x.shape, bool)
    for k in range(packed["feature"].shape[0]):
        node = np.zeros(x.shape[0], np.int64)
        for _ in range(packed["depth"]):
            feature = packed["feature"][k][node]
            split = feature >= 0
            at, by = rows[split], feature[split]
            with np.errstate(invalid="ignore"):
                left = x[at, by] <= packed["threshold"][k][node[split]]
            child = np.where(left, packed["left"][k][node[split]], packed["right"][k][node[split]])
            credits[at, by] += share[k][child] - share[k][node[split]]
            met[at, by] = True
            node[split] = child
    return np.where(met, credits, np.nan)


def matrix(columns) -> np.ndarray:
    """Feature columns of a batch side by side: rows x features, NaN for null."""
    return np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in columns])


def raw_fraud_udf(forest: Forest):
    """Pandas UDF: sum over trees (in tree order) of the reached leaf's fraud fraction."""
    packed = forest.packed()

    def raw(*columns: pd.Series) -> pd.Series:
        return pd.Series(leaf_share_sums(packed, matrix(columns)))

    return F.pandas_udf(raw, "double")


def leaf_ids_udf(forest: Forest):
    """Pandas UDF: array of the leaf id reached in each tree, in tree order."""
    packed = forest.packed()

    def ids(*columns: pd.Series) -> pd.Series:
        leaves = walk_leaves(packed, matrix(columns)).astype(np.int32)
        return pd.Series(list(leaves))

    return F.pandas_udf(ids, "array<int>")


def score(df: DataFrame, forest: Forest, features=FEATURES) -> DataFrame:
    """Append ``raw_fraud`` (sum of leaf fraud fractions in tree order),
    ``fraud_probability`` (their mean) and ``prediction``."""
    raw = raw_fraud_udf(forest)(*feature_columns(features))
    scored = df.withColumn("raw_fraud", raw)
    scored = scored.withColumn("fraud_probability", F.col("raw_fraud") / F.lit(float(len(forest.trees))))
    return scored.withColumn("prediction", prediction(F.col("fraud_probability")))


def contributions_udf(forest: Forest):
    """Pandas UDF: per feature, what it adds to the fraud probability; null where no node asks for it."""
    packed, share = forest.packed(), forest.shares()

    def explain(*columns: pd.Series) -> pd.Series:
        credits = path_credits(packed, share, matrix(columns)) / len(share)
        return pd.Series([[None if np.isnan(c) else c for c in row] for row in credits.tolist()])

    return F.pandas_udf(explain, "array<double>")


def explain(df: DataFrame, forest: Forest, features=FEATURES) -> DataFrame:
    """One row per row of ``df`` and feature that had a say in its score: ``feature``, ``value`` and ``contribution``.

    A row's contributions and the mean share of the root nodes add up to its
    ``fraud_probability``. All columns of ``df`` are kept.
    """
    told = df.withColumn("_contributions", contributions_udf(forest)(*feature_columns(features)))
    # The outer form keeps Catalyst from filtering on the UDF's result, which would call it twice.
    each = told.select("*", F.posexplode_outer("_contributions").alias("_place", "contribution")).where(F.col("contribution").isNotNull())
    return each.select(
        *df.columns, F.get(F.array(*[F.lit(name) for name in features]), "_place").alias("feature"),
        F.get(F.array(*feature_columns(features)), "_place").alias("value"), "contribution",
    )


def leaf_ids(df: DataFrame, forest: Forest, features=FEATURES) -> DataFrame:
    """Append ``leaf_ids``: array of the leaf reached in each tree, in tree order."""
    return df.withColumn("leaf_ids", leaf_ids_udf(forest)(*feature_columns(features)))
