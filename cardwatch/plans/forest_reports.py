"""Queries on the frozen scoring forest: batch scores of the labelled extract,
its AUC and confusion counts, tree shapes and feature importance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import forest as forest_fn
from cardwatch.operators.cleaning import drop_incomplete
from cardwatch.operators.ranking import exact_auc
from cardwatch.sources.tables import read_table
from cardwatch.spec import FEATURES

# Depth bound for walking a tree level by level.
MAX_TREE_DEPTH = 64


def frozen_forest(spark: SparkSession, tables: str) -> forest_fn.Forest:
    return forest_fn.load_forest(read_table(spark, tables, "forest_nodes", spread_small=False))


def labelled_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Clean labelled rows scored by the frozen forest (all columns kept)."""
    clean = drop_incomplete(read_table(spark, tables, "labelled_txns"))
    return forest_fn.score(clean, frozen_forest(spark, tables))


def score_labelled_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Frozen-forest probability, raw score and prediction for each clean labelled row."""
    return labelled_scores(spark, tables).select("row_id", "fraud_probability", "raw_fraud", "prediction", "Class")


def frozen_forest_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact AUC of the frozen forest on the clean labelled rows (repeats count each time)."""
    scored = labelled_scores(spark, tables).select(
        F.lit(0).alias("g"), forest_fn.tie_key(F.col("fraud_probability")).alias("score"), F.col("Class").alias("label")
    )
    auc = exact_auc(scored, ["g"])
    return auc.select(
        (F.col("positives") + F.col("negatives")).alias("rows"), F.col("positives"), F.col("auc")
    )


def frozen_forest_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per (Class, prediction) of the frozen forest on the clean labelled rows."""
    return labelled_scores(spark, tables).groupBy("Class", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def _nodes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "forest_nodes").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.rawCount").alias("raw_count"),
    )


def node_depths(nodes: DataFrame) -> DataFrame:
    """(treeID, id, depth) for every node reachable from its tree's root, level by level; a deeper tree than MAX_TREE_DEPTH is an error."""
    edges = nodes.where(F.col("left") >= 0).select(
        F.col("treeID").alias("e_tree"), F.col("id").alias("parent"), F.explode(F.array("left", "right")).alias("child")
    )
    level = nodes.where(F.col("id") == 0).select("treeID", "id", F.lit(0).alias("depth"))
    levels = level
    for depth in range(1, MAX_TREE_DEPTH + 2):
        level = level.join(edges, (level.treeID == edges.e_tree) & (level.id == edges.parent)).select(
            "treeID", F.col("child").alias("id"), F.lit(depth).alias("depth")
        )
        if level.isEmpty():
            break
        if depth > MAX_TREE_DEPTH:
            raise ValueError(f"a tree of the forest is deeper than {MAX_TREE_DEPTH} levels, or its nodes form a circle")
        levels = levels.unionByName(level)
    return levels


def forest_structure_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per tree: nodes, leaves, depth, distinct split features, root split."""
    nodes = _nodes(spark, tables)
    depths = node_depths(nodes).groupBy("treeID").agg(F.max("depth").cast("int").alias("depth"))
    inner = F.col("left") >= 0
    shape = nodes.groupBy("treeID").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(~inner, 1)).alias("leaves"),
        F.count_distinct(F.when(inner, F.col("feature"))).alias("features"),
        F.max(F.when(F.col("id") == 0, F.when(inner, F.col("feature")).otherwise(F.lit(-1)))).cast("int").alias("root_feature"),
        F.max(F.when((F.col("id") == 0) & inner, F.col("threshold"))).alias("root_threshold"),
    )
    return shape.join(depths, "treeID", "left").select(
        "treeID", "nodes", "leaves", F.coalesce("depth", F.lit(0)).alias("depth"), "features", "root_feature", "root_threshold"
    )


def feature_importance(nodes: DataFrame, spark: SparkSession) -> DataFrame:
    """Gain x node count per split feature, normalized per tree, summed, normalized to 1."""
    inner = nodes.where(F.col("left") >= 0)
    per_tree = inner.groupBy("treeID", "feature").agg(F.sum(F.col("gain") * F.col("raw_count")).alias("w"))
    tree_total = Window.partitionBy("treeID")
    shares = per_tree.withColumn("share", F.col("w") / F.sum("w").over(tree_total)).where(F.col("share").isNotNull())
    summed = shares.groupBy("feature").agg(F.sum("share").alias("s"))
    names = spark.createDataFrame(list(enumerate(FEATURES)), "feature_index int, feature_name string")
    full = names.join(summed, names.feature_index == summed.feature, "left").select(
        "feature_index", "feature_name", F.coalesce("s", F.lit(0.0)).alias("s")
    )
    total = Window.partitionBy()
    return full.select(
        "feature_index", "feature_name",
        F.when(F.sum("s").over(total) > 0, F.col("s") / F.sum("s").over(total)).otherwise(F.lit(0.0)).alias("importance"),
    )


def frozen_forest_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of each of the 29 features in the frozen forest."""
    return feature_importance(_nodes(spark, tables), spark)


# DuckDB SQL over the same tables, stating what the forest reports return.
_FEATURE_LIST = "[" + ", ".join(FEATURES) + "]"
_CLEAN = " AND ".join(
    [f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("Time",) + FEATURES] + ["Class IS NOT NULL"]
)

_NODES_SQL = """
n AS (
  SELECT treeID AS tree, nodeData.id AS id, nodeData.leftChild AS l, nodeData.rightChild AS r,
         nodeData.split.featureIndex AS f, nodeData.split.leftCategoriesOrThreshold[1] AS thr,
         nodeData.impurityStats[2] / (nodeData.impurityStats[1] + nodeData.impurityStats[2]) AS leaf_p,
         nodeData.gain AS gain, nodeData.rawCount AS raw_count
  FROM forest_nodes)
"""

_WALK_SQL = f"""
WITH RECURSIVE {_NODES_SQL},
x AS (SELECT row_id, Class, {_FEATURE_LIST} AS feats FROM labelled_txns WHERE {_CLEAN}),
walk AS (
  SELECT x.row_id, n.tree, n.id, x.feats FROM x JOIN n ON n.id = 0
  UNION ALL
  SELECT w.row_id, w.tree, CASE WHEN w.feats[n.f + 1] <= n.thr THEN n.l ELSE n.r END, w.feats
  FROM walk w JOIN n ON n.tree = w.tree AND n.id = w.id WHERE n.l >= 0),
leaf AS (SELECT w.row_id, sum(n.leaf_p) AS raw_fraud, count(*) AS trees
         FROM walk w JOIN n ON n.tree = w.tree AND n.id = w.id WHERE n.l < 0 GROUP BY w.row_id),
s AS (SELECT x.row_id, raw_fraud / trees AS fraud_probability, raw_fraud,
             CASE WHEN raw_fraud / trees > 0.5 + 1e-12 THEN 1.0 ELSE 0.0 END AS prediction, x.Class
      FROM leaf JOIN x USING (row_id))
"""

SCORE_LABELLED_BATCH_SQL = _WALK_SQL + "SELECT row_id, fraud_probability, raw_fraud, prediction, Class FROM s"

FROZEN_FOREST_CONFUSION_SQL = _WALK_SQL + "SELECT Class, prediction, count(*) AS rows FROM s GROUP BY Class, prediction"

FROZEN_FOREST_AUC_SQL = _WALK_SQL + """,
c AS (SELECT round(fraud_probability, 12) AS p, count(*) FILTER (WHERE Class = 1)::DOUBLE AS pos,
             count(*) FILTER (WHERE Class = 0)::DOUBLE AS neg FROM s GROUP BY 1),
w AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT (sum(pos) + sum(neg))::BIGINT AS rows, sum(pos)::BIGINT AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM w
"""

FROZEN_FOREST_FEATURE_IMPORTANCE_SQL = f"""
WITH {_NODES_SQL},
t AS (SELECT tree, f, sum(gain * raw_count) AS w FROM n WHERE l >= 0 GROUP BY tree, f),
s AS (SELECT tree, f, w / sum(w) OVER (PARTITION BY tree) AS share FROM t),
imp AS (SELECT f, sum(share) AS v FROM s GROUP BY f),
idx AS (SELECT range::INTEGER AS f FROM range(29))
SELECT idx.f AS feature_index, CASE WHEN idx.f < 28 THEN 'V' || (idx.f + 1) ELSE 'Amount' END AS feature_name,
       coalesce(imp.v, 0) / (SELECT sum(v) FROM imp) AS importance
FROM idx LEFT JOIN imp USING (f)
"""

FOREST_STRUCTURE_SUMMARY_SQL = f"""
WITH RECURSIVE {_NODES_SQL},
d AS (
  SELECT tree, id, 0 AS depth FROM n WHERE id = 0
  UNION ALL
  SELECT d.tree, c.child, d.depth + 1 FROM d JOIN n ON n.tree = d.tree AND n.id = d.id,
       LATERAL (SELECT unnest([n.l, n.r]) AS child) c WHERE n.l >= 0)
SELECT n.tree AS treeID, count(*) AS nodes, count(*) FILTER (WHERE n.l < 0) AS leaves,
       (SELECT max(depth) FROM d WHERE d.tree = n.tree)::INTEGER AS depth,
       count(DISTINCT n.f) FILTER (WHERE n.l >= 0) AS features,
       coalesce(max(n.f) FILTER (WHERE n.id = 0 AND n.l >= 0), -1)::INTEGER AS root_feature,
       max(n.thr) FILTER (WHERE n.id = 0 AND n.l >= 0) AS root_threshold
FROM n GROUP BY n.tree
"""
