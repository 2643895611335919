"""Saved tree ensembles as data: node tables, compiled scoring and TreeSHAP.

A saved MLlib boosted-tree model stores its trees as a Parquet node table
(per tree and node: split feature, threshold, children, leaf value and
weighted row count) plus one weight per tree.  From that table alone:

* ``score_with_node_arrays`` walks all trees at once over Arrow batches
  with numpy (the node arrays are broadcast; their size is the model's),
  which is how a compiled tree runtime scores, without the model object;
* ``compiled_margin`` builds plain column expressions (nested ``when`` per
  tree) - fine for small ensembles, but planning time grows with the node
  count, so large ensembles use the array form;
* ``tree_shap`` computes exact path-dependent Shapley values of the margin
  (Lundberg, Erion and Lee, "Consistent individualized feature attribution
  for tree ensembles", 2018, Algorithm 2).  With the number of training rows
  in each node as covers (``with_covers``), the base value is the mean margin
  of the training rows; MLlib's own counts are weighted by class.

MLlib's boosted trees give P(engaged) = 1 / (1 + exp(-2 F)) with F the
weighted sum of tree outputs, so the log-odds margin is 2 F.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Tree:
    left: list[int]
    right: list[int]
    feature: list[int]
    threshold: list[float]
    value: list[float]
    cover: list[float]
    weight: float


def _stage_dir(model_path: str) -> str:
    """Folder of the boosted-tree stage inside a saved pipeline model."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.classification import GBTClassificationModel
    stages = PipelineModel.load(model_path).stages
    for i, st in enumerate(stages):
        if isinstance(st, GBTClassificationModel):
            return os.path.join(model_path, "stages", f"{i}_{st.uid}")
    raise ValueError(f"no boosted-tree stage in {model_path}")


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """Flat node table of the boosted-tree stage of a saved pipeline model."""
    stage = _stage_dir(model_path)
    nodes = spark.read.parquet(os.path.join(stage, "data"))
    meta = spark.read.parquet(os.path.join(stage, "treesMetadata"))
    # Columns are (tree id, metadata, weight), named or positional by Spark version.
    tid, _, w = meta.columns[:3]
    weights = meta.select(F.col(tid).alias("treeID"), F.col(w).alias("weights"))
    n = F.col("nodeData")
    return nodes.join(weights, "treeID").select(
        F.col("treeID").alias("tree"), n["id"].alias("node"),
        n["split"]["featureIndex"].alias("feature"),
        F.try_element_at(n["split"]["leftCategoriesOrThreshold"], F.lit(1)).alias("threshold"),
        n["leftChild"].alias("left"), n["rightChild"].alias("right"),
        n["prediction"].alias("value"), n["impurityStats"][0].alias("cover"),
        F.col("weights").alias("tree_weight"))


def load_trees(nodes: DataFrame) -> list[Tree]:
    """Trees of a node table; its size is that of the model, not of the data."""
    rows = nodes.orderBy("tree", "node").collect()
    trees: dict[int, dict] = {}
    for r in rows:
        t = trees.setdefault(r["tree"], {"nodes": {}, "weight": r["tree_weight"]})
        t["nodes"][r["node"]] = r
    out = []
    for tid in sorted(trees):
        nodes_ = trees[tid]["nodes"]
        ids = sorted(nodes_)
        pos = {nid: i for i, nid in enumerate(ids)}
        left, right, feat, thr, val, cov = [], [], [], [], [], []
        for nid in ids:
            r = nodes_[nid]
            leaf = r["left"] is None or r["left"] < 0
            left.append(-1 if leaf else pos[r["left"]])
            right.append(-1 if leaf else pos[r["right"]])
            feat.append(-1 if leaf else int(r["feature"]))
            thr.append(0.0 if leaf else float(r["threshold"]))
            val.append(float(r["value"]))
            cov.append(float(r["cover"]))
        # The root is the node without a parent.
        children = {c for c in left + right if c >= 0}
        root = next(i for i in range(len(ids)) if i not in children)
        if root != 0:
            raise ValueError("expected the root to be the first node")
        out.append(Tree(left, right, feat, thr, val, cov, float(trees[tid]["weight"])))
    return out


def _tree_expr(tree: Tree, features: list[str], i: int = 0) -> Column:
    if tree.left[i] < 0:
        return F.lit(tree.value[i])
    x = F.col("`" + features[tree.feature[i]] + "`")
    return F.when(x <= F.lit(tree.threshold[i]), _tree_expr(tree, features, tree.left[i])) \
        .otherwise(_tree_expr(tree, features, tree.right[i]))


def compiled_margin(df: DataFrame, trees: list[Tree], features: list[str],
                    group: int = 25) -> DataFrame:
    """Add ``_margin`` (log-odds) computed from tree expressions, summed in groups."""
    parts = []
    out = df
    for g in range(0, len(trees), group):
        name = f"_trees_{g}"
        expr = None
        for t in trees[g:g + group]:
            term = _tree_expr(t, features) * F.lit(t.weight)
            expr = term if expr is None else expr + term
        out = out.withColumn(name, expr)
        parts.append(F.col(name))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return out.withColumn("_margin", F.lit(2.0) * total).drop(*[f"_trees_{g}" for g in
                                                                 range(0, len(trees), group)])


@dataclass
class NodeArrays:
    """Trees as padded (tree x node) arrays for vectorised traversal."""
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    depth: int


def node_arrays(trees_: list[Tree]) -> NodeArrays:
    size = max(len(t.left) for t in trees_)

    def pad(values, fill, dtype):
        out = np.full((len(trees_), size), fill, dtype=dtype)
        for i, v in enumerate(values):
            out[i, :len(v)] = v
        return out

    def depth(t: Tree, j: int = 0) -> int:
        return 0 if t.left[j] < 0 else 1 + max(depth(t, t.left[j]), depth(t, t.right[j]))

    return NodeArrays(pad([t.left for t in trees_], -1, np.int64),
                      pad([t.right for t in trees_], -1, np.int64),
                      pad([t.feature for t in trees_], -1, np.int64),
                      pad([t.threshold for t in trees_], 0.0, np.float64),
                      pad([t.value for t in trees_], 0.0, np.float64),
                      np.array([t.weight for t in trees_], dtype=np.float64),
                      max(depth(t) for t in trees_))


def _levels(x: np.ndarray, arrays: NodeArrays) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where each row of ``x`` stands in each tree, level by level, and whether it just got there."""
    n, n_trees = x.shape[0], arrays.weight.shape[0]
    node = np.zeros((n, n_trees), dtype=np.int64)
    tree = np.arange(n_trees)[None, :]
    yield node, np.ones((n, n_trees), dtype=bool)
    for _ in range(arrays.depth):
        feat = arrays.feature[tree, node]
        leaf = feat < 0
        xv = np.take_along_axis(x, np.where(leaf, 0, feat), axis=1)
        # Spark sends a value left when it is <= the threshold (NaN goes right).
        nxt = np.where(xv <= arrays.threshold[tree, node], arrays.left[tree, node],
                       arrays.right[tree, node])
        node = np.where(leaf, node, nxt)
        yield node, ~leaf


def margins(x: np.ndarray, arrays: NodeArrays) -> np.ndarray:
    """Log-odds margin of each row of ``x``."""
    for node, _ in _levels(x, arrays):
        pass  # only the leaves count
    tree = np.arange(arrays.weight.shape[0])[None, :]
    return 2.0 * (arrays.value[tree, node] * arrays.weight[None, :]).sum(axis=1)


def rows_per_node(df: DataFrame, trees_: list[Tree], features: list[str]) -> DataFrame:
    """How many rows of ``df`` reach each node of each tree: (tree, node, rows).

    Each task adds up its own rows first, so what is shuffled has the model's size.
    """
    import pandas as pd
    bc = df.sparkSession.sparkContext.broadcast(node_arrays(trees_))  # model-sized
    names = [f"_f{i}" for i in range(len(features))]

    def count(frames):
        arrays = bc.value
        total = np.zeros(arrays.left.shape, dtype=np.int64)
        first = np.arange(total.shape[0])[None, :] * total.shape[1]  # each tree's first node in the flat array
        for pdf in frames:
            for node, arrived in _levels(pdf[names].to_numpy(dtype=np.float64), arrays):
                total += np.bincount((first + node)[arrived], minlength=total.size).reshape(total.shape)
        at_tree, at_node = np.nonzero(total)
        yield pd.DataFrame({"tree": at_tree, "node": at_node, "rows": total[at_tree, at_node]})

    staged = df.select(*[F.col("`" + c + "`").cast("double").alias(n) for c, n in zip(features, names)])
    return staged.mapInPandas(count, "tree long, node long, rows long").groupBy("tree", "node").agg(
        F.sum("rows").alias("rows"))


def with_covers(trees_: list[Tree], counts: DataFrame) -> list[Tree]:
    """The trees with ``rows_per_node`` as node covers."""
    rows = {(r["tree"], r["node"]): float(r["rows"]) for r in counts.collect()}  # model-sized
    return [replace(t, cover=[rows.get((i, j), 0.0) for j in range(len(t.left))])
            for i, t in enumerate(trees_)]


def score_with_node_arrays(df: DataFrame, trees_: list[Tree], features: list[str],
                           id_col: str = "lead_id") -> DataFrame:
    """Probability from the node table, in Arrow batches; the arrays are broadcast."""
    import pandas as pd
    bc = df.sparkSession.sparkContext.broadcast(node_arrays(trees_))  # model-sized
    names = [f"_f{i}" for i in range(len(features))]

    def run(frames):
        arrays = bc.value
        for pdf in frames:
            x = pdf[names].to_numpy(dtype=np.float64)
            m = margins(x, arrays)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "score": 1.0 / (1.0 + np.exp(-m))})

    staged = df.select(id_col, *[F.col("`" + c + "`").cast("double").alias(n)
                                 for c, n in zip(features, names)])
    id_type = df.schema[id_col].dataType.simpleString()
    return staged.mapInPandas(run, f"{id_col} {id_type}, score double")


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


# ---------------------------------------------------------------------------
# Path-dependent TreeSHAP


def _extend(path, pz, po, pi):
    path = [list(e) for e in path]
    depth = len(path)
    path.append([pi, pz, po, 1.0 if depth == 0 else 0.0])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] += po * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind(path, k):
    depth = len(path) - 1
    _, z, o, _ = path[k]
    path = [list(e) for e in path]
    nxt = path[depth][3]
    for i in range(depth - 1, -1, -1):
        if o != 0:
            tmp = path[i][3]
            path[i][3] = nxt * (depth + 1) / ((i + 1) * o)
            nxt = tmp - path[i][3] * z * (depth - i) / (depth + 1)
        else:
            path[i][3] = path[i][3] * (depth + 1) / (z * (depth - i))
    for i in range(k, depth):
        path[i][0], path[i][1], path[i][2] = path[i + 1][0], path[i + 1][1], path[i + 1][2]
    return path[:depth]


def _unwound_sum(path, k):
    depth = len(path) - 1
    _, z, o, _ = path[k]
    nxt = path[depth][3]
    total = 0.0
    for i in range(depth - 1, -1, -1):
        if o != 0:
            tmp = nxt * (depth + 1) / ((i + 1) * o)
            total += tmp
            nxt = path[i][3] - tmp * z * (depth - i) / (depth + 1)
        elif z != 0:
            total += (path[i][3] / z) / ((depth - i) / (depth + 1))
    return total


def tree_shap(x: np.ndarray, tree: Tree, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add one tree's Shapley values of ``scale`` x output at ``x`` into ``phi``."""

    def recurse(j, path, pz, po, pi):
        path = _extend(path, pz, po, pi)
        if tree.left[j] < 0:
            for k in range(1, len(path)):
                w = _unwound_sum(path, k)
                f, z, o, _ = path[k]
                phi[f] += w * (o - z) * tree.value[j] * scale
            return
        d = tree.feature[j]
        hot, cold = (tree.left[j], tree.right[j]) if x[d] <= tree.threshold[j] \
            else (tree.right[j], tree.left[j])
        iz = io = 1.0
        k = next((i for i in range(1, len(path)) if path[i][0] == d), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
        cover = tree.cover[j]
        recurse(hot, path, iz * tree.cover[hot] / cover, io, d)
        recurse(cold, path, iz * tree.cover[cold] / cover, 0.0, d)

    recurse(0, [], 1.0, 1.0, -1)


def expected_value(tree: Tree, j: int = 0) -> float:
    """Cover-weighted mean output of a tree."""
    if tree.left[j] < 0:
        return tree.value[j]
    left, right = tree.left[j], tree.right[j]
    c = tree.cover[j]
    return (tree.cover[left] * expected_value(tree, left)
            + tree.cover[right] * expected_value(tree, right)) / c


def ensemble_shap(x: np.ndarray, trees: list[Tree], margin_scale: float = 2.0) -> np.ndarray:
    phi = np.zeros(len(x))
    for t in trees:
        tree_shap(x, t, phi, margin_scale * t.weight)
    return phi


def base_value(trees: list[Tree], margin_scale: float = 2.0) -> float:
    return margin_scale * sum(t.weight * expected_value(t) for t in trees)
